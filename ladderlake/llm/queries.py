"""Queries that run the text operators on a folder's ``documents`` and ``pages``, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ladderlake.llm.bpe import round_trip
from ladderlake.llm.extraction import extract_main_text
from ladderlake.llm.jaccard import jaccard_components
from ladderlake.llm.packing import pack_documents
from ladderlake.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from ladderlake.llm.quality import judge_documents
from ladderlake.llm.token_counts import with_token_counts
from ladderlake.llm.urls import SiteRule, judge_urls
from ladderlake.llm.vocabulary import load_vocabulary

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096

SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``FOLDER/TABLE.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules, and whether it and its source pass the quality filters."""
    evaluated = judge_documents(
        read_corpus(spark, folder).select("doc_id", "text", "source")
    )
    return evaluated.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        arrays_overlap("failed_rules", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *["source", "host_failure_rate", "host_blocked"],
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return find_personal_data(
        read_corpus(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        array_join(col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the site rules, falling back to the blocklist."""
    return judge_urls(
        read_corpus(spark, folder, "pages").select("page_id", "url"), SITE_RULES
    ).drop("url")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = with_token_counts(
        read_corpus(spark, folder), load_vocabulary(COUNTING_TOKENIZER)
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    documents = read_corpus(spark, folder).select("doc_id", "text")
    return round_trip(documents, load_vocabulary(TRAINING_TOKENIZER)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences and add a checksum of each chunk's token ids."""
    chunks = pack_documents(
        documents, load_vocabulary(TRAINING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return chunks.select(
        *["doc_id", "start", "length"],
        crc32("token_bytes").alias("ids_crc32"),
        *["doc_tokens", "sequence_id", "offset", "token_bytes"],
    )


def sequence_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk within the training sequences."""
    return training_pieces(read_corpus(spark, folder)).drop("token_bytes")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_components(read_corpus(spark, folder))
