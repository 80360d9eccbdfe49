"""From raw documents to training sequences: quality rules, near duplicates, personal data, packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet``. Each stage writes Parquet for the next stage to read, so
no stage is recomputed and losing an executor only reruns that executor's tasks.

Every stage returns an empty result for empty input and processes texts without truncation. All
stages except the last preserve their input columns, including any extra ones.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ladderlake.llm.jaccard import drop_near_duplicates
from ladderlake.llm.personal_data import mask_personal_data
from ladderlake.llm.quality import drop_poor_documents
from ladderlake.llm.queries import read_corpus, training_pieces
from ladderlake.operators.scratch import create_scratch_folder, scratch_scope
from ladderlake.session import start_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped. A null source is never blocked. Duplicate rows are either all
    kept or all dropped.
    """
    return drop_poor_documents(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the lowest id per group.

    Documents with no words or no id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return (
        mask_personal_data(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*[f"`{name}`" for name in docs.columns])
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed; a null or empty text yields only the end token. Extra columns are ignored.
    """
    return training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_private_spans),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, cleaning up scratch tables after each stage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
