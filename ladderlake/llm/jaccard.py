"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents with too few shared shingles. Group the rest into equivalence classes by set size
   and shared tokens, which handles exact duplicates and many near-duplicates.
2. Partition candidate classes into tiles, and join each tile using prefix trees.
3. Merge the per-tile results with connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ladderlake.llm.columns import null_to_empty, nest_input_columns
from ladderlake.llm.shingles import shared_shingles
from ladderlake.llm.tiles import TILE_TOKENS, TileJoin, resolve_components
from ladderlake.operators.joins import lookup_join, skew_join
from ladderlake.operators.scratch import materialize


def _label_linked_documents(
    classes: DataFrame, forest: DataFrame, percent: int
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for the documents of each class with at least one link."""
    # The intersection of two documents in the same class is exactly their shared shingles.
    meets_threshold = 100 * col("n_shared") >= percent * (
        2 * col("n_shingles") - col("n_shared")
    )
    intra_class_links = when(meets_threshold, col("copies") - 1).alias("n_partners")
    partial_results = (
        classes.select("row", "class", "doc_id", intra_class_links)
        .unionByName(forest.select("row", "n_partners"), allowMissingColumns=True)
        .unionByName(
            resolve_components(forest).select("row", "component.doc_id"),
            allowMissingColumns=True,
        )
    )
    linked = partial_results.groupBy("row").agg(
        F.max("class").alias("class"),
        F.min("doc_id").alias("component_id"),
        F.sum("n_partners").alias("n_links"),
    )
    return linked.filter("n_links > 0").drop("row")


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row. Runs Spark jobs.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are a text's distinct sequences of
    ``width`` words, compared by 64-bit hash; a shorter text is one shingle. Two rows are linked if their
    shingle sets' Jaccard similarity is at least ``percent``. A component's id is its minimum document id.

    Counting links in a large cluster of distinct near-duplicates takes quadratic time. With ``count_links``
    disabled, ``n_links`` is omitted, and such a cluster takes linear time and gives the same components.

    Null texts and texts without words are never linked. Neither are rows with a null id, which get a
    null component. Repeated rows are treated like any other duplicates. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100.")
    texts = documents.select(
        col(doc_id).cast("long").alias("doc_id"), null_to_empty(text).alias("text")
    )
    n_shingles = col("n_shingles")
    n_shared = col("n_shared")
    is_candidate = (
        col("doc_id").isNotNull()
        & (n_shingles > 0)
        & (100 * n_shared >= percent * n_shingles)
    )
    digest = unhex(sha2(to_json(struct(n_shingles, "tokens")), 256))
    class_cols = {"class": digest, "tokens": col("tokens"), "weights": col("weights")}
    sets = shared_shingles(texts, width).withColumns(
        {name: when(is_candidate, v) for name, v in class_cols.items()}
    )
    sets = materialize(sets, "shingle-sets")

    candidates = sets.filter(col("class").isNotNull())
    classes = candidates.groupBy("class").agg(
        count("*").alias("copies"),
        *[F.min(name).alias(name) for name in ("row", "doc_id")],
        *[
            first(name).alias(name)
            for name in ("n_shingles", "n_shared", "tokens", "weights")
        ],
    )
    classes = materialize(classes, "classes")
    tile_join = TileJoin(percent, tile_tokens)
    forest = (
        tile_join.all_links(classes)
        if count_links
        else tile_join.spanning_links(classes)
    )
    linked = _label_linked_documents(classes, forest, percent)
    non_candidates = sets.filter(col("class").isNull())
    result = (
        skew_join(candidates, linked, ["class"], "left")
        .unionByName(non_candidates, allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate component, unchanged. Runs Spark jobs.

    Rows with a null id are all kept. Rows with the same id and text are deduplicated. An id with several
    texts is one document: all are kept if the id is the minimum of any component, and otherwise all are dropped.
    """
    components = jaccard_components(
        documents, width, percent, doc_id, text, count_links=False
    )
    id_stats = components.groupBy("doc_id").agg(
        F.max(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    nested = nest_input_columns(documents, doc_id=col(doc_id).cast("long"))
    duplicates = materialize(id_stats.filter("NOT stays OR rows > 1"), "duplicates")
    unique_rows = lookup_join(
        nested, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select("input.*")
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = skew_join(nested, repeated_ids, ["doc_id"], "left_semi").withColumn(
        "text", col("input")[text]
    )
    return unique_rows.union(
        repeated_rows.dropDuplicates(["doc_id", "text"]).select("input.*")
    )
