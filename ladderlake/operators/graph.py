"""PageRank and connected components over multiple undirected graphs at once.

Edges have the columns ``graph``, ``a`` and ``b``, with no self-loops. Both algorithms use
iterative joins, so a graph of any size is distributed across the cluster and high-degree nodes can be split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ladderlake.operators.joins import skew_join
from ladderlake.operators.scratch import materialize

# Number of iterations that reuse one shuffle of the edges before the scores are materialized.
_ITERATIONS_PER_PLAN = 5

# PageRank packs each node block's scores into one row, and its arcs into rows of about _ARCS_PER_ROW.
_NODES_PER_BLOCK = 1 << 12
_ARCS_PER_ROW = 4000


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed arcs, with columns ``node`` and ``neighbour``."""
    arcs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges_df.select("*", inline(array(*arcs))).drop("a", "b")


def pagerank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's ``degree`` and PageRank ``score``, weighting edges by ``weight``.

    Each node pair must appear only once. Scores start uniform and sum to 1 per graph. Triggers Spark jobs.

    Nodes are assigned ids in graph order and joined in blocks. The arcs of a block then share many
    targets, so most contributions are aggregated map-side before the shuffle.
    """
    key = ["graph", "node"]
    block = expr(f"id DIV {_NODES_PER_BLOCK}").alias("block")
    edges_df = materialize(edges_df.select("graph", "a", "b", "weight"), "edges")
    nodes_df = (
        symmetrize_edges(edges_df)
        .groupBy(key)
        .agg(
            count("*").alias("degree"),
            F.sum("weight").alias("total"),
            count("neighbour").alias("named"),
        )
    )
    nodes_df = skew_join(
        nodes_df, nodes_df.groupBy("graph").agg(count("*").alias("size")), ["graph"]
    )
    # Scores are looked up by offset within a block, so only assign ids to nodes that receive a score.
    nodes_df = (
        nodes_df.filter("node IS NOT NULL AND named > 0").drop("named").orderBy(key)
    )
    # Iterations shuffle numeric ids instead of names. Materialize the nodes to keep those ids stable.
    nodes_df = materialize(
        nodes_df.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    transitions_df = materialize(
        _transitions_by_block(edges_df, nodes_df, block), "shares"
    )

    def to_contribution(arc: Column) -> Column:
        source = col("sources")[arc["place"]]
        fields = {
            "id": arc["target"],
            "size": source["size"],
            "amount": source["score"] * arc["share"],
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    scores_df = nodes_df.selectExpr("id", "size", "1 / size AS score")
    sources = sort_array(collect_list(struct("id", "size", "score"))).alias("sources")
    contributions = inline(transform("arcs", to_contribution))
    for iteration in range(1, iterations + 1):
        scores_df = (
            skew_join(transitions_df, scores_df.groupBy(block).agg(sources), ["block"])
            .select(contributions)
            .groupBy("id", "size")
            .agg(
                ((1 - damping) / col("size") + damping * F.sum("amount")).alias("score")
            )
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores_df = materialize(scores_df, "scores")
    return nodes_df.join(scores_df, "id").select(*key, "degree", "score")


def _transitions_by_block(
    edges_df: DataFrame, nodes_df: DataFrame, block: Column
) -> DataFrame:
    """Collect each block's outgoing ``arcs``: source offset (``place``), probability (``share``) and ``target``."""
    for side in "ab":
        ids_df = nodes_df.select(
            "graph", col("node").alias(side), struct("id", "total").alias("numbered")
        )
        edges_df = (
            skew_join(edges_df, ids_df, ["graph", side])
            .drop(side)
            .withColumnRenamed("numbered", side)
        )
    arcs_df = symmetrize_edges(edges_df).selectExpr(
        "node.id AS id", "neighbour.id AS target", "weight / node.total AS share"
    )
    chunks_df = materialize(
        nodes_df.groupBy(block).agg(
            ceil(F.sum("degree") / _ARCS_PER_ROW).alias("pieces")
        ),
        "pieces",
    )
    arc = struct(
        (col("id") % _NODES_PER_BLOCK).cast("int").alias("place"), "share", "target"
    )
    return (
        skew_join(arcs_df.select("*", block), chunks_df, ["block"])
        .groupBy("block", pmod(xxhash64("target"), "pieces").alias("piece"))
        .agg(sort_array(collect_list(arc)).alias("arcs"))
        .drop("piece")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by the smallest node in it. Triggers Spark jobs.

    Alternates large-star and small-star steps until every component is a star; see Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a
    component's size, not with its diameter. The edges are read several times.
    """
    links_df = edges_df.selectExpr(
        "graph", "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)), "links")
    leaves_df = links_df.selectExpr("graph", "high AS node", "low AS component")
    roots_df = links_df.selectExpr(
        "graph", "low AS node", "low AS component"
    ).distinct()
    return leaves_df.unionByName(roots_df)


def _min_neighbours(links_df: DataFrame, key: str) -> DataFrame:
    return links_df.groupBy("graph", col("high").alias(key)).agg(
        F.min("low").alias("least")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Replace each link's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = skew_join(
        links_df, _min_neighbours(links_df, "low"), ["graph", "low"], "left"
    )
    return joined_df.selectExpr(
        "graph", "high", "coalesce(least, low) AS low"
    ).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    joined_df = skew_join(
        links_df, _min_neighbours(links_df, "high"), ["graph", "high"]
    )
    return joined_df.selectExpr(
        "graph", "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        symmetrize_edges(links_df.selectExpr("graph", "high AS a", "low AS b"))
        .groupBy("graph", "node")
        .agg(
            count("*").alias("degree"),
            F.max(expr("neighbour < node")).alias("has_lower"),
        )
    )
    return nodes_df.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
