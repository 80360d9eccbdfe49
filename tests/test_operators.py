"""Test the generic operators against brute-force references and under data skew."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    sha1,
    spark_partition_id,
)

from ladderlake.operators import graph
from ladderlake.operators.frames import join_single_row_results, with_column_once
from ladderlake.operators.joins import fan_out_join, skew_join
from ladderlake.operators.merge import insert_if_absent, replace_rows
from ladderlake.operators.overlap import count_shared_owners
from ladderlake.operators.ranking import add_row_numbers, top_k_per_group
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a few have null keys."""
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 101 > 0 THEN string(id % 500) END"
    )
    return spark.range(0, 6000, numPartitions=12).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, how):
    right_df = skewed.filter("id < 200").groupBy("key").count()
    assert_same_rows(
        skew_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_skew_join_enables_aqe_skew_handling_between_aggregations(skewed, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("low"))

    def get_join_plan(join_fn):
        joined_df = join_fn(join_fn(skewed, counts_df, ["key"]), min_ids_df, ["key"])
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(expr("id * count - low")))
        )

    assert get_join_plan(skew_join).count("skew=true") == 2
    assert (
        get_join_plan(
            lambda left_df, right_df, keys: left_df.join(right_df, keys)
        ).count("skew=true")
        == 0
    )


@pytest.mark.parametrize(("how", "partners_per_task"), [("inner", 8), ("left", 1)])
def test_fan_out_join_balances_partitions_when_both_sides_are_skewed(
    skewed, many_partitions, how, partners_per_task
):
    left_df = skewed.filter("id < 300")
    right_df = skewed.filter("id > 5200").withColumnRenamed("id", "other")
    joined_df = fan_out_join(left_df, right_df, ["key"], how, partners_per_task)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.3


def test_top_k_per_group_limits_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert_same_rows(
        top_k_df.filter("key = 'hot'"), [("hot", 5997, 1), ("hot", 5994, 2)]
    )
    assert "2, Partial" in get_executed_plan(top_k_df)


def test_add_row_numbers_has_no_gaps_across_files(skewed, many_partitions):
    numbered_df = add_row_numbers(skewed, [asc_nulls_last("key"), desc("id")], "number")
    sorted_rows = sorted(
        collect_rows(skewed), key=lambda row: (row[0] is None, row[0], -row[1])
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_add_row_numbers_within_groups_that_span_files(skewed, many_partitions):
    counters = defaultdict(lambda: itertools.count(1))
    expected = [
        (key, value, next(counters[key]))
        for key, value in collect_rows(skewed.orderBy("id"))
    ]
    assert_same_rows(add_row_numbers(skewed, ["id"], "number", by=["key"]), expected)


def test_replace_rows_and_insert_if_absent(spark):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, value int")

    existing_df = make_df(("a", 1), ("a", 2), ("b", 3), (None, 4))
    incoming_df = make_df(("a", 5), (None, 6), ("c", 7))
    assert_same_rows(
        replace_rows(existing_df, incoming_df, ["key"]),
        [("b", 3), *collect_rows(incoming_df)],
    )
    assert_same_rows(
        replace_rows(existing_df, make_df(), ["key"], cleared=incoming_df), [("b", 3)]
    )
    merged_df = insert_if_absent(
        existing_df, make_df(("a", 5), ("c", 7), ("c", 7)), ["key"]
    )
    assert_same_rows(merged_df, [*collect_rows(existing_df), ("c", 7)])


def test_join_single_row_results_fills_missing_result_with_nulls(spark):
    single_row_df = spark.range(1).toDF("a")
    agg_df = spark.range(5).selectExpr("max(id) b", "count(*) c")
    assert collect_rows(
        join_single_row_results(single_row_df, agg_df, single_row_df.toDF("d").limit(0))
    ) == [(0, 4, 5, None)]


def test_with_column_once_prevents_inlining_expression_into_filter(spark):
    df = with_column_once(spark.range(9), "digest", sha1(col("id").cast("string")))
    assert (
        get_executed_plan(df.filter("digest > '5' AND digest < 'c'")).count("sha1") == 1
    )


@pytest.fixture(scope="module")
def edges():
    """Return weighted edges for a long shuffled path, a star, a sparse random graph and a single-edge graph."""
    rng = random.Random(7)
    nodes = [f"n{i}" for i in rng.sample(range(300), 300)]
    edges_by_graph = {
        "chain": itertools.pairwise(nodes),
        "hub": [("z", node) for node in nodes[:80]],
        "sparse": {tuple(sorted(rng.sample(nodes, 2))) for _ in range(140)},
        "": [("b", "a")],
    }
    return [
        (name, a, b, rng.randint(1, 9))
        for name in edges_by_graph
        for a, b in sorted(edges_by_graph[name])
    ]


def build_adjacency_maps(edges):
    graphs = defaultdict(lambda: defaultdict(dict))
    for graph_name, a, b, weight in edges:
        graphs[graph_name][a][b] = graphs[graph_name][b][a] = weight
    return graphs


EDGE_SCHEMA = "graph string, a string, b string, weight bigint"


def test_pagerank(spark, edges):
    expected = []
    for graph_name, adjacency in build_adjacency_maps(edges).items():
        scores = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(7):
            score_per_weight = {
                node: scores[node] / sum(adjacency[node].values()) for node in adjacency
            }
            scores = {
                node: 0.15 / len(adjacency)
                + 0.85 * sum(score_per_weight[n] * w for n, w in neighbours.items())
                for node, neighbours in adjacency.items()
            }
        expected += [
            (graph_name, node, len(adjacency[node]), scores[node]) for node in adjacency
        ]
    ranks_df = graph.pagerank(spark.createDataFrame(edges, EDGE_SCHEMA), 7, 0.85)
    assert_same_rows(ranks_df, expected)


def test_pagerank_iterations_shuffle_far_fewer_rows_than_edges(
    spark, configured, many_partitions, stages_of
):
    configured({"spark.sql.shuffle.partitions": "32"})
    cliques_df = spark.range(20 * 40 * 40).selectExpr(
        "id DIV 1600 graph", "id DIV 40 % 40 a", "id % 40 b", "1 weight"
    )

    def count_shuffle_records(iterations):
        stages = stages_of(
            lambda: graph.pagerank(
                cliques_df.filter("a < b"), iterations, 0.85
            ).collect()
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert 0 < count_shuffle_records(2) - count_shuffle_records(1) < 20 * 40 * 39 / 10


def test_pagerank_is_unchanged_when_graphs_span_blocks(
    spark, edges, many_partitions, monkeypatch
):
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    expected = collect_rows(graph.pagerank(edges_df, 2, 0.85))
    monkeypatch.setattr(graph, "_NODES_PER_BLOCK", 4)
    monkeypatch.setattr(graph, "_ARCS_PER_ROW", 3)
    assert_same_rows(graph.pagerank(edges_df, 2, 0.85), expected)


def test_connected_components(spark, edges):
    expected = {}
    for graph_name, adjacency in build_adjacency_maps(edges).items():
        for root in sorted(adjacency):
            stack = [root]
            while stack:
                node = stack.pop()
                if (graph_name, node) not in expected:
                    expected[graph_name, node] = root
                    stack += adjacency[node]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert_same_rows(
        components_df, [(*node_key, root) for node_key, root in expected.items()]
    )


@pytest.mark.parametrize(("min_shared", "block_items"), [(1, 256), (3, 4), (5, 7)])
def test_count_shared_owners(spark, min_shared, block_items):
    rng = random.Random(min_shared)
    sizes = [60] * 6 + [rng.randrange(9) for _ in range(50)]
    rows = [
        (owner, rng.randrange(70))
        for owner, size in enumerate(sizes)
        for _ in range(size)
    ]
    owners_by_item = defaultdict(set)
    for owner, item in rows:
        owners_by_item[item].add(owner)
    expected = [
        (
            a,
            b,
            len(owners_by_item[a] & owners_by_item[b]),
            len(owners_by_item[a]),
            len(owners_by_item[b]),
        )
        for a, b in itertools.combinations(sorted(owners_by_item), 2)
        if len(owners_by_item[a] & owners_by_item[b]) >= min_shared
    ]
    ownership_df = spark.createDataFrame(rows, "owner bigint, item bigint")
    assert_same_rows(
        count_shared_owners(ownership_df, min_shared, block_items), expected
    )


def test_count_shared_owners_avoids_pair_explosion_for_hot_owner(spark):
    # Enumerating all pairs of the hot owner's 200,000 items would produce 20 billion rows.
    hot_owner_df = spark.range(200_000).selectExpr("-1L AS owner", "id AS item")
    two_item_owners_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS owner", "id AS item"
    )
    pairs_df = count_shared_owners(hot_owner_df.union(two_item_owners_df), 2)
    assert collect_rows(
        pairs_df.groupBy(expr("item_b - item_a"), "shared").count()
    ) == [(1, 2, 100_000)]
