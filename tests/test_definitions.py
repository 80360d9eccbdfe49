"""Tests that every query with an SQL definition returns exactly the same result as that SQL."""

import pytest

from ladderlake.cli import discover_queries
from ladderlake.definitions import SQL_DEFINITION_PATHS
from tests.helpers import assert_matches_sql

QUERIES = discover_queries()
BATCH_EQUIVALENTS = {"stream_usage_trends": "usage_trends"}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if name in SQL_DEFINITION_PATHS or name in BATCH_EQUIVALENTS
]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, BATCH_EQUIVALENTS.get(name, name), data_dir)
    return result_df


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data_without_expensive_operators(spark, sample, name):
    plan = check(spark, name, sample)._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_many_partitions(
    spark, awkward, many_partitions, name
):
    check(spark, name, awkward)
