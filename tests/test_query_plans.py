"""Test query efficiency: scan pruning, shuffle counts and no row fan-out from duplicate names."""

import re
from pathlib import Path

import pytest

from ladderlake.cli import discover_queries
from tests.helpers import get_executed_plan

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample, configured, many_partitions):
    configured({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda query_name: get_executed_plan(QUERIES[query_name](spark, sample))


def test_usage_trends_pushes_down_filters_and_prunes_columns(plan_of):
    (scan,) = re.findall(r"FileScan.*", plan_of("usage_trends"))
    assert "LessThanOrEqual(rank_position,20)" in scan
    assert "GreaterThanOrEqual(usage_percentage,0.0000)" in scan
    assert not re.search("raw_count|created_at|usage_id", scan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("usage_rejects", 0),
        ("index_months", 1),
        ("usage_trends", 2),
        ("usage_facts", 2),
        ("meta_turnover", 3),
        ("creature_dimension", 3),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("- Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize("name", ["monthly_leaders", "approx_usage_cardinality"])
def test_usage_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("usage_stats.parquet") == 1


@pytest.mark.parametrize(
    "name", ["teammate_synergy", "stats_usage_correlation", "name_collisions"]
)
def test_filters_do_not_repeat_name_normalization(plan_of, name):
    assert not re.search(r" Filter .*regexp_replace", plan_of(name))


@pytest.mark.parametrize(
    ("tables", "names"),
    [
        (
            ["usage_stats", "creature_stats"],
            ["stats_usage_correlation", "stats_usage_grid"],
        ),
        (["team_compositions", "creature_types"], ["team_type_coverage"]),
        (["team_compositions", "creature_stats"], ["team_archetypes"]),
    ],
)
def test_queries_read_only_required_tables(spark, sample, tmp_path, tables, names):
    for table in ("creatures", *tables):
        (tmp_path / f"{table}.parquet").symlink_to(Path(sample, f"{table}.parquet"))
    assert not any(QUERIES[name](spark, str(tmp_path)).isEmpty() for name in names)


@pytest.fixture
def count_passes(spark, configured):
    """Return a function that counts an action's stages that read exactly `row_count` rows from files."""
    # Use small batches so that fetching the first row does not scan an entire small table.
    configured({"spark.sql.parquet.columnarReaderBatchSize": "100"})
    jvm_context = spark.sparkContext._jsc.sc()

    def count_scans(action, row_count):
        first_job_id = jvm_context.dagScheduler().nextJobId()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(
            spark.sparkContext.statusTracker().getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().nextJobId()),
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            == row_count
            for stage_id in tracked_ids
        )

    return count_scans
