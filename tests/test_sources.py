"""Round-trip tests for the warehouse, exports, landing files, scratch storage and JDBC."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark import TaskContext

from ladderlake.operators.ranking import add_row_numbers
from ladderlake.operators.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from ladderlake.session import run_concurrently
from ladderlake.sources import landing
from ladderlake.sources.tables import read_table
from ladderlake.sources.warehouse import MissingTableError, Warehouse
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    make_usage_row,
)


def make_usage_for_months(spark, *months):
    rows = [
        make_usage_row(usage_id, "pip", 1, month=month)
        for usage_id, month in enumerate(months)
    ]
    return make_dataframe(spark, "usage_stats", rows)


def test_warehouse_falls_back_to_seed_after_reopening(spark, sample, tmp_path):
    Warehouse(spark, tmp_path, sample).publish(
        {"usage_stats": make_usage_for_months(spark, "2025-07")}
    )
    reopened = Warehouse(spark, tmp_path)
    assert reopened.read("usage_stats").count() == 1
    assert_same_rows(reopened.read("creatures"), read_table(spark, sample, "creatures"))
    assert reopened.read_or_empty("usage_facts").isEmpty()
    with pytest.raises(MissingTableError):
        reopened.read("usage_facts")


def test_missing_seed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path, tmp_path / "mistyped").read_or_empty("usage_stats")


def test_snapshot_is_isolated_from_later_publishes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish({"usage_stats": make_usage_for_months(spark, "2025-07")})
    snapshot = warehouse.frozen()
    warehouse.publish(
        {"usage_stats": make_usage_for_months(spark, "2025-07", "2025-08")}
    )
    assert (snapshot.count("usage_stats"), warehouse.count("usage_stats")) == (1, 2)


def test_failed_publish_leaves_tables_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish({"usage_stats": make_usage_for_months(spark, "2025-07")})
    failing_df = spark.range(1).selectExpr(
        "raise_error('lost') type_name", "id creature_count"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.publish(
            {
                "usage_stats": make_usage_for_months(spark, "2025-08"),
                "type_counts": failing_df,
            }
        )
    assert warehouse.read("usage_stats").first().month_year == "2025-07"
    assert warehouse.read_or_empty("type_counts").isEmpty()
    active_file = warehouse.read("usage_stats").inputFiles()[0]
    assert warehouse.retired_folders()
    assert not any(folder in active_file for folder in warehouse.retired_folders())


def test_task_retries_leave_no_gaps_or_duplicates(spark, tmp_path, many_partitions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    names_df = spark.range(0, 500, numPartitions=2).selectExpr(
        "string(1000 + id) AS type_name"
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(
        {
            "type_counts": inject_failure(
                add_row_numbers(
                    inject_failure(names_df), ["type_name"], "creature_count"
                )
            )
        }
    )
    assert_same_rows(
        warehouse.read("type_counts"), [(str(1000 + n), n + 1) for n in range(500)]
    )


def test_only_affected_shards_are_rewritten(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    months = ["2025-06", "2025-07", "2024/07", "", None]
    warehouse.publish({"usage_stats": make_usage_for_months(spark, *months)})
    before_df = warehouse.read("usage_stats")
    incoming_df = make_usage_for_months(spark, "2025-07", "2025-07", "2025-08")
    shards = warehouse.shards_touched({"usage_stats": incoming_df})
    assert warehouse.read("usage_stats", shards["usage_stats"]).count() == 1
    warehouse.publish({"usage_stats": incoming_df}, shards)

    after_df = warehouse.read("usage_stats")
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert_same_rows(before_df.select("month_year"), zip(months))
    assert_same_rows(
        after_df.select("month_year"), zip([*months, "2025-07", "2025-08"])
    )


def test_concurrent_disjoint_publishes_do_not_lose_updates(spark, tmp_path):
    def publish_marks(job_id):
        for step in range(4):
            Warehouse(spark, tmp_path).publish({}, marks={f"{job_id}.{step}": step})

    run_concurrently(spark, publish_marks, range(4))
    warehouse = Warehouse(spark, tmp_path)
    assert [
        warehouse.mark(f"{job_id}.{step}") for job_id in range(4) for step in range(4)
    ] == [0, 1, 2, 3] * 4


def test_overwriting_table_clears_only_its_marks(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    tables = {"usage_stats": make_usage_for_months(spark, "2025-07")}
    warehouse.publish(tables, marks={"usage_stats.last_id": 7, "job.stage": 1})
    warehouse.publish(tables)
    assert (warehouse.mark("usage_stats.last_id"), warehouse.mark("job.stage")) == (
        None,
        1,
    )


def test_omitted_columns_use_defaults(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    creatures_df = make_dataframe(spark, "creatures", [(1, "pip")]).drop(
        "is_default", "created_at"
    )
    abilities_df = make_dataframe(
        spark, "creature_abilities", [(1, 4, "bask", None, 1)]
    ).drop("is_hidden")
    warehouse.publish({"creatures": creatures_df, "creature_abilities": abilities_df})
    creature = warehouse.read("creatures").first()
    assert creature.is_default and creature.created_at is not None
    assert warehouse.read("creature_abilities").first().is_hidden is False


TEXTS = [
    None,
    "",
    " ",
    " a, b ",
    '"',
    '""',
    'a "b" \\',
    "é♀😀",
    "a\nb",
    "a\r\nb",
    "a\r",
    "#x",
    "\t",
]


def test_landing_files_are_read_as_landing_tables(spark, tmp_path):
    landing_dir = tmp_path / "landed files"
    files = {
        "2025-07/a+b é%-1695.txt": "one\r\ntwo\n",
        "2025-07/leads/cup-1695.txt": "three",
        "day-1/25.json": json.dumps({"id": 25}, indent=1),
        "notes.json": "{}",
        "index.html": "<a>",
    }
    modified_at = datetime(2025, 11, 2, 9, 30)
    for path, text in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(text.encode())
        os.utime(landing_dir / path, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    reports_df = landing.read_report_files(spark, str(landing_dir))
    assert_same_rows(
        reports_df.drop("report_id"),
        [(modified_at, *file) for file in list(files.items())[:2]],
    )
    assert reports_df.select("report_id").distinct().count() == 2
    documents_df = landing.read_document_files(spark, str(landing_dir)).select(
        "requested_id", "payload"
    )
    assert_same_rows(documents_df, [(25, files["day-1/25.json"]), (None, "{}")])
    assert landing.read_index_files(spark, str(landing_dir)).first().html == "<a>"


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    retained_df = materialize(spark.range(3), "kept")
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_folder(spark, "freed")).path)
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert retained_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "rows"
        )


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"
