"""Test that streaming and batch results match regardless of input order, batching, restarts and replays."""

import json
import os
import random
from pathlib import Path

import pytest

from ladderlake.cli import main
from ladderlake.marts.queries import creature_dimension
from ladderlake.sources.tables import stream_table
from ladderlake.sources.warehouse import Warehouse
from ladderlake.streaming import loaders, marts
from ladderlake.streaming.queries import stream_usage_upsert
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_document,
    make_fetch_row,
    append_table_file,
    report,
    collect_rows,
    make_usage_row,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that fails between publishing and the checkpoint commit, forcing a micro-batch replay."""

    def publish(self, *args, **kwargs):
        super().publish(*args, **kwargs)
        raise OSError("crashed after publishing")


@pytest.fixture
def rough_ride(spark, awkward, tmp_path):
    """Return a runner that streams randomly ordered rows in three batches.

    The stream restarts between batches and crashes once during the second.
    """

    def run_with_restarts(
        start_stream, *table_names, after_each=lambda warehouse: None
    ):
        rows_by_table = {
            name: generate_edge_case_tables()[name] for name in table_names
        }
        for rows in rows_by_table.values():
            random.Random(9).shuffle(rows)

        def run_stream(warehouse_cls):
            streams = [
                stream_table(spark, tmp_path / "landed", name) for name in table_names
            ]
            warehouse = warehouse_cls(spark, tmp_path / "warehouse", awkward)
            start_stream(warehouse, *streams).awaitTermination()
            return warehouse

        for batch_index in range(3):
            for name, rows in rows_by_table.items():
                append_table_file(tmp_path / "landed", name, rows[batch_index::3])
            if batch_index == 1:
                with pytest.raises(Exception, match="crashed after publishing"):
                    run_stream(CrashingWarehouse)
            warehouse = run_stream(Warehouse)
            after_each(warehouse)
        return warehouse

    return run_with_restarts


def test_load_rates_stream_matches_batch_sql(rough_ride, awkward):
    warehouse = rough_ride(loaders.follow_load_rates, "creature_docs", "usage_reports")
    assert_matches_sql(warehouse.read("load_rates"), "stream_load_monitor", awkward)


def test_usage_trends_stream_matches_batch_sql(rough_ride, awkward):
    warehouse = rough_ride(marts.follow_usage_trends, "usage_stats")
    assert_matches_sql(warehouse.read("usage_trends"), "usage_trends", awkward)


def test_late_arriving_older_document_only_backdates_created_at(spark, tmp_path):
    append_table_file(
        tmp_path,
        "creature_docs",
        [make_fetch_row(1, 5, make_document(1, "newer", ("fire",)))],
    )
    append_table_file(
        tmp_path,
        "creature_docs",
        [make_fetch_row(2, 3, make_document(1, "older", ("rock", "ice")))],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    cli_args = [
        "follow",
        "documents",
        str(tmp_path),
        "--target",
        warehouse_dir,
        "--files-per-batch",
        "1",
    ]
    assert main(cli_args, spark) == 0

    warehouse = Warehouse(spark, warehouse_dir)
    assert len(list(Path(warehouse_dir, "_snapshots").glob("[0-9]*.json"))) == 2
    assert collect_rows(warehouse.read("creatures")["creature_name", "created_at"]) == [
        ("newer", day(3))
    ]
    assert collect_rows(warehouse.read("creature_types").select("type_name")) == [
        ("fire",)
    ]


def test_late_arriving_month_updates_next_month_trend(spark, tmp_path):
    append_table_file(
        tmp_path, "usage_stats", [make_usage_row(1, "pip", 9, month="2025-03")]
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    query = marts.follow_usage_trends(
        warehouse, stream_table(spark, tmp_path, "usage_stats"), "1 second"
    )

    def await_trend_directions():
        query.processAllAvailable()
        return dict(
            collect_rows(
                warehouse.read("usage_trends").select("month_year", "trend_direction")
            )
        )

    try:
        assert await_trend_directions() == {"2025-03": "Stable"}
        append_table_file(
            tmp_path, "usage_stats", [make_usage_row(2, "pip", 4, month="2025-01")]
        )
        assert await_trend_directions() == {"2025-01": "Stable", "2025-03": "Rising"}
    finally:
        query.stop()


def test_fetched_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    warehouse_dir = str(tmp_path / "warehouse")
    for record_id, month in enumerate(["2025-07", "2025-08"], start=1):
        _, _, path, text = report(record_id, 0, {"Pip": 5}, month=month)
        (landing_dir / month).mkdir(parents=True)
        (landing_dir / path).write_text(text)
        (landing_dir / f"{record_id}.json").write_text(
            json.dumps(make_document(record_id), indent=1)
        )
        for stream_name in ("reports", "documents"):
            assert (
                main(
                    [
                        "follow",
                        stream_name,
                        str(landing_dir),
                        "--target",
                        warehouse_dir,
                        "--fetched-files",
                    ],
                    spark,
                )
                == 0
            )

    warehouse = Warehouse(spark, warehouse_dir)
    usage_df = warehouse.read("usage_stats").select("usage_id", "month_year")
    assert_same_rows(usage_df, [(1, "2025-07"), (2, "2025-08")])
    assert warehouse.read("creatures").count() == 2


def test_refetched_report_corrects_usage_stats(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    warehouse_dir = str(tmp_path / "warehouse")
    _, _, path, text = report(1, 0, {"Pip": 5})
    for week, content in enumerate([text, text.replace("| 5%", "| 9%"), ""], start=1):
        report_file = landing_dir / f"week-{week}" / path
        report_file.parent.mkdir(parents=True)
        report_file.write_text(content)
        os.utime(report_file, (week, week))
        assert (
            main(
                [
                    "follow",
                    "corrections",
                    str(landing_dir),
                    "--target",
                    warehouse_dir,
                    "--fetched-files",
                ],
                spark,
            )
            == 0
        )
    assert (
        main(
            [
                "follow",
                "load-rates",
                str(landing_dir),
                "--target",
                warehouse_dir,
                "--fetched-files",
            ],
            spark,
        )
        == 0
    )

    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_rows(
        warehouse.read("usage_stats")["usage_id", "usage_percentage"]
    ) == [(1, 9)]
    assert collect_rows(
        warehouse.read("report_corrections")["old_usage", "new_usage"]
    ) == [(5, 9)]
    assert collect_rows(warehouse.read("rejected_reports")["file_path", "verdict"]) == [
        (path, "empty")
    ]
    assert collect_rows(warehouse.read("load_rates")["attempted", "succeeded"]) == [
        (3, 2)
    ]


def test_stream_fails_when_source_table_is_missing(spark, tmp_path, caplog):
    assert (
        main(["follow", "trends", str(tmp_path), "--target", str(tmp_path)], spark) == 1
    )
    assert "There is no usage_stats.parquet to follow" in caplog.text
