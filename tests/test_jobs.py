"""End-to-end tests for batch job outputs, failure handling and reruns."""

import json
import logging
import re
from datetime import date, datetime

import pytest

from ladderlake.cli import main
from ladderlake.quality.gates import QualityGateError
from ladderlake.quality.queries import catalog_quality_gate
from ladderlake.schemas import MART_TABLES
from ladderlake.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_document,
    report,
    make_dataframe,
)

RUN_TIME = datetime(2026, 1, 12)


@pytest.fixture
def warehouse(spark, awkward, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", awkward)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_load_catalog_bootstraps_from_json_files_in_id_range(spark, run, tmp_path):
    for creature_id in range(1, 6):
        (tmp_path / f"{creature_id}.json").write_text(
            json.dumps(make_document(creature_id), indent=2)
        )
    assert (
        run(
            "load-catalog",
            "--target",
            tmp_path / "w",
            "--documents",
            tmp_path,
            "--ids",
            2,
            4,
        )
        == 0
    )
    target_warehouse = Warehouse(spark, tmp_path / "w")
    assert_same_rows(
        target_warehouse.read("creatures").select("creature_id"), [(2,), (3,), (4,)]
    )
    assert target_warehouse.read("creature_stats").count() == 18


def test_load_usage_without_months_fails_and_writes_nothing(
    run, empty, tmp_path, caplog
):
    assert run("load-usage", "--source", empty, "--target", tmp_path / "w") == 1
    assert "No index page links to a month" in caplog.text
    assert not (tmp_path / "w").exists()


def test_enforced_catalog_quality_gate_fails_on_empty_tables(spark, run, empty):
    with pytest.raises(QualityGateError, match="row_count.*completeness"):
        catalog_quality_gate(spark, empty, enforce=True)
    assert run("check", empty) == 1


def test_build_marts_overwrites_existing_marts(spark, run, sample, awkward, tmp_path):
    assert (
        run("build-marts", "--source", tmp_path / "nowhere", "--target", tmp_path / "w")
        == 1
    )
    for source in (sample, awkward):
        assert run("build-marts", "--source", source, "--target", tmp_path / "w") == 0
    for name in MART_TABLES:
        assert_matches_sql(Warehouse(spark, tmp_path / "w").read(name), name, awkward)
