"""Tests for the usage model, forecast and insights, covering invariants and accuracy on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladderlake.analytics.monthly import monthly_mean_usage
from ladderlake.cli import main
from ladderlake.marts import queries as marts
from ladderlake.model import forecast, queries
from ladderlake.schemas import STATS
from ladderlake.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    read_json_records,
    make_dataframe,
    make_usage_row,
    write_tables,
)


def build_facts_and_dimension(spark, data_dir):
    return marts.usage_facts(spark, data_dir), marts.creature_dimension(spark, data_dir)


def write_speed_correlated_tables(data_dir, ranked_ids, rows_per_creature=6):
    """Write tables for 40 creatures whose usage depends only on speed. Only `ranked_ids` get usage rows."""
    creature_ids = range(1, 41)
    other_stats = [name for name in STATS.values() if name != "speed"]
    return write_tables(
        data_dir,
        creatures=[(n, f"beast-{n}x") for n in creature_ids],
        creature_stats=[(n, "speed", 5 * n) for n in creature_ids]
        + [(n, name, 50) for n in creature_ids for name in other_stats],
        creature_types=[
            (n, 1, "fire" if n in ranked_ids else "ice", 1) for n in creature_ids
        ],
        usage_stats=[
            make_usage_row(10 * n + i, f"beast-{n}x", n + i / 4)
            for n in ranked_ids
            for i in range(rows_per_creature)
        ],
    )


def test_cli_trains_model_and_scores_unranked_creatures(spark, tmp_path):
    table_args = [
        "--source",
        write_speed_correlated_tables(tmp_path / "source", range(1, 41, 2)),
        "--target",
        f"{tmp_path}/w",
    ]
    model_args = ["--model", f"{tmp_path}/model"]
    assert main(["build-marts", *table_args], spark) == 0
    assert main(["train-model", *table_args, *model_args], spark) == 0
    assert (
        main(
            [
                "score-unranked",
                *table_args,
                *model_args,
                "--save",
                f"{tmp_path}/scores",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 20
    assert (
        main(
            [
                "briefing",
                *table_args,
                "--output",
                str(tmp_path),
                "--run-time",
                "2026-05-06",
            ],
            spark,
        )
        == 0
    )
    first_record = read_csv_records(tmp_path / "briefing/000001/strategy_briefing")[0]
    assert (first_record["category"], first_record["generated_at"][:10]) == (
        "Meta Analysis",
        "2026-05-06",
    )


def test_analysis_job_logs_and_publishes_report(spark, tmp_path, caplog):
    table_args = [
        "--source",
        write_speed_correlated_tables(tmp_path / "source", range(1, 9)),
        "--target",
        f"{tmp_path}/w",
    ]
    assert main(["build-marts", *table_args], spark) == 0
    assert main(["analyse", *table_args, "--output", str(tmp_path)], spark) == 0
    (record,) = read_json_records(tmp_path / "dashboard/current/analysis_report")
    assert (
        record["model_rows"],
        len(record["top_features"]),
        len(record["underrated"]),
    ) == (48, 5, 5)
    assert f"Analysis, r2: {record['r2']}" in caplog.text


@pytest.mark.parametrize("tables", ["sample", "larger_sample"])
def test_forecast_mse_is_within_tolerance_of_naive_baseline(spark, request, tables):
    forecast_pdf = queries.usage_forecast(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert forecast_pdf.forecast_usage.between(0, 100).all()
    labeled_pdf = (
        forecast_pdf[["previous_usage", "actual_usage", "forecast_usage"]]
        .dropna()
        .astype(float)
    )
    mse = labeled_pdf.sub(labeled_pdf.actual_usage, axis=0).pow(2).mean()
    assert mse.forecast_usage <= 1.25 * mse.previous_usage


def test_holdout_month_does_not_leak_into_forecast(spark, sample):
    monthly_df = monthly_mean_usage(read_table(spark, sample, "usage_stats"))
    latest_month = monthly_df.agg(F.max("month")).first()[0]
    perturbed_df = monthly_df.where(
        (col("month") < latest_month) | (col("usage_percentage") > 20)
    )
    assert_same_rows(
        *(
            forecast.usage_forecast(df).drop("actual_usage")
            for df in (monthly_df, perturbed_df)
        )
    )


def test_forecast_fits_linear_trend_and_falls_back_to_naive_on_short_history(spark):
    rows = [
        make_usage_row(
            12 * slope + month,
            f"beast-{slope}",
            50 + slope * month,
            month=f"2025-{month:02d}",
        )
        for slope in range(-3, 4)
        for month in range(1, 13)
    ]
    monthly_df = monthly_mean_usage(make_dataframe(spark, "usage_stats", rows))
    prediction = (
        forecast.usage_forecast(monthly_df, backtest=False)
        .where("creature_name = 'beast-3'")
        .first()
    )
    assert (prediction.month_year, prediction.actual_usage) == ("2026-01", None)
    assert prediction.forecast_usage == pytest.approx(50 + 3 * 13, abs=0.3)
    fallback_rows = forecast.usage_forecast(
        monthly_df.where("month_year <= '2025-02'")
    ).collect()
    assert (
        [row.forecast_usage for row in fallback_rows]
        == [row.previous_usage for row in fallback_rows]
        != []
    )
