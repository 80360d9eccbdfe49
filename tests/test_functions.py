"""Tests comparing column functions and marts with hand-computed values at every threshold."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ladderlake.analytics import distribution, strength, summaries
from ladderlake.functions import arithmetic, dates, scores, text
from ladderlake.marts import star
from ladderlake.marts.dimension import creature_dimension
from ladderlake.marts.facts import clean_usage, hyphenate_names, usage_facts
from ladderlake.marts.trends import usage_trends
from ladderlake.schemas import STATS
from tests.helpers import collect_rows, make_dataframe, make_usage_row


def evaluate(spark, function, data_type, values):
    return list(
        spark.range(1)
        .select([function(lit(v).cast(data_type)) for v in values])
        .first()
    )


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            text.clean_name,
            "string",
            {
                "Iron Crab": "ironcrab",
                "iron-crab": "iron-crab",
                "Mr. Fée": "mrfe",
                "ヌゾ": "",
            },
        ),
        (
            text.title_case,
            "string",
            {
                "zavu-ho'bra mk2x": "Zavu-Ho'Bra Mk2X",
                " éLAN\nヌa": " Élan\nヌA",
                "": "",
                None: None,
            },
        ),
        (text.strip, "string", {" \t a b\r\n": "a b", "\u00a0a": "\u00a0a"}),
        (
            text.url_id,
            "string",
            {
                "a/12/": 12,
                "007/": 7,
                "a/12/x": 12,
                "a/12": None,
                "a/1234567890/": None,
                "": None,
            },
        ),
        (
            lambda x: text.format_decimal(x, 1),
            "double",
            {1234.56: "1234.6", 0.25: "0.2", 0.35: "0.3"},
        ),
        (
            scores.usage_tier,
            "decimal(8,4)",
            {
                20: "S-Tier",
                19.9999: "A-Tier",
                5: "B-Tier",
                1: "C-Tier",
                0.9999: "D-Tier",
            },
        ),
        (
            scores.meta_dominance,
            "decimal(8,4)",
            {30: "Dominant", 20: "Popular", 10: "Viable", 5: "Niche", 4.9999: "Rare"},
        ),
        (
            scores.stat_tier,
            "double",
            {
                600: "Legendary",
                520: "High",
                450: "Medium",
                350: "Low",
                None: "Very Low",
            },
        ),
        (scores.is_legendary, "double", {600: True, 599: False, None: False}),
        (
            scores.generation,
            "bigint",
            {-5: 1, 151: 1, 152: 2, 905: 8, 906: 9, 2**62: 9},
        ),
        (
            scores.trend_direction,
            "decimal(13,8)",
            {
                "0.5": "Stable",
                "0.50000001": "Rising",
                "-0.50000001": "Falling",
                None: "Stable",
            },
        ),
        (
            dates.is_real_month,
            "string",
            {"2024-12": True, "2024-13": False, "2024/07": False, "2024-07\n": False},
        ),
        (
            lambda month: dates.month_from_index(dates.month_index(month) + 1),
            "string",
            {"2024-12": "2025-01", "0099-01": "0099-02"},
        ),
        (
            dates.season,
            "int",
            {12: "Winter", 2: "Winter", 3: "Spring", 8: "Summer", 11: "Fall"},
        ),
    ],
)
def test_column_function(spark, function, kind, cases):
    assert evaluate(spark, function, kind, cases) == list(cases.values())


def test_mean_usage_rounds_half_away_from_zero(spark):
    def mean_over_32_rows(total):
        return arithmetic.mean_usage(total, lit(32))

    means = evaluate(
        spark, mean_over_32_rows, "decimal(18,4)", ["0.0001", "-0.0001", "3199.9999"]
    )
    assert means == [
        Decimal("0.00000313"),
        Decimal("-0.00000313"),
        Decimal("99.99999688"),
    ]


@pytest.fixture
def dimension(spark):
    stats = [
        (1, name, value)
        for name, value in zip(STATS.values(), (45, 49, 49, 65, 65, 45))
    ]
    return creature_dimension(
        make_dataframe(
            spark, "creatures", [(1, "Moss-Toad", 10, 69), (2, "pip", 40), (3, "bare")]
        ),
        make_dataframe(
            spark,
            "creature_types",
            [
                (1, 1, "rock", 4),
                (1, 1, "water", 2),
                (1, 1, "grass", 3),
                (2, 1, "fire", 1),
            ],
        ),
        make_dataframe(spark, "creature_stats", [*stats, (2, "hp", 45)]),
    )


def test_dimension_zero_fills_missing_stats_unless_all_are_missing(dimension):
    derived_columns = [
        "total_stats",
        "physical_power",
        "special_power",
        "bulk",
        "offensive_power",
    ]
    assert collect_rows(
        dimension.orderBy("creature_id").select(*derived_columns, "type_combination")
    ) == [
        (318, 49, 65, 53, 57, "water/grass"),
        (45, 0, 0, 15, 0, "fire"),
        (None, None, None, None, None, None),
    ]


def test_facts_keep_unmatched_rows_and_allow_negative_scores(spark, dimension):
    rows = [
        make_usage_row(1, "moss-toad", 32.9),
        make_usage_row(2, "?", 0, 756),
        make_usage_row(3, "bare", 100, None),
    ]
    rows += [
        make_usage_row(4, "pip", -0.0001),
        make_usage_row(5, "pip", 100.0001),
        make_usage_row(6, "pip", None),
    ]
    facts_df = usage_facts(
        make_dataframe(spark, "usage_stats", rows), dimension
    ).orderBy("usage_id")
    columns = [
        "creature_id",
        "viability_score",
        "rank_percentile",
        "stat_tier",
        "total_stats",
    ]
    assert collect_rows(facts_df.select(columns)) == [
        (1, 52.73, 99, "Very Low", 318),
        (None, -196.8, -656, "Unknown", 0),
        (3, None, None, "Very Low", 0),
    ]


def test_names_with_spaces_match_dimension_only_after_hyphenation(spark, dimension):
    usage_df = make_dataframe(
        spark, "usage_stats", [make_usage_row(1, "Moss Toad ", 5)]
    )
    assert usage_facts(usage_df, dimension).first().creature_id is None
    assert usage_facts(hyphenate_names(usage_df), dimension).first().creature_id == 1


def test_usage_trends_skip_months_outside_top_20(spark):
    history = [(10, 5), (10.5, 4), (2, 25), (9, 8)]
    rows = [
        make_usage_row(n, "pip", *usage_and_rank, month=f"2025-0{n}")
        for n, usage_and_rank in enumerate(history, 1)
    ]
    trends_df = usage_trends(make_dataframe(spark, "usage_stats", rows)).orderBy(
        "month_year"
    )
    assert collect_rows(
        trends_df.select("usage_trend", "rank_trend", "trend_direction")
    ) == [
        (0, 0, "Stable"),
        (0.5, 1, "Stable"),
        (-1.5, -4, "Falling"),
    ]


def test_distribution_and_health_per_group(spark):
    rows = [
        make_usage_row(n, "pip", usage)
        for n, usage in enumerate([32.9, 20, 10, 5, 1, 0.5])
    ]
    facts_df = clean_usage(
        make_dataframe(
            spark, "usage_stats", [*rows, make_usage_row(9, "pip", 1, 1, "solo")]
        )
    )
    main_group, solo_group = (
        distribution.usage_distribution(facts_df, ["format_name"])
        .sort("format_name")
        .collect()
    )
    assert (
        main_group.mean_usage,
        main_group.median_usage,
        main_group.p99,
    ) == pytest.approx((69.4 / 6, 7.5, 32.255))
    assert (solo_group.fact_count, solo_group.stddev_usage, solo_group.p25) == (
        1,
        None,
        1,
    )
    main_group, solo_group = (
        distribution.meta_health(facts_df, ["format_name"])
        .sort("format_name")
        .collect()
    )
    assert (
        main_group.diversity_score,
        main_group.verdict,
        main_group.concentration,
    ) == (1100 / 6, "healthy", "diverse")
    assert (
        solo_group.diversity_score,
        solo_group.verdict,
        solo_group.concentration,
    ) == (0, "stale", "centralized")


def test_constant_measure_has_unit_histogram_range_and_null_correlation(
    spark, dimension
):
    rows = [make_usage_row(1, "pip", 2.1), make_usage_row(2, "moss-toad", 2.1)]
    facts_df = clean_usage(make_dataframe(spark, "usage_stats", rows))
    non_empty_bins_df = distribution.fact_histograms(facts_df).filter(
        "measure = 'usage' AND fact_count > 0"
    )
    assert collect_rows(
        non_empty_bins_df.select("bin_number", "lower_edge", "fact_count")
    ) == [(16, 2.1, 2)]
    assert collect_rows(strength.stats_usage_correlation(facts_df, dimension)) == [
        (2, None)
    ]


def test_daily_summary_weights_dual_type_creatures_twice(spark):
    creatures_df = make_dataframe(
        spark, "creatures", [(1, "a", 10, 0), (2, "b", 40, 0)]
    )
    types_df = make_dataframe(
        spark, "creature_types", [(1, 1, "x", 1), (1, 1, "y", 2), (2, 1, "x", 1)]
    )
    run_date = date(2026, 1, 1)
    assert collect_rows(summaries.daily_summary(creatures_df, types_df, run_date)) == [
        (run_date, 2, 3, 20, None, 2)
    ]


def test_date_dimension(spark):
    dates_df = star.build_date_dimension(spark)
    leap_day = (20200229, date(2020, 2, 29), 2020, 2, "February ", 1, "Winter")
    assert dates_df.count() == 2192
    assert collect_rows(dates_df.filter("date_key = 20200229")) == [leap_day]
    assert (
        star.build_date_dimension(spark, pad_names=False).first().month_name
        == "January"
    )
