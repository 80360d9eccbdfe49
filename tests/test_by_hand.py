"""Tests comparing queries with hand-computed results on small tables with ties, nulls and boundary values."""

from decimal import Decimal

import pytest

from ladderlake.cli import discover_queries
from ladderlake.schemas import STATS
from tests.helpers import (
    day,
    make_document,
    make_fetch_row,
    report,
    collect_rows,
    make_usage_row,
    write_tables,
)

QUERIES = discover_queries()


def make_team_row(
    team_id,
    members,
    format_name="cup",
    rating=None,
    wins=None,
    losses=None,
    created=day(0),
):
    return (
        team_id,
        f"hash-{team_id}",
        *[*members, *[None] * 6][:6],
        format_name,
        rating,
        wins,
        losses,
        created,
    )


TABLES = {
    "creatures": [
        (1, "Pip", 4, 60),
        (2, "moss-toad", 10, None),
        (3, "Twin", None, 0),
        (4, "twin!", 7, 30),
        (200, "idle", 3, 10),
    ],
    "creature_types": [
        *[(1, 1, "fire", 1), (2, 2, "grass", 1), (2, 3, "water", 2), (2, 4, "rock", 3)],
        *[(3, 1, "fire", 2), (4, 5, None, 1), (99, 1, "fire", 1)],
    ],
    "creature_stats": [
        *[
            (creature_id, name, value)
            for creature_id, value in ((1, 100), (2, 75), (99, 100))
            for name in STATS.values()
        ],
        (3, "hp", 50),
    ],
    "creature_abilities": [
        *[(1, 7, "bask", False, 1)] * 2,
        (2, 8, "x" * 101, False, 1),
        (2, 9, "x" * 100, None, 2),
    ],
    "creature_moves": [
        *[
            (1, 10, "zap", "level"),
            (1, 10, "Zap", "manual"),
            (1, 11, None, "level"),
            (1, 13, "hop", "level"),
        ],
        *[(2, 10, "zap", "level"), (3, 12, "echo", "level"), (4, 12, "echo", "level")],
    ],
    "usage_stats": [
        make_usage_row(1, "pip", 20, 1, "cup", "2024-12"),
        make_usage_row(2, "moss toad", 10, 2, "cup", "2024-12"),
        make_usage_row(3, "twin", 5, 20, "cup", "2024-12"),
        (4, "pip", "cup", Decimal(10), 1, "2025-01", 99),
        make_usage_row(5, "PIP", 12, 2, "Cup", "2025-01"),
        make_usage_row(6, "moss toad", 10.5, 21, "cup", "2025-01"),
        make_usage_row(7, "moss-toad", 11, None, "cup", "2025-01"),
        make_usage_row(8, "pip", 11.5, 1, "cup", "2025-03"),
        make_usage_row(9, "twin", 0, 1, "duel", None),
        make_usage_row(10, None, 5, 1, "cup", "2025-01"),
        make_usage_row(11, "pip", 5, 1, None, "2025-01"),
        make_usage_row(12, "ghost", None, 1, "cup", "2025-01"),
        make_usage_row(13, "ghost", "-0.0001", 1, "duel", "2025-01"),
        make_usage_row(14, "ghost", "100.0001", 1, "duel", "2025-01"),
    ],
    "usage_reports": [
        report(1, 0, {"Pip": 10, "Moss Toad": 12, "New": 1}, "cup", "2025-01"),
        report(2, 0, {"Pip": 3}, "CUP", "2025-02"),
    ],
    "creature_docs": [
        make_fetch_row(3, 1, make_document(1, "Pip", ("fire",), 100)),
        *[make_fetch_row(1, 2, make_document(1, "Pip", ("ice",), 100))] * 2,
        make_fetch_row(2, 2, make_document(1, "Pip", ("fire",), 100)),
        make_fetch_row(4, 0, make_document(5, "new", (), stats=[])),
    ],
    "team_compositions": [
        *[
            make_team_row(team_id, ["Pip", "moss-toad", "twin"], "cup", 1000, 3, 1)
            for team_id in range(1, 5)
        ],
        make_team_row(5, ["twin", "PIP", "pip", "Moss-Toad", "ghost"], "CUP", losses=4),
        make_team_row(6, ["pip"], "cup", 1600, 0, 0),
        make_team_row(7, []),
        make_team_row(8, ["pip", "ghost"], "cup", 1200, 1, 1, created=None),
        make_team_row(9, ["pip", "twin"], None),
    ],
}

EXPECTED = {
    "constraint_audit": [
        ("creatures", 5, 0, 0, 0, 0, 0),
        ("creature_types", 7, 0, 0, 1, 0, 0),
        ("creature_stats", 19, 0, 0, 6, 0, 0),
        ("creature_abilities", 4, 2, 0, 0, 0, 1),
        ("creature_moves", 7, 0, 0, 0, 0, 0),
        ("usage_stats", 14, 0, 2, 0, 0, 0),
        ("team_compositions", 9, 0, 0, 0, 0, 0),
    ],
    "usage_rejects": [
        (10, None, "cup", "2025-01", 5, "null_name"),
        (11, "pip", None, "2025-01", 5, "null_format"),
        (12, "ghost", "cup", "2025-01", None, "null_usage"),
        (13, "ghost", "duel", "2025-01", -0.0001, "below_zero"),
        (14, "ghost", "duel", "2025-01", 100.0001, "above_hundred"),
    ],
    "unmatched_usage_names": [("mosstoad", 2, 1, 10.5, 1, 2)],
    "name_collisions": [("twin", (3, 4), 2, 2, 2)],
    "missing_months": [("CUP", "2025-02", "2025-01", "2025-03", True)],
    "monthly_leaders": [
        ("CUP", "2024-12", 1, "pip", 20, 0, 3),
        ("CUP", "2024-12", 2, "mosstoad", 10, 10, 3),
        ("CUP", "2024-12", 3, "twin", 5, 15, 3),
        ("CUP", "2025-01", 1, "moss-toad", 11, 0, 3),
        ("CUP", "2025-01", 2, "pip", 11, 0, 3),
        ("CUP", "2025-01", 3, "mosstoad", 10.5, 0.5, 3),
        ("CUP", "2025-03", 1, "pip", 11.5, 0, 1),
    ],
    "biggest_movers": [("CUP", "2025-01", "Falling", 1, "pip", 20, 11, -9)],
    "meta_turnover": [("CUP", "2025-01", 1, 1, 2, 25.5)],
    "tier_transitions": [
        ("CUP", "S-Tier", "A-Tier", 1, 1),
        ("CUP", "A-Tier", "A-Tier", 1, 1),
        ("CUP", "B-Tier", "Unlisted", 1, 1),
        ("CUP", "Unlisted", "A-Tier", 1, 1),
    ],
    "creature_format_profile": [
        ("pip", 3, 1, 3, "2024-12", "2025-03", 1, 20, "CUP", "2024-12"),
        ("mosstoad", 2, 1, 2, "2024-12", "2025-01", 1, 10.5, "CUP", "2025-01"),
        ("twin", 1, 1, 1, "2024-12", "2024-12", 0, 5, "CUP", "2024-12"),
        ("moss-toad", 1, 1, 1, "2025-01", "2025-01", 1, 11, "CUP", "2025-01"),
    ],
    "top_rank_streaks": [
        ("pip", "CUP", "2024-12", "2025-01", 2, 1, 20),
        ("pip", "CUP", "2025-03", "2025-03", 1, 1, 11.5),
        ("mosstoad", "CUP", "2024-12", "2024-12", 1, 2, 10),
        ("twin", "CUP", "2024-12", "2024-12", 1, 20, 5),
    ],
    "monthly_meta_health": [
        ("CUP", "2024-12", 4, 10, 7.5, 19.7, 2, 2, 250, "healthy"),
        ("CUP", "2025-01", 4, 10.875, 10.75, 11.97, 4, 0, 300, "healthy"),
        ("CUP", "2025-03", 1, 11.5, 11.5, 11.5, 1, 0, 300, "healthy"),
        ("DUEL", None, 2, 0, 0, 0, 0, 0, 0, "stale"),
    ],
    "teammate_synergy": [
        ("CUP", "moss-toad", "pip", 5, 0.6, 8 / 7),
        ("CUP", "moss-toad", "twin", 5, 0.6, 8 / 5),
        ("CUP", "pip", "twin", 5, 0.6, 8 / 7),
    ],
    "frequent_team_cores": [("CUP", "moss-toad,pip,twin", 3, 5, 5 / 8)],
    "team_type_coverage": [
        ("CUP", 3, 5, 0.6, 1000, 1),
        ("CUP", 1, 2, 0.5, 1400, 1),
        ("CUP", 0, 1, None, None, 0),
    ],
    "team_usage_rates": [
        ("CUP", "2026-01", "pip", 6, 0.6, 600 / 7, 1),
        ("CUP", "2026-01", "moss-toad", 5, 0.6, 500 / 7, 2),
        ("CUP", "2026-01", "twin", 5, 0.6, 500 / 7, 3),
        ("CUP", "2026-01", "ghost", 1, 0, 100 / 7, 4),
    ],
    "team_completion": [
        (team_id, rank, "CUP", name, 5, 1)
        for team_id in (6, 8)
        for rank, name in ((1, "moss-toad"), (2, "twin"))
    ],
    "move_popularity": [
        ("CUP", 1, 10, "Zap", 64.5, 2),
        ("CUP", 2, 11, None, 53.5, 1),
        ("CUP", 3, 13, "hop", 53.5, 1),
        ("CUP", 4, 12, "echo", 10, 2),
        ("DUEL", 1, 12, "echo", 0, 2),
    ],
    "trend_direction_share": [("Stable", 5, 500 / 6), ("Falling", 1, 100 / 6)],
    "top_by_viability": [
        (1, 1, 1, "pip", "CUP", 20, 43.7),
        (2, 5, 1, "pip", "CUP", 12, 37.8),
        (3, 8, 1, "pip", "CUP", 11.5, 37.75),
        (4, 4, 1, "pip", "CUP", 10, 36.7),
        (5, 2, None, "mosstoad", "CUP", 10, 36.4),
    ],
    "strongest_creatures": [
        (1, 1, 600, 100, 100, 100),
        (2, 99, 600, 100, 100, 100),
        (3, 2, 450, 75, 75, 75),
        (4, 3, None, 50, None, None),
    ],
    "format_distribution": [
        ("cup", 9, 10.375, 1),
        ("duel", 3, 33.33333333, 2),
        ("Cup", 1, 12, 3),
        (None, 1, 5, 4),
    ],
    "creature_size_stats": [(5, 6, 25, 1, 200)],
    "table_counts": [
        *[("creatures", 5), ("creature_types", 7), ("creature_stats", 19)],
        *[("creature_abilities", 4), ("usage_stats", 14)],
    ],
    "usage_cardinality": [(14, 6, 3, 3)],
    "viable_share": [(8, 6, 800 / 6)],
    "dimension_summary": [(5, 2, 2, 366.67)],
    "fact_summary": [(11, 2, 4, 8.64)],
    # Total stats range from 50 to 600 and usage from 0 to 20, so usage values 10 and 12 fall on bin edges.
    "stats_usage_grid": [
        (
            x,
            y,
            50 + 550 * (x - 1) / 30,
            50 + 550 * x / 30,
            20 * (y - 1) / 30,
            20 * y / 30,
            count,
        )
        for x, y, count in [
            (1, 1, 2),
            (1, 8, 2),
            (22, 17, 1),
            (30, 16, 1),
            (30, 18, 1),
            (30, 19, 1),
            (30, 30, 1),
        ]
    ],
    "stream_report_corrections": [
        (1, "moss toad", "cup", "2025-01", day(0), 10.5, 12, 21, 2, 10, 98)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


def comparable(rows):
    def normalize_value(value):
        return round(float(value), 8) if type(value) in (int, float, Decimal) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert comparable(collect_rows(QUERIES[name](spark, folder))) == comparable(
        EXPECTED[name]
    )


def test_top_by_viability_breaks_ties_by_creature_id_and_sorts_null_scores_last(
    spark, folder
):
    lower_ranked_df = (
        QUERIES["top_by_viability"](spark, folder, k=11)
        .filter("place > 5")
        .orderBy("place")
    )
    assert collect_rows(lower_ranked_df["usage_id", "creature_id"]) == [
        (6, None),
        (9, 3),
        (9, 4),
        (3, 3),
        (3, 4),
        (7, 2),
    ]


def test_biggest_movers_breaks_ties_by_name_and_returns_top_three(spark, tmp_path):
    february_usage = {"d": 7, "c": 7, "b": "5.5001", "a": "5.5001", "e": None}
    rows = [
        make_usage_row(n, name, 5, month="2025-01")
        for n, name in enumerate(february_usage)
    ]
    rows += [
        make_usage_row(10 + n, name, usage, month="2025-02")
        for n, (name, usage) in enumerate(february_usage.items())
    ]
    movers_df = QUERIES["biggest_movers"](
        spark, write_tables(tmp_path, usage_stats=rows)
    ).orderBy("place")
    assert collect_rows(movers_df.select("creature_name")) == [("c",), ("d",), ("a",)]
