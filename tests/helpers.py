"""Helpers for building test tables, running the SQL definitions and comparing results."""

import csv
import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ladderlake.definitions import load_sql_definition
from ladderlake.schemas import RAW_TABLES, STATS, TABLES

INPUT_TABLES = (
    *RAW_TABLES,
    "creature_moves",
    "team_compositions",
    "creature_docs",
    "usage_reports",
    "index_pages",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,4)": pa.decimal128(8, 4),
}


def day(offset):
    """Return the timestamp ``offset`` days after midnight on 2026-01-01."""
    return datetime(2026, 1, 1) + timedelta(days=offset)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples using the named table's schema. Omitted trailing values become null."""
    columns = TABLES[table_name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].ddl()
    )


def append_table_file(folder, table_name, rows):
    """Append a Parquet file to a table, using an atomic rename so streams never read a partial file."""
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_suffix(".draft")
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(path / f"{len(list(path.iterdir())):04d}.parquet")


def write_tables(folder, **tables):
    """Write all input tables and return the directory path. Tables not provided are written empty."""
    for table_name in INPUT_TABLES:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def make_usage_row(
    usage_id,
    name,
    usage,
    rank=1,
    format_name="gen9ou",
    month="2025-07",
    created_at=None,
):
    percentage = None if usage is None else Decimal(str(usage))
    return usage_id, name, format_name, percentage, rank, month, 10, created_at


def make_document(
    creature_id, name="moss-toad", types=("grass",), base_stat=50, **overrides
):
    """Build a valid creature document, then apply any field overrides."""
    return {
        "id": creature_id,
        "name": name,
        "height": 7,
        "weight": 69,
        "base_experience": 64,
        "order": 1,
        "is_default": True,
        "types": [
            {
                "slot": slot,
                "type": {"name": type_name, "url": f"https://example.com/type/{slot}/"},
            }
            for slot, type_name in enumerate(types, start=1)
        ],
        "stats": [
            {"base_stat": base_stat, "effort": 0, "stat": {"name": s}}
            for s in STATS.values()
        ],
        "abilities": [
            {
                "slot": 3,
                "is_hidden": True,
                "ability": {"name": "bask", "url": "https://example.com/ability/34/"},
            }
        ],
        **overrides,
    }


def make_fetch_row(fetch_id, day_offset, payload):
    """Build a ``creature_docs`` row for a document."""
    return fetch_id, day(day_offset), payload["id"], json.dumps(payload)


def report(report_id, day_offset, usage_by_name, format_name="gen9ou", month="2025-07"):
    """Build a ``usage_reports`` row that ranks the names in the order given."""
    lines = [" Total battles: 1200", " | Rank | Creature | Usage % | Raw | % |"]
    for rank, (name, usage) in enumerate(usage_by_name.items(), start=1):
        lines.append(f" | {rank} | {name} | {usage}% | {100 - rank} | 1.5% |")
    return (
        report_id,
        day(day_offset),
        f"{month}/{format_name}-1695.txt",
        "\n".join(lines),
    )


def make_index_page_row(page_id, *months):
    return (
        page_id,
        day(0),
        "".join(f'<a href="{month}/">{month}/</a>\n' for month in months),
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def collect_rows(df):
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def run_sql(query_name, folder):
    """Run a SQL definition in DuckDB on the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for view in INPUT_TABLES:
            path = Path(folder, f"{view}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {view} AS FROM '{files}'")
        result = connection.execute(load_sql_definition(query_name))
        return [column[0] for column in result.description], result.fetchall()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows):
        rows = (
            collect_rows(rows)
            if hasattr(rows, "toArrow")
            else map(_normalize_value, rows)
        )
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def assert_matches_sql(df, query_name, folder):
    columns, rows = run_sql(query_name, folder)
    assert df.columns == columns
    assert_same_rows(df, rows)


def read_csv_records(path):
    """Read an export's part files in name order with the standard library CSV reader."""
    records = []
    for part in sorted(Path(path).glob("part-*")):
        with part.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def read_json_records(path):
    parts = sorted(Path(path).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
