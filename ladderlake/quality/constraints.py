"""Count violations of the relational constraints that file-based tables do not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.operators.frames import union_all
from ladderlake.schemas import TEXT_LIMITS


@dataclass(frozen=True)
class Constraints:
    """A table's integrity constraints, excluding text length limits."""

    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    belongs_to_creature: bool = False


CONSTRAINTS = {
    "creatures": Constraints(("creature_id",), required=("creature_name",)),
    "creature_types": Constraints(("creature_id", "slot"), belongs_to_creature=True),
    "creature_stats": Constraints(
        ("creature_id", "stat_name"), belongs_to_creature=True
    ),
    "creature_abilities": Constraints(
        ("creature_id", "ability_id", "slot"), belongs_to_creature=True
    ),
    "creature_moves": Constraints(
        ("creature_id", "move_id", "learn_method"), belongs_to_creature=True
    ),
    "usage_stats": Constraints(
        ("usage_id",), ("creature_name", "format_name", "month_year")
    ),
    "team_compositions": Constraints(("team_id",), ("team_hash",)),
}

_AUDIT_COUNT_COLUMNS = (
    "row_count",
    "key_violations",
    "unique_violations",
    "orphan_rows",
    "null_violations",
    "overlong_rows",
)


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _any_null(columns: tuple[str, ...]) -> Column:
    return _any([col(name).isNull() for name in columns])


def _compute_audit_counts(
    df: DataFrame, constraints: Constraints, creatures: DataFrame
) -> list[DataFrame]:
    """Return DataFrames of partial counts whose columns sum to the table's audit totals."""
    row_count = col("count")
    text_cols = [name for name in df.columns if name in TEXT_LIMITS]
    is_overlong = _any([length(name) > TEXT_LIMITS[name] for name in text_cols])
    key_counts = df.groupBy(*constraints.key).count()
    partial_counts = [
        df.select(
            lit(1).alias("row_count"),
            _any_null(constraints.required).alias("null_violations"),
            is_overlong.alias("overlong_rows"),
        ),
        key_counts.filter((row_count > 1) | _any_null(constraints.key)).select(
            row_count.alias("key_violations")
        ),
    ]
    if constraints.unique:
        value_counts = (
            df.filter(~_any_null(constraints.unique))
            .groupBy(*constraints.unique)
            .count()
        )
        partial_counts.append(
            value_counts.filter(row_count > 1).select(
                row_count.alias("unique_violations")
            )
        )
    if constraints.belongs_to_creature:
        orphans = (
            df.groupBy("creature_id")
            .count()
            .join(creatures, "creature_id", "left_anti")
        )
        partial_counts.append(orphans.select(row_count.alias("orphan_rows")))
    return partial_counts


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with the number of rows violating each constraint type.

    ``tables`` must include ``creatures``. Every count is pre-aggregated before its shuffle.
    """

    def align_count_columns(df: DataFrame) -> DataFrame:
        counts = [
            col(name) if name in df.columns else lit(0) for name in _AUDIT_COUNT_COLUMNS
        ]
        return df.select([count.cast("bigint") for count in counts]).toDF(
            *_AUDIT_COUNT_COLUMNS
        )

    def audit_table(table_name: str) -> DataFrame:
        partial_counts = _compute_audit_counts(
            tables[table_name], CONSTRAINTS[table_name], tables["creatures"]
        )
        totals = [
            null_to_zero(F.sum(name)).alias(name) for name in _AUDIT_COUNT_COLUMNS
        ]
        return union_all(map(align_count_columns, partial_counts)).agg(
            lit(table_name).alias("table_name"), *totals
        )

    return union_all(map(audit_table, tables))
