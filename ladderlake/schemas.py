"""Explicit schemas for every table that is read or written. Schemas are never inferred from data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when

from ladderlake.functions.dates import MONTH_PATTERN, month_from_timestamp
from ladderlake.functions.text import full_match

# Maps each base stat's column name in wide tables to its ``stat_name`` in ``creature_stats``.
STATS = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special_attack": "special-attack",
    "special_defense": "special-defense",
    "speed": "speed",
}

# The columns that identify a ranking period.
PERIOD_COLUMNS = ["format_name", "month_year"]

MEMBER_COLUMNS = tuple(f"member_{slot}" for slot in range(1, 7))

# Maximum length in characters of each text column, across all tables.
TEXT_LIMITS = {
    "creature_name": 100,
    "ability_name": 100,
    "move_name": 100,
    **dict.fromkeys(MEMBER_COLUMNS, 100),
    "team_hash": 64,
    "type_name": 50,
    "stat_name": 50,
    "learn_method": 50,
    "format_name": 50,
    "month_year": 7,
}

CATALOG_TABLES = ("creatures", "creature_types", "creature_stats", "creature_abilities")
RAW_TABLES = (*CATALOG_TABLES, "usage_stats")
MART_TABLES = ("creature_dimension", "usage_facts", "type_scores", "usage_trends")


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout in the warehouse.

    ``defaults`` are SQL expressions for the columns that a writer may omit.
    ``provenance`` columns record each row's source fetch, so a late-arriving fetch cannot overwrite
    a newer one. Only the loaders read them, and they are null for files that lack them.
    ``shard`` gives each row's partition folder, so a load rewrites only the affected shards.
    Each shard is further split by the hash of the ``bucket`` column, if set.
    """

    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    provenance: Mapping[str, str] = field(default_factory=dict)
    shard: Callable[[], Column] | None = None
    bucket: str | None = None

    @property
    def is_monthly(self) -> bool:
        """Whether the table is sharded by report month: shard names start with ``month_year`` or ``other``."""
        return self.shard is _shard_by_report_month

    def ddl(self, include_provenance: bool = False) -> str:
        """Return the schema as a DDL string for Spark's readers."""
        columns = (
            {**self.columns, **self.provenance} if include_provenance else self.columns
        )
        return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared schema, applying defaults and keeping any provenance columns."""
        input_cols = {name.lower() for name in df.columns}
        provenance_cols = {
            name: dtype for name, dtype in self.provenance.items() if name in input_cols
        }
        default_exprs = {
            name: sql for name, sql in self.defaults.items() if name not in input_cols
        }
        target_schema = {**self.columns, **provenance_cols}
        return df.select(
            [
                expr(default_exprs.get(name, name)).cast(dtype).alias(name)
                for name, dtype in target_schema.items()
            ]
        )


_CREATED_AT_DEFAULT = {"created_at": "localtimestamp()"}


def _shard_by_id_range() -> Column:
    """Assign ranges of 65,536 IDs round-robin to at most 256 shards."""
    return pmod(shiftright("creature_id", 16), lit(256)).cast("string")


def _shard_by_report_month() -> Column:
    """Shard by report month, routing null or malformed months to ``other``."""
    month = col("month_year")
    return when(full_match(month, MONTH_PATTERN), month).otherwise("other")


def _shard_by_fetch_month() -> Column:
    return month_from_timestamp(col("fetched_at"))


def _shard_by_fetch_day() -> Column:
    return col("fetch_date").cast("string")


_BASE_TABLES = {
    "creatures": Table(
        {
            "creature_id": "bigint",
            "creature_name": "string",
            "height": "int",
            "weight": "int",
            "base_experience": "int",
            "order_id": "int",
            "is_default": "boolean",
            "created_at": "timestamp_ntz",
        },
        defaults={"is_default": "true", **_CREATED_AT_DEFAULT},
        provenance={
            "source": "struct<fetched_at: timestamp_ntz, fetch_id: bigint>",
            "added_by_load": "boolean",
        },
        shard=_shard_by_id_range,
    ),
    "creature_types": Table(
        {
            "creature_id": "bigint",
            "type_id": "bigint",
            "type_name": "string",
            "slot": "int",
        },
        shard=_shard_by_id_range,
    ),
    "creature_stats": Table(
        {
            "creature_id": "bigint",
            "stat_name": "string",
            "base_stat": "int",
            "effort": "int",
        },
        shard=_shard_by_id_range,
    ),
    "creature_abilities": Table(
        {
            "creature_id": "bigint",
            "ability_id": "bigint",
            "ability_name": "string",
            "is_hidden": "boolean",
            "slot": "int",
        },
        defaults={"is_hidden": "false"},
        shard=_shard_by_id_range,
    ),
    "creature_moves": Table(
        {
            "creature_id": "bigint",
            "move_id": "bigint",
            "move_name": "string",
            "learn_method": "string",
            "level_learned": "int",
        }
    ),
    "usage_stats": Table(
        {
            "usage_id": "bigint",
            "creature_name": "string",
            "format_name": "string",
            "usage_percentage": "decimal(8,4)",
            "rank_position": "int",
            "month_year": "string",
            "raw_count": "bigint",
            "created_at": "timestamp_ntz",
        },
        defaults=_CREATED_AT_DEFAULT,
        provenance={
            "source": "struct<fetched_at: timestamp_ntz, report_id: bigint, line_number: int>"
        },
        shard=_shard_by_report_month,
        bucket="format_name",
    ),
    "team_compositions": Table(
        {
            "team_id": "bigint",
            "team_hash": "string",
            **dict.fromkeys(MEMBER_COLUMNS, "string"),
            "format_name": "string",
            "rating": "int",
            "wins": "int",
            "losses": "int",
            "created_at": "timestamp_ntz",
        }
    ),
}

_LANDING_TABLES = {
    "creature_docs": Table(
        {
            "fetch_id": "bigint",
            "fetched_at": "timestamp_ntz",
            "requested_id": "bigint",
            "payload": "string",
        }
    ),
    "usage_reports": Table(
        {
            "report_id": "bigint",
            "fetched_at": "timestamp_ntz",
            "file_path": "string",
            "report_text": "string",
        }
    ),
    "index_pages": Table(
        {"page_id": "bigint", "fetched_at": "timestamp_ntz", "html": "string"}
    ),
}

_DATA_MART_TABLES = {
    "creature_dimension": Table(
        {
            "creature_id": "bigint",
            "name_clean": "string",
            "name_original": "string",
            "height_m": "double",
            "weight_kg": "double",
            "base_experience": "int",
            "order_id": "int",
            "is_default": "boolean",
            "created_at": "timestamp_ntz",
            **dict.fromkeys(STATS, "double"),
            "total_stats": "double",
            "physical_power": "double",
            "special_power": "double",
            "bulk": "double",
            "offensive_power": "double",
            "primary_type": "string",
            "secondary_type": "string",
            "type_combination": "string",
            "generation": "int",
            "is_legendary": "boolean",
            "stat_tier": "string",
        }
    ),
    "usage_facts": Table(
        {
            "usage_id": "bigint",
            "creature_id": "bigint",
            "creature_name": "string",
            "format_name": "string",
            "month_year": "string",
            "usage_percentage": "decimal(8,4)",
            "rank_position": "int",
            "raw_count": "bigint",
            "usage_tier": "string",
            "viability_score": "double",
            "generation": "int",
            "stat_tier": "string",
            "total_stats": "double",
            "created_at": "timestamp_ntz",
            "meta_dominance": "string",
            "rank_percentile": "double",
        }
    ),
    "type_scores": Table(
        {
            "primary_type": "string",
            "format_name": "string",
            "creature_count": "bigint",
            "avg_usage": "decimal(12,8)",
            "avg_viability": "double",
            "max_usage": "decimal(8,4)",
            "avg_base_stats": "double",
            "type_meta_score": "double",
        }
    ),
    "usage_trends": Table(
        {
            "creature_name": "string",
            "format_name": "string",
            "month_year": "string",
            "usage_percentage": "decimal(12,8)",
            "rank_position": "double",
            "viability_score": "double",
            "previous_usage": "decimal(12,8)",
            "previous_rank": "double",
            "usage_trend": "double",
            "rank_trend": "double",
            "trend_direction": "string",
        },
        shard=_shard_by_report_month,
    ),
}

_STAR_SCHEMA_TABLES = {
    "star_creatures": Table(
        {
            "creature_key": "bigint",
            "creature_id": "bigint",
            "name_clean": "string",
            "name_original": "string",
            "primary_type": "string",
            "secondary_type": "string",
            "type_combination": "string",
            "height_m": "double",
            "weight_kg": "double",
            "total_stats": "double",
            **dict.fromkeys(STATS, "double"),
            "stat_tier": "string",
            "is_legendary": "boolean",
            "generation": "int",
        }
    ),
    "star_calendar": Table(
        {
            "date_key": "int",
            "full_date": "date",
            "year": "int",
            "month": "int",
            "month_name": "string",
            "quarter": "int",
            "season": "string",
        }
    ),
    "star_usage_facts": Table(
        {
            "usage_key": "bigint",
            "usage_id": "bigint",
            "creature_key": "bigint",
            "date_key": "int",
            "format_name": "string",
            "usage_percentage": "decimal(8,4)",
            "rank_position": "int",
            "raw_count": "bigint",
            "viability_score": "double",
        }
    ),
}

_STAGING_TABLES = {
    "type_counts": Table({"type_name": "string", "creature_count": "bigint"}),
    "type_totals": Table(
        {
            "primary_type": "string",
            "format_name": "string",
            "max_usage": "decimal(8,4)",
            "creature_count": "bigint",
            "usage_total": "decimal(38,4)",
            "viability_count": "bigint",
            "viability_total": "decimal(38,2)",
            "stats_count": "bigint",
            "stats_total": "bigint",
        }
    ),
    "rejected_documents": Table(
        {
            "fetch_id": "bigint",
            "fetched_at": "timestamp_ntz",
            "requested_id": "bigint",
            "verdict": "string",
        },
        shard=_shard_by_fetch_month,
    ),
    "rejected_reports": Table(
        {
            "report_id": "bigint",
            "fetched_at": "timestamp_ntz",
            "file_path": "string",
            "verdict": "string",
        },
        shard=_shard_by_fetch_month,
    ),
    "report_manifest": Table(
        {
            "format_name": "string",
            "month_year": "string",
            "recency": "int",
            "fetch_count": "bigint",
            "stored_count": "bigint",
            "succeeded": "boolean",
            "latest_rows": "bigint",
        }
    ),
    "fetch_outcomes": Table(
        {
            "feed": "string",
            "fetch_number": "bigint",
            "fetch_date": "date",
            "is_success": "boolean",
            "is_absent": "boolean",
        },
        shard=_shard_by_fetch_day,
    ),
    "load_rates": Table(
        {
            "feed": "string",
            "fetch_date": "date",
            "attempted": "bigint",
            "succeeded": "bigint",
            "absent": "bigint",
            "success_percent": "double",
        }
    ),
}

_CREATURE_STATE_COLUMNS = {
    "creature_name": "string",
    "primary_type": "string",
    "secondary_type": "string",
    **dict.fromkeys(STATS, "double"),
}
_REPORT_COLUMNS = {
    "report_id": "bigint",
    "creature_name": "string",
    "format_name": "string",
    "month_year": "string",
    "fetched_at": "timestamp_ntz",
}

_HISTORY_TABLES = {
    "creature_states": Table(
        {
            "creature_id": "bigint",
            "fetch_id": "bigint",
            "fetched_at": "timestamp_ntz",
            **_CREATURE_STATE_COLUMNS,
        }
    ),
    "creature_history": Table(
        {
            "creature_id": "bigint",
            "version_number": "int",
            "fetch_id": "bigint",
            "valid_from": "timestamp_ntz",
            "valid_to": "timestamp_ntz",
            **_CREATURE_STATE_COLUMNS,
        }
    ),
    "reported_figures": Table(
        {
            **_REPORT_COLUMNS,
            "usage_percentage": "decimal(8,4)",
            "rank_position": "int",
            "raw_count": "bigint",
        },
        shard=_shard_by_report_month,
        bucket="format_name",
    ),
    "report_corrections": Table(
        {
            **_REPORT_COLUMNS,
            "old_usage": "decimal(8,4)",
            "new_usage": "decimal(8,4)",
            "old_rank": "int",
            "new_rank": "int",
            "old_count": "bigint",
            "new_count": "bigint",
        },
        shard=_shard_by_report_month,
        bucket="format_name",
    ),
}

TABLES: Mapping[str, Table] = {
    **_BASE_TABLES,
    **_LANDING_TABLES,
    **_DATA_MART_TABLES,
    **_STAR_SCHEMA_TABLES,
    **_STAGING_TABLES,
    **_HISTORY_TABLES,
}


def with_provenance(df: DataFrame, table_name: str) -> DataFrame:
    """Add any of the table's provenance columns that ``df`` lacks, as typed nulls."""
    provenance_cols = TABLES[table_name].provenance.items()
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in provenance_cols
        if name not in df.columns
    }
    return df.withColumns(missing_cols)
