"""Streaming jobs that update type scores and usage trends as usage rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladderlake.marts import trends, type_scores
from ladderlake.operators.merge import replace_rows
from ladderlake.operators.scratch import materialize
from ladderlake.plans.trends import apply_trend_changes
from ladderlake.sources.warehouse import Warehouse
from ladderlake.streaming.runner import start_stream

_LAST_BATCH_KEY = "type_totals.last_batch"


def follow_type_scores(
    warehouse: Warehouse,
    usage: DataFrame,
    dimension: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``type_scores`` against a static creature dimension.

    Each micro-batch is joined in batch mode, where Spark can split skewed name keys, and added to the
    running ``type_totals``. The batch ID is committed with the totals, so replays aren't double-counted.
    """
    profiles = materialize(type_scores.type_profiles(dimension), "profiles")

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.mark(_LAST_BATCH_KEY) == batch_id:
            return
        batch_totals = type_scores.type_totals(batch_df, profiles)
        totals = type_scores.add_totals(
            warehouse.read_or_empty("type_totals"), batch_totals
        )
        totals = materialize(totals, "totals")
        tables = {
            "type_totals": totals,
            "type_scores": type_scores.scores_from_totals(totals),
        }
        warehouse.publish(tables, marks={_LAST_BATCH_KEY: batch_id})

    # Column pruning inside foreachBatch isn't pushed down to the source, so select the columns here.
    projected_usage = usage.select(
        *trends.SERIES_KEYS, "usage_percentage", "rank_position"
    )
    return start_stream(
        projected_usage, warehouse, "type_scores", update_scores, interval=interval
    )


def follow_usage_trends(
    warehouse: Warehouse, usage: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``usage_trends``.

    Monthly means are kept in streaming state. When a mean changes, the month-over-month changes of
    its series are recomputed, so a late row also updates the following month.
    """

    def update_trends(updated_means: DataFrame, _: int) -> None:
        updated_means = materialize(updated_means, "means", warehouse.spark)
        existing_trends = trends.filter_by_series(
            warehouse.read_or_empty("usage_trends"), updated_means
        )
        means = replace_rows(
            existing_trends.select(updated_means.columns),
            updated_means,
            trends.TREND_KEYS,
        )
        apply_trend_changes(warehouse, existing_trends, trends.with_changes(means))

    means = trends.monthly_means(trends.top_ranked_usage(usage))
    return start_stream(
        means, warehouse, "usage_trends", update_trends, "update", interval
    )
