"""Streaming document and report loaders, and a monitor of their success rates.

Each takes a ``passed_over`` callback that maps a landing table name to the rows its stream skips, such
as zero-byte files. These rows are unioned into every batch, which is safe because fetches are deduplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from ladderlake.functions.arithmetic import percent
from ladderlake.ingest.documents import ACCEPTED, decode_documents
from ladderlake.ingest.reports import IGNORED, STORED, parse_reports
from ladderlake.operators.merge import insert_if_absent, replace_rows
from ladderlake.operators.scratch import materialize
from ladderlake.plans.catalog import merge_documents
from ladderlake.plans.usage import merge_reports
from ladderlake.sources.warehouse import Warehouse
from ladderlake.streaming.runner import start_stream

SkippedFilesReader = Callable[[str], DataFrame] | None

_FEED_DATE_KEYS = ["feed", "fetch_date"]


def _union_skipped_files(
    batch_df: DataFrame, table: str, passed_over: SkippedFilesReader
) -> DataFrame:
    return batch_df.unionByName(passed_over(table)) if passed_over else batch_df


def follow_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    interval: str | None = None,
    passed_over: SkippedFilesReader = None,
) -> StreamingQuery:
    """Upsert each batch of documents into the catalog. Older documents never overwrite newer ones."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_documents(
            warehouse, _union_skipped_files(batch_df, "creature_docs", passed_over)
        )

    return start_stream(
        documents, warehouse, "documents", upsert_batch, interval=interval
    )


def follow_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    interval: str | None = None,
    passed_over: SkippedFilesReader = None,
) -> StreamingQuery:
    """Upsert each batch of reports into the usage table. Older reports never overwrite newer ones."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_reports(
            warehouse, _union_skipped_files(batch_df, "usage_reports", passed_over)
        )

    return start_stream(reports, warehouse, "reports", upsert_batch, interval=interval)


def follow_corrections(
    warehouse: Warehouse,
    reports: DataFrame,
    interval: str | None = None,
    passed_over: SkippedFilesReader = None,
) -> StreamingQuery:
    """Upsert reports like :func:`follow_reports`, and also update ``report_corrections``.

    A late report is inserted into the history in order, so it may also change or remove later corrections.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_reports(
            warehouse,
            _union_skipped_files(batch_df, "usage_reports", passed_over),
            log_corrections=True,
        )

    return start_stream(
        reports, warehouse, "corrections", upsert_batch, interval=interval
    )


def fetch_outcomes(documents: DataFrame, reports: DataFrame) -> DataFrame:
    """Return whether each document or report fetch succeeded. Accepts batch or streaming DataFrames."""

    def select_outcomes(
        parsed_df: DataFrame,
        feed: str,
        id_column: str,
        text_column: str,
        success_verdict: str,
    ) -> DataFrame:
        return parsed_df.select(
            lit(feed).alias("feed"),
            col(id_column).alias("fetch_number"),
            col("fetched_at").cast("date").alias("fetch_date"),
            (col("verdict") == success_verdict).alias("is_success"),
            col(text_column).isNull().alias("is_absent"),
        )

    attempted_reports = parse_reports(reports).filter(col("verdict") != IGNORED)
    return select_outcomes(
        decode_documents(documents), "documents", "fetch_id", "payload", ACCEPTED
    ).unionByName(
        select_outcomes(
            attempted_reports, "reports", "report_id", "report_text", STORED
        )
    )


def load_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate attempts and successes per feed and day. Expects one outcome per fetch."""
    attempted = count("*")
    succeeded = count_if("is_success")
    return outcomes.groupBy(_FEED_DATE_KEYS).agg(
        attempted.alias("attempted"),
        succeeded.alias("succeeded"),
        count_if("is_absent").alias("absent"),
        percent(succeeded, attempted).alias("success_percent"),
    )


def follow_load_rates(
    warehouse: Warehouse,
    documents: DataFrame,
    reports: DataFrame,
    interval: str | None = None,
    passed_over: SkippedFilesReader = None,
) -> StreamingQuery:
    """Incrementally update ``load_rates``.

    A duplicate can arrive arbitrarily late but has the original's fetch date, so the stream is stateless:
    each batch is deduplicated against ``fetch_outcomes`` for its dates, and only those dates are recomputed.
    """

    def update_rates(batch_df: DataFrame, _: int) -> None:
        if passed_over:
            batch_df = batch_df.unionByName(
                fetch_outcomes(
                    passed_over("creature_docs"), passed_over("usage_reports")
                )
            )
        new_outcomes = materialize(batch_df, "outcomes", warehouse.spark)
        affected_shards = warehouse.shards_touched({"fetch_outcomes": new_outcomes})
        existing_outcomes = warehouse.read_or_empty(
            "fetch_outcomes", affected_shards["fetch_outcomes"]
        )
        outcomes = insert_if_absent(
            existing_outcomes, new_outcomes, ["feed", "fetch_number"]
        )
        rates = replace_rows(
            warehouse.read_or_empty("load_rates"), load_rates(outcomes), _FEED_DATE_KEYS
        )
        warehouse.publish(
            {"fetch_outcomes": outcomes, "load_rates": rates}, affected_shards
        )

    return start_stream(
        fetch_outcomes(documents, reports),
        warehouse,
        "fetch_outcomes",
        update_rates,
        interval=interval,
    )
