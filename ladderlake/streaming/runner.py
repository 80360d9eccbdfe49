"""Start streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladderlake.operators.scratch import scratch_scope
from ladderlake.session import defaults
from ladderlake.sources.warehouse import Warehouse

# Use RocksDB because state never expires and may not fit in memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes all available data and stops.

    The checkpoint is stored in the warehouse alongside the tables it tracks, so a restarted query
    resumes where it left off.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    with defaults(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
