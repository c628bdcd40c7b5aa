"""Runner for streaming queries that merge micro-batches into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridcast import scratch
from gridcast.warehouse import Warehouse


def start(
    stream: DataFrame,
    state: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``state``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the data available at startup and terminates. A micro-batch is recomputed each time it is used, so
    materialize it first if it involves more than a scan.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(state.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.trigger(**trigger)
        .foreachBatch(process_in_scratch_scope)
        .option("checkpointLocation", f"{state.folder}/checkpoint")
        .start()
    )
