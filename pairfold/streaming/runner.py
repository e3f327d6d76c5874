"""Start streaming queries that store their checkpoint alongside their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_streaming_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` every `trigger_interval`, or if unset, process available data and stop.

    The last micro-batch is replayed after a failure, so `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{path}/_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
