"""Run a function on every micro-batch of a stream, with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.times import duration
from stocktide.storage.table import Progress


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, Progress], None],
    checkpoint: str,
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given.

    Spark commits a batch only after ``handler`` returns, and replays it after a failure.
    ``handler`` receives a progress marker to pass to its table writes, making them idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, {f"stream {query_id}": batch_id})

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=duration(interval))
    return writer.option("checkpointLocation", checkpoint).start()


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, Progress], None],
    checkpoint: str,
    max_batches: int | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data in a stream, or stop once ``max_batches`` are committed.

    The next run resumes any remaining backlog from the checkpoint.
    """
    batches_started = 0

    def is_over_limit() -> bool:
        return max_batches is not None and batches_started > max_batches

    def process_with_limit(batch_df: DataFrame, progress: Progress) -> None:
        nonlocal batches_started
        batches_started += 1
        if is_over_limit():
            # Stopping the query externally would interrupt a batch mid-write.
            raise InterruptedError(f"stopping as planned after {max_batches} batches")
        handler(batch_df, progress)

    try:
        start_batches(
            stream, process_with_limit, checkpoint, None, output_mode
        ).awaitTermination()
    except StreamingQueryException:
        if not is_over_limit():
            raise
