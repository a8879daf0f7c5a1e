"""Helpers for starting streaming queries that are checkpointed alongside their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `write_batch`, resuming from `checkpoint_path`.

    With a trigger `interval` such as "5 minutes" the query keeps running; otherwise it stops once it has caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def with_batch_cache(write_batch: BatchWriter) -> BatchWriter:
    """Wrap `write_batch` to cache each micro-batch, avoiding recomputation when it is read more than once."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return write_cached_batch
