"""Helpers for running streaming jobs with ``foreachBatch``."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.instants import to_micros
from rowtide.sources.chunks import ChunkedFeed
from rowtide.storage.workspace import temporary_stages


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its id.

    The query triggers every ``trigger_interval``. Without one, it processes the available input and stops.

    If ``process_batch`` raises, the query stops. When restarted with the same ``checkpoint``, it replays
    that batch with the same rows and id.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": f"{to_micros(trigger_interval)} microseconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_with_cleanup).start()


def backfill(start_query: Callable[..., StreamingQuery], *feeds: ChunkedFeed) -> None:
    """Run a streaming job over stored tables, resuming it from its checkpoint for each chunk.

    ``start_query`` takes one stream per feed and starts a query that stops after processing the available input.
    """
    while any([feed.release() for feed in feeds]):
        start_query(*(feed.stream() for feed in feeds)).awaitTermination()
