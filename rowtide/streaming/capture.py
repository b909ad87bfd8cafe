"""Streaming queries that capture changes into the event log and deliver them to sinks."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.jobs.intake import EventIngestor
from rowtide.jobs.poller import Poller
from rowtide.jobs.relay import Relay
from rowtide.operators.offsets import compute_high_watermarks
from rowtide.operators.polling import poll_changes, to_events
from rowtide.sources.table import SourceTable
from rowtide.storage.folders import encode_folder_name
from rowtide.storage.workspace import stage
from rowtide.streaming.runner import for_each_batch


def capture_stream(
    rows: DataFrame,
    table: SourceTable,
    poller: Poller,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends source rows to the poller's log and commits the offset after each micro-batch.

    Read progress is tracked by the streaming checkpoint rather than the offset, so rows are not
    dropped when an earlier batch had the same or a later watermark.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        now = poller.clock()
        events = stage(to_events(batch_df, table, now))
        poller.log.append(events, now)
        poller.offsets.advance(compute_high_watermarks(events), now)

    return for_each_batch(
        poll_changes(rows, table, None), process_batch, checkpoint, every
    )


def ingest_stream(
    envelopes: DataFrame,
    intake: EventIngestor,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that ingests envelopes, deduplicating by ID against the entire log with no time limit."""
    return for_each_batch(
        envelopes,
        lambda batch_df, _batch_id: intake.accept(batch_df),
        checkpoint,
        every,
    )


def relay_stream(
    log: DataFrame, relay: Relay, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that delivers log rows to one sink with at-least-once semantics."""
    return for_each_batch(
        relay.candidates(log),
        lambda batch_df, _batch_id: relay.deliver(batch_df),
        checkpoint,
        every,
    )


def fan_out_stream(
    log: DataFrame,
    relays: Mapping[str, Relay],
    checkpoint_root: str,
    every: timedelta | None = None,
) -> dict[str, StreamingQuery]:
    """Start one query per sink, each with its own checkpoint and publish markers to isolate failures."""
    return {
        sink_name: relay_stream(
            log, relay, f"{checkpoint_root}/{encode_folder_name(sink_name)}", every
        )
        for sink_name, relay in relays.items()
    }
