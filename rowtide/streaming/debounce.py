"""Sessionization of rapid changes to the same row."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.instants import floor_to, add_duration
from rowtide.model import CHANGE_ORDER, ROW_KEY_COLUMNS, has_key
from rowtide.storage.tables import TOMBSTONE_COLUMN, KeyedTable
from rowtide.storage.workspace import stage
from rowtide.streaming.runner import for_each_batch

_SESSION_SCHEMA = """
    table_name string, row_key string, burst_start timestamp, n_events bigint,
    last struct<source_timestamp: timestamp, id: bigint, event_id: string, operation: string>
"""


class ChangeSessionizer:
    """Groups a row's changes that are at most ``gap`` apart into sessions, tracking the last change of each.

    Spark's session windows either need a watermark, which drops late events, or rewrite all sessions
    in every batch. Here a late event extends or merges the stored sessions within ``gap`` of it.

    Changes in the same time bucket of length ``gap`` always share a session and are pre-aggregated.
    Even for a hot key, the window function then sees at most two partial sessions per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta):
        self._bursts = KeyedTable(
            spark,
            f"{path}/bursts",
            _SESSION_SCHEMA,
            [*ROW_KEY_COLUMNS, "burst_start"],
            found_by=ROW_KEY_COLUMNS,
        )
        self._checkpoint = f"{path}/checkpoint"
        self._gap = gap

    def start(
        self, log: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the change log."""
        events = log.where(has_key()).select(
            *ROW_KEY_COLUMNS, *CHANGE_ORDER, "event_id", "operation"
        )
        return for_each_batch(events, self.advance, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that may still be open."""
        return self._bursts.read().select(
            *ROW_KEY_COLUMNS,
            "burst_start",
            _session_end().alias("burst_end"),
            "n_events",
            col("last.event_id").alias("last_event_id"),
            col("last.operation").alias("last_operation"),
        )

    def advance(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        time_buckets = events.groupBy(
            *ROW_KEY_COLUMNS, floor_to("source_timestamp", self._gap).alias("period")
        )
        partial_sessions = stage(
            time_buckets.agg(
                F.min("source_timestamp").alias("burst_start"),
                count("*").alias("n_events"),
                F.max(struct(*CHANGE_ORDER, "event_id", "operation")).alias("last"),
            ).drop("period")
        )
        # Limit the window's input to stored sessions within one gap of the time range of each key's new events.
        bounds = partial_sessions.groupBy(*ROW_KEY_COLUMNS).agg(
            add_duration(F.min("burst_start"), -self._gap).alias("_from"),
            add_duration(F.max(_session_end()), self._gap).alias("_to"),
        )
        stored = self._bursts.read(
            before=batch_id, matching=partial_sessions.select(*ROW_KEY_COLUMNS)
        ).join(bounds, list(ROW_KEY_COLUMNS))
        stored = stored.where(
            (_session_end() >= col("_from")) & (col("burst_start") <= col("_to"))
        ).drop("_from", "_to")
        combined = partial_sessions.withColumn("is_new", lit(True)).unionByName(
            stored.withColumn("is_new", lit(False))
        )
        self._bursts.upsert(self._merged(combined), batch_id)

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the sessions with new events, plus a tombstone for each stored session merged into one of them."""
        window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("burst_start", "is_new")
        merge_cutoff = add_duration(
            F.max(_session_end()).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            self._gap,
        )
        session_start = when(
            col("reach").isNull() | (col("burst_start") > col("reach")),
            col("burst_start"),
        )
        sessionized = partial_sessions.withColumn("reach", merge_cutoff).withColumn(
            "opened_at", F.max(session_start).over(window)
        )
        sessions = sessionized.groupBy(
            *ROW_KEY_COLUMNS, col("opened_at").alias("burst_start")
        ).agg(
            F.sum("n_events").alias("n_events"),
            F.max("last").alias("last"),
            bool_or("is_new").alias("is_new"),
        )
        superseded = sessionized.where(
            ~col("is_new") & (col("burst_start") > col("opened_at"))
        )
        changed = sessions.where("is_new").unionByName(
            superseded.select(*sessions.columns)
        )
        return changed.withColumn(TOMBSTONE_COLUMN, ~col("is_new"))


def _session_end() -> Column:
    return col("last.source_timestamp")
