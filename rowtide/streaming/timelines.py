"""Streaming jobs whose result for an event depends on the adjacent events in change order.

Events may arrive days late, so there is no watermark and nothing is dropped. Each batch is merged
with the surrounding stored events, and only the affected results are rewritten.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rowtide.model import CHANGE_ORDER, ROW_KEY_COLUMNS, has_key, is_delete
from rowtide.operators.changes import (
    classify_by_previous,
    get_surrounding_events,
    get_time_spans,
    with_previous_event,
)
from rowtide.scaling.ordered import annotate, next_row
from rowtide.scaling.reduce import latest_per_group
from rowtide.session import run_concurrently
from rowtide.storage.tables import TOMBSTONE_COLUMN, BatchTable, KeyedTable
from rowtide.storage.workspace import stage
from rowtide.streaming.runner import for_each_batch

_EVENT_SCHEMA = """
    id bigint, event_id string, table_name string, row_key string, source_timestamp timestamp,
    operation string, after_data string
"""
_KEY_BUCKETS = 16
_SPAN_COLUMNS = ("_from", "_to")


class _TimelineJob(ABC):
    """Stores every keyed event and passes each batch, with its surrounding events, to :meth:`_update`.

    An in-order event needs only the latest event for its key, which is stored separately. Older
    history is read only for keys with a late event, and only from the partitions containing those keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._events = BatchTable(
            spark, f"{path}/events", f"{_EVENT_SCHEMA}, key_bucket bigint"
        )
        self._newest = KeyedTable(
            spark, f"{path}/newest", _EVENT_SCHEMA, ROW_KEY_COLUMNS, snapshot_every=5
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, log: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the change log."""
        events = log.where(has_key()).select(*self._newest.schema.names)
        return for_each_batch(events, self.advance, self._checkpoint, trigger_interval)

    def advance(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        bucket = pmod(xxhash64(*ROW_KEY_COLUMNS), lit(_KEY_BUCKETS))
        batch = self._events.append(
            events.withColumn("key_bucket", bucket), batch_id, ["key_bucket"]
        ).drop("key_bucket")
        latest = stage(self._newest.read(batch_id, matching=get_time_spans(batch)))

        is_late = col("_from") <= col("source_timestamp")
        surrounding_events = latest.where(~is_late).drop(*_SPAN_COLUMNS)
        if late_buckets := [
            row[0] for row in latest.where(is_late).select(bucket).distinct().collect()
        ]:
            # Staging gives Spark size statistics for the few late keys, so it can join without shuffling the history.
            late_spans = stage(
                latest.where(is_late).select(*ROW_KEY_COLUMNS, *_SPAN_COLUMNS)
            )
            history = (
                self._events.read(before=batch_id)
                .where(col("key_bucket").isin(late_buckets))
                .drop("key_bucket")
            )
            late_key_history = stage(
                history.join(late_spans, list(ROW_KEY_COLUMNS), "left_semi")
            )
            surrounding_events = stage(
                surrounding_events.unionByName(
                    get_surrounding_events(late_key_history, late_spans)
                )
            )

        combined = batch.withColumn("is_new", lit(True)).unionByName(
            surrounding_events.withColumn("is_new", lit(False))
        )
        updated_latest = latest_per_group(
            batch.unionByName(latest.drop(*_SPAN_COLUMNS)),
            ROW_KEY_COLUMNS,
            CHANGE_ORDER,
        )
        writes = [
            partial(self._update, combined, batch_id),
            partial(self._newest.upsert, updated_latest, batch_id),
        ]
        run_concurrently(batch.sparkSession, writes)

    @abstractmethod
    def _update(self, events: DataFrame, batch_id: int) -> None:
        """Write the results affected by the events flagged ``is_new``.

        ``events`` is backed by materialized files, so scanning it again causes no recomputation.
        """


class ChangeClassifier(_TimelineJob):
    """Classifies each event as an insert, update or delete and adds its before image. A late event corrects its successor."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{_EVENT_SCHEMA}, previous_id bigint, before_data string"
        self._classified = KeyedTable(
            spark, f"{path}/classified", schema, ["id"], keeps_growing=True
        )

    def read(self, *columns: str) -> DataFrame:
        """Return one row per event seen so far, reading only ``columns`` if any are given."""
        return self._classified.read(columns=columns)

    def _update(self, events: DataFrame, batch_id: int) -> None:
        affected = with_previous_event(events, "is_new").where(
            col("is_new") | col("previous.is_new")
        )
        self._classified.upsert(
            classify_by_previous(affected).withColumn(
                "previous_id", col("previous.id")
            ),
            batch_id,
        )


class RowHistory(_TimelineJob):
    """Maintains every row version with its validity interval (SCD Type 2). A late event splits an interval."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = """
            table_name string, row_key string, valid_from timestamp, valid_to timestamp,
            event_id string, after_data string, ended_by_delete boolean
        """
        self._versions = KeyedTable(
            spark,
            f"{path}/history",
            schema,
            [*ROW_KEY_COLUMNS, "valid_from"],
            keeps_growing=True,
        )

    def read(self) -> DataFrame:
        """Return one row per version. Among events with the same key and timestamp, only the last is used."""
        return self._versions.read()

    def _update(self, events: DataFrame, batch_id: int) -> None:
        deduplicated = latest_per_group(
            events, [*ROW_KEY_COLUMNS, "source_timestamp"], ["id"]
        )
        next_event = next_row("source_timestamp", "operation", "is_new")
        # Detect hot keys from the key columns of the stored events, so the images are scanned only once.
        with_next = annotate(
            deduplicated,
            ROW_KEY_COLUMNS,
            CHANGE_ORDER,
            keys_like=events,
            next=next_event,
        )
        versions = with_next.where(col("is_new") | col("next.is_new")).withColumns(
            {
                "valid_from": col("source_timestamp"),
                "valid_to": col("next.source_timestamp"),
                "ended_by_delete": is_delete("next.operation").eqNullSafe(True),
                # A delete creates no version, and retracts any created by an earlier event with the same timestamp.
                TOMBSTONE_COLUMN: is_delete(),
            }
        )
        self._versions.upsert(versions, batch_id)
