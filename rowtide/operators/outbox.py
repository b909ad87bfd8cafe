"""Outbox operations on the event log: idempotent appends, publish tracking, replay and compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from rowtide.functions.columns import first_matching_label
from rowtide.functions.instants import Instant
from rowtide.model import CHANGE_ORDER, ROW_KEY_COLUMNS, has_key, is_delete
from rowtide.operators.envelope import serialize_message_value
from rowtide.scaling.ordered import OrderedGroups, annotate, group_and_order, position
from rowtide.scaling.reduce import earliest_per_group, latest_per_group

BATCH_SIZE = 50


def filter_new_events(
    log: DataFrame, events: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Deduplicate events by event id, keeping the first in ``order``, and drop those already in the log."""
    # Semi-join on the batch's ids first so that Spark can avoid shuffling the log when the batch is small.
    existing_ids = log.select("event_id").join(
        events.select("event_id").distinct(), "event_id", "left_semi"
    )
    return earliest_per_group(events, ["event_id"], order).join(
        existing_ids, "event_id", "left_anti"
    )


def append_events(
    log: DataFrame, events: DataFrame, last_id: int, order: Sequence[str], now: Instant
) -> DataFrame:
    """Build the log rows to append: one per new event id, with log ids after ``last_id`` assigned in ``order``."""
    ordered_events = group_and_order(
        filter_new_events(log, events, order), [], order, keys_like=events
    )
    return sequence_events(ordered_events.computed_once(), last_id, now)


def sequence_events(events: OrderedGroups, last_id: int, now: Instant) -> DataFrame:
    """Convert ordered events to unpublished log rows with consecutive ids after ``last_id``."""
    return events.annotate(id=position()).rows.withColumns(
        {
            "id": col("id") + last_id,
            "published": lit(False),
            "published_at": lit(None).cast("timestamp"),
            "created_at": lit(now),
        }
    )


def get_pending_events(log: DataFrame, limit: int = BATCH_SIZE) -> DataFrame:
    """Return the ``limit`` oldest unpublished log rows across all tables, with their ``batch_rank``."""
    batch = log.where(~col("published")).orderBy("id").limit(limit)
    return batch.withColumn("batch_rank", row_number().over(Window.orderBy("id")))


def build_publish_marks(log: DataFrame, attempts: DataFrame, sink: str) -> DataFrame:
    """Build a publish mark for each log row acknowledged by ``sink``, using its latest acknowledgement time."""
    acknowledged = (
        attempts.where((col("sink") == sink) & col("succeeded"))
        .groupBy("event_id")
        .agg(F.max("attempted_at").alias("published_at"))
    )
    return log.select("id", "event_id").join(acknowledged, "event_id")


def mark_published(log: DataFrame, publish_marks: DataFrame) -> DataFrame:
    """Apply ``(id, published_at)`` marks to the log, flagging newly published rows as ``newly_marked``."""
    is_marked = col("_marked_at").isNotNull()
    return (
        log.join(
            publish_marks.select("id", col("published_at").alias("_marked_at")),
            "id",
            "left",
        )
        .withColumn("newly_marked", is_marked & ~col("published"))
        .withColumn("published", is_marked | col("published"))
        .withColumn("published_at", coalesce("_marked_at", "published_at"))
        .drop("_marked_at")
    )


def to_keyed_messages(
    log: DataFrame, topic: str, n_partitions: int, emit_tombstones: bool = True
) -> DataFrame:
    """Build messages keyed by source row, in change order. Compacted topics need ``emit_tombstones`` for deletes.

    All changes to a row go to the same partition. ``position`` is the 1-based index within that partition.
    """
    key = coalesce(concat("table_name", lit(":"), "row_key"), "event_id")
    routed = log.withColumns(
        {"key": key, "partition": pmod(xxhash64(key), lit(n_partitions)).cast("int")}
    )
    return annotate(routed, ["partition"], CHANGE_ORDER, position=position()).select(
        lit(topic).alias("topic"),
        "key",
        when(~(is_delete() & lit(emit_tombstones)), serialize_message_value()).alias(
            "value"
        ),
        "event_id",
        "partition",
        "position",
    )


def replay(
    log: DataFrame,
    tables: Sequence[str] | None = None,
    id_range: tuple[int | None, int | None] = (None, None),
    time_range: tuple[Instant | None, Instant | None] = (None, None),
) -> DataFrame:
    """Select stored events to replay, published or not. Ranges are ``(start, end]``; None means unbounded."""
    if tables is not None:
        log = log.where(col("table_name").isin(*tables))
    for column, (start, end) in (("id", id_range), ("source_timestamp", time_range)):
        if start is not None:
            log = log.where(col(column) > lit(start))
        if end is not None:
            log = log.where(col(column) <= lit(end))
    return log


def compact(log: DataFrame, cutoff: Instant) -> DataFrame:
    """Drop published events superseded as of ``cutoff``, and label each remaining row with its retention reason.

    Every table's state at or after the cutoff is preserved. A key's final delete is also retained,
    because a late event could otherwise recreate the row.
    """
    is_recent = col("source_timestamp") > lit(cutoff)
    is_published = col("published")
    non_compactable = log.where(is_recent | ~is_published | ~has_key())
    latest_per_key = latest_per_group(
        log.where(~is_recent & has_key()), ROW_KEY_COLUMNS, CHANGE_ORDER
    ).where(is_published)
    reason = first_matching_label(
        [
            ("recent", is_recent),
            ("unpublished", ~is_published),
            ("no_key", ~has_key()),
            ("latest", lit(True)),
        ]
    )
    return non_compactable.unionByName(latest_per_key).withColumn(
        "kept_because", reason
    )
