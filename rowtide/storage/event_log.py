"""The durable event log, which also serves as the outbox, and its per-sink publish markers."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from rowtide.functions.instants import DAY, Instant, to_micros, count_whole_periods
from rowtide.model import LOG_SCHEMA
from rowtide.operators.outbox import append_events, mark_published
from rowtide.scaling.reduce import latest_per_group
from rowtide.storage.folders import encode_folder_name
from rowtide.storage.journal import Journal, MaxStats
from rowtide.storage.tables import BATCH_COLUMN
from rowtide.storage.workspace import temporary_stages

# Polled events have no arrival order, so log IDs are assigned in source timestamp order.
CAPTURE_ORDER = ("source_timestamp", "event_id")

# Within a batch, files are partitioned by a hash of the table name and by source timestamp period.
_PARTITION_COLUMNS = ("table_bucket", "source_period")
_TABLE_BUCKETS = 64
_PARTITION_PERIOD = 28 * DAY


class Marks:
    """Tracks which log rows were published to one sink, and when. Marking a row again replaces its timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(
            spark,
            path,
            "id bigint, event_id string, published_at timestamp",
            _compute_max_id,
        )

    def add(self, markers: DataFrame) -> None:
        """Atomically append publish markers ``(id, event_id, published_at)``."""
        self._journal.append(markers)

    def read(self) -> DataFrame:
        """Return the latest marker for each published log row."""
        return latest_per_group(
            self._journal.batches(self._journal.numbers()), ["id"], [BATCH_COLUMN]
        ).drop(BATCH_COLUMN)

    def unmarked(self, log_df: DataFrame) -> DataFrame:
        """Return the rows of ``log_df`` with no publish marker. Markers below its minimum ID are not read."""
        if not self._journal.numbers():
            return log_df
        min_id = log_df.agg(F.min("id")).first()[0]
        if min_id is None:
            return log_df.limit(0)
        in_id_range = col("id") >= min_id
        markers = self._journal.batches(self._journal.reaching({"id": min_id}))
        return log_df.where(in_id_range).join(
            markers.where(in_id_range), "id", "left_anti"
        )


class EventLog:
    """An append-only log with one row per event ID. Supports one writer at a time.

    Rows are immutable; publish markers are stored separately for each sink. ``inherited`` is an
    existing log to extend: reads include its rows, but only newly appended rows are written.
    ``position`` is the DDL for extra columns, such as an event's offset in its source feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inherited: DataFrame | None = None,
        position: str = "",
    ):
        self.spark = spark
        self.path = path
        self._inherited = inherited
        column_defs = filter(
            None,
            [LOG_SCHEMA, position, *(f"{name} bigint" for name in _PARTITION_COLUMNS)],
        )
        self._rows = Journal(
            spark,
            f"{path}/events",
            ", ".join(column_defs),
            _compute_max_id_and_timestamps,
        )

    def create(self) -> None:
        """Create the log directory if it does not exist."""
        self._rows.create()

    def n_batches(self) -> int:
        """Return the number of batches appended to this log."""
        return self._rows.next_number()

    def appended(self, batch_numbers: range | None = None) -> DataFrame:
        """Return the rows appended in the given batches (all by default), excluding inherited rows."""
        return self._rows.batches(
            self._rows.numbers() if batch_numbers is None else batch_numbers
        ).drop(BATCH_COLUMN, *_PARTITION_COLUMNS)

    def stored(self, batch_numbers: range | None = None) -> DataFrame:
        """Return the inherited and :meth:`appended` rows as stored, without applying later publish markers."""
        return self._with_inherited(self.appended(batch_numbers))

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the existing and future rows appended to this log."""
        return self._rows.stream(max_bytes_per_batch).drop(*_PARTITION_COLUMNS)

    def marks(self, sink: str) -> Marks:
        """Return the publish markers for a sink."""
        return Marks(self.spark, f"{self.path}/marks/{encode_folder_name(sink)}")

    def read(self, sink: str) -> DataFrame:
        """Return all rows with the current ``published`` and ``published_at`` values for a sink."""
        return mark_published(self.stored(), self.marks(sink).read())

    def append(
        self,
        events: DataFrame,
        now: Instant,
        order: Sequence[str] = CAPTURE_ORDER,
        content_ids: bool = True,
    ) -> DataFrame:
        """Atomically append events with new event IDs, assigning log IDs in ``order``. Returns the new log rows.

        ``events`` is read several times, so stage it if it is expensive or nondeterministic. With
        ``content_ids``, equal IDs imply the same table and source timestamp, so deduplication scans only
        the matching partitions. Externally assigned IDs are checked against the entire log.
        """
        existing_df = self._overlapping(events) if content_ids else self.stored()
        with temporary_stages(self.spark):
            return self._store(
                append_events(existing_df, events, self.last_id(), order, now)
            )

    def restore(self, rows: DataFrame) -> None:
        """Populate an unused log from another, such as an archive, preserving IDs and publish status."""
        if self._inherited is not None or self.n_batches():
            raise ValueError(f"the log at {self.path} is already in use")
        self._store(rows)

    def last_id(self) -> int:
        """Return the maximum ID in the log, or 0 if it is empty."""
        max_stats = self._rows.peaks()
        return max_stats["id"] if "id" in max_stats else self._last_inherited_id

    @cached_property
    def _last_inherited_id(self) -> int:
        return (
            0
            if self._inherited is None
            else _compute_max_id(self._inherited).get("id", 0)
        )

    def _with_inherited(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._inherited is None
            else rows.unionByName(self._inherited, allowMissingColumns=True)
        )

    def _store(self, rows: DataFrame) -> DataFrame:
        period = count_whole_periods(unix_micros("source_timestamp"), _PARTITION_PERIOD)
        bucketed_df = rows.withColumns(
            {"table_bucket": _table_bucket(), "source_period": period}
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            *_PARTITION_COLUMNS, "table_name", "id"
        )
        return self._rows.append(sorted_df, partition_by=_PARTITION_COLUMNS).drop(
            *_PARTITION_COLUMNS
        )

    def _overlapping(self, events: DataFrame) -> DataFrame:
        """Return log rows in the time range and table buckets of ``events``. A poll of new changes scans no batches."""
        source_micros = unix_micros("source_timestamp")
        agg_exprs = (
            F.min(source_micros),
            F.max(source_micros),
            bool_or(source_micros.isNull()),
        )
        bucket_stats = events.groupBy(_table_bucket()).agg(*agg_exprs).collect()
        if not bucket_stats:
            return self.appended(range(0))
        buckets, starts, ends, has_null_timestamps = zip(*bucket_stats)
        if any(has_null_timestamps):
            return self.stored()
        min_micros, max_micros = min(starts), max(ends)
        batch_numbers = self._rows.reaching(
            {f"time_{bucket}": start for bucket, start in zip(buckets, starts)}
        )
        in_period_range = col("source_period").between(
            min_micros // to_micros(_PARTITION_PERIOD),
            max_micros // to_micros(_PARTITION_PERIOD),
        )
        pruned_df = self._rows.batches(batch_numbers).where(
            col("table_bucket").isin(*buckets) & in_period_range
        )
        in_time_range = col("source_timestamp").between(
            *(timestamp_micros(lit(bound)) for bound in (min_micros, max_micros))
        )
        return self._with_inherited(pruned_df).where(in_time_range)


def _table_bucket() -> Column:
    return pmod(xxhash64("table_name"), lit(_TABLE_BUCKETS))


def _compute_max_id(rows: DataFrame) -> MaxStats:
    max_id = rows.agg(F.max("id")).first()[0]
    return {} if max_id is None else {"id": max_id}


def _compute_max_id_and_timestamps(rows: DataFrame) -> MaxStats:
    bucket_stats = (
        rows.groupBy("table_bucket")
        .agg(F.max(unix_micros("source_timestamp")), F.max("id"))
        .collect()
    )
    max_timestamps = {
        f"time_{bucket}": max_micros
        for bucket, max_micros, _ in bucket_stats
        if max_micros is not None
    }
    return (
        {"id": max(max_id for *_, max_id in bucket_stats), **max_timestamps}
        if bucket_stats
        else {}
    )
