"""Live metrics and alerts on the change stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.instants import HOUR, MINUTE, add_duration
from rowtide.operators.monitoring import compute_sliding_metrics
from rowtide.session import SHUFFLE_PARTITIONS_CONF, setting
from rowtide.storage.tables import BatchTable, KeyedTable
from rowtide.streaming.runner import for_each_batch


class StreamingMetrics:
    """Maintains a table of sliding-window metrics, upserting the windows that each batch changes.

    Spark's state store keeps one small row per table and window. There is no watermark, so
    late events are always counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
        lag_threshold: timedelta = MINUTE,
        alert_percent: int = 10,
    ):
        schema = """
            table_name string, window_start timestamp,
            n_events bigint, n_deletes bigint, max_lag_us bigint, n_slow bigint, is_alert boolean
        """
        self._windows = KeyedTable(
            spark, f"{path}/windows", schema, ["table_name", "window_start"]
        )
        self._checkpoint = f"{path}/checkpoint"
        self._settings = (length, slide, lag_threshold, alert_percent)

    def start(
        self, log: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the change log."""
        spark = log.sparkSession
        metrics = compute_sliding_metrics(log, *self._settings)
        # Every shuffle partition becomes a state store that commits in every batch, so cap them at one per core.
        num_partitions = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
            spark.sparkContext.defaultParallelism,
        )
        with setting(spark, SHUFFLE_PARTITIONS_CONF, str(num_partitions)):
            return for_each_batch(
                metrics,
                self._store,
                self._checkpoint,
                trigger_interval,
                output_mode="update",
            )

    def read(self) -> DataFrame:
        """Return one row per table and non-empty window."""
        return self._windows.read()

    def _store(self, windows: DataFrame, _batch_id: int) -> None:
        # Rewrite a replayed batch rather than skip it: Spark commits its state only when the batch is evaluated.
        self._windows.upsert(windows)


class AckTimeoutMonitor:
    """Reports events that ``sink`` did not acknowledge by their deadline, ``created_at`` plus ``within``.

    Spark's stream-stream join drops rows behind the watermark and never reports the last events of
    a finite input. Here events stay pending until :meth:`close`, so results do not depend on arrival order.
    If delivery attempts are known to be out of order by at most ``max_lateness``, each timeout is
    emitted as soon as the attempt timestamps have advanced that far past its deadline.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sink: str,
        within: timedelta,
        max_lateness: timedelta | None = None,
    ):
        self._sink = sink
        self._within = within
        self._disorder = max_lateness
        event_schema = "event_id string, row_key string, created_at timestamp"
        attempt_schema = "attempt_id bigint, attempted_at timestamp, succeeded boolean"
        self._received = BatchTable(
            spark, f"{path}/received", f"{event_schema}, {attempt_schema}"
        )
        self._waiting = BatchTable(spark, f"{path}/waiting", event_schema)
        self._timeouts = BatchTable(
            spark,
            f"{path}/timeouts",
            "event_id string, row_key string, deadline timestamp, n_failures bigint",
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self,
        log: DataFrame,
        attempts: DataFrame,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the log events to monitor and the delivery attempts."""
        combined = log.unionByName(
            attempts.where(col("sink") == self._sink), allowMissingColumns=True
        )
        return for_each_batch(
            combined.select(*self._received.schema.names),
            self.advance,
            self._checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per timeout so far, with the number of failed attempts before the deadline."""
        return self._timeouts.read()

    def advance(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of events and attempts."""
        batch = self._received.append(df, batch_id)
        if self._disorder is None:
            return
        pending = self._undecided(before=batch_id)
        watermark = add_duration(
            _collect_timestamp_literal(batch, F.max("attempted_at")), -self._disorder
        )
        is_due = (self._deadline() < watermark).eqNullSafe(True)
        self._timeouts.append(self._missed(pending.where(is_due)), batch_id)
        self._waiting.append(pending.where(~is_due), batch_id)

    def close(self) -> None:
        """Check all pending events for timeouts. Call only once both inputs have permanently ended."""
        batch_id = self._received.next_number()
        self._timeouts.append(self._missed(self._undecided(before=batch_id)), batch_id)

    def _undecided(self, before: int) -> DataFrame:
        """Return the events left pending by the last check prior to batch ``before``, plus all received since."""
        last_checked_batch = max(self._waiting.numbers(before), default=-1)
        unchecked = self._received.batches(
            [
                batch_id
                for batch_id in self._received.numbers()
                if batch_id > last_checked_batch
            ]
        )
        events = unchecked.where(col("created_at").isNotNull()).select(
            *self._waiting.schema.names
        )
        return self._waiting.newest(before).unionByName(events)

    def _deadline(self) -> Column:
        return add_duration("created_at", self._within)

    def _missed(self, events: DataFrame) -> DataFrame:
        """Return the ``events`` not delivered by their deadline. Attempts older than the earliest event are not read."""
        min_created_at = _collect_timestamp_literal(events, F.min("created_at"))
        attempts = (
            self._received.read()
            .where(col("attempted_at") >= min_created_at)
            .drop("row_key", "created_at")
        )
        is_on_time = col("attempted_at").between(col("created_at"), self._deadline())
        # Use an inner join of two scans so that AQE can split the skewed partition of an event with many attempts.
        on_time_attempts = events.join(attempts, "event_id").where(is_on_time)
        return (
            events.unionByName(on_time_attempts, allowMissingColumns=True)
            .groupBy("event_id", "row_key", self._deadline().alias("deadline"))
            .agg(
                count_if("succeeded").alias("n_successes"),
                count_distinct("attempt_id").alias("n_failures"),
            )
            .where(col("n_successes") == 0)
        )


def _collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Collect a timestamp aggregate of ``df`` and return it as a literal, which is null if ``df`` is empty."""
    return timestamp_micros(
        lit(df.agg(unix_micros(aggregate)).first()[0]).cast("bigint")
    )
