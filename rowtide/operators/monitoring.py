"""Volume, lag, backlog and freshness metrics for the change stream.

Events are first aggregated into time buckets, so the window partitions here grow with the length
of the reporting period rather than the number of events.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    median,
    sequence,
    struct,
    when,
)

from rowtide.functions.instants import (
    HOUR,
    SECOND,
    Instant,
    floor_to,
    is_weekend,
    to_micros,
    micros_between,
    add_duration,
    utc_hour_of_day,
    count_whole_periods,
)
from rowtide.model import is_delete
from rowtide.scaling.ordered import annotate, max_before


def capture_lag() -> Column:
    """Return the microseconds from a change to its capture; negative if the source clock runs ahead."""
    return micros_between("source_timestamp", "ingest_timestamp")


def publish_lag() -> Column:
    """Return the microseconds from capture to publication; null if unpublished or ``published_at`` is null."""
    return when(col("published"), micros_between("ingest_timestamp", "published_at"))


def compute_lag_metrics(log: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Compute event count, backlog, capture lag and publish lag per table, operation and event-time period."""
    return log.groupBy(
        "table_name",
        "operation",
        floor_to("source_timestamp", period).alias("period_start"),
    ).agg(
        count("*").alias("n_events"),
        count_if(~col("published")).alias("n_backlog"),
        avg(capture_lag()).alias("avg_capture_us"),
        F.max(capture_lag()).alias("max_capture_us"),
        avg(publish_lag()).alias("avg_publish_us"),
        F.max(publish_lag()).alias("max_publish_us"),
    )


def compute_sliding_metrics(
    log: DataFrame,
    window_duration: timedelta,
    slide_duration: timedelta,
    lag_threshold: timedelta,
    alert_percent: int,
) -> DataFrame:
    """Compute throughput and capture lag per table and sliding event-time window, in batch or streaming mode.

    ``is_alert`` is set if capture lag exceeds ``lag_threshold`` for more than ``alert_percent`` of a window's events.
    """
    window = F.window(
        "source_timestamp",
        f"{to_micros(window_duration)} microseconds",
        f"{to_micros(slide_duration)} microseconds",
    )
    counts = log.groupBy("table_name", window).agg(
        count("*").alias("n_events"),
        count_if(is_delete()).alias("n_deletes"),
        F.max(capture_lag()).alias("max_lag_us"),
        count_if(capture_lag() > to_micros(lag_threshold)).alias("n_slow"),
    )
    return (
        counts.withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
        .withColumn("is_alert", 100 * col("n_slow") > alert_percent * col("n_events"))
    )


def compute_backlog_over_time(
    log: DataFrame, start: datetime, end: datetime, step: timedelta = HOUR
) -> DataFrame:
    """Sample each table's backlog size and oldest pending time every ``step`` from ``start`` through ``end``.

    Each event contributes +1 at the first tick where it is pending and -1 at the first where it no
    longer is, so the cost per event does not depend on how long it stays in the backlog.
    """
    n_ticks = (end - start) // step + 1

    def ceil_to_tick(timestamp_col: str) -> Column:
        ticks = -count_whole_periods(micros_between(timestamp_col, lit(start)), step)
        return least(greatest(ticks, lit(0)), lit(n_ticks))

    def make_delta(tick: Column, sign: Column, created_at: Column) -> Column:
        return struct(
            tick.cast("bigint").alias("tick"),
            sign.alias("sign"),
            created_at.cast("timestamp").alias("since"),
        )

    enqueue_tick = ceil_to_tick("created_at")
    # A published event with a null published_at maps to tick 0, so it never counts as pending.
    dequeue_tick = when(col("published"), ceil_to_tick("published_at")).otherwise(
        n_ticks
    )
    event_deltas = when(
        enqueue_tick < dequeue_tick,
        array(
            make_delta(enqueue_tick, lit(1), lit(None)),
            make_delta(dequeue_tick, lit(-1), col("created_at")),
        ),
    ).otherwise(array())
    initial_delta = make_delta(lit(0), lit(0), lit(None))
    tick_deltas = (
        log.select("table_name", inline(array_append(event_deltas, initial_delta)))
        .groupBy("table_name", "tick")
        .agg(F.sum("sign").alias("delta"), F.min("since").alias("since"))
    )
    running_window = Window.partitionBy("table_name").orderBy("tick")
    later_ticks_window = (
        Window.partitionBy("table_name")
        .orderBy(desc("tick"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backlog = tick_deltas.withColumns(
        {
            "n_waiting": F.sum("delta").over(running_window),
            "next_change": lead("tick", default=n_ticks).over(running_window),
            # A non-empty backlog always includes the oldest of the events dequeued at later ticks.
            "oldest": F.min("since").over(later_ticks_window),
        }
    )
    return (
        backlog.where(col("tick") < n_ticks)
        .withColumn("tick", explode(sequence("tick", col("next_change") - 1)))
        .select(
            "table_name",
            add_duration(lit(start), step, col("tick")).alias("measured_at"),
            "n_waiting",
            when(col("n_waiting") > 0, col("oldest")).alias("oldest_created_at"),
        )
    )


def compute_lateness_profile(
    log: DataFrame, lookbacks: Sequence[timedelta]
) -> DataFrame:
    """Count the late events per table that each lookback would have missed.

    Lateness is how far an event's source timestamp is behind the high watermark of earlier log rows.
    """
    events = log.select("table_name", "id", "source_timestamp")
    with_watermark = annotate(
        events, ["table_name"], ["id"], watermark=max_before("source_timestamp")
    )
    lateness = greatest(micros_between("source_timestamp", "watermark"), lit(0))
    late_counts = [
        struct(
            lit(lookback // SECOND).alias("lookback_seconds"),
            count_if(lateness > to_micros(lookback)).alias("n_too_late"),
        )
        for lookback in lookbacks
    ]
    table_stats = with_watermark.groupBy("table_name").agg(
        count("*").alias("n_events"),
        F.max(lateness).alias("max_lateness_us"),
        array(*late_counts).alias("misses"),
    )
    return table_stats.select("*", inline("misses")).select(
        "table_name", "lookback_seconds", "n_events", "n_too_late", "max_lateness_us"
    )


def detect_capture_gaps(
    log: DataFrame, checked_at: Instant, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find each table's capture gaps longer than ``gap_threshold``, up to ``checked_at``.

    Such a gap cannot fit in a ``gap_threshold``-sized bucket, so each bucket's first and last capture suffice.
    """
    buckets = (
        log.where(col("ingest_timestamp") <= lit(checked_at))
        .groupBy("table_name", floor_to("ingest_timestamp", gap_threshold))
        .agg(
            F.min("ingest_timestamp").alias("first"),
            F.max("ingest_timestamp").alias("silent_from"),
        )
    )
    return (
        buckets.withColumn(
            "resumed_at",
            lead("first").over(Window.partitionBy("table_name").orderBy("first")),
        )
        .withColumn(
            "silence_us",
            micros_between("silent_from", coalesce("resumed_at", lit(checked_at))),
        )
        .where(col("silence_us") > to_micros(gap_threshold))
        .select("table_name", "silent_from", "resumed_at", "silence_us")
    )


def compute_hourly_volume(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count events per logged table and event-time hour in ``[start, end)``, filling empty hours with 0."""
    hour = col("hour_start")
    counts = (
        log.where((col("source_timestamp") >= start) & (col("source_timestamp") < end))
        .groupBy("table_name", floor_to("source_timestamp", HOUR).alias("hour_start"))
        .agg(count("*").alias("n_events"))
    )
    time_spine = (
        log.select("table_name")
        .distinct()
        .withColumn(
            "hour_start", explode(sequence(lit(0), lit((end - start) // HOUR - 1)))
        )
        .withColumn("hour_start", add_duration(lit(start), HOUR, hour))
    )
    return time_spine.join(counts, ["table_name", "hour_start"], "left").fillna(
        {"n_events": 0}
    )


def detect_volume_anomalies(volume: DataFrame, tolerance: float = 6.0) -> DataFrame:
    """Flag spikes and drops in the output of :func:`compute_hourly_volume`.

    Each hour is compared with the same hour on days of the same type (weekday or weekend).
    Median and median absolute deviation are used because they are robust to outliers.
    """
    seasonal_window = Window.partitionBy("table_name", "hour_of_day", "is_weekend")
    deviation = col("n_events") - col("expected")
    threshold = tolerance * greatest("spread", lit(1.0))
    return (
        volume.withColumns(
            {
                "hour_of_day": utc_hour_of_day("hour_start"),
                "is_weekend": is_weekend("hour_start"),
            }
        )
        .withColumn("expected", median("n_events").over(seasonal_window))
        .withColumn("spread", median(F.abs(deviation)).over(seasonal_window))
        .withColumn(
            "verdict",
            when(deviation > threshold, "spike")
            .when(-deviation > threshold, "drop")
            .otherwise("normal"),
        )
        .drop("hour_of_day", "is_weekend")
    )
