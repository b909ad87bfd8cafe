"""Per-sink progress, retries, outages and latency from delivery attempts, which may contain duplicates."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowtide.functions.columns import first_matching_label
from rowtide.functions.instants import SECOND, Instant, micros_between, add_duration
from rowtide.operators.routing import Condition, fan_out
from rowtide.scaling.ordered import annotate, running_count
from rowtide.storage.workspace import stage

ATTEMPT_ORDER = ("attempted_at", "attempt_id")
DELIVERY_KEY = ("sink", "event_id")


def compute_sink_progress(
    log: DataFrame,
    attempts: DataFrame,
    routes: Mapping[str, Iterable[Condition]],
    primary_sink: str,
) -> DataFrame:
    """Compute the backlog per sink and table, and the ``safe_id`` up to which all events are acknowledged.

    Events marked as published in the log count as acknowledged by ``primary_sink``.
    """
    group_keys = ["sink", "table_name"]
    routed = fan_out(log, routes).select(
        *group_keys, "id", "event_id", "published", "created_at"
    )
    acknowledged = (
        attempts.where("succeeded").select(*DELIVERY_KEY, "succeeded").distinct()
    )
    is_pending = col("succeeded").isNull() & ~(
        (col("sink") == primary_sink) & col("published")
    )
    backlog = stage(
        routed.join(acknowledged, list(DELIVERY_KEY), "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_owed"),
            count_if(is_pending).alias("n_pending"),
            F.min(when(is_pending, col("id"))).alias("first_pending_id"),
            F.min(when(is_pending, col("created_at"))).alias("oldest_pending_at"),
        )
    )
    is_safe = col("first_pending_id").isNull() | (col("id") < col("first_pending_id"))
    return (
        routed.join(backlog, group_keys)
        .groupBy(*backlog.columns)
        .agg(F.max(when(is_safe, col("id"))).alias("safe_id"))
    )


def plan_retries(
    attempts: DataFrame, max_failures: int = 8, backoff_base: int = 4
) -> DataFrame:
    """Schedule a ``retry`` for each delivery that never succeeded, or mark it as ``dead_letter``.

    Retries use exponential backoff: the delay after n failures is ``backoff_base ** n`` seconds.
    """
    deliveries = attempts.groupBy(*DELIVERY_KEY).agg(
        bool_or("succeeded").alias("is_delivered"),
        count_distinct("attempt_id").alias("n_failures"),
        F.max("attempted_at").alias("last_attempt_at"),
        max_by("error_text", struct(*ATTEMPT_ORDER)).alias("last_error"),
    )
    can_retry = col("n_failures") < max_failures
    backoff_seconds = F.pow(lit(backoff_base), "n_failures").cast("bigint")
    return (
        deliveries.where(~col("is_delivered"))
        .drop("is_delivered")
        .withColumn("decision", when(can_retry, "retry").otherwise("dead_letter"))
        .withColumn(
            "retry_at",
            when(can_retry, add_duration("last_attempt_at", SECOND, backoff_seconds)),
        )
    )


def get_due_retries(log: DataFrame, retry_plan: DataFrame, now: Instant) -> DataFrame:
    """Return the log rows due for a retry according to :func:`plan_retries`, once per target ``sink``."""
    return log.join(
        retry_plan.where(col("retry_at") <= lit(now)).select(*DELIVERY_KEY), "event_id"
    )


def detect_sink_outages(attempts: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find each maximal run of at least ``min_failures`` consecutive failures per sink, and its recovery time."""
    deduplicated = attempts.select(
        *DELIVERY_KEY, *ATTEMPT_ORDER, "succeeded"
    ).distinct()
    annotated = annotate(
        deduplicated,
        ["sink"],
        ATTEMPT_ORDER,
        keys_like=attempts,
        successes=running_count("succeeded"),
    )
    # The failures of a run and the success that ends it have the same number of successes before them.
    run_id = col("successes") - col("succeeded").cast("int")

    def when_failed(column: str) -> Column:
        return when(~col("succeeded"), col(column))

    runs = annotated.groupBy("sink", run_id.alias("run")).agg(
        min_by("attempt_id", struct(*ATTEMPT_ORDER)).alias("first_attempt_id"),
        F.min("attempted_at").alias("started_at"),
        F.max(when_failed("attempted_at")).alias("last_failure_at"),
        F.max(when(col("succeeded"), col("attempted_at"))).alias("recovered_at"),
        count(when_failed("attempt_id")).alias("n_failures"),
        count_distinct(when_failed("event_id")).alias("n_events"),
    )
    return runs.where(col("n_failures") >= min_failures).drop("run")


def compute_stage_latencies(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute per-stage latency in microseconds, and the slowest stage, for each delivery of a logged event."""
    deliveries = attempts.groupBy(*DELIVERY_KEY).agg(
        count_distinct("attempt_id").alias("n_attempts"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.min(when(col("succeeded"), col("attempted_at"))).alias("acknowledged_at"),
    )
    latencies = {
        "capture": micros_between("source_timestamp", "ingest_timestamp"),
        "store": micros_between("ingest_timestamp", "created_at"),
        "queue": micros_between("created_at", "first_attempt_at"),
        "retry": micros_between("first_attempt_at", "acknowledged_at"),
    }
    max_latency = when(
        col("acknowledged_at").isNotNull(), greatest(*latencies.values())
    )
    return log.join(deliveries, "event_id").select(
        "event_id",
        "sink",
        "n_attempts",
        *(latency.alias(f"{name}_us") for name, latency in latencies.items()),
        micros_between("source_timestamp", "acknowledged_at").alias("total_us"),
        first_matching_label(
            (name, latency == max_latency) for name, latency in latencies.items()
        ).alias("slowest_stage"),
    )
