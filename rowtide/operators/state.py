"""Rebuild tables from change events: current state, point-in-time state and net changes over a period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from rowtide.functions.columns import Schema, as_struct
from rowtide.functions.instants import (
    DAY,
    Instant,
    micros_between,
    add_duration,
    utc_date,
    count_whole_periods,
)
from rowtide.functions.strict_json import with_fields
from rowtide.model import (
    CHANGE_ORDER,
    DELETE,
    EVENT_COLUMNS,
    INSERT,
    ROW_KEY_COLUMNS,
    SOURCE_COLUMNS,
    UPDATE,
    UPSERT,
    has_key,
    is_delete,
)
from rowtide.operators.envelope import assign_event_ids
from rowtide.scaling.ordered import (
    next_row,
    group_and_order,
    previous_row,
    running_count,
)
from rowtide.scaling.reduce import latest_per_group
from rowtide.storage.workspace import stage


def filter_table_events(log: DataFrame, table: str) -> DataFrame:
    """Return the events of one source table that have a row key."""
    return log.where((col("table_name") == table) & has_key())


def get_latest_events(log: DataFrame) -> DataFrame:
    """Return the latest event for each source row in change order, including deletes."""
    return latest_per_group(log.where(has_key()), ROW_KEY_COLUMNS, CHANGE_ORDER)


def get_latest_versions(log: DataFrame, fields: Schema) -> DataFrame:
    """Return each row's latest event with a typed ``fields`` struct. Superseded row images are never parsed."""
    return with_fields(get_latest_events(log), "after_data", fields)


def materialize(log: DataFrame, fields: Schema) -> DataFrame:
    """Return the rows that exist after applying all events, with their typed ``fields``."""
    return get_latest_versions(log, fields).where(~is_delete())


def _last_where(condition: Column, *columns: str) -> Column:
    """Build an aggregate that selects ``columns`` from the last event in change order matching ``condition``."""
    return max_by(struct(*columns), when(condition, struct(*CHANGE_ORDER)))


def _is_live(event_column: str) -> Column:
    return coalesce(~is_delete(f"{event_column}.operation"), lit(False))


def get_state_as_of(
    log: DataFrame, fields: Schema, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the rows that existed at each of a few source timestamps (``as_of``), in a single pass."""
    changed_at = col("source_timestamp")
    states = [
        struct(
            lit(timestamp).alias("as_of"),
            _last_where(
                changed_at <= timestamp, "operation", "after_data", "source_timestamp"
            ).alias("event"),
        )
        for timestamp in timestamps
    ]
    live_rows = (
        log.where(has_key() & (changed_at <= max(timestamps)))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(array(*states).alias("states"))
        .select(*ROW_KEY_COLUMNS, inline("states"))
        .where(_is_live("event"))
        .withColumn("changed_at", col("event.source_timestamp"))
    )
    return with_fields(live_rows, "event.after_data", fields).drop("event")


def compute_net_changes(log: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Collapse each row's events in the interval ``(start, end]`` into at most one insert, update or delete."""
    in_period = col("source_timestamp") > lit(start)
    boundary_states = (
        log.where(has_key() & (col("source_timestamp") <= lit(end)))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            _last_where(~in_period, "operation", "after_data").alias("start"),
            _last_where(in_period, "operation", "after_data").alias("end"),
            count_if(in_period).alias("n_events"),
        )
    )
    was_live = _is_live("start")
    is_live = _is_live("end")
    return boundary_states.where((col("n_events") > 0) & (was_live | is_live)).select(
        *ROW_KEY_COLUMNS,
        when(~was_live, INSERT)
        .when(is_live, UPDATE)
        .otherwise(DELETE)
        .alias("operation"),
        when(was_live, col("start.after_data")).alias("before_data"),
        when(is_live, col("end.after_data")).alias("after_data"),
        "n_events",
    )


def plan_undo(log: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Build a plan that reverts each row changed in the interval ``[start, end)`` to its prior state.

    If a row has changed again since, ``conflict_id`` is the id of its first subsequent event.
    """
    before_period = col("source_timestamp") < lit(start)
    after_period = col("source_timestamp") >= lit(end)
    in_period = ~before_period & ~after_period
    by_key = log.where(has_key()).groupBy(*ROW_KEY_COLUMNS)
    summary = by_key.agg(
        _last_where(before_period, "operation", "after_data", "schema_version").alias(
            "good"
        ),
        _last_where(in_period, "operation", "schema_version", *SOURCE_COLUMNS).alias(
            "bad"
        ),
        count_if(in_period).alias("n_undone"),
        min_by("id", when(after_period, struct(*CHANGE_ORDER))).alias("conflict_id"),
    )
    was_live = _is_live("good")
    return summary.where((col("n_undone") > 0) & (was_live | _is_live("bad"))).select(
        *(col("bad")[name].alias(name) for name in SOURCE_COLUMNS),
        "row_key",
        when(was_live, UPSERT).otherwise(DELETE).alias("operation"),
        when(was_live, col("good.after_data")).alias("restore_data"),
        coalesce("good.schema_version", "bad.schema_version").alias("schema_version"),
        "n_undone",
        "conflict_id",
    )


def build_compensating_events(undo_plan: DataFrame, now: Instant) -> DataFrame:
    """Build the events, timestamped ``now``, that apply an undo plan. Rows with a conflict are skipped."""
    events = undo_plan.where(col("conflict_id").isNull()).withColumns(
        {
            "before_data": lit(None).cast("string"),
            "after_data": col("restore_data"),
            "source_timestamp": lit(now),
            "ingest_timestamp": lit(now),
        }
    )
    return assign_event_ids(events).select(*EVENT_COLUMNS)


def build_scd2_history(log: DataFrame, tracked_fields: Schema) -> DataFrame:
    """Build an SCD Type 2 history: one version per interval in which a row existed with unchanged ``tracked_fields``.

    Only the last event per row and timestamp is used, so there are no zero-length intervals.
    """
    events = log.where(has_key()).select(
        *ROW_KEY_COLUMNS, *CHANGE_ORDER, "operation", "after_data"
    )
    deduplicated = with_fields(
        latest_per_group(events, [*ROW_KEY_COLUMNS, "source_timestamp"], ["id"]),
        "after_data",
        tracked_fields,
    )
    # `values` is null while the row does not exist.
    states = stage(
        deduplicated.select(
            *ROW_KEY_COLUMNS,
            col("source_timestamp").alias("valid_from"),
            when(~is_delete(), col("fields")).alias("values"),
        )
    )
    is_live = col("values").isNotNull()
    versions = (
        group_and_order(states, ROW_KEY_COLUMNS, ["valid_from"])
        .annotate(previous=previous_row("values"))
        .then(lambda df: df.where(~col("values").eqNullSafe(col("previous.values"))))
        .annotate(next=next_row("valid_from"), version_no=running_count(is_live))
        .rows
    )
    return versions.where(is_live).select(
        *ROW_KEY_COLUMNS,
        "version_no",
        "values.*",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def compute_daily_totals(
    log: DataFrame,
    group_by: Schema,
    amount_field: str,
    first_day: datetime,
    n_days: int,
) -> DataFrame:
    """Compute the live row count and ``total`` amount per group at the end of each of ``n_days`` days.

    Each row version emits a positive delta on the day it takes effect and a negative one on the day
    it expires, so cost scales with events rather than rows times days. Each window partition holds
    at most one row per day.
    """
    group_columns = as_struct(group_by).names
    day = col("day")
    day_offset = count_whole_periods(
        micros_between(lit(first_day), "source_timestamp"), DAY
    )
    events = log.where(
        has_key() & (col("source_timestamp") < first_day + n_days * DAY)
    ).select(
        *ROW_KEY_COLUMNS,
        *CHANGE_ORDER,
        "operation",
        "after_data",
        greatest(day_offset, lit(0)).alias("day"),
    )
    intervals = (
        latest_per_group(events, [*ROW_KEY_COLUMNS, "day"], CHANGE_ORDER)
        .withColumn(
            "leaves",
            lead(day, default=n_days).over(
                Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(day)
            ),
        )
        .where(~is_delete())
        .transform(
            with_fields,
            "after_data",
            StructType([*as_struct(group_by), StructField(amount_field, LongType())]),
        )
    )
    boundaries = array(
        struct(day, lit(1).alias("sign")),
        struct(col("leaves").alias("day"), lit(-1).alias("sign")),
    )
    deltas = (
        intervals.select("fields.*", inline(boundaries))
        .groupBy(*group_columns, "day")
        .agg(
            F.sum("sign").alias("n_rows"),
            F.sum(col("sign") * coalesce(amount_field, lit(0))).alias("total"),
        )
    )
    group_window = Window.partitionBy(*group_columns).orderBy(day)
    running_totals = deltas.withColumns(
        {
            "n_rows": F.sum("n_rows").over(group_window),
            "total": F.sum("total").over(group_window),
            "next_change": lead(day).over(group_window),
        }
    )
    return (
        running_totals.where(col("n_rows") > 0)
        .withColumn("day", explode(sequence(day, col("next_change") - 1)))
        .select(
            utc_date(add_duration(lit(first_day), DAY, day)).alias("state_date"),
            *group_columns,
            "n_rows",
            "total",
        )
    )
