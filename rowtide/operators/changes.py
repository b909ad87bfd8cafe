"""Detect what each event changed by comparing it with the previous event for the same row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bitwise_not,
    coalesce,
    col,
    explode,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    max_by,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from rowtide.functions.columns import (
    to_sorted_csv,
    first_matching_label,
    with_column_once,
)
from rowtide.functions.strict_json import (
    as_text,
    canonical,
    parse_object,
    coalesce_to_empty_object,
)
from rowtide.model import (
    CHANGE_ORDER,
    DELETE,
    INSERT,
    ROW_KEY_COLUMNS,
    UPDATE,
    UPSERT,
    has_key,
    is_delete,
)
from rowtide.scaling.joins import lookup_join
from rowtide.scaling.ordered import (
    OrderedGroups,
    first_after,
    max_after,
    group_and_order,
    position,
    previous_row,
)
from rowtide.scaling.reduce import latest_per_group
from rowtide.storage.workspace import stage


def row_histories(log: DataFrame) -> OrderedGroups:
    """Group events by source row, in change order. Events without a row key are excluded."""
    return group_and_order(log.where(has_key()), ROW_KEY_COLUMNS, CHANGE_ORDER)


def with_previous_event(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a ``previous`` struct with the id, operation, after image and ``extra_columns`` of the row's previous event."""
    return (
        row_histories(log)
        .annotate(
            previous=previous_row("id", "operation", "after_data", *extra_columns)
        )
        .rows
    )


def classify_by_previous(events: DataFrame) -> DataFrame:
    """Resolve each event's operation and images using its ``previous`` struct."""
    row_existed = ~is_delete("previous.operation")
    operation = col("operation")
    return events.withColumns(
        {
            "operation": when(operation != UPSERT, operation)
            .when(row_existed, UPDATE)
            .otherwise(INSERT),
            "before_data": when(row_existed, col("previous.after_data")),
            "after_data": when(~is_delete(), col("after_data")),
        }
    )


def classify_changes(log: DataFrame) -> DataFrame:
    """Classify each upsert as an update if its row existed or an insert otherwise, and populate before images."""
    return classify_by_previous(with_previous_event(log)).drop("previous")


def classify_against_log(events: DataFrame, log: DataFrame) -> DataFrame:
    """Classify one poll's events, at most one per row, against the latest logged event for each row."""
    matching_log = log.join(
        events.select(*ROW_KEY_COLUMNS), list(ROW_KEY_COLUMNS), "left_semi"
    )
    latest = latest_per_group(
        matching_log.select(*ROW_KEY_COLUMNS, *CHANGE_ORDER, "operation", "after_data"),
        ROW_KEY_COLUMNS,
        CHANGE_ORDER,
    )
    previous = latest.select(
        *ROW_KEY_COLUMNS, struct("operation", "after_data").alias("previous")
    )
    keyed_events = classify_by_previous(
        events.where(has_key()).join(previous, list(ROW_KEY_COLUMNS), "left")
    ).drop("previous")
    return keyed_events.unionByName(events.where(~has_key()))


def suppress_noop_changes(
    log: DataFrame, ignored_fields: Sequence[str] = ("updated_at",)
) -> DataFrame:
    """Drop repeated deletes and events that change only ``ignored_fields``.

    ``n_suppressed`` counts the dropped events that directly follow each retained event. Images are parsed
    once and compared by SHA-256 digest to avoid shuffling them.
    """
    compared_fields = map_filter("members", lambda name, _: ~name.isin(*ignored_fields))
    content = when(is_delete(), DELETE).otherwise(canonical(compared_fields))
    digests = stage(
        log.where(has_key())
        .transform(with_column_once, "members", parse_object("after_data"))
        .select(
            *ROW_KEY_COLUMNS,
            *CHANGE_ORDER,
            "operation",
            unhex(sha2(content, 256)).alias("digest"),
        )
    )
    rank = col("rank")
    is_changed = ~(col("digest") == col("previous.digest")).eqNullSafe(True)
    annotated = (
        row_histories(digests)
        .annotate(previous=previous_row("digest"), rank=position())
        .annotate(next_kept=first_after(when(is_changed, rank)), last=max_after(rank))
        .rows
    )
    n_suppressed = coalesce(col("next_kept") - 1, "last", rank) - rank
    return annotated.where(is_changed).select(
        "id", *ROW_KEY_COLUMNS, "operation", n_suppressed.alias("n_suppressed")
    )


def _align_fields(old: str, new: str) -> Column:
    """Pair the fields of two objects by name. A separate map lookup per name would take quadratic time."""
    return map_zip_with(
        old,
        new,
        lambda _, old_value, new_value: struct(
            old_value.alias("old"), new_value.alias("new")
        ),
    )


def build_audit_trail(log: DataFrame) -> DataFrame:
    """Return one row per event and changed top-level field, with the old and new values as text.

    A deleted row has no fields, and a missing field is treated as null.
    """

    def parse_after_image(operation_column: str, image_column: str) -> Column:
        return coalesce_to_empty_object(
            parse_object(when(~is_delete(operation_column), col(image_column)))
        )

    def values_differ(serialize: Callable[[Column], Column]) -> Column:
        return coalesce(serialize(old), lit("null")) != coalesce(
            serialize(new), lit("null")
        )

    def format_value(value: Column) -> Column:
        return when(~is_variant_null(value), coalesce(as_text(value), canonical(value)))

    old, new = col("value.old"), col("value.new")
    images = with_previous_event(log).withColumns(
        {
            "old": parse_after_image("previous.operation", "previous.after_data"),
            "new": parse_after_image("operation", "after_data"),
        }
    )
    field_values = images.select(
        "*", explode(_align_fields("old", "new")).alias("field_name", "value")
    )
    # Most fields are unchanged and serialize identically, so the cheaper first check short-circuits.
    return field_values.where(values_differ(to_json) & values_differ(canonical)).select(
        "id",
        "field_name",
        *ROW_KEY_COLUMNS,
        "source_timestamp",
        "operation",
        format_value(old).alias("old_value"),
        format_value(new).alias("new_value"),
    )


def check_image_chain(log: DataFrame) -> DataFrame:
    """Return events inconsistent with their row's previous event, indicating a lost or out-of-order change.

    Before images are compared only on fields also present in the previous after image, so a
    schema change is not reported as a mismatch.
    """
    mismatched_fields = map_keys(
        map_filter(
            _align_fields("claimed", "actual"),
            lambda _, pair: canonical(pair["old"]) != canonical(pair["new"]),
        )
    )
    compared = (
        with_previous_event(log)
        .where(col("previous").isNotNull())
        .withColumns(
            {
                "claimed": parse_object("before_data"),
                "actual": parse_object("previous.after_data"),
            }
        )
        .transform(with_column_once, "disagreeing", mismatched_fields)
    )
    was_delete = is_delete("previous.operation")
    requires_existing_row = col("operation").isin(UPDATE, DELETE)
    problem = first_matching_label(
        [
            ("insert_on_live", (col("operation") == INSERT) & ~was_delete),
            ("change_on_deleted", requires_existing_row & was_delete),
            (
                "before_mismatch",
                requires_existing_row & (array_size("disagreeing") > 0),
            ),
        ]
    )
    return compared.where(problem.isNotNull()).select(
        "id",
        *ROW_KEY_COLUMNS,
        col("previous.id").alias("previous_id"),
        problem.alias("problem"),
        when(problem == "before_mismatch", to_sorted_csv("disagreeing")).alias(
            "mismatched_fields"
        ),
    )


def get_time_spans(batch: DataFrame) -> DataFrame:
    """Return the timestamps of each source row's first (``_from``) and last (``_to``) change in a batch."""
    return batch.groupBy(*ROW_KEY_COLUMNS).agg(
        F.min("source_timestamp").alias("_from"), F.max("source_timestamp").alias("_to")
    )


def get_surrounding_events(stored_events: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the stored events that may be adjacent in change order to a batch, given its :func:`get_time_spans`.

    For each row, these are the events within the batch's time span, the last event before it, and the
    first and last events at the next timestamp after it. This avoids pulling a hot key's full history
    into every batch.
    """
    joined = lookup_join(
        stored_events, spans, ROW_KEY_COLUMNS, spread_by="id", how="inner"
    )
    changed_at = col("source_timestamp")
    is_earlier = changed_at < col("_from")
    is_later = changed_at > col("_to")
    event = struct(*stored_events.columns)
    sort_key = struct(*CHANGE_ORDER)
    # Each event inside the span forms its own group; those outside share one group per row.
    nearest = joined.groupBy(
        *ROW_KEY_COLUMNS, when(~is_earlier & ~is_later, col("id"))
    ).agg(
        array(
            max_by(event, when(~is_later, sort_key)),
            min_by(event, when(is_later, sort_key)),
            min_by(event, when(is_later, struct(changed_at, bitwise_not("id")))),
        ).alias("events")
    )
    events = nearest.select(explode(array_distinct("events")).alias("event"))
    return events.where(col("event").isNotNull()).select("event.*")
