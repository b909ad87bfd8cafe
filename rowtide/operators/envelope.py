"""Event id generation and conversions between nested envelopes, flat log rows and JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    unix_micros,
    when,
)

from rowtide.functions.images import content_id
from rowtide.functions.instants import Instant, format_rfc3339
from rowtide.functions.strict_json import (
    is_json,
    parse_object_fields,
    variant_to_object,
    typed_fields,
)
from rowtide.model import IMAGE_COLUMNS, SOURCE_COLUMNS
from rowtide.scaling.ordered import annotate, min_before
from rowtide.sources.table import Origin
from rowtide.storage.workspace import stage

DEFAULT_TOPIC = "cdc-events"

# Maps each log column to its field name in a message's `source` object.
_SOURCE_FIELD_MAPPING = {
    "connector": "connector",
    "database_name": "database",
    "schema_name": "schema",
    "table_name": "table",
}
_SOURCE_SCHEMA = (
    "connector string, database string, schema string, table string, ts timestamp"
)
_MESSAGE_VALUE_SCHEMA = """
    event_id string, operation string, before variant, after variant, schema_version int, timestamp timestamp
"""

# Sentinel values that connectors use for a missing image, besides SQL null.
_EMPTY_IMAGE_VALUES = ("", "null")


def present_image(name: str) -> Column:
    """Return an image column with missing-image sentinel values normalized to null."""
    return when(~col(name).isin(*_EMPTY_IMAGE_VALUES), col(name))


def event_content_id(position_cols: Sequence[str] = ()) -> Column:
    """Build a deterministic id from a change's content, source and timestamp, plus any ``position_cols``."""
    changed_at = unix_micros("source_timestamp")
    return content_id(
        *SOURCE_COLUMNS,
        "row_key",
        changed_at,
        "operation",
        *IMAGE_COLUMNS,
        *position_cols,
    )


def assign_event_ids(events: DataFrame, position_cols: Sequence[str] = ()) -> DataFrame:
    """Assign content-based event ids so that changes recaptured after a crash can be deduplicated.

    Pass the feed's ``position_cols`` if identical changes can legitimately occur more than once.
    """
    return events.withColumn("event_id", event_content_id(position_cols))


def normalize_change_feed(
    changes: DataFrame, origin: Origin, now: Instant, position_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert change rows (table, key, operation, images and change time) into events ingested at ``now``."""
    metadata = {
        **origin.columns(),
        "schema_version": lit(1),
        "ingest_timestamp": lit(now),
    }
    return assign_event_ids(changes.withColumns(metadata), position_cols)


def find_duplicate_changes(log: DataFrame) -> DataFrame:
    """Flag duplicate log rows, returning each row's content id and the log id of its first occurrence."""
    content_ids = stage(log.select("id", event_content_id().alias("content_id")))
    first_id = coalesce("earlier_id", "id")
    return annotate(
        content_ids, ["content_id"], ["id"], earlier_id=min_before("id")
    ).select(
        "id",
        "content_id",
        first_id.alias("first_id"),
        col("earlier_id").isNotNull().alias("is_repeat"),
    )


def to_log_rows(envelopes: DataFrame) -> DataFrame:
    """Flatten nested envelopes into event columns. A missing schema version defaults to 1."""
    return envelopes.withColumns(
        {
            **{name: col("source_meta")[name] for name in SOURCE_COLUMNS},
            **{name: present_image(name) for name in IMAGE_COLUMNS},
            "schema_version": coalesce("schema_version", lit(1)),
            "source_timestamp": col("source_meta.ts"),
            "ingest_timestamp": col("captured_at"),
        }
    ).drop("source_meta", "captured_at")


def from_log_rows(log: DataFrame) -> DataFrame:
    """Convert log rows to nested envelopes with the log id as ``arrival_no``. Inverse of :func:`to_log_rows`."""
    return log.select(
        col("id").alias("arrival_no"),
        "event_id",
        struct(*SOURCE_COLUMNS, col("source_timestamp").alias("ts")).alias(
            "source_meta"
        ),
        "row_key",
        "operation",
        *IMAGE_COLUMNS,
        "schema_version",
        col("ingest_timestamp").alias("captured_at"),
    )


def serialize_message_value() -> Column:
    """Serialize a log row as a JSON message, omitting images that are null or invalid JSON.

    Images are embedded as raw text rather than re-encoded, to preserve numeric precision.
    """
    source = struct(
        *(col(column).alias(field) for column, field in _SOURCE_FIELD_MAPPING.items()),
        format_rfc3339("source_timestamp").alias("ts"),
    )
    prefix_json = to_json(struct("event_id", source.alias("source"), "operation"))
    suffix_json = to_json(
        struct("schema_version", format_rfc3339("ingest_timestamp").alias("timestamp")),
        {"ignoreNullFields": "false"},
    )
    images = [
        when(is_json(column), concat(lit(f'"{field}":'), column))
        for field, column in zip(("before", "after"), IMAGE_COLUMNS)
    ]
    return concat_ws(
        ",",
        regexp_replace(prefix_json, r"\}\z", ""),
        *images,
        substr(suffix_json, lit(2)),
    )


def to_messages(
    log: DataFrame, topic: str = DEFAULT_TOPIC, carrying: Sequence[str] = ()
) -> DataFrame:
    """Build one message per log row, with the event id as its key and the log id as its position.

    Columns listed in ``carrying`` are passed through unchanged.
    """
    return log.select(
        lit(topic).alias("topic"),
        col("event_id").alias("key"),
        serialize_message_value().alias("value"),
        "event_id",
        lit(None).cast("int").alias("partition"),
        col("id").alias("position"),
        *carrying,
    )


def from_messages(messages: DataFrame, value_col: str) -> DataFrame:
    """Parse ``value_col`` into an ``event`` struct, which is null unless the value is a JSON object.

    Its fields are named after the log columns and are null if missing or of the wrong type.
    ``before`` and ``after`` hold the images as variants.
    """
    message = col("_message")
    source = col("_source")
    *envelope_fields, captured_at = typed_fields(message, _MESSAGE_VALUE_SCHEMA)
    *source_fields, changed_at = typed_fields(source, _SOURCE_SCHEMA)
    event = struct(
        *envelope_fields,
        *(
            field.alias(column)
            for field, column in zip(source_fields, _SOURCE_FIELD_MAPPING)
        ),
        changed_at.alias("source_timestamp"),
        captured_at.alias("ingest_timestamp"),
    )
    return (
        messages.withColumn(
            "_message",
            parse_object_fields(value_col, f"{_MESSAGE_VALUE_SCHEMA}, source variant"),
        )
        .withColumn("_source", variant_to_object(message["source"], _SOURCE_SCHEMA))
        .withColumn("event", when(message.isNotNull(), event))
        .drop("_message", "_source")
    )
