"""Decode consumed topic messages and audit them against the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from rowtide.functions.columns import (
    Schema,
    first_matching_label,
    let,
    quoted,
    with_column_once,
)
from rowtide.functions.instants import Instant
from rowtide.functions.strict_json import (
    as_integer,
    to_json_text,
    variant_to_object,
    typed_fields,
    with_fields,
)
from rowtide.model import (
    CHANGE_ORDER,
    OPERATIONS,
    ROW_KEY_COLUMNS,
    TOPIC_SCHEMA,
    has_key,
    is_delete,
)
from rowtide.operators.envelope import from_messages
from rowtide.scaling.ordered import annotate, min_after, previous_row
from rowtide.storage.workspace import stage

CLASSIFIED_MESSAGE_SCHEMA = f"""
    {TOPIC_SCHEMA}, outcome string, event_id string,
    connector string, database_name string, schema_name string, table_name string,
    operation string, before_data string, after_data string, schema_version int,
    source_timestamp timestamp, ingest_timestamp timestamp
"""

# A message is identified by its partition and offset; a consumer may have read it more than once.
MESSAGE_POSITION = ("partition_id", "msg_offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's decoded ``event`` and a ``fault`` of ``malformed``, ``invalid`` or null."""
    is_valid = (
        (col("event.event_id") != "")
        & (col("event.table_name") != "")
        & col("event.operation").isin(*OPERATIONS)
        & col("event.source_timestamp").isNotNull()
    )
    fault = first_matching_label(
        [("malformed", col("event").isNull()), ("invalid", ~is_valid.eqNullSafe(True))]
    )
    return with_column_once(
        from_messages(messages, "msg_value"), "event", col("event")
    ).withColumn("fault", fault)


def classify_messages(messages: DataFrame, previously_accepted: DataFrame) -> DataFrame:
    """Label each distinct message with an ``outcome``: its fault if any, otherwise ``accepted`` or ``duplicate``.

    The first message per event id is accepted, unless the id is in ``previously_accepted``. Valid
    messages carry the event's columns; the others keep their raw value instead.
    """

    def extract_image(field_name: str) -> Column:
        return let(
            to_json_text(col("event")[field_name]),
            lambda text: when(text.startswith("{"), text),
        )

    is_valid = col("fault").isNull()
    event = (
        col("event")
        .withField("before_data", extract_image("before"))
        .withField("after_data", extract_image("after"))
        .dropFields("before", "after")
    )
    decoded = stage(
        decode_messages(messages.dropDuplicates(list(MESSAGE_POSITION)))
        .withColumns(
            {
                "event": when(is_valid, event),
                "msg_value": when(~is_valid, col("msg_value")),
            }
        )
        .select(
            *MESSAGE_POSITION, "broker_time", "msg_key", "msg_value", "fault", "event.*"
        )
    )
    first_messages = (
        decoded.where(is_valid)
        .groupBy("event_id")
        .agg(F.min(struct("broker_time", *MESSAGE_POSITION)).alias("first"))
    )
    existing_ids = previously_accepted.select("event_id").join(
        first_messages, "event_id", "left_semi"
    )
    accepted = first_messages.join(existing_ids, "event_id", "left_anti").select(
        *(f"first.{name}" for name in MESSAGE_POSITION),
        lit("accepted").alias("outcome"),
    )
    outcome = coalesce("fault", "outcome", lit("duplicate"))
    return (
        decoded.join(accepted, list(MESSAGE_POSITION), "left")
        .withColumn("outcome", outcome)
        .drop("fault")
    )


def to_row_version(table: str, key: str, fields: Schema) -> Column:
    """Convert a decoded message to a row version of ``table`` with integer ``key``; null if invalid or for another table."""
    event = col("event")
    image = when(is_delete("event.operation"), event["before"]).otherwise(
        event["after"]
    )
    row_id = let(variant_to_object(image, f"{quoted(key)} bigint")[key], as_integer)
    is_applicable = (
        (event["table_name"] == table)
        & event["operation"].isin(*OPERATIONS)
        & event["event_id"].isNotNull()
        & event["source_timestamp"].isNotNull()
        & row_id.isNotNull()
    )
    values = let(
        variant_to_object(event["after"], fields),
        lambda parsed: struct(*typed_fields(parsed, fields)),
    )
    envelope_columns = ("event.source_timestamp", "event.event_id", "event.operation")
    return when(
        is_applicable,
        struct(row_id.alias("row_id"), *envelope_columns, values.alias("fields")),
    )


def reconcile_delivery(
    log: DataFrame, messages: DataFrame, retained_from: Instant
) -> DataFrame:
    """Return delivery mismatches between the log and the topic: ``unknown``, ``unmarked``, ``repeated`` or ``lost``.

    Events published before ``retained_from`` may have expired from the topic and are not reported as lost.
    """
    received = (
        with_fields(messages, "msg_value", "event_id string")
        .groupBy("fields.event_id")
        .agg(
            count_distinct(*MESSAGE_POSITION).alias("n_messages"),
            F.min("broker_time").alias("first_broker_time"),
        )
    )
    logged = log.select(
        "event_id", col("id").alias("log_id"), "published", "published_at"
    )
    n_messages = col("n_messages")
    finding = first_matching_label(
        [
            ("unknown", col("log_id").isNull()),
            ("unmarked", (n_messages > 0) & ~col("published")),
            ("repeated", n_messages > 1),
            (
                "lost",
                (n_messages == 0)
                & col("published")
                & (col("published_at") >= lit(retained_from)),
            ),
        ]
    )
    return (
        logged.join(received, "event_id", "full")
        .fillna({"n_messages": 0})
        .where(col("event_id").isNotNull() & finding.isNotNull())
        .select(
            "event_id",
            finding.alias("finding"),
            "log_id",
            "n_messages",
            "first_broker_time",
        )
    )


def find_out_of_order_events(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the events that first reached the topic after a newer change to the same row."""
    first_arrivals = messages.groupBy(col("msg_key").alias("event_id")).agg(
        F.min("broker_time").alias("arrived_at")
    )
    delivered = stage(
        log.where(has_key())
        .select("event_id", *ROW_KEY_COLUMNS, *CHANGE_ORDER)
        .join(first_arrivals, "event_id")
    )
    annotated = annotate(
        delivered, ROW_KEY_COLUMNS, CHANGE_ORDER, overtaken_at=min_after("arrived_at")
    )
    out_of_order = annotated.where(col("overtaken_at") < col("arrived_at"))
    return out_of_order.select(
        "event_id", *ROW_KEY_COLUMNS, "arrived_at", "overtaken_at"
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    offsets = messages.select(*MESSAGE_POSITION, "broker_time").distinct()
    previous_message = previous_row("msg_offset", "broker_time")
    with_previous = annotate(
        offsets,
        ["partition_id"],
        ["msg_offset"],
        keys_like=messages,
        previous=previous_message,
    )
    gap_from = col("previous.msg_offset") + 1
    gap_to = col("msg_offset") - 1
    return with_previous.where(gap_from <= gap_to).select(
        "partition_id",
        gap_from.alias("gap_from"),
        gap_to.alias("gap_to"),
        (gap_to - gap_from + 1).alias("n_missing"),
        col("previous.broker_time").alias("time_before"),
        col("broker_time").alias("time_after"),
    )
