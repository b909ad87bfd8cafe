"""The library's shared data model: operations, schemas, keys and sort orders.

An *event* is one change to one source row. Its *images* are JSON objects holding the row before
and after the change. A *log row* is a stored event, with its log position and publish status.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, octet_length

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UPSERT = "UPSERT"
OPERATIONS = (INSERT, UPDATE, DELETE, UPSERT)

SOURCE_COLUMNS = ("connector", "database_name", "schema_name", "table_name")
IMAGE_COLUMNS = ("before_data", "after_data")
EVENT_COLUMNS = (
    "event_id",
    *SOURCE_COLUMNS,
    "row_key",
    "operation",
    *IMAGE_COLUMNS,
    "schema_version",
    "source_timestamp",
    "ingest_timestamp",
)

LOG_SCHEMA = """
    id bigint, event_id string,
    connector string, database_name string, schema_name string, table_name string,
    row_key string, operation string, before_data string, after_data string, schema_version int,
    source_timestamp timestamp, ingest_timestamp timestamp,
    published boolean, published_at timestamp, created_at timestamp
"""

# Raw connector output, before validation.
ENVELOPE_SCHEMA = """
    arrival_no bigint, event_id string,
    source_meta struct<
        connector: string, database_name: string, schema_name: string, table_name: string, ts: timestamp
    >,
    row_key string, operation string, before_data string, after_data string, schema_version int,
    captured_at timestamp
"""

OFFSET_SCHEMA = "connector_id string, last_offset string, updated_at timestamp"
OFFSET_SAVE_SCHEMA = (
    "save_id bigint, connector_id string, last_offset string, saved_at timestamp"
)

# One attempt to deliver an event to a sink.
ATTEMPT_SCHEMA = """
    attempt_id bigint, event_id string, sink string, attempted_at timestamp, succeeded boolean, error_text string
"""

# A message as read by a topic consumer.
TOPIC_SCHEMA = "msg_offset bigint, partition_id bigint, msg_key string, msg_value string, broker_time timestamp"

# A decoded record from a database's transaction log.
RECORD_SCHEMA = """
    lsn bigint, txid bigint, record_type string, table_name string, row_key string, new_key string,
    old_data string, new_data string, logged_at timestamp
"""

# A source row is identified by its table and its primary key as JSON.
ROW_KEY_COLUMNS = ("table_name", "row_key")

# Changes are ordered by source timestamp; the log position breaks ties.
CHANGE_ORDER = ("source_timestamp", "id")


def is_delete(operation_column: str = "operation") -> Column:
    """Return whether the given operation column is ``DELETE``."""
    return col(operation_column) == DELETE


def image_bytes() -> Column:
    """Return the combined size of an event's before and after images, in UTF-8 bytes."""
    before, after = (
        coalesce(octet_length(name), lit(0)).cast("bigint") for name in IMAGE_COLUMNS
    )
    return before + after


def has_key() -> Column:
    """Whether an event can be tied to a source row. Tables without a primary key have no row state."""
    return col("row_key").isNotNull()
