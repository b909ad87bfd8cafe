"""A typed replica of one source table, updated incrementally from batches of change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructField, StructType

from rowtide.functions.columns import Schema, as_struct
from rowtide.model import CHANGE_ORDER, ROW_KEY_COLUMNS, is_delete
from rowtide.operators.state import filter_table_events, get_latest_versions
from rowtide.storage.tables import KeyedTable


class RowStateStore:
    """Stores the latest version of each key, regardless of arrival order.

    A deleted key is retained as a tombstone, with its version and null ``fields``, so that an older,
    late-arriving change cannot restore it. ``replaced`` holds the previous version's fields, so each
    stored batch also serves as a change feed for the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Schema, order: Schema, fields: Schema
    ):
        key = as_struct(key)
        order = as_struct(order)
        self.fields = as_struct(fields)
        self._key, self._order = key.names, order.names
        schema = StructType(
            [
                *key,
                *order,
                StructField("fields", self.fields),
                StructField("replaced", self.fields),
            ]
        )
        self._table = KeyedTable(spark, path, schema, self._key)

    def merge(self, versions: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert and return the ``versions`` that are newer than the stored ones. Expects at most one per key."""
        stored_versions = self._table.read(
            before=batch_id, matching=versions.select(*self._key)
        ).select(
            *self._key,
            struct(*self._order).alias("stored_order"),
            col("fields").alias("replaced")
        )
        is_newer = col("stored_order").isNull() | (
            struct(*self._order) > col("stored_order")
        )
        newer_versions = versions.join(stored_versions, self._key, "left").where(
            is_newer
        )
        return self._table.upsert(
            newer_versions.withColumn("fields", when(~is_delete(), col("fields"))),
            batch_id,
        )

    def live(self, matching: DataFrame | None = None) -> DataFrame:
        """Return non-deleted keys with their version and ``fields``, optionally limited to those in ``matching``."""
        return (
            self._table.read(matching=matching)
            .where(col("fields").isNotNull())
            .drop("replaced")
        )


class Replica(RowStateStore):
    """A replica of one source table, keyed by row key and updated from the event log."""

    def __init__(self, spark: SparkSession, path: str, table: str, fields: Schema):
        version_schema = "source_timestamp timestamp, id bigint, event_id string"
        super().__init__(spark, path, "row_key string", version_schema, fields)
        self.table = table

    def advance(self, log: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply a batch of log rows and return the changed rows."""
        events = filter_table_events(log, self.table).select(
            *ROW_KEY_COLUMNS, *CHANGE_ORDER, "event_id", "operation", "after_data"
        )
        return self.merge(get_latest_versions(events, self.fields), batch_id)
