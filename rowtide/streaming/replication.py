"""Streaming replication of a source table from the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.columns import Schema, as_struct, with_column_once
from rowtide.jobs.replica import RowStateStore
from rowtide.model import TOPIC_SCHEMA
from rowtide.operators.topic import MESSAGE_POSITION, decode_messages, to_row_version
from rowtide.scaling.reduce import latest_per_group
from rowtide.storage.tables import KeyedTable
from rowtide.storage.workspace import stage
from rowtide.streaming.runner import for_each_batch

# Messages carry no log id, so timestamp ties are broken by event id, partition and offset.
_VERSION_ORDER = "source_timestamp timestamp, event_id string, partition_id bigint, msg_offset bigint"


class TopicReplica:
    """Replicates one table by its integer ``key``. Tolerates duplicate and out-of-order messages."""

    def __init__(
        self, spark: SparkSession, path: str, table: str, key: str, fields: Schema
    ):
        self._table, self._key = table, key
        self._rows = RowStateStore(
            spark, f"{path}/rows", "row_id bigint", _VERSION_ORDER, fields
        )
        self._quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{TOPIC_SCHEMA}, fault string",
            MESSAGE_POSITION,
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, messages: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over topic messages."""
        return for_each_batch(
            messages, self.advance, self._checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the live rows with their ``row_id``, ``fields`` and version."""
        return self._rows.live()

    def quarantined(self) -> DataFrame:
        """Return the messages that could not be decoded, with their raw value and ``fault``."""
        return self._quarantine.read()

    def advance(self, messages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        has_version = col("version").isNotNull()
        decoded = stage(
            decode_messages(messages)
            .transform(
                with_column_once,
                "version",
                to_row_version(self._table, self._key, self._rows.fields),
            )
            .where(has_version | col("fault").isNotNull())
            .withColumn("msg_value", when(~has_version, col("msg_value")))
            .drop("event")
        )
        self._quarantine.upsert(
            decoded.where(~has_version).dropDuplicates(list(MESSAGE_POSITION)), batch_id
        )
        versions = decoded.where(has_version).select(*MESSAGE_POSITION, "version.*")
        self._rows.merge(
            latest_per_group(versions, ["row_id"], as_struct(_VERSION_ORDER).names),
            batch_id,
        )
