"""Consume topic messages and decode them into events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtide.operators.topic import CLASSIFIED_MESSAGE_SCHEMA, classify_messages
from rowtide.storage.tables import BatchTable
from rowtide.storage.workspace import temporary_stages


class TopicConsumer:
    """A consumer that stores messages by outcome, then commits the next offset for each topic partition.

    Accepted events, redeliveries and the quarantined ``malformed`` and ``invalid`` messages are
    partitions of one table, so they are stored in a single atomic write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._messages = BatchTable(
            spark, f"{path}/messages", CLASSIFIED_MESSAGE_SCHEMA
        )
        self._offsets = BatchTable(
            spark, f"{path}/offsets", "partition_id bigint, next_offset bigint"
        )

    def consume(self, messages_df: DataFrame) -> DataFrame:
        """Consume messages starting at each partition's committed offset and return them with their ``outcome``."""
        self._save_offsets()
        unread_df = messages_df.join(self.next_offsets(), "partition_id", "left").where(
            col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
        )
        with temporary_stages(self._spark):
            appended_df = self._messages.append(
                classify_messages(unread_df, self.accepted()), partition_by=["outcome"]
            )
        self._save_offsets()
        return appended_df

    def accepted(self) -> DataFrame:
        """Return the deduplicated events received so far, with their row images."""
        return self._messages.read().where(col("outcome") == "accepted")

    def quarantined(self) -> DataFrame:
        """Return the malformed and invalid messages with their raw values."""
        return self._messages.read().where(col("outcome").isin("malformed", "invalid"))

    def next_offsets(self) -> DataFrame:
        """Return the next offset to consume for each partition."""
        return self._offsets.newest()

    def _save_offsets(self) -> None:
        """Commit offsets for all stored batches, including any whose run crashed before committing."""
        pending_batch_ids = range(
            self._offsets.next_number(), self._messages.next_number()
        )
        if pending_batch_ids:
            new_offsets_df = self._messages.batches(pending_batch_ids).select(
                "partition_id", col("msg_offset") + 1
            )
            offsets_by_partition = (
                self.next_offsets().union(new_offsets_df).groupBy("partition_id")
            )
            self._offsets.append(
                offsets_by_partition.agg(F.max("next_offset").alias("next_offset")),
                pending_batch_ids[-1],
            )
