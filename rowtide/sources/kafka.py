"""Kafka source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def to_topic_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the schema that the topic operators expect."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("broker_time"),
    )


def stream_topic(
    spark: SparkSession,
    brokers: Sequence[str],
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic as a stream, starting by default from the earliest retained offset."""
    defaults = {
        "kafka.bootstrap.servers": ",".join(brokers),
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return to_topic_messages(
        spark.readStream.format("kafka")
        .options(**{**defaults, **(options or {})})
        .load()
    )
