"""Plans that consume the topic and reconcile it with the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rowtide.jobs.consumer import TopicConsumer
from rowtide.operators import topic
from rowtide.plans.shop import TOPIC_RETAINED_FROM, Shop
from rowtide.storage.workspace import new_temp_path


def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the topic's events, quarantine invalid messages and return each message's outcome."""
    outcomes = TopicConsumer(spark, new_temp_path(spark, "consumer")).consume(
        Shop(spark, data_dir).messages()
    )
    return outcomes.select(
        *topic.MESSAGE_POSITION,
        "outcome",
        "event_id",
        "table_name",
        "operation",
        "source_timestamp",
        when(col("event_id").isNotNull(), col("after_data").isNotNull()).alias(
            "has_after"
        ),
    )


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit at-least-once delivery for events that are lost, duplicated, not in the log or not marked as published."""
    shop = Shop(spark, data_dir)
    return topic.reconcile_delivery(shop.log(), shop.messages(), TOPIC_RETAINED_FROM)


def find_out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that would overwrite a newer change if messages were applied in arrival order."""
    shop = Shop(spark, data_dir)
    return topic.find_out_of_order_events(shop.log(), shop.messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that the consumer skipped and must refetch."""
    return topic.find_offset_gaps(Shop(spark, data_dir).messages())
