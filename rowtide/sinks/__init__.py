"""Message sinks: Kafka, or a directory that emulates a topic."""

from typing import Protocol

from pyspark.sql import DataFrame

# `position` is the intended delivery order. If `partition` is set, the message must be sent to that
# topic partition, and ordering must be preserved within it.
MESSAGE_SCHEMA = "topic string, key string, value string, event_id string, partition int, position bigint"


class Sink(Protocol):
    """A sink connector."""

    def publish(self, messages: DataFrame, in_order: bool = False) -> None:
        """Deliver all messages or raise an error. With ``in_order``, preserve ordering within each partition."""
