"""Kafka sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaSink:
    """Publishes from the executors. ``options`` are passed to Spark's Kafka writer and override the defaults."""

    brokers: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self) -> dict[str, str]:
        """Return the producer config. By default, all in-sync replicas must acknowledge each send."""
        return {
            "kafka.bootstrap.servers": ",".join(self.brokers),
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.request.timeout.ms": "10000",
            **self.options,
        }

    @staticmethod
    def records(messages: DataFrame, in_order: bool) -> DataFrame:
        """Convert messages to Kafka producer records.

        Kafka only guarantees ordering per producer, so ordered delivery uses one task per topic
        partition, and the topic's partition count determines the parallelism.
        """
        if in_order:
            # Hash partitioning could assign several topic partitions to one task and leave others idle.
            n_partitions = (messages.agg(F.max("partition")).first()[0] or 0) + 1
            messages = messages.repartitionById(n_partitions, "partition")
        return messages.sortWithinPartitions("position").select(
            "topic", "key", "value", "partition"
        )

    def publish(self, messages: DataFrame, in_order: bool = False) -> None:
        """Send one batch and wait for its acknowledgements."""
        self.records(messages, in_order).write.format("kafka").options(
            **self.writer_options()
        ).save()
