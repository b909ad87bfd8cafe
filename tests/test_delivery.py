import json

import pyarrow.parquet as pq
import pytest

from rowtide.cli import main, plans
from rowtide.jobs.consumer import TopicConsumer
from rowtide.model import EVENT_COLUMNS, OFFSET_SCHEMA, TOPIC_SCHEMA
from rowtide.operators.envelope import from_log_rows, to_log_rows, to_messages
from rowtide.operators.outbox import replay, to_keyed_messages
from rowtide.sinks.kafka import KafkaSink
from rowtide.sources.kafka import to_topic_messages
from rowtide.storage.event_log import Marks
from tests.builders import (
    clock,
    make_event,
    make_df,
    items,
    make_log_df,
    timestamp_at_minute,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def marks(spark, tmp_path):
    return Marks(spark, f"{tmp_path}/marks")


def test_message_embeds_valid_images_verbatim_and_omits_malformed_ones(spark):
    image = '{"note":null,"ratio":0.12345678901234567890123456789012345678901234}'
    # The truncated before image is synthetic.
    log_df = make_log_df(
        spark, make_event(1, 1, 0.002, after=image, before_data='{"cut')
    )
    [(topic, key, value)] = collect_sorted_rows(
        to_messages(log_df), "topic", "key", "value"
    )
    assert (topic, key) == ("cdc-events", "e1")
    assert image in value
    assert json.loads(value) == {
        "event_id": "e1",
        "source": {
            "connector": "postgres",
            "database": "source_db",
            "schema": "public",
            "table": "items",
            "ts": "2024-01-01T00:00:00.12Z",
        },
        "operation": "UPSERT",
        "after": json.loads(image),
        "schema_version": 1,
        "timestamp": "2024-01-01T00:01:00.12Z",
    }


def test_log_rows_round_trip_through_envelopes(spark):
    log_df = make_log_df(
        spark,
        make_event(1, 1, 0, after={"a": 1}),
        make_event(2, None, 1, "DELETE", before_data="{}"),
    )
    assert collect_sorted_rows(
        to_log_rows(from_log_rows(log_df)), *EVENT_COLUMNS
    ) == collect_sorted_rows(log_df, *EVENT_COLUMNS)


def test_kafka_sink_uses_acks_all_and_orders_records_within_partitions(spark):
    sink = KafkaSink(["a.example:9092", "b.example:9092"])
    assert sink.writer_options()["kafka.acks"] == "all"
    messages_df = to_keyed_messages(
        make_log_df(spark, make_event(1, 1, 9), make_event(2, 1, 3)), "changes", 1
    )
    records_df = sink.records(messages_df, in_order=True)
    assert records_df.columns == ["topic", "key", "value", "partition"]
    assert [json.loads(row.value)["event_id"] for row in records_df.collect()] == [
        "e2",
        "e1",
    ]


def test_converts_kafka_records_to_topic_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = to_topic_messages(
        make_df(spark, schema, [(b"k", "é".encode(), 2, 7, timestamp_at_minute(1))])
    )
    assert messages_df.dtypes == make_df(spark, TOPIC_SCHEMA, []).dtypes
    assert collect_sorted_rows(messages_df) == [
        (7, 2, "k", "é", timestamp_at_minute(1))
    ]


def test_replay_ranges_exclude_start_and_include_end(spark):
    log_df = make_log_df(
        spark,
        *(make_event(n, n, n) for n in range(1, 6)),
        make_event(6, 1, 3, table_name="other"),
    )
    assert collect_sorted_rows(replay(log_df, id_range=(1, 3)), "id") == [(2,), (3,)]
    assert collect_sorted_rows(
        replay(
            log_df,
            ["items"],
            time_range=(timestamp_at_minute(2), timestamp_at_minute(4)),
        ),
        "id",
    ) == [(3,), (4,)]


def test_consumer_resumes_from_offsets_and_deduplicates_across_batches(spark, tmp_path):
    [(value,)] = collect_sorted_rows(
        to_messages(make_log_df(spark, make_event(1, 1, 0, after='{"a":null}'))),
        "value",
    )
    first_batch = [
        (0, 0, None, value, timestamp_at_minute(1)),
        (1, 0, None, "ping", timestamp_at_minute(1)),
    ]
    consumer = TopicConsumer(spark, str(tmp_path))
    consumer.consume(make_df(spark, TOPIC_SCHEMA, first_batch))
    outcomes_df = consumer.consume(
        make_df(
            spark,
            TOPIC_SCHEMA,
            [*first_batch, (5, 1, None, value, timestamp_at_minute(2))],
        )
    )
    assert collect_sorted_rows(outcomes_df, "partition_id", "outcome") == [
        (1, "duplicate")
    ]
    assert collect_sorted_rows(consumer.accepted(), "event_id", "after_data") == [
        ("e1", '{"a":null}')
    ]
    assert collect_sorted_rows(consumer.quarantined(), "msg_value") == [("ping",)]
    assert collect_sorted_rows(consumer.next_offsets()) == [(0, 2), (1, 6)]


def test_cli_lists_and_runs_plans(spark, shop_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(plans())
    main(["run", "resolve_offsets", shop_dir, "--output", f"{tmp_path}/result"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert ("postgres:stock", "invalid") in collect_sorted_rows(
        result_df, "connector_id", "offset_state"
    )
