"""Plans that deliver events from the log to sinks and monitor delivery."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_keys,
    timestamp_micros,
    unix_micros,
    when,
)

from rowtide.functions.columns import to_sorted_csv
from rowtide.functions.instants import SECOND, utc
from rowtide.functions.strict_json import as_integer, variant_to_object, typed_fields
from rowtide.jobs.relay import Relay
from rowtide.model import IMAGE_COLUMNS, ROW_KEY_COLUMNS
from rowtide.operators import delivery, outbox, routing
from rowtide.operators.envelope import from_messages, to_messages
from rowtide.operators.prediction import predict_failures
from rowtide.operators.rewriting import Drop
from rowtide.plans.drills import FailingOnce, tolerating_outage
from rowtide.plans.shop import (
    LAST_WEEK_START,
    MAIN_SINK,
    ORDERS,
    POLLED_TABLES,
    ROUTES,
    Shop,
    clock,
)
from rowtide.scaling.ordered import annotate, position
from rowtide.service import Route, Service, ServiceConfig
from rowtide.sinks.folder import FolderSink
from rowtide.sources.table import SourceTable
from rowtide.storage.event_log import EventLog, Marks
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path


def _read_ranked_messages(sink: FolderSink) -> DataFrame:
    """Read a sink's messages, adding their ``rank`` in send order and the deserialized ``event``."""
    return from_messages(
        annotate(sink.read(), [], ["position"], rank=position()), "value"
    )


def capture_and_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end through a sink outage and a restart, and return the delivered events."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "service")
    sink = FolderSink(spark, f"{work_dir}/topic")
    config = ServiceConfig(
        connector="postgres",
        tables=shop.readers(*POLLED_TABLES),
        state_dir=f"{work_dir}/state",
        sinks={MAIN_SINK: FailingOnce(sink, "publish")},
    )
    service = Service(spark, config, shop.log(), shop.offsets(), clock)
    last_inherited_id = service.log.last_id()
    with tolerating_outage():
        service.run_once()
    restarted_service = Service(spark, config, shop.log(), shop.offsets(), clock)
    restarted_service.run_once().raise_failures()

    delivered_df = restarted_service.log.read(MAIN_SINK).join(
        sink.read(), "event_id", "left_semi"
    )
    old_id = when(col("id") <= last_inherited_id, col("id"))
    return delivered_df.select(
        "event_id",
        *ROW_KEY_COLUMNS,
        "operation",
        "source_timestamp",
        old_id.alias("old_id"),
        "published",
    )


def serve_continuously(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service continuously over successive source snapshots, with a sink outage and a restart."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "service")
    snapshots = {table: shop.earlier_states(table) for table in POLLED_TABLES}
    read_at_micros = unix_micros("read_at")
    snapshot_times_df = reduce(
        DataFrame.union, (df.select(read_at_micros) for df in snapshots.values())
    ).distinct()
    pending_snapshot_times = sorted(row[0] for row in snapshot_times_df.collect())

    def read_current_snapshot(table: SourceTable) -> DataFrame:
        if (snapshot_time := next(iter(pending_snapshot_times), None)) is None:
            return shop.source(table)
        return (
            snapshots[table]
            .where(col("read_at") == timestamp_micros(lit(snapshot_time)))
            .drop("read_at")
        )

    sink = FolderSink(spark, f"{work_dir}/topic")
    readers = {table: partial(read_current_snapshot, table) for table in POLLED_TABLES}
    config = ServiceConfig(
        "postgres",
        readers,
        f"{work_dir}/state",
        {MAIN_SINK: FailingOnce(sink, "publish")},
    )
    for remaining_at_stop in (len(pending_snapshot_times) // 2, 0):
        with Service(spark, config, shop.log(), shop.offsets(), clock).start(
            SECOND / 10, SECOND / 10
        ) as service:
            while len(pending_snapshot_times) > remaining_at_stop:
                service.await_poll()
                pending_snapshot_times = pending_snapshot_times[1:]
            if not pending_snapshot_times:
                service.await_delivery()

    quantity_fields = {
        "orders": "amount_cents",
        "accounts": "balance_cents",
        "stock": "on_hand",
    }
    after_image = variant_to_object(col("event.after"))
    table_name = col("event.table_name")
    quantity = coalesce(
        *(
            when(table_name == table, after_image[field])
            for table, field in quantity_fields.items()
        )
    )
    received_df = (
        from_messages(sink.read(), "value")
        .select("event_id", as_integer(quantity).alias("quantity"))
        .distinct()
    )
    old_id = when(col("id") <= shop.log().agg(F.max("id")).first()[0], col("id"))
    return received_df.join(service.log.read(MAIN_SINK), "event_id").select(
        "event_id",
        *ROW_KEY_COLUMNS,
        "operation",
        "source_timestamp",
        old_id.alias("old_id"),
        when(old_id.isNull(), col("quantity")).alias("quantity"),
        "published",
    )


def deliver_per_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the outbox unchanged to one sink, and only masked account events, ordered per row key, to another."""
    work_dir = new_temp_path(spark, "service")
    sinks = {
        name: FolderSink(spark, f"{work_dir}/sinks/{name}")
        for name in (MAIN_SINK, "search")
    }
    masked_route = Route(
        sinks["search"],
        ROUTES["search"],
        [Drop(["full_name", "email", "phone", "address"])],
        keyed_partitions=12,
    )
    config = ServiceConfig(
        "postgres", {}, f"{work_dir}/state", {**sinks, "search": masked_route}
    )
    Service(spark, config, Shop(spark, data_dir).log(), clock=clock).deliver()

    received_df = reduce(
        DataFrame.union,
        (sink.read().withColumn("sink", lit(name)) for name, sink in sinks.items()),
    )
    before_image, after_image = (
        variant_to_object(col("event")[field]) for field in ("before", "after")
    )
    return from_messages(
        annotate(received_df, ["sink", "key"], ["position"], key_seq=position()),
        "value",
    ).select(
        "sink",
        "event.event_id",
        col("key").alias("msg_key"),
        "key_seq",
        to_sorted_csv(map_keys(before_image)).alias("before_fields"),
        to_sorted_csv(map_keys(after_image)).alias("after_fields"),
        *typed_fields(after_image, "email string, balance_cents bigint"),
    )


def deliver_filtered_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the orders, store every change and deliver only updates to existing orders."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "service")
    sink = FolderSink(spark, f"{work_dir}/topic")
    config = ServiceConfig(
        connector="postgres",
        tables=shop.readers(ORDERS),
        state_dir=f"{work_dir}/state",
        sinks={MAIN_SINK: sink},
        filters=["operation = 'UPDATE'"],
        classify=True,
    )
    service = Service(spark, config, shop.log(), shop.offsets(), clock)
    service.capture().raise_failures()
    service.deliver(include_inherited=False)

    # Messages do not include the row key, so look it up in the log.
    appended_df = service.log.appended().select("event_id", "row_key", "before_data")
    return (
        from_messages(sink.read(), "value")
        .join(appended_df, "event_id")
        .select(
            "row_key",
            "event.operation",
            "event.source_timestamp",
            "before_data",
            *typed_fields(
                variant_to_object(col("event.after")),
                "status string, amount_cents bigint",
            ),
        )
    )


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 unpublished events in the outbox."""
    return outbox.get_pending_events(Shop(spark, data_dir).log()).select(
        "id",
        "batch_rank",
        "event_id",
        "table_name",
        "operation",
        *IMAGE_COLUMNS,
        "schema_version",
        "source_timestamp",
        "ingest_timestamp",
    )


def relay_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pending events, mark them as published and return the messages read back from the sink."""
    work_dir = new_temp_path(spark, "relay")
    sink = FolderSink(spark, f"{work_dir}/topic")
    Relay(sink, Marks(spark, f"{work_dir}/marks"), clock=clock).deliver(
        Shop(spark, data_dir).log()
    )
    return _read_ranked_messages(sink).select(
        col("key").alias("msg_key"),
        col("rank").alias("send_rank"),
        "topic",
        col("value").alias("msg_value"),
        "event.table_name",
        "event.operation",
        "event.source_timestamp",
        col("event.before").isNotNull().alias("has_before"),
        col("event.after").isNotNull().alias("has_after"),
    )


def relay_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a 12-partition topic, partitioned by row key to preserve per-row ordering."""
    work_dir = new_temp_path(spark, "keyed-relay")
    sink = FolderSink(spark, f"{work_dir}/topic")
    Relay(
        sink, Marks(spark, f"{work_dir}/marks"), keyed_partitions=12, clock=clock
    ).deliver(Shop(spark, data_dir).log())
    received_df = sink.read().withColumn("is_tombstone", col("value").isNull())
    return annotate(received_df, ["key"], ["position"], key_seq=position()).select(
        "event_id",
        col("key").alias("msg_key"),
        "key_seq",
        "is_tombstone",
        col("partition").alias("partition_id"),
        col("position").alias("partition_seq"),
    )


def replay_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a week of order and payment events to a dedicated sink to backfill a consumer."""
    replay_range = (utc("2024-01-08"), utc("2024-01-15"))
    sink = FolderSink(spark, new_temp_path(spark, "replay"))
    sink.publish(
        to_messages(
            outbox.replay(
                Shop(spark, data_dir).log(),
                ["orders", "payments"],
                time_range=replay_range,
            )
        )
    )
    return _read_ranked_messages(sink).select(
        "event.event_id",
        col("rank").alias("replay_rank"),
        "event.table_name",
        "event.operation",
        "event.schema_version",
        "event.source_timestamp",
        "event.ingest_timestamp",
    )


def mark_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark events acknowledged by the main sink as published and return every event's publish status."""
    shop = Shop(spark, data_dir)
    log = EventLog(spark, new_temp_path(spark, "log"), inherited=shop.log())
    log.marks(MAIN_SINK).add(
        outbox.build_publish_marks(log.stored(), shop.attempts(), MAIN_SINK)
    )
    return log.read(MAIN_SINK).select(
        "id", "event_id", "published", "published_at", "newly_marked"
    )


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter on envelope and payload fields to return payment updates whose new stage is settled or refunded."""
    filters = [
        "operation = 'UPDATE'",
        "table_name = 'payments'",
        routing.payload_field("stage", "string").isin("settled", "refunded"),
    ]
    return routing.filter_events(Shop(spark, data_dir).log(), filters).select(
        "id",
        "event_id",
        "row_key",
        "after_data",
        routing.payload_field("stage", "string", "before_data").alias("old_stage"),
        routing.payload_field("stage", "string", "after_data").alias("new_stage"),
    )


def fan_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each event to the partition of every sink whose route matches, with a per-sink sequence number."""
    large_order_filters = [
        "table_name = 'orders'",
        routing.payload_field("amount_cents", "bigint") >= 20_000,
    ]
    routed_df = routing.numbered_fan_out(
        Shop(spark, data_dir).log(), {**ROUTES, "large_orders": large_order_filters}
    )
    saved_df = save_table(
        routed_df, new_temp_path(spark, "fan-out"), partition_by=["sink"]
    )
    return saved_df.select("sink", "event_id", "sink_seq", "table_name", "operation")


def sink_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog and the highest contiguously acknowledged log ID for each sink and table."""
    shop = Shop(spark, data_dir)
    return delivery.compute_sink_progress(
        shop.log(), shop.attempts(), ROUTES, MAIN_SINK
    )


def plan_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retry queue, dead-lettering deliveries that have exhausted their retries."""
    decisions_df = delivery.plan_retries(Shop(spark, data_dir).attempts())
    return save_table(
        decisions_df, new_temp_path(spark, "retries"), partition_by=["decision"]
    )


def retry_due_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed deliveries whose backoff has elapsed and return the events each sink received."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "retried")
    due_retries_df = delivery.get_due_retries(
        shop.log(), delivery.plan_retries(shop.attempts()), clock()
    )
    # A single write covers every sink in the attempt log. Add a prefix because partition values cannot be empty.
    messages_df = to_messages(due_retries_df, carrying=["sink"]).withColumn(
        "destination", concat(lit("to_"), F.hex("sink"))
    )
    sent_df = save_table(
        messages_df, f"{work_dir}/sinks", partition_by=["destination"]
    ).withColumnRenamed("position", "log_id")
    marks_df = sent_df.select(
        "sink", "event_id", "log_id", lit(clock()).alias("published_at")
    )
    return save_table(marks_df, f"{work_dir}/marks").drop("published_at")


def sink_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a sink had five or more consecutive failed delivery attempts."""
    return delivery.detect_sink_outages(Shop(spark, data_dir).attempts())


def trace_event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's latency by stage, from the source change to the sink's acknowledgement."""
    shop = Shop(spark, data_dir)
    return delivery.compute_stage_latencies(shop.log(), shop.attempts())


def predict_delivery_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of each first delivery attempt in the last week, training on earlier weeks."""
    shop = Shop(spark, data_dir)
    return predict_failures(shop.log(), shop.attempts(), LAST_WEEK_START)
