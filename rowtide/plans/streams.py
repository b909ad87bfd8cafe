"""Streaming jobs, backfilled from the stored tables.

Each table is replayed in several chunks. Between chunks, the job stops and resumes from its checkpoint.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.instants import MINUTE, SECOND
from rowtide.functions.strict_json import with_fields
from rowtide.jobs.intake import EventIngestor
from rowtide.jobs.poller import Poller
from rowtide.jobs.relay import Relay
from rowtide.jobs.views import AggregateView
from rowtide.model import IMAGE_COLUMNS, ROW_KEY_COLUMNS
from rowtide.operators.outbox import build_publish_marks
from rowtide.operators.routing import payload_field
from rowtide.operators.state import filter_table_events
from rowtide.operators.triggers import ChangeTable
from rowtide.plans.drills import FailingOnce, feed_past_outages, restarting
from rowtide.plans.shop import MAIN_SINK, ORDERS, ROUTES, SHIPMENTS, Shop, clock
from rowtide.session import run_concurrently
from rowtide.sinks.folder import FolderSink
from rowtide.sources.chunks import ChunkedFeed
from rowtide.storage.event_log import EventLog
from rowtide.storage.offset_store import OffsetStore
from rowtide.storage.workspace import new_temp_path
from rowtide.streaming import capture
from rowtide.streaming.debounce import ChangeSessionizer
from rowtide.streaming.documents import (
    NestedDocuments,
    member_changes_from_log,
    to_member_changes,
)
from rowtide.streaming.monitoring import AckTimeoutMonitor, StreamingMetrics
from rowtide.streaming.replication import TopicReplica
from rowtide.streaming.runner import backfill, for_each_batch
from rowtide.streaming.timelines import ChangeClassifier, RowHistory
from rowtide.streaming.transactions import TransactionAssembler
from rowtide.streaming.widening import WideningTable


def _create_log_feed(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> ChunkedFeed:
    return ChunkedFeed(Shop(spark, data_dir).log().drop(*without), "id")


def capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into a new log, injecting one failure between writing a batch and saving its offset."""
    base_dir = new_temp_path(spark, "capture-stream")
    offset_store = FailingOnce(OffsetStore(spark, f"{base_dir}/offsets"), "advance")
    poller = Poller(EventLog(spark, f"{base_dir}/log"), offset_store, clock)
    start_query = partial(
        capture.capture_stream,
        table=ORDERS,
        poller=poller,
        checkpoint=f"{base_dir}/checkpoint",
    )
    backfill(
        restarting(start_query), ChunkedFeed(Shop(spark, data_dir).source(ORDERS), "id")
    )
    return with_fields(
        poller.log.stored(),
        "after_data",
        "status string, amount_cents bigint, note string",
    ).select(
        "row_key",
        "id",
        "event_id",
        "table_name",
        "operation",
        "source_timestamp",
        "fields.*",
        poller.offset_of(ORDERS).alias("final_offset"),
    )


def relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to a sink, injecting send and publish-mark failures, and report each event's delivery status."""
    base_dir = new_temp_path(spark, "relay-stream")
    log = EventLog(spark, f"{base_dir}/log", inherited=Shop(spark, data_dir).log())
    sink = FolderSink(spark, f"{base_dir}/topic")
    relay = Relay(
        FailingOnce(sink, "publish"),
        FailingOnce(log.marks(MAIN_SINK), "add"),
        clock=clock,
    )
    start_query = partial(
        capture.relay_stream, relay=relay, checkpoint=f"{base_dir}/checkpoint"
    )
    backfill(restarting(start_query), ChunkedFeed(log.stored(), "id"))

    delivery_counts_df = sink.read().groupBy(col("key").alias("event_id")).count()
    was_sent = col("count").isNotNull()
    return (
        log.read(MAIN_SINK)
        .join(delivery_counts_df, "event_id", "left")
        .select(
            "id",
            "event_id",
            was_sent.alias("was_sent"),
            coalesce("count", lit(0)).alias("n_copies"),
            "published",
            when(~was_sent, col("published_at")).alias("earlier_published_at"),
        )
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream undelivered events to each sink. The search sink fails midway and restarts after the others finish."""
    shop = Shop(spark, data_dir)
    base_dir = new_temp_path(spark, "fan-out-stream")
    log = EventLog(spark, f"{base_dir}/log", inherited=shop.log())
    attempts_df = shop.attempts()
    sinks = {name: FolderSink(spark, f"{base_dir}/sinks/{name}") for name in ROUTES}

    def create_relay(name: str) -> Relay:
        marks = log.marks(name)
        marks.add(build_publish_marks(log.stored(), attempts_df, name))
        marks = FailingOnce(marks, "add") if name == "search" else marks
        return Relay(
            sinks[name],
            marks,
            filters=ROUTES[name],
            stored_marks_apply=name == MAIN_SINK,
            clock=clock,
        )

    relays = dict(
        zip(
            ROUTES,
            run_concurrently(spark, [partial(create_relay, name) for name in ROUTES]),
        )
    )
    feed = ChunkedFeed(log.stored(), "id")
    checkpoint_dir = f"{base_dir}/checkpoints"
    queries = capture.fan_out_stream(
        feed.stream(), relays, checkpoint_dir, every=SECOND / 20
    )
    failed_relays = {name: relays[name] for name in feed_past_outages(feed, queries)}
    for query in capture.fan_out_stream(
        feed.stream(), failed_relays, checkpoint_dir
    ).values():
        query.awaitTermination()

    sink_dfs = (
        sink.read().withColumn("sink", lit(name)) for name, sink in sinks.items()
    )
    delivery_counts_df = (
        reduce(DataFrame.unionByName, sink_dfs)
        .groupBy("sink", col("position").alias("id"))
        .count()
    )
    events_df = delivery_counts_df.join(log.stored(), "id")
    return events_df.select(
        "sink", "event_id", "table_name", "operation", col("count").alias("n_copies")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming events into the log or the dead-letter table, and return each event's destination."""
    shop = Shop(spark, data_dir)
    base_dir = new_temp_path(spark, "ingest-stream")
    log = EventLog(
        spark, f"{base_dir}/log", inherited=shop.log(), position="arrival_no bigint"
    )
    ingestor = EventIngestor(log, f"{base_dir}/dead-letters", clock)
    start_query = partial(
        capture.ingest_stream, intake=ingestor, checkpoint=f"{base_dir}/checkpoint"
    )
    backfill(start_query, ChunkedFeed(shop.envelopes(), "arrival_no"))

    def tag_destination(
        df: DataFrame, destination: str, table_name_col: str
    ) -> DataFrame:
        return df.select(
            "arrival_no",
            lit(destination).alias("destination"),
            "event_id",
            table_name_col,
            "operation",
        )

    dead_letters_df = tag_destination(
        ingestor.dead_letters(), "dead", "source_meta.table_name"
    )
    return tag_destination(log.appended(), "log", "table_name").unionByName(
        dead_letters_df
    )


def stream_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the orders table from the topic and return the replica."""
    schema = "account_id bigint, status string, amount_cents bigint, note string"
    replica = TopicReplica(
        spark, new_temp_path(spark, "topic-replica"), "orders", "id", schema
    )
    backfill(
        replica.start,
        ChunkedFeed(Shop(spark, data_dir).messages(), unix_micros("broker_time")),
    )
    orders_df = replica.read().select("row_id", "fields.*", "source_timestamp")
    return orders_df.withColumnsRenamed(
        {"row_id": "order_id", "source_timestamp": "changed_at"}
    )


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changes as they stream in, correcting earlier results when an event arrives late."""
    job = ChangeClassifier(spark, new_temp_path(spark, "classified"))
    backfill(job.start, _create_log_feed(spark, data_dir))
    return job.read("id", *ROW_KEY_COLUMNS, "previous_id", "operation", "before_data")


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history from the stream, with a validity interval for every row version."""
    job = RowHistory(spark, new_temp_path(spark, "history"))
    backfill(job.start, _create_log_feed(spark, data_dir))
    return job.read()


def stream_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce each row's changes with a five-minute session gap to reduce the load on slow sinks."""
    job = ChangeSessionizer(spark, new_temp_path(spark, "bursts"), 5 * MINUTE)
    backfill(job.start, _create_log_feed(spark, data_dir, without=IMAGE_COLUMNS))
    return job.read()


def stream_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain account counts and balance aggregates per tier from the stream."""
    base_dir = new_temp_path(spark, "tier-totals")
    view = AggregateView(
        spark, f"{base_dir}/view", "accounts", "tier string", "balance_cents"
    )
    backfill(
        lambda log_df: for_each_batch(
            filter_table_events(log_df, "accounts"),
            view.advance,
            f"{base_dir}/checkpoint",
        ),
        _create_log_feed(spark, data_dir),
    )
    return view.read().withColumnsRenamed(
        {"n_rows": "n_accounts", "total": "sum_cents", "average": "avg_cents"}
    )


def stream_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one JSON document per order, with nested payments and shipments, for a search index."""
    shop = Shop(spark, data_dir)
    change_table = ChangeTable(SHIPMENTS)
    job = NestedDocuments(
        spark,
        new_temp_path(spark, "order-documents"),
        "order",
        ["payments", "shipments"],
    )

    def build_order_key(order_id: Column) -> Column:
        return concat(lit('{"id":'), order_id.cast("string"), lit("}"))

    def start_query(log_df: DataFrame, audit_df: DataFrame) -> StreamingQuery:
        op_code = col(change_table.code)
        shipment_json = to_json(
            struct("shipment_id", "carrier", "stage", "weight_g"),
            {"ignoreNullFields": "false"},
        )
        return job.start(
            member_changes_from_log(log_df, "orders", "order", owner=col("row_key")),
            member_changes_from_log(
                log_df,
                "payments",
                "payments",
                owner=build_order_key(payload_field("order_id", "bigint")),
            ),
            to_member_changes(
                audit_df.where(
                    op_code.isin(
                        change_table.deleted,
                        change_table.inserted,
                        change_table.new_half,
                    )
                ),
                "shipments",
                key=col("shipment_id"),
                version=(col(change_table.position), op_code),
                owner=build_order_key(col("order_id")),
                json=when(op_code != change_table.deleted, shipment_json),
                rank=col("shipment_id"),
            ),
        )

    def concat_stages(field_name: str) -> Column:
        return array_join(col("fields")[field_name]["stage"], ",", "?")

    backfill(
        start_query,
        _create_log_feed(spark, data_dir),
        ChunkedFeed(shop.shipment_changes(), change_table.position),
    )
    stage_array_type = "array<struct<stage: string>>"
    document_schema = f"order struct<status: string>, payments {stage_array_type}, shipments {stage_array_type}"
    return with_fields(job.read(), "document", document_schema).select(
        "row_key",
        "document",
        "fields.order.status",
        size("fields.payments").cast("bigint").alias("n_payments"),
        size("fields.shipments").cast("bigint").alias("n_shipments"),
        concat_stages("payments").alias("payment_stages"),
        concat_stages("shipments").alias("shipment_stages"),
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments into a table, evolving its schema as new columns appear, and return the table."""
    table = WideningTable(spark, new_temp_path(spark, "payments"), "payments")
    backfill(table.start, _create_log_feed(spark, data_dir))
    return table.read("""
        order_id bigint, stage string, kind string, method string, currency string, terminal string,
        amount string, amount_cents bigint
        """)


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dashboard table of hourly throughput and capture lag, refreshed every 15 minutes."""
    job = StreamingMetrics(spark, new_temp_path(spark, "metrics"))
    backfill(job.start, _create_log_feed(spark, data_dir, without=IMAGE_COLUMNS))
    return job.read()


def stream_ack_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account events that the search sink did not acknowledge within one minute."""
    monitor = AckTimeoutMonitor(
        spark, new_temp_path(spark, "ack-watch"), "search", within=MINUTE
    )
    backfill(
        lambda log_df, attempts_df: monitor.start(
            log_df.where(col("table_name") == "accounts"), attempts_df
        ),
        _create_log_feed(spark, data_dir, without=IMAGE_COLUMNS),
        ChunkedFeed(Shop(spark, data_dir).attempts(), "attempt_id"),
    )
    monitor.close()
    return monitor.read()


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the billing database's transactions as they commit, and report the status of every transaction."""
    job = TransactionAssembler(spark, new_temp_path(spark, "transactions"))
    backfill(job.start, ChunkedFeed(Shop(spark, data_dir).transaction_log(), "lsn"))
    return job.read()
