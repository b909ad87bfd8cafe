"""Plans that capture changes into the event log from polling, snapshots, change feeds and external connectors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    when,
)

from rowtide.functions.columns import to_sorted_csv
from rowtide.functions.images import row_key
from rowtide.functions.instants import DAY
from rowtide.functions.strict_json import parse_object, typed_fields, with_fields
from rowtide.jobs import feeds
from rowtide.jobs.intake import EventIngestor, copy_log_rows, store_events
from rowtide.jobs.poller import Poller
from rowtide.model import EVENT_COLUMNS, IMAGE_COLUMNS, ROW_KEY_COLUMNS
from rowtide.operators import polling, snapshots, validation
from rowtide.operators.envelope import find_duplicate_changes
from rowtide.operators.triggers import ChangeTable
from rowtide.plans.shop import (
    ACCOUNTS,
    BILLING,
    ORDERS,
    ORDERS_EXPORTED_AT,
    POLLED_TABLES,
    SHIPMENTS,
    Shop,
    clock,
)
from rowtide.sources.table import SourceTable
from rowtide.storage.event_log import EventLog
from rowtide.storage.offset_store import OffsetStore
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path


def _create_resumed_poller(shop: Shop, purpose: str) -> Poller:
    """Create a poller that resumes from the shop's log and offsets and writes to its own temp directory."""
    work_dir = new_temp_path(shop.spark, purpose)
    log = EventLog(shop.spark, f"{work_dir}/log", inherited=shop.log())
    return Poller(
        log,
        OffsetStore(shop.spark, f"{work_dir}/offsets", inherited=shop.offsets()),
        clock,
    )


def capture_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll all source tables from their saved offsets into the log and return the appended events."""
    shop = Shop(spark, data_dir)
    poller = _create_resumed_poller(shop, "capture")
    poller.capture_tables(shop.readers(*POLLED_TABLES))
    return poller.log.appended().select(
        *ROW_KEY_COLUMNS,
        "id",
        "event_id",
        "connector",
        "database_name",
        "schema_name",
        "operation",
        "schema_version",
        "source_timestamp",
        "published",
        "after_data",
    )


def poll_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page for each source table: the 100 oldest rows after its offset."""
    shop = Shop(spark, data_dir)
    cursors = polling.cursors(shop.offsets(), POLLED_TABLES)

    def fetch_page(table: SourceTable) -> DataFrame:
        return polling.poll_page(shop.source(table), table, cursors.get(table)).select(
            lit(table.name).alias("table_name"),
            "page_rank",
            row_key(table.keys).alias("row_key"),
            table.watermark,
            "has_more",
        )

    return reduce(DataFrame.unionByName, map(fetch_page, POLLED_TABLES))


def source_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's capture backlog and its count of null-watermark rows, which are never polled."""
    shop = Shop(spark, data_dir)
    cursors = polling.cursors(shop.offsets(), POLLED_TABLES)
    backlog_dfs = (
        polling.measure_backlog(shop.source(table), table, cursors.get(table))
        for table in POLLED_TABLES
    )
    return reduce(DataFrame.unionByName, backlog_dfs)


def poll_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the orders into pages of 100 rows, each with the cursor for the next page."""
    return polling.plan_pages(Shop(spark, data_dir).source(ORDERS), ORDERS).select(
        "page_no",
        "n_rows",
        col("first_key.id").alias("first_id"),
        "cursor_time",
        col("cursor_key.id").alias("cursor_id"),
        "n_tied_beyond",
    )


def poll_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan orders in a 14-day lookback window before the offset and capture those that polling missed."""
    shop = Shop(spark, data_dir)
    scanned_df = _create_resumed_poller(shop, "lookback").sweep(
        shop.source(ORDERS), ORDERS, 14 * DAY
    )
    return scanned_df.select(
        "row_key", col("source_timestamp").alias("updated_at"), "n_logged", "recovered"
    )


def bootstrap_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new log from the orders snapshot, then poll the live table from the snapshot's high watermark."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "bootstrap")
    poller = Poller(
        EventLog(spark, f"{work_dir}/log"),
        OffsetStore(spark, f"{work_dir}/offsets"),
        clock,
    )
    poller.bootstrap(shop.orders_export(), ORDERS, ORDERS_EXPORTED_AT)
    last_snapshot_id = poller.log.last_id()
    handover_offset = poller.offset_of(ORDERS)
    poller.capture_tables(shop.readers(ORDERS)).raise_failures()
    return with_fields(
        poller.log.stored(), "after_data", "status string, amount_cents bigint"
    ).select(
        when(col("id") <= last_snapshot_id, "snapshot")
        .otherwise("poll")
        .alias("phase"),
        "row_key",
        "operation",
        "source_timestamp",
        "after_data",
        "fields.*",
        handover_offset.alias("handover_offset"),
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the orders snapshot against the live table, write the change events and return a summary of each."""
    shop = Shop(spark, data_dir)
    events_df = snapshots.diff_snapshots(
        shop.orders_export(), shop.source(ORDERS), ORDERS, clock()
    )
    image_schema = "id bigint, status string, amount_cents bigint"
    return (
        save_table(events_df, new_temp_path(spark, "snapshot-diff"))
        .transform(with_fields, "before_data", image_schema, "old")
        .transform(with_fields, "after_data", image_schema, "new")
        .select(
            coalesce("new.id", "old.id").alias("id"),
            "operation",
            "changed_columns",
            col("old.status").alias("old_status"),
            col("new.status").alias("new_status"),
            col("old.amount_cents").alias("old_amount_cents"),
            col("new.amount_cents").alias("new_amount_cents"),
            "source_timestamp",
        )
    )


def capture_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the billing database's committed changes as events, numbered in commit order."""
    records_df = Shop(spark, data_dir).transaction_log()
    events_df = feeds.capture_transaction_log(
        records_df, BILLING, new_temp_path(spark, "transaction-log"), clock
    )
    return events_df.withColumnRenamed("id", "source_seq").select(
        "source_seq",
        "commit_lsn",
        "lsn",
        "txid",
        *ROW_KEY_COLUMNS,
        "operation",
        *IMAGE_COLUMNS,
        "source_timestamp",
    )


def capture_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trigger-captured shipment changes as events, pairing the before and after rows of each update."""
    audit_df = Shop(spark, data_dir).shipment_changes()
    image_schema = "shipment_id bigint, stage string"
    return (
        feeds.capture_change_table(
            audit_df,
            ChangeTable(SHIPMENTS),
            new_temp_path(spark, "change-table"),
            clock,
        )
        .transform(with_fields, "before_data", image_schema, "old")
        .transform(with_fields, "after_data", image_schema, "new")
        .select(
            "change_id",
            coalesce("new.shipment_id", "old.shipment_id").alias("shipment_id"),
            "operation",
            "source_timestamp",
            *IMAGE_COLUMNS,
            col("old.stage").alias("old_stage"),
            col("new.stage").alias("new_stage"),
        )
    )


def encode_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode accounts as JSON row images and decode fields of several types to show a lossless round trip."""
    members = col("members")
    image_schema = """
        badge string, full_name string, credit_limit decimal(12,2), opened_on date,
        address struct<city: string>, updated_at timestamp, tags array<string>
    """
    null_fields = map_keys(map_filter(members, lambda _, value: is_variant_null(value)))
    return (
        polling.row_images(Shop(spark, data_dir).source(ACCOUNTS), ACCOUNTS.keys)
        .withColumn("members", parse_object("image"))
        .select(
            "row_key",
            "image",
            to_sorted_csv(null_fields).alias("null_fields"),
            *typed_fields(members, image_schema),
        )
        .withColumns({"address": col("address.city"), "tags": array_size("tags")})
        .withColumnsRenamed(
            {"badge": "badge_base64", "address": "city", "tags": "n_tags"}
        )
    )


def assign_content_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged event a content-based ID to detect duplicates captured under different random IDs."""
    return find_duplicate_changes(Shop(spark, data_dir).log())


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming events that meet the log's constraints, deduplicated by event ID, and return the new rows."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "ingest")
    log = EventLog(spark, f"{work_dir}/log", inherited=shop.log())
    appended_df = store_events(shop.envelopes(), log, f"{work_dir}/rejected", clock)
    return appended_df.select("event_id", "id", *EVENT_COLUMNS[1:], "published")


def hand_over_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy unpublished events to a new deployment's log, preserving their order and event IDs."""
    outbox_df = Shop(spark, data_dir).log().where(~col("published"))
    return copy_log_rows(
        outbox_df, EventLog(spark, new_temp_path(spark, "handover")), clock
    ).select("id", *EVENT_COLUMNS)


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition incoming events by validation result and return the dead letters with their rejection reasons."""
    validated_df = validation.dead_letters(Shop(spark, data_dir).envelopes())
    dead_letters_df = save_table(
        validated_df, new_temp_path(spark, "dead-letters"), partition_by=["verdict"]
    ).where("verdict = 'dead'")
    return dead_letters_df.select(
        "arrival_no", "reason", "event_id", "operation", *IMAGE_COLUMNS
    )


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming events, then repair and redrive the dead letters and return the outcome of each."""
    shop = Shop(spark, data_dir)
    work_dir = new_temp_path(spark, "redrive")
    ingestor = EventIngestor(
        EventLog(spark, f"{work_dir}/log", inherited=shop.log()),
        f"{work_dir}/dead-letters",
        clock,
    )
    ingestor.accept(shop.envelopes())
    return ingestor.redrive().select("arrival_no", "event_id", "operation", "outcome")
