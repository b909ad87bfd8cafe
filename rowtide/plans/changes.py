"""Plans that derive row and field changes from the event log and check its consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.instants import DAY, utc
from rowtide.model import IMAGE_COLUMNS, ROW_KEY_COLUMNS
from rowtide.operators import changes, relations, snapshots, state
from rowtide.plans.shop import (
    CAPTURE_END,
    LAST_WEEK_START,
    ORDER_COLUMNS,
    ORDERS,
    PAYMENT_ORDER_FK,
    Shop,
    clock,
)
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path, stage


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each keyed event as an insert, update or delete, deriving the before image that polling lacks."""
    return changes.classify_changes(Shop(spark, data_dir).log()).select(
        "id", *ROW_KEY_COLUMNS, "operation", *IMAGE_COLUMNS
    )


def suppress_noop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that change more than the watermark, with the count of no-op events suppressed after each."""
    return changes.suppress_noop_changes(Shop(spark, data_dir).log())


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field-level change with its old and new values."""
    return changes.build_audit_trail(Shop(spark, data_dir).log())


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the third week's events into at most one net change per row for an incremental load."""
    return state.compute_net_changes(
        Shop(spark, data_dir).log(), LAST_WEEK_START - 7 * DAY, LAST_WEEK_START
    )


def undo_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compensating events for the changes on 17 January and return each row with any later conflict."""
    undo_start = utc("2024-01-17")
    undo_plan_df = stage(
        state.plan_undo(Shop(spark, data_dir).log(), undo_start, undo_start + DAY)
    )
    save_table(
        state.build_compensating_events(undo_plan_df, clock()),
        new_temp_path(spark, "compensation"),
    )
    return undo_plan_df.select(
        *ROW_KEY_COLUMNS, "operation", "restore_data", "n_undone", "conflict_id"
    )


def check_image_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment events inconsistent with the row's previous event, indicating a lost or out-of-order change."""
    return changes.check_image_chain(
        state.filter_table_events(Shop(spark, data_dir).log(), "payments")
    ).drop("table_name")


def find_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment events that would violate a replica's foreign key because the parent order is missing."""
    orphans_df = relations.find_orphans(Shop(spark, data_dir).log(), PAYMENT_ORDER_FK)
    return orphans_df.withColumnRenamed("parent_id", "order_id")


def reconcile_source_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live orders with the log, write a repair event per discrepancy and return the findings."""
    shop = Shop(spark, data_dir)
    repairs_df = snapshots.reconcile_with_log(
        shop.source(ORDERS), shop.log(), ORDERS, ORDER_COLUMNS, CAPTURE_END, clock()
    )
    saved_df = save_table(repairs_df, new_temp_path(spark, "repairs"))
    return saved_df.select(
        "row_key", "finding", col("operation").alias("repair"), "last_id"
    )
