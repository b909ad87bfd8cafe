"""Plans that rebuild tables and views from the change log and maintain them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.instants import DAY
from rowtide.jobs.mirror import mirror_tables
from rowtide.jobs.replica import Replica
from rowtide.jobs.views import AggregateView, JoinView
from rowtide.operators import relations, snapshots, state
from rowtide.plans.shop import (
    CAPTURE_END,
    CAPTURE_START,
    LAST_WEEK_START,
    ORDER_ACCOUNT_FK,
    ORDER_COLUMNS,
    ORDERS,
    ORDERS_EXPORTED_AT,
    Shop,
)
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path


def _split_at_last_week(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into events stored before the last week of capture and events stored from then on."""
    is_older = col("created_at") < LAST_WEEK_START
    return log.where(is_older), log.where(~is_older)


def rebuild_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed orders table from the log alone, along with the replica state for incremental updates."""
    schema = "id bigint, account_id bigint, status string, amount_cents bigint, channel string, note string"
    base_dir = new_temp_path(spark, "orders")
    replica = Replica(spark, f"{base_dir}/state", "orders", schema)
    replica.advance(Shop(spark, data_dir).log())
    orders = replica.live().select(
        "row_key", "fields.*", "event_id", "source_timestamp"
    )
    column_mapping = {
        "id": "order_id",
        "event_id": "last_event_id",
        "source_timestamp": "changed_at",
    }
    return save_table(orders.withColumnsRenamed(column_mapping), f"{base_dir}/table")


def replicate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate every table in the log with an inferred schema and return a summary of the replicas."""
    return mirror_tables(Shop(spark, data_dir).log(), new_temp_path(spark, "mirror"))


def merge_changes_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the orders snapshot, merge in all later changes and write the result as a new version."""
    shop = Shop(spark, data_dir)
    path = new_temp_path(spark, "orders")
    restored = save_table(
        snapshots.restore_export(shop.orders_export(), ORDERS, ORDER_COLUMNS), path
    )
    return save_table(
        snapshots.merge_changes(restored, shop.log(), ORDERS, ORDERS_EXPORTED_AT), path
    )


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time account snapshots at the end of each of the first three weeks of capture."""
    schema = "email string, tier string, is_active boolean, balance_cents bigint, address struct<city: string>"
    account_events = state.filter_table_events(Shop(spark, data_dir).log(), "accounts")
    return (
        state.get_state_as_of(
            account_events,
            schema,
            [CAPTURE_START + 7 * DAY * weeks for weeks in (1, 2, 3)],
        )
        .select("as_of", "row_key", "fields.*", "fields.address.city", "changed_at")
        .drop("address")
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each account's tier, email and active flag."""
    account_events = state.filter_table_events(Shop(spark, data_dir).log(), "accounts")
    history = state.build_scd2_history(
        account_events, "tier string, email string, is_active boolean"
    )
    return save_table(
        history.drop("table_name"), new_temp_path(spark, "account-history")
    )


def daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total amount per status at the end of each day of capture."""
    order_events = state.filter_table_events(Shop(spark, data_dir).log(), "orders")
    n_days = (CAPTURE_END - CAPTURE_START).days
    totals = state.compute_daily_totals(
        order_events, "status string", "amount_cents", CAPTURE_START, n_days
    )
    return totals.withColumnsRenamed({"n_rows": "n_orders", "total": "sum_cents"})


def enrich_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order change with its account's tier and balance as of the time of the change."""
    enriched = relations.enrich_as_of(
        Shop(spark, data_dir).log(),
        ORDER_ACCOUNT_FK,
        "tier string, balance_cents bigint",
    )
    return enriched.select(
        "id",
        "source_timestamp",
        col("parent_id").alias("account_id"),
        col("parent_state").alias("account_state"),
        col("parent_log_id").alias("account_log_id"),
        "fields.*",
    )


def maintain_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize order totals per status and channel, then incrementally apply the last week's events."""
    view = AggregateView(
        spark,
        new_temp_path(spark, "totals"),
        "orders",
        "status string, channel string",
        "amount_cents",
    )
    for batch_id, events in enumerate(_split_at_last_week(Shop(spark, data_dir).log())):
        view.advance(events, batch_id)
    return view.read().withColumnsRenamed(
        {"n_rows": "n_orders", "total": "sum_cents", "average": "avg_cents"}
    )


def maintain_join_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join of orders and accounts, then apply the last week's events and return the view's changes."""
    order_schema = "account_id bigint, status string, amount_cents bigint"
    view = JoinView(
        spark,
        new_temp_path(spark, "order-view"),
        ORDER_ACCOUNT_FK,
        order_schema,
        "tier string",
    )
    initial_events, incremental_events = _split_at_last_week(
        Shop(spark, data_dir).log()
    )
    view.advance(initial_events, 0)
    return view.advance(incremental_events, 1)
