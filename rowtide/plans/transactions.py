"""Plans that replay the billing database's transaction log."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import ROW_KEY_COLUMNS
from rowtide.operators import conflicts, transactions
from rowtide.plans.shop import Shop


def rebuild_from_partial_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current billing tables from updates that contain only the changed fields."""
    schema = "account_id bigint, due_cents bigint, stage string, memo string"
    current_rows = transactions.rebuild_tables(
        Shop(spark, data_dir).transaction_log(), schema
    )
    return current_rows.select(*ROW_KEY_COLUMNS, "fields.*", "last_lsn")


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change to the row's final key."""
    return transactions.resolve_key_lineage(Shop(spark, data_dir).transaction_log())


def transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split committed transactions into groups that modify disjoint rows and can be replayed in parallel."""
    return conflicts.find_conflict_components(Shop(spark, data_dir).transaction_log())


def transaction_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign committed transactions to the fewest parallel replay levels that keep conflicting transactions in order."""
    return conflicts.assign_replay_levels(Shop(spark, data_dir).transaction_log())
