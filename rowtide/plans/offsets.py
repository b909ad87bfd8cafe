"""Storage, validation and recovery of poller offsets."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import offsets
from rowtide.plans.shop import Shop, clock
from rowtide.storage.offset_store import OffsetStore
from rowtide.storage.workspace import new_temp_path, stage


def resolve_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged table's resume point, offset state and number of events that would be recaptured."""
    shop = Shop(spark, data_dir)
    return offsets.resolve_offsets(shop.log(), shop.offsets())


def upsert_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending offset saves and return the resulting offsets table."""
    shop = Shop(spark, data_dir)
    return OffsetStore(
        spark, new_temp_path(spark, "offsets"), inherited=shop.offsets()
    ).apply(shop.offset_saves())


def recover_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and save a lost offsets table using only the event log."""
    recovered_df = stage(offsets.recover_offsets(Shop(spark, data_dir).log()))
    OffsetStore(spark, new_temp_path(spark, "offsets")).save(recovered_df, clock())
    return recovered_df


def offset_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset rewinds and resets that caused a poller to recapture rows."""
    shop = Shop(spark, data_dir)
    return offsets.find_offset_regressions(shop.offsets(), shop.offset_saves())
