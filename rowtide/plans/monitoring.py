"""Metrics, alerts and forecasts on the change stream."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.instants import DAY, HOUR, MINUTE, SECOND
from rowtide.operators import monitoring, sketches
from rowtide.operators.prediction import forecast_volume
from rowtide.plans.shop import CAPTURE_END, CAPTURE_START, LAST_WEEK_START, Shop
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path


def capture_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, backlog and lag metrics per table, operation and hour."""
    return monitoring.compute_lag_metrics(
        Shop(spark, data_dir).log(), HOUR
    ).withColumnRenamed("period_start", "hour_start")


def backlog_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and age of each table's outbox backlog at the end of every hour of capture."""
    return monitoring.compute_backlog_over_time(
        Shop(spark, data_dir).log(), CAPTURE_START + HOUR, CAPTURE_END, HOUR
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events missed by lookback windows from zero to one day, to choose a safe window per table."""
    return monitoring.compute_lateness_profile(
        Shop(spark, data_dir).log(), [0 * SECOND, 2 * SECOND, MINUTE, HOUR, DAY]
    )


def silent_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a freshness alert for every gap of more than an hour in a table's events."""
    return monitoring.detect_capture_gaps(
        Shop(spark, data_dir).log(), CAPTURE_END, HOUR
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's hourly volume with its seasonal baseline to detect bulk imports and stalls."""
    volume_df = monitoring.compute_hourly_volume(
        Shop(spark, data_dir).log(), CAPTURE_START, CAPTURE_END
    )
    return monitoring.detect_volume_anomalies(volume_df)


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's hourly volume for the last week of capture from the previous three weeks."""
    return forecast_volume(
        Shop(spark, data_dir).log(), CAPTURE_START, LAST_WEEK_START, 7 * DAY
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of changed row keys and estimate distinct counts per day and trailing week."""
    sketches_df = save_table(
        sketches.build_daily_key_sketches(Shop(spark, data_dir).log()),
        new_temp_path(spark, "key-sketches"),
    )
    return sketches.estimate_changed_keys(
        sketches_df, trailing_days=7
    ).withColumnRenamed("keys_trailing", "keys_week")


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 capture and publish lag for each table."""
    return sketches.estimate_lag_percentiles(
        Shop(spark, data_dir).log(), {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys with at least 1% of their table's events, which would overload a keyed sink."""
    return sketches.find_hot_keys(Shop(spark, data_dir).log(), share=0.01)
