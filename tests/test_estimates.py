"""Test sketches on inputs large enough to cause approximation error, and models on held-out data."""

import pytest
from pyspark.sql.functions import col, count_if

from rowtide.functions.instants import DAY
from rowtide.operators.prediction import forecast_volume, predict_failures
from rowtide.operators.sketches import (
    EventIdBloomFilter,
    estimate_changed_keys,
    build_daily_key_sketches,
    find_hot_keys,
)
from rowtide.plans.delivery import predict_delivery_failure
from rowtide.plans.monitoring import forecast_change_volume
from rowtide.plans.shop import CAPTURE_START, LAST_WEEK_START, Shop
from rowtide.storage.tables import save_table
from tests.comparing import collect_sorted_rows


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    ids_df = spark.range(200_000).selectExpr(
        "id < 100000 AS is_logged", "concat('event-', id) AS event_id"
    )
    bloom_filter = EventIdBloomFilter(
        save_table(
            EventIdBloomFilter.of(ids_df.where("is_logged")).blocks, str(tmp_path)
        )
    )
    positive_counts = dict(
        collect_sorted_rows(
            bloom_filter.screen(ids_df).groupBy("is_logged").agg(count_if("maybe_seen"))
        )
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 300
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3 * 100_000
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END AS row_key"
    log_df = spark.range(200_000).selectExpr("'t' AS table_name", key_expr)
    [(row_key, estimate)] = collect_sorted_rows(
        find_hot_keys(log_df), "row_key", "est_events"
    )
    assert row_key == "hot"
    assert estimate == pytest.approx(2_000, abs=200)


def test_daily_sketches_merge_into_rolling_distinct_count(spark):
    # 50,000 rows change each day, half of which also changed on the previous day.
    log_df = spark.range(150_000).selectExpr(
        "'t' AS table_name",
        "string(id - id div 50000 * 25000) AS row_key",
        "timestamp_seconds(id div 50000 * 86400) AS source_timestamp",
    )
    estimates = collect_sorted_rows(
        estimate_changed_keys(build_daily_key_sketches(log_df), 2),
        "source_date",
        "keys_trailing",
    )
    assert [estimate for _, estimate in estimates] == pytest.approx(
        [50_000, 75_000, 75_000], rel=0.05
    )


def test_forecast_beats_flat_baseline_without_data_leakage(spark, large_shop_dir):
    forecast_df = forecast_change_volume(spark, large_shop_dir)
    forecast_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(predicted - actual))", "sum(abs(baseline - actual))"
    ).first()
    assert forecast_error <= 0.7 * baseline_error

    history_df = (
        Shop(spark, large_shop_dir)
        .log()
        .where(col("source_timestamp") < LAST_WEEK_START)
    )
    history_only_forecast_df = forecast_volume(
        history_df, CAPTURE_START, LAST_WEEK_START, 7 * DAY
    )
    assert collect_sorted_rows(
        history_only_forecast_df.drop("actual")
    ) == collect_sorted_rows(forecast_df.drop("actual"))


def test_risk_score_ranks_failed_attempts_higher_without_label_leakage(
    spark, large_shop_dir
):
    predictions_df = predict_delivery_failure(spark, large_shop_dir)
    predictions_pdf = predictions_df.toArrow().to_pandas()
    n_failed = predictions_pdf.failed.sum()
    n_succeeded = (~predictions_pdf.failed).sum()
    roc_auc = (
        predictions_pdf.risk.rank()[predictions_pdf.failed].mean() - (n_failed + 1) / 2
    ) / n_succeeded
    assert roc_auc > 0.6
    assert predictions_pdf.risk.between(0, 1).all()

    shop = Shop(spark, large_shop_dir)
    masked_attempts_df = shop.attempts().withColumn(
        "succeeded", col("succeeded") | (col("attempted_at") >= LAST_WEEK_START)
    )
    masked_predictions_df = predict_failures(
        shop.log(), masked_attempts_df, LAST_WEEK_START
    )
    assert collect_sorted_rows(
        masked_predictions_df.drop("failed")
    ) == collect_sorted_rows(predictions_df.drop("failed"))


def test_risk_defaults_to_50_percent_without_training_data(spark, shop_dir):
    shop = Shop(spark, shop_dir)
    assert set(
        collect_sorted_rows(
            predict_failures(shop.log(), shop.attempts(), CAPTURE_START - 99 * DAY),
            "risk",
        )
    ) == {(0.5,)}
