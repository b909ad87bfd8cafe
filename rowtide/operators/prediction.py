"""Lightweight planning models that forecast change volume and predict delivery failure risk."""

from datetime import datetime, timedelta
from math import tau

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    median,
    sin,
    weekday,
    when,
)

from rowtide.functions.instants import Instant, is_weekend, utc_date, utc_hour_of_day
from rowtide.model import image_bytes
from rowtide.operators.delivery import ATTEMPT_ORDER, DELIVERY_KEY
from rowtide.operators.monitoring import compute_hourly_volume
from rowtide.scaling.reduce import earliest_per_group
from rowtide.storage.workspace import stage

_CATEGORICAL_FEATURES = ("sink", "table_name", "operation")

# Two Fourier harmonics capture a long daytime peak and a short nightly dip without overfitting to past outages.
_CYCLES_PER_DAY = (1, 2)

# Linear spline knots let risk rise more steeply past image sizes of 2^8, 2^10 and 2^12 bytes.
_SIZE_KNOTS = (8, 10, 12)


def forecast_volume(
    log: DataFrame, train_start: datetime, forecast_start: datetime, horizon: timedelta
) -> DataFrame:
    """Forecast each table's hourly event count, returning ``predicted``, ``actual`` and a constant ``baseline``.

    Only hours before ``forecast_start`` are used for training. The forecast is a weighted average of
    two medians for the same hour of day: one by day type (weekday or weekend), which is stable, and
    one by day of week, which captures weekly seasonality. Medians are robust to one-off imports and
    minimise the absolute error.
    """
    train_count = when(col("hour_start") < forecast_start, col("n_events"))
    table_window = Window.partitionBy("table_name")
    day_type_window = Window.partitionBy("table_name", "hour_of_day", "is_weekend")
    weekday_window = Window.partitionBy("table_name", "hour_of_day", "weekday")
    calendar_features = {
        "hour_of_day": utc_hour_of_day("hour_start"),
        "is_weekend": is_weekend("hour_start"),
        "weekday": weekday(utc_date("hour_start")),
    }
    return (
        compute_hourly_volume(log, train_start, forecast_start + horizon)
        .withColumns(calendar_features)
        .withColumn("baseline", avg(train_count).over(table_window))
        .withColumn(
            "predicted",
            (
                2 * median(train_count).over(day_type_window)
                + median(train_count).over(weekday_window)
            )
            / 3,
        )
        .where((col("hour_start") >= forecast_start) & (col("baseline") > 0))
        .select(
            "table_name",
            "hour_start",
            col("n_events").alias("actual"),
            "baseline",
            "predicted",
        )
    )


def build_first_attempt_features(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each delivery's first attempt with its ``failed`` label and the features known beforehand."""
    log2_size = floor(4 * log2(image_bytes() + 1)) / 4
    events = log.select("event_id", "table_name", "operation", log2_size.alias("size"))
    first_attempts = earliest_per_group(
        attempts.select(*DELIVERY_KEY, *ATTEMPT_ORDER, "succeeded"),
        DELIVERY_KEY,
        ATTEMPT_ORDER,
    )
    return first_attempts.join(events, "event_id").withColumns(
        {"failed": ~col("succeeded"), "hour_of_day": utc_hour_of_day("attempted_at")}
    )


def predict_failures(
    log: DataFrame, attempts: DataFrame, train_end: Instant
) -> DataFrame:
    """Predict the failure ``risk`` of each first attempt made at or after ``train_end``.

    A logistic regression is trained on earlier first attempts. The features are the sink, table,
    operation, image size and time of day (a proxy for load). Attempts with identical features are
    aggregated into weighted rows, so the optimizer iterates over a small table whose size does not
    depend on the number of attempts.
    """
    first_attempts = stage(build_first_attempt_features(log, attempts))
    is_train = col("attempted_at") < lit(train_end)
    scoring_data = first_attempts.where(~is_train)
    n_failed, n_attempts = (
        first_attempts.where(is_train).agg(count_if("failed"), count("*")).first()
    )
    if n_failed in (0, n_attempts):
        return scoring_data.select(
            *DELIVERY_KEY,
            "failed",
            lit((n_failed + 1) / (n_attempts + 2)).alias("risk"),
        )

    angle = col("hour_of_day") * tau / 24
    numeric_features = {
        **{f"sine_{cycles}": sin(cycles * angle) for cycles in _CYCLES_PER_DAY},
        **{f"cosine_{cycles}": cos(cycles * angle) for cycles in _CYCLES_PER_DAY},
        **{
            f"size_over_{knot}": greatest(col("size") - knot, lit(0.0))
            for knot in _SIZE_KNOTS
        },
    }
    group_keys = [*_CATEGORICAL_FEATURES, "hour_of_day", "size", "failed"]
    # A single sorted partition makes the floating-point sums, and therefore the model, deterministic.
    train_data = stage(
        first_attempts.where(is_train)
        .groupBy(*group_keys)
        .count()
        .repartition(1)
        .sortWithinPartitions(*group_keys)
    )
    stages = [
        FeatureHasher(
            inputCols=[*_CATEGORICAL_FEATURES, *numeric_features],
            outputCol="features",
            numFeatures=2**12,
        ),
        LogisticRegression(weightCol="count", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        train_data.withColumns(
            {**numeric_features, "label": col("failed").cast("double")}
        )
    )
    scored = model.transform(scoring_data.withColumns(numeric_features))
    return scored.select(
        *DELIVERY_KEY, "failed", vector_to_array(col("probability"))[1].alias("risk")
    )
