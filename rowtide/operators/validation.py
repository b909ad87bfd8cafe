"""Validate event envelopes from connectors, and repair and redrive dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, trim, upper, when

from rowtide.functions.columns import first_matching_label
from rowtide.functions.strict_json import is_json, is_json_object
from rowtide.model import IMAGE_COLUMNS, OPERATIONS, SOURCE_COLUMNS, is_delete
from rowtide.operators.envelope import present_image

# Maximum lengths of the log's columns, in characters.
MAX_EVENT_ID_LENGTH = 36
MAX_OPERATION_LENGTH = 20

STILL_DEAD = "still_dead"
DUPLICATE = "duplicate"
RESUBMITTED = "resubmitted"


def constraint_violation() -> Column:
    """Return the first log constraint that a flattened event violates, or null if it can be stored."""
    required_columns = (
        "event_id",
        *SOURCE_COLUMNS,
        "operation",
        "source_timestamp",
        "ingest_timestamp",
    )
    return first_matching_label(
        [
            *((f"missing_{name}", col(name).isNull()) for name in required_columns),
            ("event_id_too_long", length("event_id") > MAX_EVENT_ID_LENGTH),
            ("operation_too_long", length("operation") > MAX_OPERATION_LENGTH),
            *(
                (f"malformed_{name}", col(name).isNotNull() & ~is_json(name))
                for name in IMAGE_COLUMNS
            ),
        ]
    )


def dead_letter_reason() -> Column:
    """Return the first reason consumers cannot apply an event, or null if it is valid."""
    before, after = map(present_image, IMAGE_COLUMNS)

    def is_malformed(image: Column) -> Column:
        return image.isNotNull() & ~is_json_object(image)

    return first_matching_label(
        [
            ("missing_id", col("event_id").isNull() | (col("event_id") == "")),
            (
                "unknown_operation",
                col("operation").isNull() | ~col("operation").isin(*OPERATIONS),
            ),
            ("malformed_json", is_malformed(before) | is_malformed(after)),
            ("missing_after", after.isNull() & ~is_delete()),
        ]
    )


def dead_letters(envelopes: DataFrame) -> DataFrame:
    """Label every envelope with a ``verdict`` (``good`` or ``dead``) and, for dead letters, a ``reason``."""
    validated = envelopes.withColumn("reason", dead_letter_reason())
    return validated.withColumn(
        "verdict", when(col("reason").isNull(), "good").otherwise("dead")
    )


def tidy_operation(letters: DataFrame) -> DataFrame:
    """Trim and uppercase ``operation``, the standard repair for dead letters."""
    return letters.withColumn("operation", upper(trim("operation")))


def redrive(repaired: DataFrame, log: DataFrame) -> DataFrame:
    """Revalidate repaired dead letters, assigning each a new ``reason`` and an ``outcome``.

    Among those that now pass, the first arrival for each event id not yet in the log is
    resubmitted, and the rest are marked as duplicates.
    """
    validated = repaired.withColumn("reason", dead_letter_reason())
    first_arrivals = (
        validated.where(col("reason").isNull())
        .groupBy("event_id")
        .agg(F.min("arrival_no").alias("arrival_no"))
    )
    existing_ids = log.select("event_id").join(first_arrivals, "event_id", "left_semi")
    resubmitted = first_arrivals.join(existing_ids, "event_id", "left_anti").select(
        "arrival_no", lit(RESUBMITTED).alias("outcome")
    )
    default_outcome = when(col("reason").isNull(), DUPLICATE).otherwise(STILL_DEAD)
    return validated.join(resubmitted, "arrival_no", "left").withColumn(
        "outcome", coalesce("outcome", default_outcome)
    )
