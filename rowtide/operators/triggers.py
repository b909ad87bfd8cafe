"""Trigger-based CDC from a change table with one row per before or after image."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, coalesce, col, lit, when

from rowtide.functions.columns import exact_column, first_matching_label, struct_of
from rowtide.functions.images import row_image, row_key
from rowtide.functions.instants import Instant
from rowtide.model import DELETE, INSERT, UPDATE
from rowtide.operators.envelope import normalize_change_feed
from rowtide.sources.table import SourceTable


@dataclass(frozen=True)
class ChangeTable:
    """A change table's metadata columns and operation codes. All other columns hold the source row."""

    source: SourceTable
    position: str = "change_id"
    code: str = "op_code"
    deleted: int | str = 1
    inserted: int | str = 2
    old_half: int | str = 3
    new_half: int | str = 4


def pair_change_rows(df: DataFrame, table: ChangeTable) -> DataFrame:
    """Pair each change's before and after images as ``old`` and ``new`` structs, ignoring duplicate rows.

    Complete changes get an ``operation``; the rest get a ``fault``.
    """
    op_code = exact_column(table.code)
    row = struct_of(df.columns)
    is_before_image = op_code.isin(table.deleted, table.old_half)
    change_type = when(op_code == table.old_half, lit(table.new_half)).otherwise(
        op_code
    )
    changes = df.groupBy(
        table.position, *table.source.keys, change_type.alias("_kind")
    ).agg(
        any_value(when(is_before_image, row), True).alias("old"),
        any_value(when(~is_before_image, row), True).alias("new"),
    )
    change_type = col("_kind")
    is_paired = col("old").isNotNull() & col("new").isNotNull()
    operation = first_matching_label(
        [
            (INSERT, change_type == table.inserted),
            (DELETE, change_type == table.deleted),
            (UPDATE, is_paired),
        ]
    )
    fault = when(change_type == table.new_half, "unpaired_half").otherwise(
        "unknown_code"
    )
    return changes.withColumns(
        {"operation": operation, "fault": when(operation.isNull(), fault)}
    ).drop("_kind")


def build_paired_events(
    changes: DataFrame, table: ChangeTable, now: Instant
) -> DataFrame:
    """Build one event per complete change from :func:`pair_change_rows`. Updates use the after image's timestamp."""
    source = table.source
    metadata_columns = (table.position, table.code, source.watermark)
    schema = changes.select("new.*").drop(*metadata_columns).schema
    events = changes.where(col("operation").isNotNull()).select(
        table.position,
        lit(source.name).alias("table_name"),
        row_key(source.keys).alias("row_key"),
        "operation",
        row_image(schema, "old").alias("before_data"),
        row_image(schema, "new").alias("after_data"),
        coalesce("new", "old")[source.watermark].alias("source_timestamp"),
    )
    return normalize_change_feed(events, source.origin, now, [table.position])


def get_invalid_rows(changes: DataFrame) -> DataFrame:
    """Return the change table rows that produced no event, each with its ``fault``."""
    invalid = changes.where(col("fault").isNotNull())
    return invalid.select(coalesce("new", "old").alias("row"), "fault").select(
        "row.*", "fault"
    )
