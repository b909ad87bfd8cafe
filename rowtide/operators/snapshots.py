"""Diff table snapshots, reconcile them with the log and merge changes into them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, lit, when
from pyspark.sql.types import StructType

from rowtide.functions.columns import exact_column, first_matching_label, struct_of
from rowtide.functions.images import row_image, row_key
from rowtide.functions.instants import Instant
from rowtide.model import DELETE, EVENT_COLUMNS, INSERT, UPDATE, UPSERT, is_delete
from rowtide.operators.envelope import normalize_change_feed
from rowtide.operators.state import filter_table_events, get_latest_versions
from rowtide.sources.table import SourceTable


def _row_key_column(table: SourceTable) -> Column:
    if not table.keys:
        raise ValueError(
            f"the rows of table {table.name!r} cannot be matched without a primary key"
        )
    return row_key(table.keys).alias("row_key")


def diff_snapshots(
    old: DataFrame, new: DataFrame, table: SourceTable, now: Instant
) -> DataFrame:
    """Return the change events from ``old`` to ``new``, timestamped ``now``, including deletes, which polling misses.

    Columns common to both snapshots are compared with null-safe equality, and each update lists
    its ``changed_columns``. Both snapshots are deduplicated by key.
    """
    compare_columns = sorted(set(old.columns) & set(new.columns) - set(table.keys))

    def pack_by_key(df: DataFrame, alias: str) -> DataFrame:
        packed = df.select(_row_key_column(table), struct_of(df.columns).alias(alias))
        return packed.dropDuplicates(["row_key"])

    before, after = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in compare_columns
        ),
    )
    operation = first_matching_label(
        [
            (INSERT, before.isNull()),
            (DELETE, after.isNull()),
            (UPDATE, changed_columns != ""),
        ]
    )
    changes = (
        pack_by_key(old, "old")
        .join(pack_by_key(new, "new"), "row_key", "full")
        .where(operation.isNotNull())
        .select(
            lit(table.name).alias("table_name"),
            "row_key",
            operation.alias("operation"),
            row_image(old.schema, "old").alias("before_data"),
            row_image(new.schema, "new").alias("after_data"),
            lit(now).alias("source_timestamp"),
            when(operation == UPDATE, changed_columns).alias("changed_columns"),
        )
    )
    return normalize_change_feed(changes, table.origin, now).select(
        *EVENT_COLUMNS, "changed_columns"
    )


def reconcile_with_log(
    snapshot: DataFrame,
    log: DataFrame,
    table: SourceTable,
    compare_columns: Sequence[str],
    polled_until: Instant,
    now: Instant,
) -> DataFrame:
    """Return one repair event, with its ``finding``, per row that differs between the live table and the log.

    Rows changed after ``polled_until`` are left to the next poll. Each repair is timestamped to
    supersede the row's logged events (the latest is ``last_id``), but not changes yet to be polled.
    """
    fields = StructType([snapshot.schema[name] for name in compare_columns])
    source = snapshot.select(
        _row_key_column(table),
        struct_of(compare_columns).alias("actual"),
        struct_of(snapshot.columns).alias("row"),
    )
    logged = get_latest_versions(filter_table_events(log, table.name), fields).select(
        "row_key",
        col("id").alias("last_id"),
        "source_timestamp",
        when(~is_delete(), col("fields")).alias("logged"),
    )
    in_source = col("actual").isNotNull()
    in_log = col("logged").isNotNull()
    differs = col("actual") != col("logged")
    finding = first_matching_label(
        [
            ("missing", in_source & ~in_log),
            ("deleted", in_log & ~in_source),
            ("differs", differs),
        ]
    )
    is_unpolled = (col("row")[table.watermark] > lit(polled_until)).eqNullSafe(True)
    repairs = (
        source.join(logged, "row_key", "full")
        .where(finding.isNotNull() & ~is_unpolled)
        .select(
            lit(table.name).alias("table_name"),
            "row_key",
            when(in_source, UPSERT).otherwise(DELETE).alias("operation"),
            lit(None).cast("string").alias("before_data"),
            row_image(snapshot.schema, "row").alias("after_data"),
            greatest("source_timestamp", lit(polled_until)).alias("source_timestamp"),
            finding.alias("finding"),
            "last_id",
        )
    )
    return normalize_change_feed(repairs, table.origin, now, ["last_id"]).select(
        *EVENT_COLUMNS, "finding", "last_id"
    )


def restore_export(
    export: DataFrame, table: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Prepare a table export as the baseline for :func:`merge_changes`, deduplicated by key."""
    keyed = export.select(_row_key_column(table), *map(exact_column, columns))
    return keyed.dropDuplicates(["row_key"]).withColumn("outcome", lit("kept"))


def merge_changes(
    restored: DataFrame, log: DataFrame, table: SourceTable, exported_at: Instant
) -> DataFrame:
    """Merge the events timestamped after ``exported_at`` into a restored export.

    ``outcome`` is each row's status relative to the export: ``kept``, ``updated`` or ``inserted``.
    The merge is idempotent.
    """
    fields = restored.drop("row_key", "outcome").schema
    new_events = filter_table_events(log, table.name).where(
        col("source_timestamp") > lit(exported_at)
    )
    changes = get_latest_versions(new_events, fields).select(
        "row_key", "operation", col("fields").alias("new")
    )
    is_changed = col("operation").isNotNull()
    was_exported = col("outcome") != "inserted"
    return (
        restored.select("row_key", "outcome", struct_of(fields.names).alias("old"))
        .join(changes, "row_key", "full")
        .where(~is_changed | ~is_delete())
        .select(
            "row_key",
            coalesce("new", "old").alias("row"),
            when(~is_changed, col("outcome"))
            .when(was_exported, "updated")
            .otherwise("inserted")
            .alias("outcome"),
        )
        .select("row_key", "row.*", "outcome")
    )
