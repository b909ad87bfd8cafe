"""Log-based CDC: derive change events, table state and key lineage from a decoded transaction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructField

from rowtide.functions.columns import Schema, as_struct
from rowtide.functions.instants import Instant
from rowtide.functions.strict_json import as_type, parse_object
from rowtide.model import DELETE, INSERT, ROW_KEY_COLUMNS, UPDATE, has_key
from rowtide.operators.envelope import normalize_change_feed
from rowtide.scaling.graphs import follow_chains
from rowtide.scaling.joins import lookup_join
from rowtide.scaling.ordered import annotate, first_after
from rowtide.sources.table import Origin
from rowtide.storage.workspace import stage

# The values of `record_type`.
INSERTED = "I"
UPDATED = "U"
DELETED = "D"
TRUNCATED = "T"
COMMIT = "C"
ROLLBACK = "R"
ROW_CHANGE_TYPES = (INSERTED, UPDATED, DELETED)

# An event's position in the transaction log. `step` orders the delete and insert of a key change.
POSITION_SCHEMA = "commit_lsn bigint, lsn bigint, step int, txid bigint"
COMMIT_ORDER = ("commit_lsn", "lsn", "step")


def has_record_type(*types: str) -> Column:
    """Check whether a record has one of the given types."""
    return col("record_type").isin(*types)


def _is_key_change() -> Column:
    return has_record_type(UPDATED) & col("new_key").isNotNull()


def get_commits(records: DataFrame) -> DataFrame:
    """Return the ``commit_lsn`` and commit time of each transaction with a commit record and no rollback."""
    return (
        records.where(has_record_type(COMMIT, ROLLBACK))
        .groupBy("txid")
        .agg(
            F.min("lsn").alias("commit_lsn"),
            min_by("logged_at", "lsn").alias("committed_at"),
            bool_or(has_record_type(ROLLBACK)).alias("is_rolled_back"),
        )
        .where(~col("is_rolled_back"))
        .drop("is_rolled_back")
    )


def get_committed_records(records: DataFrame, condition: Column) -> DataFrame:
    """Return committed records matching ``condition``, deduplicated by LSN, with the columns of :func:`get_commits`."""
    filtered = records.where(condition)
    deduplicated = filtered.dropDuplicates(["lsn"])
    return lookup_join(
        deduplicated,
        get_commits(records),
        ["txid"],
        "lsn",
        how="inner",
        keys_like=filtered,
        shuffle=True,
    )


def _to_row_changes(records: DataFrame) -> DataFrame:
    """Convert records to row changes, splitting a key change into a delete of the old key and an insert of the new."""
    is_key_change = _is_key_change()
    is_delete_step = is_key_change & (col("step") == 0)
    is_insert_step = col("step") == 1
    return records.withColumn(
        "step", explode(sequence(lit(0), is_key_change.cast("int")))
    ).withColumns(
        {
            "row_key": when(is_insert_step, col("new_key")).otherwise(col("row_key")),
            "operation": when(has_record_type(INSERTED) | is_insert_step, INSERT)
            .when(has_record_type(DELETED) | is_delete_step, DELETE)
            .otherwise(UPDATE),
            "before_data": when(~is_insert_step, col("old_data")),
            "after_data": when(~is_delete_step, col("new_data")),
        }
    )


def build_committed_events(
    records: DataFrame, origin: Origin, now: Instant
) -> DataFrame:
    """Build change events from committed transactions, with their commit timestamp and log position."""
    changes = _to_row_changes(
        get_committed_records(records, has_record_type(*ROW_CHANGE_TYPES))
    )
    return normalize_change_feed(
        changes.withColumn("source_timestamp", col("committed_at")),
        origin,
        now,
        ["lsn"],
    )


def get_committed_truncations(records: DataFrame) -> DataFrame:
    """Return committed truncations. Events cannot represent them, so consumers must be notified separately."""
    return get_committed_records(records, has_record_type(TRUNCATED)).select(
        "table_name", "lsn", "txid", "commit_lsn", "committed_at"
    )


def get_resume_position(records: DataFrame) -> DataFrame:
    """Return a single row with the ``lsn`` to resume reading after, so that no open transaction is lost."""
    transactions = records.groupBy("txid").agg(
        F.min("lsn").alias("first"),
        F.max("lsn").alias("last"),
        bool_or(has_record_type(COMMIT, ROLLBACK)).alias("ended"),
    )
    lsn_before_oldest_open = F.min(when(~col("ended"), col("first") - 1))
    return transactions.agg(
        coalesce(lsn_before_oldest_open, F.max("last")).alias("lsn")
    )


def rebuild_tables(records: DataFrame, fields: Schema) -> DataFrame:
    """Rebuild table state from committed records, where updates are partial and carry only changed fields.

    Uses aggregation instead of sequential replay. A row exists if its latest insert follows any delete
    of the row and any truncation of its table. Each field comes from the latest record that sets it.
    """
    schema = as_struct(fields)
    is_applicable = (
        has_record_type(*ROW_CHANGE_TYPES) & col("table_name").isNotNull() & has_key()
    )
    changes = _to_row_changes(get_committed_records(records, is_applicable)).withColumn(
        "members", parse_object("after_data")
    )
    operation = col("operation")
    order = struct("lsn", "step")

    def get_latest_value(field: StructField) -> Column:
        value = col("members")[field.name]
        sets_field = (operation == INSERT) | value.isNotNull()
        return max_by(as_type(value, field.dataType), when(sets_field, order)).alias(
            field.name
        )

    row_states = changes.groupBy(*ROW_KEY_COLUMNS).agg(
        max_by(
            when(operation == INSERT, col("lsn")), when(operation != UPDATE, order)
        ).alias("set_at"),
        struct(*map(get_latest_value, schema)).alias("fields"),
        F.max("lsn").alias("last_lsn"),
    )
    truncations = stage(
        get_committed_truncations(records)
        .groupBy("table_name")
        .agg(F.max("lsn").alias("emptied_at"))
    )
    not_truncated = col("emptied_at").isNull() | (col("set_at") > col("emptied_at"))
    live_rows = (
        row_states.where(col("set_at").isNotNull())
        .join(truncations, "table_name", "left")
        .where(not_truncated)
    )
    return live_rows.select(*ROW_KEY_COLUMNS, "fields", "last_lsn")


def resolve_key_lineage(records: DataFrame) -> DataFrame:
    """Resolve each committed key change to the row's final key and the number of key changes to reach it."""
    removes_key = (
        (_is_key_change() | has_record_type(DELETED))
        & col("table_name").isNotNull()
        & has_key()
    )
    # A key change deletes the old key and inserts the new one. Link each insert to the next removal of that key.
    changes = stage(
        _to_row_changes(
            get_committed_records(records, removes_key).withColumn(
                "old_key", col("row_key")
            )
        ).select(
            *ROW_KEY_COLUMNS,
            "old_key",
            "lsn",
            "step",
            has_record_type(DELETED).alias("is_deleted")
        )
    )
    key_removal = when(col("step") == 0, struct("lsn", "is_deleted"))
    key_changes = stage(
        annotate(
            changes, ROW_KEY_COLUMNS, ["lsn", "step"], onward=first_after(key_removal)
        ).where(col("step") == 1)
    )
    chains = follow_chains(
        key_changes.select(
            col("lsn").alias("vertex"),
            when(~col("onward.is_deleted"), col("onward.lsn")).alias("next"),
            lit(1).alias("length"),
        )
    )
    final_keys = key_changes.select(
        col("lsn").alias("last"),
        col("row_key").alias("final_key"),
        col("onward").isNotNull().alias("is_deleted"),
    )
    old_keys = key_changes.select(
        col("lsn").alias("vertex"), "table_name", col("old_key").alias("row_key")
    )
    return (
        lookup_join(chains, final_keys, ["last"], spread_by="vertex")
        .join(old_keys, "vertex")
        .select(
            col("vertex").alias("lsn"),
            *ROW_KEY_COLUMNS,
            "final_key",
            col("length").alias("n_moves"),
            "is_deleted"
        )
    )
