"""Capture database-maintained change feeds: a decoded transaction log or a trigger-based change table.

Both jobs commit their offset last, so a failed run is safe to retry.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowtide.functions.instants import Clock, wall_clock
from rowtide.operators import transactions, triggers
from rowtide.session import run_concurrently
from rowtide.sources.table import Origin
from rowtide.storage.event_log import EventLog
from rowtide.storage.offset_store import OffsetStore
from rowtide.storage.tables import report_once
from rowtide.storage.workspace import stage, temporary_stages


def _filter_after_offset(
    df: DataFrame, position_column: str, offset_store: OffsetStore, connector_id: str
) -> DataFrame:
    last_offset = offset_store.position(connector_id)
    return df if last_offset is None else df.where(col(position_column) > last_offset)


def _to_offset_row(position_df: DataFrame, connector_id: str) -> DataFrame:
    return position_df.toDF("last_offset").select(
        lit(connector_id).alias("connector_id"), col("last_offset").cast("string")
    )


def capture_transaction_log(
    records_df: DataFrame, origin: Origin, state_dir: str, clock: Clock = wall_clock
) -> DataFrame:
    """Append newly committed changes to ``<state_dir>/log`` in commit order and return the new log rows.

    Committed truncations are recorded in ``<state_dir>/truncations``. The saved offset precedes
    the oldest open transaction; any records reread as a result are deduplicated.
    """
    spark = records_df.sparkSession
    now = clock()
    connector_id = origin.offset_id(origin.database)
    event_log = EventLog(
        spark, f"{state_dir}/log", position=transactions.POSITION_SCHEMA
    )
    offset_store = OffsetStore(spark, f"{state_dir}/offsets")
    records_df = _filter_after_offset(records_df, "lsn", offset_store, connector_id)
    # Pin the maximum LSN: the feed may grow during the run, and the offset and events must come from the same records.
    records_df = records_df.where(col("lsn") <= records_df.agg(F.max("lsn")).first()[0])

    def append_events() -> DataFrame:
        return event_log.append(
            stage(transactions.build_committed_events(records_df, origin, now)),
            now,
            transactions.COMMIT_ORDER,
        )

    truncations_df = transactions.get_committed_truncations(records_df)
    report_truncations = partial(
        report_once, truncations_df, f"{state_dir}/truncations", ["lsn"]
    )
    with temporary_stages(spark):
        appended_df, _ = run_concurrently(spark, [append_events, report_truncations])
    offset_store.save(
        _to_offset_row(transactions.get_resume_position(records_df), connector_id), now
    )
    return appended_df


def capture_change_table(
    df: DataFrame,
    table: triggers.ChangeTable,
    state_dir: str,
    clock: Clock = wall_clock,
) -> DataFrame:
    """Append new changes from a change table to ``<state_dir>/log`` and return the new log rows.

    Unpaired before/after update rows and rows with unknown operation codes go to ``<state_dir>/quarantine``.
    """
    spark = df.sparkSession
    now = clock()
    connector_id = table.source.offset_id
    event_log = EventLog(spark, f"{state_dir}/log", position=f"{table.position} bigint")
    offset_store = OffsetStore(spark, f"{state_dir}/offsets")
    with temporary_stages(spark):
        changes_df = stage(
            triggers.pair_change_rows(
                _filter_after_offset(df, table.position, offset_store, connector_id),
                table,
            )
        )
        events_df = triggers.build_paired_events(changes_df, table, now)
        append_events = partial(
            event_log.append,
            events_df,
            now,
            order=(table.position, "row_key", "operation"),
        )
        invalid_df = triggers.get_invalid_rows(changes_df)
        quarantine_invalid_rows = partial(
            report_once,
            invalid_df,
            f"{state_dir}/quarantine",
            [table.position, table.code],
        )
        appended_df, _ = run_concurrently(
            spark, [append_events, quarantine_invalid_rows]
        )
        offset_store.save(
            _to_offset_row(changes_df.agg(F.max(table.position)), connector_id), now
        )
    return appended_df
