"""Assembly of complete transactions from a stream of interleaved log records."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.instants import micros_between
from rowtide.model import RECORD_SCHEMA
from rowtide.operators.transactions import (
    COMMIT,
    ROLLBACK,
    ROW_CHANGE_TYPES,
    has_record_type,
)
from rowtide.storage.tables import TOMBSTONE_COLUMN, BatchTable, KeyedTable
from rowtide.streaming.runner import for_each_batch

_SUMMARY_SCHEMA = """
    txid bigint, commit_lsn bigint, is_rolled_back boolean, n_changes bigint,
    first_lsn bigint, last_lsn bigint, started_at timestamp, ended_at timestamp, committed_in bigint
"""


class TransactionAssembler:
    """Buffers changes until their transaction commits, then emits them in one atomic write.

    Changes are buffered in a table rather than in per-key streaming state, so a transaction may be larger
    than any executor's memory and may stay open for any number of batches and restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = BatchTable(spark, f"{path}/records", RECORD_SCHEMA)
        self._summaries = KeyedTable(
            spark, f"{path}/transactions", _SUMMARY_SCHEMA, ["txid"]
        )
        output_schema = f"{RECORD_SCHEMA}, commit_lsn bigint"
        self._released = KeyedTable(
            spark, f"{path}/released", output_schema, ["lsn"], keeps_growing=True
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, records: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over transaction log records."""
        return for_each_batch(records, self.advance, self._checkpoint, trigger_interval)

    def advance(self, records: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, deduplicating records by LSN within and across batches."""
        seen_records = _filter_from_min_lsn(
            self._records.read(before=batch_id), records, "lsn"
        )
        new_records = self._records.append(
            records.dropDuplicates(["lsn"]).join(seen_records, "lsn", "left_anti"),
            batch_id,
        )
        updated_txns = self._summaries.upsert(
            self._summarise(new_records, batch_id), batch_id
        )

        is_rolled_back = col("is_rolled_back")
        committed_in = col("committed_in")
        committed = updated_txns.where(committed_in.isNotNull() & ~is_rolled_back)
        # Buffered changes are emitted in the same batch as their commit. A rollback in a later batch retracts them.
        resolved = updated_txns.where(
            when(is_rolled_back, committed_in < batch_id).otherwise(
                committed_in == batch_id
            )
        )
        buffered = _filter_from_min_lsn(
            self._records.read(before=batch_id), resolved, "first_lsn"
        )
        changes = (
            buffered.join(resolved, "txid")
            .unionByName(new_records.join(committed, "txid"))
            .where(has_record_type(*ROW_CHANGE_TYPES))
        )
        sorted_changes = changes.sortWithinPartitions("commit_lsn", "lsn")
        self._released.upsert(
            sorted_changes.withColumn(TOMBSTONE_COLUMN, is_rolled_back), batch_id
        )

    def released(self) -> DataFrame:
        """Return the emitted changes of committed transactions, excluding any that were retracted."""
        return self._released.read()

    def read(self) -> DataFrame:
        """Return one row per transaction with its ``outcome``, LSN range, duration, and total and emitted change counts."""
        is_rolled_back = col("is_rolled_back")
        is_open = col("commit_lsn").isNull()
        summaries = self._summaries.read().join(
            self.released().groupBy("txid").count(), "txid", "left"
        )
        return summaries.select(
            "txid",
            when(is_rolled_back, "rolled_back")
            .when(is_open, "open")
            .otherwise("committed")
            .alias("outcome"),
            "n_changes",
            coalesce("count", lit(0)).alias("n_released"),
            "first_lsn",
            "last_lsn",
            micros_between("started_at", "ended_at").alias("duration_us"),
        )

    def _summarise(self, new_records: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate new records by transaction and merge them with the matching stored summaries."""
        aggregations: dict[str, tuple[Column, Callable[[str], Column]]] = {
            "commit_lsn": (when(has_record_type(COMMIT), col("lsn")), F.min),
            "committed_in": (when(has_record_type(COMMIT), batch_id), F.min),
            "is_rolled_back": (has_record_type(ROLLBACK), bool_or),
            "n_changes": (has_record_type(*ROW_CHANGE_TYPES).cast("bigint"), F.sum),
            "first_lsn": (col("lsn"), F.min),
            "last_lsn": (col("lsn"), F.max),
            "started_at": (col("logged_at"), F.min),
            "ended_at": (col("logged_at"), F.max),
        }
        return (
            new_records.select(
                "txid", *(expr.alias(name) for name, (expr, _) in aggregations.items())
            )
            .unionByName(
                self._summaries.read(
                    before=batch_id, matching=new_records.select("txid").distinct()
                )
            )
            .groupBy("txid")
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (_, agg_func) in aggregations.items()
                )
            )
        )


def _filter_from_min_lsn(
    records: DataFrame, bounds: DataFrame, lsn_column: str
) -> DataFrame:
    """Keep records at or after the minimum ``lsn_column`` of ``bounds``, which lets the scan skip all older files."""
    return records.where(col("lsn") >= bounds.agg(F.min(lsn_column)).first()[0])
