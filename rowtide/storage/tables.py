"""Parquet tables written in numbered, atomic batches.

Parquet has no transactions, so each batch is written to a hidden directory and committed by renaming
it. Nothing is ever overwritten. A failed write leaves the table unchanged, and a retry can read
the table's state from before its own batch. Each table supports one writer at a time.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rowtide.functions.columns import Schema, as_struct, conform_to_schema, struct_of
from rowtide.scaling.reduce import latest_per_group
from rowtide.storage import folders
from rowtide.storage.workspace import write_files

BATCH_COLUMN = "batch_no"
TOMBSTONE_COLUMN = "_removed"

_BUCKET_COLUMN = "key_bucket"
_SNAPSHOT_BUCKETS = 256
_SNAPSHOT_GROWTH = 0.25


class BatchTable:
    """A table that stores its batches in the directories ``batch_no=0``, ``batch_no=1`` and so on.

    Use :meth:`read` to treat it as an append-only log, or :meth:`newest` to treat each batch as a full version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema).toNullable()

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        folders.create_folder(self.spark, self.path)

    def numbers(self, before: int | None = None) -> Sequence[int]:
        """Return the committed batch numbers in ascending order."""
        batch_numbers = folders.list_partition_numbers(
            self.spark, self.path, BATCH_COLUMN
        )
        return [number for number in batch_numbers if before is None or number < before]

    def next_number(self) -> int:
        """Return the batch number after the last committed batch."""
        return max(self.numbers(), default=-1) + 1

    def append(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` as one batch and return the stored batch.

        If ``number`` is the last committed batch, the write is skipped, which makes retries idempotent.
        """
        next_number = self.next_number()
        number = next_number if number is None else number
        if number < next_number - 1:
            raise ValueError(
                f"{self.path} is already past batch {number}; was its stream's checkpoint lost?"
            )
        if number >= next_number:
            temp_path = f"{self.path}/_draft-{uuid4().hex}"
            write_files(conform_to_schema(rows, self.schema), temp_path, partition_by)
            self._complete(temp_path, number)
        return self.batch(number)

    def batch(self, number: int) -> DataFrame:
        """Read a single batch."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._folder(number))
            .to(self.schema)
        )

    def batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch number in ``BATCH_COLUMN``."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_numbers:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_numbers)).to(schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below ``before``."""
        return self.batches(self.numbers(before)).drop(BATCH_COLUMN)

    def newest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one numbered below ``before``."""
        batch_numbers = self.numbers(before)
        return (
            self.batch(batch_numbers[-1])
            if batch_numbers
            else self.batches([]).drop(BATCH_COLUMN)
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read all existing and future batches as a stream. A size limit splits a backlog across micro-batches."""
        self.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.path)

    def _complete(self, temp_path: str, number: int) -> None:
        folders.publish(self.spark, temp_path, self._folder(number))

    def _folder(self, number: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={number}"


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``rows`` as a new batch to the table at ``path`` and return the stored batch. Earlier batches are kept."""
    return BatchTable(rows.sparkSession, path, rows.schema).append(
        rows, partition_by=partition_by
    )


def report_once(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append only the ``rows`` whose key is not already in the table at ``path``, so that reruns add no duplicates."""
    table = BatchTable(rows.sparkSession, path, rows.schema)
    existing_keys_df = table.read().select(struct_of(key).alias("_reported"))
    table.append(
        rows.join(existing_keys_df, struct_of(key) == col("_reported"), "left_anti")
    )


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only the changed rows.

    Reads return the latest version of each key. To limit read amplification, the full table is
    compacted into a snapshot every ``snapshot_every`` batches. With ``keeps_growing``, intended for tables
    whose rows are rarely updated, the batch count must also have grown by 25% since the last
    snapshot. This limits total snapshot writes to five times the table size.
    Snapshots are partitioned by a hash of the ``found_by`` lookup columns, which default to the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key_cols: Sequence[str],
        snapshot_every: int = 25,
        found_by: Sequence[str] = (),
        keeps_growing: bool = False,
    ):
        self.schema = as_struct(schema).toNullable()
        self.keys = list(key_cols)
        self._found_by = list(found_by or key_cols)
        stored_fields = [*self.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        self._changes = BatchTable(spark, f"{path}/changes", StructType(stored_fields))
        self._snapshots = BatchTable(
            spark,
            f"{path}/snapshots",
            StructType(stored_fields.copy()).add(_BUCKET_COLUMN, LongType()),
        )
        self._snapshot_every = snapshot_every
        self._snapshot_growth = _SNAPSHOT_GROWTH if keeps_growing else 0

    def upsert(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must have at most one row per key, and return the stored batch.

        A row with ``TOMBSTONE_COLUMN`` set to true deletes its key from the table.
        """
        number = self._changes.next_number() if number is None else number
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        batch_df = self._changes.append(rows, number)
        snapshot_numbers, change_numbers = self._parts(before=number + 1)
        n_compacted_batches = max(snapshot_numbers, default=-1) + 1
        if len(change_numbers) >= max(
            self._snapshot_every, self._snapshot_growth * n_compacted_batches
        ):
            snapshot_df = self.read(before=number + 1).withColumns(
                {TOMBSTONE_COLUMN: lit(False), _BUCKET_COLUMN: self._bucket()}
            )
            self._snapshots.append(
                snapshot_df.hint("rebalance", _BUCKET_COLUMN), number, [_BUCKET_COLUMN]
            )
        return batch_df

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``.

        ``matching`` holds key column values to look up. It prunes snapshot partitions and filters out other
        rows before the shuffle, so that a small batch does not reprocess a large table. Any of its columns
        that are not in the table are joined onto the result, in which case its keys must be unique.

        ``columns`` prunes the table's other columns before the shuffle, which a later ``select`` does not.
        """
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        snapshot_numbers, change_numbers = self._parts(before)
        rows = self._changes.batches(change_numbers)
        if snapshot_numbers:
            snapshot_df = self._snapshots.batches(snapshot_numbers)
            if matching is not None and set(self._found_by) <= set(matching.columns):
                buckets = [
                    row[0]
                    for row in matching.select(self._bucket()).distinct().collect()
                ]
                snapshot_df = snapshot_df.where(col(_BUCKET_COLUMN).isin(buckets))
            rows = rows.unionByName(snapshot_df.drop(_BUCKET_COLUMN))
        if matching is not None:
            join_keys = [name for name in matching.columns if name in self.schema.names]
            extra_fields = [
                field
                for field in matching.schema.toNullable()
                if field.name not in join_keys
            ]
            rows = rows.join(
                matching, join_keys, "inner" if extra_fields else "left_semi"
            )
            schema = StructType([*schema, *extra_fields])
        if len(snapshot_numbers) + len(change_numbers) > 1:
            unused_cols = set(self.schema.names) - {*self.keys, *schema.names}
            rows = latest_per_group(rows.drop(*unused_cols), self.keys, [BATCH_COLUMN])
        return rows.where(~col(TOMBSTONE_COLUMN)).to(schema)

    def _bucket(self) -> Column:
        typed_cols = (
            col(name).cast(self.schema[name].dataType) for name in self._found_by
        )
        return pmod(xxhash64(*typed_cols), lit(_SNAPSHOT_BUCKETS))

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the changes written after it."""
        snapshot_numbers = self._snapshots.numbers(before)[-1:]
        last_compacted_batch = max(snapshot_numbers, default=-1)
        return snapshot_numbers, [
            number
            for number in self._changes.numbers(before)
            if number > last_compacted_batch
        ]
