"""Export the event log to a JSON Lines archive and restore it."""

from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    from_json,
    inline,
    regexp_extract,
    xxhash64,
)

from rowtide.functions.columns import as_struct, conform_to_schema
from rowtide.functions.instants import utc_date
from rowtide.model import LOG_SCHEMA, image_bytes
from rowtide.storage import folders
from rowtide.storage.workspace import stage

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "maxStringLen": str(2**31 - 1),
}
_PARTITION_PATH_PATTERN = r"/export=(\d+)/(table=[^/]*/day=[^/]*)/[^/]*\z"


class Fingerprint(NamedTuple):
    """A log's event count and a checksum of all columns that is independent of row order."""

    n_events: int
    checksum: Decimal | None


class LogArchive:
    """An event log archive partitioned as ``export=N/table=T/day=D``, using the UTC date of each change.

    An export becomes visible only when complete, and supersedes earlier exports only for the table/day
    partitions it contains. Files are never overwritten, so a failed export causes no data loss.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema = as_struct(LOG_SCHEMA)

    def export(self, log_df: DataFrame) -> Fingerprint:
        """Archive log rows and return their fingerprint. Each table/day partition in ``log_df`` must be complete."""
        staging_path = f"{self._path}/_draft-{uuid4().hex}"
        partition_columns = {
            "table": col("table_name"),
            "day": utc_date("source_timestamp"),
        }
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        rebalanced_df = (
            conform_to_schema(log_df, self._schema)
            .withColumns(partition_columns)
            .hint("rebalance", *partition_columns)
        )
        # Observe after the shuffle, or Spark would double-count retried tasks and report no metrics for an empty log.
        observation = Observation()
        observed_df = rebalanced_df.observe(
            observation, count("*").alias("n_events"), _checksum().alias("checksum")
        )
        observed_df.write.options(**_JSON_OPTIONS).partitionBy(*partition_columns).json(
            staging_path
        )
        folders.publish(
            self._spark,
            staging_path,
            f"{self._path}/export={max(self._exports(), default=-1) + 1}",
        )
        return Fingerprint(**observation.get)

    def restore(self) -> DataFrame:
        """Read the archived log using its declared schema, failing on corrupt records."""
        # The generator blocks predicate pushdown, which would otherwise parse superseded, possibly corrupt lines.
        return self._current_lines().select(
            inline(array(from_json("value", self._schema, _JSON_OPTIONS)))
        )

    def _current_lines(self) -> DataFrame:
        """Return the lines from the latest export of each partition. Fully superseded exports are not read."""
        export_ids = self._exports()
        if len(export_ids) <= 1:
            return self._read("text", export_ids)
        partitions_df = (
            self._read("binaryFile", export_ids).select("export", "place").distinct()
        )
        is_current = col("export") == F.max("export").over(Window.partitionBy("place"))
        partitions_df = stage(partitions_df.withColumn("is_current", is_current))
        active_export_ids = (
            partitions_df.where("is_current").agg(collect_set("export")).first()[0]
        )
        superseded_df = partitions_df.where(
            ~col("is_current") & col("export").isin(active_export_ids)
        )
        return self._read("text", active_export_ids).join(
            superseded_df, ["export", "place"], "left_anti"
        )

    def _exports(self) -> list[int]:
        return folders.list_partition_numbers(self._spark, self._path, "export")

    def _read(self, file_format: str, export_ids: Iterable[int]) -> DataFrame:
        """Read the given exports, adding the export ID as ``export`` and the table/day partition path as ``place``."""
        reader = self._spark.read.format(file_format).option(
            "recursiveFileLookup", True
        )
        df = reader.load(
            [f"{self._path}/export={export_id}" for export_id in export_ids]
        )
        export, partition_path = (
            regexp_extract("_metadata.file_path", _PARTITION_PATH_PATTERN, group)
            for group in (1, 2)
        )
        return df.withColumns({"export": export.cast("int"), "place": partition_path})


def _checksum() -> Column:
    column_names = as_struct(LOG_SCHEMA).names
    # xxhash64 skips nulls, so null flags are needed to distinguish which column holds a value.
    row_hash = xxhash64(*column_names, *(col(name).isNull() for name in column_names))
    return F.sum(row_hash.cast("decimal(20,0)"))


def summarize_by_day(log_df: DataFrame) -> DataFrame:
    """Summarize a log by table and UTC date, with a ``checksum`` of all columns that is independent of row order."""
    return log_df.groupBy(
        "table_name", utc_date("source_timestamp").alias("source_date")
    ).agg(
        count("*").alias("n_events"),
        count_if(~col("published")).alias("n_unpublished"),
        count_if(col("after_data").isNull()).alias("n_without_after"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("source_timestamp").alias("last_change"),
        F.sum(image_bytes()).alias("image_bytes"),
        _checksum().alias("checksum"),
    )


def verify_restored(
    original_df: DataFrame,
    restored_df: DataFrame,
    fingerprint: Fingerprint | None = None,
) -> DataFrame:
    """Return the restored log's :func:`summarize_by_day` summary, or raise if any day differs from the original.

    If the export's ``fingerprint`` is given, the original is reread only on a mismatch, to find the day that differs.
    """
    summary_df = stage(summarize_by_day(restored_df))
    if fingerprint and fingerprint == Fingerprint(
        *summary_df.agg(F.sum("n_events"), F.sum("checksum")).first()
    ):
        return summary_df
    combined_df = summary_df.unionByName(summarize_by_day(original_df))
    mismatch = (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .where(col("count") == 1)
        .first()
    )
    if mismatch:
        raise ValueError(
            f"the restored log differs for table {mismatch.table_name!r} on {mismatch.source_date}"
        )
    return summary_df
