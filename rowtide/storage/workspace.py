"""Working folders and staged results, inside the cluster's shared ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import setting
from rowtide.storage import folders

_scoped_staging_paths: ContextVar[list[str] | None] = ContextVar(
    "stages_of_block", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_shared_root(spark)}/{purpose}-{uuid4().hex}"


def write_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet files to a new directory."""
    # Spark's default INT96 timestamps have no statistics, so time filters could not skip any files.
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.write.partitionBy(*partition_by).parquet(path)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads the result.

    This truncates the lineage in a way that survives executor loss, snapshots a source that may
    change between reads, and gives the optimizer accurate size statistics.
    """
    return _stage_to_path(rows, _new_staging_path(rows.sparkSession), partition_by)


def staged_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and delete its intermediate staging directories."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = _new_staging_path(rows.sparkSession)
        with temporary_stages(rows.sparkSession):
            return _stage_to_path(compute(rows, *args, **kwargs), path)

    return wrapper


def _new_staging_path(spark: SparkSession) -> str:
    path = new_temp_path(spark, "stage")
    if (staging_paths := _scoped_staging_paths.get()) is not None:
        staging_paths.append(path)
    return path


def _stage_to_path(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    write_files(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Track the directories that :func:`stage` creates within this context and delete them on exit."""
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for path in staging_paths:
            file_system, hadoop_path = folders.locate(spark, path)
            file_system.delete(hadoop_path, True)
