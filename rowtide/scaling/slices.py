"""Detect skewed groups that are too large for one task and split them into slices.

Skew is detected from a sample whose size is bounded regardless of the input size. The sample
only affects how work is distributed across tasks; results never depend on it.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowtide.functions.columns import struct_of, with_column_once
from rowtide.session import SHUFFLE_PARTITIONS_CONF

SLICE_COLUMN = "_slice"

# Session config key for the row count below which a group is not worth splitting.
MIN_SLICE_ROWS_CONF = "spark.rowtide.minSliceRows"

_SAMPLES_PER_SLICE = 32
_DEFAULT_MIN_SLICE_ROWS = 10_000
_MAX_SLICE_ROWS = 2_000_000
_MAX_SLICES = 100_000
_SLICES_PER_PARTITION = 4


def sample_for_slices(df: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample of ``df`` and the number of sampled rows per slice.

    Returns None if the entire input fits in one slice. The sample has at most about
    ``_SAMPLES_PER_SLICE * _MAX_SLICES`` rows.
    """
    conf = df.sparkSession.conf
    n_rows = df.count()
    balanced_slice_rows = n_rows // (
        _SLICES_PER_PARTITION * int(conf.get(SHUFFLE_PARTITIONS_CONF))
    )
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))),
        min(balanced_slice_rows, _MAX_SLICE_ROWS),
        n_rows // _MAX_SLICES,
    )
    if n_rows <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return df.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


def slice_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sample_source_df: DataFrame | None = None,
) -> DataFrame | None:
    """Add ``SLICE_COLUMN``, which splits each skewed group into contiguous ranges of ``order``.

    Slices of skewed groups get distinct non-negative IDs that increase with ``order``. Every other
    group gets a negative hash of its key. Returns None if no group is large enough to split.
    """
    sample_result = sample_for_slices(
        df if sample_source_df is None else sample_source_df
    )
    if sample_result is None:
        return None
    sample_df, samples_per_slice = sample_result
    group_key = struct_of(group_cols) if group_cols else lit(0)
    sort_key = struct(group_key.alias("group"), struct_of(order).alias("position"))
    boundaries = _compute_slice_boundaries(
        with_column_once(sample_df, "point", sort_key).select("point"),
        samples_per_slice,
    )
    if not len(boundaries):
        return None

    # Binary search for the number of boundaries at or before each row, one projection per step. Every
    # array reference is serialized with each task, so a step gets only the boundaries it can probe.
    spark = df.sparkSession
    boundary_index = col("_passed")
    indexed_df = df.withColumns({"_point": sort_key, "_passed": lit(0)})
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = _to_scalar_subquery(
            spark, boundaries[2**level - 1 :: 2 ** (level + 1)]
        )
        is_at_or_after_pivot = get(pivots, boundary_index) <= col("_point")
        indexed_df = indexed_df.withColumn(
            "_passed", 2 * boundary_index + when(is_at_or_after_pivot, 1).otherwise(0)
        )
    boundary_groups = _to_scalar_subquery(spark, boundaries.field("group"))
    slice_id = (
        when(
            get(boundary_groups, boundary_index - 1) == col("_point.group"),
            2 * boundary_index,
        )
        .when(
            get(boundary_groups, boundary_index) == col("_point.group"),
            2 * boundary_index + 1,
        )
        .otherwise(xxhash64(group_key).bitwiseOR(-(2**63)))
    )
    return with_column_once(indexed_df, SLICE_COLUMN, slice_id).drop(
        "_point", "_passed"
    )


def with_single_slice(df: DataFrame) -> DataFrame:
    """Add a constant ``SLICE_COLUMN`` to data that :func:`slice_groups` did not need to split."""
    # A plain literal would be optimized away, and Spark would warn of an unpartitioned window in every batch.
    return with_column_once(df, SLICE_COLUMN, lit(0))


def _compute_slice_boundaries(
    sample_df: DataFrame, samples_per_slice: int
) -> pa.StructArray:
    """Return every ``samples_per_slice``-th sampled key of each group, sorted. One per slice bounds the result size.

    Boundaries are collected to the driver so that every task and retry uses the same ones.
    """
    row_number = F.row_number().over(
        Window.partitionBy("point.group").orderBy("point.position")
    )
    boundaries_df = sample_df.withColumn(
        "ends_slice", pmod(row_number, lit(samples_per_slice)) == 0
    ).where("ends_slice")
    return boundaries_df.agg(sort_array(collect_list("point"))).toArrow()[0][0].values


def _to_scalar_subquery(spark: SparkSession, values: pa.Array) -> Column:
    """Wrap an array in a scalar subquery. A literal would be printed in full in every query plan string."""
    single_row_table = pa.table(
        {"values": pa.ListArray.from_arrays([0, len(values)], values)}
    )
    return spark.createDataFrame(single_row_table).scalar()
