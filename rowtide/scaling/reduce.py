"""Select one row per group, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

from rowtide.functions.columns import struct_of


def _select_row_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct_of(name for name in df.columns if name not in group_cols)
    return (
        df.groupBy(*group_cols)
        .agg(agg_func(value_struct, struct_of(order)).alias("_row"))
        .select(*group_cols, "_row.*")
    )


def latest_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, ordered by the ``order`` columns."""
    return _select_row_per_group(df, group_cols, order, max_by)


def earliest_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ordered by the ``order`` columns."""
    return _select_row_per_group(df, group_cols, order, min_by)
