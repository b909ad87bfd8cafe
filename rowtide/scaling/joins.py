"""A salted many-to-one join for skewed keys, and a hint that prevents broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rowtide.scaling.slices import sample_for_slices


def with_shuffle_hint(table: DataFrame) -> DataFrame:
    """Hint that the next join with ``table`` should be a sort-merge join, so neither side is broadcast.

    A broadcast first collects the table on the driver, and Spark limits only each broadcast's compressed size.
    A loop over a table that grows with the input would collect the whole table on every iteration.
    """
    return table.hint("merge")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most one row per join key, salting hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
    is not true of a table aggregated on the join key. Instead, each hot key gets one salt per slice,
    and only its lookup row is replicated. ``spread_by`` names a column that varies within a key.
    Hashing it, rather than salting at random, keeps partitioning deterministic across task retries.

    Hot keys are detected by counting and sampling ``df``, or ``keys_like``, an optional cheaper DataFrame
    with roughly the same keys. If ``shuffle`` is true, the join uses :func:`with_shuffle_hint`.
    """

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        return left.join(with_shuffle_hint(right) if shuffle else right, join_keys, how)

    on = list(on)
    sampled = sample_for_slices(df if keys_like is None else keys_like)
    if sampled is None:
        return join(df, table, on)
    sample, samples_per_slice = sampled
    salt_counts = sample.groupBy(struct(*on).alias("_key")).agg(
        ceil(count("*") / samples_per_slice).alias("_salts")
    )
    # Safe to collect: there is at most one row per slice, and the number of slices is bounded.
    hot_keys = salt_counts.where(col("_salts") > 1).toArrow()
    if not hot_keys.num_rows:
        return join(df, table, on)

    def with_salt_count(side: DataFrame) -> DataFrame:
        hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
        return (
            side.withColumn("_key", struct(*on))
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
        )

    salted = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(spread_by), "_salts")
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    temp_columns = ("_key", "_salts")
    return join(
        salted.drop(*temp_columns), replicated.drop(*temp_columns), [*on, "_salt"]
    ).drop("_salt")
