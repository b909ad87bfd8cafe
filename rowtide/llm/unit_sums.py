"""Count text units, such as words or byte n-grams, and sum per-unit weights over each text.

A weight table grows with the corpus, so it cannot be broadcast in full. Unit frequencies are highly
skewed, however, so broadcasting a bounded number of the most frequent units covers nearly all
occurrences. The rest are joined with the table; without the hot keys, that join is small and balanced.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from rowtide.llm.arrays import RaggedArray, struct_array
from rowtide.llm.texts import iter_bounded_batches, text_udf, sanitize_text
from rowtide.storage.workspace import stage

# Maps a batch of texts to the signed 64-bit keys of each text's units.
UnitExtractor = Callable[[pa.Array], RaggedArray]

_MAX_BUFFERED_KEYS = 2_000_000


@dataclass(frozen=True)
class WeightTable:
    """A unit extractor paired with a table of ``key``, ``n_uses`` and one or more weight columns."""

    units: UnitExtractor
    prices: DataFrame

    @property
    def columns(self) -> list[str]:
        """The names of the weight columns."""
        return [name for name in self.prices.columns if name not in ("key", "n_uses")]


def count_units(
    documents: DataFrame, extract_units: UnitExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` across all texts (``n_uses``) and where ``is_training`` is true (``n_training``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts: list[pa.Table] = []
        for batch in batches:
            for training in (True, False):
                for texts in iter_bounded_batches(
                    batch["text"].filter(batch["training"].to_numpy(False) == training)
                ):
                    keys, counts = np.unique(
                        extract_units(texts).values, return_counts=True
                    )
                    buffered_counts.append(
                        pa.table(
                            {
                                "key": keys,
                                "n_uses": counts,
                                "n_training": counts * training,
                            }
                        )
                    )
                    if sum(map(len, buffered_counts)) > _MAX_BUFFERED_KEYS:
                        yield from _merge_counts(buffered_counts)
                        buffered_counts = []
        yield from _merge_counts(buffered_counts) if buffered_counts else ()

    flagged = documents.select(
        sanitize_text("text").alias("text"),
        coalesce(is_training, lit(False)).alias("training"),
    )
    partial_counts = flagged.mapInArrow(
        count_partition, "key bigint, n_uses bigint, n_training bigint"
    )
    return stage(
        partial_counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("n_uses", "n_training"))
        )
    )


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_key = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    sums = by_key.aggregate([("n_uses", "sum"), ("n_training", "sum")])
    return sums.rename_columns(
        {"n_uses_sum": "n_uses", "n_training_sum": "n_training"}
    ).to_batches(65_536)


def sum_weights(
    documents: DataFrame,
    passthrough: Column,
    tables: Mapping[str, WeightTable],
    max_broadcast_rows: int,
) -> DataFrame:
    """Sum each weight column over the units of each row's ``text``, returning ``passthrough`` as ``carried``.

    Each table must have a weight for every unit in these texts. At most ``max_broadcast_rows`` rows per table are broadcast.
    """
    frequent_weights = {
        name: _collect_frequent_weights(table, max_broadcast_rows)
        for name, table in tables.items()
    }
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(frequent_weights)
    extractors = {name: table.units for name, table in tables.items()}

    def init_task():
        key_indexes = {
            name: pd.Index(keys) for name, (keys, _) in broadcast_weights.value.items()
        }

        def sum_batch(texts: pa.Array) -> pa.Array:
            sums, unmatched_keys = {}, {}
            for name, (_, weights) in broadcast_weights.value.items():
                units = extractors[name](texts)
                positions = key_indexes[name].get_indexer(units.values)
                sums |= {
                    column: units.with_values(values[positions]).sums()
                    for column, values in weights.items()
                }
                unmatched_keys[name] = units.where(positions < 0).to_lists()
            return struct_array(**sums, **unmatched_keys)

        return sum_batch

    columns = [column for table in tables.values() for column in table.columns]
    fields = [
        *(f"{column}: double" for column in columns),
        *(f"{name}: array<bigint>" for name in tables),
    ]
    sum_udf = text_udf(init_task, f"struct<{', '.join(fields)}>")
    partial_sums = documents.select(
        passthrough.alias("carried"), sum_udf("text").alias("sums")
    )
    # Staging materializes the row ids, so they stay stable when downstream tasks are retried.
    partial_sums = stage(
        partial_sums.select(
            monotonically_increasing_id().alias("row"), "carried", "sums.*"
        )
    )

    # Sum as decimals so the total does not depend on row order.
    tail_sums = [
        partial_sums.select("row", explode(name).alias("key"))
        .join(table.prices, "key")
        .groupBy("row")
        .agg(
            *(
                F.sum(col(column).cast("decimal(18, 14)")).alias(f"rest_{column}")
                for column in table.columns
            )
        )
        for name, table in tables.items()
    ]
    totals = [
        (col(column) + zeroifnull(f"rest_{column}")).alias(column) for column in columns
    ]
    return reduce(
        lambda acc, df: acc.join(df, "row", "left"), tail_sums, partial_sums
    ).select("carried", *totals)


def _collect_frequent_weights(
    table: WeightTable, max_rows: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Collect the keys and weights that meet the lowest power-of-two frequency cutoff leaving at most ``max_rows``.

    Each weight array ends with a zero sentinel, so an unmatched unit (index -1) adds nothing to the sum.
    """
    magnitude = floor(log2("n_uses")).alias("magnitude")
    histogram = sorted(table.prices.groupBy(magnitude).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
        if total <= max_rows
    ]
    frequent = (
        table.prices.where(magnitude >= min(top_buckets, default=64))
        .toArrow()
        .sort_by([("n_uses", "descending")])
    )
    return frequent["key"].to_numpy(), {
        name: np.append(frequent[name].to_numpy(), 0.0) for name in table.columns
    }
