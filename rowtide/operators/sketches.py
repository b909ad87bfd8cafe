"""Approximate summaries of a large log: distinct counts, lag percentiles, hot keys, Bloom filters and samples."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    shiftrightunsigned,
    stack,
    unix_date,
    xxhash64,
)

from rowtide.functions.instants import utc_date
from rowtide.model import ROW_KEY_COLUMNS, has_key
from rowtide.operators.monitoring import capture_lag, publish_lag
from rowtide.scaling.joins import lookup_join
from rowtide.storage.workspace import stage

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_PRECISION = 14


def build_daily_key_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of changed keys per table and UTC day, mergeable over any date range."""
    # Hash the key first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("row_key"), _HLL_PRECISION)
    by_day = log.where(has_key()).groupBy(
        "table_name", utc_date("source_timestamp").alias("source_date")
    )
    return by_day.agg(count("*").alias("n_events"), sketch.alias("sketch"))


def estimate_changed_keys(sketches: DataFrame, trailing_days: int) -> DataFrame:
    """Estimate the distinct keys changed per day and over a rolling window of ``trailing_days`` ending on that day."""
    trailing_window = (
        Window.partitionBy("table_name")
        .orderBy(unix_date("source_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return sketches.withColumns(
        {
            "keys_day": hll_sketch_estimate("sketch"),
            "keys_trailing": hll_sketch_estimate(
                hll_union_agg("sketch").over(trailing_window)
            ),
        }
    ).drop("sketch")


def estimate_lag_percentiles(
    log: DataFrame, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Estimate named quantiles of capture and publish lag per table, with relative rank error ``1 / accuracy``."""
    stage_lags = stack(
        lit(2), lit("capture"), capture_lag(), lit("publish"), publish_lag()
    )
    summary = (
        log.select("table_name", stage_lags.alias("stage", "lag"))
        .where(col("lag").isNotNull())
        .groupBy("table_name", "stage")
        .agg(
            count("*").alias("n_lags"),
            percentile_approx("lag", list(quantiles.values()), accuracy).alias("lags"),
            F.max("lag").alias("max_us"),
        )
    )
    quantile_columns = (
        col("lags")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select("table_name", "stage", "n_lags", *quantile_columns, "max_us")


def find_hot_keys(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every key with at least ``share`` of its table's events, and none below half that threshold.

    Shuffles one frequent-items sketch per table instead of a count per key. With m counters, the
    error is at most 3.5 / m of the table's events, which here is a tenth of ``share``.
    """
    top_k = call_function(
        "approx_top_k", col("row_key"), lit(ceil(2 / share)), lit(ceil(35 / share))
    )
    table_stats = (
        log.where(has_key())
        .groupBy("table_name")
        .agg(top_k.alias("top"), count("*").alias("table_events"))
    )
    candidates = table_stats.select(
        "table_name", inline("top").alias("row_key", "est_events"), "table_events"
    )
    return candidates.where(col("est_events") >= 0.75 * share * col("table_events"))


@dataclass(frozen=True)
class EventIdBloomFilter:
    """A Bloom filter of event ids, stored as a DataFrame of 256-bit blocks so it need not fit on one node.

    Each id sets eight bits in one block (Putze, Sanders and Singler, "Cache-, hash- and
    space-efficient Bloom filters", 2007). This uses under 3 bytes per id, with a false positive
    rate of about 0.1 percent.
    """

    blocks: DataFrame

    _IDS_PER_BLOCK = 14
    _MIN_BLOCKS = 256
    _WORDS = ("word_0", "word_1", "word_2", "word_3")

    @classmethod
    def of(cls, log: DataFrame) -> Self:
        """Build a filter from the event ids in ``log``."""
        n_blocks = lit(max(cls._MIN_BLOCKS, log.count() // cls._IDS_PER_BLOCK)).cast(
            "bigint"
        )
        words = (bit_or(mask).alias(word) for word, mask in cls._masks().items())
        return cls(
            log.groupBy(cls._block(n_blocks))
            .agg(*words)
            .withColumn("n_blocks", n_blocks)
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_seen``, which is false only if the event id is definitely not in the filter."""
        size_row = self.blocks.select("n_blocks").first()
        with_block = df.select(
            "*", self._block(lit(size_row.n_blocks if size_row else 1))
        )
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(mask) == mask
                for word, mask in self._masks().items()
            ),
        )
        joined = with_block.join(self.blocks, "block", "left")
        return joined.select(
            *df.columns, all_bits_set.eqNullSafe(True).alias("maybe_seen")
        )

    @staticmethod
    def _block(n_blocks: Column) -> Column:
        return pmod(xxhash64("event_id"), n_blocks).alias("block")

    @classmethod
    def _masks(cls) -> dict[str, Column]:
        """Build a two-bit mask per word from consecutive six-bit chunks of a second hash."""
        digest = xxhash64(lit("bits"), "event_id")
        one = lit(1).cast("bigint")
        bits = [
            call_function(
                "shiftleft",
                one,
                shiftright(digest, 6 * chunk).bitwiseAND(63).cast("int"),
            )
            for chunk in range(2 * len(cls._WORDS))
        ]
        return {
            word: low.bitwiseOR(high)
            for word, low, high in zip(cls._WORDS, bits[::2], bits[1::2])
        }


def flag_logged_event_ids(
    envelopes: DataFrame, bloom_filter: EventIdBloomFilter, log: DataFrame
) -> DataFrame:
    """Flag each incoming event id with ``is_logged``. Only Bloom filter hits are looked up in the log."""
    arrivals = (
        envelopes.where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(count("*").alias("n_arrivals"))
    )
    probed = stage(bloom_filter.screen(arrivals))
    logged_ids = (
        log.select("event_id")
        .join(probed.where("maybe_seen"), "event_id", "left_semi")
        .distinct()
    )
    return probed.join(
        logged_ids.withColumn("is_logged", lit(True)), "event_id", "left"
    ).fillna({"is_logged": False})


def sample_histories(log: DataFrame, share: float) -> DataFrame:
    """Return all events for about ``share`` of the source rows, sampled deterministically by key hash."""
    return log.where(
        has_key()
        & (shiftrightunsigned(xxhash64(*ROW_KEY_COLUMNS), 11) < int(share * 2**53))
    )


def with_history_length(log: DataFrame) -> DataFrame:
    """Add ``key_events``, the number of events in ``log`` for the same source row."""
    return lookup_join(
        log,
        log.groupBy(*ROW_KEY_COLUMNS).agg(count("*").alias("key_events")),
        ROW_KEY_COLUMNS,
        spread_by="id",
    )
