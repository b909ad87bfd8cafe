"""Bloom filter prefiltering, to avoid shuffling wide rows that have no matching join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from rowtide.storage.workspace import stage

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 2**22


class BloomFilter:
    """Bloom filter over one column's values, including null, stored as a table of up to four million 64-bit words.

    There are no false negatives. The false positive rate rises beyond about 16 million values, which
    increases shuffle volume but does not affect results, since an exact join must always follow.
    """

    def __init__(self, keys_df: DataFrame, column: str):
        self._column = column
        self._n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = stage(
            keys_df.groupBy(self._word().alias("_word")).agg(
                bit_or(self._mask()).alias("_bits")
            )
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        has_bits = (self._word() == col("_word")) & (
            col("_bits").bitwiseAND(self._mask()) == self._mask()
        )
        return df.join(broadcast(self._words), has_bits, how)

    def _word(self) -> Column:
        return pmod(xxhash64(self._column), lit(self._n_words))

    def _mask(self) -> Column:
        bit_exprs = (
            f"shiftleft(1L, hash({self._column}, {salt}) & 63)"
            for salt in range(_BITS_PER_KEY)
        )
        return expr(" | ".join(bit_exprs))
