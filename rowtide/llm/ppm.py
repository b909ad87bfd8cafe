"""Byte-level prediction by partial matching (PPM) with a distributed context trie.

A byte is predicted by the longest context in which it was observed. Each longer context first
*escapes*, with a probability that grows with its number of distinct successors (method D). Successors
ruled out by a context are *excluded* from shorter contexts. Training stops at the first context that
already contains the byte (update exclusion), so shorter contexts store continuation counts: the
number of distinct longer contexts that back off to them.

After training, a byte's score depends only on its *n-gram*: the byte and its longest context, packed
into one integer with the predicted byte in the lowest bits. The trie branches on the most recent byte
first. Its top two levels are a 256 x 256 count table; each subtree below is built and scored by one task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.llm.arrays import RaggedArray, sliding_uint64, find, concat_ranges
from rowtide.llm.texts import normalize_whitespace

# Whitespace-normalized texts contain no newlines, so a newline can mark both the start and the end.
_BOUNDARY = "\n"


@dataclass(frozen=True)
class PPM:
    """PPM model with contexts of up to ``order`` bytes. A subtree has at most ``256 ** (order - 1)`` n-grams."""

    order: int = 4

    def __post_init__(self):
        if not 2 <= self.order <= 6:
            raise ValueError("the order must be between 2 and 6")

    def grams(self, texts: pa.Array) -> RaggedArray:
        """Normalize case and whitespace, then return one n-gram per byte of each text and one for its end marker."""
        normalized = normalize_whitespace(pc.ascii_lower(texts))
        padded = RaggedArray.of_bytes(
            pc.binary_join_element_wise(
                _BOUNDARY * self.order, normalized, _BOUNDARY, ""
            )
        )
        windows = (sliding_uint64(padded.values) >> 8 * (7 - self.order)).view(np.int64)
        overrun_indices = concat_ranges(
            padded.bounds[1:] - self.order, np.full(len(padded), self.order)
        )
        return RaggedArray.of_sizes(
            np.delete(windows, overrun_indices), padded.sizes - self.order
        )

    def log_probabilities(self, counts: DataFrame) -> DataFrame:
        """Score n-gram counts (``key, n_uses, n_training``), returning ``key, n_uses, score`` (log10 probability)."""
        trigrams = (
            counts.where("n_training > 0")
            .select(col("key").bitwiseAND(0xFFFFFF).alias("key"))
            .distinct()
        )
        bigrams = (
            trigrams.groupBy(col("key").bitwiseAND(0xFFFF).alias("pair"))
            .count()
            .toArrow()
        )
        bigram_counts = np.zeros((256, 256), np.int16)
        bigram_counts.ravel()[bigrams["pair"].to_numpy()] = bigrams["count"].to_numpy()

        def score_subtree(subtree: pa.Table) -> pa.Table:
            scores = self._score(
                subtree["key"].to_numpy(),
                subtree["n_training"].to_numpy(),
                bigram_counts,
            )
            return pa.table(
                {"key": subtree["key"], "n_uses": subtree["n_uses"], "score": scores}
            )

        by_last_two_bytes = counts.withColumn(
            "subtree", col("key").bitwiseAND(0xFFFF00)
        ).groupBy("subtree")
        return by_last_two_bytes.applyInArrow(
            score_subtree, "key bigint, n_uses bigint, score double"
        )

    def _levels(
        self, grams: np.ndarray, n_training: np.ndarray, bigram_counts: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the sorted n-grams and counts needed to score a subtree at each order, from the highest to 0."""
        train_indices = np.flatnonzero(n_training)
        train_indices = train_indices[np.argsort(grams[train_indices])]
        levels = [(grams[train_indices], n_training[train_indices])]
        for order in range(self.order - 1, 1, -1):
            levels.append(
                np.unique(_truncate_grams(levels[-1][0], order), return_counts=True)
            )
        last_byte = grams[0] >> 8 & 0xFF
        successors = np.flatnonzero(bigram_counts[last_byte])
        seen_bytes = np.flatnonzero(bigram_counts.any(axis=0))
        levels.append(
            (last_byte << 8 | successors, bigram_counts[last_byte, successors])
        )
        return [*levels, (seen_bytes, (bigram_counts > 0).sum(axis=0)[seen_bytes])]

    def _score(
        self, grams: np.ndarray, n_training: np.ndarray, bigram_counts: np.ndarray
    ) -> np.ndarray:
        probability = np.ones(len(grams))
        is_escaping = np.ones(len(grams), bool)
        higher_order_grams = higher_order_queries = None
        for order, (seen_grams, counts) in zip(
            range(self.order, -1, -1), self._levels(grams, n_training, bigram_counts)
        ):
            queries = _truncate_grams(grams, order)
            total, n_successors = _aggregate_by_context(seen_grams, counts, queries)
            if higher_order_grams is not None:
                # A context's successors include those of all longer contexts, so the next order covers all exclusions.
                excluded = _aggregate_by_context(
                    higher_order_grams,
                    find(
                        seen_grams, counts, _truncate_grams(higher_order_grams, order)
                    ),
                    higher_order_queries,
                )
                total = total - excluded[0]
                n_successors = n_successors - excluded[1]
            gram_counts = find(seen_grams, counts, queries)
            is_active = is_escaping & (total > 0)
            probability[is_active] *= (
                np.where(gram_counts > 0, gram_counts - 0.5, n_successors / 2)[
                    is_active
                ]
                / total[is_active]
            )
            is_escaping &= gram_counts == 0
            higher_order_grams = seen_grams
            higher_order_queries = queries
        # Distribute the remaining probability mass uniformly over the bytes not seen in training.
        probability[is_escaping] /= 256 - len(higher_order_grams)
        return np.log10(probability)


def _truncate_grams(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (256 ** (order + 1) - 1)


def _aggregate_by_context(
    seen_grams: np.ndarray, counts: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and the number of observed n-grams for the context of each query n-gram."""
    contexts, context_indices, n_grams = np.unique(
        seen_grams >> 8, return_inverse=True, return_counts=True
    )
    return find(contexts, np.bincount(context_indices, counts), queries >> 8), find(
        contexts, n_grams, queries >> 8
    )
