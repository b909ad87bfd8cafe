"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in documents.

A lossless filter generates candidate spans in each document, which are verified by exact edit
distance. An optional LSH stage based on CGK random walks prunes candidates before verification:
word-aligned windows are embedded and looked up in the benchmark's bit-sampling hash tables.

The number of walks is increased until the hardest edit pattern meets the target recall. If no
allowed number of walks meets it, every candidate is verified and the search is exact. This is
typical when the edit budget is large enough to delete every space, as it is by default.

The corpus is never shuffled. The benchmark is broadcast in shards of bounded size, one per scan.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.arrays import RaggedArray, concat_ranges
from rowtide.llm.edit_distance import EditDistanceLSH, batch_substring_edit_distances
from rowtide.llm.piece_filter import PieceFilter
from rowtide.llm.texts import (
    configure_for_texts,
    normalize_case_and_punctuation,
    normalize_whitespace,
    text_udf,
    sanitize_text,
)
from rowtide.storage.workspace import stage

_LOG = logging.getLogger(__name__)

_MIN_WINDOW_BYTES = 12
_WINDOW_SIZES = np.array([_MIN_WINDOW_BYTES, 24, 48, 96, 160, 256])
_MAX_PASSAGE_BYTES = 512
_MAX_WINDOWS_PER_PASSAGE = 16
_TABLES_PER_WALK = 8
_CALIBRATION_COPIES = 500
_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "edit_distance": pa.int32(), "passage_bytes": pa.int32()}
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection."""

    # Maximum number of edits per byte of an item.
    max_edit_ratio: float = 0.2
    # Shorter items, such as "yes", are skipped because they also occur in uncontaminated text.
    min_item_bytes: int = 24
    # Required recall for copies that use the full edit budget. Exact copies are always found.
    target_recall: float = 0.95
    # If this many walks miss the target recall, LSH is disabled and the search is exact.
    max_walks: int = 32
    # Limit on benchmark text per broadcast. Each task's hash tables grow in proportion.
    shard_bytes: int = 1_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one ``doc_id, item_id, edit_distance, passage_bytes`` row per item found in a document.

    ``documents`` has doc_id and text; ``benchmark`` has item_id and text. Texts are compared as UTF-8
    bytes after lowercasing, removing ASCII punctuation and collapsing whitespace. Items over 512 bytes
    are split into passages, and the closest match is reported. Null and empty texts never match.
    Duplicate documents produce duplicate rows, and null ids are preserved.
    """
    shard_dfs = [
        documents.select("doc_id", inline(leaks))
        for leaks in _find_leaks_by_shard(benchmark, config)
    ]
    return reduce(DataFrame.union, shard_dfs)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving all columns."""
    for shard_id, leaks in enumerate(_find_leaks_by_shard(benchmark, config)):
        # Staging between shards keeps one index at a time in a task's memory.
        documents = (stage(documents) if shard_id else documents).where(
            F.size(leaks) == 0
        )
    return documents


def _find_leaks_by_shard(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    configure_for_texts(benchmark.sparkSession)
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = n_bytes // config.shard_bytes + 1
    for shard_id in range(n_shards):
        shard = (
            items.where(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id)
            .distinct()
            .toArrow()
        )
        index = _build_calibrated_index(
            shard.sort_by([("item_id", "ascending"), ("text", "ascending")]), config
        )
        # Broadcast plain values only, since executors may be unable to import this module.
        index_fields = {
            field.name: getattr(index, field.name) for field in fields(index)
        }
        broadcast_index = benchmark.sparkSession.sparkContext.broadcast(
            {**index_fields, "hashing": vars(index.hashing)}
        )
        yield text_udf(
            _make_search_initializer(broadcast_index),
            f"array<{from_arrow_type(_LEAK_TYPE).simpleString()}>",
        )("text")


def _make_search_initializer(
    broadcast_index: Broadcast,
) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    def init_task():
        index = _BenchmarkIndex(
            **{
                **broadcast_index.value,
                "hashing": EditDistanceLSH(**broadcast_index.value["hashing"]),
            }
        )
        return lambda texts: pa.array(
            index.leaks(_normalize_texts(texts)), pa.list_(_LEAK_TYPE)
        )

    return init_task


@dataclass(frozen=True)
class _BenchmarkIndex:
    """LSH index for one benchmark shard."""

    hashing: EditDistanceLSH
    max_edit_ratio: float
    passages: list[bytes]
    item_ids: list[int | None]
    # Bitmask of the window sizes indexed for each passage.
    window_sizes: np.ndarray
    # Passage id of each indexed window.
    window_passages: np.ndarray
    # Sorted hash keys from all tables, and the window id for each key.
    keys: np.ndarray
    key_windows: np.ndarray

    def leaks(self, texts: RaggedArray) -> list[list[tuple]]:
        """Return ``(item_id, edit_distance, passage_bytes)`` for the items found in each normalized text."""
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for row, passage_id, distance in sorted(
            self.matches(texts), key=lambda match: match[::-1]
        ):
            item_id = self.item_ids[passage_id]
            best_matches[row].setdefault(
                item_id, (item_id, distance, len(self.passages[passage_id]))
            )
        return [list(row_matches.values()) for row_matches in best_matches]

    def matches(self, texts: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, passage_id, distance)`` for each candidate span within the edit budget."""
        spans = self._filter.stretches(texts)
        if self.hashing.walks:
            spans = spans[:, self._collide(texts, spans)]
        rows, passage_ids, starts, ends = spans
        distances = batch_substring_edit_distances(
            _to_ragged_bytes(self.passages), passage_ids, texts.values, starts, ends
        )
        return zip(
            *np.stack([rows, passage_ids, distances])[
                :, distances <= self._filter.allowed[passage_ids]
            ].tolist()
        )

    @cached_property
    def _filter(self) -> PieceFilter:
        passages = _to_ragged_bytes(self.passages)
        return PieceFilter(
            passages, (self.max_edit_ratio * passages.sizes).astype(np.int64)
        )

    def _collide(self, texts: RaggedArray, spans: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate spans whose row and passage have windows that share an LSH key."""
        size_masks = np.zeros(len(texts.values), np.uint8)
        for _, passage_id, start, end in spans.T:
            size_masks[start:end] |= self.window_sizes[passage_id]
        starts = _find_word_starts(texts)
        size_masks = size_masks[starts]
        starts = starts[size_masks > 0]
        size_masks = size_masks[size_masks > 0]
        rows = np.searchsorted(texts.bounds, starts, side="right") - 1
        # Zero-pad each text so that a window running past its end cannot read the next text.
        padding = int(_WINDOW_SIZES[-1])
        data = np.zeros(len(texts.values) + padding * len(texts), np.uint8)
        for row in np.unique(rows):
            data[texts.bounds[row] + padding * row :][: len(texts[row])] = texts[row]

        collisions = []
        for bit, size in enumerate(_WINDOW_SIZES):
            selected = np.flatnonzero(size_masks >> bit & 1)
            keys = self.hashing.keys(data, (starts + padding * rows)[selected], size)
            positions = np.searchsorted(self.keys, keys.ravel())
            hits = np.flatnonzero(
                self.keys.take(positions, mode="clip") == keys.ravel()
            )
            bucket_sizes = (
                np.searchsorted(self.keys, keys.ravel()[hits], side="right")
                - positions[hits]
            )
            query_windows = np.repeat(selected[hits // keys.shape[1]], bucket_sizes)
            indexed_windows = self.key_windows[
                concat_ranges(positions[hits], bucket_sizes)
            ]
            collisions.append(
                rows[query_windows] * len(self.passages)
                + self.window_passages[indexed_windows]
            )
        return np.isin(
            spans[0] * len(self.passages) + spans[1], np.concatenate(collisions)
        )


def _build_calibrated_index(
    items: pa.Table, config: LeakSearchConfig
) -> _BenchmarkIndex:
    """Build an index, doubling the walks from two until every edit pattern meets the target recall.

    Falls back to exact search (zero walks) if the target is not met within ``max_walks``.
    """
    texts = _normalize_texts(items["text"].combine_chunks())
    passages, item_ids = [], []
    for row, item_id in enumerate(items["item_id"].to_pylist()):
        if len(texts[row]) >= max(config.min_item_bytes, _MIN_WINDOW_BYTES):
            chunks = np.array_split(
                texts[row], -(-len(texts[row]) // _MAX_PASSAGE_BYTES)
            )
            passages += [chunk.tobytes() for chunk in chunks]
            item_ids += [item_id] * len(chunks)
    return _build_index(
        passages, item_ids, _calibrate_hashing(passages, config), config.max_edit_ratio
    )


def _calibrate_hashing(
    passages: list[bytes], config: LeakSearchConfig
) -> EditDistanceLSH:
    random = np.random.default_rng(0)
    sample = [
        passages[i] for i in random.permutation(len(passages))[:_CALIBRATION_COPIES]
    ]
    source_ids = [i % len(sample) for i in range(_CALIBRATION_COPIES)] if sample else []

    @cache
    def make_edited_copies(edit_fn: Callable) -> RaggedArray:
        return _to_ragged_bytes(
            [
                edit_fn(sample[i], int(config.max_edit_ratio * len(sample[i])), random)
                for i in source_ids
            ]
        )

    # Unrelated walks match on about 10% of their symbols, so add one symbol per 10x increase in windows.
    symbols_per_table = 3 + round(
        np.log10(max(len(passages), 100) * _MAX_WINDOWS_PER_PASSAGE)
    )
    lsh = EditDistanceLSH(2, _TABLES_PER_WALK, symbols_per_table)
    while lsh.walks <= config.max_walks:
        index = _build_index(sample, [None] * len(sample), lsh, config.max_edit_ratio)
        for edit_fn in (
            _apply_space_deletions,
            _apply_evenly_spaced_edits,
            _apply_random_edits,
            _apply_burst_edits,
        ):
            n_found = len(
                {
                    row
                    for row, passage_id, _ in index.matches(make_edited_copies(edit_fn))
                    if passage_id == source_ids[row]
                }
            )
            if n_found < config.target_recall * len(source_ids):
                _LOG.info(
                    "%d walks find only %d of %d edited copies",
                    lsh.walks,
                    n_found,
                    len(source_ids),
                )
                break
        else:
            return lsh
        lsh = replace(lsh, walks=2 * lsh.walks)
    return replace(lsh, walks=0)


def _build_index(
    passages: list[bytes], item_ids: list, lsh: EditDistanceLSH, max_edit_ratio: float
) -> _BenchmarkIndex:
    texts = _to_ragged_bytes(passages)
    starts = _find_word_starts(texts)
    passage_ids = np.searchsorted(texts.bounds, starts, side="right") - 1
    # Sample windows evenly from the word starts that leave at least a third of the passage to compare.
    is_eligible = texts.bounds[passage_ids + 1] - starts >= np.maximum(
        texts.sizes[passage_ids] / 3, _MIN_WINDOW_BYTES
    )
    starts = starts[is_eligible]
    passage_ids = passage_ids[is_eligible]
    rank = np.arange(len(starts)) - np.searchsorted(passage_ids, passage_ids)
    slot = (
        passage_ids * _MAX_WINDOWS_PER_PASSAGE
        + rank * _MAX_WINDOWS_PER_PASSAGE // np.bincount(passage_ids)[passage_ids]
    )
    selected = np.unique(slot, return_index=True)[1]
    starts = starts[selected]
    passage_ids = passage_ids[selected]

    size_classes = (
        np.searchsorted(
            _WINDOW_SIZES, texts.bounds[passage_ids + 1] - starts, side="right"
        )
        - 1
    )
    size_masks = np.zeros(len(passages), np.uint8)
    np.bitwise_or.at(size_masks, passage_ids, (1 << size_classes).astype(np.uint8))
    keys = np.empty((len(starts), lsh.walks * lsh.tables_per_walk), np.uint64)
    for bit, size in enumerate(_WINDOW_SIZES if lsh.walks else ()):
        keys[size_classes == bit] = lsh.keys(
            texts.values, starts[size_classes == bit], size
        )
    order = np.argsort(keys, axis=None)
    key_windows = (order // keys.shape[1]).astype(np.int32)
    return _BenchmarkIndex(
        lsh,
        max_edit_ratio,
        passages,
        item_ids,
        size_masks,
        passage_ids,
        keys.ravel()[order],
        key_windows,
    )


def _apply_space_deletions(
    passage: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    """Delete up to ``n_edits`` spaces, then apply any remaining edits at random positions."""
    joined = passage.replace(b" ", b"", n_edits)
    return _apply_random_edits(joined, n_edits - (len(passage) - len(joined)), random)


def _apply_evenly_spaced_edits(
    passage: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    return _apply_edits_at(
        passage,
        np.linspace(0, len(passage), n_edits, endpoint=False, dtype=int),
        random,
    )


def _apply_random_edits(
    passage: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    return _apply_edits_at(passage, random.permutation(len(passage))[:n_edits], random)


def _apply_edits_at(
    passage: bytes, positions: np.ndarray, random: np.random.Generator
) -> bytes:
    """Substitute, delete or insert one byte at each of the given positions."""
    edited = bytearray(passage)
    edit_types = random.integers(3, size=len(positions))
    for pos, edit_type, source_pos in zip(
        np.sort(positions)[::-1],
        edit_types,
        random.integers(len(passage), size=len(positions)),
    ):
        new_byte = (
            passage[source_pos]
            if passage[source_pos] != passage[pos]
            else passage[pos] ^ 1
        )
        n_deleted, inserted = ((1, [new_byte]), (1, []), (0, [new_byte]))[edit_type]
        edited[pos : pos + n_deleted] = inserted
    return bytes(edited)


def _apply_burst_edits(
    passage: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    """Apply edits in contiguous bursts of one to eight bytes (up to about a word)."""
    edited, remaining = bytearray(passage), n_edits
    while remaining:
        burst_size = min(remaining, random.integers(1, 9))
        pos = random.integers(len(edited) + 1)
        source_pos = random.integers(len(passage) - burst_size + 1)
        n_deleted, n_inserted = (
            (burst_size, burst_size),
            (burst_size, 0),
            (0, burst_size),
        )[random.integers(3)]
        edited[pos : pos + n_deleted] = passage[source_pos : source_pos + n_inserted]
        remaining -= burst_size
    return bytes(edited)


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_bytes(
        normalize_whitespace(normalize_case_and_punctuation(texts))
    )


def _to_ragged_bytes(texts: list[bytes]) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(texts, pa.binary()))


def _find_word_starts(texts: RaggedArray) -> np.ndarray:
    """Return word start offsets. Every 3- or 4-byte character counts, since its script may not use spaces."""
    is_start = texts.values >= 0xE0
    is_start[1:] |= texts.values[:-1] == ord(" ")
    is_start[texts.bounds[:-1][texts.sizes > 0]] = True
    # The smallest window must fit within its text.
    tail_sizes = np.minimum(texts.sizes, _MIN_WINDOW_BYTES - 1)
    is_start[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = False
    return np.flatnonzero(is_start)
