"""Candidate filter for edit-distance search, with no false negatives.

A passage is split into ``n`` non-overlapping pieces. Each occurrence of a piece in a text votes for
the implied start offset of the passage: two votes for an exact match, one for a match with one edit.
Each edit removes at most one vote and shifts later votes by at most one byte. A match with ``k``
edits, however they are distributed, therefore gets at least ``2n - k`` votes within ``k`` bytes.
"""

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import GOLDEN_GAMMA, RaggedArray, concat_ranges

_MAX_PIECE_BYTES = 8
# Candidate starts within the same segment of this many bytes are merged into one span, which bounds span length.
_STARTS_PER_SEGMENT = 256
_BYTES_PER_BATCH = 200_000
_HITS_PER_PASS = 2_000_000
# Extra hash bits used by the prefilter bitmap, beyond those of the bucket index.
_PREFILTER_BITS = 3


class PieceFilter:
    """Finds candidate text spans that may match one of ``passages`` within its ``max_edits``."""

    def __init__(self, passages: RaggedArray, max_edits: np.ndarray):
        self.sizes = passages.sizes
        self.allowed = max_edits
        piece_sizes = np.clip(self.sizes // (max_edits // 2 + 1), 1, _MAX_PIECE_BYTES)
        n_pieces = self.sizes // piece_sizes
        self.needed = np.maximum(2 * n_pieces - max_edits, 1)
        self.longest = int((self.sizes + max_edits).max(initial=0))
        passage_ids = np.repeat(np.arange(len(passages)), n_pieces)
        offsets = (
            concat_ranges(np.zeros_like(n_pieces), n_pieces) * piece_sizes[passage_ids]
        )
        pieces = _words(passages.values)[1:][passages.bounds[passage_ids] + offsets]
        # The high bits of a vote hold the passage id. Once the position in the batch is added, the low
        # 32 bits hold the start offset, biased to stay positive.
        votes = (passage_ids << 32) + self.longest - offsets
        self.tables = [
            _PieceVariantTable(
                pieces[piece_sizes[passage_ids] == size],
                votes[piece_sizes[passage_ids] == size],
                size,
                wildcard_pos,
            )
            for size in np.unique(piece_sizes).tolist()
            for wildcard_pos in range(size)
        ]

    def stretches(self, texts: RaggedArray) -> np.ndarray:
        """Return candidate spans as arrays ``row, passage, start, end``. Every match is within some ``texts.values[start:end]``."""
        if not self.tables:
            return np.empty((4, 0), np.int64)
        passage, start, end = np.concatenate(
            list(self._elected(_words(texts.values), -1)), axis=1
        )
        # The texts were searched as one concatenated buffer, so split spans at row boundaries.
        first_row = np.searchsorted(texts.bounds[1:], start, side="right")
        n_rows = np.searchsorted(texts.bounds[:-1], end) - first_row
        row, (passage, start, end) = concat_ranges(first_row, n_rows), np.repeat(
            [passage, start, end], n_rows, axis=1
        )
        start = np.maximum(start, texts.bounds[row])
        end = np.minimum(end, texts.bounds[row + 1])
        return np.stack([row, passage, start, end])[
            :, end - start >= (self.sizes - self.allowed)[passage]
        ]

    def _elected(self, words: np.ndarray, origin: int) -> Iterator[np.ndarray]:
        """Yield arrays ``passage, start, end`` for spans that meet the vote threshold. ``origin`` is the first word's offset."""
        votes = self._votes(words)
        if votes is None:
            # Overlap the halves so that every match is fully contained in one of them.
            midpoint = len(words) // 2
            yield from self._elected(words[: midpoint + self.longest + 1], origin)
            yield from self._elected(words[midpoint:], origin + midpoint)
            return
        passage_ids = votes >> 32
        window_ends = np.arange(len(votes)) + self.needed[passage_ids] - 1
        window_widths = votes.take(window_ends, mode="clip") - votes
        candidates = np.flatnonzero(
            (window_widths <= self.allowed[passage_ids]) & (window_ends < len(votes))
        )
        segments = votes[candidates] // _STARTS_PER_SEGMENT
        first_indices = candidates[np.diff(segments, prepend=-1) != 0]
        last_indices = candidates[np.diff(segments, append=-1) != 0]
        passage = passage_ids[first_indices]
        bias = (passage << 32) + self.longest - origin
        max_edits = self.allowed[passage]
        start = votes[window_ends[first_indices]] - max_edits
        end = votes[last_indices] + self.sizes[passage] + max_edits
        yield np.stack([passage, start - bias, end - bias])

    def _votes(self, words: np.ndarray) -> np.ndarray | None:
        """Return the sorted votes, or None if ``words`` should be split to limit memory use."""
        can_split = len(words) > 4 * self.longest
        if can_split and len(words) > _BYTES_PER_BATCH:
            return None
        words = words.copy()
        probes = [table.probe(words) for table in self.tables]
        if (
            can_split
            and sum(bucket_sizes.sum() for _, _, bucket_sizes in probes)
            > _HITS_PER_PASS
        ):
            return None
        return np.sort(
            np.concatenate(
                [table.vote(words, *probe) for table, probe in zip(self.tables, probes)]
            )
        )


class _PieceVariantTable:
    """Hash table of single-edit variants of equal-size pieces, ignoring the byte at ``wildcard_pos``."""

    def __init__(
        self, pieces: np.ndarray, votes: np.ndarray, size: int, wildcard_pos: int
    ):
        self.blank = wildcard_pos
        self.whole = _byte_mask(size)
        self.mask = self.whole & ~np.uint64(0xFF << 8 * wildcard_pos)
        pieces = pieces & self.whole
        # The wildcard matches a substituted byte, an inserted byte, or the byte shifted in after a deletion. At either
        # end of a piece, an insertion or deletion is indistinguishable from a substitution.
        variants = [pieces]
        if 0 < wildcard_pos < size - 1:
            variants.append(
                pieces & _byte_mask(wildcard_pos)
                | pieces << 8 & ~_byte_mask(wildcard_pos)
            )
        if wildcard_pos == size - 1:
            variants += [
                pieces & _byte_mask(pos) | pieces >> 8 & ~_byte_mask(pos)
                for pos in range(1, size - 1)
            ]
        keys = np.sort(np.stack(variants, axis=1) & self.mask)
        is_first_occurrence = np.insert(keys[:, 1:] != keys[:, :-1], 0, True, axis=1)
        keys = keys[is_first_occurrence]
        piece_indices = np.nonzero(is_first_occurrence)[0]

        bits = len(keys).bit_length() + 1
        self.shift = 64 - bits - _PREFILTER_BITS
        slots = self._slots(keys)
        self.sieve = np.zeros(2 ** (bits + _PREFILTER_BITS), bool)
        self.sieve[slots] = True
        self.bounds = np.cumsum(
            np.bincount((slots >> _PREFILTER_BITS) + 1, minlength=2**bits + 1),
            dtype=np.int32,
        )
        order = np.argsort(slots)
        self.keys = keys[order]
        self.pieces = pieces[piece_indices[order]]
        self.votes = votes[piece_indices[order]]

    def probe(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of words that pass the prefilter, with their bucket start offsets and sizes."""
        slots = self._slots(words)
        positions = np.flatnonzero(self.sieve.take(slots))
        buckets = slots.take(positions) >> _PREFILTER_BITS
        bucket_starts = self.bounds.take(buckets)
        return positions, bucket_starts, self.bounds[1:].take(buckets) - bucket_starts

    def vote(
        self,
        words: np.ndarray,
        positions: np.ndarray,
        bucket_starts: np.ndarray,
        bucket_sizes: np.ndarray,
    ) -> np.ndarray:
        """Compare the probed words with their bucket entries and return the votes for those that match."""
        entries = concat_ranges(bucket_starts, bucket_sizes)
        positions = np.repeat(positions, bucket_sizes)
        candidates = words.take(positions)
        is_exact_match = candidates & self.whole == self.pieces.take(entries)
        match_indices = np.flatnonzero(
            (candidates & self.mask == self.keys.take(entries)) & ~is_exact_match
        )
        # An exact match is found at every wildcard position, so only the first table emits its two votes.
        if self.blank == 0:
            match_indices = np.concatenate(
                [match_indices, np.repeat(np.flatnonzero(is_exact_match), 2)]
            )
        return self.votes.take(entries.take(match_indices)) + positions.take(
            match_indices
        )

    def _slots(self, words: np.ndarray) -> np.ndarray:
        hashes = words & self.mask
        hashes *= GOLDEN_GAMMA
        hashes >>= self.shift
        return hashes.view(np.int64)


def _words(data: np.ndarray) -> np.ndarray:
    """Return zero-padded sliding 8-byte windows as little-endian uint64 words, for each offset from -1 to the end."""
    return np.ndarray(len(data) + 2, "<u8", np.pad(data, (1, 8)), strides=(1,))


def _byte_mask(n_bytes: int) -> np.uint64:
    return np.uint64(256**n_bytes - 1)
