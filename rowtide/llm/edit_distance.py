"""Exact substring edit distance, and locality-sensitive hashing based on the CGK embedding."""

from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import RaggedArray, mix64, concat_ranges

# A walk takes two steps per byte on average.
_STEPS_PER_BYTE = 2
# Sentinel read past the end of a window. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_WINDOW_BYTES_PER_BATCH = 1_000_000
_PAIRS_PER_BATCH = 3000


@dataclass(frozen=True)
class EditDistanceLSH:
    """Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

    At each step, a random walk emits the current byte and advances if the random bit for that step
    and byte is set. Two walks misaligned by an edit realign by chance and then stay aligned, so a
    few edits change only a few output symbols. Each table hashes a fixed random sample of those
    symbols, which is the standard LSH scheme for Hamming distance.
    """

    walks: int
    tables_per_walk: int
    symbols_per_table: int

    def keys(
        self, data: np.ndarray, starts: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return hash keys for ``window_size``-byte windows of ``data``: one row per window, one column per table."""
        keys = np.empty((len(starts), self.walks, self.tables_per_walk), np.uint64)
        batch_size = max(1, _WINDOW_BYTES_PER_BATCH // (window_size * self.walks))
        if len(starts):
            advance_bits, sampled_steps, multipliers = self._randomness(window_size)
        for offset in range(0, len(starts), batch_size):
            windows = np.lib.stride_tricks.sliding_window_view(data, window_size)[
                starts[offset : offset + batch_size]
            ]
            symbols = cgk_embed(windows, advance_bits)[
                sampled_steps, np.arange(self.walks)[:, None, None]
            ]
            keys[offset : offset + batch_size] = mix64(
                np.einsum("wtsn,wts->nwt", symbols.astype(np.uint64), multipliers)
            )
        return keys.reshape(len(starts), self.walks * self.tables_per_walk)

    def _randomness(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        random = np.random.default_rng(window_size)
        n_steps = _STEPS_PER_BYTE * window_size
        advance_bits = np.unpackbits(
            np.frombuffer(random.bytes(n_steps * self.walks * 32), np.uint8)
        )
        shape = (self.walks, self.tables_per_walk, self.symbols_per_table)
        multipliers = random.integers(2**64, size=shape, dtype=np.uint64)
        return (
            advance_bits.reshape(n_steps, self.walks, 256),
            random.integers(n_steps, size=shape),
            multipliers,
        )


def cgk_embed(windows: np.ndarray, advance_bits: np.ndarray) -> np.ndarray:
    """Return the CGK embedding, indexed ``[step, walk, window]``, given 0/1 ``advance_bits[step, walk, byte]``."""
    n_steps, n_walks, _ = advance_bits.shape
    padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=_PADDING_BYTE)
    advance_bits = advance_bits.copy()
    advance_bits[:, :, _PADDING_BYTE] = 0
    advance_bits = advance_bits.reshape(n_steps, -1)
    walk_offsets = 256 * np.arange(n_walks)[:, None]
    positions = np.tile(np.arange(len(windows)) * padded.shape[1], (n_walks, 1))
    symbols = np.empty((n_steps, n_walks, len(windows)), np.uint8)
    for step in range(n_steps):
        symbols[step] = padded.take(positions)
        positions += advance_bits[step].take(walk_offsets + symbols[step])
    return symbols


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999), which encodes a distance matrix column as bitmasks of its
    positive and negative vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas.
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vp = all_rows_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        matches = match_masks[byte]
        diagonal_zero = ((matches & vp) + vp) ^ vp | matches | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        if hp & last_row_mask:
            distance += 1
        elif hn & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & all_rows_mask
        vn = hp << 1 & diagonal_zero & all_rows_mask
    return min_distance


def batch_substring_edit_distances(
    patterns: RaggedArray,
    pattern_ids: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Compute :func:`substring_edit_distance` for each pair of ``patterns[pattern_id]`` and ``data[start:end]``.

    Both must be byte slices of UTF-8 text.
    """
    distances = np.empty(len(pattern_ids), np.int64)
    order = np.argsort(starts - ends - (patterns.sizes[pattern_ids] + 63) // 64)
    for offset in range(0, len(order), _PAIRS_PER_BATCH):
        batch = order[offset : offset + _PAIRS_PER_BATCH]
        unique_ids, local_ids = np.unique(pattern_ids[batch], return_inverse=True)
        distances[batch] = _vectorized_myers(
            patterns.take(unique_ids), local_ids, data, starts[batch], ends[batch]
        )
    return distances


def _vectorized_myers(
    patterns: RaggedArray,
    pattern_ids: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Run Myers' algorithm with one lane per 64 bytes of each pair's pattern.

    Pairs must be sorted by descending step count. Each lane needs the previous lane's carry bits, so
    it runs one step behind, which lets all lanes advance in parallel.
    """
    n_words = (patterns.sizes + 63) // 64
    word_ends = np.cumsum(n_words)
    # Align each pattern to end at the top bit of its last word. Leading padding bits match any byte.
    bit_positions = concat_ranges(64 * word_ends - patterns.sizes, patterns.sizes)
    match_masks = np.zeros((word_ends[-1], 256), np.uint64)
    np.add.at(
        match_masks.ravel(),
        bit_positions // 64 * 256 + patterns.values,
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    valid_bits = np.bitwise_or.reduce(match_masks, axis=1)
    match_masks |= ~valid_bits[:, None]

    lanes = RaggedArray.of_sizes(
        concat_ranges((word_ends - n_words)[pattern_ids], n_words[pattern_ids]),
        n_words[pattern_ids],
    )
    first_lanes = lanes.bounds[:-1]
    last_lanes = lanes.bounds[1:] - 1
    n_steps = ends - starts + lanes.sizes - 1
    vp = valid_bits[lanes.values]
    mask_offsets = 256 * lanes.values
    vn, hp_carry_out, hn_carry_out = np.zeros((3, len(vp)), np.uint64)
    lane_bytes = np.full(len(vp), _PADDING_BYTE, np.uint8)
    distances, min_distances = np.tile(
        patterns.sizes[pattern_ids].astype(np.uint64), (2, 1)
    )

    def shift_lanes(
        values: np.ndarray, n_pairs: int, fill_values: np.ndarray | int
    ) -> np.ndarray:
        shifted = np.empty(lanes.bounds[n_pairs], values.dtype)
        shifted[1:] = values[: len(shifted) - 1]
        shifted[first_lanes[:n_pairs]] = fill_values
        return shifted

    for step, n_active in enumerate(
        np.searchsorted(-n_steps, -np.arange(n_steps[0])).tolist()
    ):
        lane_bytes = shift_lanes(
            lane_bytes, n_active, data.take(starts[:n_active] + step, mode="clip")
        )
        hp_carry_in = shift_lanes(hp_carry_out, n_active, 0)
        hn_carry_in = shift_lanes(hn_carry_out, n_active, 0)
        vp = vp[: len(lane_bytes)]
        vn = vn[: len(lane_bytes)]
        matches = match_masks.take(mask_offsets[: len(lane_bytes)] + lane_bytes)
        xv = matches | vn
        matches |= hn_carry_in
        xh = ((matches & vp) + vp) ^ vp | matches
        hp, hn = vn | ~(xh | vp), vp & xh
        hp_carry_out, hn_carry_out = hp >> 63, hn >> 63
        hp = hp << 1 | hp_carry_in
        vp = hn << 1 | hn_carry_in | ~(xv | hp)
        vn = hp & xv
        distances[:n_active] += hp_carry_out.take(
            last_lanes[:n_active]
        ) - hn_carry_out.take(last_lanes[:n_active])
        np.minimum(
            min_distances[:n_active], distances[:n_active], out=min_distances[:n_active]
        )
    return min_distances
