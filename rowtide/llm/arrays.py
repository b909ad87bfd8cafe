"""NumPy helpers for the code that runs inside tasks, on one batch of rows at a time."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Cut ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """The rows of an Arrow array of lists of numbers. A null list is an empty row."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """The bytes of an Arrow array of strings or binaries without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each value, the number of its row."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> Self:
        """The same rows, holding other values."""
        return type(self)(values, self.bounds)

    def take(self, rows: np.ndarray) -> Self:
        """The given rows, in the given order."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return self.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, keep: np.ndarray) -> Self:
        """The same rows with only the values that ``keep`` marks."""
        kept = np.flatnonzero(keep)
        return type(self)(self.values[kept], np.searchsorted(kept, self.bounds))

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """The sum of each row, which does not depend on the rows around it."""
        sums = np.zeros(len(self), dtype)
        filled = self.sizes > 0
        sums[filled] = np.add.reduceat(
            self.values, self.bounds[:-1][filled], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """The rows as an Arrow array of lists."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binaries(self) -> pa.Array:
        """The memory of each row as one Arrow binary."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    positions = np.repeat(starts - (ends - sizes), sizes)
    positions += np.arange(len(positions))
    return positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences, each extended by one more element."""
    return mix64(hashes * GOLDEN_GAMMA + following)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position in an array of bytes, the next eight as one big-endian number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def find(sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0 where there is no such key."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, values[at], 0)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """An Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
