"""Exact tokenization of arbitrarily long texts using overlap resynchronisation.

A tokenizer needs on the order of a hundred bytes of memory per character, so long texts are encoded
in overlapping chunks. Tokens near a chunk edge can be wrong, so adjacent chunks are spliced inside
their overlap, at a boundary where the result provably equals that of encoding the whole text:

- A tokenizer first splits a text left to right into units (pre-tokens) and encodes each independently.
- By induction, the left chunk is correct from its start up to its last two units, which lack the text
  that follows. A special token may also be truncated, which shortens the safe range by its length.
- If the right chunk starts a unit at one of these true boundaries, it splits like the whole text from
  there on. As a check, both chunks must produce the same tokens at the same offsets for that unit.

If there is no such boundary, e.g. inside one very long word, the overlap is doubled until one is found.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from rowtide.llm.arrays import RaggedArray
from rowtide.llm.texts import configure_for_texts, text_udf
from rowtide.llm.vocabularies import EncodedText, Vocabulary, broadcast_vocabulary


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk stride and initial overlap, in characters."""

    chunk_chars: int = 16_384
    overlap_chars: int = 256

    def __post_init__(self):
        if min(self.chunk_chars, self.overlap_chars) < 1:
            raise ValueError("chunks and overlaps need at least one character")


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full ``text``, in one scan and without a shuffle.

    Null text is treated as empty. Existing columns with these names are overwritten; all other columns
    and all rows are preserved.
    """
    load_vocabulary = broadcast_vocabulary(
        configure_for_texts(documents.sparkSession), tokenizer_file
    )

    def init_task():
        vocabulary = load_vocabulary()
        return lambda texts: pa.array(encode_texts(vocabulary, texts, chunking).sizes)

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": text_udf(init_task, "bigint")("text")}
    )


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array, chunking: ChunkingConfig = ChunkingConfig()
) -> RaggedArray:
    """Return the token ids of each text in a batch. Single-chunk texts need no splicing, so offsets are skipped."""
    is_long = pc.greater(
        pc.utf8_length(texts), chunking.chunk_chars + chunking.overlap_chars
    )
    short_ids = vocabulary.ids(pc.if_else(is_long, "", texts))
    parts, sizes, offset = [], short_ids.sizes, 0
    for row in np.flatnonzero(is_long):
        segments = list(splice_chunks(vocabulary, texts[row].as_py(), chunking))
        parts += [short_ids.values[offset : short_ids.bounds[row]], *segments]
        sizes[row], offset = sum(map(len, segments)), short_ids.bounds[row]
    return RaggedArray.of_sizes(
        np.concatenate([*parts, short_ids.values[offset:]]), sizes
    )


def splice_chunks(
    vocabulary: Vocabulary, text: str, chunking: ChunkingConfig
) -> Iterator[np.ndarray]:
    """Encode a text in overlapping chunks and yield the token ids between consecutive splice points."""

    def encode(start: int, end: int, overlap: int) -> EncodedText:
        chunk = vocabulary.with_offsets(text[start:end], overlap)
        return EncodedText(chunk.ids, chunk.starts + start, chunk.opens_unit)

    start, end, first_token = 0, chunking.chunk_chars + chunking.overlap_chars, 0
    left, overlap = encode(start, end, chunking.overlap_chars), chunking.overlap_chars
    while end < len(text):
        right_start = end - overlap
        right = encode(right_start, end + chunking.chunk_chars, overlap)
        boundary = _find_common_boundary(
            left, right, first_token, end - vocabulary.longest_special
        )
        if boundary is None:
            overlap *= 2
            end = right_start + overlap
            left = encode(start, end, overlap)
            continue
        yield left.ids[first_token : boundary[0]]
        start, end, first_token = right_start, end + chunking.chunk_chars, boundary[1]
        left, overlap = right, chunking.overlap_chars
    yield left.ids[first_token:]


def _find_common_boundary(
    left: EncodedText, right: EncodedText, first_token: int, safe_end: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk at which the two can be spliced, or None if there is none."""
    left_units = np.flatnonzero(left.opens_unit)
    right_units = np.flatnonzero(right.opens_unit)
    left_units = left_units[
        (left_units >= first_token) & (left.starts[left_units] < safe_end)
    ][:-1]
    # Skip the right chunk's first unit, since a tokenizer may treat the start of a text specially.
    right_units = right_units[right_units > 0]
    _, left_matches, right_matches = np.intersect1d(
        left.starts[left_units[:-1]],
        right.starts[right_units[:-1]],
        return_indices=True,
    )
    for i, j in zip(left_matches[::-1], right_matches[::-1]):
        left_span = slice(*left_units[i : i + 2])
        right_span = slice(*right_units[j : j + 2])
        same_ids = np.array_equal(left.ids[left_span], right.ids[right_span])
        if same_ids and np.array_equal(
            left.starts[left_span], right.starts[right_span]
        ):
            return left_span.start, right_span.start
    return None
