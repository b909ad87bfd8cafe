"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are randomly projected to a few dimensions, and the Hilbert
index of that point becomes its sort key. Spark range-sorts the corpus by this key. A running sum of
document lengths then gives each token its offset in a global stream, which is split into
fixed-length sequences. Only the last sequence can need padding.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from rowtide.llm.arrays import RaggedArray, mix64, struct_array
from rowtide.llm.texts import configure_for_texts, text_udf
from rowtide.llm.token_counts import ChunkingConfig, encode_texts
from rowtide.llm.vocabularies import broadcast_vocabulary
from rowtide.scaling.ordered import annotate, running_sum
from rowtide.storage.workspace import stage

_ID_BYTES = 4
# The largest chunk size that keeps tokenizer memory well below 100 MB.
_CHUNKING = ChunkingConfig(chunk_chars=262_144)


@dataclass(frozen=True)
class HilbertCurveConfig:
    """Projection and Hilbert curve settings for ordering documents. ``dimensions * bits`` must fit a 63-bit key."""

    features: int = 1024
    dimensions: int = 7
    bits: int = 9
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("a Hilbert key needs between 1 and 63 bits")

    def keys(self, tokens: RaggedArray) -> np.ndarray:
        """Compute the Hilbert sort key for each row of token ids. Rows must be non-empty."""
        token_to_feature = (
            mix64(np.arange(int(tokens.values.max()) + 1, dtype=np.uint64))
            % self.features
        ).view(np.int64)
        flat_indices = tokens.owners() * self.features + token_to_feature[tokens.values]
        counts = np.bincount(
            flat_indices, minlength=len(tokens) * self.features
        ).reshape(len(tokens), -1)
        # The square roots of the relative frequencies form a unit vector, so its random projections are standard normal.
        projection = np.random.default_rng(self.seed).standard_normal(
            (self.features, self.dimensions)
        )
        points = np.sqrt(counts / tokens.sizes[:, None]) @ projection
        uniform_points = 1 / (1 + np.exp(-1.702 * points))
        return hilbert_keys(
            np.minimum(uniform_points * 2**self.bits, 2**self.bits - 1).astype(
                np.int64
            ),
            self.bits,
        )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = coordinates.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The axes now hold the key's Gray code, interleaved.
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def pack_along_curve(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 4096,
    curve: HilbertCurveConfig = HilbertCurveConfig(),
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and split them into pieces that fill ``sequence_length``-token sequences.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Returns
    one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence, the document's ``curve_key``, and the token ``ids``
    as little-endian unsigned 32-bit integers. All rows are packed, including duplicates. Documents
    with the same key are ordered by id, nulls first.
    """
    load_vocabulary = broadcast_vocabulary(
        configure_for_texts(documents.sparkSession), tokenizer_file
    )
    # Store ids as uint16 when they fit, which halves the staged and shuffled data.
    storage_dtype = np.dtype(
        "<u2" if max(load_vocabulary().size - 1, eos_id) < 2**16 else "<u4"
    )

    def create_encoder():
        vocabulary = load_vocabulary()

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encode_texts(vocabulary, texts, _CHUNKING)
            ids = RaggedArray.of_sizes(
                np.insert(ids.values.astype(storage_dtype), ids.bounds[1:], eos_id),
                ids.sizes + 1,
            )
            return struct_array(
                curve_key=curve.keys(ids), doc_tokens=ids.sizes, ids=ids.to_binaries()
            )

        return encode_batch

    def cast_to_uint32(pieces: pa.Array) -> pa.Array:
        packed = RaggedArray.of_bytes(pieces)
        return RaggedArray(
            packed.values.view(storage_dtype).astype("<u4"),
            packed.bounds // storage_dtype.itemsize,
        ).to_binaries()

    encode_udf = text_udf(
        create_encoder, "struct<curve_key: bigint, doc_tokens: bigint, ids: binary>"
    )
    encoded = documents.select("doc_id", encode_udf("text").alias("described"))
    # Staging materializes the row ids, making them a stable tiebreaker for rows with the same key and doc_id.
    encoded = stage(
        encoded.select(
            "doc_id", "described.*", monotonically_increasing_id().alias("row")
        )
    )
    with_offsets = annotate(
        encoded, [], ["curve_key", "doc_id", "row"], end=running_sum("doc_tokens")
    )

    doc_start = col("end") - col("doc_tokens")
    doc_end = col("end")
    sequence_ids = sequence(
        _int_div(doc_start, sequence_length), _int_div(doc_end - 1, sequence_length)
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start_in_doc = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    ids = substring(
        "ids",
        (start_in_doc * storage_dtype.itemsize + 1).cast("int"),
        (length * storage_dtype.itemsize).cast("int"),
    )
    pieces = with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
        # The explode stops Spark from buffering the whole document with each piece queued for the Python UDF.
        explode(array(ids)).alias("ids"),
    )
    return pieces.withColumn("ids", arrow_udf(cast_to_uint32, "binary")("ids"))


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded ``ids``, ``n_tokens`` and the offsets of its ``documents``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        rpad(
            concatenated_ids,
            sequence_length * _ID_BYTES,
            lit(pad_id.to_bytes(_ID_BYTES, "little")),
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("documents"),
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
