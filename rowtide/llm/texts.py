"""Helpers for passing texts to Python UDFs in size-bounded batches and splitting them into words."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from rowtide.functions.columns import ColumnOrName
from rowtide.llm.arrays import RaggedArray
from rowtide.session import configure

BatchFunction = Callable[[pa.Array], pa.Array]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000
# Per-row overhead added to the text size, so that batches of tiny texts are bounded as well.
_BYTES_PER_ROW = 500

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply :func:`configure` and lower the Arrow batch size, unless the session already sets one.

    By default a batch may hold 64 MB, and the JVM and Python each keep several off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_BATCH_BYTES * 3 // 4))
    return configure(spark)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_bounded_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over the texts in order, in batches of about 2 MB. A text is never split, regardless of length."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // _BATCH_BYTES, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def text_udf(
    init_task: Callable[[], BatchFunction], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that computes one value per text.

    ``init_task`` runs once per task and may load a model. The function it returns receives batches
    of whole, non-null texts from :func:`iter_bounded_batches`.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Share one allocator between Arrow and NumPy so that unused memory is released to the OS after the task.
        pa.set_memory_pool(pa.system_memory_pool())
        batch_fn = init_task()
        for texts in batches:
            yield from map(batch_fn, iter_bounded_batches(texts))
        del batch_fn
        pa.default_memory_pool().release_unused()

    udf = arrow_udf(process_batches, return_type)
    return lambda text: udf(sanitize_text(text))


def normalize_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace ASCII punctuation with spaces."""
    text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
    )
    return text_bytes.with_values(normalized).to_binaries().view(pa.string())


def _split_on_whitespace(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Trim each text and collapse runs of ASCII whitespace to a single space."""
    return pc.binary_join(_split_on_whitespace(texts), " ").fill_null("")


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return a dictionary of the batch's distinct words, and each text as indices into it.

    Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
    """
    word_lists = _split_on_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    sizes = word_lists.value_lengths().fill_null(0).to_numpy()
    return words.dictionary, RaggedArray.of_sizes(words.indices.to_numpy(), sizes)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the words of each text as unsigned 64-bit hashes."""
    distinct_words, word_indices = split_words(texts)
    word_bytes = distinct_words.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return word_indices.with_values(hashes[word_indices.values])
