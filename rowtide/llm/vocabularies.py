"""A common interface for tokenizer files: ``.json`` for tokenizers and ``.model`` for sentencepiece."""

import codecs
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from rowtide.llm.arrays import RaggedArray
from rowtide.llm.texts import split_words

# Serialized pipeline steps of a tokenizer that lowercases and then splits on whitespace and punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Those steps split a word matching this pattern into its lowercased letters and its trailing punctuation.
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"

_MAX_CACHE_BYTES = 8_000_000
_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class EncodedText:
    """Token ids, their starting character offsets, and a mask of those that start an independently encoded unit."""

    ids: np.ndarray
    starts: np.ndarray
    opens_unit: np.ndarray


class JsonVocabulary:
    """A ``tokenizers`` tokenizer that encodes without adding special tokens, truncating or padding."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the library's cache: it outlives its tokenizer, so a worker would leak one per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        # Trimmed offsets would exclude the spaces that belong to a token.
        self._tokenizer.post_processor = tokenizers.processors.ByteLevel(
            trim_offsets=False
        )
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in special_tokens), default=0
        )
        self.size = self._tokenizer.get_vocab_size()
        self._by_word = None
        if _splits_on_word_boundaries(self._tokenizer) and all(
            _is_standalone_token(token.content) for token in special_tokens
        ):
            encoders = _make_unit_encoder(self._tokenizer), partial(
                _encode_to_ids, self._tokenizer
            )
            self._by_word = tuple(map(_CachingEncoder, encoders))

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. If words encode independently, each distinct word is encoded once."""
        if self._by_word is None:
            return _encode_to_ids(self._tokenizer, texts.to_pylist())
        unit_encoder, word_encoder = self._by_word
        distinct, words = split_words(texts)
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, distinct, "")
        letters = pc.utf8_lower(pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION))
        punctuation = pc.replace_substring_regex(
            plain_words, f"^[^{_TRAILING_PUNCTUATION}]+", "", max_replacements=1
        )
        parts = (
            unit_encoder.encode(letters),
            unit_encoder.encode(punctuation),
            word_encoder.encode(pc.if_else(is_plain, "", distinct)),
        )
        packed = RaggedArray.of_bytes(pc.binary_join_element_wise(*parts, b""))
        ids_by_word = RaggedArray(
            packed.values.view(np.uint32), packed.bounds // 4
        ).take(words.values)
        return RaggedArray(ids_by_word.values, ids_by_word.bounds[words.bounds])

    def with_offsets(self, text: str, margin: int) -> EncodedText:
        """Encode one text with offsets. A unit is one segment produced by the pre-tokenizer.

        Offsets and units are exact within ``margin`` characters of either end. Words in between may come from the cache.
        """
        head_end = text.find(" ", margin)
        tail_start = text[:-margin].rfind(" ")
        if self._by_word is None or not 0 <= head_end < tail_start:
            return self._located(text)
        head = self._located(text[:head_end])
        tail = self._located(text[tail_start:])
        middle_ids = self.ids(pa.array([text[head_end:tail_start]])).values
        return EncodedText(
            np.concatenate([head.ids, middle_ids, tail.ids]),
            np.concatenate(
                [
                    head.starts,
                    np.full(len(middle_ids), head_end),
                    tail.starts + tail_start,
                ]
            ),
            np.concatenate(
                [head.opens_unit, np.zeros(len(middle_ids), bool), tail.opens_unit]
            ),
        )

    def _located(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        unit_ids = np.array(encoding.word_ids, np.int64)
        return EncodedText(
            np.array(encoding.ids, np.uint32),
            starts,
            np.diff(unit_ids, prepend=-1) != 0,
        )


class SentencePieceVocabulary:
    """A sentencepiece model that encodes without BOS and EOS tokens."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()
        pieces = self._model.id_to_piece(list(range(self.size)))
        self.longest_special = max(map(len, pieces))
        # Words are independent units unless some piece spans a word boundary.
        words_are_units = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._opens_word = np.array(
            [words_are_units and piece.startswith("▁") for piece in pieces]
        )
        self._is_blank = np.array([piece.endswith("▁") for piece in pieces])

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return _lists_to_ragged(self._model.encode(texts.to_pylist(), num_threads=1))

    def with_offsets(self, text: str, _margin: int) -> EncodedText:
        """Encode one text with offsets. A unit is a word with all its leading spaces."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        ids = np.array(encoding["ids"], np.uint32)
        starts = np.array([start for start, _ in encoding["offsets"]], np.int64)
        return EncodedText(
            ids, starts, self._opens_word[ids] & ~self._is_blank[np.roll(ids, 1)]
        )


Vocabulary = JsonVocabulary | SentencePieceVocabulary


def broadcast_vocabulary(spark: SparkSession, file: str) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file of a few megabytes and return a function that loads it within a task.

    A bare file name is resolved against the ``TOKENIZER_DIR`` directory.
    """
    path = Path(file) if os.sep in file else Path(os.environ["TOKENIZER_DIR"], file)
    classes_by_suffix = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if path.suffix not in classes_by_suffix:
        raise ValueError(
            f"{file} is neither a tokenizers .json nor a sentencepiece .model"
        )
    vocabulary_cls = classes_by_suffix[path.suffix]
    content = spark.sparkContext.broadcast(path.read_bytes())

    def load() -> Vocabulary:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return vocabulary_cls(content.value)

    return load


class _CachingEncoder:
    """An encoder for short strings that caches the results for a bounded amount of text."""

    def __init__(self, encode: Callable[[list[str]], RaggedArray]):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, strings: pa.Array) -> pa.Array:
        """Return the token ids of each string as packed uint32 bytes."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        strings = strings.dictionary_encode()
        distinct = strings.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, distinct)), pa.binary())
        cache_misses = distinct[ids.is_null().to_numpy(zero_copy_only=False)].tolist()
        encoded_batches = []
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL]
            encoded_batches.append(self._encode(batch).to_binaries())
            self._known.update(
                zip(batch, encoded_batches[-1].to_numpy(zero_copy_only=False))
            )
        if cache_misses:
            self._known_bytes += sum(map(len, cache_misses))
            ids = pc.replace_with_mask(
                ids, ids.is_null(), pa.concat_arrays(encoded_batches)
            )
        return ids.take(strings.indices)


def _make_unit_encoder(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[list[str]], RaggedArray]:
    """Build a model-only encoder for pre-tokenized units, batched as one text if end-of-word tokens delimit them."""
    bare_tokenizer = tokenizers.Tokenizer(tokenizer.model)
    pre_tokenizers = tokenizers.pre_tokenizers
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bare_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    # In the byte-level alphabet, the bytes of plain words map to themselves, except for UTF-8 continuation bytes.
    continuations = {
        byte: byte_level.pre_tokenize_str(chr(byte))[0][0][-1]
        for byte in range(0x80, 0xC0)
    }
    alphabet = "".join(continuations.get(byte, chr(byte)) for byte in range(256))
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    word_end_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    ]
    is_word_end = (
        np.bincount(
            np.array(word_end_ids, np.int64), minlength=tokenizer.get_vocab_size()
        )
        > 0
    )

    def encode(units: list[str]) -> RaggedArray:
        text, _ = codecs.charmap_decode(" ".join(units).encode(), "strict", alphabet)
        ids = _encode_to_ids(bare_tokenizer, [text]).values
        is_nonempty = np.fromiter(map(bool, units), bool)
        ends = np.flatnonzero(is_word_end[ids])
        sizes = np.zeros(len(units), np.int64)
        if len(ends) != is_nonempty.sum():
            return _encode_to_ids(bare_tokenizer, text.split(" "))
        sizes[is_nonempty] = np.diff(ends, prepend=-1)
        return RaggedArray.of_sizes(ids, sizes)

    return encode


def _splits_on_word_boundaries(tokenizer: tokenizers.Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    normalizers = json.loads(tokenizer.normalizer.__getstate__()).get("normalizers")
    pre_tokenizers = json.loads(tokenizer.pre_tokenizer.__getstate__()).get(
        "pretokenizers"
    )
    return (normalizers, pre_tokenizers) == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS)


def _is_standalone_token(token: str) -> bool:
    """Return whether a special token can neither span two words nor occur inside a plain word."""
    return "<" in token and token.split() == [token]


def _encode_to_ids(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> RaggedArray:
    return _lists_to_ragged(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


def _lists_to_ragged(lists: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_sizes(
        np.fromiter(chain.from_iterable(lists), np.uint32),
        np.fromiter(map(len, lists), np.int64),
    )
