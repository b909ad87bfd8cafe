"""Test chunked tokenization against the tokenizer libraries' encoding of the full text."""

from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.token_counts import ChunkingConfig, count_tokens, encode_texts
from rowtide.llm.vocabularies import JsonVocabulary, SentencePieceVocabulary
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    get_reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.llm.frames import make_df_with_extra_columns

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"the Quick ÉCOLE straße it's 'll ' 12 3.5 ... !? , <|endoftext|> <|endof |> <s> 漢字 😀 𒀀 İ Σ J e ▁".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t\n ",
        "\u00a0",
        "\u0301",
        "\u030c",
        "\u0323",
        "\u1100",
        "\u1161",
    ],
    *["a" * 70, " " * 40],
]


@cache
def encoders(file):
    path = get_tokenizer_path(file)
    if file.endswith(".model"):
        return (
            SentencePieceVocabulary(Path(path).read_bytes()),
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return (
        JsonVocabulary(Path(path).read_bytes()),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


class VocabularySpy:
    """Vocabulary wrapper that records the length of each encoded chunk."""

    def __init__(self, vocabulary):
        self.vocabulary, self.lengths = vocabulary, []

    def __getattr__(self, name):
        return getattr(self.vocabulary, name)

    def with_offsets(self, text, margin):
        self.lengths.append(len(text))
        return self.vocabulary.with_offsets(text, margin)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(), chunk=st.integers(1, 300), overlap=st.integers(1, 40))
def test_chunked_encoding_matches_full_text_encoding(file, seed, chunk, overlap):
    rng, (vocabulary, encode) = Random(seed), encoders(file)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in (150, 0, 8, 60, 20)
    ]
    token_ids = encode_texts(
        vocabulary, pa.array(texts), ChunkingConfig(chunk, overlap)
    )
    assert [token_ids[i].tolist() for i in range(len(texts))] == [
        encode(text) for text in texts
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_overlap_expands_only_when_no_boundary_is_found(file):
    (vocabulary, encode), regular_text = encoders(file), generate_text(Random(3), 2000)
    for text, max_length_range in (
        (regular_text, range(1000, 1201)),
        (f"{regular_text} {'xy' * 2000} {regular_text}", range(4000, 10_000)),
    ):
        spy = VocabularySpy(vocabulary)
        assert encode_texts(
            spy, pa.array([text]), ChunkingConfig(1000, 100)
        ).values.tolist() == encode(text)
        assert max(spy.lengths) in max_length_range


def test_counts_tokens_of_full_documents_without_shuffle(spark):
    rows = [(1, generate_text(Random(4), 30_000)), *EDGE_CASE_DOCUMENTS]
    counts_df = count_tokens(
        make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, rows), TOKENIZER_FILES[0]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(
            rows, get_reference_token_ids([text for _, text in rows])
        )
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(
        make_df(spark, DOCUMENT_SCHEMA, []), get_tokenizer_path(TOKENIZER_FILES[2])
    ).isEmpty()


def test_sentencepiece_token_counts_match_reference_library(spark):
    counts_df = count_tokens(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS),
        TOKENIZER_FILES[2],
        ChunkingConfig(20, 5),
    )
    _, encode = encoders(TOKENIZER_FILES[2])
    assert all(
        n_tokens == len(encode(text or ""))
        for text, n_tokens in collect_sorted_rows(counts_df, "text", "n_tokens")
    )
