"""Tests for sequence packing along the Hilbert curve, verified by an exact round trip."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from rowtide.llm.packing import assemble_sequences, hilbert_keys, pack_along_curve
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    WORDS,
    get_reference_token_ids,
    generate_text,
)
from tests.llm.frames import make_df_with_extra_columns

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (7, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert (np.sort(keys) == np.arange(len(cells))).all()
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_packing_fills_sequences_and_round_trips_every_document(
    spark, tiny_slices, end_id
):
    rng = Random(7)
    rows = [(doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(60)]
    rows += [
        (60, generate_text(rng, 3000)),
        *((doc_id, "a hot text") for doc_id in range(100, 140)),
        *EDGE_CASE_DOCUMENTS,
    ]
    pieces = pack_along_curve(
        make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, rows),
        TOKENIZER_FILE,
        end_id,
        sequence_length=64,
    )

    token_stream, documents = [], []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 64)
        assert 0 < len(ids) == piece.length <= 64 - piece.offset
        if piece.start == 0:
            documents.append((piece.curve_key, piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][1], len(documents[-1][3]))
        documents[-1][3].extend(ids)
        token_stream += ids
    expected = [
        (row[0], len(ids) + 1, (*ids, end_id))
        for row, ids in zip(rows, get_reference_token_ids([row[1] for row in rows]))
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for _, doc_id, n_tokens, ids in documents
    ) == Counter(expected)
    assert all(earlier[0] <= later[0] for earlier, later in pairwise(documents))

    sequences = collect_sorted_rows(
        assemble_sequences(pieces, 64, pad_id=1), "sequence_id", "ids"
    )
    assert np.frombuffer(
        b"".join(ids for _, ids in sequences), "<u4"
    ).tolist() == token_stream + [1] * (-len(token_stream) % 64)


def test_hilbert_order_clusters_documents_by_topic(spark):
    rng = Random(8)
    topic_vocabularies = [rng.sample(WORDS, 12) for _ in range(8)]
    rows = [
        (doc_id, generate_text(rng, 300, topic_vocabularies[doc_id % 8]))
        for doc_id in range(400)
    ]
    pieces = pack_along_curve(
        make_df(spark, DOCUMENT_SCHEMA, rows), TOKENIZER_FILE, 2
    ).where("start = 0")
    topic_order = [
        doc_id % 8
        for _, _, doc_id in collect_sorted_rows(
            pieces, "sequence_id", "offset", "doc_id"
        )
    ]
    assert np.mean([earlier == later for earlier, later in pairwise(topic_order)]) > 0.8


def test_empty_input_returns_no_pieces(spark):
    assert pack_along_curve(
        make_df(spark, DOCUMENT_SCHEMA, []), TOKENIZER_FILE, 2
    ).isEmpty()
