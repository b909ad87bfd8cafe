"""Tests for the distributed PPM model against a sequential, byte-by-byte reference implementation."""

from collections import Counter, defaultdict
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from rowtide.llm.language_model import score_documents
from rowtide.llm.ppm import PPM
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    WORDS,
    generate_text,
    split_words,
)
from tests.llm.frames import make_df_with_extra_columns


class ReferencePPM:
    def __init__(self, order, texts):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.successors[context[start:]][byte] += 1
                    if self.successors[context[start:]][byte] > 1:
                        break

    def steps(self, text):
        data = b"\n" * self.order + b" ".join(split_words(text)) + b"\n"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: count
                for symbol, count in self.successors[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return probability * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                probability *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            count * log10(self.probability(*step))
            for step, count in Counter(self.steps(text)).items()
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPM(3, ["abracadabra abracadabra cadabra"])
    for context in (b"abr", b"zra", b"zzz", b"\n\n\n"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_broadcast"), [(4, 1_000_000), (4, 50), (2, 0)])
def test_scores_match_reference_models_regardless_of_broadcast_limit(
    spark, order, max_broadcast
):
    rng = Random(2)
    rows = [(doc_id, generate_text(rng, 60, WORDS[:150])) for doc_id in range(40)]
    rows += [
        (40, generate_text(rng, 40_000, WORDS[:20])),
        (41, "Never Seen: \x01 Q Ω"),
        *EDGE_CASE_DOCUMENTS,
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is None or doc_id % 5 != 1
    ]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    model = ReferencePPM(order, training_texts)

    documents = make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, rows)
    scored_rows = collect_sorted_rows(
        score_documents(documents, col("doc_id") % 5 == 1, PPM(order), max_broadcast)
    )
    assert len(scored_rows) == len(rows)
    for (
        doc_id,
        held_out,
        n_tokens,
        n_known,
        train_tokens,
        base_score,
        score,
    ) in scored_rows:
        text = dict(rows)[doc_id]
        tokens = [*split_words(text), None]
        assert held_out == (doc_id is not None and doc_id % 5 == 1)
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert train_tokens == counts.total()
        unigram_probs = [(counts[token] + 0.5) / denominator for token in tokens]
        assert base_score == pytest.approx(sum(map(log10, unigram_probs)), rel=1e-9)
        assert score == pytest.approx(model.score(text), rel=1e-9)


def test_byte_distribution_is_uniform_without_training_data(spark):
    [row] = score_documents(
        make_df(spark, DOCUMENT_SCHEMA, [(1, "ab")]), lit(True)
    ).collect()
    assert (row.train_tokens, row.base_score, row.score) == (
        0,
        0,
        pytest.approx(3 * log10(1 / 256)),
    )
    assert score_documents(make_df(spark, DOCUMENT_SCHEMA, []), lit(False)).isEmpty()
