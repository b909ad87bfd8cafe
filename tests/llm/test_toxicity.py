"""Test the toxicity model's accuracy on held-out texts. The insults here are made-up words."""

import os
from random import Random

import numpy as np
import pytest

from rowtide.llm.plans import toxicity_scores
from rowtide.llm.toxicity import TrainingConfig, train_toxicity
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, WORDS, generate_text
from tests.llm.frames import make_df_with_extra_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"


def corpus():
    """Generate texts where every fifth has a toxic unigram, bigram or skip-gram.

    Non-toxic texts also use the individual words of the bigram and skip-gram.
    """
    rng = Random(11)

    def make_text(is_toxic):
        insults = ["Snarf!", "go boil", f"you {rng.choice(WORDS)} turnip"]
        phrase = rng.choice(
            insults if is_toxic else ["go", "boil", "turnip you", "boil go"]
        )
        return f"{generate_text(rng, rng.randrange(60))} {phrase} {generate_text(rng, rng.randrange(60))}"

    return [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(1500)]


def test_learns_sparse_model_from_unigrams_bigrams_and_skip_grams(spark):
    long_text = generate_text(Random(0), 100_000)
    documents_df = make_df_with_extra_columns(
        spark,
        DOCUMENT_SCHEMA,
        [
            *corpus(),
            (2000, f"{long_text} snarf"),
            (2001, long_text),
            *EDGE_CASE_DOCUMENTS[:4],
        ],
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(1000)),
        (5, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    model = train_toxicity(
        documents_df,
        make_df_with_extra_columns(spark, LABEL_SCHEMA, labels),
        TrainingConfig(max_rows=900),
    )
    scores = collect_sorted_rows(documents_df.select("doc_id", model.score(spark)))
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if doc_id >= 1000 and score >= 0.3] == [
        *range(1000, 1500, 5),
        2000,
    ]
    assert 3 <= len(model.weights) <= 10

    retrained_model = train_toxicity(
        documents_df.repartition(5),
        make_df(spark, LABEL_SCHEMA, labels[::-1]),
        TrainingConfig(max_rows=900),
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_feature_limit_keeps_rare_insults_over_common_phrases(spark):
    common_text = generate_text(Random(1), 40)
    # The insults are made up for the test. Each is less frequent in toxic texts than any feature of the common text.
    insults = {0: "snarf", 5: "blorg"}
    rows = [(n, f"{common_text} word{n} {insults.get(n % 10, '')}") for n in range(500)]
    documents_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)])
    model = train_toxicity(documents_df, labels_df, TrainingConfig(max_features=50))
    scores = collect_sorted_rows(documents_df.select("doc_id", model.score(spark)))
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [*range(0, 500, 5)]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, data_dir).where("held_out").join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(
        collect_sorted_rows(predictions_df, "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() >= 0.85 and predicted[toxic == 0].mean() <= 0.01


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(9004, 0)], False), ([(9004, 1), (9005, 1)], True)],
)
def test_single_class_or_empty_labels_give_constant_prediction(spark, labels, is_toxic):
    documents_df = make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS)
    model = train_toxicity(documents_df, make_df(spark, LABEL_SCHEMA, labels))
    assert [
        score >= 0.3
        for score, in collect_sorted_rows(documents_df.select(model.score(spark)))
    ] == [is_toxic] * len(EDGE_CASE_DOCUMENTS)
