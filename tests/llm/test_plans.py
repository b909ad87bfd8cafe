"""Test the plans on full tables against brute-force reference SQL."""

import os
from zlib import crc32

import pytest

from rowtide.llm import plans, plans_sql
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    ("compute", "sql"),
    [
        (plans.url_verdicts, plans_sql.URL_RULE_MATCHES),
        (plans.duplicate_groups, plans_sql.WORD_PAIR_DUPLICATES),
    ],
    ids=["url rules", "duplicate groups"],
)
def test_exact_columns_match_reference_sql(spark, data_dir, compute, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        compute(spark, data_dir).toArrow().to_pylist(),
        expected.to_pylist(),
        expected.column_names,
    )


def test_word_counts_and_base_scores_match_reference_sql(spark, data_dir):
    doc_ids = run_sql(data_dir, "SELECT doc_id FROM documents")["doc_id"].to_pylist()
    held_out_ids = [
        doc_id for doc_id in doc_ids if crc32(str(doc_id).encode()) % 5 == 1
    ]
    sql = f"CREATE TABLE held_out_ids AS SELECT unnest({held_out_ids}) AS doc_id; {plans_sql.WORD_FREQUENCY_SCORES}"
    expected = run_sql(data_dir, sql).sort_by("doc_id").to_pydict()
    actual = (
        plans.language_model_scores(spark, data_dir)
        .select(*expected)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual.pop("base_score") == pytest.approx(
        expected.pop("base_score"), rel=1e-9
    )
    assert actual == expected


def test_nearest_neighbour_search_reaches_90_percent_recall_with_correct_scores(
    spark, data_dir
):
    ground_truth = run_sql(data_dir, plans_sql.EXACT_NEIGHBOURS).to_pylist()
    expected = {(row["query_id"], row["vec_id"]): row["score"] for row in ground_truth}
    hits = collect_sorted_rows(
        plans.similar_embeddings(spark, data_dir), "query_id", "vec_id", "score"
    )
    matched_scores = {
        (query_id, vec_id): score
        for query_id, vec_id, score in hits
        if (query_id, vec_id) in expected
    }
    assert len(hits) == len(expected) and len(matched_scores) >= 0.9 * len(expected)
    assert matched_scores == pytest.approx(
        {pair: expected[pair] for pair in matched_scores}, rel=1e-12
    )
