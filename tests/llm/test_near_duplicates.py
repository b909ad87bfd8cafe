"""Tests for SetSketch near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rowtide.llm import near_duplicates as grouping
from rowtide.llm import set_sketch
from rowtide.llm.arrays import RaggedArray, mix64
from rowtide.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.llm.frames import make_df_with_extra_columns


def build_sketches(*sets, n_registers=256):
    hashes = mix64(
        np.concatenate([np.array(members, np.uint64) for members in sets]) + 1
    )
    return set_sketch.compute_sketches(
        RaggedArray.of_sizes(hashes, [len(members) for members in sets]), n_registers
    )


def compare_all_pairs(rows, shingle_words):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    results = []
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (
                row[0]
                for row, group in zip(rows, groups)
                if group == doc_group and row[0] is not None
            ),
            default=None,
        )
        results.append((doc_id, len(shingles), min_doc_id, doc_id == min_doc_id))
    return Counter(results)


def corpus():
    rng = Random(5)
    texts = [generate_text(rng, rng.randrange(1, 80)) for _ in range(40)]
    base_text, shared_passage, mutated_text = (
        generate_text(rng, 100),
        generate_text(rng, 60),
        generate_text(rng, 100),
    )
    texts += [base_text.upper()] * 30 + [
        replace_random_words(rng, base_text, rng.randrange(1, 8)) for _ in range(90)
    ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(3, 25))}"
        for _ in range(60)
    ]
    texts += [
        mutated_text := replace_random_words(rng, mutated_text, 2) for _ in range(25)
    ]
    long_text = generate_text(rng, 30_000)
    # With two-word shingles, the last two texts have a Jaccard similarity of exactly 0.8.
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        "a b c d e",
        "a b c d e f",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def test_merged_sketches_equal_sketch_of_union():
    singleton, small, large, union, empty = build_sketches(
        [7], range(50), range(40, 9000), range(9000), []
    )
    assert (set_sketch.merge(small, large) == union).all()
    assert (
        (set_sketch.merge(singleton, small) == small).all()
        and singleton.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    ("size", "other", "similarity"),
    [(900, range(100, 1000), 0.8), (100, range(300), 1 / 3)],
)
def test_maximum_likelihood_estimate_approximates_true_similarity(
    size, other, similarity
):
    sketches = build_sketches(range(size), other, n_registers=2048)
    estimate, log_likelihood_ratio = set_sketch.estimate_similarity(
        sketches[0], sketches[1:], size, np.array([len(other)]), 0.8
    )
    assert estimate[0] == pytest.approx(similarity, abs=0.04)
    assert (log_likelihood_ratio[0] < 5) == (similarity >= 0.8)


def test_band_collision_rate_at_threshold_matches_theory():
    sets = [
        range(100 * pair + shift, 100 * pair + 45 + shift)
        for pair in range(1000)
        for shift in (0, 5)
    ]
    keys = set_sketch.band_keys(build_sketches(*sets, n_registers=252), 42)
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.min() > 0 and collision_counts.mean() == pytest.approx(
        42 * 0.8**6, rel=0.05
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(shingle_words=2, block_documents=6)],
    ids=["whole", "tiled"],
)
def test_groups_match_all_pairs_comparison(spark, matching):
    rows = corpus()
    groups_df = near_duplicates(
        make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, rows), matching
    )
    assert Counter(collect_sorted_rows(groups_df)) == compare_all_pairs(
        rows, matching.shingle_words
    )


def test_skips_block_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    rng = Random(7)
    shared_passage = generate_text(rng, 75)
    rows = [
        (doc_id, f"{shared_passage} {generate_text(rng, 5 if doc_id < 8 else 25)}")
        for doc_id in range(200)
    ]
    tiled_row_counts = []
    original_open_tiles = grouping._open_tiles
    monkeypatch.setattr(
        grouping,
        "_open_tiles",
        lambda df: tiled_row_counts.append(df.count()) or original_open_tiles(df),
    )
    monkeypatch.setattr(grouping, "_SCREEN_FROM_BLOCKS", 1)
    groups_df = near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, rows), MatchConfig(block_documents=4)
    )
    assert Counter(collect_sorted_rows(groups_df)) == compare_all_pairs(rows, 5)
    assert 0 < tiled_row_counts[0] <= 8 * 8


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(6), 80)
    rows = [
        (3, text),
        (1, f"{text} more"),
        (1, f"{text} else"),
        (2, text),
        (9002, ""),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents = make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        9001,
        9002,
        9002,
        9003,
        9004,
        9006,
        9007,
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, []), MatchConfig(shingle_words=2)
    ).isEmpty()
