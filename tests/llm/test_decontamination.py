"""Tests for CGK search against brute-force edit distances. All benchmark items are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import piece_filter
from rowtide.llm.arrays import RaggedArray
from rowtide.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from rowtide.llm.edit_distance import (
    substring_edit_distance,
    batch_substring_edit_distances,
    cgk_embed,
)
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    WORDS,
    generate_text,
    replace_random_words,
)
from tests.llm.frames import make_df_with_extra_columns

BENCHMARK_SCHEMA = "item_id bigint, text string"
ASCII_WORDS = [word for word in WORDS if word.isascii()]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_full_dp_matrix(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert substring_edit_distance(pattern.encode(), text.encode()) == min(row)


def test_cgk_embeddings_realign_after_deletion():
    rng = np.random.default_rng(0)
    text, unrelated_text = rng.integers(97, 123, (2, 201), dtype=np.uint8)
    embeddings = cgk_embed(
        np.stack([text[:-1], np.delete(text, 20), unrelated_text[:-1]]),
        rng.integers(2, size=(400, 50, 256)),
    )
    edited_distance, unrelated_distance = (
        np.median((embeddings[..., 0] != embeddings[..., i]).sum(axis=0))
        for i in (1, 2)
    )
    assert edited_distance < 40 and unrelated_distance > 340


def test_finds_edited_items_with_exact_edit_distance(spark):
    rng = Random(9)
    items = [generate_text(rng, rng.randrange(15, 55)) for _ in range(15)]

    def add_typos(text):
        return "".join(
            rng.choice(["", "x", f"{char}y"]) if rng.random() < 0.04 else char
            for char in text
        )

    snippets = [add_typos(rng.choice(items)) for _ in range(60)]
    snippets += [
        replace_random_words(rng, rng.choice(items), rng.randrange(12))
        for _ in range(100)
    ]
    snippets += ["" for _ in range(20)]
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {snippet} {generate_text(rng, rng.randrange(9))}"
        for snippet in snippets
    ]
    texts = [" ".join(text.split()) for text in texts]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.encode, items))
        if (distance := substring_edit_distance(item, text.encode())) <= 0.2 * len(item)
    }
    leaks = find_leaks(
        make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)),
        make_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    actual = set(collect_sorted_rows(leaks, "doc_id", "item_id", "edit_distance"))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 100
    assert "Exchange" not in get_physical_plan(leaks)


@pytest.mark.parametrize(
    ("ratio", "hits_per_pass"), [(0, 10**6), (0.2, 10**6), (0.2, 500), (0.4, 10**6)]
)
def test_candidate_spans_contain_every_match_at_exact_edit_distance(
    monkeypatch, ratio, hits_per_pass
):
    monkeypatch.setattr(piece_filter, "_HITS_PER_PASS", hits_per_pass)
    rng = Random(12)
    items = [
        bytes(rng.choices(b"abcd", k=size))
        for size in (24, 25, 63, 64, 65, 128, 200, 512)
    ]
    # These corrupted copies are synthetic test data.
    copies = [b"", b"a" * 300]
    for item in items * 10:
        copy = bytearray(item)
        for _ in range(int(ratio * len(item)) + rng.randrange(2)):
            position, (n_removed, inserted) = rng.randrange(len(copy)), rng.choice(
                [(1, b"x"), (1, b""), (0, b"x")]
            )
            copy[position : position + n_removed] = inserted
        copies.append(b"ab" * rng.randrange(3) + copy + b"cd" * rng.randrange(3))
    passages, texts = (RaggedArray.of_bytes(pa.array(rows)) for rows in (items, copies))
    max_edits = (ratio * passages.sizes).astype(int)
    text_indices, passage_indices, starts, ends = piece_filter.PieceFilter(
        passages, max_edits
    ).stretches(texts)
    actual = np.tile(max_edits + 1, (len(copies), 1))
    np.minimum.at(
        actual,
        (text_indices, passage_indices),
        batch_substring_edit_distances(
            passages, passage_indices, texts.values, starts, ends
        ),
    )
    expected = [
        [substring_edit_distance(item, copy) for item in items] for copy in copies
    ]
    assert np.array_equal(actual, np.minimum(expected, max_edits + 1))


def test_finds_copies_with_every_twelfth_byte_replaced(spark):
    rng = Random(13)
    items = [generate_text(rng, rng.randrange(15, 55), ASCII_WORDS) for _ in range(20)]
    # These corrupted copies are synthetic test data.
    texts = [
        "".join("x" if i % 12 == 11 else char for i, char in enumerate(item))
        for item in items
    ]
    leaks = find_leaks(
        make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)),
        make_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "edit_distance") == [
        (n, n, len(items[n]) // 12) for n in range(20)
    ]


@pytest.mark.parametrize(
    ("ratio", "recall"),
    [(0.2, 1), (0.05, 0.95)],
    ids=["too many for walks", "with walks"],
)
def test_finds_copies_with_maximum_scattered_edits(spark, ratio, recall):
    rng = Random(14)
    items = [generate_text(rng, rng.randrange(6, 55), ASCII_WORDS) for _ in range(20)]

    # These corrupted copies are synthetic test data.
    def apply_edits(item, positions):
        return "".join(
            rng.choice(["", "x", f"{char}y"]) if i in positions else char
            for i, char in enumerate(item)
        )

    snippets = [
        apply_edits(item, rng.sample(range(len(item)), int(ratio * len(item))))
        for item in items * 3
    ]
    snippets += [
        apply_edits(item, range(round(1 / ratio) - 1, len(item), round(1 / ratio)))
        for item in items
    ]
    snippets += [item.replace(" ", "", int(ratio * len(item))) for item in items]
    texts = [
        " ".join(f"{generate_text(rng, 3)} {snippet} {generate_text(rng, 3)}".split())
        for snippet in snippets
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.encode, items))
        if (distance := substring_edit_distance(item, text.encode()))
        <= ratio * len(item)
    }
    documents = make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    actual = set(
        collect_sorted_rows(
            find_leaks(documents, benchmark, LeakSearchConfig(ratio)),
            "doc_id",
            "item_id",
            "edit_distance",
        )
    )
    assert actual <= expected and len(actual) >= recall * len(expected) > 80


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(shard_bytes=1000)],
    ids=["one shard", "several"],
)
def test_finds_all_verbatim_leaks_and_keeps_clean_rows(spark, search):
    rng = Random(10)
    short_item = "what is the capital of zurvo"
    long_item = generate_text(rng, 300)
    cjk_item = "".join(map(chr, rng.sample(range(0x4E00, 0x5E00), 30)))
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, cjk_item),
        (4, "yes"),
        (5, None),
        (6, ""),
    ]
    items.append((None, "an item that has no id at all"))
    contaminated = [
        (1, "WHAT is the\ncapital,  of Zurvo?"),
        (2, f"{generate_text(rng, 200_000)} {short_item}"),
        (3, f"glued{long_item}glued"),
        (4, f"前{cjk_item}後"),
        (5, f"{short_item} " * 500),
        (6, "Here is an item that has no id at all."),
    ]
    clean = [(7, "yes, what is the capital"), (8, "of zurvo"), *EDGE_CASE_DOCUMENTS]
    documents = make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, contaminated + clean)
    benchmark = make_df_with_extra_columns(spark, BENCHMARK_SCHEMA, items)
    leaks = collect_sorted_rows(
        find_leaks(documents, benchmark, search), "doc_id", "item_id", "edit_distance"
    )
    assert leaks == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
        (5, 1, 0),
        (6, None, 0),
    ]
    decontaminated_df = drop_contaminated(documents, benchmark, search)
    assert decontaminated_df.columns == documents.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == sorted(
        clean, key=lambda row: row[0] or 0
    )


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS),
        make_df(spark, BENCHMARK_SCHEMA, []),
    ).isEmpty()
    assert find_leaks(
        make_df(spark, DOCUMENT_SCHEMA, []),
        make_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(Random(0), 20))]),
    ).isEmpty()
