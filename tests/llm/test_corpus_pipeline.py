"""End-to-end pipeline tests on a synthetic corpus seeded with known cases."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from rowtide.llm import plans
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_reference_token_ids,
    generate_text,
    replace_random_words,
)
from tests.llm.frames import make_df_with_extra_columns


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(documents, labels=(), benchmark=()):
        make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, documents).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        make_df(spark, "item_id bigint, text string", benchmark).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_packs_exactly_the_clean_documents(spark, write_tables):
    rng = Random(12)
    benchmark_item = generate_text(rng, 30)
    clean = [
        *((doc_id, generate_text(rng, 120)) for doc_id in range(150)),
        (150, None),
        (151, ""),
    ]
    toxic = [
        (doc_id, f"{generate_text(rng, 50)} snarf {generate_text(rng, 50)}")
        for doc_id in range(200, 260)
    ]
    duplicates = [(300, clean[0][1]), (301, replace_random_words(rng, clean[1][1], 1))]
    contaminated = [
        (400, f"{generate_text(rng, 80)} {benchmark_item}"),
        (
            401,
            f"{replace_random_words(rng, benchmark_item, 1)} {generate_text(rng, 80)}",
        ),
    ]
    # This document is kept because its toxic near-duplicate is filtered out before deduplication.
    clean_variant = (500, toxic[-1][1].replace("snarf", ""))
    labels = [
        *((doc_id, 0) for doc_id in range(100)),
        *((doc_id, 1) for doc_id in range(200, 240)),
    ]

    pieces = corpus_pipeline.run(
        spark,
        write_tables(
            [*clean, *toxic, *duplicates, *contaminated, clean_variant],
            labels,
            [(1, benchmark_item)],
        ),
    )
    expected_docs = [*clean, clean_variant]
    expected = [
        (row[0], len(ids) + 1)
        for row, ids in zip(
            expected_docs, get_reference_token_ids([text for _, text in expected_docs])
        )
    ]
    assert collect_sorted_rows(pieces.groupBy("doc_id").sum("length")) == expected


def test_pipeline_handles_empty_tables(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([])).isEmpty()


def test_packing_plan_reports_checksum_per_piece(spark, write_tables):
    text = generate_text(Random(13), 2000)
    ids = np.array([*get_reference_token_ids([text])[0], plans.END_ID], "<u4")
    pieces = plans.packed_pieces(spark, write_tables([(1, text)]))
    expected = [
        (start, crc32(ids[start : start + 4096].tobytes()))
        for start in range(0, len(ids), 4096)
    ]
    assert collect_sorted_rows(pieces, "start", "ids_crc32") == expected
