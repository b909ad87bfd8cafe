"""Tests for cross-polytope LSH search against brute-force nearest neighbours."""

from itertools import groupby

import numpy as np
import pytest

from rowtide.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from rowtide.llm.neighbours import NeighbourSearchConfig, nearest_neighbours
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.frames import make_df_with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(
    vectors: dict[int, np.ndarray], query_id: int, k: int
) -> list[int]:
    return sorted(
        vectors.keys() - {query_id},
        key=lambda vec_id: (-(vectors[query_id] * vectors[vec_id]).sum(), vec_id),
    )[:k]


def test_hadamard_transform_is_orthonormal():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )


@pytest.mark.parametrize("bits", [4, 6, 9])
def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets(bits):
    lsh = CrossPolytopeLSH(8, bits)
    vectors = np.random.default_rng(0).standard_normal((20, 8))
    probes = lsh.probes(vectors, 0, 2**bits)
    assert (probes[:, 0] == lsh.buckets(vectors, 0)).all()
    assert (np.sort(probes) == np.arange(2**bits)).all()
    assert (lsh.probes(vectors, 0, 5) == probes[:, :5]).all()


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_is_at_least_90_percent_with_many_duplicates(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1500, 24))
    matrix[:250], matrix[250:500] = matrix[0], matrix[0] + 0.05 * matrix[250:500]
    matrix *= (
        np.exp(spread_of_lengths * rng.standard_normal((1500, 1)))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    vectors = dict(enumerate(matrix.astype(np.float32).astype(np.float64)))
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
    )
    config = NeighbourSearchConfig(calibration_queries=40, bucket_rows=8, tile_rows=16)
    neighbours = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id % 10 = 0"), 10, config)
    )

    assert len(neighbours) == 150 * 10
    n_true_positives = 0
    for query_id, hits in groupby(neighbours, key=lambda hit: hit[0]):
        _, ranks, ids, scores = zip(*hits)
        assert ranks == tuple(range(1, 11)) and len(set(ids) - {query_id}) == 10
        assert scores == pytest.approx(
            [vectors[query_id] @ vectors[vec_id] for vec_id in ids], rel=1e-12
        )
        assert list(zip(scores, ids)) == sorted(
            zip(scores, ids), key=lambda hit: (-hit[0], hit[1])
        )
        n_true_positives += len(
            set(ids) & set(find_exact_neighbours(vectors, query_id, 10))
        )
    assert n_true_positives >= 0.9 * len(neighbours)


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [0.5]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    vectors_df = make_df_with_extra_columns(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *zip(range(20, 200, 20), invalid_embeddings), (None, [9.0, 9.0])],
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 0.5),
        (0, 4, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    assert nearest_neighbours(vectors_df, vectors_df).isEmpty()
