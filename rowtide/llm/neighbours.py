"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its highest-ranked buckets.
Spark cogroups queries and vectors by bucket, and each task reranks its candidates by exact score.
The bucket count grows with the corpus, and skewed buckets are split into tiles on both sides.

The probe count is calibrated by running a brute-force search for a bounded sample of the queries
and choosing enough probes to reach the target recall against that ground truth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rowtide.llm.arrays import RaggedArray, concat_ranges
from rowtide.llm.cross_polytope import CrossPolytopeLSH
from rowtide.session import configure
from rowtide.storage.workspace import stage, staged_result

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """LSH index parameters and the target recall used to tune the probe count."""

    tables: int = 6
    target_recall: float = 0.96
    # Maximum number of queries searched by brute force to calibrate the probe count.
    calibration_queries: int = 256
    bucket_rows: int = 256
    # Approximate limit on the number of queries, and of vectors, that a task compares at a time.
    tile_rows: int = 1024
    seed: int = 0


@staged_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` of ``vectors`` by inner product for each of ``queries``.

    Both inputs have ``vec_id`` and ``embedding`` columns. Returns ``query_id, rank, vec_id, score``, with
    1-based ranks, exact double-precision scores, and ties broken by the smaller id. A query never
    matches its own id, and gets fewer than ``k`` rows only if there are no more candidates.

    Rows are ignored if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows count once. Different vectors with
    the same id are separate candidates, but as queries they share one result list.
    """
    configure(vectors.sparkSession)
    queries = stage(_filter_valid_embeddings(queries).distinct())
    # Identical vectors tie on score, so only those with the smallest ids can be returned.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    ranked = _filter_valid_embeddings(vectors).withColumn("copy", duplicate_rank)
    vectors = stage(ranked.where(col("copy") <= k + 1).drop("copy").distinct())
    n_vectors, vector_dim, max_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max(_l2_norm())
    ).first()
    query_dim = queries.agg(F.max(size("embedding"))).first()[0]
    if not n_vectors or not query_dim:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k)

    # Reserve an extra dimension for the component that brings each vector up to the maximum norm.
    width = 2 ** max(vector_dim, query_dim).bit_length()
    bits = max(width.bit_length(), round(np.log2(n_vectors / search.bucket_rows)))
    index = _InnerProductIndex(
        CrossPolytopeLSH(width, bits, search.seed), search.tables, max_norm
    )
    n_probes = _tune_probe_count(index, vectors, queries, k, search)

    results = []
    while True:
        hits = stage(
            _rank_top_k(
                _probe_buckets(index, vectors, queries, n_probes, k, search.tile_rows),
                k,
            )
        )
        completed_ids = hits.where(col("rank") == k).select("query_id")
        queries = stage(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if n_probes >= 2 ** bits or queries.isEmpty():
            return reduce(DataFrame.union, [*results, hits])
        results.append(hits.join(completed_ids, "query_id", "left_semi"))
        n_probes *= 4


@dataclass(frozen=True)
class _InnerProductIndex:
    """LSH index that reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015)."""

    hashing: CrossPolytopeLSH
    tables: int
    longest: float

    def cells(self, embeddings: pa.Array) -> np.ndarray:
        """Return bucket ids, unique across all tables, with shape ``[vector, table]``."""
        points = _to_matrix(embeddings, self.hashing.width) / self.longest
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return np.stack(
            [
                self.hashing.buckets(points, table) * self.tables + table
                for table in range(self.tables)
            ],
            1,
        )

    def probed_cells(self, embeddings: pa.Array, n_probes: int) -> np.ndarray:
        """Return the bucket ids to probe, best first, with shape ``[query, table, probe]``."""
        points = _to_matrix(embeddings, self.hashing.width)
        points /= np.abs(points).max(axis=1, keepdims=True)
        probes = [
            self.hashing.probes(points, table, n_probes) * self.tables + table
            for table in range(self.tables)
        ]
        return np.stack(probes, 1)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(col("vec_id").cast("bigint"), "embedding")


def _l2_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda norm, value: hypot(norm, value))


def _tune_probe_count(
    index: _InnerProductIndex,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: NeighbourSearchConfig,
) -> int:
    """Return the minimum probes per table needed to reach the target recall on a sample of the queries."""
    sample = (
        queries.orderBy(xxhash64("vec_id"), "vec_id", "embedding")
        .limit(search.calibration_queries)
        .toArrow()
    )
    width = index.hashing.width
    tile_rows = search.tile_rows

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 4 * tile_rows):
                yield from _exact_top_k(
                    sample, pa.table(batch.slice(offset, 4 * tile_rows)), k, width
                ).to_batches()

    ground_truth = _rank_top_k(
        vectors.mapInArrow(find_exact_neighbours, _HITS_SCHEMA), k
    )
    # Safe to broadcast and collect: there are at most k rows per sampled query.
    ground_truth = (
        vectors.join(broadcast(ground_truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 2**index.hashing.bits
    query_indices = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    neighbour_buckets = index.cells(ground_truth["embedding"].combine_chunks())
    max_probes = 16
    while True:
        probed_buckets = index.probed_cells(
            sample["embedding"].combine_chunks(), max_probes
        )
        probes_needed = np.full(len(neighbour_buckets), max_probes + 1)
        for query, buckets in enumerate(probed_buckets):
            is_hit = (
                buckets == neighbour_buckets[query_indices == query, :, None]
            ).any(axis=1)
            probes_needed[query_indices == query] = np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, max_probes + 1
            )
        if (
            n_probes := int(
                np.quantile(probes_needed, search.target_recall, method="higher")
            )
        ) <= max_probes:
            return n_probes
        max_probes *= 4


def _probe_buckets(
    index: _InnerProductIndex,
    vectors: DataFrame,
    queries: DataFrame,
    n_probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top hits from every bucket it probes."""

    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(index.cells(embeddings))

    def select_probe_buckets(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(index.probed_cells(embeddings, n_probes))

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _exact_top_k(query_block, vector_block, k, index.hashing.width)

    sides = {
        "filed": stage(
            vectors.withColumn(
                "cell", arrow_udf(assign_buckets, "array<bigint>")("embedding")
            )
        ),
        "asking": stage(
            queries.withColumn(
                "cell", arrow_udf(select_probe_buckets, "array<bigint>")("embedding")
            )
        ),
    }
    sides = {
        name: side.withColumn("cell", explode("cell")) for name, side in sides.items()
    }
    entries = reduce(
        DataFrame.union,
        (side.select("cell", lit(name).alias("side")) for name, side in sides.items()),
    )
    n_blocks = [
        ceil(count_if(col("side") == name) / tile_rows).alias(name) for name in sides
    ]
    skewed_buckets = stage(
        entries.groupBy("cell").agg(*n_blocks).where(greatest(*sides) > 1)
    )

    def group_by_tile(this_side: str, other_side: str) -> GroupedData:
        """Salt each row into one block of its side, replicate it for every block of the other, and group by tile."""
        rows = (
            sides[this_side]
            .join(skewed_buckets, "cell", "left")
            .fillna(1, list(sides))
            .where(col(other_side) > 0)
        )
        blocks = {
            this_side: pmod(xxhash64("vec_id", "embedding"), this_side).alias(
                this_side
            ),
            other_side: explode(sequence(lit(0), col(other_side) - 1)).alias(
                other_side
            ),
        }
        rows = rows.select(
            "vec_id", "embedding", col("cell").alias("tile"), *map(blocks.get, sides)
        )
        return rows.groupBy("tile", *sides)

    return (
        group_by_tile("asking", "filed")
        .cogroup(group_by_tile("filed", "asking"))
        .applyInArrow(rerank, _HITS_SCHEMA)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _exact_top_k(queries: pa.Table, vectors: pa.Table, k: int, width: int) -> pa.Table:
    """Return the exact top ``k`` of ``vectors`` by inner product for each query."""
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    if not len(query_ids) or not len(vector_ids):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": vector_ids[:0], "score": np.zeros(0)}
        )
    query_matrix, vector_matrix = (
        _to_matrix(side["embedding"].combine_chunks(), width)
        for side in (queries, vectors)
    )
    nonzero_dims = np.flatnonzero(query_matrix.any(axis=0))
    query_matrix = query_matrix[:, nonzero_dims]
    vector_matrix = vector_matrix[:, nonzero_dims]

    # Matrix product rounding varies between tiles, so use it only to shortlist candidates within a tolerance.
    # Final scores are summed in a fixed order, so a pair gets the same score in every tile.
    is_not_self = query_ids[:, None] != vector_ids
    approx_scores = np.where(is_not_self, query_matrix @ vector_matrix.T, -np.inf)
    kth_index = max(len(vector_matrix) - k, 0)
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vector_matrix).max()
    threshold = np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
    rows, columns = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))
    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(query_matrix.T, vector_matrix.T):
        scores += query_values[rows] * vector_values[columns]

    order = np.lexsort((vector_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": vector_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    vectors = RaggedArray.of_lists(embeddings)
    matrix = np.zeros((len(vectors), width))
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * width, vectors.sizes)
    ] = vectors.values
    return matrix


def _to_list_array(buckets: np.ndarray) -> pa.Array:
    return RaggedArray.of_sizes(
        buckets.ravel(), np.full(len(buckets), np.prod(buckets.shape[1:]))
    ).to_lists()
