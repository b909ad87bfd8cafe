"""Chain traversal, connected components and longest paths, without one iteration per hop.

Graphs are edge tables with bigint vertex IDs. Each iteration stages its result. For inherently
sequential steps, the edges are partitioned into blocks of bounded size, each task solves one block
locally, and shuffles propagate the results between blocks.
"""

from collections.abc import Sequence
from itertools import count, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from rowtide.scaling.joins import lookup_join, with_shuffle_hint
from rowtide.scaling.reduce import latest_per_group
from rowtide.scaling.slices import SLICE_COLUMN, with_single_slice, slice_groups
from rowtide.storage.workspace import stage, staged_result

# Maximum number of entry vertices (vertices in other blocks) from which each vertex tracks its distance.
_MAX_ENTRY_VERTICES = 8
_PATH_SEGMENT_SCHEMA = "vertex bigint, reached bigint, entry bigint, steps bigint"


@staged_result
def follow_chains(links: DataFrame) -> DataFrame:
    """Follow acyclic links ``(vertex, next, length)`` by pointer jumping until ``next`` is null.

    Returns ``(vertex, last, length)``: each chain's terminal vertex and the sum of the lengths from
    ``vertex`` through that terminal vertex. Each iteration doubles the distance covered and writes
    only the chains that were still unfinished.
    """
    chains = stage(
        links.select(
            "vertex", "next", col("vertex").alias("last"), col("length").cast("bigint")
        )
    )
    finished = chains.where(col("next").isNull())
    while not (unfinished := chains.where(col("next").isNotNull())).isEmpty():
        successors = unfinished.union(finished).select(
            col("vertex").alias("next"),
            struct("next", "last", "length").alias("onward"),
        )
        extended = lookup_join(
            unfinished, successors, ["next"], spread_by="vertex", shuffle=True
        ).select(
            "vertex",
            "onward.next",
            "onward.last",
            (col("length") + col("onward.length")).alias("length"),
        )
        chains = stage(extended)
        finished = finished.union(chains.where(col("next").isNull()))
    return finished.drop("next")


@staged_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of the edges ``(source, target)`` with a representative vertex of its ``component``.

    Each iteration contracts the components found within each block. A vertex shared by several blocks
    connects their components, and these connections form the smaller graph for the next iteration.
    Representatives are chosen by a hash reseeded on each iteration, which shrinks any graph by a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def union_find(block: pd.DataFrame) -> pd.DataFrame:
        sources = block["source"].tolist()
        targets = block["target"].tolist()
        priority = dict(
            zip(
                sources + targets,
                block["source_hash"].tolist() + block["target_hash"].tolist(),
            )
        )
        parent = {vertex: vertex for vertex in priority}

        def find(vertex: int) -> int:
            while parent[vertex] != vertex:
                parent[vertex] = parent[parent[vertex]]
                vertex = parent[vertex]
            return vertex

        for source, target in zip(sources, targets):
            root, child = sorted((find(source), find(target)), key=priority.get)
            parent[child] = root
        return pd.DataFrame(
            {"vertex": list(parent), "root": [find(vertex) for vertex in parent]}
        )

    contractions: list[DataFrame] = []
    edges = stage(edges)
    while not contractions or not edges.isEmpty():
        seed = lit(len(contractions))
        blocks = _partition_edges(edges, ["source", "target"]).withColumns(
            {
                "source_hash": xxhash64("source", seed),
                "target_hash": xxhash64("target", seed),
            }
        )
        roots = stage(
            blocks.groupBy(SLICE_COLUMN).applyInPandas(
                union_find, "vertex bigint, root bigint"
            )
        )
        # A vertex has one root per block, so group size is bounded by the number of blocks.
        merged = roots.groupBy("vertex").agg(
            min_by("root", xxhash64("root", seed)).alias("component"),
            collect_set("root").alias("roots"),
        )
        contractions.append(merged.select("vertex", "component"))
        component_edges = merged.select(
            col("component").alias("source"), explode("roots").alias("target")
        )
        edges = stage(component_edges.where(col("source") != col("target")).distinct())

    labels = contractions.pop()
    for fine_labels in reversed(contractions):
        coarse_labels = labels.select(
            col("vertex").alias("component"), col("component").alias("joined")
        )
        labels = lookup_join(
            fine_labels, coarse_labels, ["component"], spread_by="vertex"
        ).select("vertex", coalesce("joined", "component").alias("component"))
    return labels


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``length``, in edges, of the longest path ending at each target ``vertex``.

    Every edge ``(source, target)`` must have ``source < target``. In each iteration, every block computes
    the distances to its vertices from the best few *entry vertices*, which belong to other blocks.
    The entry vertices and these distances form a smaller graph that is solved recursively. When blocks
    have few boundary vertices, as with hot keys, the work is therefore logarithmic in the number of blocks.
    Otherwise, each vertex follows only its best entry vertex, by pointer jumping. In both cases lengths
    never decrease, and they are exact once no edge can be relaxed.
    """
    return _compute_weighted_longest_paths(
        edges.select("source", "target", lit(1).cast("bigint").alias("steps"))
    )


@staged_result
def _compute_weighted_longest_paths(edges: DataFrame) -> DataFrame:
    """Compute longest paths as in :func:`compute_longest_paths`, using ``steps`` as the edge weight."""
    max_entries = _MAX_ENTRY_VERTICES

    def extend_paths(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["target", "source"])
        sources = block["source"].tolist()
        targets = block["target"].tolist()
        known_lengths = dict(zip(sources, block["known"].tolist()))
        # All vertices with no incoming edges have length 0, so one can represent them all.
        root = next(
            (source for source, length in known_lengths.items() if not length), None
        )
        distances: dict[int, dict[int, int]] = {}
        for target, in_edges in groupby(
            zip(targets, sources, block["steps"].tolist()), key=itemgetter(0)
        ):
            candidates: dict[int, int] = {}
            for _, source, weight in in_edges:
                paths = distances.get(source, {})
                # A source is itself an entry vertex if its edges may start in the previous block or a longer path is known.
                best_length = max(
                    (known_lengths[start] + dist for start, dist in paths.items()),
                    default=-1,
                )
                if source == targets[0] or known_lengths[source] > best_length:
                    paths = {**paths, source if known_lengths[source] else root: 0}
                for entry, dist in paths.items():
                    candidates[entry] = max(candidates.get(entry, 0), dist + weight)
            distances[target] = dict(
                sorted(
                    candidates.items(),
                    key=lambda path: -known_lengths[path[0]] - path[1],
                )[:max_entries]
            )
        return pd.DataFrame(
            [
                (vertex, known_lengths[start] + dist, start, dist)
                for vertex, paths in distances.items()
                for start, dist in paths.items()
            ],
            columns=["vertex", "reached", "entry", "steps"],
        )

    edges = stage(edges)
    blocks = _partition_edges(edges, ["target", "source"])
    n_edges = edges.count()
    lengths = edges.groupBy(col("target").alias("vertex")).agg(
        F.max("steps").alias("length")
    )
    for iteration in count():
        source_lengths = lengths.toDF("source", "known")
        enriched_edges = lookup_join(
            blocks, source_lengths, ["source"], spread_by="target", shuffle=True
        ).fillna({"known": 0})
        relaxed_length = F.max(col("known") + col("steps"))
        relaxed = enriched_edges.groupBy(col("target").alias("vertex")).agg(
            relaxed_length.alias("offer")
        )
        if (
            iteration
            and relaxed.join(with_shuffle_hint(lengths), "vertex")
            .where(col("offer") > col("length"))
            .isEmpty()
        ):
            return lengths
        segments = stage(
            enriched_edges.groupBy(SLICE_COLUMN).applyInPandas(
                extend_paths, _PATH_SEGMENT_SCHEMA
            )
        )
        entry_vertices = segments.select(col("entry").alias("vertex")).distinct()
        entry_edges = stage(
            segments.join(with_shuffle_hint(entry_vertices), "vertex", "left_semi")
        )
        if 0 < 2 * entry_edges.count() <= n_edges:
            entry_lengths = _compute_weighted_longest_paths(
                entry_edges.select("entry", "vertex", "steps").toDF(*edges.columns)
            )
            joined = lookup_join(
                segments,
                entry_lengths.toDF("entry", "before"),
                ["entry"],
                spread_by="vertex",
                shuffle=True,
            )
            length = F.max(zeroifnull("before") + col("steps"))
            lengths = stage(joined.groupBy("vertex").agg(length.alias("length")))
        else:
            lengths = _merge_path_segments(
                stage(latest_per_group(segments, ["vertex"], ["reached", "entry"]))
            )


def _merge_path_segments(segments: DataFrame) -> DataFrame:
    """Sum the path segments ``(vertex, entry, steps)`` back to a vertex with no incoming edges."""
    next_pointers = segments.select(
        col("vertex").alias("entry"), col("vertex").alias("next")
    )
    links = lookup_join(
        segments, next_pointers, ["entry"], spread_by="vertex", shuffle=True
    )
    return follow_chains(links.withColumnRenamed("steps", "length")).select(
        "vertex", "length"
    )


def _partition_edges(edges: DataFrame, order: Sequence[str]) -> DataFrame:
    sliced = slice_groups(edges, [], order)
    return with_single_slice(edges) if sliced is None else sliced
