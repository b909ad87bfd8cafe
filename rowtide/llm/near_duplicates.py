"""Near-duplicate document detection using LSH banding over SetSketch registers.

1. Exact duplicates are collapsed into a single vertex.
2. Vertices that share a band of registers form a bucket. Buckets with the same minimum vertex are
   merged into a *pool*, which avoids comparing a pair again for every band it shares.
3. Pools are split into bounded-size blocks. Within a block, candidate pairs that share a band are
   filtered by a likelihood-ratio test on their sketches, then verified on their full shingle sets.
   Each block emits a spanning forest instead of all matches and skips already connected pairs.
4. Large pools are randomly partitioned twice, which connects a near-duplicate cluster in linear time.
   Texts that only share a passage are pruned by an exact filter, also in linear time. Every block
   pair that could still add an edge is then compared, so bucket sizes are never capped.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from rowtide.functions.columns import struct_of
from rowtide.llm import set_sketch
from rowtide.llm.arrays import RaggedArray, combine_hashes, struct_array
from rowtide.llm.sieve import BloomFilter
from rowtide.llm.texts import configure_for_texts, text_udf, sanitize_text, hash_words
from rowtide.scaling.graphs import connected_components
from rowtide.scaling.reduce import earliest_per_group
from rowtide.storage.workspace import stage, staged_result

# Skip exact verification of a pair only if the threshold is e^16 times less likely than its estimated similarity.
_MAX_LOG_LIKELIHOOD_RATIO = 16.0
# With at least this many blocks outside a pool's main component, pruning is cheaper than comparing all block pairs.
_SCREEN_FROM_BLOCKS = 8
_RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity, in percent, for two shingle sets to match.
    min_percent: int = 80
    # A pair with similarity s shares no band with probability (1 - s^band_registers)^bands: 3e-6 at 0.8.
    bands: int = 42
    band_registers: int = 6
    # Limits on the expected size of a block. Both apply.
    block_documents: int = 500
    block_shingles: int = 1_000_000


def near_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Each text is represented by the 64-bit hashes of its distinct ``shingle_words``-word shingles, after
    ASCII lowercasing. A shorter text has one shingle. Null or blank texts have none and never match.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if the row has that id.
    Rows are matched on their own text, even if their id is duplicated. A null id is used as the
    component id only if the group has no non-null id.
    """
    return _compute_dedup_results(documents, matching).select(*_RESULT_COLUMNS)


def drop_near_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` group, plus all rows with null or blank text.

    All columns are preserved. If several rows have a group's minimum id, a content hash breaks the tie.
    """
    results = _compute_dedup_results(documents, matching).where("group IS NOT NULL")
    canonical_key = F.min(when(col("kept"), _row_key("digest")))
    canonical = stage(
        results.groupBy("group").agg(
            canonical_key.alias("row_key"), count("*").alias("size")
        )
    )
    duplicate_filter = BloomFilter(
        stage(
            results.join(canonical.where("size > 1"), "group", "left_semi").select(
                "doc_id"
            )
        ),
        "doc_id",
    )

    # Shuffle only the rows that may have a duplicate.
    rows = documents.select("doc_id", "text", struct_of(documents.columns).alias("row"))
    has_words = sanitize_text("text").rlike(r"[^\x20\x09-\x0D]")
    candidates = duplicate_filter.passing(rows).select(
        _row_key(_text_digest()).alias("row_key"), "row", has_words.alias("has_words")
    )
    min_hash_row = min_by("row", xxhash64(to_json("row")))
    deduplicated = (
        candidates.where("has_words").groupBy("row_key").agg(min_hash_row.alias("row"))
    )
    output_parts = [
        duplicate_filter.failing(rows),
        candidates.where("NOT has_words"),
        deduplicated.join(canonical, "row_key", "left_semi"),
    ]
    return reduce(DataFrame.union, (part.select("row.*") for part in output_parts))


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words = hash_words(pc.ascii_lower(texts))
    positions = np.arange(len(words.values))
    remaining = np.repeat(words.bounds[1:], words.sizes) - positions
    hashes = words.values
    for offset in range(1, shingle_words):
        hashes = np.where(
            remaining > offset,
            combine_hashes(hashes, np.roll(words.values, -offset)),
            hashes,
        )
    is_complete = remaining >= np.repeat(
        np.minimum(words.sizes, shingle_words), words.sizes
    )
    shingles = words.with_values(hashes).where(is_complete)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.bounds[:-1][shingles.sizes > 0]] = True
    return shingles.where(is_first_occurrence)


@staged_result
def _compute_dedup_results(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compute the :func:`near_duplicates` result, plus each row's text ``digest`` and ``group`` id."""
    configure_for_texts(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    signature_udf = text_udf(
        lambda: partial(_compute_signatures, matching),
        "struct<n_shingles: bigint, bands: array<bigint>>",
    )
    signatures = documents.select(
        "doc_id",
        _text_digest().alias("digest"),
        signature_udf("text").alias("signature"),
    )
    # Staging materializes the row ids, so they stay stable when downstream tasks are retried.
    signatures = stage(
        signatures.select(
            "doc_id",
            "digest",
            "signature.*",
            monotonically_increasing_id().alias("row"),
        )
    )
    vertices = stage(
        earliest_per_group(
            signatures.where("n_shingles > 0"), ["digest"], ["row"]
        ).withColumnRenamed("row", "vertex")
    )

    members = stage(_find_bucket_members(documents, vertices, matching))
    components = _cluster_buckets(members, matching)

    group_id = coalesce("component", "vertex").alias("group")
    digest_groups = stage(
        vertices.join(components, "vertex", "left").select("digest", group_id)
    )
    rows = stage(
        signatures.select("doc_id", "digest", "n_shingles").join(
            digest_groups, "digest", "left"
        )
    )
    component_ids = stage(
        rows.where("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min("doc_id").alias("component_id"))
    )
    return (
        rows.join(component_ids, "group", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _text_digest() -> Column:
    return unhex(left(sha2(sanitize_text("text"), 256), lit(32)))


def _row_key(digest: Column | str) -> Column:
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def _find_bucket_members(
    documents: DataFrame, vertices: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``vertex, pools, weight, text`` for vertices that share a band. A total weight of 1 fills a block."""
    vertex_bands = vertices.select("vertex", explode("bands").alias("band"))
    buckets = vertex_bands.groupBy("band").agg(
        F.min("vertex").alias("pool"), count("*").alias("size")
    )
    shared_buckets = stage(buckets.where("size > 1").drop("size"))
    # Each vertex collects at most one pool per band.
    vertex_buckets = (
        BloomFilter(shared_buckets, "band")
        .passing(vertex_bands)
        .join(shared_buckets, "band")
    )
    vertex_pools = vertex_buckets.groupBy("vertex").agg(
        collect_set("pool").alias("pools")
    )
    weight = greatest(
        col("n_shingles") / matching.block_shingles, lit(1 / matching.block_documents)
    )
    candidates = vertices.join(vertex_pools, "vertex").withColumn(
        "weight", weight.cast("decimal(18, 9)")
    )
    candidates = stage(
        candidates.select(
            "doc_id", _row_key("digest").alias("row_key"), "vertex", "pools", "weight"
        )
    )
    texts = (
        BloomFilter(candidates, "doc_id")
        .passing(documents)
        .select(_row_key(_text_digest()).alias("row_key"), "text")
    )
    return (
        texts.dropDuplicates(["row_key"])
        .join(candidates, "row_key")
        .drop("row_key", "doc_id")
    )


def _cluster_buckets(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``vertex, component`` for every vertex with at least one match."""
    memberships = members.select("vertex", "weight", explode("pools").alias("pool"))
    large_pools = stage(
        memberships.groupBy("pool")
        .agg(ceil(F.sum("weight")).cast("int").alias("blocks"))
        .where("blocks > 1")
    )

    random_tiles = array(
        *(
            _tile_assignment(lit(seed), _block("blocks", seed=seed), True, True)
            for seed in range(2)
        )
    )
    tiles = when(
        col("blocks").isNull(), array(_tile_assignment(lit(0), lit(0), True, True))
    ).otherwise(random_tiles)
    assignments = memberships.join(large_pools, "pool", "left").withColumns(
        {"component": col("vertex"), "tiles": tiles}
    )
    components = stage(
        connected_components(_compare_in_tiles(members, assignments, matching))
    )
    if large_pools.isEmpty():
        return components

    memberships = memberships.join(large_pools, "pool", "left_semi").join(
        components, "vertex", "left"
    )
    memberships = stage(
        memberships.withColumn("component", coalesce("component", "vertex"))
    )
    layouts = _plan_bucket_layouts(memberships)
    if not (
        skewed_pools := layouts.where(col("open_blocks") >= _SCREEN_FROM_BLOCKS)
    ).isEmpty():
        unmatchable = _find_unmatchable_members(
            memberships.join(skewed_pools, "pool", "left_semi"), members, matching
        )
        memberships = stage(
            memberships.join(unmatchable, ["pool", "vertex"], "left_anti")
        )
        layouts = _plan_bucket_layouts(memberships)
    if layouts.isEmpty():
        return components
    component_edges = stage(
        _compare_in_tiles(
            members, _open_tiles(memberships.join(layouts, "pool")), matching
        )
    )
    if component_edges.isEmpty():
        return components
    merged_components = stage(connected_components(component_edges))
    relabelled = components.join(
        merged_components.toDF("component", "joined"), "component", "left"
    )
    return stage(
        relabelled.select(
            "vertex", coalesce("joined", "component").alias("component")
        ).unionByName(merged_components.join(components, "vertex", "left_anti"))
    )


def _plan_bucket_layouts(seats: DataFrame) -> DataFrame:
    """For each multi-component pool, return its highest-weight component (``main``) and block counts for it and the rest."""
    weights = seats.groupBy("pool", "component").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("pool").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight")).cast("int").alias("main_blocks"),
        ceil(F.sum("weight") - F.max("weight")).cast("int").alias("open_blocks"),
    )
    return stage(layouts.where("open_blocks > 0"))


def _find_unmatchable_members(
    seats: DataFrame, members: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find pool members that share too few shingles with the pool's other components to match any of them."""

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, matching.shingle_words)
        return shingles.with_values(shingles.values.view(np.int64)).to_lists()

    shingle = explode(
        text_udf(lambda: compute_shingle_lists, "array<bigint>")("text")
    ).alias("shingle")
    member_shingles = stage(
        seats.join(members, "vertex").select("pool", "vertex", "component", shingle)
    )
    pool_shingles = member_shingles.groupBy("pool", "shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    return (
        member_shingles.join(
            stage(pool_shingles.where("is_shared")), ["pool", "shingle"], "left"
        )
        .groupBy("pool", "vertex")
        .agg(
            (100 * count("is_shared") < matching.min_percent * count("*")).alias(
                "is_hopeless"
            )
        )
        .where("is_hopeless")
    )


def _open_tiles(seats: DataFrame) -> DataFrame:
    """Assign pool members to tiles that cover every pair, except pairs within the pool's main component."""
    # The blocks of the main component are numbered after the others.
    own_block = col("block")
    n_open_blocks = col("open_blocks")
    in_main = col("component") == col("main")
    block = when(in_main, n_open_blocks + _block("main_blocks", seed=2)).otherwise(
        _block("open_blocks", seed=2)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main, n_open_blocks).otherwise(n_open_blocks + col("main_blocks")) - 1,
    )
    tiles = transform(
        paired_blocks,
        lambda other: _tile_assignment(
            least(own_block, other),
            greatest(own_block, other),
            own_block <= other,
            own_block >= other,
        ),
    )
    return seats.withColumn("block", block).select(
        "vertex", "component", tiles.alias("tiles")
    )


def _block(n_blocks_col: str, seed: int) -> Column:
    return pmod(xxhash64("vertex", "pool", lit(seed)), n_blocks_col).cast("int")


def _tile_assignment(
    low: Column, high: Column, is_query: Column | bool, is_candidate: Column | bool
) -> Column:
    """Build a tile assignment struct. Within a tile, queries (``asks``) are compared with candidates (``answers``)."""
    return struct(
        "pool",
        low.alias("low"),
        high.alias("high"),
        lit(is_query).alias("asks"),
        lit(is_candidate).alias("answers"),
    )


def _compare_in_tiles(
    members: DataFrame, assignments: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Compare members within their assigned tiles and return ``source, target`` edges between matching components."""
    assignments = assignments.groupBy("vertex", "component").agg(
        flatten(collect_list("tiles")).alias("tiles")
    )
    features_udf = text_udf(
        lambda: partial(_compute_shingles_and_sketches, matching),
        "struct<shingles: binary, registers: binary>",
    )
    # Use a sort-merge join: both sides grow with the corpus, and the shuffle spreads sketching across all tasks.
    features = members.join(assignments.hint("merge"), "vertex").withColumn(
        "evidence", features_udf("text")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, matching)

    tile_members = features.select("component", "evidence.*", inline("tiles"))
    return tile_members.groupBy("pool", "low", "high").applyInArrow(
        find_edges, "source bigint, target bigint"
    )


def _compute_signatures(matching: MatchConfig, texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, matching.shingle_words)
    keys = set_sketch.band_keys(
        set_sketch.compute_sketches(shingles, matching.bands * matching.band_registers),
        matching.bands,
    )
    bands = RaggedArray.of_sizes(keys.ravel(), np.full(len(shingles), matching.bands))
    return struct_array(n_shingles=shingles.sizes, bands=bands.to_lists())


def _compute_shingles_and_sketches(matching: MatchConfig, texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, matching.shingle_words)
    sketches = set_sketch.compute_sketches(
        shingles, matching.bands * matching.band_registers
    )
    registers = RaggedArray.of_sizes(
        sketches.ravel(), np.full(len(shingles), sketches.shape[1])
    )
    return struct_array(
        shingles=shingles.to_binaries(), registers=registers.to_binaries()
    )


def _find_spanning_edges(tile: pa.Table, matching: MatchConfig) -> pa.Table:
    """Return edges that merge a tile's components where two members share a band and meet the Jaccard threshold."""
    packed = RaggedArray.of_bytes(tile["shingles"].combine_chunks())
    shingles = RaggedArray(packed.values.view(np.uint64), packed.bounds // 8)
    sizes = shingles.sizes
    sketches = (
        RaggedArray.of_bytes(tile["registers"].combine_chunks())
        .values.view(np.uint16)
        .reshape(len(shingles), -1)
    )
    bands = set_sketch.band_keys(sketches, matching.bands)
    # Dictionary-encode the shingles so that a boolean lookup table can intersect one set with many.
    encoded = pa.array(shingles.values).dictionary_encode()
    shingles = shingles.with_values(encoded.indices.to_numpy())
    in_query = np.zeros(len(encoded.dictionary), bool)

    components = tile["component"].to_numpy()
    labels = components.copy()
    is_candidate = tile["answers"].to_numpy().copy()
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        is_candidate[query] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[query]))
        candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
        if not len(candidates):
            continue
        _, log_likelihood_ratio = set_sketch.estimate_similarity(
            sketches[query],
            sketches[candidates],
            sizes[query],
            sizes[candidates],
            matching.min_percent / 100,
        )
        candidates = candidates[log_likelihood_ratio <= _MAX_LOG_LIKELIHOOD_RATIO]
        in_query[shingles[query]] = True
        candidate_shingles = shingles.take(candidates)
        n_common = candidate_shingles.with_values(
            in_query[candidate_shingles.values]
        ).sums(np.int64)
        in_query[shingles[query]] = False
        matches = candidates[
            100 * n_common
            >= matching.min_percent * (sizes[query] + sizes[candidates] - n_common)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, query)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    sources, first_indices = np.unique(
        components[labels != components], return_index=True
    )
    return pa.table(
        {"source": sources, "target": labels[labels != components][first_indices]}
    )
