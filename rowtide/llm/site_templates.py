"""Extract the main text of web pages by removing each site's template.

A template is the content shared by a host's pages. Each block element is hashed with its contents,
Spark counts the distinct pages per host that contain each hash, and recurring subtrees are removed.
Frequency cannot detect reader comments, or any template on a host with only two pages, so remaining
blocks that the markup labels as boilerplate are removed as well.

Pages are scanned twice so that only hashes are shuffled for counting. The few subtrees that occur on
a large share of a host's pages are joined by host. Section-level subtrees are unbounded in number:
the most frequent are broadcast, and the rest are joined to the pages that contain them.
"""

from bisect import bisect_left
from collections.abc import Container
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    when,
    xxhash64,
)

from rowtide.llm.arrays import RaggedArray, struct_array
from rowtide.llm.html_outline import Outline, parse_outline
from rowtide.llm.sieve import BloomFilter
from rowtide.llm.texts import configure_for_texts, text_udf, sanitize_text
from rowtide.llm.urls import extract_host
from rowtide.storage.workspace import stage, staged_result

# Sentinel hash for counting pages. It cannot collide, since subtree hashes are never negative.
_ANY_PAGE = -1
# A broadcast subtree takes 16 bytes.
_MAX_BROADCAST_ROWS = 2_000_000
# Block elements that make up prose. All other block elements are treated as containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th thead tr".split()
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and share of a host's distinct pages for a subtree to be classified as template."""

    min_pages: int = 3
    min_share: float = 0.02
    # Articles quote and reuse passages, so an article paragraph is template only if nearly every page has it.
    min_pages_in_article: int = 10
    min_share_in_article: float = 0.8
    # On a large host, a section menu can appear on many pages that are still a tiny share of the total.
    min_pages_at_any_share: int = 100


def extract_main_text(
    pages: DataFrame,
    recurrence: TemplateThresholds = TemplateThresholds(),
    max_broadcast: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_template_blocks`` for each row of ``pages`` (page_id, url, html).

    The text contains the article's blocks in page order, one per line, with character references decoded
    and whitespace collapsed. A null or empty page yields empty text. A page without a host has no site
    template and is cleaned using its markup only. Pages are deduplicated by content for counting, so
    duplicate rows and mirrors do not create a template; every input row is still returned.

    Up to ``max_broadcast`` section-level subtrees are broadcast. The rest require a shuffle, with the same result.
    """
    configure_for_texts(pages.sparkSession)
    pages = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    )

    templates = site_templates(pages, recurrence, max_broadcast)
    host_templates = stage(
        templates.where("page IS NULL AND subtree IS NULL").select(
            "host", "recurring", "pervasive"
        )
    )
    page_templates = templates.where("page IS NOT NULL").select(
        "host", "page", col("recurring").alias("sectional")
    )
    frequent = (
        templates.where("subtree IS NOT NULL")
        .select(xxhash64("host").alias("site"), "subtree")
        .toArrow()
    )
    frequent = frequent.sort_by([("site", "ascending"), ("subtree", "ascending")])
    subtrees_bc = pages.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )

    def extract(
        html: pa.Array, sites: pa.Array, recurring: pa.Array, pervasive: pa.Array
    ) -> pa.Array:
        recurring = RaggedArray.of_lists(recurring)
        pervasive = RaggedArray.of_lists(pervasive)
        texts, n_removed = [], []
        for row, page in enumerate(html):
            outline = parse_outline(page.as_py())
            section_digests = _lookup_site_subtrees(
                outline, sites[row].as_py(), *subtrees_bc.value
            )
            text, n_blocks = extract_page_text(
                outline,
                {*recurring[row].tolist(), *section_digests},
                set(pervasive[row].tolist()),
            )
            texts.append(text)
            n_removed.append(n_blocks)
        return struct_array(
            text=pa.array(texts, pa.string()),
            n_template_blocks=pa.array(n_removed, pa.int32()),
        )

    # The templates are materialized tables, so Spark broadcasts them if small and otherwise splits skewed join keys.
    recurring = flatten(array_compact(array("recurring", "sectional")))
    joined = (
        _join_section_subtrees(pages, page_templates)
        .join(host_templates, "host", "left")
        .withColumn("recurring", recurring)
    )
    extract_udf = arrow_udf(extract, "struct<text: string, n_template_blocks: int>")
    extracted = extract_udf("html", xxhash64("host"), "recurring", "pervasive")
    return joined.select("page_id", "url", extracted.alias("main")).select(
        "page_id",
        "url",
        "main.text",
        length("main.text").cast("bigint").alias("n_chars"),
        "main.n_template_blocks",
    )


def _join_section_subtrees(pages: DataFrame, page_templates: DataFrame) -> DataFrame:
    """Add each page's ``sectional`` subtrees. A Bloom filter lets most unmatched pages bypass the join."""
    if page_templates.isEmpty():
        return pages.withColumn("sectional", lit(None).cast("array<bigint>"))
    pages = pages.withColumn("page", xxhash64("html"))
    bloom_filter = BloomFilter(page_templates, "page")
    joined = bloom_filter.passing(pages).join(page_templates, ["host", "page"], "left")
    return joined.unionByName(bloom_filter.failing(pages), allowMissingColumns=True)


def _lookup_site_subtrees(
    outline: Outline, site: int, sites: np.ndarray, subtrees: np.ndarray
) -> list[int]:
    """Return the page's subtree hashes listed for ``site`` in the sorted parallel arrays ``sites`` and ``subtrees``."""
    site_digests = subtrees[
        sites.searchsorted(site) : sites.searchsorted(site, "right")
    ]
    digests = np.array([tree.digest for tree in outline.subtrees], np.int64)
    return digests[
        site_digests.searchsorted(digests) < site_digests.searchsorted(digests, "right")
    ].tolist()


@staged_result
def site_templates(
    pages: DataFrame,
    recurrence: TemplateThresholds = TemplateThresholds(),
    max_broadcast: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Detect each ``host``'s template from ``host, html`` and return its subtree hashes in three kinds of rows.

    - Rows with a ``subtree`` hold the most frequent section-level subtrees, one each, up to ``max_broadcast``.
    - Rows with a ``page`` (the hash of its HTML) list that page's rarer section-level subtrees in ``recurring``.
    - Rows with neither list the host-wide ``recurring`` and ``pervasive`` subtrees: at most ``1 / min_share``
      times the average number of subtrees per page.
    """

    def hash_subtrees(pages: pa.Array) -> pa.Array:
        outlines = (parse_outline(page.as_py()) for page in pages)
        digests = [
            sorted({tree.digest for tree in outline.subtrees}) for outline in outlines
        ]
        return pa.array(digests, pa.list_(pa.int64()))

    subtrees = text_udf(lambda: hash_subtrees, "array<bigint>")("html")
    hashed = stage(
        pages.where("host != ''").select(
            "host", xxhash64("html").alias("page"), subtrees.alias("trees")
        )
    )
    distinct_pages = hashed.select("host", "trees").distinct()
    occurrences = distinct_pages.select(
        "host", explode(array_append("trees", _ANY_PAGE)).alias("subtree")
    )
    counts = stage(
        occurrences.groupBy("host", "subtree")
        .count()
        .where(col("count") >= recurrence.min_pages)
    )
    hosts = counts.where(col("subtree") == _ANY_PAGE).select(
        "host", col("count").alias("host_pages")
    )
    share = col("count") / col("host_pages")
    is_pervasive = (col("count") >= recurrence.min_pages_in_article) & (
        share >= recurrence.min_share_in_article
    )
    repeated = counts.where(col("subtree") != _ANY_PAGE).join(hosts, "host")
    host_subtrees = repeated.where(share >= recurrence.min_share)
    host_templates = host_subtrees.groupBy("host").agg(
        collect_list("subtree").alias("recurring"),
        collect_list(when(is_pervasive, col("subtree"))).alias("pervasive"),
    )
    is_section_level = (share < recurrence.min_share) & (
        col("count") >= recurrence.min_pages_at_any_share
    )
    frequent, rare = _split_by_frequency(
        stage(repeated.where(is_section_level)), max_broadcast
    )
    page_subtrees = hashed.select(
        "host", "page", explode("trees").alias("subtree")
    ).join(stage(rare), ["host", "subtree"])
    page_templates = page_subtrees.groupBy("host", "page").agg(
        collect_set("subtree").alias("recurring")
    )
    return page_templates.unionByName(
        host_templates, allowMissingColumns=True
    ).unionByName(frequent, allowMissingColumns=True)


def _split_by_frequency(
    counts: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``host, subtree`` pairs into frequent and rare at the lowest ``count`` exceeded by at most ``max_rows``."""
    # The histogram is small enough to collect: counts that sum to n have fewer than sqrt(2 n) distinct values.
    histogram = sorted(
        counts.groupBy(col("count").alias("n_pages")).count().collect(), reverse=True
    )
    totals = accumulate(n_rows for _, n_rows in histogram)
    is_frequent = col("count") > next(
        (row.n_pages for row, total in zip(histogram, totals) if total > max_rows), 0
    )
    return counts.where(is_frequent).select("host", "subtree"), counts.where(
        ~is_frequent
    ).select("host", "subtree")


def extract_page_text(
    outline: Outline, recurring: Container[int], pervasive: Container[int]
) -> tuple[str, int]:
    """Return a page's text without template or labelled boilerplate, and the number of template blocks removed."""
    is_pervasive = _subtree_block_mask(outline, pervasive)
    is_recurring = _subtree_block_mask(outline, recurring)
    candidates = _remove_boilerplate(
        outline,
        [block for block, is_template in enumerate(is_pervasive) if not is_template],
    )
    unique_blocks = [block for block in candidates if not is_recurring[block]]
    # If there are no unique blocks, the article itself recurs, e.g. because it is published under several URLs.
    main_blocks = (
        sorted(
            [
                *unique_blocks,
                *_find_recurring_article_blocks(
                    outline, unique_blocks, set(candidates) - set(unique_blocks)
                ),
            ]
        )
        if unique_blocks
        else candidates
    )
    return "\n".join(outline.blocks[block] for block in main_blocks), sum(
        is_recurring
    ) - (len(main_blocks) - len(unique_blocks))


def _remove_boilerplate(outline: Outline, blocks: list[int]) -> list[int]:
    """Filter out blocks that the markup labels as boilerplate or places outside a labelled article."""
    parents = {block: outline.parents[block] for block in blocks}
    # Some sites wrap the whole page in a form or similar element. The nested article then sets the baseline depth.
    depths = [
        parent.chrome_depth
        for parent in parents.values()
        if parent.article_rank or not parent.chrome_depth
    ]
    base_depth = min(depths, default=0)
    ranks = {
        block: parent.article_rank
        for block, parent in parents.items()
        if parent.chrome_depth == base_depth
    }
    best_rank = max(ranks.values(), default=0)
    return [block for block, rank in ranks.items() if rank == best_rank]


def _find_recurring_article_blocks(
    outline: Outline, unique_blocks: list[int], recurring_blocks: set[int]
) -> list[int]:
    """Return recurring blocks in the article's innermost container, skipping containers with no unique blocks."""
    containers = [tree for tree in outline.subtrees if tree.name not in _PROSE_TAGS]
    unique_counts = [
        bisect_left(unique_blocks, tree.end_block)
        - bisect_left(unique_blocks, tree.first_block)
        for tree in containers
    ]
    # Subtrees are listed in post-order, so the first that contains all unique blocks is the innermost.
    article = containers[unique_counts.index(len(unique_blocks))]
    article_range = (
        range(0)
        if article.name in ("body", "")
        else range(article.first_block, article.end_block)
    )
    in_template_container = _subtree_block_mask(
        outline,
        {tree.digest for tree, count in zip(containers, unique_counts) if not count},
    )
    return [
        block
        for block in recurring_blocks
        if block in article_range and not in_template_container[block]
    ]


def _subtree_block_mask(outline: Outline, digests: Container[int]) -> list[bool]:
    """Return a mask of the blocks that lie in a subtree whose hash is in ``digests``."""
    depth_deltas = [0] * (len(outline.blocks) + 1)
    for tree in outline.subtrees:
        if tree.digest in digests:
            depth_deltas[tree.first_block] += 1
            depth_deltas[tree.end_block] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
