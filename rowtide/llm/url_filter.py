"""Classify URLs from lexical features using gradient-boosted trees.

Rules and manual labels cover only part of a crawl. A model is trained on those URLs and classifies
the rest. All features are Spark expressions, and the model is trained with Spark ML.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    log,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    when,
    xxhash64,
)

from rowtide.functions.columns import let
from rowtide.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host,
    longest_matching_rule,
    extract_path,
    extract_query,
)
from rowtide.scaling.joins import lookup_join
from rowtide.storage.workspace import stage

# Pseudo-count used to smooth each suffix's block rate toward the global rate.
_PRIOR_LABELS = 5


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters and decision threshold for the gradient-boosted trees."""

    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    # Maximum number of labelled URLs to train on. Larger inputs are sampled by hash.
    max_training_rows: int = 50_000
    block_from: float = 0.5


def filter_urls(
    urls: DataFrame,
    rules: Sequence[Rule] = (),
    blocked: Column | None = None,
    id_column: str = "page_id",
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Classify each row's ``url`` and return its id plus ``host, path, rule, verdict, block_probability, url``.

    The longest matching rule takes precedence, with the model as fallback. The model is trained on URLs
    that match a rule or have a label in the boolean column ``blocked``. With only one class it always
    predicts that class; with no labels it predicts allow. A null URL, or one without ``://``, has an
    empty host and path and is classified like any other. All rows are returned, including duplicates.
    """
    manual_label = lit(None).cast("boolean") if blocked is None else blocked
    parsed = (
        urls.select(col(id_column).alias("id"), "url", manual_label.alias("known"))
        .withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", longest_matching_rule(rules, col("host"), col("path")))
    )
    parsed = parsed.withColumns(
        {
            "label": coalesce(col("rule.verdict") == BLOCK, "known").cast("double"),
            "fold": pmod(xxhash64("url"), lit(2)).cast("int"),
            "features": array(
                *(feature.cast("double") for feature in lexical_features().values())
            ),
            **_suffix_columns(),
        }
    )
    featurized = stage(_with_suffix_statistics(stage(parsed)))
    model_verdict = when(
        col("block_probability") >= boosting.block_from, BLOCK
    ).otherwise(ALLOW)
    return _with_block_probability(featurized, boosting).select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.pattern").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "block_probability",
        "url",
    )


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on a row's ``url``, ``host`` and ``path``."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = extract_query("url")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)), lit(0.0), add_term
    )


def _suffix_columns() -> dict[str, Column]:
    """Return the host and path suffixes to aggregate by. ``section`` is the top-level domain plus the first directory."""
    top_domain = substring_index("host", ".", -1)
    return {
        "top_domain": top_domain,
        "domain": substring_index("host", ".", -2),
        "section": concat(top_domain, regexp_extract("path", "^/[^/]*/", 0)),
        "extension": regexp_extract("path", r"\.[A-Za-z0-9]{1,8}\z", 0),
    }


def _with_suffix_statistics(parsed: DataFrame) -> DataFrame:
    """Append each suffix's log frequency across all URLs and its smoothed block rate to ``features``.

    Block rates are computed out of fold, so a URL's own label does not leak into its features.
    """
    suffix_types = list(_suffix_columns())
    prior = parsed.agg(avg("label")).first()[0] or 0.0

    def block_rate(fold: int) -> Column:
        label = when(col("fold") == fold, col("label"))
        return (count_if(label == 1) + _PRIOR_LABELS * prior) / (
            count(label) + _PRIOR_LABELS
        )

    statistics = stage(
        parsed.unpivot(["fold", "label"], suffix_types, "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(
            log(count("*")).alias("commonness"),
            array(block_rate(1), block_rate(0)).alias("rates"),
        )
    )
    extended_features = concat("features", array("commonness", get("rates", "fold")))
    enriched = parsed
    for suffix_type in suffix_types:
        suffix_stats = statistics.where(col("kind") == suffix_type).select(
            col("suffix").alias(suffix_type), "commonness", "rates"
        )
        enriched = lookup_join(
            enriched, suffix_stats, [suffix_type], spread_by="id", keys_like=parsed
        )
        enriched = enriched.withColumn("features", extended_features).drop(
            suffix_type, "commonness", "rates"
        )
    return enriched


def _with_block_probability(
    featurized: DataFrame, boosting: BoostingConfig
) -> DataFrame:
    labelled = featurized.where("label IS NOT NULL").select(
        xxhash64("url", "id").alias("draw"), "features", "label"
    )
    sample = stage(
        labelled.orderBy(*labelled.columns).limit(boosting.max_training_rows)
    )
    block_rate = sample.agg(avg("label")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return featurized.withColumn("block_probability", lit(block_rate))
    model = GBTClassifier(
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate,
        seed=0,
    ).fit(sample.withColumn("features", array_to_vector("features")))
    predictions = model.transform(
        featurized.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn(
        "block_probability", vector_to_array("probability")[1]
    )
