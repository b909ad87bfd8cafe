"""Toxicity scoring with a sparse logistic regression trained by FTRL-proximal.

Features are hashed unigrams, bigrams and skip-grams. Spark counts them per class and selects the
discriminative ones. FTRL (McMahan et al., "Ad click prediction: a view from the trenches", 2013)
then uses per-feature learning rates, and its L1 penalty sets most weights to exactly zero. The
resulting model is a few kilobytes and is broadcast to score a corpus in one scan.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    when,
    xxhash64,
)

from rowtide.functions.columns import ColumnOrName
from rowtide.llm.arrays import RaggedArray, combine_hashes, find
from rowtide.llm.texts import (
    configure_for_texts,
    normalize_case_and_punctuation,
    text_udf,
    hash_words,
)
from rowtide.storage.workspace import stage, temporary_stages

_FEATURE_BITS = 44
_PREFILTER_MASK = 2**22 - 1
# Distances between the words of a pair: 1 gives a bigram, and larger values give skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
_MINIBATCH_SIZE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and FTRL hyperparameters."""

    # Maximum number of labelled documents. Larger inputs are sampled by a hash of the document id.
    max_rows: int = 40_000
    # Maximum model size. If more features qualify, those with the highest G statistic are kept.
    max_features: int = 200_000
    # Minimum G statistic for a feature to be selected.
    min_evidence: float = 10.0
    # The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 0.2
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 1.0
    epochs: int = 10


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, their nonzero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the intercept alone."""
        configure_for_texts(spark)
        model_bc = spark.sparkContext.broadcast((self.features, self.weights))
        intercept = self.intercept

        def init_task():
            features, weights = model_bc.value
            lookup_features = _make_feature_lookup(features)

            def score_batch(texts: pa.Array) -> pa.Array:
                indices = lookup_features(texts)
                return pa.array(
                    _sigmoid(
                        intercept + indices.with_values(weights[indices.values]).sums()
                    )
                )

            return score_batch

        return text_udf(init_task, "double")(text)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    Documents without an id or a label are ignored. Texts are deduplicated, and conflicting labels resolve
    to toxic. If an id has several texts, the first in sort order is used. With no toxic examples, every
    score is near 0. The model does not depend on row order or partitioning.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_rows
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with temporary_stages(configure_for_texts(documents.sparkSession)):
        unique_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
            F.min("text").alias("text")
        )
        examples = stage(
            unique_docs.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
            )
        )
        features, scales = _select_features(examples, config)
        train_data = examples.select(
            "doc_id", "toxic", _feature_indices(examples, features).alias("found")
        )
        train_data = train_data.toArrow().sort_by("doc_id")
    feature_indices = RaggedArray.of_lists(train_data["found"].combine_chunks())
    weights, intercept = fit_ftrl(
        feature_indices, scales, train_data["toxic"].to_numpy(), config
    )
    return ToxicityModel(
        features[weights != 0], (weights * scales)[weights != 0], intercept
    )


def fit_ftrl(
    examples: RaggedArray,
    scales: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept with FTRL-proximal. Examples list feature indices; ``scales`` holds the values."""
    if not labels.any():
        return np.zeros(len(scales)), -np.log(len(labels) + 100.0)
    # The intercept is initialized to the prior log odds and learned as an extra feature with no L1 penalty.
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    bias_index = len(scales)
    examples = RaggedArray.of_sizes(
        np.insert(examples.values, examples.bounds[1:], bias_index), examples.sizes + 1
    )
    scales = np.append(scales, 1.0)
    l1 = np.append(np.full(bias_index, config.l1), 0.0)
    z = np.zeros(bias_index + 1)
    grad_sq_sum = np.zeros(bias_index + 1)

    def compute_weights(active: np.ndarray) -> np.ndarray:
        thresholded = np.maximum(np.abs(z[active]) - l1[active], 0)
        denominator = (
            config.beta + np.sqrt(grad_sq_sum[active])
        ) / config.alpha + config.l2
        return -np.sign(z[active]) * thresholded / denominator

    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(config.epochs)])
    for start, end in pairwise([*range(0, len(order), _MINIBATCH_SIZE), len(order)]):
        batch = examples.take(order[start:end])
        active, inverse = np.unique(batch.values, return_inverse=True)
        weights = compute_weights(active)
        margins = prior + batch.with_values((weights * scales[active])[inverse]).sums()
        errors = _sigmoid(margins) - labels[order[start:end]]
        gradient = np.bincount(inverse, errors[batch.owners()]) * scales[active]
        sigma = (
            np.sqrt(grad_sq_sum[active] + gradient**2) - np.sqrt(grad_sq_sum[active])
        ) / config.alpha
        z[active] += gradient - sigma * weights
        grad_sq_sum[active] += gradient**2
    weights = compute_weights(np.arange(bias_index + 1))
    return weights[:-1], float(prior + weights[-1])


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with the toxic class and the log ratio of their rates in the two classes.

    The log ratio is used as the feature's value (Wang and Manning, "Baselines and bigrams", 2012), so that
    a few discriminative words outweigh the thousands of neutral ones in a long text.
    """
    n_toxic, n_clean = examples.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    occurrences = examples.select(
        "toxic", explode(_candidate_features(examples)).alias("feature")
    )
    counts = occurrences.groupBy("feature").agg(
        F.sum("toxic").alias("in_toxic"), count("*").alias("in_all")
    )
    toxic_freq = col("in_toxic")
    total_freq = col("in_all")
    clean_freq = total_freq - toxic_freq
    rate = total_freq / max(n_toxic + n_clean, 1)

    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
        for freq, class_size in ((toxic_freq, n_toxic), (clean_freq, n_clean))
        for observed, expected in (
            (freq, class_size * rate),
            (class_size - freq, class_size * (1 - rate)),
        )
    )
    ratio = ((toxic_freq + 0.5) / (n_toxic + 1)) / ((clean_freq + 0.5) / (n_clean + 1))
    feature_stats = counts.where(toxic_freq > 1).select(
        "feature", g_statistic.alias("evidence"), ratio.alias("ratio")
    )
    significant = feature_stats.where(
        (col("evidence") >= config.min_evidence) & (col("ratio") > 1)
    )
    selected = (
        significant.orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), np.log(selected["ratio"].to_numpy())


def _candidate_features(examples: DataFrame) -> Column:
    """Return each text's features found in multiple toxic texts, plus false positives of the fixed-size prefilter."""
    features_udf = text_udf(lambda: _extract_features, "array<bigint>")
    toxic_counts = (
        examples.where("toxic = 1")
        .select(explode(features_udf("text")).alias("feature"))
        .groupBy("feature")
        .count()
    )
    slots = toxic_counts.where("count > 1").select(
        col("feature").bitwiseAND(_PREFILTER_MASK).cast("int").alias("slot")
    )
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[slots.distinct().toArrow()["slot"].to_numpy()] = True
    prefilter_bc = examples.sparkSession.sparkContext.broadcast(prefilter)

    def extract_candidates(texts: pa.Array) -> pa.Array:
        row_indices, hashes = _hash_ngrams(texts)
        is_candidate = prefilter_bc.value[hashes & _PREFILTER_MASK]
        return _deduplicate_per_row(
            row_indices[is_candidate], hashes[is_candidate], len(texts)
        ).to_lists()

    return text_udf(lambda: extract_candidates, "array<bigint>")("text")


def _feature_indices(examples: DataFrame, features: np.ndarray) -> Column:
    features_bc = examples.sparkSession.sparkContext.broadcast(features)

    def init_task():
        lookup_features = _make_feature_lookup(features_bc.value)
        return lambda texts: lookup_features(texts).to_lists()

    return text_udf(init_task, "array<int>")("text")


def _make_feature_lookup(features: np.ndarray) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that maps each text to the indices of its features in the sorted ``features`` array."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[features & _PREFILTER_MASK] = True
    one_based_indices = np.arange(1, len(features) + 1, dtype=np.int32)

    def lookup_features(texts: pa.Array) -> RaggedArray:
        row_indices, hashes = _hash_ngrams(texts)
        is_candidate = prefilter[hashes & _PREFILTER_MASK]
        candidates = _deduplicate_per_row(
            row_indices[is_candidate], hashes[is_candidate], len(texts)
        )
        positions = find(features, one_based_indices, candidates.values)
        return candidates.with_values(positions - 1).where(positions > 0)

    return lookup_features


def _extract_features(texts: pa.Array) -> pa.Array:
    return _deduplicate_per_row(*_hash_ngrams(texts), len(texts)).to_lists()


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every unigram, bigram and skip-gram in a batch."""
    words = hash_words(normalize_case_and_punctuation(texts))
    word_rows = words.owners()
    row_indices, hashes = [word_rows], [words.values]
    for distance in _PAIR_DISTANCES:
        same_text = word_rows[:-distance] == word_rows[distance:]
        row_indices.append(word_rows[distance:][same_text])
        hashes.append(
            combine_hashes(
                words.values[:-distance] + distance, words.values[distance:]
            )[same_text]
        )
    return np.concatenate(row_indices), (
        np.concatenate(hashes) >> (64 - _FEATURE_BITS)
    ).view(np.int64)


def _deduplicate_per_row(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> RaggedArray:
    pairs = np.sort(row_indices << _FEATURE_BITS | hashes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return RaggedArray.of_sizes(
        pairs & (2**_FEATURE_BITS - 1),
        np.bincount(pairs >> _FEATURE_BITS, minlength=n_rows),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
