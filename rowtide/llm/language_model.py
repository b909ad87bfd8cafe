"""Score documents with a byte-level PPM model trained on the corpus and a word-unigram baseline."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    struct,
    zeroifnull,
)

from rowtide.llm.arrays import RaggedArray
from rowtide.llm.ppm import PPM
from rowtide.llm.texts import configure_for_texts, hash_words
from rowtide.llm.unit_sums import WeightTable, count_units, sum_weights
from rowtide.storage.workspace import stage, staged_result

_END_TOKEN = 0


@staged_result
def score_documents(
    documents: DataFrame,
    held_out: Column,
    model: PPM = PPM(),
    max_broadcast: int = 1_000_000,
) -> DataFrame:
    """Train on the ``documents`` (doc_id, text) that are not ``held_out``, then score all documents.

    Each text is tokenized into words, with A-Z lowercased, followed by an end token. Null text is
    treated as empty. Returns one row per input row with ``doc_id, held_out`` and:

    - ``n_tokens``, the document's token count, of which ``n_known`` are in the training vocabulary;
    - ``train_tokens``, the total number of training tokens;
    - ``base_score``, the log10 probability under a word-unigram model with add-0.5 smoothing;
    - ``score``, the log10 probability under the PPM model. Its negative is the code length in digits.

    Rows where ``held_out`` is null are used for training, and rows are not deduplicated. Words are
    identified by 64-bit hashes. At most ``max_broadcast`` entries per model are broadcast; the rest
    are joined, with the same result.
    """
    configure_for_texts(documents.sparkSession)
    held_out = coalesce(held_out, lit(False))
    word_counts = count_units(documents, _tokenize, ~held_out)
    n_train_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum("n_training")), count_if(col("n_training") > 0)
    ).first()
    word_weights = word_counts.select(
        "key",
        "n_uses",
        lit(1.0).alias("n_tokens"),
        (col("n_training") > 0).cast("double").alias("n_known"),
        log10(
            (col("n_training") + 0.5) / (n_train_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
    )
    ngram_weights = stage(
        model.log_probabilities(count_units(documents, model.grams, ~held_out))
    )
    weight_tables = {
        "words": WeightTable(_tokenize, word_weights),
        "grams": WeightTable(model.grams, ngram_weights),
    }
    return sum_weights(
        documents,
        struct("doc_id", held_out.alias("held_out")),
        weight_tables,
        max_broadcast,
    ).select(
        "carried.*",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    word_hashes = hash_words(pc.ascii_lower(texts))
    return RaggedArray.of_sizes(
        np.insert(
            word_hashes.values.view(np.int64), word_hashes.bounds[1:], _END_TOKEN
        ),
        word_hashes.sizes + 1,
    )
