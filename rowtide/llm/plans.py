"""Jobs that run the LLM data operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains these Parquet tables:

- ``documents`` (doc_id, text, ...) and ``labels`` (doc_id, toxic) for a subset of them
- ``benchmark`` (item_id, text), the evaluation items that must be excluded from training
- ``pages`` (page_id, url, html)
- ``embeddings`` (vec_id, embedding)
- ``conversations`` (conv_id, turn, role, text)
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rowtide.llm.chat import expand_prefix_targets
from rowtide.llm.decontamination import find_leaks
from rowtide.llm.language_model import score_documents
from rowtide.llm.near_duplicates import MatchConfig, near_duplicates
from rowtide.llm.neighbours import nearest_neighbours
from rowtide.llm.packing import pack_along_curve
from rowtide.llm.site_templates import extract_main_text
from rowtide.llm.token_counts import count_tokens
from rowtide.llm.toxicity import train_toxicity
from rowtide.llm.url_filter import filter_urls
from rowtide.llm.urls import ALLOW, BLOCK, Rule
from rowtide.sources.dataset import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fine-tuning example per assistant turn, with the loss computed on that reply only."""
    return expand_prefix_targets(load_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rule-matched pages."""
    return filter_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each embedding whose id is a multiple of 20."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus. Low-quality text scores low."""
    return score_documents(
        load_table(spark, data_dir, "documents"), held_out=_in_fold(1, of=5)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 2,048-token context window."""
    counts = count_tokens(load_table(spark, data_dir, "documents"), TOKENIZER_FILE)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigram similarity and flag the one to keep in each group."""
    return near_duplicates(
        load_table(spark, data_dir, "documents"), MatchConfig(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_along_curve(
        load_table(spark, data_dir, "documents"),
        TOKENIZER_FILE,
        END_ID,
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing an exact or fuzzy match of a benchmark item, with the item and edit distance."""
    return find_leaks(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    return extract_main_text(load_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 25% of the labels to measure accuracy."""
    documents = load_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_toxicity(
        documents, load_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document's id hashes (CRC32) to the given fold. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
