"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of tables described in
:mod:`rowtide.llm.plans`. Filter stages return the retained rows unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.near_duplicates import drop_near_duplicates
from rowtide.llm.packing import pack_along_curve
from rowtide.llm.plans import (
    END_ID,
    SEQUENCE_LENGTH,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
)
from rowtide.llm.toxicity import train_toxicity
from rowtide.sources.dataset import load_table
from rowtide.storage.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled subset of ``docs``."""
    model = train_toxicity(docs, load_table(spark, sf_dir, "labels"))
    return docs.where(model.score(spark) < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of fixed-length sequences, keeping similar ones adjacent."""
    return pack_along_curve(docs, TOKENIZER_FILE, END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
