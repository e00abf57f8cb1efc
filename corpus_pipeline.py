"""Training corpus pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` table. Every stage except the last preserves its input columns. Null text is treated
as an empty string, and every stage supports empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from streamgauge.llm.exact import drop_exact_duplicates
from streamgauge.llm.frames import store
from streamgauge.llm.jaccard import drop_near_duplicates
from streamgauge.llm.mixing import sample_mixture
from streamgauge.llm.pieces import encode_pieces
from streamgauge.llm.queries import (
    PIECE_MODEL,
    plan_language_mixture,
    read_table,
    train_toxicity_with_holdout,
)
from streamgauge.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, scoring each row independently with a model trained on the labels."""
    return drop_toxic(
        docs, train_toxicity_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Also drop duplicate rows and rows with no id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the language weights, targeting the same total word count."""
    return sample_mixture(
        docs, plan_language_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece; return ``doc_id``, ``n_tokens``, ``ids`` and byte ``offsets``."""
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encode_pieces(docs, PIECE_MODEL).select("doc_id", n_tokens, "ids", "offsets")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_languages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
