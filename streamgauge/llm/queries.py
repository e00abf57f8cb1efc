"""Queries that run each operator with production settings on a directory of Parquet tables.

Large outputs such as token ids and texts are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    element_at,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from streamgauge.llm.credentials import DETECTORS, find_secrets
from streamgauge.llm.embeddings import near_duplicate_vectors
from streamgauge.llm.exact import exact_duplicates
from streamgauge.llm.jaccard import jaccard_classes
from streamgauge.llm.mixing import plan_mixture, train_domain_classifier
from streamgauge.llm.pieces import round_trip
from streamgauge.llm.substrings import remove_repeated_passages
from streamgauge.llm.token_records import read_token_records, write_token_records
from streamgauge.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from streamgauge.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model
from streamgauge.sources.tables import table_path
from streamgauge.storage import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def plan_language_mixture(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan the mixture by language, using ``lang`` as ground truth only for labelled documents."""
    domain_labels = docs.select("doc_id", col("lang").alias("domain")).join(
        labels, "doc_id", "semi"
    )
    classifier = train_domain_classifier(docs, domain_labels, list(LANGUAGE_WEIGHTS))
    return plan_mixture(docs, classifier, LANGUAGE_WEIGHTS)


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 20% holdout set."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def language_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies in the target mixture."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return plan_language_mixture(docs, labels)


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write binary token records and read back each document's offset, token count and checksum."""
    output_dir = create_scratch_folder(spark, "token-records")
    write_token_records(
        read_table(spark, sf_dir, "documents"), output_dir, BYTE_TOKENIZER, end_id=0
    )
    return read_token_records(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        _packed_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the high-confidence ones.

    A high-confidence span covers the full match, so for an assignment it starts at the name.
    """
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        start = when(span.kind.isin(*strong_kinds), span.match_start).otherwise(
            span.start
        )
        rank = array_position(lit([detector.kind for detector in DETECTORS]), span.kind)
        return struct(
            start, rank, concat_ws(":", span.kind, start, span.end).alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_classes(
        read_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the bytes covered."""
    source_bytes = element_at("offsets", -1) - element_at("offsets", 1)
    return round_trip(read_table(spark, sf_dir, "documents"), PIECE_MODEL).select(
        "doc_id",
        _packed_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        source_bytes.cast("bigint").alias("source_bytes"),
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page by the URL rules, falling back to a model trained on ``labelled_urls``."""
    verdicts_df = filter_urls(pages, train_url_model(labelled_urls), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "score")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster at a cosine similarity of 0.9 or more."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    groups_df = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier; return word counts and a digest of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=20
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _packed_count(column: str) -> Column:
    return (length(column) / 4).cast("bigint")
