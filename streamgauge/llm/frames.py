"""DataFrame helpers shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from streamgauge import storage
from streamgauge.llm.arrays import text_slices
from streamgauge.session import register_package_by_value, session_settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` from rows with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def deduplicate_by_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the row with the longest text for each ``doc_id``.

    Ties are broken by text hash, so the chosen text is deterministic across passes and task retries.
    """
    rank = struct(length(sanitize_text()), xxhash64(sanitize_text()))
    ranked = docs.select("doc_id", rank.alias("rank"), struct(*columns).alias("row"))
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``ids``, keeping the row with the longest text per ``doc_id`` unchanged."""
    return deduplicate_by_id(
        docs.join(ids.select("doc_id"), "doc_id", "left_semi"), docs["*"]
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, so downstream reads can prune columns."""
    spark = rows.sparkSession
    path = f"{storage.create_scratch_folder(spark, label)}/rows"
    # This job's shuffle files are never reused. Without eager cleanup, Spark keeps them until GC.
    with session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def summarize(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back even when keys are skewed.

    Also grouping by the key hash makes the output partitioning differ from what the join requires.
    This forces a separate shuffle on both sides, which adaptive query execution (AQE) needs in
    order to split skewed partitions.
    """
    grouped = rows.groupBy(F.hash(*keys).alias("_key_hash"), *keys)
    return grouped.agg(*aggregates).drop("_key_hash").hint("merge")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each row to its group's aggregates.

    Unlike a window function, this does not force a whole group into a single partition.
    """
    return rows.join(summarize(rows, keys, *aggregates), list(keys))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based pseudo-random number in [0, 1), deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def bounded_sample(
    rows: DataFrame, limit: int, key_col: str, label_col: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key_col``.

    If given, ``label_col`` stratifies the sample evenly. It must be non-null and low-cardinality.
    """
    stratum = col(label_col) if label_col else lit(True)
    stratum_sizes = rows.groupBy(stratum.alias("stratum")).count().collect()
    fraction = lit(0.0)
    for value, size in stratum_sizes:
        fraction = when(stratum == value, limit / len(stratum_sizes) / size).otherwise(
            fraction
        )
    # Downsample first so that each task does not send ``limit`` rows to the global limit.
    return (
        rows.filter(uniform(0, key_col) < fraction)
        .orderBy(uniform(1, key_col))
        .limit(limit)
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of at most ``limit`` labelled documents.

    The sampled labels are broadcast to avoid shuffling ``docs``.
    """
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    sampled_labels = broadcast(bounded_sample(valid_labels, limit, "doc_id", "label"))
    return texts_with_id(docs).join(sampled_labels, "doc_id").select("text", "label")


def text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
):
    """Create an Arrow UDF that processes text in chunks of a few MB.

    ``make_transform`` is called once per task and returns the function to apply to each chunk.
    """
    register_package_by_value()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for row_slice in text_slices(batch):
                yield transform(batch[row_slice])

    return arrow_udf(apply, return_type)
