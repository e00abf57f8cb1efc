"""Exact document deduplication using a 128-bit hash, verified by byte-for-byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from streamgauge.llm.frames import (
    texts_with_id,
    keep_documents,
    deduplicate_by_id,
    store,
    with_group_aggregates,
)


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    hash_bits: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for each document.

    Documents are duplicates if their normalized texts match; ``sha256`` is the digest of that text.
    Each group keeps the longest original text, breaking ties by smallest id. Null, empty and blank
    texts form one group. Rows are deduplicated by ``doc_id``, keeping the longest text.

    Documents are grouped by the first ``hash_bits`` bits of the digest without shuffling any text.
    Only those that share a hash are then regrouped by content, so collisions cause no false matches.
    """
    texts = texts_with_id(docs)
    content = normalize(col("text")).cast("binary")
    digest = unhex(sha2(content, 256))
    digests = deduplicate_by_id(
        texts, "doc_id", length("text").alias("length"), digest.alias("sha256")
    )
    hashed = store(digests, "text-digests").withColumn(
        "hash", substring("sha256", 1, hash_bits // 8)
    )
    hash_groups = store(
        with_group_aggregates(hashed, ["hash"], count("*").alias("sharing")),
        "hash-groups",
    )

    candidates = hash_groups.filter(col("sharing") > 1).join(texts, "doc_id")
    candidates = deduplicate_by_id(
        candidates, *hashed.columns, content.alias("content")
    )
    candidates = store(candidates, "shared-hashes")
    keep_id = F.min(struct(-col("length"), "doc_id"))["doc_id"]
    verified = with_group_aggregates(
        candidates,
        ["hash", "content"],
        keep_id.alias("keep_id"),
        count("*").alias("group_size"),
    )
    singletons = hash_groups.filter(col("sharing") == 1).withColumns(
        {"keep_id": col("doc_id"), "group_size": col("sharing")}
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", is_kept, "sha256"]
    return singletons.select(*columns).union(verified.select(*columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of exact duplicates, with its columns unchanged."""
    return keep_documents(docs, exact_duplicates(docs).filter("kept"))
