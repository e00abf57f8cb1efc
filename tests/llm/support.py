"""Small test corpora and shared brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block score ids offsets row hash start weight root rule host copies vector".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words \n",
    "naïve café\u00a0 déjà\u2003 vu , 東京 タワー 😀 👩‍👩‍👧 x\x00y \ufffd",
    "it's  they'll\n\n <|endoftext|>  <s> </s> <unk> <0x41> ▁mark ▁▁ a▁",
]


def create_corpus_df(spark, texts: dict[int, str | None]) -> DataFrame:
    """Create a corpus with conflicting columns, the first two rows duplicated and a null-ID row."""
    rows = list(texts.items())
    rows += [*rows[:2], (None, "a text without an id")] if rows else []
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect ``columns`` into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def read_column_by_key(data_dir: str, table: str, key: str, column: str) -> dict:
    """Read a Parquet table into a dict mapping ``key`` to ``column``."""
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key, column]
    ).to_pydict()
    return dict(zip(columns[key], columns[column]))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate ``count`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
