"""Test exact duplicates, near-duplicates and connected components against brute-force results."""

import hashlib
import random
from fractions import Fraction
from itertools import combinations

import pytest

from streamgauge.llm import jaccard, queries, statements
from streamgauge.llm.components import connected_components
from streamgauge.llm.exact import drop_exact_duplicates, exact_duplicates
from streamgauge.llm.jaccard import jaccard_classes, jaccard_pairs
from streamgauge.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    components,
    create_corpus_df,
    random_words,
)
from tests.support import assert_matches_sql, create_df

LONG_TEXT = "long text " * 100_000
DUPLICATE_TEXTS = {
    5: "a b c",
    3: "abc",
    9: "a\tb\nc",
    4: "A b c",
    -1: None,
    7: "",
    8: " \n",
    10: "a\u00a0bc",
    11: LONG_TEXT + "x",
    12: LONG_TEXT + "y",
    13: LONG_TEXT + " x",
}


@pytest.mark.parametrize("hash_bits", [128, 0])
def test_groups_exact_duplicates_despite_hash_collisions(spark, hash_bits):
    groups_df = exact_duplicates(
        create_corpus_df(spark, DUPLICATE_TEXTS), hash_bits=hash_bits
    )
    actual = collect_by_id(groups_df, "keep_id", "group_size", "kept", "sha256")
    expected = {
        5: (5, 3, 9),
        4: (4,),
        8: (-1, 7, 8),
        10: (10,),
        13: (11, 13),
        12: (12,),
    }
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == {
        doc_id: (keep_id, len(group), doc_id == keep_id)
        for keep_id, group in expected.items()
        for doc_id in group
    }
    assert actual[9][3] == hashlib.sha256(b"abc").digest()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_corpus_df(spark, DUPLICATE_TEXTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "text", "hash") == {
        i: (DUPLICATE_TEXTS[i], "hash") for i in (4, 5, 8, 10, 12, 13)
    }


@pytest.mark.parametrize("order", [1, -1])
def test_deduplication_uses_longest_text_per_id(spark, order):
    rows = [
        ("a", 1),
        ("bcd", 1),
        (None, 1),
        ("b c d", 2),
        ("a", 3),
        ("e", 4),
        ("f g", 4),
    ]
    docs_df = create_df(spark, rows[::order], "text string, doc_id bigint")
    groups = collect_by_id(exact_duplicates(docs_df), "keep_id", "group_size")
    assert groups == {1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (4, 1)}
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "text") == {2: "b c d", 3: "a", 4: "f g"}


def build_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingles: dict, threshold: str) -> dict:
    return {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] & shingles[b]
        and Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= Fraction(threshold)
    }


def generate_near_duplicates() -> dict[int, str | None]:
    """Generate mutated text clusters, templated texts, tiny texts and a long near-duplicate pair."""
    rng = random.Random(1)
    texts = []
    for word_count, variant_count in [(60, 120), (25, 30), (200, 12), *[(40, 3)] * 10]:
        cluster = [random_words(rng, word_count)]
        for _ in range(variant_count):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = random_words(
                    rng, rng.randrange(3), 4
                )
            cluster.append(words)
        texts += cluster
    template = random_words(rng, 50)
    long_doc = random_words(rng, 20_000)
    texts += [template + random_words(rng, rng.randrange(12)) for _ in range(40)]
    texts += [random_words(rng, rng.randrange(1, 8), 2) for _ in range(40)]
    texts += [long_doc, long_doc[:19_000], long_doc[:9_000]]
    joined_texts = [
        *map(" ".join, texts),
        "ONE",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-50, 10_000), len(joined_texts)), joined_texts))


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8")])
def test_jaccard_classes_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 2000)
    texts = generate_near_duplicates()
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    roots = components(shingles, find_similar_pairs(shingles, threshold))
    result_df = jaccard_classes(create_corpus_df(spark, texts), width, float(threshold))
    assert collect_by_id(result_df, "n_shingles", "component_id") == {
        i: (len(shingles[i]), roots[i]) for i in shingles
    }


def test_jaccard_pairs_and_members_cover_each_edge_once(spark):
    # The last two documents have a Jaccard similarity of exactly 17 / 20, the threshold.
    boundary_words = [f"e{i}" for i in range(23)]
    texts = generate_near_duplicates() | {
        20_000: " ".join(boundary_words),
        20_001: " ".join(boundary_words[:20]),
    }
    shingles = {doc_id: build_shingles(text, 4) for doc_id, text in texts.items()}
    set_ids = {shingles[doc_id]: doc_id for doc_id in sorted(shingles, reverse=True)}
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in set_ids.items()}, "0.85"
    )
    pairs_df, members_df = jaccard_pairs(create_corpus_df(spark, texts), 4, 0.85)
    assert (20_000, 20_001) in expected
    assert sorted((row[:2], row.overlap) for row in pairs_df.collect()) == sorted(
        expected.items()
    )
    assert collect_by_id(members_df, "set_id") == {
        i: set_ids[s] for i, s in shingles.items() if s and set_ids[s] != i
    }


def test_connected_components_handles_chain_and_star_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("streamgauge.llm.components.LINKS_PER_TASK", 100)
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1400)),
        (7, 7),
        (5000, 5000),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = connected_components(
            create_df(spark, edges * 2, "a bigint, b bigint")
        )
    assert collect_by_id(result_df, "root", key="node") == {
        n: r for n, r in expected.items() if n != r
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, statements.EXACT_COPIES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact", "similar", "repeated"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)
