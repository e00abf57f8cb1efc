"""Test near-duplicate vector detection against brute-force pairwise comparison."""

import math

import numpy as np

from streamgauge.llm import embeddings, queries
from streamgauge.llm.embeddings import near_duplicate_vectors
from tests.llm.support import (
    collect_by_id,
    components,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import create_df


def collect_vector_links(spark, rows: list) -> dict:
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    return collect_by_id(
        near_duplicate_vectors(vectors_df),
        "n_links",
        "component_id",
        "kept",
        key="vec_id",
    )


def compute_brute_force_links(vectors: np.ndarray) -> dict:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = components(range(len(normalized)), np.argwhere(adjacency).tolist())
    return {i: (adjacency[i].sum(), root, root == i) for i, root in roots.items()}


def random_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, generate a random vector with exactly the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    above = random_vectors_at_cosine(rng, base[:1500], 0.900001)
    below = random_vectors_at_cosine(rng, base[1500:], 0.899999)
    vectors = np.vstack([base, above, below])
    expected = compute_brute_force_links(vectors)
    actual = collect_vector_links(spark, list(enumerate(vectors.tolist())))
    assert all(actual[i][0] <= expected[i][0] for i in expected)
    assert sum(row[0] for row in actual.values()) >= 0.97 * sum(
        row[0] for row in expected.values()
    )


def test_dense_cluster_with_duplicates_matches_brute_force_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.03 * rng.normal(size=(150, 16))
    vectors = np.vstack(
        [cluster, cluster[:20], 3 * cluster[:5], rng.normal(size=(200, 16))]
    )
    vectors = rng.permutation(vectors)
    assert collect_vector_links(
        spark, list(enumerate(vectors.tolist()))
    ) == compute_brute_force_links(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
    ]
    rows += [(4, [1.0, 1.0, 0.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    singletons = {vec_id: (0, vec_id, True) for vec_id in [4, *range(10, 22)]}
    assert (
        collect_vector_links(spark, rows)
        == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_vector_links(spark, []) == {}


def test_query_matches_brute_force(spark, small_dir):
    vectors = read_column_by_key(small_dir, "embeddings", "vec_id", "embedding")
    ids = sorted(vectors)
    expected = compute_brute_force_links(np.array([vectors[vec_id] for vec_id in ids]))
    actual = collect_by_id(
        queries.similar_vectors(spark, small_dir), "n_links", "kept", key="vec_id"
    )
    assert actual == {
        ids[i]: (n_links, is_kept) for i, (n_links, _, is_kept) in expected.items()
    }
