"""Tests for the string kernel and the toxicity model. All insults are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from streamgauge.llm import queries
from streamgauge.llm.string_kernel import DECAY, SUBSEQUENCE_LENGTH, MAX_SKIPPED, kernel
from streamgauge.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    read_column_by_key,
)
from tests.support import create_df, to_row_multiset

INSULTS = ["nincompoop", "dimwit", "blockhead"]
BENIGN_WORDS = """you are such a the kind friend neighbour with income block ahead dim light and witty
    company today what my this helpful person head compose one two words""".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = {}
    for doc_id in range(120):
        words = rng.choices(BENIGN_WORDS, k=8) + rng.choices(INSULTS, k=doc_id % 2)
        sentences[doc_id] = " ".join(rng.sample(words, len(words)))
    labels = [(doc_id, doc_id % 2) for doc_id in sentences] + [
        (200, 1),
        (201, None),
        (None, 1),
    ]
    docs_df = create_corpus_df(
        spark, sentences | {0: "ha" * 100_000, 200: None, 201: "friend"}
    )
    return train_toxicity(docs_df, create_df(spark, labels, "doc_id bigint, toxic int"))


def test_kernel_sums_over_shared_subsequences():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (
                skipped := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPPED:
                weights[tuple(padded[index] for index in indices)] += DECAY**skipped
        return weights

    def dot_product(left: str, right: str) -> float:
        left_features = extract_features(left)
        right_features = extract_features(right)
        return sum(left_features[key] * right_features[key] for key in left_features)

    def cosine_similarity(left: str, right: str) -> float:
        return (
            dot_product(left, right)
            / max(1, dot_product(left, left) * dot_product(right, right)) ** 0.5
        )

    words = ["dimwit", "dimxwit", "witdim", "hahaha", "é", "ab", "größe", "größte"]
    expected = [[cosine_similarity(left, right) for right in words] for left in words]
    assert np.allclose(kernel(words, words), expected, atol=1e-6)


def test_detects_insults_with_gaps_and_inserted_characters(spark, model):
    insults = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dimxwit",
        "ninncompooop",
        "block*head",
    ]
    texts = [
        f"you are such {word} today"
        for word in [*insults, "headline", "dimension", "zebra"]
    ]
    texts.append("kind friend " * 200_000 + "dimwit")
    scored_df = score_toxicity(create_corpus_df(spark, dict(enumerate(texts))), model)
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    assert [predictions[doc_id] for doc_id in range(len(texts))] == [1] * 6 + [
        0
    ] * 3 + [1]


def test_drop_toxic_keeps_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = create_corpus_df(
        spark, dict(enumerate([*EDGE_CASE_TEXTS, "dimw" * 50_000, "dimwit"]))
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_row_multiset(filtered_df) == to_row_multiset(
        docs_df.filter("text IS DISTINCT FROM 'dimwit'")
    )
    assert all(0 < row.score < 1 for row in score_toxicity(docs_df, model).collect())


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    results = collect_by_id(
        queries.toxicity_scores(spark, medium_dir), "held_out", "predicted"
    )
    assert (
        results.keys()
        == read_column_by_key(medium_dir, "documents", "doc_id", "lang").keys()
    )
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "toxic")
    confusion = Counter(
        (toxic, results[i][1]) for i, toxic in labels.items() if results[i][0]
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )
