"""Tests for domain posteriors, sampling rate fitting and mixture sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from streamgauge.llm import queries
from streamgauge.llm.mixing import (
    sample_mixture,
    fit_rates,
    plan_mixture,
    train_domain_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    read_column_by_key,
    split_words,
)
from tests.support import create_df, to_row_multiset

POSTERIORS_SCHEMA = "doc_id bigint, n_tokens bigint, posterior array<double>"
LABELS_SCHEMA = "doc_id bigint, domain string"


def compute_expected_tokens(rows: list) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)


def test_soft_assignments_meet_targets_with_some_rates_clipped_to_zero(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([1, 0.5, 0.3], 300)
    posteriors_df = create_df(
        spark,
        list(zip(range(300), token_counts.tolist(), posteriors.tolist())),
        POSTERIORS_SCHEMA,
    )
    rows = fit_rates(posteriors_df, [3, 3, 4], budget=50_000).collect()
    assert compute_expected_tokens(rows) == pytest.approx(
        [15_000, 15_000, 20_000], rel=1e-4
    )
    assert min(row.rate for row in rows) == 0 and max(row.rate for row in rows) <= 4


def test_infeasible_target_is_approximated_within_rate_bounds(spark):
    posteriors_df = create_df(
        spark, [(1, 990, [1.0, 0.0]), (2, 10, [0.0, 1.0])], POSTERIORS_SCHEMA
    )
    assert collect_by_id(
        fit_rates(posteriors_df, [1, 1], max_rate=3), "rate"
    ) == pytest.approx({1: 50 / 99, 2: 3})


def test_unlabelled_documents_are_classified_and_sampled_to_target_weights(spark):
    rng = random.Random(0)
    alphabets = {"common": "abcde", "rare": "vwxyz"}
    domains = {doc_id: "rare" if doc_id % 5 == 0 else "common" for doc_id in range(400)}
    texts = {
        doc_id: " ".join(
            "".join(rng.choices(alphabets[domain], k=4)) for _ in range(30)
        )
        for doc_id, domain in domains.items()
    }
    texts |= dict(enumerate([*EDGE_CASE_TEXTS, "abcde" * 500_000], 1000))
    docs_df = create_corpus_df(spark, texts)
    labels_df = create_df(
        spark, [*list(domains.items())[:60], (1001, None), (61, "other")], LABELS_SCHEMA
    )
    classifier = train_domain_classifier(docs_df, labels_df, [*alphabets, "unseen"])
    plan_df = plan_mixture(docs_df, classifier, {"common": 1, "rare": 1, "unseen": 1})
    rows = {row.doc_id: row for row in plan_df.collect()}

    assert collect_by_id(plan_df, "n_tokens") == {
        i: len(split_words(text)) for i, text in texts.items()
    }
    assert {doc_id: rows[doc_id].domain for doc_id in domains} == domains
    assert (rows[1000].posterior, rows[1000].domain) == ([0.5, 0.5], "common")
    sampled_df = sample_mixture(docs_df, plan_df)
    assert sampled_df.columns == docs_df.columns
    assert to_row_multiset(sampled_df, "doc_id") == Counter(
        {(i,): row.copies for i, row in rows.items()}
    )
    assert 185 <= sum(rows[i].copies for i in domains if domains[i] == "rare") <= 215


def test_samples_each_document_once_without_labels(spark):
    docs_df = create_corpus_df(spark, {1: "some text", 2: None})
    plan_df = plan_mixture(
        docs_df,
        train_domain_classifier(docs_df, create_df(spark, [], LABELS_SCHEMA), ["a"]),
        {},
    )
    assert collect_by_id(plan_df, "domain", "rate", "copies") == dict.fromkeys(
        [1, 2], (None, 1.0, 1)
    )


def test_token_counts_and_sampling_use_longest_text_per_id(spark):
    docs_df = create_df(
        spark, [("a b c", 1), ("longest", 1), (None, 1)], "text string, doc_id bigint"
    )
    plan_df = plan_mixture(
        docs_df,
        train_domain_classifier(docs_df, create_df(spark, [], LABELS_SCHEMA), ["a"]),
        {},
    )
    assert collect_by_id(plan_df, "n_tokens") == {1: 1}
    assert sample_mixture(docs_df, plan_df).collect() == [("longest", 1)]


def test_query_classifies_languages_and_meets_target_weights(spark, medium_dir):
    rows = queries.language_mixture(spark, medium_dir).collect()
    languages = read_column_by_key(medium_dir, "documents", "doc_id", "lang")
    unlabelled_ids = (
        languages.keys()
        - read_column_by_key(medium_dir, "labels", "doc_id", "toxic").keys()
    )
    is_correct = [
        row.domain == languages[row.doc_id]
        for row in rows
        if row.doc_id in unlabelled_ids
    ]
    assert len(rows) == len(languages) and np.mean(is_correct) >= 0.95
    weights = [weight for _, weight in sorted(queries.LANGUAGE_WEIGHTS.items())]
    token_shares = compute_expected_tokens(rows) / sum(row.n_tokens for row in rows)
    assert token_shares == pytest.approx(weights, abs=1e-4)
