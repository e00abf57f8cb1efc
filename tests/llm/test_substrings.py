"""Test the FM-index and substring deduplication against brute-force results."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamgauge.llm import substrings
from streamgauge.llm.fm_index import FMIndex, WaveletTree
from streamgauge.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    random_words,
    split_words,
)

SYMBOLS_STRATEGY = st.lists(
    st.sampled_from([1, 1, 1, 1, 2, 2, 3, 7]), min_size=1, max_size=150
)


@given(SYMBOLS_STRATEGY)
@settings(deadline=None)
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    tree = WaveletTree(np.array(symbols), np.bincount(symbols))
    rank_queries = [
        (symbol, pos) for symbol in set(symbols) for pos in range(len(symbols) + 1)
    ]
    query_symbols, positions = np.array(rank_queries).T
    assert tree.rank(query_symbols, positions[None])[0].tolist() == [
        symbols[:p].count(s) for s, p in rank_queries
    ]


@given(SYMBOLS_STRATEGY, SYMBOLS_STRATEGY, st.integers(1, 12), st.integers(1, 2))
@settings(deadline=None)
def test_matching_statistics_return_longest_match_lengths(
    text, query, max_length, min_occurrences
):
    text = [*text, 0, 1, 2, 3, 7, 0]

    def find_longest_match_length(end: int) -> int:
        suffixes = [
            query[end + 1 - size : end + 1]
            for size in range(1, min(max_length, end + 1) + 1)
        ]
        return sum(
            sum(text[pos : pos + len(suffix)] == suffix for pos in range(len(text)))
            >= min_occurrences
            for suffix in suffixes
        )

    ends = np.arange(len(query))
    index = FMIndex(np.array(text), max_length)
    lengths, _ = index.matching_statistics(
        np.array(query), ends, np.full(len(ends), min_occurrences)
    )
    assert lengths.tolist() == [find_longest_match_length(end) for end in ends]


def test_index_uses_less_than_one_byte_per_symbol():
    text = np.minimum(255, np.random.default_rng(0).zipf(2.0, 200_000))
    assert FMIndex(np.append(text, 0), 20).nbytes < 0.6 * len(text)


def remove_duplicate_substrings(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = (
            len(words),
            len(removed_positions),
            list(zip(starts, ends)),
            deduplicated_text,
        )
    return result


@pytest.mark.parametrize(
    ("window", "frequent"), [(20, 512), (20, 3), (1, 512), (64, 10)]
)
def test_passage_removal_matches_brute_force(spark, monkeypatch, window, frequent):
    monkeypatch.setattr(substrings, "FREQUENT_ANCHOR", frequent)
    rng = random.Random(window)
    long_doc = random_words(rng, 30_000)
    texts = [
        long_doc,
        long_doc[-90:],
        ["ha"] * 300,
        ["a", "b", "c"] * 70,
        random_words(rng, 3000, 2),
    ]
    for _ in range(120):
        start = rng.randrange(200)
        size = rng.choice([window - 1, window, window + 1, 100])
        prefix, suffix = (random_words(rng, rng.randrange(30)) for _ in range(2))
        texts.append(prefix + long_doc[start : start + size] + suffix)
    joined_texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts + texts[5:25]
    ]
    joined_texts += EDGE_CASE_TEXTS
    docs = dict(zip(rng.sample(range(-9, 2**40), len(joined_texts)), joined_texts))
    result_df = remove_repeated_passages(create_corpus_df(spark, docs), window)
    assert collect_by_id(
        result_df, "n_words", "n_removed", "removed", "text"
    ) == remove_duplicate_substrings(docs, window)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["no rows", "no words"])
def test_removes_nothing_from_empty_input(spark, texts):
    result_df = remove_repeated_passages(create_corpus_df(spark, texts))
    assert collect_by_id(result_df, "n_words", "n_removed", "text") == dict.fromkeys(
        texts, (0, 0, "")
    )
