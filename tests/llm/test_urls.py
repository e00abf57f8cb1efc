"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic test data."""

import random

from streamgauge.llm import queries
from streamgauge.llm.urls import UrlModel, filter_urls, train_url_model
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import create_df, to_row_multiset

LABELLED_URLS_SCHEMA = "url string, verdict string"
SITE_WORDS = {
    "block": ["casino", "pills", "bets", "jackpot", "loans"],
    "allow": ["garden", "library", "science", "weather", "museum"],
}


def generate_labelled_urls(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    rows = []
    for verdict in list(SITE_WORDS) * 100:
        parts = ["".join(rng.choices("aeioubcdfg", k=5)) for _ in range(2)]
        parts[rng.randrange(2)] += rng.choice(SITE_WORDS[verdict])
        rows.append(("https://{}.example.org/{}".format(*parts), verdict))
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "é" * 100_000
    cases = {
        "https://Shop.COM/x?y#z": ("shop.com", "/x", "com/", "allow"),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://example.com:80/": ("example.com:80", "/", None, "block"),
        f"http://É\n😀.org{long_path}": ("É\n😀.org", long_path, None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in cases] * 2, "url string")
    )
    verdicts_df = filter_urls(pages_df, UrlModel((0.0,), bias=1.0), queries.URL_RULES)
    actual = to_row_multiset(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert actual == {(url, *expected): 2 for url, expected in cases.items()}


def test_model_classifies_unseen_urls_by_host_and_path_without_python_udfs(spark):
    train_rows = [
        *generate_labelled_urls(0),
        (None, "block"),
        ("https://example.org/", None),
    ]
    test_rows = generate_labelled_urls(1)
    pages_df = create_df(
        spark,
        list(enumerate(url for url, _ in test_rows)),
        "page_id bigint, url string",
    )
    verdicts_df = queries.url_verdicts(
        pages_df,
        with_conflicting_columns(create_df(spark, train_rows, LABELLED_URLS_SCHEMA)),
    )
    predictions = collect_by_id(verdicts_df, "verdict", key="page_id")
    assert sum(
        predictions[i] == verdict for i, (_, verdict) in enumerate(test_rows)
    ) >= 0.97 * len(test_rows)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_training_set_allows_all_urls(spark):
    model = train_url_model(create_df(spark, [], LABELLED_URLS_SCHEMA))
    pages_df = create_df(spark, [("https://casino.example.org/",)], "url string")
    assert to_row_multiset(filter_urls(pages_df, model), "score", "verdict") == {
        (0.5, "allow"): 1
    }
    assert filter_urls(pages_df.limit(0), model).collect() == []
