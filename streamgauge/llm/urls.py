"""Judging URLs by rules and, where none fits, by logistic regression, with SQL functions alone."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from streamgauge.llm.fitting import minimize, sigmoid
from streamgauge.llm.frames import bounded_sample

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """A verdict on the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The log odds of blocking a URL: a bias, and a weight for each bucket of hashed n-grams."""

    weights: tuple[float, ...]
    bias: float


def train_url_model(
    labelled: DataFrame, buckets: int = 2**14, max_examples: int = 20_000
) -> UrlModel:
    """Fit to at most ``max_examples`` rows of a table of ``url`` and ``verdict``.

    Both verdicts weigh the same, and rows with any other, or without a URL, are ignored. With no
    example the model scores 0.5, which allows everything.
    """
    known = (
        labelled.select("url", "verdict")
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .dropna()
    )
    sample = _with_host_and_path(bounded_sample(known, max_examples, "url", "verdict"))
    rows = sample.select(col("verdict") == BLOCK, _ngram_buckets(buckets)).collect()
    blocked = np.array([row[0] for row in rows], np.int64)
    sizes = np.array([len(row[1]) for row in rows], np.int64)
    columns = np.array([bucket for row in rows for bucket in row[1]], np.int64)
    example_of = np.repeat(np.arange(len(rows)), sizes)
    scales = 1 / np.sqrt(np.maximum(1, sizes))
    shares = 0.5 / np.bincount(blocked)[blocked]

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        logits = scales * np.bincount(example_of, point[columns], len(rows)) + point[-1]
        errors = shares * (sigmoid(logits) - blocked)
        slopes = np.bincount(columns, (errors * scales)[example_of], buckets)
        loss = (
            shares @ (np.logaddexp(0, logits) - blocked * logits)
            + _L2_PENALTY * point @ point / 2
        )
        return loss, np.append(slopes, errors.sum()) + _L2_PENALTY * point

    *weights, bias = minimize(objective, buckets + 1).round(4).tolist()
    return UrlModel(tuple(weights), bias)


def filter_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to each row with a ``url``.

    The host follows the first ``://``, with A to Z in lower case, and the path follows it up to any
    query or fragment. Both are empty for a null URL or one without ``://``. Of the rules that fit,
    the longest decides, and of equally long ones the first. Without one, a URL is blocked if its
    ``score``, the model's probability, is above 0.5. Nothing is shuffled.
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fitting = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            rule.host + rule.path,
        )
        for rule in longest_first
    ]
    verdicts = [
        when(col("rule") == rule.host + rule.path, rule.verdict) for rule in rules
    ]
    return (
        _with_host_and_path(pages)
        .withColumn("rule", coalesce(*fitting, lit(None).cast("string")))
        .withColumn("score", _predict_probability(model))
        .withColumn(
            "verdict",
            coalesce(*verdicts, when(col("score") > 0.5, BLOCK).otherwise(ALLOW)),
        )
    )


def _with_host_and_path(rows: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return rows.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )


def _ngram_buckets(buckets: int) -> Column:
    """The bucket of every character n-gram of host and path, which are hashed apart."""

    def hashed(part: str, length: int) -> Column:
        marked = concat(lit("^"), part, lit("$"))
        grams = regexp_extract_all(marked, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(
            grams, lambda gram: pmod(F.hash(lit(part), gram), lit(buckets))
        )

    return concat(
        *(hashed(part, length) for part in ("host", "path") for length in NGRAM_LENGTHS)
    )


def _predict_probability(model: UrlModel) -> Column:
    # The optimizer folds this text into one constant array.
    weights = split(lit(",".join(map(repr, model.weights))), ",").cast("array<double>")

    def logit(grams: Column) -> Column:
        total = aggregate(
            grams, lit(0.0), lambda so_far, bucket: so_far + weights[bucket]
        )
        return total / sqrt(greatest(size(grams), lit(1))) + model.bias

    return 1 / (
        1 + exp(-transform(array(_ngram_buckets(len(model.weights))), logit)[0])
    )
