"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document ``i`` a posterior ``p[i, d]`` for each domain. If the document has
``n[i]`` tokens and sampling rate ``r[i]``, the expected token count of domain ``d`` is the sum of
``r[i] * n[i] * p[i, d]``. The rates ``r`` are fitted so that these counts match the targets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from streamgauge.llm.arrays import (
    to_list_array,
    slices_by_size,
    split_words,
    utf8_buffers,
)
from streamgauge.llm.fitting import minimize, softmax
from streamgauge.llm.frames import (
    texts_with_id,
    labelled_texts,
    deduplicate_by_id,
    store,
    text_udf,
    uniform,
)
from streamgauge.storage import materialize

_FEATURE_BITS = 10
_NUM_FEATURES = 2**_FEATURE_BITS
_L2_PENALTY = 1e-6
_STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on hashed byte trigrams, with one weight column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 4_000,
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` documents that have a ``domain`` in ``labels``.

    Labels that are null or not in ``domains`` are ignored. The classifier only covers domains with
    at least one example, and assumes a uniform prior over them.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * _NUM_FEATURES, _trigram_features(texts).ravel()
        )

    valid_labels = labels.filter(col("domain").isin(list(domains)))
    examples = labelled_texts(docs, valid_labels, "domain", max_examples).select(
        "label",
        xxhash64("text").alias("order"),
        text_udf(lambda: extract_features, "array<float>")("text").alias("features"),
    )
    table = examples.toArrow().sort_by([("label", "ascending"), ("order", "ascending")])
    if not len(table):
        return DomainClassifier((), np.zeros((_NUM_FEATURES, 0)))
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    classes, class_ids, class_counts = np.unique(
        table["label"], return_inverse=True, return_counts=True
    )
    sample_weights = 1 / (len(classes) * class_counts[class_ids])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params.reshape(_NUM_FEATURES, -1).astype(np.float32)
        errors = softmax(logits.astype(np.float64))
        loss = -sample_weights @ np.log(
            errors[np.arange(len(class_ids)), class_ids] + 1e-300
        )
        errors[np.arange(len(class_ids)), class_ids] -= 1
        gradient = features.T @ (errors * sample_weights[:, None]).astype(np.float32)
        return (
            loss + _L2_PENALTY * params @ params / 2,
            gradient.ravel() + _L2_PENALTY * params,
        )

    weights = minimize(objective, _NUM_FEATURES * len(classes), iterations=100)
    return DomainClassifier(tuple(classes.tolist()), weights.reshape(_NUM_FEATURES, -1))


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return each document's ``doc_id``, word count (``n_tokens``) and per-domain ``posterior``.

    Posteriors follow the order of the classifier's domains and are uniform for an empty text. The
    result is persisted because fitting reads it many times. For duplicate ids, the longest text is
    used.
    """
    weights = classifier.weights

    def classify(texts: pa.Array) -> pa.Array:
        # Include the feature vector in the chunk size: it uses memory however short the text is.
        chunks = slices_by_size(pc.binary_length(texts).to_numpy() + _NUM_FEATURES)
        logits = np.vstack(
            [_trigram_features(texts[chunk]) @ weights for chunk in chunks]
        )
        posteriors = softmax(logits) if logits.size else logits
        columns = [
            np.diff(split_words(texts).bounds),
            to_list_array(
                np.arange(len(texts) + 1) * weights.shape[1], posteriors.ravel()
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posterior"])

    prediction = text_udf(lambda: classify, "n_tokens bigint, posterior array<double>")(
        "text"
    )
    classified_df = deduplicate_by_id(
        texts_with_id(docs), "doc_id", prediction.alias("found")
    )
    return store(classified_df.select("doc_id", "found.*"), "posteriors")


def fit_rates(
    posteriors: DataFrame,
    targets: Sequence[float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-6,
    max_steps: int = 100,
) -> DataFrame:
    """Add each document's sampling ``rate``, between 0 and ``max_rate``.

    ``targets`` holds each domain's relative weight in the token ``budget``, which defaults to the
    total token count. Starting from uniform rates, each step of projected gradient descent
    aggregates the expected token counts on the cluster, moves every rate against the gradient of
    the squared residuals, and clips it to the valid range. Only the aggregates are collected.

    Residuals are preconditioned by the domain overlap matrix, so similar domains need no more steps
    than distinct ones. Infeasible targets are matched as closely as the rate bounds allow.
    If there are no tokens or no nonzero weights, all rates are 1.
    """
    if (
        min(targets, default=0) < 0
        or max_rate <= 0
        or (budget is not None and budget < 0)
    ):
        raise ValueError(
            "weights and budget cannot be negative, and max_rate must be positive"
        )
    n_tokens = col("n_tokens")
    domain_probs = [col("posterior")[domain] for domain in range(len(targets))]
    overlap_aggs = [
        F.sum(n_tokens * a * b)
        for a, b in combinations_with_replacement(domain_probs, 2)
    ]
    total_tokens, *upper_triangle = posteriors.agg(
        F.sum(n_tokens), *overlap_aggs
    ).first()
    if not total_tokens or not sum(targets):
        return posteriors.withColumn("rate", lit(1.0))
    overlap = np.zeros((len(targets), len(targets)))
    overlap[np.triu_indices(len(targets))] = upper_triangle
    # With this preconditioner the gradient's Lipschitz constant is 1, so a unit step is always safe.
    preconditioner = np.linalg.pinv(
        overlap + np.triu(overlap, 1).T, rcond=1e-9, hermitian=True
    )
    budget = total_tokens if budget is None else budget
    target_tokens = budget * np.array(targets) / sum(targets)

    rates_df = posteriors.withColumn(
        "rate", lit(float(min(budget / total_tokens, max_rate)))
    )
    pending_steps = []
    expected = np.full(len(targets), np.inf)
    for _ in range(max_steps):
        current_df = rates_df.withColumn(
            "rate", _apply_gradient_steps(pending_steps, max_rate)
        )
        if len(pending_steps) == _STEPS_PER_CHECKPOINT:
            rates_df = current_df = materialize(current_df)
            pending_steps = []
        token_sums = current_df.agg(
            *(F.sum(col("rate") * n_tokens * prob) for prob in domain_probs)
        ).first()
        previous = expected
        expected = np.array(token_sums)
        if (
            min(abs(expected - target_tokens).max(), abs(expected - previous).max())
            <= tolerance * budget
        ):
            break
        pending_steps.append(preconditioner @ (expected - target_tokens))
    return rates_df.withColumn("rate", _apply_gradient_steps(pending_steps, max_rate))


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per document.

    The columns are ``doc_id``, ``n_tokens``, ``posterior``, ``domain``, ``rate`` and ``copies``.
    ``domain`` is the most likely domain (the first on a tie), and ``copies`` is the rate after
    unbiased stochastic rounding. Targets for domains unknown to the classifier are ignored, and
    domains without a target get weight 0. If the classifier has no domains, each document gets one
    copy and a null domain.
    """
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    rates_df = fit_rates(domain_posteriors(docs, classifier), weights, budget, max_rate)
    domain_names = lit(list(classifier.domains)).cast("array<string>")
    top_domain_index = (
        array_position("posterior", array_max("posterior")).cast("int") - 1
    )
    return rates_df.select(
        "doc_id",
        "n_tokens",
        "posterior",
        get(domain_names, top_domain_index).alias("domain"),
        "rate",
        floor(col("rate") + uniform(seed, lit("draw"), "doc_id"))
        .cast("int")
        .alias("copies"),
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Keep the row with the longest text per id and repeat it ``copies`` times, as set by the plan."""
    copies_df = plan.filter(col("copies") > 0).select("doc_id", "copies")
    row = struct(docs["*"]).alias("row")
    sampled_df = deduplicate_by_id(
        docs.join(copies_df, "doc_id"), row, copies_df["copies"]
    )
    return sampled_df.select(inline(array_repeat("row", col("copies"))))


def _apply_gradient_steps(steps: Sequence[np.ndarray], max_rate: float) -> Column:
    """Apply the gradient steps to ``rate``, clipping to ``[0, max_rate]`` after each one."""
    if not steps:
        return col("rate")

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = sum(
            col("posterior")[domain] * step[domain] for domain in range(len(steps[0]))
        )
        return greatest(lit(0.0), least(lit(float(max_rate)), rate - gradient))

    return aggregate(lit([step.tolist() for step in steps]), col("rate"), apply_step)


def _trigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte trigrams."""
    data, bounds = utf8_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "  ", "")
    )
    hashes = np.zeros(len(data), np.uint32)
    for offset in range(3):
        hashes[:-2] += data[offset : len(data) - 2 + offset]
        hashes *= np.uint32(0x9E3779B1)
    bins = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, np.diff(bounds))
    bins += hashes >> (32 - _FEATURE_BITS)
    # Discard trigrams that start in the two padding spaces, since they cross into the next text.
    discard_bin = len(texts) * _NUM_FEATURES
    bins[bounds[1:] - 1] = bins[bounds[1:] - 2] = discard_bin
    counts = np.bincount(bins, minlength=discard_bin + 1)[:discard_bin].reshape(
        len(texts), _NUM_FEATURES
    )
    return np.sqrt(
        counts / np.maximum(1, np.diff(bounds) - 2)[:, None], dtype=np.float32
    )
