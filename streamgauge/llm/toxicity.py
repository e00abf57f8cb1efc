"""Score text toxicity with a subsequence-kernel support vector machine (SVM).

Labels apply to whole sentences or documents, where only a word or two among hundreds may be toxic.
Training therefore selects the keywords that best explain each toxic label, then fits an SVM to
separate them from words in clean texts. A text is scored by its top-k word margins, regardless of
its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_min,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from streamgauge.llm.arrays import (
    WordCache,
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
    to_python_strings,
)
from streamgauge.llm.frames import labelled_texts, store, text_udf, sanitize_text
from streamgauge.llm.string_kernel import fit_svm, word_margins

_COST = 10.0
_MAX_WEIGHT = 5
_MAX_INSULTS = 1_000
_COMMON_WORDS = 8_000
_HARD_NEGATIVE_WORDS = 2_000
_MINING_PASSES = 2
_INSERTIONS = 12
_SPELLED_OUT_LETTERS = 3
# Long texts are likely to contain a word near the decision boundary, so use a threshold above zero.
_TOXIC_MARGIN = 0.2
_SLOPE = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level SVM weights (``machine``) and the number of top margins to average (``votes``)."""

    machine: np.ndarray
    votes: int


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, landmarks: int = 512
) -> ToxicityModel:
    """Train on sentences or documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Uses at most ``max_examples``, split evenly between the two classes; null and other labels are
    ignored. Duplicates and near-duplicates count once. A toxic keyword must appear in at least two
    toxic texts and rarely in clean ones. If none qualifies, the model predicts nothing as toxic.
    """
    sample = labelled_texts(
        docs, labels.filter(col("toxic").isin(0, 1)), "toxic", max_examples
    )
    examples = store(_deduplicate_by_minhash(sample), "toxicity-examples")
    occurrences = examples.select(
        "family", "label", explode(array_distinct("words")).alias("word")
    )
    counts = [F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")]
    vocabulary = store(occurrences.groupBy("word").agg(*counts), "toxicity-words")
    toxic_words = _select_toxic_keywords(
        occurrences.filter(col("label") == 1), vocabulary
    )

    spark = docs.sparkSession
    clean_df = vocabulary.filter(col("clean") > 0).select("word", "clean")
    clean_words = dict(clean_df.orderBy(desc("clean"), "word").take(_COMMON_WORDS))
    svm = _fit_with_augmentation(toxic_words, clean_words, landmarks)
    for _ in range(_MINING_PASSES):
        scored = clean_df.withColumn(
            "margin", _top_k_margins(spark, svm, col("word"), 1)[0]
        )
        hard_negatives = scored.orderBy(desc("margin"), "word").take(
            _HARD_NEGATIVE_WORDS
        )
        clean_words = {row.word: row.clean for row in hard_negatives} | clean_words
        svm = _fit_with_augmentation(toxic_words, clean_words, landmarks)
    return ToxicityModel(svm, _choose_top_k(examples.filter(col("label") == 1), svm))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Only the text column is used. Case and punctuation inside words are ignored, and words spelled
    out in single letters are rejoined. Texts without words get the minimum score.
    """
    margins = _top_k_margins(
        docs.sparkSession, model.machine, sanitize_text(), model.votes
    )
    mean = aggregate(margins, lit(0.0), lambda acc, margin: acc + margin) / model.votes
    scored = docs.withColumn("score", 1 / (1 + exp(_SLOPE * (_TOXIC_MARGIN - mean))))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving the input columns."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("predicted") == 0).select("row.*")


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one tokenized text per label and word 5-gram MinHash to remove near-duplicates."""

    def tokenize(texts: pa.Array) -> pa.Array:
        vocabulary, word_ids, bounds = _tokenize_normalized(texts)
        return to_list_array(bounds, vocabulary.take(word_ids))

    words = text_udf(lambda: tokenize, "array<string>")("text")
    starts = sequence(lit(1), greatest(size("words") - 4, lit(1)))
    minhash = array_min(
        transform(starts, lambda pos: xxhash64(F.slice("words", pos, 5)))
    )
    tokenized = sample.select("label", words.alias("words"))
    return tokenized.groupBy(minhash.alias("family"), "label").agg(
        F.min("words").alias("words")
    )


def _select_toxic_keywords(
    toxic_occurrences: DataFrame, vocabulary: DataFrame
) -> dict[str, float]:
    """Map the words that best explain toxic labels to the number of texts attributed to each."""
    toxic = col("toxic")
    clean = col("clean")
    evidence = col("evidence")
    candidates = vocabulary.filter((toxic >= 2) & (toxic >= 4 * clean))
    text_window = Window.partitionBy("family")
    attributions = (
        toxic_occurrences.join(
            candidates.select("word", (toxic / (clean + 1)).alias("evidence")), "word"
        )
        .withColumn("best", F.max(evidence).over(text_window))
        .filter(evidence > col("best") / 2)
        .select(
            "word",
            (1 / count("*").over(text_window)).cast("decimal(9, 6)").alias("share"),
        )
    )
    totals = attributions.groupBy("word").agg(
        F.sum("share").cast("double").alias("texts")
    )
    return dict(totals.orderBy(desc("texts"), "word").take(_MAX_INSULTS))


def _fit_with_augmentation(
    toxic_words: dict[str, float], clean_words: dict[str, int], landmarks: int
) -> np.ndarray:
    """Fit the SVM, augmenting toxic words with variants that have an underscore inserted."""
    positives = {
        word: min(n_texts, _MAX_WEIGHT) for word, n_texts in toxic_words.items()
    }
    positives |= {
        f"{word[:pos]}_{word[pos:]}": weight / len(word)
        for word, weight in positives.items()
        for pos in range(1, len(word), len(word) // _INSERTIONS + 1)
    }
    weights = np.minimum([*positives.values(), *clean_words.values()], _MAX_WEIGHT)
    labels = np.repeat([1.0, -1.0], [len(positives), len(clean_words)])
    landmark_words = [*list(toxic_words)[: landmarks // 2], *clean_words][:landmarks]
    return fit_svm([*positives, *clean_words], labels, _COST * weights, landmark_words)


def _choose_top_k(toxic_examples: DataFrame, svm: np.ndarray) -> int:
    """Return 2 if averaging the top two margins retains at least 90% of top-1 recall, else 1.

    Averaging two margins makes the score robust to a single false-positive word.
    """
    margins = _top_k_margins(
        toxic_examples.sparkSession, svm, array_join("words", " "), 2
    )
    first = col("margins")[0]
    second = col("margins")[1]
    top1_hits, top2_hits = (
        toxic_examples.select(margins.alias("margins"))
        .agg(
            count_if(first >= _TOXIC_MARGIN),
            count_if((first + second) / 2 >= _TOXIC_MARGIN),
        )
        .first()
    )
    return 2 if top2_hits >= 0.9 * top1_hits else 1


def _top_k_margins(
    spark: SparkSession, svm: np.ndarray, text: Column, k: int
) -> Column:
    """Return each text's ``k`` highest word margins, clipped to [-1, 1] and padded with -1."""
    weights = spark.sparkContext.broadcast(svm)

    def make_scorer():
        margin_cache = WordCache(
            lambda words: pa.array(
                word_margins(weights.value, to_python_strings(words))
            )
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            vocabulary, word_ids, bounds = _tokenize_normalized(texts)
            margins = margin_cache(vocabulary).to_numpy()[word_ids]
            candidates = np.flatnonzero(margins > -1)
            text_indices = segment_ids(bounds)[candidates]
            candidates = candidates[np.lexsort((-margins[candidates], text_indices))]
            rank = np.arange(len(candidates)) - np.searchsorted(
                text_indices, text_indices
            )
            in_top_k = rank < k
            top_margins = np.full((len(texts), k), -1.0)
            top_margins[text_indices[in_top_k], rank[in_top_k]] = margins[
                candidates[in_top_k]
            ]
            return to_list_array(np.arange(len(texts) + 1) * k, top_margins.ravel())

        return score_batch

    return text_udf(make_scorer, "array<double>")(text)


def _tokenize_normalized(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split into lowercase words without punctuation; return vocabulary, word ids, text offsets."""
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", ""
    )
    sizes = pc.utf8_length(vocabulary).to_numpy()[encoded.indices.to_numpy()]
    non_empty = sizes > 0
    word_ids = encoded.indices.to_numpy()[non_empty]
    bounds = sizes_to_offsets(non_empty)[bounds]

    is_letter = sizes[non_empty] == 1
    starts = np.flatnonzero(run_start_mask(2 * segment_ids(bounds) + is_letter))
    lengths = np.diff(starts, append=len(word_ids))
    spelled_out = is_letter[starts] & (lengths >= _SPELLED_OUT_LETTERS)
    starts = starts[spelled_out]
    lengths = lengths[spelled_out]
    letters = to_list_array(
        sizes_to_offsets(lengths),
        vocabulary.take(word_ids[concat_ranges(starts, lengths)]),
    )
    word_ids[starts] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, pc.binary_join(letters, "")]), word_ids, bounds
