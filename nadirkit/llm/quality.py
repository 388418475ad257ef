"""A weakly supervised text quality classifier that needs no labeled data.

Overlapping heuristic labeling rules vote on every document. Expectation-maximisation over the vote
pattern counts estimates each rule's accuracy (Dawid and Skene, 1979). The posterior labels then
train a linear scorer on hashed features, which generalises to documents that no rule covers.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.batches import (
    to_list_array,
    unpack_list_array,
    offsets_to_segment_ids,
    segment_sums,
    text_or_empty,
)
from nadirkit.llm.fitting import minimise, sigmoid
from nadirkit.llm.text import (
    BREAK,
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    STOP,
    SYMBOL,
    CodePointBatch,
    combine_hashes,
    apply_text_udf,
    mix_hashes,
)


class LabelingRule(NamedTuple):
    """Voting thresholds on the fraction of words with a feature. The rule abstains in between."""

    good_up_to: float
    bad_above: float


# Each key names a per-word attribute of ``_WordFeatures``.
LABELING_RULES = {
    "with_symbol": LabelingRule(0.05, 0.2),
    "without_letter": LabelingRule(0.1, 0.3),
    "with_piled_marks": LabelingRule(0.05, 0.25),
    "shouted": LabelingRule(0.15, 0.5),
    "not_prose": LabelingRule(0.2, 0.4),
    "stuttered": LabelingRule(0.05, 0.3),
    "commonest": LabelingRule(0.2, 0.35),
    "in_repeated_phrase": LabelingRule(0.3, 0.7),
    "in_odd_sentence": LabelingRule(0.3, 0.7),
    # Most low-quality text has no overlong words either, so this rule never votes GOOD.
    "overlong": LabelingRule(-np.inf, 0.5),
}
ABSTAIN, GOOD, BAD = range(3)

# All rules abstain on texts below both minimums, where word fractions are unreliable.
LEAST_WORDS, LEAST_CHARACTERS = 20, 200

# A word over LONGEST_WORD is overlong. Every USUAL_WORD excess characters count as one extra word.
LONGEST_WORD, USUAL_WORD = 40, 6

# Minimum log-odds penalty for a text made up entirely of those extra words. The scorer may learn a
# larger penalty, but its training sample might not contain any such text.
MIN_OVERLONG_COST = 10.0

# Smoothing: the scorer adds this many featureless words so very short texts score near the prior.
BLANK_WORDS = 6

FEATURE_BITS = 18

# L2 regularisation strength, relative to the loss summed over documents.
REG_PARAM = 0.05


class _WordFeatures:
    """Per-word features for a batch of texts."""

    def __init__(self, texts: CodePointBatch):
        starts, ends, self.bounds = texts.words()
        self.counts, self.text_of = np.diff(self.bounds), offsets_to_segment_ids(
            self.bounds
        )
        self.hashes = texts.hashes(starts, ends)
        self._in_text = self.hashes + mix_hashes(np.arange(len(texts)))[self.text_of]
        self._first = texts.kinds[starts]
        self._last = texts.kinds[ends - 1]
        self._kinds = np.bitwise_or.reduceat(
            texts.kinds, np.stack([starts, ends], 1).ravel()
        )[::2]
        is_punct_or_symbol = texts.has(PUNCTUATION | SYMBOL)

        # In scripts without spaces a whole paragraph is one word, so don't penalise its length.
        lengths = ends - starts
        lengths[2 * texts.count_unspaced(starts, ends) > lengths] = USUAL_WORD
        self.worth = (
            1 + np.maximum(lengths - LONGEST_WORD + USUAL_WORD - 1, 0) // USUAL_WORD
        )
        self.sizes = segment_sums(self.worth, self.bounds)
        self.characters = segment_sums(lengths, self.bounds)

        self.overlong = lengths > LONGEST_WORD
        self.with_symbol = self._kinds & SYMBOL != 0
        self.without_letter = self._kinds & (LETTER | CAPITAL) == 0
        self.with_piled_marks = (
            is_punct_or_symbol[ends - 1] & is_punct_or_symbol[ends - 2]
        )
        self.shouted = (self._kinds & (LETTER | CAPITAL) == CAPITAL) & (
            ends - starts > 1
        )
        self.not_prose = (self._kinds & LETTER == 0) | (
            self._kinds & (SYMBOL | DIGIT) != 0
        )
        self.stuttered = self._in_text == self._before(self._in_text)

    def _before(self, values: np.ndarray) -> np.ndarray:
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1][self.counts > 0]] = 0
        return lagged

    @cached_property
    def commonest(self) -> np.ndarray:
        codes, _ = pd.factorize(self._in_text)
        frequency_keys = np.bincount(codes)[codes] << 32 | codes
        max_keys = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_keys, self.text_of, frequency_keys)
        return frequency_keys == max_keys[self.text_of]

    @cached_property
    def in_repeated_phrase(self) -> np.ndarray:
        bigrams = combine_hashes(self._before(self._in_text), self._in_text)
        return pd.Index(
            combine_hashes(self._before(bigrams), self._in_text)
        ).duplicated()

    @cached_property
    def in_odd_sentence(self) -> np.ndarray:
        is_sentence_end = self._last & (STOP | BREAK) != 0
        sentence_ids = np.cumsum(self._before(is_sentence_end)) + self.text_of
        sentence_lengths = np.bincount(sentence_ids)[sentence_ids]
        return (sentence_lengths < 2) | (sentence_lengths > 80)

    def features(self) -> np.ndarray:
        """Return hashed features per word: identity, shape, shape bigram and repetition flags."""
        shape = self._kinds.astype(np.uint64) << 8 | self._first
        shape = (shape << 8 | self._last) << 1 | self.with_piled_marks
        repetition = (mix_hashes(self.stuttered), mix_hashes(self.in_repeated_phrase))
        groups = (
            self.hashes,
            shape,
            combine_hashes(self._before(shape), shape),
            *repetition,
        )
        hashed = [
            mix_hashes(combine_hashes(values, i + 1)) for i, values in enumerate(groups)
        ]
        return (np.array(hashed) >> 64 - FEATURE_BITS).astype(np.int64)

    def excess(self) -> np.ndarray:
        """Return an extra feature per text: the fraction of its size due to excess word length."""
        return (self.sizes - self.counts) / (self.sizes + BLANK_WORDS)


def _encode_votes(words: _WordFeatures) -> np.ndarray:
    """Apply the labeling rules and encode each text's votes as the digits of a base-3 integer."""
    patterns = np.zeros(len(words.counts), np.int64)
    for i, (name, rule) in enumerate(LABELING_RULES.items()):
        n_matching = segment_sums(getattr(words, name) * words.worth, words.bounds)
        ratio = n_matching / np.maximum(words.sizes, 1)
        patterns += 3**i * (
            GOOD * (ratio <= rule.good_up_to) + BAD * (ratio > rule.bad_above)
        )
    too_short = (words.counts < LEAST_WORDS) & (words.characters < LEAST_CHARACTERS)
    return np.where(too_short, ABSTAIN, patterns)


def _decode_votes(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELING_RULES)) % 3


def _compute_vote_patterns(texts: CodePointBatch) -> pa.Array:
    words = _WordFeatures(texts)
    return pa.StructArray.from_arrays(
        [_encode_votes(words), words.sizes], ["pattern", "n_words"]
    )


def _build_training_examples(texts: CodePointBatch) -> pa.Array:
    words = _WordFeatures(texts)
    keys, counts = np.unique(
        words.text_of << FEATURE_BITS | words.features(), return_counts=True
    )
    text_indices, feature_ids = np.divmod(keys, 1 << FEATURE_BITS)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    values = (counts / (words.sizes[text_indices] + BLANK_WORDS)).astype(np.float32)
    fields = [
        _encode_votes(words),
        to_list_array(offsets, feature_ids.astype(np.int32)),
        to_list_array(offsets, values),
    ]
    names = ["pattern", "features", "values", "excess"]
    return pa.StructArray.from_arrays([*fields, words.excess()], names)


class LabelModel(NamedTuple):
    """The prior for good documents, and each rule's accuracy on good and bad documents."""

    prior: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of ``votes``. Abstentions are ignored."""
        good_log_ratio = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_log_ratio = np.log(self.right_on_bad / (1 - self.right_on_good))
        prior_logit = np.log(self.prior / (1 - self.prior))
        return sigmoid(
            prior_logit
            + (votes == GOOD) @ good_log_ratio
            - (votes == BAD) @ bad_log_ratio
        )


class LabelModelBounds(NamedTuple):
    """Lower and upper bounds for each ``LabelModel`` parameter."""

    prior: tuple[float, float] = (0, 1)
    right_on_good: tuple[float, float] = (0, 1)
    right_on_bad: tuple[float, float] = (0, 1)


# Each rule targets one kind of low-quality text and passes nearly all prose. Without these bounds,
# a high-volume source of one kind would define the bad class, and other kinds would pass as good.
DEFAULT_BOUNDS = LabelModelBounds(
    prior=(0.75, 1), right_on_good=(0.95, 1), right_on_bad=(0.2, 0.6)
)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, bounds: LabelModelBounds = LabelModelBounds()
) -> LabelModel:
    """Fit a label model to distinct rows of ``votes`` and their document ``counts`` using EM.

    The initial model assumes that rules rarely reject good text and detect half of the bad text.
    It also smooths the estimates, with the weight of a few documents. Every M-step is constrained
    to ``bounds``.
    """
    initial = model = LabelModel(
        0.8, np.full(votes.shape[1], 0.99), np.full(votes.shape[1], 0.5)
    )
    counts = counts * (votes != ABSTAIN).any(axis=1)

    def estimate_accuracy(
        weights: np.ndarray, label: int, prior: np.ndarray
    ) -> np.ndarray:
        return (weights @ (votes == label) + 5 * prior) / (
            weights @ (votes != ABSTAIN) + 5
        )

    for _ in range(500):
        good_counts = counts * model.posterior(votes)
        estimates = (
            (good_counts.sum() + 5 * initial.prior) / (counts.sum() + 5),
            estimate_accuracy(good_counts, GOOD, initial.right_on_good),
            estimate_accuracy(counts - good_counts, BAD, initial.right_on_bad),
        )
        previous = model
        model = LabelModel(
            *(np.clip(value, *limits) for value, limits in zip(estimates, bounds))
        )
        if np.allclose(np.hstack(previous), np.hstack(model), rtol=0, atol=1e-9):
            break
    return model


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear scorer on hashed features, and the label model used to train it."""

    labels: LabelModel
    bias: float
    weights: np.ndarray
    overlong_cost: float

    def scores(self, texts: CodePointBatch) -> pa.Array:
        """Return the probability that each text is good, or 0 if it has no words."""
        words = _WordFeatures(texts)
        weight_sums = np.bincount(
            words.text_of, self.weights[words.features()].sum(axis=0), len(texts)
        )
        logits = self.bias + weight_sums / (words.sizes + BLANK_WORDS)
        scores = sigmoid(logits - self.overlong_cost * words.excess())
        return pa.array(scores * (words.counts > 0))


def _fit_scorer(examples: pa.Table, label_model: LabelModel) -> QualityModel:
    """Fit logistic regression to the posterior labels, fixing the bias at the prior log odds."""
    targets = label_model.posterior(_decode_votes(examples["pattern"].to_numpy()))
    offsets, features = unpack_list_array(examples["features"].combine_chunks())
    _, values = unpack_list_array(examples["values"].combine_chunks())
    excess = examples["excess"].to_numpy()
    (col_indices, active_features), row_indices = pd.factorize(
        features
    ), offsets_to_segment_ids(offsets)
    bias = float(np.log(label_model.prior / (1 - label_model.prior)))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = bias + np.bincount(
            row_indices, weights[col_indices] * values, len(targets)
        )
        errors = sigmoid(logits - weights[-1] * excess) - targets
        feature_grads = np.bincount(
            col_indices, errors[row_indices] * values, len(active_features)
        )
        return np.append(feature_grads, -(errors * excess).sum()) + REG_PARAM * weights

    lower_bounds = np.append(np.full(len(active_features), -np.inf), MIN_OVERLONG_COST)
    fitted = minimise(
        compute_gradient,
        np.maximum(lower_bounds, 0),
        steps=120,
        rate=0.5,
        lowest=lower_bounds,
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = fitted[:-1]
    return QualityModel(label_model, bias, weights, float(fitted[-1]))


def train_quality(
    docs: DataFrame,
    text: str = "text",
    sample_words: int = 2_000_000,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit the label model to all of ``docs``, and the scorer to a bounded sample of them.

    The label model collects only one row per vote pattern to the driver, at most 3^n for n rules.
    Sampling is by text hash and selects about ``sample_words`` words from at most ``max_examples``
    texts. Both stages deduplicate texts, so duplicates do not affect the model. Null and empty
    texts are ignored. If there are no documents, the model predicts the prior. ``docs`` is read
    twice, so pass a materialized DataFrame.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    votes_column = apply_text_udf(
        texts, "text", "struct<pattern: long, n_words: long>", _compute_vote_patterns
    )
    votes = texts.select(F.xxhash64("text").alias("hash"), votes_column.alias("ballot"))
    pattern_stats = votes.select("hash", "ballot.*").distinct().groupBy("pattern")
    pattern_stats = (
        pattern_stats.agg(F.count("*"), F.sum("n_words")).toArrow().sort_by("pattern")
    )
    patterns, counts, n_words = (column.to_numpy() for column in pattern_stats.columns)
    label_model = fit_label_model(_decode_votes(patterns), counts, DEFAULT_BOUNDS)

    sample = texts.selectExpr(
        "text", "pmod(xxhash64(text), 1L << 53) / (1L << 53) AS lot"
    )
    sample = sample.where(
        F.col("lot") < sample_words / max(int(n_words.sum()), 1)
    ).distinct()
    schema = "struct<pattern: long, features: array<int>, values: array<float>, excess: double>"
    examples = sample.select(
        "lot",
        apply_text_udf(sample, "text", schema, _build_training_examples).alias(
            "example"
        ),
    )
    examples = examples.select("lot", "example.*").where(F.col("pattern") != ABSTAIN)
    return _fit_scorer(
        examples.orderBy("lot").limit(max_examples).toArrow(), label_model
    )


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Return a column with the probability that each row's full ``text`` is of good quality.

    A text that is null or has no words scores 0, and a very short text scores near the corpus
    prior. The score depends only on the text and requires no shuffle.
    """
    return apply_text_udf(docs, text, "double", model.scores)
