"""A sentence-level toxicity scorer trained on document-level labels.

This is multiple-instance learning. A logistic model scores each sentence from its *terms*, which
are its words and their prefixes. A document is toxic if any sentence is, so its score is the
noisy-or of the sentence scores, and the weights are trained by fitting that score to the labels.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    unpack_list_array,
    offsets_to_segment_ids,
)
from nadirkit.llm.fitting import minimise, sigmoid
from nadirkit.llm.jaccard_join import SimilarityConfig
from nadirkit.llm.text import (
    CAPITAL,
    DIGIT,
    LETTER,
    CodePointBatch,
    Spans,
    apply_text_udf,
)
from nadirkit.session import materialize, passing_copies

# Word prefixes of these lengths are also terms, so that inflected forms share features.
STEM_LENGTHS = (4, 6)

# The log-odds of a sentence without known terms: a million of them add under 0.01 to a score.
CLEAN_SENTENCE_LOGIT = -19.0
TOXIC_SENTENCE_LOGIT = 4.0

# Upper bound on the score of a text with no known terms, however poorly the terms fit the labels.
MAX_LEAK = 0.1

# Minimum toxic document count, and minimum odds ratio over the base rate, for a candidate term.
LEAST_SUPPORT, LEAST_ODDS_RATIO = 2, 4.0

# Per-example cap on a term's count towards max_uses, so one repetitive text cannot exclude it.
PENALISED_OCCURRENCES = 100

# Number of terms expected to appear significant by chance.
EXPECTED_SPURIOUS_TERMS = 20

# Regularisation strength: the cost, in documents explained, per unit of deviation from the prior.
REG_PARAM = 0.6

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(tolerance=1e-3)

_SENTENCES_SCHEMA = "array<struct<start: long, length: long, score: double>>"


def _extract_terms(texts: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every term."""
    starts, ends, _ = texts.runs(texts.has(LETTER | CAPITAL | DIGIT))
    positions = [starts]
    hashes = [texts.hashes(starts, ends)]
    for length in STEM_LENGTHS:
        positions.append(starts[ends - starts >= length])
        hashes.append(~texts.hashes(positions[-1], positions[-1] + length))
    return np.concatenate(positions), np.concatenate(hashes).view(np.int64)


def _term_counts(texts: CodePointBatch) -> pa.Array:
    """Return each text's distinct terms and their frequencies."""
    positions, hashes = _extract_terms(texts)
    codes, terms = pd.factorize(hashes)
    text_ids = np.searchsorted(texts.bounds, positions, side="right") - 1
    packed_ids, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    fields = [terms[packed_ids & 0xFFFFFFFF], counts.astype(np.int32)]
    term_counts = pa.StructArray.from_arrays(fields, ["term", "uses"])
    return to_list_array(
        np.searchsorted(packed_ids, np.arange(len(texts) + 1) << 32), term_counts
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Term hashes and weights, plus the ``leak``: the baseline hazard that no sentence explains."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def _occurrences(
        self, texts: CodePointBatch
    ) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return the sentence spans and the indices of distinct (sentence, known term) pairs."""
        sentences, (positions, hashes) = texts.sentences(), _extract_terms(texts)
        term_ids = self._index.get_indexer(hashes)
        sentence_ids = (
            np.searchsorted(sentences.starts, positions[term_ids >= 0], side="right")
            - 1
        )
        packed_ids = np.unique(sentence_ids << 32 | term_ids[term_ids >= 0])
        return sentences, packed_ids >> 32, packed_ids & 0xFFFFFFFF

    def _log_odds(self, texts: CodePointBatch) -> tuple[Spans, np.ndarray]:
        sentences, sentence_ids, term_ids = self._occurrences(texts)
        weight_sums = np.bincount(
            sentence_ids, self.weights[term_ids], len(sentences.starts)
        )
        return sentences, CLEAN_SENTENCE_LOGIT + weight_sums

    def bags(self, texts: CodePointBatch) -> pa.Array:
        """Return each text's known term indices, with the sentence index in the upper 32 bits."""
        sentences, sentence_ids, term_ids = self._occurrences(texts)
        offsets = np.searchsorted(sentence_ids, sentences.bounds)
        return to_list_array(
            offsets,
            sentence_ids - sentences.bounds[offsets_to_segment_ids(offsets)] << 32
            | term_ids,
        )

    def document_scores(self, texts: CodePointBatch) -> pa.Array:
        """Score each text as the noisy-or of its sentence scores and the leak."""
        sentences, log_odds = self._log_odds(texts)
        return self._noisy_or(sentences.bounds, log_odds)

    def _noisy_or(self, offsets: np.ndarray, log_odds: np.ndarray) -> pa.Array:
        hazard = np.bincount(
            offsets_to_segment_ids(offsets), np.logaddexp(0, log_odds), len(offsets) - 1
        )
        return pa.array(-np.expm1(-self.leak - hazard))

    def findings(self, texts: CodePointBatch, threshold: float) -> pa.Array:
        """Return each text's ``score`` and its ``sentences`` that score at least ``threshold``."""
        (starts, ends, offsets), log_odds = self._log_odds(texts)
        scores = sigmoid(log_odds)
        fields = [
            starts - texts.bounds[offsets_to_segment_ids(offsets)],
            ends - starts,
            scores,
        ]
        sentences = pa.StructArray.from_arrays(fields, ["start", "length", "score"])
        toxic_sentences = to_list_array(
            lengths_to_offsets(scores >= threshold)[offsets],
            sentences.filter(scores >= threshold),
        )
        doc_scores = self._noisy_or(offsets, log_odds)
        return pa.StructArray.from_arrays(
            [doc_scores, toxic_sentences], ["score", "sentences"]
        )


def _sample_distinct_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample, since duplicates make incidental words look predictive.

    Among examples with the same label that share a MinHash band, only the smallest hash is kept.
    """
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sketched = examples.withColumn(
        "sketch", NEAR_DUPLICATE_SIMILARITY.sketches(examples, "text")
    )
    bands = NEAR_DUPLICATE_SIMILARITY.bands("sketch.signature").alias("bands")
    sample = sketched.select("text", "toxic", F.xxhash64("text").alias("lot"), bands)
    sample = materialize(sample, "examples")
    min_text_hash = F.min("lot").over(Window.partitionBy("toxic", "pos", "col"))
    bucket_rows = sample.select("toxic", "lot", F.posexplode("bands")).withColumn(
        "first", min_text_hash
    )
    duplicates = materialize(
        bucket_rows.where("lot > first").select("lot").distinct(), "copies"
    )
    return sample.join(F.broadcast(duplicates), "lot", "left_anti")


def _select_toxic_terms(sample: DataFrame, max_terms: int, max_uses: int) -> pa.Table:
    """Select the terms most associated with toxic documents, ranked by log-likelihood ratio.

    ``share`` is the smoothed fraction of a term's documents that are toxic. ``evidence`` is the
    log-likelihood ratio minus roughly what the top few terms would reach by chance.
    """
    return_type = "array<struct<term: long, uses: int>>"
    doc_terms = sample.select(
        "toxic", apply_text_udf(sample, "text", return_type, _term_counts).alias("t")
    )
    capped_uses = f"sum(least(uses, {PENALISED_OCCURRENCES})) AS uses"
    totals = map(F.expr, ("count_if(toxic) AS yes", "count(*) AS n", capped_uses))
    counts = doc_terms.selectExpr("toxic", "inline(t)").groupBy("term").agg(*totals)
    counts = materialize(counts, "term-counts")
    base_rate = "(coalesce(sum(yes), 0) + 1) / (coalesce(sum(n), 0) + 2)"
    base_rate, chance_level = counts.selectExpr(
        base_rate, f"ln(1 + count(*) / {EXPECTED_SPURIOUS_TERMS})"
    ).first()
    log_ratio = f"yes * ln(yes / n / {base_rate}D) + (n - yes) * ln((n - yes + 1e-9) / n / {1 - base_rate}D)"
    top_terms = (
        counts.where(f"yes >= {LEAST_SUPPORT}")
        .where(f"yes * {1 - base_rate}D >= {LEAST_ODDS_RATIO * base_rate}D * (n - yes)")
        .selectExpr(
            "term",
            "uses",
            "yes / (n + 1) AS share",
            f"{log_ratio} - {chance_level}D AS evidence",
        )
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return top_terms.filter(np.cumsum(top_terms["uses"].to_numpy()) <= max_uses)


def _collect_bags_of_words(
    sample: DataFrame, terms: np.ndarray, max_uses: int
) -> pa.Table:
    """Collect each example's ``bag`` and label, dropping the largest bags to fit ``max_uses``."""
    untrained = ToxicityModel(terms, np.zeros(len(terms)), 0.0)
    bag = apply_text_udf(sample, "text", "array<long>", untrained.bags).alias("bag")
    bags = materialize(sample.select("lot", "toxic", bag), "bags")
    sizes = np.sort(bags.select(F.size("bag")).toArrow().column(0).to_numpy())
    too_large = sizes[np.cumsum(sizes) > max_uses]
    within_budget = (
        bags.where(F.size("bag") < int(too_large[0])) if len(too_large) else bags
    )
    return within_budget.toArrow().sort_by("lot")


def _fit_weights(
    bags: pa.Array, is_toxic: np.ndarray, terms: pa.Table
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights for ``terms``, and the leak, by regularised maximum likelihood.

    A weight shrinks towards 0 unless its term is significant and almost always toxic. Such a term's
    prior weight is enough to flag a sentence alone, even if it only ever co-occurs with others.
    """
    offsets, packed_ids = unpack_list_array(bags)
    instances, sentence_ids = np.unique(
        offsets_to_segment_ids(offsets) << 32 | packed_ids >> 32, return_inverse=True
    )
    term_ids = packed_ids & 0xFFFFFFFF
    doc_ids = instances >> 32
    toxic_rates = terms["share"].to_numpy()
    prior_weights = (
        sigmoid(terms["evidence"].to_numpy())
        * toxic_rates**3
        * (TOXIC_SENTENCE_LOGIT - CLEAN_SENTENCE_LOGIT)
    )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        leak = np.exp(-parameters[-1])
        log_odds = CLEAN_SENTENCE_LOGIT + np.bincount(
            sentence_ids, weights[term_ids], len(doc_ids)
        )
        sentence_hazard = np.logaddexp(0, log_odds)
        hazard = leak + np.bincount(doc_ids, sentence_hazard, len(is_toxic))
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = -hazard_grad[doc_ids] * np.expm1(-sentence_hazard)
        weight_grad = np.bincount(term_ids, logit_grad[sentence_ids], len(weights))
        return np.append(
            weight_grad + REG_PARAM * np.tanh(weights - prior_weights),
            -leak * hazard_grad.sum(),
        )

    initial = np.append(
        np.maximum(prior_weights, -CLEAN_SENTENCE_LOGIT * toxic_rates**2), 5.0
    )
    lower_bounds = np.append(np.zeros(len(terms)), -np.log(MAX_LEAK))
    fitted = minimise(gradient, initial, steps=400, rate=0.5, lowest=lower_bounds)
    return fitted[:-1], float(np.exp(-fitted[-1]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 40_000,
    max_terms: int = 8_192,
    max_uses: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model to the ``docs`` whose id has a ``label`` in ``labels``, 1 or true for toxic.

    The ``max_examples`` labelled ids with the smallest hashes are sampled, and Spark counts their
    terms. Only occurrences of the ``max_terms`` most predictive terms, at most ``max_uses``, are
    collected to the driver. Above that limit, the examples with the most occurrences are dropped.

    Null ids and labels are ignored. Duplicates and near-duplicates count once, and an id or text
    is toxic if any of its labels is. Without toxic examples, everything scores near 0.
    """
    labels = (
        labels.select(id_column, F.col(label).cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    sampled_labels = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    examples = (
        docs.select(id_column, text)
        .toDF("id", "text")
        .join(F.broadcast(sampled_labels), "id")
    )
    with passing_copies():
        sample = _sample_distinct_examples(examples)
        term_stats = _select_toxic_terms(sample, max_terms, max_uses)
        terms = term_stats["term"].to_numpy()
        bags = _collect_bags_of_words(sample, terms, max_uses)
    weights, leak = _fit_weights(
        bags["bag"].combine_chunks(), bags["toxic"].to_numpy(), term_stats
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], leak)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Return the probability that the full ``text`` of each row in ``docs`` is toxic.

    A null or empty text has no sentences, so only the model's leak contributes. The score depends
    only on the text and needs no shuffle.
    """
    return apply_text_udf(docs, text, "double", model.document_scores)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> Column:
    """Compute ``score`` (see ``toxicity_score``) and the toxic ``sentences`` in one pass.

    Each sentence scoring at least ``threshold`` is listed with its ``start`` (a zero-based
    character offset), ``length`` and ``score``. A null or empty text has no sentences.
    """
    return_type = f"struct<score: double, sentences: {_SENTENCES_SCHEMA}>"
    return apply_text_udf(
        docs, text, return_type, lambda texts: model.findings(texts, threshold)
    )


def find_toxic_sentences(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per sentence that scores at least ``threshold``.

    Rows contain the id, ``start`` (a zero-based character offset), ``length``, ``score`` and
    ``sentence``. Null or empty texts produce no rows, and duplicate input rows produce duplicate
    output. Other columns are ignored.
    """
    docs = docs.select(id_column, text).toDF("id", "text")
    return (
        docs.withColumn("found", score_toxicity(docs, model, threshold))
        .selectExpr("id", "text", "inline(found.sentences)")
        .selectExpr(
            f"id AS `{id_column}`",
            "start",
            "length",
            "score",
            "substr(text, start + 1, length) AS sentence",
        )
    )
