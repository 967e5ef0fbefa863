"""Toxicity scoring by positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

The unlabelled texts are a mixture in which a known fraction, the class *prior*, is toxic. The loss on non-toxic text is
therefore the loss on all text minus the prior times the loss on toxic text. An overfitting model drives
that estimate below zero, so it is constrained to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in words and word stems, with sparse non-negative weights, so it can be interpreted as a
lexicon. Long texts have more chance matches and need more evidence. To prevent non-toxic text from diluting a toxic
passage, passages are also scored individually and the maximum score is used.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import text_or_empty
from onceward.llm.sampling import balanced_sample, hash_texts, get_labelled_hashes
from onceward.llm.texts import iter_decoded_chunks, apply_text_udf, iter_chunks
from onceward.runtime.scratch import materialize, temporary_tables

_NON_LETTER = re.compile(r"[\W\d_]")
_SHORTEST_STEM, _LONGEST_STEM = 3, 7
_PASSAGE_BYTES = 1 << 13
_TERMS_PER_FLUSH = 1 << 19
# Minimum log-likelihood ratio of a term's frequency in the toxic texts for it to be a candidate.
_MIN_SIGNIFICANCE = 2.5
_MIN_PRECISION = 0.5
# Matches are down-weighted in texts well above this word count, but never below the floor.
_SHORT_TEXT_WORDS, _MATCH_FLOOR = 150, 0.3
_STEPS = 450
_LOGISTIC_STEPS = 150
_LEARNING_RATE = 0.1
# Strength of both the L1 and the L2 penalty, in units of one positive example's loss.
_REGULARIZATION = 0.02


class Lexicon:
    """Counts occurrences of any number of words and stems in a single pass over a text (Aho and Corasick, 1975)."""

    def __init__(self, terms: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            is_stem = term.endswith("*")
            self._automaton.add_word(
                f" {term[:-1]}" if is_stem else f" {term} ", (term, is_stem)
            )
        self._automaton.make_automaton()

    def count(self, data: bytes) -> tuple[Counter, int]:
        """Return a text's term counts and word count. A stem only matches words longer than itself."""
        term_counts, word_count = Counter(), 0
        for text, chunk_word_count in map(_normalize_text, iter_decoded_chunks(data)):
            matches = self._automaton.iter(text) if len(self._automaton) else ()
            term_counts.update(
                term
                for end, (term, is_stem) in matches
                if not is_stem or text[end + 1] != " "
            )
            word_count += chunk_word_count
        return term_counts, word_count


@dataclass
class ToxicityModel:
    """Linear model over lowercase words and stems (ending in ``*``), with ``discount`` as the length penalty."""

    weights: dict[str, float]
    discount: float
    bias: float

    def __post_init__(self) -> None:
        self._lexicon = Lexicon(self.weights)

    def score(self, data: bytes) -> float:
        max_margin = -math.inf
        total_term_counts = Counter()
        total_word_count = 0
        for passage in iter_chunks(data, _PASSAGE_BYTES):
            term_counts, word_count = self._lexicon.count(passage)
            # Score a short final passage as if it were full length.
            length_scale = max(min(len(data), _PASSAGE_BYTES) / max(len(passage), 1), 1)
            max_margin = max(
                max_margin, self._margin(term_counts, word_count * length_scale)
            )
            total_term_counts.update(term_counts)
            total_word_count += word_count
        return float(
            _sigmoid(max(max_margin, self._margin(total_term_counts, total_word_count)))
        )

    def _margin(self, term_counts: Counter, word_count: float) -> float:
        contributions = (
            self.weights[term] * _term_frequency_weight(term_counts[term], word_count)
            for term in self.weights.keys() & term_counts.keys()
        )
        return (
            self.bias
            - self.discount * _length_feature(word_count)
            + math.fsum(contributions)
        )


class _TrainingExamples(NamedTuple):
    """A sparse document-term matrix, plus each text's length feature (``bulk``) and label (``confirmed``)."""

    text: np.ndarray
    term: np.ndarray
    value: np.ndarray
    bulk: np.ndarray
    confirmed: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 16_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a model using the documents that ``labels`` marks with 1 as positives and all of ``docs`` as unlabelled.

    Labels of 0 are only used to estimate a missing ``prior``, as the fraction of positive labels. Training uses at most
    ``max_examples`` distinct texts, balanced between positive and unlabelled where possible, and the
    ``max_terms`` most discriminative terms. Null labels and labels without a document are ignored, and duplicate rows
    count once. With no positive examples, the model classifies nothing as toxic.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must be between 0 and 1")
    with temporary_tables():
        labelled = get_labelled_hashes(
            docs, labels, label_column, id_column, text_column
        )
        labelled = materialize(
            labelled.withColumn("label", F.col("label").cast("int") == 1).distinct()
        )
        positive_rate = labelled.agg(F.avg(F.col("label").cast("int"))).first()[0]
        if not positive_rate:
            return ToxicityModel({}, 0.0, -math.inf)
        unlabelled = hash_texts(docs, text_column).select(
            "text_hash", F.lit(False).alias("label")
        )
        candidates = labelled.where("label").union(unlabelled)
        sample = materialize(
            balanced_sample(docs, text_column, candidates, max_examples)
        )
        terms = _select_discriminative_terms(sample, prior or positive_rate, max_terms)
        examples = _build_training_examples(sample, terms)
    *weights, discount, bias = _minimize_risk(
        examples, len(terms), prior or positive_rate
    ).tolist()
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight}, discount, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, without a shuffle. The score depends only on the full text.

    A null or empty text scores below the prior. Each input row, including duplicates, produces one output row, so
    empty input returns no rows. Other columns, including nulls, pass through unless they are named ``toxicity``.
    """
    return docs.withColumn(
        "toxicity", apply_text_udf(model.score, text_or_empty(text_column), "double")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.where(
        apply_text_udf(model.score, text_or_empty(text_column), "double") < threshold
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    return np.frombuffer(_NON_LETTER.sub(" ", characters).encode("utf-32-le"), "<u4")


def _normalize_text(text: str) -> tuple[str, int]:
    """Return the lowercased, space-padded text with non-letters replaced by spaces, and its word count."""
    code_points = _build_letter_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_space = code_points == ord(" ")
    return code_points.tobytes().decode("utf-32-le"), int(
        np.count_nonzero(is_space[:-1] > is_space[1:])
    )


def _distinct_terms(data: bytes) -> set[str]:
    words = {
        word
        for text, _ in map(_normalize_text, iter_decoded_chunks(data))
        for word in text.split()
    }
    stem_lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    return words | {
        word[:length] + "*"
        for length in stem_lengths
        for word in words
        if len(word) > length
    }


def _term_frequency_weight(term_count: ArrayLike, word_count: ArrayLike) -> ArrayLike:
    return np.log2(1 + term_count) * (
        _MATCH_FLOOR + 2 * _SHORT_TEXT_WORDS / (word_count + _SHORT_TEXT_WORDS)
    )


def _length_feature(word_count: ArrayLike) -> ArrayLike:
    return np.log1p(word_count / _SHORT_TEXT_WORDS)


def _sigmoid(margin: ArrayLike) -> ArrayLike:
    return np.exp(-np.logaddexp(0, -margin))


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> list[str]:
    """Return the terms most significantly overrepresented in positive texts relative to unlabelled ones."""
    label_counts = Counter(dict(sample.groupBy("label").count().collect()))
    texts = sample.select("label", F.col("text").cast("binary"))
    counts = texts.mapInArrow(_count_terms, "term string, label boolean, n long")
    toxic_count = F.col("toxic")
    unlabelled_count = F.col("other")
    by_term = counts.groupBy("term").agg(
        F.sum(F.when(F.col("label"), F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label"), 0).otherwise(F.col("n"))).alias("other"),
    )
    expected = (
        F.greatest(unlabelled_count, F.lit(0.5))
        * label_counts[True]
        / max(label_counts[False], 1)
    )
    significance = toxic_count * F.log(toxic_count / expected) - toxic_count + expected
    candidates = by_term.where(
        (toxic_count / expected >= max(_MIN_PRECISION / prior, 1))
        & (significance >= _MIN_SIGNIFICANCE)
    )
    return [
        row.term
        for row in candidates.orderBy(significance.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(label: bool) -> pa.RecordBatch:
        buffered, counts[label] = counts[label], Counter()
        columns = [
            pa.array(buffered, pa.string()),
            pa.repeat(label, len(buffered)),
            pa.array(buffered.values(), pa.int64()),
        ]
        return pa.record_batch(columns, ["term", "label", "n"])

    counts = {False: Counter(), True: Counter()}
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            counts[label].update(_distinct_terms(text.as_py()))
            if len(counts[label]) > _TERMS_PER_FLUSH:
                yield flush(label)
    yield from map(flush, (False, True))


def _build_training_examples(sample: DataFrame, terms: list[str]) -> _TrainingExamples:
    term_ids = {term: index for index, term in enumerate(terms)}
    lexicon = Lexicon(terms)

    def extract_features(data: bytes) -> tuple[int, list[tuple[int, int]]]:
        term_counts, word_count = lexicon.count(data)
        return word_count, sorted(
            (term_ids[term], term_counts[term])
            for term in term_ids.keys() & term_counts.keys()
        )

    features = apply_text_udf(
        extract_features,
        F.col("text"),
        "struct<words: long, matches: array<struct<term: int, count: int>>>",
    )
    table = (
        sample.withColumn("row", features)
        .select("text_hash", "label", "row.*")
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("text_hash", "ascending")])
    matches = table["matches"].combine_chunks()
    word_counts = table["words"].to_numpy()
    text_indices, term_indices, counts = (
        column.to_numpy()
        for column in (matches.value_parent_indices(), *matches.flatten().flatten())
    )
    return _TrainingExamples(
        text_indices,
        term_indices,
        _term_frequency_weight(counts, word_counts[text_indices]),
        _length_feature(word_counts),
        table["label"].to_numpy(),
    )


def _minimize_risk(
    examples: _TrainingExamples, num_terms: int, prior: float
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam, and return the term weights, length penalty and bias.

    Training starts with the convex logistic loss to get near the optimum, then switches to the bounded sigmoid loss
    to limit the influence of toxic texts in the unlabelled set.
    """
    text_indices, term_indices, values, length_features, is_positive = examples
    example_weight = prior / max(is_positive.sum(), 1)
    positive_weights = is_positive * example_weight
    negative_weights = ~is_positive / max((~is_positive).sum(), 1) - positive_weights

    parameters = np.r_[np.zeros(num_terms + 1), math.log(prior)]
    lower_bounds = np.r_[np.zeros(num_terms + 1), -np.inf]
    upper_bounds = np.r_[np.full(num_terms + 1, np.inf), math.log(min(prior, 0.5))]
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        margin = (
            parameters[-1]
            - parameters[-2] * length_features
            + np.bincount(
                text_indices, parameters[term_indices] * values, len(length_features)
            )
        )
        prob = _sigmoid(margin)
        if step <= _LOGISTIC_STEPS:
            loss = np.logaddexp(0, margin)
            negative_loss_slope = prob
            positive_loss_slope = 1 - prob
        else:
            loss = prob
            negative_loss_slope = 2 * prob * (1 - prob)
            positive_loss_slope = 2 * prob * (1 - prob)
        # A risk estimate below zero on non-toxic text indicates overfitting, so take a gradient ascent step on it instead.
        margin_gradient = (
            negative_weights * negative_loss_slope
            - positive_weights * positive_loss_slope
            if negative_weights @ loss >= 0
            else -negative_weights * negative_loss_slope
        )
        term_gradient = np.bincount(
            term_indices, margin_gradient[text_indices] * values, num_terms
        ) + _REGULARIZATION * example_weight * (1 + parameters[:-2])
        gradient = np.r_[
            term_gradient, -margin_gradient @ length_features, margin_gradient.sum()
        ]

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters = (
            parameters - _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS)) * direction
        ).clip(lower_bounds, upper_bounds)
    return parameters
