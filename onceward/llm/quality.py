"""Rank document quality with a Bradley-Terry model and threshold it at a corpus-wide quantile.

Each text has a *strength* that is linear in its dense features and hashed words. The probability of preferring one
text to another is the sigmoid of their strength difference, so the weights are fitted by logistic regression on
pairwise feature differences. Strengths have no natural zero, so a corpus quantile decides what counts as good.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import text_or_empty
from onceward.llm.sampling import balanced_sample, get_labelled_hashes
from onceward.llm.texts import apply_text_udf, iter_chunks
from onceward.runtime.scratch import materialize, temporary_tables

# Each ASCII character set defines one feature: the fraction of the text's bytes in that set.
_CHARACTER_SETS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
    "".join(map(chr, [*range(9), *range(14, 32), 127])),
)
_CHARACTER_SET_MATRIX = np.array(
    [[chr(byte) in charset for byte in range(256)] for charset in _CHARACTER_SETS],
    float,
)
_NUM_RATIOS = len(_CHARACTER_SETS) + 8
_NUM_FEATURES = 2 * _NUM_RATIOS + 1
_RECENT_WORDS = 50
_NEWTON_STEPS, _RIDGE = 25, 1e-3
_WORD_BUCKETS = 1 << 12
_WORD_STEPS = 40
_WORD_LEARNING_RATE = 2.0
_WORD_RIDGE = 1e-4
# Bin width of the strength histogram, and the distance from the training mean at which strengths are clipped.
_STRENGTH_STEP, _MAX_STRENGTH = 1 / 128, 128


@dataclass(frozen=True)
class QualityModel:
    """Weights for the centred dense features and word buckets, plus the training strengths and good/bad labels."""

    centre: np.ndarray
    weights: np.ndarray
    word_weights: np.ndarray
    example_strengths: np.ndarray
    example_good: np.ndarray

    def strength(self, data: bytes) -> float:
        buckets = _hash_words(data)
        word_score = math.fsum(self.word_weights[buckets].tolist()) / math.sqrt(
            max(len(buckets), 1)
        )
        return (
            math.fsum((_compute_dense_features(data) - self.centre) * self.weights)
            + word_score
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    good_from: float = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 16_000,
    pairs_per_example: int = 8,
) -> QualityModel:
    """Fit a ranking model to the numeric grades in ``labels``, where a higher grade is preferred.

    Trains on at most ``max_examples`` distinct texts, balanced across grades. Each is paired with
    ``pairs_per_example`` random texts of a different grade. Null labels and labels with no matching document are
    ignored, and duplicate rows count once. With fewer than two distinct grades, all texts get the same strength.
    """
    with temporary_tables():
        labelled = get_labelled_hashes(
            docs, labels, label_column, id_column, text_column
        )
        labelled = labelled.withColumn("label", F.col("label").cast("double"))
        sample = balanced_sample(docs, text_column, labelled, max_examples)
        features_col = apply_text_udf(
            _extract_features,
            F.col("text"),
            "struct<features: array<double>, buckets: array<short>>",
        )
        table = (
            sample.withColumn("described", features_col)
            .select("label", "text_hash", "described.*")
            .toArrow()
        )
    table = table.sort_by([("label", "ascending"), ("text_hash", "ascending")])
    grades = table["label"].to_numpy()
    if len(set(grades)) < 2:
        return QualityModel(
            *map(np.zeros, (_NUM_FEATURES, _NUM_FEATURES, _WORD_BUCKETS, len(grades))),
            grades >= good_from,
        )

    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    winners, losers = _build_preference_pairs(grades, pairs_per_example)
    weights = fit_bradley_terry((features[winners] - features[losers]) / scale) / scale
    word_fit = _fit_word_weights(
        table["buckets"].combine_chunks(), (features - mean) @ weights, winners, losers
    )
    return QualityModel(mean, weights, *word_fit, grades >= good_from)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``strength``, computed from the full text without a shuffle.

    Null text is treated as empty, and empty text has all-zero features. Returns one row per input row, including
    duplicates, so empty input gives empty output. Other columns pass through unchanged unless named ``strength``.
    """
    return docs.withColumn(
        "strength", apply_text_udf(model.strength, text_or_empty(text_column), "double")
    )


def cut_at_quantile(
    scored: DataFrame,
    model: QualityModel,
    drop_share: float | None = None,
    *,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``kept``, which is false for the lowest-scoring ``drop_share`` of rows.

    ``quality`` is the sigmoid of the strength, shifted to equal ``pass_mark`` at the threshold. If ``drop_share`` is
    omitted, the quantile that best separates good from bad training texts is used. The quantile is computed over all
    rows from a strength histogram with bin width 1/128; rows tied in the boundary bin are all kept. The input is
    materialized to the shared folder, so select only the required columns first.
    """
    if not 0 < pass_mark < 1 or not 0 <= (drop_share or 0) <= 1:
        raise ValueError("pass_mark and drop_share must be between 0 and 1")
    scored = materialize(scored)
    strength = F.greatest(
        F.least("strength", F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
    )
    histogram = sorted(
        scored.groupBy(F.floor(strength / _STRENGTH_STEP)).count().collect()
    ) or [(0, 1)]
    bins, counts = np.array(histogram).T
    # Threshold k lies midway between non-empty bin k and the previous one; cdf[k] is the fraction of rows below it.
    thresholds = (
        (np.r_[bins[0] - 2, bins] + 1 + np.r_[bins, bins[-1] + 2]) / 2 * _STRENGTH_STEP
    )
    cdf = np.r_[0, np.cumsum(counts)] / counts.sum()
    if drop_share is None:
        drop_share = cdf[_select_threshold(thresholds, model)]
    threshold = float(thresholds[cdf.searchsorted(drop_share, "right") - 1])
    quality = pass_mark / (pass_mark + (1 - pass_mark) * F.exp(threshold - strength))
    return scored.withColumns({"quality": quality, "kept": quality >= pass_mark})


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimize L2-regularized logistic loss on winner-minus-loser feature differences."""
    weights = np.zeros(differences.shape[1])
    ridge = _RIDGE * len(differences)
    for _ in range(_NEWTON_STEPS):
        misrank_prob = _misranking_probability(differences @ weights)
        hessian = (
            differences.T * (misrank_prob * (1 - misrank_prob))
        ) @ differences + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, differences.T @ misrank_prob - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _fit_word_weights(
    buckets: pa.ListArray, baseline: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit word weights on top of the fixed ``baseline`` strengths, and return them with the updated strengths.

    There are too many weights for Newton's method, so the same loss is minimized with AdaGrad.
    """
    text_indices = buckets.value_parent_indices().to_numpy()
    bucket_ids = buckets.flatten().to_numpy()
    scale = np.bincount(text_indices, minlength=len(baseline)).clip(1) ** -0.5
    weights = np.zeros(_WORD_BUCKETS)
    grad_sq_sum = np.full(_WORD_BUCKETS, _WORD_RIDGE**2)
    strengths = baseline
    for _ in range(_WORD_STEPS):
        error = _misranking_probability(strengths[winners] - strengths[losers]) / len(
            winners
        )
        text_grad = (
            np.bincount(winners, error, len(baseline))
            - np.bincount(losers, error, len(baseline))
        ) * scale
        grad = (
            np.bincount(bucket_ids, text_grad[text_indices], _WORD_BUCKETS)
            - _WORD_RIDGE * weights
        )
        grad_sq_sum += grad**2
        weights += _WORD_LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        strengths = (
            baseline
            + np.bincount(text_indices, weights[bucket_ids], len(baseline)) * scale
        )
    return weights, strengths


def _misranking_probability(margin: np.ndarray) -> np.ndarray:
    """Return the probability that a text ranks below one whose strength is lower by ``margin``."""
    return 0.5 - 0.5 * np.tanh(0.5 * margin)


def _build_preference_pairs(
    grades: np.ndarray, pairs_per_example: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pairs of winner and loser indices into ``grades``, which must be sorted in ascending order."""
    anchors = np.repeat(np.arange(len(grades)), pairs_per_example)
    start, stop = (
        grades.searchsorted(grades[anchors], side) for side in ("left", "right")
    )
    others = np.random.default_rng(0).integers(len(grades) - (stop - start))
    others += (others >= start) * (stop - start)
    return np.maximum(anchors, others), np.minimum(anchors, others)


def _select_threshold(thresholds: np.ndarray, model: QualityModel) -> int:
    """Return the index of the threshold with the fewest training errors; among ties, the one nearest their midpoint."""
    good, bad = (
        np.sort(model.example_strengths[model.example_good == is_good])
        for is_good in (True, False)
    )
    errors = good.searchsorted(thresholds) + len(bad) - bad.searchsorted(thresholds)
    best = np.flatnonzero(errors == errors.min())
    return int(
        best[np.abs(thresholds[best] - thresholds[best[[0, -1]]].mean()).argmin()]
    )


def _extract_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    return _compute_dense_features(data), _hash_words(data).astype(np.int16)


def _hash_words(data: bytes) -> np.ndarray:
    present = np.zeros(_WORD_BUCKETS, bool)
    for chunk in iter_chunks(data):
        words = set(chunk.lower().translate(None, string.punctuation.encode()).split())
        present[np.fromiter(map(zlib.crc32, words), np.int64) % _WORD_BUCKETS] = True
    return np.flatnonzero(present)


def _compute_dense_features(data: bytes) -> np.ndarray:
    """Return ratios (0 to 1) averaged over chunks, their square roots to emphasize small values, and the log length."""
    ratios = sum(
        _compute_ratios(chunk) * len(chunk) for chunk in iter_chunks(data)
    ) / max(len(data), 1)
    return np.r_[ratios, np.sqrt(ratios), math.log1p(len(data))]


def _compute_ratios(chunk: bytes) -> np.ndarray:
    words = chunk.lower().split()
    lines = chunk.splitlines()
    size = max(len(chunk), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    unique_in_windows = sum(
        len(set(words[i : i + _RECENT_WORDS]))
        for i in range(0, len(words), _RECENT_WORDS)
    )
    word_stats = [
        len(words) - unique_in_windows,
        sum(map(eq, words, words[1:])),
        max(len(words) - 1, 0) - len(set(zip(words, words[1:]))),
        max(Counter(words).values(), default=1) - 1,
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths >= 20),
    ]
    byte_stats = [
        *_CHARACTER_SET_MATRIX
        @ np.bincount(np.frombuffer(chunk, np.uint8), minlength=256),
        sum(map(len, lines)) - sum(map(len, set(lines))),
        max(len(chunk) - len(zlib.compress(chunk, 1)), 0),
    ]
    return np.concatenate(
        [np.divide(word_stats, max(len(words), 1)), np.divide(byte_stats, size)]
    )
