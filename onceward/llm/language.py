"""Language identification with averaged embeddings of hashed character n-grams and a linear softmax.

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2017). Embeddings
are initialized to zero, so text in an unseen script favors no language and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import nest_input_columns, unnest_input_columns, text_or_empty
from onceward.llm.sampling import balanced_sample, hash_texts
from onceward.llm.texts import iter_decoded_chunks, apply_text_udf
from onceward.runtime.scratch import temporary_tables

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A linear softmax gains nothing from having more dimensions than languages.
_MAX_DIMENSIONS = 16
_STEPS = 1500
_BATCH_GRAMS = 2048
_LEARNING_RATE = 0.5
# Number of n-grams randomly sampled per text for training and calibration. The smallest is about two words.
_SAMPLE_SIZES = (32, 64, 128, 256)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one ``embeddings`` column per n-gram bucket and one ``softmax`` column per language.

    The logits of a text with ``n`` n-grams are scaled by ``sharpness * n / (n + caution)``.
    """

    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    caution: float = 0.0
    min_score: float = 1.0

    def predict(self, data: bytes) -> tuple[str, float]:
        embedding_sum = np.zeros(len(self.embeddings))
        ngram_count = 0
        for ngrams in _hash_ngrams(data):
            embedding_sum += [
                row.take(ngrams).sum(dtype=np.float64) for row in self.embeddings
            ]
            ngram_count += len(ngrams)
        if not ngram_count or not self.languages:
            return UNDETERMINED, 0.0
        probs = _softmax(
            embedding_sum @ self.softmax * self.sharpness / (ngram_count + self.caution)
        )
        return self.languages[probs.argmax()], float(probs.max())


def fit_languages(
    docs: DataFrame,
    *,
    language_column: str = "lang",
    text_column: str = "text",
    max_examples: int = 8000,
    grams_per_example: int = 1024,
    precision: float = 0.99,
    reject_share: float = 0.01,
) -> LanguageModel:
    """Train a classifier with SGD on at most ``max_examples`` distinct texts, balanced across languages.

    Each text is represented by ``grams_per_example`` n-grams sampled evenly from the whole text. A fifth of each
    language's texts is held out to calibrate the scores and then the threshold. This is the lowest threshold that
    reaches ``precision`` on the held-out samples while rejecting at least the lowest-scoring ``reject_share``.
    Rows with a null language and texts with no letters are ignored, and duplicate rows count once. With no training
    data, the model predicts every text as undetermined.
    """
    with temporary_tables():
        labelled = hash_texts(docs, text_column, label=language_column)
        labelled = labelled.withColumn("label", F.col("label").cast("string"))
        sample = balanced_sample(docs, text_column, labelled, max_examples)
        sampled_ngrams = apply_text_udf(
            partial(_sample_ngrams, size=grams_per_example), F.col("text"), "binary"
        )
        table = sample.select(
            "label", "text_hash", sampled_ngrams.alias("grams")
        ).toArrow()
    table = table.drop_null().sort_by(
        [("label", "ascending"), ("text_hash", "ascending")]
    )
    if not len(table):
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    languages, label_starts, labels = np.unique(
        table["label"].to_numpy(), return_index=True, return_inverse=True
    )
    ngrams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.int32).reshape(
        len(table), -1
    )

    rng = np.random.default_rng(0)
    held_out = (
        np.arange(len(labels)) - label_starts[labels] + 1
    ) % _CALIBRATION_STRIDE == 0
    weights = _train_adagrad(ngrams[~held_out], labels[~held_out], len(languages), rng)
    held_out = held_out if held_out.any() else ~held_out
    calibration = _calibrate(
        *weights, ngrams[held_out], labels[held_out], precision, reject_share, rng
    )
    return LanguageModel(languages.tolist(), *weights, *calibration)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the calibrated ``lang_score`` and ``lang_accepted`` from the full text, without a shuffle.

    Rejected texts still report their most likely language, and ties are broken alphabetically. A text that is null,
    empty or has no letters is rejected as ``und`` with score 0. Returns one row per input row, including duplicates,
    so empty input gives empty output. Other columns pass through unchanged unless an output column has the same name.
    """
    prediction = apply_text_udf(
        model.predict,
        text_or_empty(text_column),
        "struct<language: string, score: double>",
    )
    rows = nest_input_columns(docs, guess=prediction)
    score = F.col("guess.score")
    return unnest_input_columns(
        rows,
        lang_pred=F.col("guess.language"),
        lang_score=score,
        lang_accepted=score >= model.min_score,
    )


def _hash_ngrams(data: bytes) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets for each chunk with letters, lowercased and with a single space around each word."""
    for chunk in iter_decoded_chunks(data):
        code_points = np.frombuffer(f" {chunk.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        if is_letter.any():
            symbols = np.where(is_letter, code_points, np.uint32(ord(" ")))[
                is_letter | np.r_[True, is_letter[:-1]]
            ]
            hashes = [symbols * _HASH_MULTIPLIER]
            for size in range(1, _MAX_NGRAM_LENGTH):
                hashes.append((hashes[-1][:-1] + symbols[size:]) * _HASH_MULTIPLIER)
            yield (np.concatenate(hashes) >> np.uint32(32 - _BUCKET_BITS)).astype(
                np.intp
            )


def _sample_ngrams(data: bytes, size: int) -> bytes | None:
    """Sample ``size`` n-grams roughly in proportion to their frequency in the full text."""
    chunk_counts = [np.unique_counts(ngrams) for ngrams in _hash_ngrams(data)]
    if not chunk_counts:
        return None
    buckets, counts = map(np.concatenate, zip(*chunk_counts))
    cum_counts = np.cumsum(counts)
    return (
        buckets[
            cum_counts.searchsorted((np.arange(size) + 0.5) * cum_counts[-1] / size)
        ]
        .astype(np.int32)
        .tobytes()
    )


def _train_adagrad(
    ngrams: np.ndarray, labels: np.ndarray, num_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and softmax weights by minimizing cross-entropy with mini-batch AdaGrad."""
    dimensions = min(num_languages, _MAX_DIMENSIONS)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    softmax = np.linalg.qr(
        rng.standard_normal((num_languages, dimensions), np.float32)
    ).Q.T
    embedding_grad_sq_sum = np.full(len(embeddings), 1e-9, np.float32)
    softmax_grad_sq_sum = 1e-3
    for step in range(_STEPS * -(-num_languages // 8)):
        size = _SAMPLE_SIZES[step % len(_SAMPLE_SIZES)]
        batch_indices = rng.integers(len(ngrams), size=_BATCH_GRAMS // size)
        batch = ngrams[
            batch_indices[:, None],
            rng.integers(ngrams.shape[1], size=(len(batch_indices), size)),
        ]
        hidden = embeddings[batch].mean(axis=1)
        error = _softmax(hidden @ softmax)
        error[np.arange(len(batch_indices)), labels[batch_indices]] -= 1

        buckets, inverse = np.unique(batch, return_inverse=True)
        bucket_counts = np.zeros((len(buckets), len(batch_indices)), np.float32)
        np.add.at(
            bucket_counts,
            (inverse.reshape(batch.shape), np.arange(len(batch_indices))[:, None]),
            1,
        )
        grad = bucket_counts @ (error @ softmax.T) / batch.size
        embedding_grad_sq_sum[buckets] += (grad**2).mean(axis=1)
        embeddings[buckets] -= (
            _LEARNING_RATE * grad / np.sqrt(embedding_grad_sq_sum[buckets])[:, None]
        )
        grad = hidden.T @ error / len(batch_indices)
        softmax_grad_sq_sum += (grad**2).sum()
        softmax -= _LEARNING_RATE * grad / np.sqrt(softmax_grad_sq_sum)
    return np.ascontiguousarray(embeddings.T), softmax


def _calibrate(
    embeddings: np.ndarray,
    softmax: np.ndarray,
    ngrams: np.ndarray,
    labels: np.ndarray,
    precision: float,
    reject_share: float,
    rng: np.random.Generator,
) -> tuple[float, float, float]:
    """Return the ``sharpness`` and ``caution`` that maximize held-out likelihood, and the ``min_score`` threshold."""
    samples = [
        ngrams[:, rng.integers(ngrams.shape[1], size=size)]
        for size in (8, 16, *_SAMPLE_SIZES)
    ]
    logit_sums = np.concatenate(
        [
            embeddings[:, sample].sum(axis=2, dtype=float).T @ softmax
            for sample in samples
        ]
    )
    counts = np.repeat([sample.shape[1] for sample in samples], len(labels))[:, None]
    y_true = np.tile(labels, len(samples))
    # As in Platt scaling, smooth the targets by assuming one extra error, which keeps the scores from saturating.
    smoothing = 1 / (len(y_true) + 2)
    num_languages = softmax.shape[1]
    targets = (
        np.eye(num_languages)[y_true] * (1 - smoothing) + smoothing / num_languages
    )

    def predict_proba(sharpness: float, caution: float) -> np.ndarray:
        return _softmax(logit_sums * sharpness / (counts + caution))

    grid = product(np.geomspace(0.125, 8, 25).tolist(), (0.0, 4.0, 16.0, 64.0))
    best = max(
        grid,
        key=lambda params: (targets * np.log(predict_proba(*params) + 1e-300)).sum(),
    )
    scores = predict_proba(*best).max(axis=1)
    is_correct = logit_sums.argmax(axis=1) == y_true
    desc_order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[desc_order]) >= precision * np.arange(
        1, len(scores) + 1
    )
    return *best, float(
        max(
            scores[desc_order][meets_precision].min(initial=1),
            np.quantile(scores, reject_share),
        )
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
