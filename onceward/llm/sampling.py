"""Bounded, deterministic sampling of labelled texts for model training."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import named, text_or_empty
from onceward.operators.joins import lookup_join
from onceward.runtime.scratch import materialize

MAX_LABELS = 1000

_SAMPLING_HASH_RANGE = 1 << 53


def hash_texts(docs: DataFrame, text_column: str, **extra_columns: str) -> DataFrame:
    """Select ``text, text_hash`` and any ``extra_columns``, given as ``new_name="source_column"``."""
    text = text_or_empty(text_column)
    renamed = (named(old).alias(new) for new, old in extra_columns.items())
    return docs.select(
        text.alias("text"), F.xxhash64(text).alias("text_hash"), *renamed
    )


def get_labelled_hashes(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``text_hash, label`` for each non-null label whose id matches a document. No text is shuffled."""
    valid_labels = (
        labels.select(named(id_column).alias("id"), named(label_column).alias("label"))
        .dropna()
        .distinct()
    )
    return lookup_join(
        hash_texts(docs, text_column, id=id_column), valid_labels, ["id"]
    ).select("text_hash", "label")


def balanced_sample(
    docs: DataFrame, text_column: str, labelled: DataFrame, size: int
) -> DataFrame:
    """Sample at most ``size`` distinct ``text_hash, label`` pairs from ``labelled``, and join in their ``text``.

    The sample is roughly balanced across labels, and a rare label's unused quota goes to the others. Selection
    depends only on texts and labels, not on ids, row order or partitioning. Null labels are ignored.
    """
    examples = materialize(labelled.select("text_hash", "label").dropna().distinct())
    counts = examples.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    label_count = (
        F.create_map(*map(F.lit, chain.from_iterable(counts)))[F.col("label")]
        if counts
        else F.lit(0)
    )
    # Approximate rank of each example within its label, in pseudorandom order.
    approx_rank = (
        F.pmod(F.xxhash64("text_hash", "label"), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * label_count
    )
    selected = (
        examples.where(approx_rank < 2 * size + 100)
        .orderBy(approx_rank, "text_hash", "label")
        .limit(size)
    )
    sample = hash_texts(docs, text_column).join(F.broadcast(selected), "text_hash")
    return sample.dropDuplicates(["text_hash", "label"])
