"""Detect and remove benchmark text in training documents using only built-in SQL functions.

The benchmark's word n-grams are broadcast as a hash table. Each document's n-grams probe it map-side, and
hash matches are verified by comparing the text. Only matches are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import (
    ROW_KEY_COLUMNS,
    nested_text_or_empty,
    nest_input_columns,
    named,
    unnest_input_columns,
    row_key,
    text_or_empty,
)
from onceward.llm.spans import (
    between,
    index_range,
    bind_once,
    merge_spans,
    spans_or_empty,
    span,
)
from onceward.runtime.scratch import materialize, temporary_tables

# Words are runs of ASCII letters, digits and non-ASCII characters. Java matches named classes faster than ranges.
_WORD = r"[\p{Alnum}\P{ASCII}]++"
_SEPARATORS = r"[^\p{Alnum}\P{ASCII}]*+"
_BROADCAST_BYTES = 64 << 20
# Estimated overhead per broadcast hash table row and per array element, excluding the text itself.
_ROW_BYTES, _VALUE_BYTES = 96, 32


class Benchmark:
    """An n-gram index of benchmark items. N-grams are ``window_words`` words long, with ASCII letters lowercased.

    A shorter item produces a single n-gram, and one with null text or no words produces none. Rows with the same
    id count as one item. An item with a null id is matched but never listed in ``items``. If the hash table would
    exceed ``broadcast_bytes``, it is split into shards of that size, each requiring one pass over the documents.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = 10,
        *,
        id_column: str = "item_id",
        text_column: str = "text",
        broadcast_bytes: int = _BROADCAST_BYTES,
    ):
        if window_words < 1:
            raise ValueError("window_words must be positive")
        words = _with_words(
            items.select(
                named(id_column).cast("string"), text_or_empty(text_column)
            ).toDF("item", "text")
        )
        non_empty = words.withColumn(
            "width", F.least(F.size("words"), F.lit(window_words))
        ).where("width > 0")
        ngrams = _windows(non_empty, ["item"]).groupBy("hash", "width", "window")
        self._windows = materialize(
            ngrams.agg(F.sort_array(F.collect_set("item")).alias("items"))
        )
        self._broadcast_bytes = broadcast_bytes
        size_estimate = F.sum(
            F.octet_length("window") + _estimate_items_bytes() + _ROW_BYTES
        )
        total_bytes, self._widths = self._windows.agg(
            size_estimate, F.collect_set("width")
        ).first()
        self._parts = (total_bytes or 0) // broadcast_bytes + 1

    def mark(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, ``hits`` and ``items`` to every document.

        ``hits`` holds the merged spans of zero-based word positions covered by matching n-grams. ``items`` holds
        the ids of the matched benchmark items as sorted strings. Text is never truncated, and null text has no
        words. Each input row produces one output row, including duplicates and rows with a null id, so empty
        input gives empty output. Other columns are preserved unless an output column has the same name.
        """
        rows = nest_input_columns(docs, **row_key(id_column, text_column))
        with_counts = rows.withColumn(
            "n_words",
            F.regexp_count(nested_text_or_empty(text_column), F.lit(_WORD)).cast(
                "long"
            ),
        )
        return unnest_input_columns(
            with_counts.join(self._hits(rows, text_column), ROW_KEY_COLUMNS, "left"),
            n_words=F.col("n_words"),
            hits=spans_or_empty(F.col("hits")),
            items=F.coalesce("items", F.array().cast("array<string>")),
        )

    def remove_documents(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Drop documents in which ``mark`` finds a match and return the rest unchanged."""
        rows = nest_input_columns(docs, **row_key(id_column, text_column))
        return unnest_input_columns(
            rows.join(self._hits(rows, text_column), ROW_KEY_COLUMNS, "left_anti")
        )

    def remove_spans(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove the words matched by ``mark`` and their trailing separators, keeping every row."""

        def join_unmatched_tokens(tokens: Column) -> Column:
            gaps = between(F.col("hits"), F.size(tokens))
            unmatched = F.transform(
                gaps,
                lambda gap: F.slice(
                    tokens, gap["start"] + 1, gap["end"] - gap["start"]
                ),
            )
            return F.array_join(F.flatten(unmatched), "")

        rows = nest_input_columns(docs, **row_key(id_column, text_column))
        text = F.col("doc").getField(text_column)
        tokens = F.regexp_extract_all(text, F.lit(_WORD + _SEPARATORS), 0)
        cleaned = F.concat(
            F.regexp_extract(text, f"^{_SEPARATORS}", 0),
            bind_once(tokens, join_unmatched_tokens),
        )
        with_hits = rows.join(self._hits(rows, text_column), ROW_KEY_COLUMNS, "left")
        return unnest_input_columns(
            with_hits,
            **{text_column: F.when(F.col("hits").isNull(), text).otherwise(cleaned)},
        )

    def _hits(self, rows: DataFrame, text_column: str) -> DataFrame:
        """Return the row key, ``hits`` and ``items`` of each contaminated document.

        The result has a broadcast hint if its estimated size is within ``broadcast_bytes``.
        """
        words = _with_words(
            rows.select(
                *ROW_KEY_COLUMNS, nested_text_or_empty(text_column).alias("text")
            )
        )
        doc_ngrams = _windows(
            words.withColumn(
                "width", F.explode(F.lit(self._widths).cast("array<int>"))
            ),
            ROW_KEY_COLUMNS,
        )
        with temporary_tables() as save_result:
            shard_hits = [
                materialize(self._probe(doc_ngrams, shard))
                for shard in range(self._parts)
            ]
            per_doc = reduce(DataFrame.union, shard_hits).groupBy(*ROW_KEY_COLUMNS)
            per_doc = per_doc.agg(
                *(
                    F.flatten(F.collect_list(name)).alias(name)
                    for name in ("hits", "items")
                )
            )
            items = F.sort_array(F.array_distinct("items"))
            hits = save_result(
                per_doc.select(
                    *ROW_KEY_COLUMNS,
                    merge_spans(F.col("hits")).alias("hits"),
                    items.alias("items"),
                )
            )
        total_bytes = hits.agg(
            F.sum(F.size("hits") * _VALUE_BYTES + _estimate_items_bytes() + _ROW_BYTES)
        ).first()[0]
        return (
            F.broadcast(hits) if (total_bytes or 0) <= self._broadcast_bytes else hits
        )

    def _probe(self, doc_ngrams: DataFrame, shard: int) -> DataFrame:
        lookup = self._windows.where(
            F.pmod(F.hash("window"), F.lit(self._parts)) == shard
        )
        lookup = lookup.select("hash", F.col("window").alias("wanted"), "items")
        # Build an n-gram's text only when its hash matches. An equality predicate would make the text part of the
        # join key, and without the coalesce Spark would infer a null check on it before the join.
        text_matches = F.coalesce(
            F.col("window").between(F.col("wanted"), F.col("wanted")), F.lit(False)
        )
        matches = (
            doc_ngrams.join(F.broadcast(lookup), "hash")
            .where(text_matches)
            .groupBy(*ROW_KEY_COLUMNS)
        )
        matches = matches.agg(
            F.collect_set(span(F.col("start"), F.col("start") + F.col("width"))).alias(
                "hits"
            ),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        return matches.withColumn("hits", merge_spans(F.col("hits")))


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its normalized ``words`` and their ``hashes``."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = texts.withColumn(
        "words", F.regexp_extract_all(lowercased, F.lit(_WORD), 0)
    ).drop("text")
    return words.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _windows(words: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return one row per n-gram of ``width`` words, with its ``start``, its ``hash`` and its text in ``window``."""
    starts = words.withColumn(
        "start", F.explode(index_range(F.size("words") - F.col("width") + 1))
    )
    hashes, ngram = (
        F.slice(name, F.col("start") + 1, F.col("width"))
        for name in ("hashes", "words")
    )
    return starts.select(
        *carried,
        "start",
        "width",
        F.xxhash64(hashes).alias("hash"),
        F.array_join(ngram, " ").alias("window"),
    )


def _estimate_items_bytes() -> Column:
    return (
        F.octet_length(F.array_join("items", "")).cast("long")
        + F.size("items") * _VALUE_BYTES
    )
