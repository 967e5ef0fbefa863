"""Queries that run the corpus operators with standard settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id, text, lang``), ``labels`` (``doc_id, quality, toxic``), ``benchmark``
(``item_id, text``) and ``embeddings`` (``vec_id, embedding``). Each query reports on every row, with digests in place
of long outputs. Classifiers are trained with one fold of the documents held out for measuring accuracy.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ConfigError
from onceward.llm.decontamination import Benchmark
from onceward.llm.embedding_dedup import embedding_groups
from onceward.llm.language import fit_languages, identify_language
from onceward.llm.packing import pack_pieces
from onceward.llm.quality import cut_at_quantile, fit_quality, score_quality
from onceward.llm.rows import text_or_empty
from onceward.llm.secret_scan import SECRET_RULES, scan_secrets
from onceward.llm.sharding import SlotMaps, assign_shards, with_positions
from onceward.llm.simhash import simhash_groups
from onceward.llm.substring_dedup import remove_repeats
from onceward.llm.tokens import token_pieces
from onceward.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from onceward.runtime.scratch import create_work_folder
from onceward.sources.tables import Tables

SEQUENCE_TOKENS = 2048
SHARDS = 16


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, and summarize the removed and remaining text per document."""
    cleaned = remove_repeats(_texts(spark, sf_dir), 200)
    return cleaned.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into 2048-token sequences, and return each piece's placement."""
    pieces = token_pieces(_texts(spark, sf_dir), default_tokenizer(), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group vectors connected at a cosine similarity threshold of 0.95, and keep the first of each group."""
    return embedding_groups(
        Tables(spark, sf_dir)["embeddings"].select("vec_id", "embedding"), 0.95
    ).drop("embedding")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, and classify scores of 0.5 or higher as toxic."""
    scored = score_toxicity(_texts(spark, sf_dir), toxicity_model(spark, sf_dir))
    score = F.col("toxicity")
    return scored.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in SECRET_RULES]
    return scan_secrets(_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def slot_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size. ``slot`` is a document's position in its shard."""
    docs = _texts(spark, sf_dir)
    slot_map = SlotMaps(spark, create_work_folder(spark, "slot-maps")).rebalance(
        docs, SHARDS
    )
    assigned = (
        assign_shards(docs, slot_map)
        .withColumn("text_crc32", F.crc32(text_or_empty("text")))
        .drop("text")
    )
    return with_positions(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and the benchmark items matched."""
    marked = Benchmark(Tables(spark, sf_dir)["benchmark"], 10).mark(
        _texts(spark, sf_dir)
    )
    return marked.select(
        "doc_id",
        "n_words",
        _total_span_length("hits").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, and flag whether the prediction meets the confidence threshold."""
    docs = Tables(spark, sf_dir)["documents"]
    held_out = _is_in_fold(2, 4)
    return identify_language(
        docs.select("doc_id", "text"), fit_languages(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 3-word shingles differ in at most 3 bits."""
    groups = simhash_groups(_texts(spark, sf_dir), shingle_words=3, radius=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality. The quantile that separates good from bad maps to a score of 0.3."""
    docs = _texts(spark, sf_dir)
    held_out = _is_in_fold(0, 5)
    model = fit_quality(docs.where(~held_out), Tables(spark, sf_dir)["labels"])
    return cut_at_quantile(
        score_quality(docs, model).drop("text"), model, pass_mark=0.3
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in ``sf_dir``, excluding the held-out fold."""
    return fit_toxicity(
        _texts(spark, sf_dir).where(~_is_in_fold(0, 5)), Tables(spark, sf_dir)["labels"]
    )


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE vocabulary, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir)["documents"].select("doc_id", "text")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
