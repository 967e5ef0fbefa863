"""Five-stage pipeline that turns raw documents into packed training sequences.

``sf_dir`` is a directory of Parquet tables: ``documents``, the ``labels`` used to train the toxicity model, and the
``benchmark`` that must not leak into the training data. Every stage except the last preserves its input columns.
Null and empty texts are treated as clean documents and as duplicates of each other. See the operators in
``onceward.llm`` for the handling of null ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.llm.decontamination import Benchmark
from onceward.llm.packing import pack_pieces
from onceward.llm.queries import SEQUENCE_TOKENS, default_tokenizer, toxicity_model
from onceward.llm.secret_scan import redact_secrets
from onceward.llm.simhash import drop_near_duplicates
from onceward.llm.tokens import token_pieces
from onceward.llm.toxicity import drop_toxic
from onceward.runtime.scratch import materialize, temporary_tables
from onceward.sources.tables import Tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the dataset's toxicity model scores 0.5 or higher. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return Benchmark(
        Tables(spark, sf_dir)["benchmark"], window_words=10
    ).remove_documents(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, checksum and position in a 2048-token sequence."""
    pieces = token_pieces(
        docs.select("doc_id", "text"), default_tokenizer(), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result to shared storage."""
    docs = Tables(spark, sf_dir)["documents"]
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_tables() as keep:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
