"""Prepare text corpora for language model training.

Every operator takes and returns DataFrames. Multi-pass operators run their earlier passes eagerly and
materialize intermediate results in ``spark.checkpoint.dir``, so those results survive executor loss.
"""

from onceward.llm.decontamination import Benchmark
from onceward.llm.embedding_dedup import CellIndex, embedding_groups
from onceward.llm.language import fit_languages, identify_language
from onceward.llm.packing import assemble_sequences, pack_pieces
from onceward.llm.quality import cut_at_quantile, fit_quality, score_quality
from onceward.llm.secret_scan import SecretScanner, redact_secrets, scan_secrets
from onceward.llm.sharding import SlotMaps, assign_shards, with_positions, write_shards
from onceward.llm.simhash import drop_near_duplicates, simhash_groups
from onceward.llm.substring_dedup import remove_repeats
from onceward.llm.tokens import token_pieces
from onceward.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

__all__ = [
    "Benchmark",
    "CellIndex",
    "SecretScanner",
    "SlotMaps",
    "assemble_sequences",
    "assign_shards",
    "cut_at_quantile",
    "drop_near_duplicates",
    "drop_toxic",
    "embedding_groups",
    "fit_languages",
    "fit_quality",
    "fit_toxicity",
    "identify_language",
    "pack_pieces",
    "redact_secrets",
    "remove_repeats",
    "scan_secrets",
    "score_quality",
    "score_toxicity",
    "simhash_groups",
    "token_pieces",
    "with_positions",
    "write_shards",
]
