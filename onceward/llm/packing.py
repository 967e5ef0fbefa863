"""Pack document pieces into as few fixed-length training sequences as possible.

The packing plan is built from a histogram of piece lengths computed in Spark, so it covers the whole corpus and wastes
no space at partition boundaries. Each piece is then placed according to its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.llm.packing_plan import PackingPattern, plan_sequences
from onceward.llm.rows import nest_input_columns, named, unnest_input_columns
from onceward.operators.numbering import number_by_slices
from onceward.runtime.scratch import materialize
from onceward.runtime.session import create_local_dataframe
from onceward.runtime.sizing import broadcast_if_small

_PLACEMENT_SCHEMA = "length long, first_rank long, stop_rank long, each long, first_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    length_column: str = "length",
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` (the piece's start position in that sequence).

    Pieces of equal length are placed in order of a hash of ``key_columns``, which mixes the corpus
    deterministically. Keys may be null or duplicated: every row gets its own position, and only rows that tie on
    length and key may swap between runs. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    Empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    key_hash = F.xxhash64(*map(named, key_columns))
    rows = materialize(
        nest_input_columns(
            pieces, length=named(length_column).cast("long"), draw=key_hash
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placements = create_local_dataframe(
        pieces.sparkSession,
        _iter_placements(plan_sequences(counts, capacity)),
        _PLACEMENT_SCHEMA,
    )

    ranked = number_by_slices(rows, ["length"], ["draw"], "rank")
    placed = ranked.join(broadcast_if_small(placements), "length").where(
        "first_rank <= rank AND rank < stop_rank"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return unnest_input_columns(
        placed,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_rank, F.col("each")),
        offset=F.col("first_offset") + relative_rank % F.col("each") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, offsets``: each sequence's unpadded token ids and the start offsets of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.array_join(F.col("parts.ids").cast("array<string>"), "").cast("binary")
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_PLACEMENT_SCHEMA`` row for each run of equal lengths in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, run in groupby(lengths):
            run_size = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + run_size * num_sequences, run_size, first_sequence, offset
            next_rank[length] += run_size * num_sequences
            offset += run_size * length
        first_sequence += num_sequences
