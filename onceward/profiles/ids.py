"""Profile candidate id columns used to partition and order a source's records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.functions.routing import partition_for_id
from onceward.runtime.session import create_local_dataframe


def profile_uniqueness(
    df: DataFrame, batch_col: str, candidate_cols: Sequence[str], payload: Column
) -> DataFrame:
    """Check, per batch, whether each candidate column is unique and gives a deterministic order on its own.

    All candidate columns must have the same type. Conflicting payloads are detected by comparing the min
    and max payload hash, which needs only two values per id regardless of its row count.
    """
    id_stats_df = (
        df.select(batch_col, *candidate_cols, F.xxhash64(payload).alias("content"))
        .unpivot([batch_col, "content"], list(candidate_cols), "id_column", "id")
        .groupBy(batch_col, "id_column", "id")
        .agg(
            F.count("*").alias("rows"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
    )
    has_id = F.col("id").isNotNull()
    return id_stats_df.groupBy(batch_col, "id_column").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(has_id, 0).otherwise(F.col("rows"))).alias("null_ids"),
        F.count("id").alias("distinct_ids"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
        F.count_if(has_id & F.col("conflicting")).alias("conflicting_ids"),
        (F.count("id") == F.sum("rows")).alias("is_unique"),
        (~F.bool_or("conflicting")).alias("replay_safe"),
    )


def spread(
    df: DataFrame,
    candidate_cols: Sequence[str],
    partition_counts: Sequence[int],
    payload: Column,
) -> DataFrame:
    """Measure partition skew for each candidate column and partition count in a single scan.

    ``skew`` is the ratio of the largest partition's row count to the mean, and therefore the factor by
    which delivery to a broker would be slower than with evenly distributed rows.
    """
    options = [(name, count) for name in candidate_cols for count in partition_counts]
    assignments = F.posexplode(
        F.array(*(partition_for_id(name, count) for name, count in options))
    )
    partition_stats_df = (
        df.select(*candidate_cols, F.octet_length(payload).alias("bytes"))
        .select("bytes", assignments.alias("option", "partition_no"))
        .groupBy("option", "partition_no")
        .agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
    )
    option_stats_df = partition_stats_df.groupBy("option").agg(
        F.count("*").alias("used"),
        F.sum("rows").alias("total"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.min_by("partition_no", F.struct(-F.col("rows"), "partition_no")).alias(
            "fullest_partition"
        ),
        F.max("bytes").alias("max_bytes"),
    )
    options_df = create_local_dataframe(
        df.sparkSession,
        [(index, *option) for index, option in enumerate(options)],
        "option int, id_column string, partition_count int",
    )
    empty_partitions = (F.col("partition_count") - F.col("used")).cast("int")
    return (
        options_df.join(option_stats_df, "option", "left")
        .fillna(0)
        .select(
            "id_column",
            "partition_count",
            F.when(empty_partitions > 0, 0)
            .otherwise(F.col("min_rows"))
            .alias("min_rows"),
            "max_rows",
            empty_partitions.alias("empty_partitions"),
            "fullest_partition",
            "max_bytes",
            F.try_divide(F.col("max_rows") * F.col("partition_count"), "total").alias(
                "skew"
            ),
        )
    )


def measure_growth_impact(
    df: DataFrame, files_df: DataFrame, topics_df: DataFrame, factor: float
) -> DataFrame:
    """Count the ids that would be reassigned, losing ordering, if each topic's partition count grew by ``factor``."""
    partition_counts_df = topics_df.select(
        "topic",
        F.col("partition_count").alias("old_count"),
        F.ceil(F.col("partition_count") * factor).cast("int").alias("new_count"),
    )
    is_reassigned = partition_for_id("id", F.col("old_count")) != partition_for_id(
        "id", F.col("new_count")
    )
    impact_df = (
        df.where(F.col("id").isNotNull())
        .join(files_df.join(partition_counts_df, "topic"), "file_id")
        .groupBy("topic", "id", is_reassigned.alias("moves"))
        .agg(F.count("*").alias("rows"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("ids"),
            F.count_if("moves").alias("moved_ids"),
            F.sum(F.when(F.col("moves"), F.col("rows"))).alias("moved_rows"),
        )
    )
    return partition_counts_df.join(impact_df, "topic", "left").fillna(0)


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values found in at least ``min_support`` of a column's non-null rows, with counts in ``rows``.

    A frequent-items sketch finds candidates with no false negatives, and a second scan counts only
    those candidates. The column's other values are never shuffled.
    """
    values_df = df.select(F.col(column).alias("value")).dropna()
    sketch_df = values_df.freqItems(["value"], support=min_support / 2)
    # The sketch has 2 / min_support counters regardless of input size, so it is safe to broadcast.
    candidates_df = F.broadcast(
        sketch_df.select(F.explode("value_freqItems").alias("candidate"))
    )
    counts_df = (
        values_df.join(candidates_df, F.col("value") == F.col("candidate"), "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("rows"))
        .agg(
            F.collect_list(F.struct("candidate", "rows")).alias("counts"),
            F.sum("rows").alias("total"),
        )
    )
    return (
        counts_df.select("total", F.inline("counts"))
        .where(
            F.col("candidate").isNotNull()
            & (F.col("rows") / F.col("total") >= min_support)
        )
        .select(F.col("candidate").alias(column), "rows")
    )
