"""Queries that prepare a source for delivery by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.functions.payloads import to_payload
from onceward.operators.dedup import get_latest_per_key
from onceward.runtime.scratch import create_work_folder
from onceward.sources.tables import DATA_COLUMNS, ID_COLUMN, Tables
from onceward.topics.quarantine import Quarantine


def dedup_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the source to the latest row per id, and quarantine rows with a null id."""
    null_id_quarantine = Quarantine(
        create_work_folder(spark, "quarantine"), F.col(ID_COLUMN).isNull()
    )
    valid_df = null_id_quarantine.screen(Tables(spark, sf_dir).data())
    return get_latest_per_key(
        valid_df, [ID_COLUMN], "event_time", to_payload(F.struct(*DATA_COLUMNS))
    )
