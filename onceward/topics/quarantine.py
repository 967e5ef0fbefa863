"""Quarantine storage for rows that must not be sent."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from onceward.functions.payloads import MICROSECOND_TIMESTAMP_OPTIONS, to_payload
from onceward.plans.delivery import Encoding
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.sizing import cached
from onceward.sources.staging import write_if_absent


@dataclass(frozen=True)
class Quarantine:
    """A Parquet folder for rows that match ``condition``. Rows are stored in full, once per batch.

    Each batch's subfolder is named from its ID and a digest of its ``delivery_key`` (topic and base offsets) and the
    quarantined rows. This makes replays idempotent, and other writers sharing the folder are not mistaken for replays.
    """

    folder: Location
    condition: Column

    def screen(
        self, df: DataFrame, batch_id: int = 0, delivery_key: str = ""
    ) -> DataFrame:
        """Quarantine this batch's matching rows, unless an earlier attempt already did, and return the valid rows."""
        return self._set_aside(self._marked(df), batch_id, delivery_key)

    @contextmanager
    def screening(
        self, df: DataFrame, batch_id: int, delivery_key: str = ""
    ) -> Iterator[DataFrame]:
        """Run ``screen`` as a context manager, caching so that the rows and the condition are evaluated once."""
        with cached(self._marked(df), eager=False) as flagged_df:
            yield self._set_aside(flagged_df, batch_id, delivery_key)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that would not be quarantined."""
        return _filter_by_quarantine_flag(self._marked(df), held_back=False)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all rows quarantined so far."""
        reader = (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", True)
        )
        return reader.parquet(str(self.folder), recursiveFileLookup=True)

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add the quarantine flag column. Only a projection, not a filter, can expand a ``*`` in the condition."""
        return df.withColumn("_held_back", F.coalesce(self.condition, F.lit(False)))

    def _set_aside(
        self, flagged_df: DataFrame, batch_id: int, delivery_key: str
    ) -> DataFrame:
        """Write the flagged rows, computing their folder name's digest in the same pass, and return the valid rows."""
        observation = Observation()
        row_hash = F.xxhash64(
            to_payload(F.struct("*"), MICROSECOND_TIMESTAMP_OPTIONS)
        ).cast("decimal(20)")
        quarantined_df = (
            _to_parquet_compatible(
                _filter_by_quarantine_flag(flagged_df, held_back=True)
            )
            .withColumn("_held_hash", row_hash)
            .observe(
                observation,
                F.count("*").alias("count"),
                F.sum("_held_hash").alias("checksum"),
            )
            .drop("_held_hash")
        )

        def build_folder_name() -> str:
            metrics = observation.get
            digest = sha256(
                f"{delivery_key} {metrics['count']} {metrics['checksum']}".encode()
            ).hexdigest()[:32]
            return f"batch-{batch_id}-{digest}"

        write_if_absent(
            quarantined_df,
            SharedPath(flagged_df.sparkSession, self.folder),
            build_folder_name,
        )
        return _filter_by_quarantine_flag(flagged_df, held_back=False)


def _filter_by_quarantine_flag(flagged_df: DataFrame, held_back: bool) -> DataFrame:
    return flagged_df.where(F.col("_held_back") == held_back).drop("_held_back")


def _to_parquet_compatible(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if Parquet supports its schema; otherwise serialize each row to JSON in ``row_json``."""
    if _is_parquet_compatible(df.schema):
        return df
    return df.select(
        to_payload(F.struct("*"), MICROSECOND_TIMESTAMP_OPTIONS).alias("row_json")
    )


def _is_parquet_compatible(data_type: DataType) -> bool:
    """Return False for empty structs and field names that differ only by case, which JSON sources can produce."""
    if isinstance(data_type, StructType):
        num_unique = len({name.lower() for name in data_type.names})
        return 0 < num_unique == len(data_type) and all(
            _is_parquet_compatible(field.dataType) for field in data_type
        )
    return not isinstance(data_type, ArrayType) or _is_parquet_compatible(
        data_type.elementType
    )


def exceeds_size_limit(max_bytes: int, encoding: Encoding | str) -> Column:
    """Return a condition that matches rows whose message payload is larger than ``max_bytes``.

    A broker rejects an oversized message on every attempt, which would block the rest of its partition.
    """
    return F.octet_length(Encoding.of(encoding).payload()) > max_bytes
