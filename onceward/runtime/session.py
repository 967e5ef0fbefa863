"""SparkSession builders and utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# By default, each streaming query run gets its own class loader and recompiles all generated code.
# That isolation only benefits sessions with their own artifacts, and this library adds none.
SHARED_CODEGEN_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# Results never depend on these settings; they only improve performance or reduce noise.
CLUSTER_SETTINGS = {
    **SHARED_CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def get_job_session(app_name: str) -> SparkSession:
    """Get or create the session for a submitted job. ``spark-submit`` settings override the defaults."""
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in CLUSTER_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def get_local_session(
    cores: int = 8, task_attempts: int = 1, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    merged_settings = {
        **CLUSTER_SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores},{task_attempts}]").appName(
        "onceward"
    )
    return builder.config(map=merged_settings).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so another thread can change its settings without affecting the original."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of driver-side metadata, such as one row per partition.

    Using Arrow gives Spark exact size statistics and avoids starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def infer_json_schema(json_df: DataFrame) -> StructType:
    """Infer the schema of a single-column DataFrame of JSON strings, with case-sensitive field names."""
    spark = json_df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    json_dataset = getattr(json_df._jdf, "as")(encoder)
    reader = spark._jsparkSession.read().option(
        "columnNameOfCorruptRecord", "_onceward_corrupt"
    )
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return DataFrame(reader.json(json_dataset), spark).schema
