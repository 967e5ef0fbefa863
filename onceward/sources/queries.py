"""Queries that read and stage sources, using a folder of tables as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.runtime.scratch import create_work_folder
from onceward.sources.readers import Source
from onceward.sources.staging import append_files
from onceward.sources.tables import DATA_COLUMNS, DATA_SCHEMA, Tables
from onceward.streaming.sink import drain


def batch_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a job's source in batch mode to preview its input."""
    path = Tables(spark, sf_dir).pattern("source_rows")
    return Source("parquet", {"path": path}, schema=DATA_SCHEMA).read(spark)


def stream_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream a job's source with a declared schema and return all rows."""
    path = Tables(spark, sf_dir).pattern("source_rows")
    return _materialize_stream(
        spark, Source("parquet", {"path": path}, schema=DATA_SCHEMA)
    )


def inferred_schema_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream a source with a schema inferred from its files and return all rows."""
    path = Tables(spark, sf_dir).pattern("send_attempts")
    return _materialize_stream(
        spark, Source("parquet", {"path": path}, infer_schema=True)
    )


def staged_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each day's rows to a landing folder as multiple files, then read the folder back."""
    source_df = Tables(spark, sf_dir)["source_rows"]
    folder = create_work_folder(spark, "landing")
    for load_date, row_count in sorted(
        source_df.groupBy("load_date").count().collect()
    ):
        append_files(
            source_df.where(F.col("load_date") == load_date).select(*DATA_COLUMNS),
            folder,
            count=row_count,
        )
    return spark.read.schema(DATA_SCHEMA).parquet(str(folder))


def _materialize_stream(spark: SparkSession, source: Source) -> DataFrame:
    folder = create_work_folder(spark, "scan")
    stream_df = source.stream(spark)
    output_path = str((folder / "rows").make_folder())
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(folder / "checkpoint")
    )
    drain(writer.format("parquet").option("path", output_path))
    return spark.read.schema(stream_df.schema).parquet(output_path)
