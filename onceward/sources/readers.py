"""A source definition shared by batch and streaming reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from onceward.errors import ConfigError, EmptySource
from onceward.sources import csv_lines, json_lines


@dataclass(frozen=True)
class Source:
    """A source in any Spark format, ``json-lines`` or ``csv-lines``. Options are passed to the reader unchanged.

    File streams require a schema. With ``infer_schema``, it is inferred from a batch read on every
    start, and ``schema`` is only a fallback while there is no data to infer from. ``columns`` are SQL
    expressions that add or replace columns; they must be deterministic across batch replays.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    infer_schema: bool = False
    schema: StructType | str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the source as a batch DataFrame."""
        return self._derive(self._load(spark.read, self.resolve_schema(spark)))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._derive(self._load(spark.readStream, self.resolve_schema(spark)))

    def resolve_schema(self, spark: SparkSession) -> StructType | None:
        """Return the schema to pass to the reader, or None if the source should provide it."""
        declared = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        if not (
            self.infer_schema or (declared is None and self.format == json_lines.FORMAT)
        ):
            return declared
        inferred = self._infer(spark)
        if inferred is None and declared is None:
            raise EmptySource(f"the {self.format} source has no files yet")
        return declared if inferred is None else inferred

    def with_schema(self, schema: StructType | None) -> Source:
        """Return a copy of this source that uses ``schema``, with ``infer_schema`` disabled."""
        return replace(self, schema=schema, infer_schema=False)

    def _infer(self, spark: SparkSession) -> StructType | None:
        if self.format == json_lines.FORMAT:
            lines_df = spark.read.format("text").options(**self.options).load()
            inferred = json_lines.infer_schema(lines_df)
            # If every line is corrupt the schema is empty, but the lines must still be delivered.
            return None if not inferred.fields and lines_df.isEmpty() else inferred
        try:
            return self._load(spark.read, None).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType | None
    ) -> DataFrame:
        reader = reader.options(**self.options)
        if self.format == json_lines.FORMAT:
            lines_df = reader.format("text").load()
            return json_lines.parse(lines_df, schema, self.options)
        if self.format == csv_lines.FORMAT:
            if schema is None:
                raise ConfigError(
                    f"{csv_lines.FORMAT} needs a declared schema and cannot infer one"
                )
            return csv_lines.load(reader, schema, self.options)
        return reader.load(format=self.format, schema=schema)

    def _derive(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: F.expr(sql) for name, sql in self.columns.items()})
