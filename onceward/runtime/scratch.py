"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate tables are written there rather than kept on executors, so they outlive the loss of any
machine. Only uniquely named subfolders that this module created are ever removed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onceward.errors import ConfigError
from onceward.runtime.parquet import read_parquet, write_parquet
from onceward.runtime.paths import SharedPath
from onceward.runtime.session import session_settings
from onceward.runtime.sizing import fits_one_task, slice_count

# Without this, a materialized table's shuffle files stay on disk until the next JVM garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_temp_table_scope: ContextVar[ExitStack | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="onceward-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def create_work_folder(spark: SparkSession, label: str) -> SharedPath:
    """Create a directory that persists until the application exits, for output that is read lazily."""
    return get_shared_root(spark).session_folder(label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[SharedPath]:
    """Yield a new directory that is deleted when the ``with`` block exits."""
    with get_shared_root(spark).draft(label) as temp_dir:
        yield temp_dir.make_folder()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, on exit, every table that ``materialize`` writes inside the block.

    Sinks wrap each batch in this so that long-running streams do not accumulate scratch data. Yields
    a ``materialize`` function bound to the enclosing scope, for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_write_table, _temp_table_scope.get())
    with ExitStack() as cleanup:
        cleanup.callback(_temp_table_scope.reset, _temp_table_scope.set(cleanup))
        yield materialize_in_outer_scope


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared storage and read it back, so it is computed only once.

    The shuffle partition count scales with the input size, even if the session's setting is lower.
    """
    return _write_table(_temp_table_scope.get(), rows)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is small enough that recomputing is cheaper."""
    return rows if fits_one_task(rows) else materialize(rows)


def _write_table(cleanup: ExitStack | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    if cleanup is None:
        table_dir = create_work_folder(spark, "table")
    else:
        table_dir = cleanup.enter_context(temporary_folder(spark, "table"))
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(slice_count(rows)),
            **_SHUFFLE_CLEANUP_SETTINGS,
        },
    ):
        write_parquet(rows, table_dir / "rows")
    return read_parquet(table_dir / "rows", rows.schema)
