"""Path utilities for the cluster's shared Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible from every node in the cluster.

    Spark reads and writes all data. This class handles the small metadata files alongside it and
    the renames that commit completed output, so the file system must support atomic renames.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._location = str(location)

    def __str__(self) -> str:
        return self._location

    def __repr__(self) -> str:
        return f"SharedPath({self._location!r})"

    def __truediv__(self, name: object) -> SharedPath:
        child = SharedPath(self.spark, f"{self._location.rstrip('/')}/{name}")
        child._file_system = self._file_system
        return child

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark,
            self._file_system.makeQualified(self._path).getParent().toString(),
        )

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if none was given."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> SharedPath:
        self._file_system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding those Spark's readers treat as hidden."""
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_class.open(self._file_system.getConf(), self._path)
        ) as reader:
            return reader.getRecordCount()

    def publish_as(self, target: SharedPath) -> bool:
        """Rename this completed file or directory to ``target``. Return False if ``target`` already exists."""
        if target.exists():
            return False
        if not self._file_system.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"could not rename {self} to {target}")
        # If a concurrent writer created the target directory after the check above, Hadoop moves the source into it.
        return not (target / self._path.getName()).exists()

    @contextmanager
    def draft(self, prefix: str = "_draft") -> Iterator[SharedPath]:
        """Yield a unique staging path in this directory, and delete anything left at that path on exit."""
        path = self / f"{prefix}-{uuid4().hex}"
        try:
            yield path
        finally:
            self._file_system.delete(path._path, True)

    def session_folder(self, prefix: str) -> SharedPath:
        """Create a unique subdirectory that is deleted when the application exits."""
        path = (self / f"{prefix}-{uuid4().hex}").make_folder()
        self._file_system.deleteOnExit(path._path)
        return path


Location = str | os.PathLike | SharedPath
