"""Track a job's source schema versions in its checkpoint directory."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from onceward.runtime.paths import SharedPath


class SchemaHistory:
    """Stores each schema version in a numbered file, written before the first batch that uses it."""

    def __init__(self, checkpoint_dir: SharedPath):
        self._folder = checkpoint_dir / "source-schemas"

    def latest(self) -> StructType | None:
        if not (count := self._count()):
            return None
        return StructType.fromJson(json.loads((self._folder / (count - 1)).read_text()))

    def add(self, schema: StructType) -> None:
        with self._folder.draft() as temp_file:
            temp_file.write_text(schema.json())
            temp_file.publish_as(self._folder / self._count())

    def _count(self) -> int:
        return len(self._folder.names()) if self._folder.exists() else 0
