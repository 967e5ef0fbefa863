"""The offset journal: a write-ahead log of each batch's base offsets in its topic, saved before the first send."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import JournalError
from onceward.functions.routing import Offsets
from onceward.runtime.paths import Location, SharedPath

log = logging.getLogger(__name__)

# The journal's folder inside a checkpoint. Existing checkpoints depend on this name.
FOLDER_NAME = "kafka-target-topic-{topic}-offsets"

_OWNER_FILE = "_query_id"


class OffsetJournal:
    """Store base offsets in one immutable JSON file per batch, such as ``{"<topic>":{"0":41,"1":70}}``."""

    def __init__(self, spark: SparkSession, checkpoint_dir: Location, topic: str):
        self.checkpoint_dir = SharedPath(spark, checkpoint_dir)
        self.topic = topic
        self._folder_name = FOLDER_NAME.format(topic=quote(topic, safe=""))
        self._folder = self.checkpoint_dir / self._folder_name

    def claim(self, query_id: str, batch_id: int) -> None:
        """Record or verify that the streaming query about to run ``batch_id`` owns this journal.

        A new Spark checkpoint restarts batch ids at 0. Reusing an old journal would cause new rows
        to be treated as already sent.
        """
        if (self._folder / (batch_id + 1)).exists():
            raise JournalError(
                f"{self._folder} is ahead of its checkpoint, which is at {batch_id}"
            )
        owner = self._keep_first(_OWNER_FILE, lambda: query_id)
        if owner != query_id:
            raise JournalError(
                f"{self._folder} belongs to query {owner}, not to {query_id}"
            )

    def bases_for(
        self, batch_id: int, get_end_offsets: Callable[[], Offsets]
    ) -> dict[int, int]:
        """The batch's saved bases. On its first attempt, ``end_offsets()`` is saved as them."""

        def serialize_end_offsets() -> str:
            offsets = {self.topic: dict(sorted(get_end_offsets().items()))}
            return json.dumps(offsets, separators=(",", ":"), ensure_ascii=False)

        attempt = "replay" if (self._folder / batch_id).exists() else "first attempt"
        body = self._keep_first(str(batch_id), serialize_end_offsets)
        log.info("%s, batch %d: %s, starts at %s", self.topic, batch_id, attempt, body)
        try:
            saved_offsets = json.loads(body)[self.topic]
            base_offsets = {
                partition: saved_offsets[str(partition)]
                for partition in range(len(saved_offsets))
            }
        except (ValueError, KeyError, TypeError):
            base_offsets = {}
        if not base_offsets or not all(map(_is_bigint, base_offsets.values())):
            raise JournalError(
                f"{self._folder / batch_id} is damaged; rebuild it before restarting"
            )
        return base_offsets

    def next_batch_id(self) -> int:
        """Return the highest saved batch id plus one, or 0 if the journal is empty."""
        entry_names = self._folder.names() if self._folder.exists() else []
        return max(map(int, entry_names), default=-1) + 1

    def has_open_batch(self) -> bool:
        """Return whether Spark has yet to commit the latest batch in the journal."""
        last_batch_id = self.next_batch_id() - 1
        return (
            last_batch_id >= 0
            and not (self.checkpoint_dir / "commits" / last_batch_id).exists()
        )

    def entries(self) -> DataFrame:
        """Return the journal entries as ``topic, batch_id, body, written_at, file_path``."""
        files_df = self._folder.spark.read.text(
            str(self._folder.make_folder()), wholetext=True
        )
        file_name = F.col("_metadata.file_name")
        return files_df.select(
            F.lit(self.topic).alias("topic"),
            file_name.cast("long").alias("batch_id"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.concat(F.lit(f"{self._folder_name}/"), file_name).alias("file_path"),
        )

    def _keep_first(self, name: str, get_text: Callable[[], str]) -> str:
        """Return the file's contents, first creating it atomically from ``get_text()`` if it does not exist."""
        file = self._folder / name
        if not file.exists():
            with self._folder.draft() as temp_path:
                self._write_draft(temp_path, name, get_text())
                temp_path.publish_as(file)
        return file.read_text()

    def _write_draft(self, temp_path: SharedPath, name: str, text: str) -> None:
        temp_path.write_text(text)


def _is_bigint(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63
