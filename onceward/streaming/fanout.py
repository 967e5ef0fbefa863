"""Fan out one stream to multiple topics with exactly-once delivery and a single checkpoint.

Each topic has its own offset journal, so a batch that reached only some topics is replayed like any other:
rows that were already delivered are skipped, and the remaining topics receive theirs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onceward.errors import ConfigError
from onceward.plans.delivery import Encoding
from onceward.runtime.parquet import read_parquet, write_parquet
from onceward.runtime.paths import Location, SharedPath
from onceward.runtime.scratch import temporary_folder
from onceward.runtime.session import clone_session
from onceward.streaming.journal import OffsetJournal
from onceward.streaming.sink import BatchSink, ExactlyOnceSink, get_running_query_id
from onceward.topics.base import Topic
from onceward.topics.quarantine import Quarantine

# Topics are numbered from 1, in the order given.
_NO_TOPIC = 0


class FanOutSink(BatchSink):
    """A ``foreachBatch`` function that routes each row to the topic in ``topics`` named by its ``topic_column``.

    Names must match exactly. Rows with a null or unknown topic are written in full to ``unrouted_dir``, exactly once
    even across replays. Messages contain ``columns``, by default all except ``topic_column``. ``options`` are passed
    to each topic's ``ExactlyOnceSink``. Do not change the set of topics while an interrupted batch awaits replay.

    Each batch is read once regardless of the number of topics: it is staged in the scratch folder as Parquet
    partitioned by topic, without a shuffle. Up to ``parallel`` topics are then written concurrently, each with a plan
    sized for its own data.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: Sequence[Topic],
        checkpoint_dir: Location,
        encoding: Encoding | str,
        unrouted_dir: Location,
        *,
        topic_column: str = "topic",
        columns: Sequence[str] | None = None,
        parallel: int = 8,
        **options,
    ):
        super().__init__(checkpoint_dir)
        self._names = [topic.name for topic in topics]
        if len(set(self._names)) < len(topics):
            raise ConfigError("a fan-out needs topics with different names")
        self._sinks = {
            topic_no: ExactlyOnceSink(
                topic,
                OffsetJournal(spark, checkpoint_dir, topic.name),
                encoding,
                **options,
            )
            for topic_no, topic in enumerate(topics, 1)
        }
        self._unrouted = Quarantine(unrouted_dir, F.lit(True))
        self._topic_column = topic_column
        self._columns = columns
        self._parallel = parallel
        self._sessions: dict[int, SparkSession] = {}

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(batch_df.sparkSession, "fanout") as scratch_dir:
            topic_dfs = self._split(batch_df, scratch_dir / "rows")
            if _NO_TOPIC in topic_dfs:
                self._unrouted.screen(
                    topic_dfs.pop(_NO_TOPIC), batch_id, get_running_query_id(batch_df)
                )
            self._serve(topic_dfs, batch_id)

    def _split(self, batch_df: DataFrame, folder: SharedPath) -> dict[int, DataFrame]:
        """Return one DataFrame per topic in the batch, each in its own session because plans modify session config."""
        topic_names = F.lit(self._names).cast("array<string>")
        target_topic = F.col(self._topic_column).cast("string")
        topic_no_col = F.coalesce(
            F.array_position(topic_names, target_topic), F.lit(_NO_TOPIC)
        )
        routed_df = batch_df.select(
            F.struct("*").alias("row"), topic_no_col.alias("topic_no")
        )
        write_parquet(routed_df, folder, partition_by=["topic_no"])

        topic_dfs = {}
        for name in folder.names():
            topic_no = int(name.removeprefix("topic_no="))
            if topic_no not in self._sessions:
                self._sessions[topic_no] = clone_session(batch_df.sparkSession)
            partition_path = SharedPath(self._sessions[topic_no], folder / name)
            topic_dfs[topic_no] = read_parquet(
                partition_path, routed_df.schema[:1]
            ).select("row.*")
        return topic_dfs

    def _serve(self, topic_dfs: dict[int, DataFrame], batch_id: int) -> None:
        """Write to the topics concurrently. A failure does not stop other writes and is raised after all finish."""
        with ThreadPoolExecutor(self._parallel) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(df.sparkSession)(self._serve_one),
                    topic_no,
                    df,
                    batch_id,
                )
                for topic_no, df in topic_dfs.items()
            ]
        for future in futures:
            future.result()

    def _serve_one(self, topic_no: int, df: DataFrame, batch_id: int) -> None:
        payload_df = (
            df.drop(self._topic_column)
            if self._columns is None
            else df.select(*self._columns)
        )
        self._sinks[topic_no](payload_df, batch_id)
