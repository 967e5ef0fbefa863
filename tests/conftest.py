from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from onceward import CapturedTopic, Topic, TopicStore
from onceward.runtime.session import get_local_session, session_settings
from onceward.runtime.sizing import BLOCK_ROWS, TASK_BYTES
from tests.odd_tables import FIXED_TABLES, build_edge_case_tables, write_tables

# Force even tiny inputs to use the query plans intended for data too large for a single task.
LARGE_INPUT_SETTINGS = {
    TASK_BYTES: "0",
    BLOCK_ROWS: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Test cases for every query: (fixture providing the table directory, session settings).
CASES = {
    "given": ("given_dir", {}),
    "odd": ("odd_dir", {}),
    "odd-as-if-large": ("odd_dir", LARGE_INPUT_SETTINGS),
    "empty": ("empty_dir", {}),
}


def pytest_collection_modifyitems(items):
    """Run executor-loss tests last: Spark marks an executor with missing output as lost, and there is only one."""
    items.sort(key=lambda item: item.get_closest_marker("loses_executor") is not None)


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def local_dir(tmp_path_factory):
    """Yield the session's shuffle directory. SPARK_LOCAL_DIRS overrides any other setting for this location."""
    directory = tmp_path_factory.mktemp("local")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("SPARK_LOCAL_DIRS", str(directory))
        yield directory


@pytest.fixture(scope="session")
def spark(shared_dir, local_dir, tmp_path_factory):
    """Create a session with task retries and an unusual time zone, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_local_session(task_attempts=2, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given_dir(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    tables = {
        name: table if name in FIXED_TABLES else table.slice(0, 0)
        for name, table in build_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=CASES)
def folder(request, spark):
    fixture_name, settings = CASES[request.param]
    with session_settings(spark, settings):
        yield request.getfixturevalue(fixture_name)


@pytest.fixture
def large(spark):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test with both the small-input and large-input query plans."""
    with session_settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture
def left_behind(shared_dir) -> Callable[[str], list[Path]]:
    """Return a function that globs for paths the test's queries left in the shared directory."""
    existing_paths = set(shared_dir.iterdir())
    return lambda pattern: sorted(
        path
        for path in shared_dir.glob(pattern)
        if existing_paths.isdisjoint(path.parents)
    )


@pytest.fixture
def quarantined(left_behind) -> Callable[[], list[dict]]:
    """Return a function that reads the rows quarantined by the test's queries."""
    list_files = partial(left_behind, "**/batch-*/*.parquet")
    return lambda: [
        row for file in list_files() for row in pq.read_table(file).to_pylist()
    ]


@pytest.fixture
def store(spark, tmp_path) -> TopicStore:
    return TopicStore(spark, tmp_path / "topics")


@pytest.fixture(params=["stored", "through-a-client"])
def new_topic(request, spark, store, tmp_path) -> Callable[[int], Topic]:
    """For each topic implementation, return a factory that creates an empty ``orders`` topic with N partitions."""
    if request.param == "stored":
        return partial(store.create, "orders")
    return partial(CapturedTopic, spark, "orders", tmp_path / "captured")
