"""Compare every query that has a SQL equivalent against DuckDB.

Small queries leave most cores idle, so the queries selected for a dataset run concurrently, each
in its own Spark session.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_same_table, discover_queries, run_sql
from tests.conftest import CASES

QUERIES_WITH_SQL = {
    name: pair for name, pair in discover_queries().items() if pair[1] is not None
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def compare(name: str, folder: Path, settings: dict[str, str]) -> None:
        session, (query, sql) = spark.newSession(), QUERIES_WITH_SQL[name]
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_same_table(query(session, str(folder)), run_sql(folder, sql))

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            case, name = item.callspec.params["case"], item.callspec.params["name"]
            fixture, settings = CASES[case]
            futures[case, name] = pool.submit(
                compare, name, request.getfixturevalue(fixture), settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("case", CASES)
def test_matches_sql(comparisons: dict[tuple[str, str], Future], case, name):
    comparisons[case, name].result()
