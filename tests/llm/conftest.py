from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from onceward.runtime.session import create_local_dataframe


@pytest.fixture(params=["given_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs_of(spark) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    )
