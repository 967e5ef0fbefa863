"""Running a Python function over whole texts in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

TEXT_CHUNK_BYTES = 1 << 16

_RESULT_BATCH_SIZE = 256
_WHITESPACE = re.compile(rb"\s")


def apply_text_udf(
    function: Callable[[bytes], object], text: Column, returns: str
) -> Column:
    """``function`` of each text's UTF-8 bytes. Texts travel in Arrow batches and need not be valid UTF-8."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def over_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Results can be larger than their texts, so they leave in smaller portions.
            for start in range(0, len(texts), _RESULT_BATCH_SIZE):
                portion = texts.slice(start, _RESULT_BATCH_SIZE)
                yield pa.array([function(data.as_py()) for data in portion], arrow_type)

    return over_task(text.cast("binary"))


def iter_chunks(data: bytes, size: int = TEXT_CHUNK_BYTES) -> Iterator[bytes]:
    """A text in consecutive parts of about ``size`` bytes, cut only before ASCII white space."""
    start = 0
    while blank := _WHITESPACE.search(data, start + size):
        yield data[start : blank.start()]
        start = blank.start()
    yield data[start:]


def iter_decoded_chunks(data: bytes) -> Iterator[str]:
    """``stretches`` as strings, with U+FFFD for invalid bytes."""
    return (stretch.decode(errors="replace") for stretch in iter_chunks(data))
