"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from onceward.llm.rows import nest_input_columns, unnest_input_columns, text_or_empty
from onceward.llm.spans import index_range
from onceward.llm.texts import TEXT_CHUNK_BYTES, apply_text_udf

ID_BYTES = 4

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x180)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]++")
# The byte-level pre-tokenizer always splits after a run of letters, around a single newline, and before a space that
# follows a non-whitespace character. Splitting a text at these boundaries does not change its token ids.
_WORD = re.compile(
    rf"{_PLAIN_WORD.pattern}(?=[\0-\x7F])|\n(?=\w)|.*?\S(?=[ \n])|.+", re.DOTALL
)
_TEXT_CHUNK = re.compile(rf".{{{TEXT_CHUNK_BYTES}}}.*?\S(?=[ \n])|.+", re.DOTALL)


class TokenEncoder(dict):
    """Encodes text as little-endian 32-bit token ids, caching per word when that does not affect the result."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        if self._by_word:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in f" {_LETTERS}"
            }
            self._merge = self._tokenizer.model.tokenize

    def encode(self, text: str) -> bytes:
        if not self._by_word:
            return self[text]
        return b"".join(
            b"".join(map(self.__getitem__, _WORD.findall(chunk[0])))
            for chunk in _TEXT_CHUNK.finditer(text)
        )

    def __missing__(self, word: str) -> bytes:
        if self._by_word and _PLAIN_WORD.fullmatch(word):
            # A plain word needs no further splitting, and applying the merges directly is much faster.
            ids = [token.id for token in self._merge(word.translate(self._spelling))]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                # Evict the newer half, since frequent words are cached early.
                for _ in range(_WORD_CACHE_SIZE // 2):
                    self.popitem()
            self[word] = packed
        return packed


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    max_tokens: int = 2048,
    *,
    end_id: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document piece, replacing the text with ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without special tokens and terminated with ``end_id``; a null or empty text yields only
    that id. Documents of any length above ``max_tokens`` are split into pieces of that size, of which only the first
    may be shorter. ``piece`` is the zero-based piece index, ``start`` is its token offset in the document, and ``ids``
    holds its token ids as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file,
    which is only needed on the driver.

    Duplicate rows are treated as separate documents, and empty input returns no rows. Other columns, including
    nulls, are copied to every piece unless their name conflicts with an output column.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    end_bytes = struct.pack("<I", end_id)

    def encode(data: bytes) -> bytes:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = TokenEncoder(state["definition"])
        return state["encoder"].encode(data.decode(errors="replace")) + end_bytes

    encoded = nest_input_columns(
        docs, all_ids=apply_text_udf(encode, text_or_empty(text_column), "binary")
    )
    token_count = F.call_function("div", F.octet_length("all_ids"), F.lit(ID_BYTES))
    shortfall = F.pmod(-token_count, F.lit(max_tokens))

    def build_piece(index: Column) -> Column:
        start = F.greatest(index * max_tokens - shortfall, F.lit(0))
        length = (index + 1) * max_tokens - shortfall - start
        ids = F.substring(
            "all_ids",
            (start * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )

    pieces = encoded.select(
        "doc",
        F.inline(
            F.transform(
                index_range(F.ceil(token_count / max_tokens).cast("int")), build_piece
            )
        ),
    )
    output_columns = {name: F.col(name) for name in ("piece", "start", "length", "ids")}
    return unnest_input_columns(pieces, **output_columns).drop(
        *{text_column} - output_columns.keys()
    )


def _splits_at_words(definition: dict) -> bool:
    """Return whether encoding each ``_WORD`` match separately gives the same ids as encoding the whole text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_are_simple = all(
        re.fullmatch(r"<\S+>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return bool(
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and added_tokens_are_simple
    )
