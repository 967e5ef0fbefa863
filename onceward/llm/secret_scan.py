"""Finding and redacting credentials with patterns and sliding-window entropy, in SQL functions alone.

Each document is scanned within its row, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onceward.llm.rows import nest_input_columns, unnest_input_columns, text_or_empty
from onceward.llm.spans import (
    replace_spans,
    index_range,
    bind_once,
    merge_spans,
    prefix_sums,
    span,
)

_FINDINGS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string, first_byte: int, stop_byte: int>>"
_WINDOWS_PER_BLOCK = 128


@dataclass(frozen=True)
class SecretRule:
    """Leftmost, non-overlapping matches of a pattern are secrets if a group of theirs is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A maximal run of these ASCII characters is a secret if some window of it has so many bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is reached by about nine in ten random strings that are just one window long.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.05
    ),
)

# Strings that look random and are harmless: words and names made of words, numbers, UUIDs, subresource
# digests, placeholders and spelled-out alphabets.
ALLOWLIST_PATTERNS = (
    r"^(?:[A-Za-z][a-z]{2,}+|(?<![A-Za-z])(?:[A-Z]++|[A-Z]?[a-z]++)(?![A-Za-z])|[/_-])++$",
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i:example|placeholder|changeme|x{8})",
    r"(?i:abcdefgh|0123456789)",
)


@dataclass(frozen=True)
class SecretScanner:
    """What counts as a secret. ``allowed`` patterns suppress entropy findings, and never those of ``rules``."""

    rules: Sequence[SecretRule] = SECRET_RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS

    def findings(self, text: Column) -> Column:
        """The secrets in a valid, non-null text, by start and then in the order of the kinds."""
        tests = [
            (rule.kind, rule.pattern, _min_length_predicate(rule))
            for rule in self.rules
        ]
        tests += [
            (
                chars.kind,
                f"{_regex_character_class(chars.alphabet)}{{{chars.window},}}",
                self._random_enough(chars),
            )
            for chars in self.classes
        ]
        found = [_find_matches(text, rank, *test) for rank, test in enumerate(tests)]
        return F.sort_array(F.concat(F.array().cast(_FINDINGS_SCHEMA), *found))

    def _random_enough(self, chars: CharacterClass) -> Callable[[Column], Column]:
        harmless = "|".join(f"(?:{pattern})" for pattern in self.allowed) or "(?!)"
        return lambda run: ~run.rlike(harmless) & _has_high_entropy_window(run, chars)


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``: an array of ``kind, start, end``, in code points from 0 with the end exclusive.

    A span is a rule's whole match, or a whole run of a character class. Spans of different kinds may overlap;
    they are ordered by start, then as the scanner lists the kinds. Texts of any length are read whole, a null
    text counts as empty, and invalid UTF-8 counts as U+FFFD. Every row, repeated or not, gives one row, so an
    empty table gives none. Other columns pass through, null or not, unless they are named ``secrets``.
    """
    found = bind_once(F.make_valid_utf8(text_or_empty(text_column)), scanner.findings)
    spans = F.transform(
        found,
        lambda one: F.struct(
            *(one[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    mark: str = "[REDACTED]",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Put ``mark`` in place of each run of text that ``scan_secrets`` finds, and the new length in ``length_column``.

    Rows without a secret, those with a null text too, stay as they are.
    """

    def redact(text: Column) -> Column:
        def without(found: Column) -> Column:
            runs = merge_spans(
                F.transform(
                    found, lambda one: span(one["first_byte"], one["stop_byte"])
                )
            )
            return F.when(
                F.size(found) > 0,
                replace_spans(text.cast("binary"), runs, mark).cast("string"),
            )

        return bind_once(scanner.findings(text), without)

    rows = nest_input_columns(
        docs, redacted=bind_once(F.make_valid_utf8(text_or_empty(text_column)), redact)
    )
    changes = {text_column: F.col("redacted")} | (
        {length_column: F.length("redacted")} if length_column else {}
    )
    return unnest_input_columns(
        rows,
        **{
            name: F.coalesce(new, F.col("doc").getField(name))
            for name, new in changes.items()
        },
    )


def max_window_entropy(
    candidate: Column, chars: CharacterClass, enough: float = math.inf
) -> Column:
    """The highest Shannon entropy, in bits per character, among the windows of a run of the class.

    With counts ``c``, a window of ``n`` has the entropy ``log2(n) - sum(c * log2(c)) / n``. That sum, the *mass*,
    is kept up to date as one character enters the window and one leaves it. The window stops once it has ``enough``.
    """
    masses = [count * math.log2(max(count, 1)) for count in range(chars.window + 2)]
    gain = F.lit([after - before for before, after in zip(masses, masses[1:])])

    def entropy(mass: Column) -> Column:
        return math.log2(chars.window) - mass / chars.window

    def recount(state: Column, symbol: Column, by: int) -> Column:
        count = state["counts"][symbol]
        before = F.slice(state["counts"], 1, symbol)
        after = F.slice(state["counts"], symbol + 2, len(chars.alphabet))
        mass = (
            state["mass"] + gain[count] if by > 0 else state["mass"] - gain[count - 1]
        )
        return _window_state(
            F.concat(before, F.array(count + by), after), mass, state["least"]
        )

    def slide_over(data: Column) -> Column:
        def symbol(at: Column) -> Column:
            return (
                F.instr(
                    F.lit(chars.alphabet),
                    F.substring(data, at + 1, F.lit(1)).cast("string"),
                )
                - 1
            )

        def step(state: Column, at: Column) -> Column:
            def note_and_leave(full: Column) -> Column:
                noted = _window_state(
                    full["counts"], full["mass"], F.least(full["least"], full["mass"])
                )
                left = bind_once(
                    symbol(at + 1 - chars.window),
                    lambda oldest: recount(noted, oldest, -1),
                )
                return F.when(at + 1 >= chars.window, left).otherwise(full)

            moved = bind_once(
                bind_once(symbol(at), lambda newest: recount(state, newest, 1)),
                note_and_leave,
            )
            return F.when(entropy(state["least"]) < enough, moved).otherwise(state)

        empty = _window_state(
            F.array_repeat(F.lit(0), len(chars.alphabet)),
            F.lit(0.0),
            F.lit(masses[chars.window]),
        )
        return F.aggregate(index_range(F.octet_length(data)), empty, step)["least"]

    return F.round(entropy(bind_once(candidate.cast("binary"), slide_over)), 6)


def _has_high_entropy_window(run: Column, chars: CharacterClass) -> Column:
    """Whether some window of the run has ``min_bits``. The windows are tried in blocks, up to the first such one.

    A window of ``k`` different characters has at most ``log2(k)`` bits, so a block with too few needs no sliding.
    """
    # Entropies are rounded to six places.
    fewest = math.ceil(2 ** (chars.min_bits - 1e-6))

    def is_random(block: Column) -> Column:
        varied = F.size(F.array_distinct(F.split(block, ""))) >= fewest
        return varied & (
            max_window_entropy(block, chars, chars.min_bits) >= chars.min_bits
        )

    def in_any_block(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.octet_length(data) - chars.window + 1, F.lit(_WINDOWS_PER_BLOCK)
        )
        length = F.lit(_WINDOWS_PER_BLOCK + chars.window - 1)
        return F.exists(
            starts,
            lambda start: bind_once(
                F.substring(data, start, length).cast("string"), is_random
            ),
        )

    return bind_once(run.cast("binary"), in_any_block)


def _window_state(counts: Column, mass: Column, least: Column) -> Column:
    return F.struct(counts.alias("counts"), mass.alias("mass"), least.alias("least"))


def _min_length_predicate(rule: SecretRule) -> Callable[[Column], Column]:
    def test(match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            )
            >= rule.min_length
        )

    return test


def _find_matches(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    is_secret: Callable[[Column], Column],
) -> Column:
    """The accepted matches as ``_FINDINGS``. Their places follow from the lengths of all matches and the gaps."""

    def locate(matches: Column) -> Column:
        def findings(ends: Column) -> Column:
            def finding(at: Column) -> Column:
                end = ends["chars"][at]
                stop_byte = ends["bytes"][at]
                start = end - F.length(matches[at])
                first_byte = stop_byte - F.octet_length(matches[at])
                return F.struct(
                    start, F.lit(rank), end, F.lit(kind), first_byte, stop_byte
                )

            return F.transform(
                F.filter(
                    index_range(F.size(matches)), lambda at: is_secret(matches[at])
                ),
                finding,
            )

        def match_ends(gaps: Column) -> Column:
            def ends(measure: Callable[[Column], Column]) -> Column:
                return prefix_sums(
                    F.transform(
                        matches, lambda match, at: measure(gaps[at]) + measure(match)
                    )
                )

            return F.struct(
                ends(F.length).alias("chars"), ends(F.octet_length).alias("bytes")
            )

        located = bind_once(
            bind_once(F.split(text, pattern), match_ends), findings
        ).cast(_FINDINGS_SCHEMA)
        return F.when(F.size(matches) > 0, located).otherwise(
            F.array().cast(_FINDINGS_SCHEMA)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _regex_character_class(alphabet: str) -> str:
    return f"[{re.escape(alphabet)}]"
