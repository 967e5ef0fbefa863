"""Tests for pattern- and entropy-based secret detection and redaction. All credentials here are fake."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from onceward.llm import SecretScanner, redact_secrets, scan_secrets
from onceward.llm.secret_scan import CHARACTER_CLASSES, max_window_entropy
from tests.llm import brute_force

RANDOM_KEY = "q7Zp+Lx2/Vb9Kd4RmTn8Wc3Yh6Fs"


def secrets(docs_df, scanner=SecretScanner()) -> list[list[tuple]]:
    return [
        list(map(tuple, row.secrets))
        for row in scan_secrets(docs_df, scanner).orderBy("doc_id").collect()
    ]


def test_pattern_scan_matches_brute_force_on_random_text(docs_of):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "0A1B2C3", "dead00be"]
    texts = [
        "".join(rng.choices(parts, [1] * 12 + [2, 4, 5], k=60)) for _ in range(300)
    ]
    expected = [brute_force.find_secrets_by_pattern(text) for text in texts]
    assert {kind for matches in expected for kind, _, _ in matches} == {
        "assign",
        "access",
        "hex",
    }
    assert secrets(docs_of(texts), SecretScanner(classes=())) == expected


@pytest.mark.parametrize("chars", CHARACTER_CLASSES)
def test_incremental_max_window_entropy_matches_brute_force(docs_of, chars):
    rng = random.Random(2)
    alphabets = [rng.sample(chars.alphabet, 1 + i % 22) for i in range(100)]
    texts = [
        "".join(rng.choices(alphabet, k=chars.window + i % 50))
        for i, alphabet in enumerate(alphabets)
    ]
    actual = (
        docs_of(texts)
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), chars))
        .collect()
    )
    expected = [brute_force.peak_entropy(text, chars.window) for text in texts]
    assert [entropy for (entropy,) in actual] == pytest.approx(expected, abs=1e-5)


def test_entropy_scan_detects_keys_that_match_no_pattern(docs_of):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    actual = secrets(docs_of([f"é {RANDOM_KEY}.", padded]))
    assert actual == [[("entropy_base64", 2, 30)], [("entropy_base64", 0, 428)]]

    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    assert sum(map(bool, secrets(docs_of(keys)))) >= 196


@pytest.mark.parametrize("chars", CHARACTER_CLASSES)
def test_detects_keys_across_block_boundaries_and_in_low_entropy_blocks(docs_of, chars):
    rng = random.Random(4)
    keys = (
        "".join(rng.choices(chars.alphabet, k=chars.window - i % 7)) for i in range(300)
    )
    texts = ["A" * i + key + "A" * (6 + i % 3 * 70) for i, key in enumerate(keys)]
    expected = [
        round(brute_force.peak_entropy(text, chars.window), 6) >= chars.min_bits
        for text in texts
    ]
    assert set(expected) == {False, True}
    assert (
        list(map(bool, secrets(docs_of(texts), SecretScanner((), [chars], ()))))
        == expected
    )


def test_detects_key_after_megabytes_of_low_entropy_text(docs_of):
    low_entropy_text = "GATTACA7" * 250_000
    actual = secrets(docs_of([low_entropy_text, low_entropy_text + RANDOM_KEY]))
    assert actual == [
        [],
        [("entropy_base64", 0, len(low_entropy_text) + len(RANDOM_KEY))],
    ]


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(docs_of):
    allowlisted_texts = [
        "theQuickBrownFoxJumpsOverLazyDogs",
        "docs/how_to-pack/my_BOX/with_five_jugs",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        string.ascii_uppercase + "234567",
    ]
    assert all(secrets(docs_of(allowlisted_texts), SecretScanner(allowed=())))
    assert secrets(docs_of([*allowlisted_texts, "token=example-example"])) == [
        []
    ] * 5 + [[("assign", 0, 21)]]


def test_redaction_merges_overlaps_and_preserves_other_data(docs_of):
    texts = [f"😀 token = '{'0f' * 12}' é {RANDOM_KEY}", "nothing to hide", "", None]
    docs_df = docs_of(texts).withColumns(
        {"n_chars": F.lit(-1).cast("long"), "redacted": F.lit("theirs")}
    )
    redacted_df = redact_secrets(docs_df, mark="█", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row[1:] for row in redacted_df.orderBy("doc_id").collect()] == [
        ("😀 █' é █", 8, "theirs"),
        *((text, -1, "theirs") for text in texts[1:]),
    ]


def test_scans_and_redacts_many_secrets_and_one_long_secret(docs_of):
    text = f"é{'0' * 16}" * 30_000 + " " + RANDOM_KEY * 3000
    (actual,) = secrets(docs_of([text]))
    assert actual == [
        *brute_force.find_secrets_by_pattern(text),
        ("entropy_base64", 510_001, len(text)),
    ]
    assert redact_secrets(docs_of([text]), mark="").first().text == "é" * 30_000 + " "
