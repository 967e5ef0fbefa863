"""Tests for offset journal files and for parsing their entries as a DataFrame."""

from __future__ import annotations

import pytest

from onceward import JournalError, OffsetJournal
from onceward.drills.faults import CrashingJournal, InjectedCrash
from onceward.functions.journal_bodies import (
    encode_journal_entry,
    parse_valid_entries,
    with_base_offsets,
)
from onceward.runtime.session import create_local_dataframe
from tests.comparing import to_tuples

# Synthetic journal entries that are deliberately malformed.
MALFORMED_OFFSETS = [
    "",
    '{"orders":{"0":4,"1"',
    '{"orders":{"0":4}} {}',
    '{"other":{"0":4}}',
    '{"orders":{}}',
    '{"orders":[4]}',
    '{"orders":"{\\"0\\":4}"}',
    '{"orders":{"1":4}}',
    '{"orders":{"0":4,"01":5}}',
    '{"orders":{"-1":4,"1":5}}',
    '{"orders":{"0":4,"99999999999":5}}',
    '{"orders":{"0":4.0}}',
    '{"orders":{"0":"4"}}',
    '{"orders":{"0":true}}',
    '{"orders":{"0":null}}',
    '{"orders":{"0":9223372036854775808}}',
]


@pytest.fixture
def journal(spark, tmp_path):
    return OffsetJournal(spark, tmp_path, "orders")


@pytest.fixture
def entry_dir(tmp_path):
    (tmp_path / "kafka-target-topic-orders-offsets").mkdir()
    return tmp_path / "kafka-target-topic-orders-offsets"


def test_replay_reuses_base_offsets_from_first_attempt(journal, entry_dir):
    assert journal.bases_for(0, lambda: {1: 2**40, 0: 4}) == {0: 4, 1: 2**40}
    assert journal.bases_for(0, lambda: pytest.fail("a replay asked the topic")) == {
        0: 4,
        1: 2**40,
    }
    assert (entry_dir / "0").read_text() == '{"orders":{"0":4,"1":1099511627776}}'


def test_partially_written_entry_is_not_visible(journal):
    with pytest.raises(InjectedCrash):
        CrashingJournal(journal, 0).bases_for(0, lambda: {0: 1})
    assert journal.next_batch_id() == 0
    assert journal.bases_for(0, lambda: {0: 2}) == {0: 2}


def test_orphaned_temp_file_is_ignored_and_not_deleted(journal, entry_dir):
    (entry_dir / "_draft-old").write_text('{"orders"')
    assert journal.bases_for(0, lambda: {0: 2}) == {0: 2}
    assert to_tuples(parse_valid_entries(journal.entries())) == [("orders", 0, 1, [2])]
    assert (entry_dir / "_draft-old").exists()


def test_unowned_journal_can_be_claimed(journal, entry_dir):
    (entry_dir / "7").write_text('{"orders":{"1":70,"0":41}}')
    journal.claim("query", 7)
    assert journal.bases_for(7, dict) == {0: 41, 1: 70}


def test_rejects_journal_ahead_of_checkpoint(journal):
    journal.bases_for(1, lambda: {0: 5})
    with pytest.raises(JournalError, match="ahead"):
        journal.claim("query", 0)


@pytest.mark.parametrize("body", MALFORMED_OFFSETS)
def test_malformed_entry_fails_replay(journal, entry_dir, body):
    (entry_dir / "0").write_text(body)
    with pytest.raises(JournalError, match="damaged"):
        journal.bases_for(0, lambda: {0: 0})
    assert (entry_dir / "0").read_text() == body


def test_parse_valid_entries_drops_malformed_entries(spark):
    entries = [("orders", 0, body) for body in MALFORMED_OFFSETS]
    entries_df = create_local_dataframe(
        spark, entries, "topic string, batch_id long, body string"
    )
    assert to_tuples(parse_valid_entries(entries_df)) == []


def test_entry_encoding_round_trips(spark):
    entries = [("a.b", [5, -1, 2**63 - 1]), ('é "x"', list(range(1200, 0, -1)))]
    encoded_df = create_local_dataframe(
        spark, entries, "topic string, bases array<long>"
    ).select("topic", encode_journal_entry("topic", "bases").alias("body"))
    assert to_tuples(with_base_offsets(encoded_df).select("topic", "bases")) == entries


def test_parsing_ignores_extra_fields_and_key_order(spark):
    body = ' {"note": "x", "orders": {"1": 7, "0": 4}, "other": {"0": 1.5}} '
    entry_df = create_local_dataframe(
        spark, [("orders", body)], "topic string, body string"
    )
    assert to_tuples(with_base_offsets(entry_df).select("bases", "width")) == [
        ([4, 7], 2)
    ]
