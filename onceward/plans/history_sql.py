"""DuckDB common table expressions shared by the ``queries_sql`` modules."""

from __future__ import annotations

from onceward.functions.expressions_sql import (
    DATA_FIELD_ENCODERS,
    hash_bigint,
    json_integer_field,
    json_object,
    positive_modulo,
    json_object_or_null,
)

# Source rows with their payload, id hash and day index.
MESSAGES_CTE = f"""messages AS (
    SELECT *, {json_object(DATA_FIELD_ENCODERS)} AS payload, {hash_bigint("record_id")} AS id_hash,
           dense_rank() OVER (ORDER BY load_date) - 1 AS day_no
    FROM source_rows
)"""

FILE_MESSAGES_CTE = f"""{MESSAGES_CTE}, filed AS (
    SELECT *, encode(payload) AS msg_value FROM messages JOIN source_files USING (file_id)
)"""

# `bases` has one row per valid journal entry and partition; `entries` has one row per valid entry.
BASE_OFFSETS_CTE = f"""listed AS (
    SELECT j.topic, j.batch_id, part.key AS numeral,
           if(part.type IN ('BIGINT', 'UBIGINT'), try_cast(part.value::VARCHAR AS BIGINT), NULL) AS base_offset,
           count(*) OVER (PARTITION BY j.topic, j.batch_id)::INTEGER AS width
    FROM offset_journal j, json_each({json_object_or_null("j.body")}) own, json_each(own.value) part
    WHERE own.key = j.topic AND own.type = 'OBJECT'
), bases AS (
    SELECT topic, batch_id, try_cast(numeral AS INTEGER) AS partition_no, base_offset, width
    FROM listed
    WHERE base_offset IS NOT NULL AND partition_no::VARCHAR = numeral AND partition_no BETWEEN 0 AND width - 1
    QUALIFY count(DISTINCT numeral) OVER (PARTITION BY topic, batch_id) = width
), entries AS (
    SELECT DISTINCT topic, batch_id, width FROM bases
)"""

END_OFFSETS_CTE = """ends AS (
    SELECT topic, partition_no, max(log_offset) + 1 AS end_offset FROM topic_records GROUP BY ALL
)"""

OPEN_BATCHES_CTE = """last_batches AS (
    SELECT topic, max(batch_id) AS batch_id FROM source_files GROUP BY topic
), open_batches AS (
    SELECT * FROM last_batches ANTI JOIN batch_commits USING (topic, batch_id) WHERE batch_id IS NOT NULL
)"""

# The delivery plan of every batch with a valid journal entry, and its row count per partition.
PLANS_CTE = f"""{FILE_MESSAGES_CTE}, {BASE_OFFSETS_CTE}, plans AS (
    SELECT *, base_offset - 1 + row_number() OVER (
               PARTITION BY topic, batch_id, partition_no ORDER BY record_id NULLS FIRST, payload
           ) AS log_offset
    FROM (SELECT * EXCLUDE (width), {positive_modulo("id_hash", "width")} AS partition_no
          FROM filed JOIN entries USING (topic, batch_id))
    JOIN bases USING (topic, batch_id, partition_no)
), sized AS (
    SELECT topic, batch_id, partition_no, bases.base_offset, count(log_offset) AS planned
    FROM bases LEFT JOIN plans USING (topic, batch_id, partition_no)
    GROUP BY ALL
)"""

# Records with their owning batch; requires BASE_OFFSETS_CTE.
RECORDS_WITH_BATCH_CTE = """owned AS (
    SELECT r.*, b.batch_id, b.base_offset, b.width
    FROM topic_records r
    ASOF LEFT JOIN (
        SELECT topic, partition_no, base_offset, max(batch_id) AS batch_id, arg_max(width, batch_id) AS width
        FROM bases GROUP BY ALL
    ) b ON r.topic = b.topic AND r.partition_no = b.partition_no AND r.log_offset >= b.base_offset
)"""

DECODED_CTE = f"""decoded AS (
    SELECT *, {json_integer_field("document", "record_id")} AS record_id,
           {json_integer_field("document", "account_id")} AS account_id,
           try_cast(document ->> '$.event_time' AS TIMESTAMPTZ) AS event_time,
           document ->> '$.kind' AS kind,
           try_cast(document ->> '$.amount' AS DECIMAL(12, 2)) AS amount,
           document ->> '$.note' AS note
    FROM (SELECT *, {json_object_or_null("try(decode(msg_value))")} AS document FROM topic_records)
)"""

PARTITIONS_SUBQUERY = "(SELECT range::INTEGER AS partition_no FROM range(16))"


def delivered(
    rows: str = "messages",
    order: str = "record_id NULLS FIRST",
    id_hash: str = "id_hash",
    width: str | int = 16,
) -> str:
    """Return a subquery that assigns ``partition_no`` and ``log_offset`` to ``rows`` for an empty topic."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY {order}, payload) - 1 AS log_offset
        FROM (SELECT *, {positive_modulo(id_hash, width)} AS partition_no FROM {rows})
    )"""


def daily_delivery_sql(rows: str = "messages", width: str | int = 16) -> str:
    """Return the ``delivered`` subquery with one batch per day."""
    return delivered(rows, "day_no, record_id NULLS FIRST", width=width)


def appended(
    rows: str, order: str = "record_id NULLS FIRST", ends: str = "ends"
) -> str:
    """Return a subquery that assigns partitions and offsets to multi-topic ``rows``, starting at the end offsets."""
    return f"""(
        SELECT *, coalesce(end_offset, 0) - 1 + row_number() OVER (
                   PARTITION BY topic, partition_no ORDER BY {order}, payload
               ) AS log_offset
        FROM (SELECT *, {positive_modulo("id_hash", "partition_count")} AS partition_no
              FROM {rows} JOIN topics USING (topic))
        LEFT JOIN {ends} USING (topic, partition_no)
    )"""
