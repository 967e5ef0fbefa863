"""DuckDB SQL equivalents of the audit queries."""

from onceward.functions.expressions_sql import (
    crc32,
    hash_bigint,
    json_integer_field,
    positive_modulo,
    json_object_or_null,
)
from onceward.plans.history_sql import (
    BASE_OFFSETS_CTE,
    DECODED_CTE,
    FILE_MESSAGES_CTE,
    RECORDS_WITH_BATCH_CTE,
    PLANS_CTE,
)

_BATCH_RECORD_IDS = f"""{BASE_OFFSETS_CTE}, {RECORDS_WITH_BATCH_CTE}, {DECODED_CTE}, owned_ids AS (
    SELECT topic, partition_no, log_offset, batch_id, record_id, width
    FROM owned JOIN decoded USING (topic, partition_no, log_offset)
    WHERE document IS NOT NULL AND batch_id IS NOT NULL
)"""

RECONCILE = f"""
WITH {FILE_MESSAGES_CTE}
SELECT topic, msg_value, coalesce(s.copies, 0) AS source_count, coalesce(t.copies, 0) AS topic_count,
       if(source_count > topic_count, 'lost', 'surplus') AS status
FROM (SELECT topic, msg_value, count(*) AS copies FROM filed WHERE batch_id IS NOT NULL GROUP BY ALL) s
FULL JOIN (SELECT topic, msg_value, count(msg_value) AS copies FROM topic_records GROUP BY ALL) t
USING (topic, msg_value)
WHERE source_count <> topic_count
"""

DUPLICATE_DELIVERIES = f"""
WITH {FILE_MESSAGES_CTE}
SELECT topic, partition_no, log_offset,
       row_number() OVER (PARTITION BY topic, msg_value ORDER BY partition_no, log_offset) AS copy_no, allowed
FROM topic_records
JOIN (SELECT topic, msg_value, count(*) AS allowed FROM filed GROUP BY ALL) USING (topic, msg_value)
QUALIFY copy_no > allowed
"""

FOREIGN_RECORD_RUNS = f"""
WITH {FILE_MESSAGES_CTE}, strangers AS (
    SELECT *, log_offset - row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS run
    FROM topic_records r
    WHERE msg_key IS NOT NULL
       OR NOT EXISTS (SELECT * FROM filed f WHERE f.topic = r.topic AND f.msg_value = r.msg_value)
)
SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS records, count(msg_key) AS keyed_records
FROM strangers GROUP BY topic, partition_no, run
"""

RECORD_LINEAGE = f"""
WITH {FILE_MESSAGES_CTE}, {BASE_OFFSETS_CTE}, {RECORDS_WITH_BATCH_CTE}
SELECT topic, partition_no, log_offset, batch_id, log_offset - base_offset AS batch_position, file_id
FROM owned
LEFT JOIN (SELECT topic, batch_id, msg_value, min(file_id) AS file_id FROM filed GROUP BY ALL)
USING (topic, batch_id, msg_value)
"""

BATCH_CHECKSUM_AUDIT = f"""
WITH {FILE_MESSAGES_CTE}, {BASE_OFFSETS_CTE}, {RECORDS_WITH_BATCH_CTE}
SELECT topic, batch_id, coalesce(s.held, 0) AS source_count, coalesce(t.held, 0) AS topic_count,
       coalesce(s.total, 0)::BIGINT AS source_sum, coalesce(t.total, 0)::BIGINT AS topic_sum,
       source_count = topic_count AND source_sum = topic_sum AS agrees
FROM batch_commits
LEFT JOIN (SELECT topic, batch_id, count(*) AS held, sum({crc32("msg_value")}) AS total FROM filed GROUP BY ALL) s
USING (topic, batch_id)
LEFT JOIN (SELECT topic, batch_id, count(*) AS held, sum({crc32("msg_value")}) AS total FROM owned GROUP BY ALL) t
USING (topic, batch_id)
"""

OFFSET_CHECK = f"""
WITH {PLANS_CTE}, {RECORDS_WITH_BATCH_CTE}, promised AS (SELECT * FROM plans SEMI JOIN batch_commits USING (topic, batch_id))
SELECT topic, partition_no, log_offset, batch_id, if(sent_at IS NULL, 'missing', 'different') AS status
FROM promised p LEFT JOIN topic_records r USING (topic, partition_no, log_offset)
WHERE r.msg_value IS DISTINCT FROM p.msg_value
UNION ALL
SELECT topic, partition_no, log_offset, batch_id, 'unexpected'
FROM owned
SEMI JOIN batch_commits USING (topic, batch_id) ANTI JOIN promised USING (topic, partition_no, log_offset)
"""

OFFSET_GAPS = """
SELECT topic, partition_no, log_offset + 1 AS first_missing,
       lead(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - 1 AS last_missing,
       last_missing - log_offset AS missing
FROM topic_records
QUALIFY missing > 0
"""

ROUTING_AUDIT = f"""
WITH {_BATCH_RECORD_IDS}
SELECT * FROM (SELECT * EXCLUDE (width), {positive_modulo(hash_bigint("record_id"), "width")} AS due_partition FROM owned_ids)
WHERE due_partition <> partition_no
"""

ORDER_AUDIT = f"""
WITH {_BATCH_RECORD_IDS}
SELECT * EXCLUDE (width), lag(log_offset) OVER batch AS previous_offset, lag(record_id) OVER batch AS previous_id
FROM owned_ids
WINDOW batch AS (PARTITION BY topic, partition_no, batch_id ORDER BY log_offset)
QUALIFY previous_id IS NOT NULL AND (record_id IS NULL OR record_id < previous_id)
"""

JOURNAL_HEALTH = f"""
WITH {BASE_OFFSETS_CTE}, batches AS (
    SELECT topic, batch_id FROM source_files WHERE batch_id IS NOT NULL
    UNION SELECT topic, batch_id FROM offset_journal
    UNION SELECT topic, batch_id FROM batch_commits
), chained AS (
    SELECT *, lag(batch_id) OVER earlier AS earlier_id, lag(width) OVER earlier AS earlier_width
    FROM entries WINDOW earlier AS (PARTITION BY topic ORDER BY batch_id)
), lowered AS (
    SELECT DISTINCT c.topic, c.batch_id, true AS moved_back
    FROM chained c
    JOIN bases now USING (topic, batch_id)
    JOIN bases old ON (old.topic, old.batch_id, old.partition_no) = (c.topic, c.earlier_id, now.partition_no)
    WHERE now.base_offset < old.base_offset
)
SELECT topic, batch_id,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN width IS NULL THEN 'unreadable'
            WHEN width < earlier_width OR moved_back THEN 'regressed'
            WHEN width > earlier_width THEN 'grown'
            ELSE 'ok' END AS status,
       width, committed_at IS NOT NULL AS committed
FROM batches
LEFT JOIN offset_journal USING (topic, batch_id) LEFT JOIN batch_commits USING (topic, batch_id)
LEFT JOIN chained USING (topic, batch_id) LEFT JOIN lowered USING (topic, batch_id)
"""

BATCH_COUNT_AUDIT = f"""
WITH {PLANS_CTE}
SELECT s.topic, s.batch_id, s.partition_no, planned, n.base_offset - s.base_offset AS advanced,
       advanced - planned AS excess
FROM sized s
JOIN bases n ON n.topic = s.topic AND n.batch_id = s.batch_id + 1 AND n.partition_no = s.partition_no
WHERE excess <> 0
"""

JOURNAL_REBUILD = f"""
WITH {FILE_MESSAGES_CTE}, {BASE_OFFSETS_CTE}, anchored AS (
    SELECT d.topic, d.batch_id, max(e.batch_id) AS anchor_batch_id
    FROM (SELECT * FROM source_files ANTI JOIN entries USING (topic, batch_id)) d
    JOIN entries e ON e.topic = d.topic AND e.batch_id < d.batch_id
    GROUP BY ALL
)
SELECT a.topic, a.batch_id, b.partition_no, anchor_batch_id, b.base_offset + count(f.file_id) AS base_offset
FROM anchored a
JOIN bases b ON b.topic = a.topic AND b.batch_id = anchor_batch_id
LEFT JOIN filed f ON f.topic = a.topic AND f.batch_id >= anchor_batch_id AND f.batch_id < a.batch_id
                 AND {positive_modulo("f.id_hash", "b.width")} = b.partition_no
GROUP BY a.topic, a.batch_id, b.partition_no, anchor_batch_id, b.base_offset
"""

REWRITTEN_FILES = f"""
WITH {FILE_MESSAGES_CTE}
SELECT file_id, topic, batch_id,
       (SELECT count(*) FROM filed f WHERE f.file_id = s.file_id) AS row_count,
       (SELECT count(*) FROM filed f ANTI JOIN topic_records USING (topic, msg_value)
        WHERE f.file_id = s.file_id) AS absent_rows
FROM source_files s JOIN offset_journal USING (topic, batch_id)
WHERE written_at < modified_at
"""

OVERLOOKED_FILES = """
SELECT file_id, topic, count(*) AS batches_since,
       (SELECT count(*) FROM source_rows r WHERE r.file_id = f.file_id) AS row_count
FROM source_files f JOIN offset_journal j USING (topic)
WHERE f.batch_id IS NULL AND written_at > modified_at
GROUP BY file_id, topic HAVING count(*) >= 2
"""

ATTEMPT_OVERLAPS = """
SELECT a.attempt_id AS attempt_a, b.attempt_id AS attempt_b, topic, batch_id, partition_no,
       (epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, b.started_at))) // 1000
           AS overlap_ms
FROM send_attempts a JOIN send_attempts b USING (topic, batch_id, partition_no)
WHERE a.attempt_id < b.attempt_id AND a.ended_at IS NOT NULL AND b.ended_at IS NOT NULL
  AND greatest(a.started_at, b.started_at) < least(a.ended_at, b.ended_at)
"""

RETRY_REPORT = f"""
WITH {BASE_OFFSETS_CTE}
SELECT topic, batch_id, partition_no, count(*) OVER one_send AS attempts, outcome AS last_outcome,
       seen_offset AS resumed_offset, seen_offset - base_offset AS skipped
FROM send_attempts LEFT JOIN bases USING (topic, batch_id, partition_no)
WINDOW one_send AS (PARTITION BY topic, batch_id, partition_no)
QUALIFY attempts >= 2 AND row_number() OVER (one_send ORDER BY started_at DESC, attempt_id DESC) = 1
"""

UPDATE_HISTORY = f"""
WITH {DECODED_CTE}, labelled AS (
    SELECT *, row_number() OVER (
                  PARTITION BY topic, record_id ORDER BY event_time NULLS FIRST, log_offset, partition_no
              ) AS place
    FROM decoded WHERE record_id IS NOT NULL
), typed AS (
    SELECT *, CASE WHEN place = 1 THEN 'first'
                   WHEN place > min(place) OVER (PARTITION BY topic, record_id, msg_value) THEN 'repeat'
                   ELSE 'update' END AS change_type
    FROM labelled
)
SELECT topic, partition_no, log_offset, record_id, change_type,
       count(*) FILTER (change_type <> 'repeat') OVER (same_id ORDER BY place) AS version_no,
       count(DISTINCT partition_no) OVER same_id > 1 AS is_split
FROM typed WINDOW same_id AS (PARTITION BY topic, record_id)
"""

_FILE_NUMBER_PATTERN = "(0|[1-9][0-9]{0,17})"

CHECKPOINT_FILE_STATES = f"""
WITH parsed AS (
    SELECT *, {json_object_or_null("raw_text")} AS document FROM checkpoint_lines
), batches AS (
    SELECT topic, try_cast(file_path[9:] AS BIGINT) AS batch_id,
           {json_integer_field("document", "logOffset")} AS last_listing
    FROM parsed WHERE line_no = 3 AND regexp_full_match(file_path, 'offsets/{_FILE_NUMBER_PATTERN}')
), listed AS (
    SELECT topic, document ->> '$.path' AS path, min({json_integer_field("document", "batchId")}) AS listing
    FROM parsed
    WHERE regexp_full_match(file_path, 'sources/0/{_FILE_NUMBER_PATTERN}([.]compact)?')
      AND json_type(document, '$.path') = 'VARCHAR'
    GROUP BY 1, 2 HAVING listing IS NOT NULL
), taken AS (
    SELECT *, (SELECT batch_id FROM batches b WHERE b.topic = l.topic AND last_listing >= listing
               ORDER BY last_listing, batch_id LIMIT 1) AS batch_id
    FROM listed l
), commits AS (
    SELECT DISTINCT topic, try_cast(file_path[9:] AS BIGINT) AS batch_id, true AS is_committed
    FROM checkpoint_lines WHERE regexp_full_match(file_path, 'commits/{_FILE_NUMBER_PATTERN}')
)
SELECT topic, path, file_id, listing, batch_id,
       CASE WHEN listing IS NULL THEN 'unlisted' WHEN batch_id IS NULL THEN 'listed'
            WHEN is_committed THEN 'committed' ELSE 'open' END AS state,
       file_id IS NULL AND state != 'committed' AS blocks_restart
FROM taken LEFT JOIN commits USING (topic, batch_id)
FULL JOIN (SELECT topic, 'file://' || folder || '/' || file_name AS path, file_id FROM source_files) USING (topic, path)
"""
