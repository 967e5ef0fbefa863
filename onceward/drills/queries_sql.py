"""DuckDB reference queries for the drills. Apart from writer attribution, results match a failure-free run."""

from onceward.functions.expressions_sql import hash_bigint, positive_modulo
from onceward.plans.history_sql import (
    MESSAGES_CTE,
    PARTITIONS_SUBQUERY,
    delivered,
    daily_delivery_sql,
)
from onceward.topics.queries_sql import ENDS_BY_ACCOUNT

RECOVER_PARTIAL_BATCH = f"""
WITH {MESSAGES_CTE}, ranked AS (
    SELECT *, log_offset - min(log_offset) OVER (PARTITION BY partition_no, day_no) AS send_rank
    FROM {daily_delivery_sql()}
)
SELECT partition_no, log_offset, day_no AS batch_id,
       if(day_no = 0 OR (day_no = 1 AND send_rank < 3 + partition_no), 1, 2) AS run_no, payload
FROM ranked
"""

RECOVER_UNCOMMITTED_BATCH = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset, day_no AS batch_id, if(day_no <= 1, 1, 2) AS run_no, payload
FROM {daily_delivery_sql()}
"""

RECOVER_AFTER_PARTITION_GROWTH = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset, day_no AS batch_id, payload
FROM {daily_delivery_sql(width="if(day_no <= 1, 16, 24)")}
"""

BATCH_OFFSET_SNAPSHOT = f"""
WITH {MESSAGES_CTE}, starts AS (
    SELECT day_no, partition_no,
           sum(count(payload)) OVER (PARTITION BY partition_no ORDER BY day_no) - count(payload) AS base
    FROM (SELECT day_no, unnest(range(16))::INTEGER AS partition_no FROM (SELECT DISTINCT day_no FROM messages))
    LEFT JOIN {daily_delivery_sql()} USING (day_no, partition_no)
    GROUP BY day_no, partition_no
)
SELECT day_no AS batch_id, 'kafka-target-topic-delivered-offsets/' || day_no AS file_path,
       '{{"delivered":{{' || string_agg('"' || partition_no || '":' || base, ',' ORDER BY partition_no)
           || '}}}}' AS body
FROM starts GROUP BY day_no
"""

CHECKPOINT_PROGRESS = f"""
WITH {MESSAGES_CTE}, sizes AS (
    SELECT partition_no, count(*) FILTER (day_no = 0) AS base_offset, count(*) FILTER (day_no = 1) AS planned,
           least(planned, 3 + partition_no) AS to_skip
    FROM {PARTITIONS_SUBQUERY} LEFT JOIN {daily_delivery_sql()} USING (partition_no)
    WHERE EXISTS (FROM messages WHERE day_no = 1)
    GROUP BY partition_no
)
SELECT partition_no, 1::BIGINT AS batch_id, base_offset, base_offset + to_skip AS current_offset,
       planned, to_skip, planned - to_skip AS to_send, if(to_send = 0, 'done', 'partial') AS state
FROM sizes
"""

RESUME_ON_NEW_CHECKPOINT = f"""
WITH {MESSAGES_CTE}, ranked AS (
    SELECT *, log_offset - min(log_offset) OVER (PARTITION BY partition_no, day_no) AS send_rank
    FROM {daily_delivery_sql()}
), delayed AS (
    SELECT record_id, id_hash, payload, if(day_no = 1 AND send_rank >= 3 + partition_no, 2, day_no) AS day_no
    FROM ranked
)
SELECT partition_no, log_offset, least(greatest(day_no, 1), 3)::INTEGER AS run_no, payload
FROM {daily_delivery_sql("delayed")}
"""

RECOVER_TASK_RETRY = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset,
       if(log_offset < count(*) OVER (PARTITION BY partition_no) // 2, 1, 2) AS attempt_no, payload
FROM {delivered()}
"""

RECOVER_REPEATED_FAILURES = f"""
WITH sizes AS (
    SELECT partition_no, end_offset AS planned, max(end_offset) OVER () AS fullest,
           greatest((fullest + 3) // 4, 1) AS step
    FROM ({ENDS_BY_ACCOUNT})
), runs AS (
    SELECT *, unnest(generate_series(1, greatest((fullest + step - 1) // step, 1)))::INTEGER AS run_no FROM sizes
)
SELECT run_no, partition_no, least((run_no - 1) * step, planned) AS skipped,
       least(run_no * step, planned) - skipped AS sent, planned - skipped - sent AS remaining
FROM runs
"""

EVENTS_RECOVERY_SUMMARY = f"""
SELECT partition_no, count(event_id) AS records, count(DISTINCT event_id) AS distinct_ids,
       greatest(records - 3 - partition_no, 0) AS resumed,
       if(records > 0, 0::BIGINT, NULL) AS first_offset, nullif(records, 0) - 1 AS last_offset
FROM (SELECT range::INTEGER AS partition_no FROM range(4))
LEFT JOIN (SELECT event_id, {positive_modulo(hash_bigint("event_id"), 4)} AS partition_no FROM events)
USING (partition_no)
GROUP BY partition_no
"""

BROKER_JOB_LIFECYCLE = f"""
WITH {MESSAGES_CTE}, lots AS (
    SELECT *, {positive_modulo("file_id", 5)} AS lot FROM messages
), based AS (
    SELECT *, min(log_offset) OVER (PARTITION BY partition_no, lot) AS base_offset
    FROM {delivered("lots", "lot, record_id NULLS FIRST")}
), attributed AS (
    SELECT *, [1, 2, if(log_offset - base_offset < 3 + partition_no, 3, 4), 5, 7][lot + 1] AS sent_by FROM based
)
SELECT run_no, partition_no, base_offset, base_offset + count(*) FILTER (sent_by < run_no) AS current_offset,
       count(*) FILTER (sent_by < run_no) AS skipped, count(*) FILTER (sent_by = run_no) AS sent,
       sum(if(sent_by = run_no, strlen(payload), 0))::BIGINT AS sent_bytes
FROM attributed JOIN (VALUES (1, 0), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3), (7, 4)) runs(run_no, lot) USING (lot)
GROUP BY run_no, partition_no, base_offset
"""

STREAM_FANOUT_DELIVERY = f"""
WITH {MESSAGES_CTE}, routed AS (
    SELECT topic, {positive_modulo("id_hash", "partition_count")} AS partition_no, day_no, record_id, payload
    FROM messages JOIN source_files USING (file_id) JOIN topics USING (topic)
)
SELECT topic, partition_no,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY day_no, record_id NULLS FIRST, payload) - 1
           AS log_offset,
       day_no AS batch_id, payload
FROM routed
"""
