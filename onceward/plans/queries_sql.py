"""DuckDB SQL equivalents of the planning queries."""

from onceward.functions.expressions_sql import hash_bigint
from onceward.plans.history_sql import (
    END_OFFSETS_CTE,
    FILE_MESSAGES_CTE,
    MESSAGES_CTE,
    OPEN_BATCHES_CTE,
    PLANS_CTE,
    appended,
    delivered,
)

HASH_ROUTE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, record_id, account_id, event_time, kind, amount, note FROM {delivered()}
"""

SORT_WITHIN_PARTITION = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset AS send_rank, account_id, payload
FROM {delivered(order="account_id NULLS FIRST", id_hash=hash_bigint("account_id"))}
"""

RECORD_ENVELOPE = f"""
WITH {MESSAGES_CTE}
SELECT 'delivered' AS topic, partition_no, log_offset, NULL::VARCHAR AS msg_key, payload FROM {delivered()}
"""

PARTITION_PREFIX = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset AS send_rank, record_id, payload
FROM {delivered()} WHERE log_offset < 3 + partition_no
"""

SEND_GROUPS_BY_BYTES = f"""
WITH RECURSIVE {MESSAGES_CTE}, sizes AS MATERIALIZED (
    SELECT partition_no, log_offset, strlen(payload) AS size FROM {delivered()}
), walk AS (
    SELECT *, 0::BIGINT AS group_no, size AS fill FROM sizes WHERE log_offset = 0
    UNION ALL
    SELECT s.*, group_no + (fill + s.size > 16384)::INTEGER, if(fill + s.size > 16384, 0, fill) + s.size
    FROM walk w JOIN sizes s ON s.partition_no = w.partition_no AND s.log_offset = w.log_offset + 1
)
SELECT partition_no, group_no, min(log_offset) AS first_offset, count(*) AS records,
       sum(size)::BIGINT AS payload_bytes
FROM walk GROUP BY ALL
"""

BASE_OFFSET_LOOKUP = f"WITH {PLANS_CTE} SELECT topic, batch_id, partition_no, record_id, base_offset FROM plans"

ASSIGN_OFFSETS = f"WITH {PLANS_CTE} SELECT topic, partition_no, log_offset, batch_id, record_id, payload FROM plans"

SKIP_DELIVERED = f"""
WITH {PLANS_CTE}, {OPEN_BATCHES_CTE}, {END_OFFSETS_CTE}
SELECT topic, partition_no, log_offset, batch_id, record_id, payload
FROM plans JOIN open_batches USING (topic, batch_id) LEFT JOIN ends USING (topic, partition_no)
WHERE log_offset >= coalesce(end_offset, 0)
"""

DELIVERY_REPORT = f"""
WITH {PLANS_CTE}, {OPEN_BATCHES_CTE}, {END_OFFSETS_CTE}, labelled AS (
    SELECT *, coalesce(end_offset, 0) AS current_offset,
           CASE WHEN current_offset < base_offset THEN 'truncated'
                WHEN current_offset > base_offset + planned THEN 'overrun'
                WHEN current_offset = base_offset + planned THEN 'done'
                WHEN current_offset = base_offset THEN 'untouched'
                ELSE 'partial' END AS state
    FROM sized JOIN open_batches USING (topic, batch_id) LEFT JOIN ends USING (topic, partition_no)
)
SELECT topic, partition_no, batch_id, base_offset, current_offset, planned,
       if(state IN ('truncated', 'overrun'), NULL, current_offset - base_offset) AS to_skip,
       planned - to_skip AS to_send, state
FROM labelled
"""

DELIVERY_PLAN = f"""
WITH {FILE_MESSAGES_CTE}, {END_OFFSETS_CTE}, backlog AS (
    SELECT * FROM filed JOIN (
        SELECT file_id, (row_number() OVER (PARTITION BY topic ORDER BY modified_at, file_id) - 1) // 200 AS batch_no
        FROM source_files WHERE batch_id IS NULL
    ) USING (file_id)
)
SELECT topic, partition_no, log_offset, batch_no, record_id, payload
FROM {appended("backlog", "batch_no, record_id NULLS FIRST")}
"""
