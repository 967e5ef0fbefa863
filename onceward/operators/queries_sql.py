"""DuckDB SQL equivalents of the operator queries."""

from onceward.plans.history_sql import MESSAGES_CTE

DEDUP_BY_ID = f"""
WITH {MESSAGES_CTE}
SELECT record_id, account_id, event_time, kind, amount, note,
       count(*) OVER (PARTITION BY record_id) AS row_count
FROM messages
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_time DESC NULLS LAST, payload) = 1
"""
