"""DuckDB SQL equivalents of the encoding queries."""

from onceward.functions.expressions_sql import typed_payload
from onceward.plans.history_sql import BASE_OFFSETS_CTE, DECODED_CTE

JSON_ENCODE = f"SELECT row_key, {typed_payload('%f')} AS payload FROM typed_rows"

JSON_DECODE = f"""
WITH {DECODED_CTE}
SELECT topic, partition_no, log_offset,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN document IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       record_id, account_id, event_time, kind, amount, note
FROM decoded
"""

OFFSET_JOURNAL_SCAN = f"WITH {BASE_OFFSETS_CTE} SELECT * FROM bases"
