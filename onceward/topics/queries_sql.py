"""DuckDB SQL equivalents of the topic queries."""

from onceward.functions.expressions_sql import (
    LINEITEM_FIELD_ENCODERS,
    hash_bigint,
    json_object,
    positive_modulo,
    plain,
    text,
)
from onceward.plans.history_sql import (
    BASE_OFFSETS_CTE,
    MESSAGES_CTE,
    OPEN_BATCHES_CTE,
    PARTITIONS_SUBQUERY,
    delivered,
)

_DOCUMENT_PAYLOAD = json_object(
    {"doc_id": plain, "text": text, "lang": text, "source": text, "n_chars": plain}
)

LOG_SCAN = """
SELECT topic, partition_no, log_offset, sent_at, try(decode(msg_key)) AS key_text,
       try(decode(msg_value)) AS value_text, octet_length(msg_value) AS value_bytes
FROM topic_records
"""

END_OFFSETS = """
SELECT topic, partition_no, coalesce(min(log_offset), 0) AS start_offset,
       coalesce(max(log_offset) + 1, 0) AS end_offset, count(log_offset) AS records
FROM (SELECT topic, unnest(range(partition_count))::INTEGER AS partition_no FROM topics)
LEFT JOIN topic_records USING (topic, partition_no)
GROUP BY ALL
"""

COMMITTED_READ = f"""
WITH {BASE_OFFSETS_CTE}, {OPEN_BATCHES_CTE}, fences AS (SELECT * FROM bases JOIN open_batches USING (topic, batch_id))
SELECT topic, partition_no, log_offset, msg_value
FROM topic_records LEFT JOIN fences USING (topic, partition_no)
WHERE topic NOT IN (SELECT topic FROM fences) OR log_offset < base_offset
"""

IDEMPOTENT_BATCH_WRITE = f"""
WITH lines AS (SELECT l_orderkey, {json_object(LINEITEM_FIELD_ENCODERS)} AS payload FROM lineitem)
SELECT partition_no, log_offset, l_orderkey, payload
FROM {delivered("lines", "l_orderkey", hash_bigint("l_orderkey"))}
"""

ORDERED_PRODUCE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset // 100 AS group_no, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, count(*) AS records, sum(strlen(payload))::BIGINT AS payload_bytes
FROM {delivered()} GROUP BY ALL
"""

PARTITION_END_OFFSET = """
SELECT attempt_id, topic, partition_no, seen_offset, coalesce(end_offset, 0) AS end_offset
FROM send_attempts
LEFT JOIN (SELECT topic, partition_no, max(log_offset) + 1 AS end_offset FROM topic_records GROUP BY ALL)
USING (topic, partition_no)
WHERE outcome IS DISTINCT FROM 'ok'
"""

ENDS_BY_ACCOUNT = f"""
SELECT partition_no, count(file_id) AS end_offset
FROM {PARTITIONS_SUBQUERY}
LEFT JOIN (SELECT file_id, {positive_modulo(hash_bigint("account_id"), 16)} AS partition_no FROM source_rows)
USING (partition_no)
GROUP BY ALL
"""

OVERSIZE_QUARANTINE_DELIVERY = f"""
WITH encoded AS (SELECT doc_id, {_DOCUMENT_PAYLOAD} AS payload FROM documents),
fitting AS (SELECT * FROM encoded WHERE strlen(payload) <= 16384)
SELECT doc_id, strlen(encoded.payload) AS payload_bytes, payload_bytes <= 16384 AS delivered,
       partition_no, log_offset
FROM encoded LEFT JOIN {delivered("fitting", "doc_id", hash_bigint("doc_id"))} USING (doc_id)
"""
