"""DuckDB reference SQL for the streaming queries. The two deduplication queries have more than one valid result."""

from onceward.functions.expressions_sql import (
    DATA_FIELD_ENCODERS,
    LINEITEM_FIELD_ENCODERS,
    ORDER_FIELD_ENCODERS,
    hash_bigint,
    hash_text,
    json_object,
    positive_modulo,
    plain,
    text,
    utc_timestamp,
)
from onceward.plans.history_sql import (
    DECODED_CTE,
    FILE_MESSAGES_CTE,
    MESSAGES_CTE,
    delivered,
    daily_delivery_sql,
)

_BY_DAY_AND_ACCOUNT = {
    "order": "day_no, account_id NULLS FIRST",
    "id_hash": hash_bigint("account_id"),
}

EXACTLY_ONCE_STREAM_WRITE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset, day_no AS batch_id, record_id, payload FROM {daily_delivery_sql()}
"""

HOT_KEY_DELIVERY = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, log_offset, day_no AS batch_id, account_id, payload
FROM {delivered(**_BY_DAY_AND_ACCOUNT)}
"""

SKIP_EMPTY_PARTITIONS = f"""
WITH {MESSAGES_CTE}, counted AS (
    SELECT day_no AS batch_id, partition_no, count(payload) AS sent
    FROM (SELECT day_no, unnest(range(64))::INTEGER AS partition_no FROM (SELECT DISTINCT day_no FROM messages))
    LEFT JOIN (SELECT *, {positive_modulo(hash_text("kind"), 64)} AS partition_no FROM messages)
    USING (day_no, partition_no)
    GROUP BY ALL
)
SELECT *, sent > 0 AS opened,
       sum(sent) OVER (PARTITION BY partition_no ORDER BY batch_id)::BIGINT AS end_offset
FROM counted
"""

STREAM_ENRICHED_DELIVERY = f"""
WITH {MESSAGES_CTE}, located AS (
    SELECT day_no, record_id, id_hash, {json_object(DATA_FIELD_ENCODERS | {"folder": text, "file_name": text})} AS payload
    FROM messages LEFT JOIN source_files USING (file_id)
)
SELECT partition_no, log_offset, day_no AS batch_id, payload FROM {daily_delivery_sql("located")}
"""

STREAM_AGGREGATE_DELIVERY = f"""
WITH {MESSAGES_CTE}, totals AS (
    SELECT day_no, account_id, '' AS payload, sum(count(*)) OVER so_far::BIGINT AS row_count,
           sum(sum(amount)) OVER so_far::DECIMAL(22, 2) AS total_amount
    FROM messages GROUP BY day_no, account_id
    WINDOW so_far AS (PARTITION BY account_id ORDER BY day_no)
)
SELECT partition_no, log_offset, day_no AS batch_id, account_id, row_count, total_amount
FROM {delivered("totals", **_BY_DAY_AND_ACCOUNT)}
"""

STREAM_UNION_DELIVERY = f"""
WITH both_tables AS (
    SELECT o_orderkey AS order_key, {json_object({"order_key": plain} | ORDER_FIELD_ENCODERS)} AS payload FROM orders
    UNION ALL
    SELECT l_orderkey AS order_key, {json_object({"order_key": plain} | LINEITEM_FIELD_ENCODERS)} FROM lineitem
)
SELECT partition_no, log_offset, order_key, payload
FROM {delivered("both_tables", "order_key", hash_bigint("order_key"))}
"""

LATEST_STATE_UPSERT = f"""
WITH {DECODED_CTE}
SELECT topic, record_id, account_id, event_time, kind, amount, note, partition_no, log_offset,
       count(*) OVER (PARTITION BY topic, record_id) AS versions
FROM decoded
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, record_id ORDER BY event_time DESC NULLS LAST, log_offset DESC, partition_no DESC
) = 1
"""

TOPIC_ARCHIVE = f"""
SELECT topic, partition_no, {utc_timestamp("sent_at")}::DATE AS sent_date, count(*) AS records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_records GROUP BY ALL
"""

STREAM_TOPIC_THROUGHPUT = f"""
SELECT topic, hour_start, sum(held)::BIGINT AS records, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
       count(*) AS active_partitions, max(held) AS busiest_records
FROM (
    SELECT topic, date_trunc('hour', {utc_timestamp("sent_at")}) AS hour_start, partition_no,
           count(*) AS held, sum(octet_length(msg_value)) AS bytes
    FROM topic_records GROUP BY ALL
)
GROUP BY ALL
"""

STREAM_OVERDUE_ROWS = f"""
WITH {FILE_MESSAGES_CTE}
SELECT file_id, topic, count(*) AS overdue_rows
FROM filed f
WHERE NOT EXISTS (
    SELECT * FROM topic_records r
    WHERE r.topic = f.topic AND r.msg_value = f.msg_value
      AND r.sent_at BETWEEN f.modified_at - INTERVAL 1 HOUR AND f.modified_at + INTERVAL 6 HOURS
)
GROUP BY ALL
"""
