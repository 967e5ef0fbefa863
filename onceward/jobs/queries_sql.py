"""DuckDB reference queries for the expected output of each job.

Jobs whose batches depend on the file layout, or whose schema depends on the data, are tested
against plain Python implementations instead.
"""

from onceward.functions.expressions_sql import (
    DATA_FIELD_ENCODERS,
    binary,
    hash_bigint,
    hash_text,
    instant,
    json_object,
    positive_modulo,
    plain,
    text,
    typed_payload,
)
from onceward.plans.history_sql import (
    DECODED_CTE,
    END_OFFSETS_CTE,
    FILE_MESSAGES_CTE,
    MESSAGES_CTE,
    OPEN_BATCHES_CTE,
    PLANS_CTE,
    appended,
    delivered,
    daily_delivery_sql,
)
from onceward.plans.queries_sql import RECORD_ENVELOPE

_RECORD_FIELD_ENCODERS = {
    "topic": text,
    "partition_no": plain,
    "log_offset": plain,
    "msg_key": binary,
    "msg_value": binary,
    "sent_at": instant,
}

INGEST_JOB = RECORD_ENVELOPE

INGEST_NESTED_JOB = f"""
WITH encoded AS (SELECT row_key, {typed_payload()} AS payload FROM typed_rows)
SELECT partition_no, log_offset, row_key, payload
FROM {delivered("encoded", "row_key NULLS FIRST", hash_text("row_key"))}
"""

INGEST_DATED_FOLDERS_JOB = f"""
WITH {MESSAGES_CTE}, dated AS (
    SELECT record_id, id_hash, {json_object(DATA_FIELD_ENCODERS | {"load_date": text})} AS payload FROM messages
)
SELECT partition_no, log_offset, payload FROM {delivered("dated")}
"""

INGEST_TOPIC_JOB = f"""
WITH encoded AS (SELECT log_offset AS source_offset, {json_object(_RECORD_FIELD_ENCODERS)} AS payload FROM topic_records)
SELECT partition_no, log_offset, source_offset, payload
FROM {delivered("encoded", "source_offset", hash_bigint("source_offset"))}
"""

DRAIN_AND_STOP = f"""
WITH {MESSAGES_CTE}
SELECT day_no AS batch_id, partition_no, min(log_offset) AS first_offset, count(*) AS records
FROM {daily_delivery_sql()} GROUP BY ALL
"""

INCREMENTAL_INGEST = f"""
WITH {MESSAGES_CTE}, runs AS (
    SELECT day_no, unnest(range(16))::INTEGER AS partition_no
    FROM (SELECT unnest(range(count(DISTINCT load_date) + 1)) AS day_no FROM source_rows)
), moved AS (
    SELECT day_no, partition_no, count(payload) AS sent,
           sum(count(payload)) OVER (PARTITION BY partition_no ORDER BY day_no)::BIGINT AS end_offset
    FROM runs LEFT JOIN {daily_delivery_sql()} USING (day_no, partition_no)
    GROUP BY day_no, partition_no
)
SELECT (day_no + 1)::INTEGER AS run_no, partition_no, end_offset - sent AS base_offset, sent, end_offset
FROM moved
"""

REFUSED_JOBS = """
WITH checked AS (
    SELECT job_name, target_topic, CASE
        WHEN source_format IS NULL THEN 'source_format is missing'
        WHEN explicit_infer_schema IS NULL THEN 'explicit_infer_schema is missing'
        WHEN source_options IS NULL THEN 'source_options is missing'
        WHEN id_column IS NULL THEN 'id_column is missing'
        WHEN bootstrap_servers IS NULL THEN 'bootstrap_servers is missing'
        WHEN target_topic IS NULL THEN 'target_topic is missing'
        WHEN checkpoint_dir IS NULL THEN 'checkpoint_dir is missing'
        WHEN source_format NOT IN ('parquet', 'orc') THEN 'source_format is not supported'
        WHEN source_options['path'] IS NULL THEN 'path is missing'
        WHEN id_column NOT IN ('record_id', 'account_id', 'event_time', 'kind', 'amount', 'note')
            THEN 'id_column is not in the source'
        WHEN target_topic NOT IN (SELECT topic FROM topics) THEN 'target_topic does not exist'
    END AS fault
    FROM job_configs
), ranked AS (
    SELECT *, min(job_name) FILTER (fault IS NULL) OVER (PARTITION BY target_topic) AS writer FROM checked
)
SELECT job_name, coalesce(fault, 'target_topic is written by ' || writer) AS refusal
FROM ranked WHERE job_name IS DISTINCT FROM writer
"""

RESUME_STOPPED_JOBS = f"""
WITH {PLANS_CTE}, {OPEN_BATCHES_CTE}, {END_OFFSETS_CTE}, refused AS (
    SELECT topic FROM open_batches
    SEMI JOIN offset_journal USING (topic, batch_id) ANTI JOIN entries USING (topic, batch_id)
    UNION
    SELECT topic FROM sized JOIN open_batches USING (topic, batch_id) LEFT JOIN ends USING (topic, partition_no)
    WHERE coalesce(end_offset, 0) NOT BETWEEN base_offset AND base_offset + planned
), never_begun AS (
    SELECT * FROM filed
    SEMI JOIN open_batches USING (topic, batch_id) ANTI JOIN offset_journal USING (topic, batch_id)
), finished AS (
    SELECT topic, partition_no, log_offset, batch_id, payload
    FROM plans JOIN open_batches USING (topic, batch_id) JOIN topics USING (topic)
    LEFT JOIN ends USING (topic, partition_no)
    WHERE log_offset >= coalesce(end_offset, 0)
    UNION ALL
    SELECT topic, partition_no, log_offset, batch_id, payload FROM {appended("never_begun")}
), new_ends AS (
    SELECT topic, partition_no, max(end_offset) AS end_offset
    FROM (FROM ends UNION ALL SELECT topic, partition_no, log_offset + 1 FROM finished) GROUP BY ALL
), backlog AS (
    SELECT topic, coalesce(l.batch_id + 1, 0) AS batch_id, record_id, id_hash, payload
    FROM filed f JOIN last_batches l USING (topic) WHERE f.batch_id IS NULL
)
SELECT * FROM (
    FROM finished
    UNION ALL
    SELECT topic, partition_no, log_offset, batch_id, payload FROM {appended("backlog", ends="new_ends")}
) ANTI JOIN refused USING (topic)
"""

RECOVER_LOST_CHECKPOINT = f"""
WITH {FILE_MESSAGES_CTE}, {END_OFFSETS_CTE}, lacking AS (
    SELECT * FROM filed
    LEFT JOIN (SELECT topic, msg_value, count(*) AS held FROM topic_records GROUP BY ALL) USING (topic, msg_value)
    QUALIFY row_number() OVER (PARTITION BY topic, msg_value) > coalesce(held, 0)
)
SELECT topic, partition_no, log_offset, record_id, payload FROM {appended("lacking")}
"""

DELIVER_NEW_IDS = f"""
WITH {FILE_MESSAGES_CTE}, {END_OFFSETS_CTE}, {DECODED_CTE}, fresh AS (
    SELECT * FROM filed ANTI JOIN decoded USING (topic, record_id)
    WHERE batch_id IS NULL AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, record_id ORDER BY event_time DESC NULLS LAST, payload) = 1
)
SELECT topic, partition_no, log_offset, record_id, payload FROM {appended("fresh")}
"""

TOPIC_MIGRATION = f"""
WITH {DECODED_CTE}, routed AS (
    SELECT * RENAME (partition_no AS old_partition, log_offset AS old_offset),
           {positive_modulo(hash_bigint("record_id"), 32)} AS new_partition
    FROM decoded
)
SELECT topic, new_partition AS partition_no,
       row_number() OVER (
           PARTITION BY topic, new_partition ORDER BY record_id NULLS FIRST, old_partition, old_offset
       ) - 1 AS log_offset,
       old_partition, old_offset, msg_key, msg_value
FROM routed
"""
