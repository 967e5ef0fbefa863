"""DuckDB reference SQL for the exact profiles. Approximate profiles are tested against their error bounds."""

from onceward.functions.expressions_sql import (
    hash_bigint,
    hash_text,
    positive_modulo,
    utc_timestamp,
    json_object_or_null,
)
from onceward.plans.history_sql import FILE_MESSAGES_CTE, MESSAGES_CTE

_JSON_FIELDS_CTE = f"""members AS (
    SELECT file_name, m.key AS field_name,
           CASE WHEN m.type NOT IN ('BIGINT', 'UBIGINT') THEN nullif(m.type, 'NULL')
                WHEN try_cast(m.value::VARCHAR AS BIGINT) IS NULL THEN 'DOUBLE'
                ELSE 'BIGINT' END AS sort
    FROM json_lines, json_each({json_object_or_null("raw_text")}) m
)"""

_COMMON_TYPE = """CASE WHEN bool_and(sort = 'BIGINT') THEN 'bigint'
    WHEN bool_and(sort IN ('BIGINT', 'DOUBLE')) THEN 'double'
    WHEN bool_and(sort = 'BOOLEAN') THEN 'boolean'
    WHEN bool_and(sort = 'ARRAY') THEN 'array'
    WHEN bool_and(sort = 'OBJECT') THEN 'struct'
    ELSE 'string' END"""

ID_COLUMN_CHECK = f"""
WITH {MESSAGES_CTE}, per_id AS (
    SELECT load_date, id_column, id, count(*) AS held, count(DISTINCT payload) AS payloads
    FROM (SELECT load_date, payload, unnest(['record_id', 'account_id']) AS id_column,
                 unnest([record_id, account_id]) AS id
          FROM messages)
    GROUP BY ALL
)
SELECT load_date, id_column, sum(held)::BIGINT AS row_count, sum(if(id IS NULL, held, 0))::BIGINT AS null_ids,
       count(id) AS distinct_ids, count(id) FILTER (held > 1) AS repeated_ids,
       count(id) FILTER (payloads > 1) AS conflicting_ids,
       distinct_ids = row_count AS is_unique, max(payloads) = 1 AS replay_safe
FROM per_id GROUP BY load_date, id_column
"""

PARTITION_SKEW_PROFILE = f"""
WITH {MESSAGES_CTE}, hashed AS (
    SELECT strlen(payload) AS size, unnest(['record_id', 'account_id', 'kind']) AS id_column,
           unnest([id_hash, {hash_bigint("account_id")}, {hash_text("kind")}]) AS hashed
    FROM messages
), routed AS (
    SELECT *, {positive_modulo("hashed", "partition_count")} AS partition_no
    FROM (SELECT *, unnest([2, 7, 16, 64]) AS partition_count FROM hashed)
), partitions AS (
    SELECT *, unnest(range(partition_count))::INTEGER AS partition_no
    FROM (SELECT *, unnest([2, 7, 16, 64]) AS partition_count
          FROM (SELECT unnest(['record_id', 'account_id', 'kind']) AS id_column))
), filled AS (
    SELECT id_column, partition_count, partition_no, count(size) AS held, coalesce(sum(size), 0) AS bytes
    FROM partitions LEFT JOIN routed USING (id_column, partition_count, partition_no)
    GROUP BY ALL
)
SELECT id_column, partition_count, min(held) AS min_rows, max(held) AS max_rows,
       count(*) FILTER (held = 0)::INTEGER AS empty_partitions,
       first(partition_no ORDER BY held DESC, partition_no) AS fullest_partition,
       max(bytes)::BIGINT AS max_bytes, max_rows * partition_count / nullif(sum(held), 0) AS skew
FROM filled GROUP BY id_column, partition_count
"""

PARTITION_GROWTH_IMPACT = f"""
WITH {FILE_MESSAGES_CTE}, compared AS (
    SELECT topic, record_id, partition_count AS old_count, (3 * partition_count + 1) // 2 AS new_count,
           {positive_modulo("id_hash", "old_count")} <> {positive_modulo("id_hash", "new_count")} AS moves
    FROM topics LEFT JOIN filed USING (topic)
)
SELECT topic, old_count, new_count, count(DISTINCT record_id) AS ids,
       count(DISTINCT record_id) FILTER (moves) AS moved_ids, count(record_id) FILTER (moves) AS moved_rows
FROM compared GROUP BY ALL
"""

BACKLOG_OVER_TIME = f"""
WITH changes AS (
    SELECT topic, modified_at AS moment, 1 AS step FROM source_rows JOIN source_files USING (file_id)
    UNION ALL
    SELECT topic, greatest(modified_at, committed_at), -1
    FROM source_rows JOIN source_files USING (file_id) JOIN batch_commits USING (topic, batch_id)
), hours AS (
    SELECT topic, date_trunc('hour', {utc_timestamp("moment")}) AS hour_start,
           count(*) FILTER (step = 1) AS landed, count(*) FILTER (step = -1) AS cleared
    FROM changes GROUP BY ALL
)
SELECT *, sum(landed - cleared) OVER (PARTITION BY topic ORDER BY hour_start)::BIGINT AS backlog FROM hours
"""

SEND_TIME_MODEL = """
WITH observed AS (
    SELECT topic, sent_records, (epoch_us(ended_at) - epoch_us(started_at)) / 1000 AS ms
    FROM send_attempts WHERE outcome = 'ok' AND sent_records IS NOT NULL AND ended_at >= started_at
), lines AS (
    SELECT topic, regr_intercept(ms, sent_records) AS fixed_ms, regr_slope(ms, sent_records) AS ms_per_record
    FROM observed GROUP BY topic HAVING count(*) >= 3 AND count(DISTINCT sent_records) > 1
)
SELECT topic, count(*) AS attempts, fixed_ms, ms_per_record,
       sqrt(avg((ms - fixed_ms - ms_per_record * sent_records) ** 2)) AS rmse_ms
FROM observed LEFT JOIN lines USING (topic) GROUP BY ALL
"""

INFERRED_SCHEMA_REPORT = f"""
WITH {_JSON_FIELDS_CTE}
SELECT field_name, {_COMMON_TYPE} AS inferred_type, count(*) AS present_lines, count(sort) AS filled_lines
FROM members GROUP BY field_name
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {_JSON_FIELDS_CTE}
SELECT file_name, field_name, file_type, folder_type, filled_lines
FROM (SELECT file_name, field_name, {_COMMON_TYPE} AS file_type, count(sort) AS filled_lines
      FROM members GROUP BY file_name, field_name)
JOIN (SELECT field_name, {_COMMON_TYPE} AS folder_type FROM members GROUP BY field_name) USING (field_name)
WHERE filled_lines > 0 AND file_type <> folder_type
"""

JSON_ROUND_TRIP_LOSS = """
WITH cut AS (
    SELECT count(*) FILTER (epoch_us(seen_at) % 1000 <> 0) AS seen_at,
           count(*) FILTER (epoch_us(wall_clock) % 1000 <> 0) AS wall_clock
    FROM typed_rows
)
SELECT column_name, filled, coalesce(changed, 0) AS changed
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_rows) ON COLUMNS(*) INTO NAME column_name VALUE filled)
LEFT JOIN (UNPIVOT cut ON COLUMNS(*) INTO NAME column_name VALUE changed) USING (column_name)
"""
