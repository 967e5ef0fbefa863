"""DuckDB SQL equivalents of the source queries."""

BATCH_SCAN = (
    "SELECT record_id, account_id, event_time, kind, amount, note FROM source_rows"
)

STREAM_SCAN = BATCH_SCAN

STAGED_APPEND = BATCH_SCAN

INFERRED_SCHEMA_SCAN = "SELECT * FROM send_attempts"
