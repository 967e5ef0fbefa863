"""End-to-end jobs: config-driven ingestion, restarts from stored state, backfills and migrations."""
