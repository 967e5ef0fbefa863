"""Data profiling to help choose a job's id column, partition count, limits and schema."""
