"""General DataFrame operators: deduplication, history, keys, lookups,
incremental loads, quality checks and profiles.  None of them knows the
warehouse's tables."""
