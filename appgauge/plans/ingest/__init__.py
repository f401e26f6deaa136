"""Event ingestion and table maintenance: exports, data quality checks, compaction and per-user tables."""
