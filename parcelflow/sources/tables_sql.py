"""Reference SQL (DuckDB dialect) for the column dictionary of the input tables."""

from __future__ import annotations

# Columns of the six input tables in stored order, types in Spark SQL form.
INPUT_COLUMNS_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
       WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('price_paid', 'change_feed', 'feed_lines', 'landed_files', 'ingest_audit', 'audit_events')
"""
