"""Reference SQL (DuckDB dialect) for the ledger operators."""

from __future__ import annotations

from parcelflow.sources.landing_sql import LANDING_MANIFEST_SQL

# Next ledger ids for files with no ledger row at all.
NEXT_AUDIT_IDS_SQL = f"""
WITH m AS ({LANDING_MANIFEST_SQL})
SELECT path, CAST((SELECT coalesce(max(audit_id), 0) FROM ingest_audit)
  + row_number() OVER (ORDER BY landed_ts, path) AS BIGINT) AS audit_id
FROM m WHERE 'landing/price-paid/' || path NOT IN (SELECT s3_path FROM ingest_audit WHERE s3_path IS NOT NULL)
"""

_APPLY = """
SELECT l.audit_id, l.source_name, l.file_name, l.file_type, l.file_checksum, l.s3_path,
  CASE WHEN u.audit_id IS NULL THEN l.status ELSE u.status END AS status,
  CASE WHEN u.audit_id IS NULL THEN l.row_count ELSE coalesce(u.row_count, l.row_count) END AS row_count,
  CASE WHEN u.audit_id IS NULL THEN l.error_message ELSE coalesce(u.error_message, l.error_message) END AS error_message,
  CAST(l.started_ts AS TIMESTAMP) AS started_ts,
  CAST(CASE WHEN u.audit_id IS NULL THEN l.completed_ts ELSE coalesce(u.completed_ts, l.completed_ts) END AS TIMESTAMP) AS completed_ts,
  CAST(CASE WHEN u.audit_id IS NULL THEN l.updated_ts ELSE u.event_ts END AS TIMESTAMP) AS updated_ts
FROM ingest_audit l LEFT JOIN u ON l.audit_id = u.audit_id
"""

# Ledger after each id's latest event by seq.
LATEST_EVENT_APPLIED_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY seq DESC) AS rn FROM audit_events),
u AS (SELECT audit_id, status, event_ts, row_count, error_message,
        CASE WHEN status IN ('LOADED', 'FAILED') THEN event_ts END AS completed_ts FROM r WHERE rn = 1)
{_APPLY}
"""

# Ledger after folding every event in seq order.
EVENTS_FOLDED_SQL = f"""
WITH u AS (
  SELECT audit_id,
    arg_max(status, seq) AS status, arg_max(event_ts, seq) AS event_ts,
    arg_max(row_count, seq) FILTER (WHERE row_count IS NOT NULL) AS row_count,
    arg_max(error_message, seq) FILTER (WHERE error_message IS NOT NULL) AS error_message,
    arg_max(event_ts, seq) FILTER (WHERE status IN ('LOADED', 'FAILED')) AS completed_ts
  FROM audit_events GROUP BY audit_id)
{_APPLY}
"""

# Latest attempt and status of each file.
LATEST_FILE_STATUS_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY file_type, file_name) AS attempts,
             row_number() OVER (PARTITION BY file_type, file_name
               ORDER BY audit_id DESC, started_ts DESC NULLS LAST, updated_ts DESC, status DESC) AS rn
           FROM ingest_audit)
SELECT file_type, file_name, audit_id, status, attempts FROM r WHERE rn = 1
"""

# Ledger plus one LANDED row per newly landed file.
REGISTERED_LEDGER_SQL = f"""
WITH ids AS ({NEXT_AUDIT_IDS_SQL}), m AS ({LANDING_MANIFEST_SQL}),
sums AS (SELECT file_path, sha256(string_agg(record || chr(10), '' ORDER BY line_no)) AS sha256 FROM feed_lines GROUP BY 1)
SELECT audit_id, source_name, file_name, file_type, file_checksum, s3_path, status, row_count, error_message,
  CAST(started_ts AS TIMESTAMP) AS started_ts, CAST(completed_ts AS TIMESTAMP) AS completed_ts, CAST(updated_ts AS TIMESTAMP) AS updated_ts
FROM ingest_audit
UNION ALL
SELECT ids.audit_id, 'PRICE_PAID', split_part(ids.path, '/', -1), l.file_type,
  CASE WHEN m.kind = 'archive' THEN m.digest ELSE sums.sha256 END,
  'landing/price-paid/' || ids.path, 'LANDED', NULL, NULL,
  TIMESTAMP '2026-09-01 06:00:00', NULL, TIMESTAMP '2026-09-01 06:00:00'
FROM ids JOIN m USING (path) LEFT JOIN landed_files l USING (path) LEFT JOIN sums ON sums.file_path = ids.path
"""

# Files whose latest ledger row is LANDED or STAGED and older than a day at the run clock.
STALE_LEDGER_FILES_SQL = f"""
WITH latest AS ({LATEST_FILE_STATUS_SQL})
SELECT l.file_type, l.file_name, l.audit_id, l.status, CAST(max(a.updated_ts) AS TIMESTAMP) AS updated_ts,
  max(epoch(TIMESTAMP '2026-09-01 06:00:00') - epoch(a.updated_ts)) / 3600.0 AS age_hours
FROM latest l LEFT JOIN ingest_audit a
  ON a.audit_id = l.audit_id AND a.file_type IS NOT DISTINCT FROM l.file_type AND a.file_name IS NOT DISTINCT FROM l.file_name
WHERE l.status IN ('LANDED', 'STAGED') AND a.updated_ts < TIMESTAMP '2026-08-31 06:00:00'
GROUP BY 1, 2, 3, 4
"""
