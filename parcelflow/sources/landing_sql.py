"""Reference SQL (DuckDB dialect) for parsing landed files and picking them by path."""

from __future__ import annotations

from parcelflow.operators.merge_sql import CLOCK_SQL, SIXTEEN

# One field (RE2 has no possessive quantifiers and needs none: it never backtracks).
_FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'
_RECORD = _FIELD + r"(?:," + _FIELD + r"){15}"
_SPLIT = r",(" + _FIELD + r")"


def _value(i: int) -> str:
    raw = f"f[{i}]"
    unq = f"CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    return f"CASE WHEN ({unq}) IN ('', 'NULL') THEN NULL ELSE ({unq}) END"


_FIELDS = ",\n  ".join(f"{_value(i + 1)} AS {c}" for i, c in enumerate(SIXTEEN.split(", ")))

# Per file: records, malformed records and whether it loads.
FILE_LOADABILITY_SQL = f"""
SELECT file_path, count(*) AS record_count,
  count(*) FILTER (WHERE NOT regexp_full_match(record, '{_RECORD}')) AS malformed_count,
  count(*) FILTER (WHERE NOT regexp_full_match(record, '{_RECORD}')) = 0 AS loadable
FROM feed_lines GROUP BY file_path
"""

# Fields of every record of every loadable file.
PARSED_RECORDS_SQL = f"""
WITH ok AS (
  SELECT file_path, line_no, regexp_extract_all(',' || record, '{_SPLIT}', 1) AS f FROM feed_lines
  WHERE file_path NOT IN (SELECT file_path FROM feed_lines WHERE NOT regexp_full_match(record, '{_RECORD}')))
SELECT file_path, line_no,
  {_FIELDS}
FROM ok
"""

# As above, without the first record of each file.
PARSED_RECORDS_AFTER_HEADER_SQL = f"""
WITH p AS ({PARSED_RECORDS_SQL})
SELECT * FROM p WHERE (file_path, line_no) NOT IN (SELECT (file_path, min(line_no)) FROM p GROUP BY file_path)
"""

# The default annual file staged in the raw table's shape.
STAGED_ANNUAL_FILE_SQL = f"""
WITH p AS ({PARSED_RECORDS_SQL})
SELECT {SIXTEEN}, file_path AS _source_file, {CLOCK_SQL} AS _loaded_at FROM p
WHERE file_path = 'annual/2025/pp-2025.csv'
"""

# Raw plus the default annual file's records whose id is not yet stored.
INSERT_ONLY_MERGE_SQL = f"""
WITH s AS ({STAGED_ANNUAL_FILE_SQL})
SELECT {SIXTEEN}, _source_file, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at FROM price_paid
UNION ALL
SELECT * FROM s WHERE transaction_id IS NULL
  OR transaction_id NOT IN (SELECT transaction_id FROM price_paid WHERE transaction_id IS NOT NULL)
"""

# SHA-256, size and record count of each file's content.
FILE_DIGESTS_SQL = """
SELECT file_path, sha256(string_agg(record || chr(10), '' ORDER BY line_no)) AS sha256,
  CAST(sum(octet_length(encode(record)) + 1) AS BIGINT) AS byte_length, count(*) AS record_count
FROM feed_lines GROUP BY file_path
"""

# Landed annual and archive files picked by path pattern.
LANDING_MANIFEST_SQL = r"""
WITH l AS (
  SELECT path, landed_ts,
    regexp_extract(path, '^annual/([0-9]{4})/pp-([0-9]{4})\.csv$', 1) AS y1,
    regexp_extract(path, '^annual/([0-9]{4})/pp-([0-9]{4})\.csv$', 2) AS y2,
    regexp_extract(path, '^monthly/archive/([0-9]{4})/([0-9]{8})_([^/]+)_([0-9a-f]{64})\.csv$', 1) AS folder,
    regexp_extract(path, '^monthly/archive/([0-9]{4})/([0-9]{8})_([^/]+)_([0-9a-f]{64})\.csv$', 2) AS stamp,
    regexp_extract(path, '^monthly/archive/([0-9]{4})/([0-9]{8})_([^/]+)_([0-9a-f]{64})\.csv$', 4) AS digest
  FROM landed_files),
k AS (
  SELECT *, CAST(try_strptime(stamp, '%Y%m%d') AS DATE) AS d,
    CASE WHEN y1 <> '' AND y1 = y2 THEN 'annual'
         WHEN folder <> '' AND try_strptime(stamp, '%Y%m%d') IS NOT NULL AND substr(stamp, 1, 4) = folder THEN 'archive' END AS kind
  FROM l)
SELECT path, kind, CAST(CASE WHEN kind = 'annual' THEN y1 ELSE folder END AS INTEGER) AS file_year,
  CASE WHEN kind = 'archive' THEN d END AS file_date,
  CASE WHEN kind = 'archive' THEN digest END AS digest, CAST(landed_ts AS TIMESTAMP) AS landed_ts
FROM k WHERE kind IS NOT NULL
"""

# Annual files whose path was never loaded.
NEW_ANNUAL_FILES_SQL = f"""
WITH m AS ({LANDING_MANIFEST_SQL})
SELECT path, file_year FROM m WHERE kind = 'annual'
  AND 'landing/price-paid/' || path NOT IN (SELECT s3_path FROM ingest_audit WHERE status = 'LOADED' AND s3_path IS NOT NULL)
"""

# Archive files in run order with their digest-gate decisions.
CHANGED_MONTHLY_FILES_SQL = f"""
WITH m AS ({LANDING_MANIFEST_SQL}),
seed AS (SELECT file_checksum FROM ingest_audit WHERE file_type = 'MONTHLY' AND status = 'LOADED'
         ORDER BY audit_id DESC, started_ts DESC, updated_ts DESC, file_checksum DESC LIMIT 1),
o AS (SELECT path, digest, CAST(row_number() OVER (ORDER BY file_date, landed_ts, path) AS INTEGER) AS run_order,
        lag(digest) OVER (ORDER BY file_date, landed_ts, path) AS prev FROM m WHERE kind = 'archive')
SELECT path, digest, run_order,
  digest IS DISTINCT FROM (CASE WHEN run_order = 1 THEN (SELECT file_checksum FROM seed) ELSE prev END) AS load
FROM o
"""

# The files the next run would process, in run order.
LANDING_GATE_SQL = f"""
WITH a AS ({NEW_ANNUAL_FILES_SQL}), c AS ({CHANGED_MONTHLY_FILES_SQL}),
u AS (SELECT path, 'annual' AS kind, 0 AS g, path AS o1, 0 AS o2 FROM a
      UNION ALL SELECT path, 'archive', 1, '', run_order FROM c WHERE load)
SELECT path, kind, CAST(row_number() OVER (ORDER BY g, o1, o2) AS INTEGER) AS run_order FROM u
"""

# Each archive file's expected key.
LANDING_KEYS_SQL = f"""
WITH m AS ({LANDING_MANIFEST_SQL}),
e AS (SELECT path, split_part(path, '/', -1) AS base_name,
        'monthly/archive/' || strftime(landed_ts, '%Y') || '/' || strftime(landed_ts, '%Y%m%d')
        || '_pp-monthly-update_' || digest || '.csv' AS expected_path
      FROM m WHERE kind = 'archive')
SELECT path, base_name, expected_path, expected_path = path AS matches FROM e
"""
