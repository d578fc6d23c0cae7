"""Reference SQL (DuckDB dialect) for the rehearsal, restore and truncate runs."""

from __future__ import annotations

from parcelflow.operators.merge_sql import CHANGE_MERGE_SQL, DEFAULT_FEED_SQL, MERGE_COUNTS_SQL, RECONCILE_AFTER_SQL, SIXTEEN

# Raw after a backup, a merge and a restore: the raw table as it was.
RESTORED_RAW_SQL = f"SELECT {SIXTEEN}, _source_file, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at FROM price_paid"

# One rehearsal of the default monthly merge: sizes, predicted counts and verification.
REHEARSAL_SQL = f"""
WITH c AS ({MERGE_COUNTS_SQL}), f AS ({DEFAULT_FEED_SQL}), v AS ({RECONCILE_AFTER_SQL})
SELECT CAST((SELECT count(*) FROM price_paid) AS BIGINT) AS target_rows_before,
  c.rows_inserted, c.rows_updated, c.rows_deleted,
  CAST((SELECT count(*) FROM ({CHANGE_MERGE_SQL})) AS BIGINT) AS target_rows_after,
  v.adds_missing, v.changes_applied, v.deletes_left
FROM c, v WHERE c._source_file = (SELECT DISTINCT _source_file FROM f)
"""

# Emptied tables keep their column counts.
TRUNCATED_SIZES_SQL = """
SELECT * FROM (VALUES ('raw', 0::BIGINT, 18), ('ledger', 0::BIGINT, 12), ('dim_property', 0::BIGINT, 13),
  ('dim_date', 0::BIGINT, 9), ('fact_property_transactions', 0::BIGINT, 11)) t(table_name, row_count, column_count)
"""

# Raw after an annual run: each loadable new annual file merged insert-only in path order.
# A record lands when its key is null, or when its key is not stored and its file is the
# first such file (by path) holding the key; later files' records for that key are skipped.
ANNUAL_RUN_SQL = """
WITH cand AS ({new_files}), checks AS ({checks}), parsed AS ({parsed}),
recs AS (SELECT p.* FROM parsed p JOIN cand c ON c.path = p.file_path
         JOIN checks k ON k.file_path = p.file_path AND k.loadable),
firsts AS (SELECT transaction_id, min(file_path) AS first_file FROM recs WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT {sixteen}, _source_file, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at FROM price_paid
UNION ALL
SELECT {sixteen_r}, r.file_path, TIMESTAMP '2026-09-01 06:00:00' FROM recs r LEFT JOIN firsts f USING (transaction_id)
WHERE r.transaction_id IS NULL
   OR (r.file_path = f.first_file AND r.transaction_id NOT IN (SELECT transaction_id FROM price_paid WHERE transaction_id IS NOT NULL))
"""


def _annual_run_sql() -> str:
    from parcelflow.sources.landing_sql import FILE_LOADABILITY_SQL, NEW_ANNUAL_FILES_SQL, PARSED_RECORDS_SQL

    return ANNUAL_RUN_SQL.format(
        new_files=NEW_ANNUAL_FILES_SQL,
        checks=FILE_LOADABILITY_SQL,
        parsed=PARSED_RECORDS_SQL,
        sixteen=SIXTEEN,
        sixteen_r=", ".join(f"r.{c}" for c in SIXTEEN.split(", ")),
    )


ANNUAL_LOAD_SQL = _annual_run_sql()


def _monthly_run_sql() -> str:
    from parcelflow.sources.landing_sql import CHANGED_MONTHLY_FILES_SQL

    return f"""
WITH g AS ({CHANGED_MONTHLY_FILES_SQL}),
first_load AS (SELECT load FROM g WHERE run_order = 1)
SELECT * FROM ({CHANGE_MERGE_SQL}) WHERE coalesce((SELECT load FROM first_load), false)
UNION ALL
SELECT * FROM ({RESTORED_RAW_SQL}) WHERE NOT coalesce((SELECT load FROM first_load), false)
"""


# Raw after a monthly run: the first archive file's change merge when its digest changed.
MONTHLY_LOAD_SQL = _monthly_run_sql()
