"""Reference SQL (DuckDB dialect) for the keyed merges and their reconciliation."""

from __future__ import annotations

SIXTEEN = (
    "transaction_id, price, date_of_transfer, postcode, property_type, old_new, duration, paon, saon, "
    "street, locality, town_city, district, county, ppd_category_type, record_status"
)
CLOCK_SQL = "TIMESTAMP '2026-09-01 06:00:00'"

# Rows of the monthly file with the earliest date in its name.
DEFAULT_FEED_SQL = r"""
SELECT * FROM change_feed WHERE _source_file = (
  SELECT _source_file FROM change_feed
  ORDER BY regexp_extract(_source_file, '/([0-9]{8})_[^/]*$', 1), _source_file LIMIT 1)
"""

_CHANGED_FIELDS = ",\n  ".join(
    f"CASE WHEN c.record_status = 'C' THEN c.{col} ELSE t.{col} END AS {col}"
    for col in SIXTEEN.split(", ")[1:]
)

# Target rows after the default file's deletes and updates (conflicts not handled here).
_KEPT_SQL = f"""
SELECT t.transaction_id,
  {_CHANGED_FIELDS},
  CASE WHEN c.record_status = 'C' THEN c._source_file ELSE t._source_file END AS _source_file,
  CASE WHEN c.record_status = 'C' THEN {CLOCK_SQL} ELSE CAST(t._loaded_at AS TIMESTAMP) END AS _loaded_at
FROM price_paid t
LEFT JOIN (SELECT * FROM f WHERE record_status IN ({{acts}}) AND transaction_id IS NOT NULL) c
  ON t.transaction_id = c.transaction_id
WHERE c.record_status IS NULL OR c.record_status <> 'D'
"""

_NEW_ADDS_SQL = f"""
SELECT {SIXTEEN}, _source_file, {CLOCK_SQL} AS _loaded_at FROM f a
WHERE a.record_status = 'A'
  AND (a.transaction_id IS NULL OR NOT EXISTS (SELECT 1 FROM price_paid t WHERE t.transaction_id = a.transaction_id))
"""


def _conflict_sql(acts: str) -> str:
    return f"""(SELECT count(*) > 0 FROM (
  SELECT transaction_id FROM f WHERE record_status IN ({acts}) AND transaction_id IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1) x
  WHERE EXISTS (SELECT 1 FROM price_paid t WHERE t.transaction_id = x.transaction_id))"""


_RAW_AS_IS = f"SELECT {SIXTEEN}, _source_file, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at FROM price_paid"

# Raw after the default file's add/change/delete merge; unchanged when the file conflicts.
CHANGE_MERGE_SQL = f"""
WITH f AS ({DEFAULT_FEED_SQL}),
m AS ({_KEPT_SQL.replace('{acts}', "'C','D'")} UNION ALL {_NEW_ADDS_SQL})
SELECT * FROM m WHERE NOT {_conflict_sql("'C','D'")}
UNION ALL SELECT * FROM ({_RAW_AS_IS}) WHERE {_conflict_sql("'C','D'")}
"""

# Raw without the rows the default file deletes.
DELETE_MERGE_SQL = f"""
WITH f AS ({DEFAULT_FEED_SQL})
{_KEPT_SQL.replace('{acts}', "'D'")}
"""

# Raw with the default file's changes applied; unchanged when a stored row has several changes.
UPDATE_MERGE_SQL = f"""
WITH f AS ({DEFAULT_FEED_SQL}),
m AS ({_KEPT_SQL.replace('{acts}', "'C'")})
SELECT * FROM m WHERE NOT {_conflict_sql("'C'")}
UNION ALL SELECT * FROM ({_RAW_AS_IS}) WHERE {_conflict_sql("'C'")}
"""

# Raw plus the default file's new sales.
ADD_MERGE_SQL = f"""
WITH f AS ({DEFAULT_FEED_SQL})
{_RAW_AS_IS} UNION ALL {_NEW_ADDS_SQL}
"""

# Per file: stored keys changed or deleted more than once.
FEED_CONFLICTS_SQL = """
SELECT _source_file, transaction_id, count(*) AS feed_rows FROM change_feed c
WHERE record_status IN ('C','D') AND transaction_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM price_paid t WHERE t.transaction_id = c.transaction_id)
GROUP BY 1, 2 HAVING count(*) > 1
"""

# Per file, judged alone: rows inserted, updated and deleted, zero when the file conflicts.
MERGE_COUNTS_SQL = """
WITH files AS (SELECT DISTINCT _source_file FROM change_feed),
tk AS (SELECT transaction_id, count(*) AS n FROM price_paid WHERE transaction_id IS NOT NULL GROUP BY 1),
fk AS (SELECT _source_file, transaction_id,
         count(*) FILTER (WHERE record_status = 'C') AS n_c, count(*) FILTER (WHERE record_status = 'D') AS n_d
       FROM change_feed WHERE transaction_id IS NOT NULL AND record_status IN ('C','D') GROUP BY 1, 2),
m AS (SELECT fk._source_file, sum(CASE WHEN n_c > 0 THEN tk.n ELSE 0 END) AS upd,
         sum(CASE WHEN n_d > 0 THEN tk.n ELSE 0 END) AS del, bool_or(n_c + n_d > 1) AS conflict
      FROM fk JOIN tk USING (transaction_id) GROUP BY 1),
ins AS (SELECT _source_file, count(*) AS ins FROM change_feed a WHERE record_status = 'A'
        AND (transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM tk)) GROUP BY 1)
SELECT files._source_file,
  CAST(CASE WHEN coalesce(conflict, false) THEN 0 ELSE coalesce(ins, 0) END AS BIGINT) AS rows_inserted,
  CAST(CASE WHEN coalesce(conflict, false) THEN 0 ELSE coalesce(upd, 0) END AS BIGINT) AS rows_updated,
  CAST(CASE WHEN coalesce(conflict, false) THEN 0 ELSE coalesce(del, 0) END AS BIGINT) AS rows_deleted,
  coalesce(conflict, false) AS conflict
FROM files LEFT JOIN m USING (_source_file) LEFT JOIN ins USING (_source_file)
"""

# Per file: predicted effect of its merge, counting (feed row, stored row) pairs.
RECONCILE_BEFORE_SQL = """
WITH files AS (SELECT DISTINCT _source_file FROM change_feed),
p AS (SELECT c._source_file,
        count(*) FILTER (WHERE c.record_status = 'A') AS adds_present,
        count(*) FILTER (WHERE c.record_status = 'C') AS changes_matched,
        count(*) FILTER (WHERE c.record_status = 'D') AS deletes_matched
      FROM change_feed c JOIN price_paid t ON c.transaction_id = t.transaction_id GROUP BY 1),
a AS (SELECT _source_file, count(*) AS add_rows,
        count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id NOT IN
          (SELECT transaction_id FROM price_paid WHERE transaction_id IS NOT NULL)) AS adds_new
      FROM change_feed WHERE record_status = 'A' GROUP BY 1)
SELECT files._source_file, CAST((SELECT count(*) FROM price_paid) AS BIGINT) AS target_rows,
  CAST(coalesce(add_rows, 0) AS BIGINT) AS add_rows, CAST(coalesce(adds_new, 0) AS BIGINT) AS adds_new,
  CAST(coalesce(adds_present, 0) AS BIGINT) AS adds_present, CAST(coalesce(changes_matched, 0) AS BIGINT) AS changes_matched,
  CAST(coalesce(deletes_matched, 0) AS BIGINT) AS deletes_matched
FROM files LEFT JOIN a USING (_source_file) LEFT JOIN p USING (_source_file)
"""

# Verification of the default file's merge.
RECONCILE_AFTER_SQL = f"""
WITH f AS ({DEFAULT_FEED_SQL}), m AS ({CHANGE_MERGE_SQL}),
pk AS (SELECT DISTINCT transaction_id FROM price_paid WHERE transaction_id IS NOT NULL),
ck AS (SELECT DISTINCT transaction_id FROM f WHERE record_status = 'C' AND transaction_id IN (SELECT transaction_id FROM pk)),
dk AS (SELECT DISTINCT transaction_id FROM f WHERE record_status = 'D' AND transaction_id IN (SELECT transaction_id FROM pk))
SELECT
  CAST((SELECT count(*) FROM f WHERE record_status = 'A' AND transaction_id IS NOT NULL
        AND transaction_id NOT IN (SELECT transaction_id FROM pk)
        AND transaction_id NOT IN (SELECT transaction_id FROM m WHERE transaction_id IS NOT NULL)) AS BIGINT) AS adds_missing,
  CAST((SELECT count(*) FROM m WHERE transaction_id IN (SELECT transaction_id FROM ck) AND record_status = 'C') AS BIGINT) AS changes_applied,
  CAST((SELECT count(*) FROM m WHERE transaction_id IN (SELECT transaction_id FROM dk)) AS BIGINT) AS deletes_left
"""
