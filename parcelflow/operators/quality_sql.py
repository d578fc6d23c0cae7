"""Reference SQL (DuckDB dialect) for the quality checks, used to test them."""

from __future__ import annotations

from parcelflow.plans.models_sql import (
    CALENDAR_DIMENSION_SQL,
    ENRICHED_SALES_SQL,
    PROPERTY_DIMENSION_SQL,
    SALES_FACT_SQL,
    STAGED_SALES_SQL,
)

# Staged rows missing an id, a price or a date: one row per failing column.
NULL_REQUIRED_FIELDS_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT 'transaction_id' AS column_name, transaction_id, _source_file FROM s WHERE transaction_id IS NULL
UNION ALL SELECT 'price', transaction_id, _source_file FROM s WHERE price IS NULL
UNION ALL SELECT 'date_of_transfer', transaction_id, _source_file FROM s WHERE date_of_transfer IS NULL
"""

# Repeated non-null ids in staging.
REPEATED_IDS_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT transaction_id, count(*) AS n_rows FROM s WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

# Code values outside their allowed lists.
UNACCEPTED_CODES_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
c AS (
  SELECT 'property_type' AS column_name, property_type AS value FROM s WHERE property_type NOT IN ('D','S','T','F','O')
  UNION ALL SELECT 'old_new', old_new FROM s WHERE old_new NOT IN ('Y','N')
  UNION ALL SELECT 'duration', duration FROM s WHERE duration NOT IN ('F','L')
  UNION ALL SELECT 'ppd_category_type', ppd_category_type FROM s WHERE ppd_category_type NOT IN ('A','B')
  UNION ALL SELECT 'record_status', record_status FROM s WHERE record_status NOT IN ('A','C','D'))
SELECT column_name, value, count(*) AS n_rows FROM c GROUP BY column_name, value
"""

# Fact rows whose key or date has no dimension row.
BROKEN_RELATIONSHIPS_SQL = f"""
WITH f AS ({SALES_FACT_SQL}), p AS ({PROPERTY_DIMENSION_SQL}), d AS ({CALENDAR_DIMENSION_SQL})
SELECT 'property' AS relationship, transaction_id, property_key AS value FROM f
WHERE property_key IS NOT NULL AND property_key NOT IN (SELECT property_key FROM p)
UNION ALL
SELECT 'date', transaction_id, strftime(date_of_transfer, '%Y-%m-%d') FROM f
WHERE date_of_transfer IS NOT NULL AND date_of_transfer NOT IN (SELECT date_day FROM d)
"""

# Sales priced zero or below.
NON_POSITIVE_PRICES_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL})
SELECT transaction_id, price FROM e WHERE price <= 0
"""

# Sales dated after the reference day.
FUTURE_SALES_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL})
SELECT transaction_id, date_of_transfer FROM e WHERE date_of_transfer > DATE '2026-09-01'
"""

# All 29 assertions with their failure counts.
QUALITY_REPORT_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}), e AS ({ENRICHED_SALES_SQL}), p AS ({PROPERTY_DIMENSION_SQL}),
d AS ({CALENDAR_DIMENSION_SQL}), f AS ({SALES_FACT_SQL})
SELECT * FROM (
  SELECT 'stg' AS model, 'transaction_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM s
  UNION ALL SELECT 'stg', 'price', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM s
  UNION ALL SELECT 'stg', 'date_of_transfer', 'not_null', count(*) FILTER (WHERE date_of_transfer IS NULL) FROM s
  UNION ALL SELECT 'stg', 'transaction_id', 'unique', count(*) FROM (SELECT transaction_id FROM s WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'stg', 'property_type', 'accepted_values', count(DISTINCT property_type) FILTER (WHERE property_type NOT IN ('D','S','T','F','O')) FROM s
  UNION ALL SELECT 'stg', 'old_new', 'accepted_values', count(DISTINCT old_new) FILTER (WHERE old_new NOT IN ('Y','N')) FROM s
  UNION ALL SELECT 'stg', 'duration', 'accepted_values', count(DISTINCT duration) FILTER (WHERE duration NOT IN ('F','L')) FROM s
  UNION ALL SELECT 'stg', 'ppd_category_type', 'accepted_values', count(DISTINCT ppd_category_type) FILTER (WHERE ppd_category_type NOT IN ('A','B')) FROM s
  UNION ALL SELECT 'stg', 'record_status', 'accepted_values', count(DISTINCT record_status) FILTER (WHERE record_status NOT IN ('A','C','D')) FROM s
  UNION ALL SELECT 'int', 'transaction_id', 'not_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM e
  UNION ALL SELECT 'int', 'price', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM e
  UNION ALL SELECT 'int', 'date_of_transfer', 'not_null', count(*) FILTER (WHERE date_of_transfer IS NULL) FROM e
  UNION ALL SELECT 'int', 'transaction_year', 'not_null', count(*) FILTER (WHERE transaction_year IS NULL) FROM e
  UNION ALL SELECT 'int', 'transaction_month', 'not_null', count(*) FILTER (WHERE transaction_month IS NULL) FROM e
  UNION ALL SELECT 'int', 'transaction_month_start', 'not_null', count(*) FILTER (WHERE transaction_month_start IS NULL) FROM e
  UNION ALL SELECT 'int', 'transaction_id', 'unique', count(*) FROM (SELECT transaction_id FROM e WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'int', 'price', 'positive_price', count(*) FILTER (WHERE price <= 0) FROM e
  UNION ALL SELECT 'int', 'date_of_transfer', 'no_future_date', count(*) FILTER (WHERE date_of_transfer > DATE '2026-09-01') FROM e
  UNION ALL SELECT 'dim_property', 'property_key', 'not_null', count(*) FILTER (WHERE property_key IS NULL) FROM p
  UNION ALL SELECT 'dim_property', 'property_key', 'unique', count(*) FROM (SELECT property_key FROM p WHERE property_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_date', 'date_day', 'not_null', count(*) FILTER (WHERE date_day IS NULL) FROM d
  UNION ALL SELECT 'dim_date', 'date_day', 'unique', count(*) FROM (SELECT date_day FROM d WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fact', 'transaction_id', 'not_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM f
  UNION ALL SELECT 'fact', 'transaction_id', 'unique', count(*) FROM (SELECT transaction_id FROM f WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fact', 'property_key', 'not_null', count(*) FILTER (WHERE property_key IS NULL) FROM f
  UNION ALL SELECT 'fact', 'date_of_transfer', 'not_null', count(*) FILTER (WHERE date_of_transfer IS NULL) FROM f
  UNION ALL SELECT 'fact', 'price', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM f
  UNION ALL SELECT 'fact', 'property_key', 'relationships', count(*) FILTER (WHERE property_key IS NOT NULL AND property_key NOT IN (SELECT property_key FROM p)) FROM f
  UNION ALL SELECT 'fact', 'date_of_transfer', 'relationships', count(*) FILTER (WHERE date_of_transfer IS NOT NULL AND date_of_transfer NOT IN (SELECT date_day FROM d)) FROM f
) q
"""

# The raw table after the default monthly merge, enriched: sales newer than the dimension.
_NEWER_SALES = """
WITH merged AS ({merge}), e AS ({enriched}), p AS ({dimension}),
o AS (SELECT e.* FROM e WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.postcode IS NOT DISTINCT FROM e.postcode AND p.paon IS NOT DISTINCT FROM e.paon
    AND p.saon IS NOT DISTINCT FROM e.saon))
"""


def _newer_sales_cte() -> str:
    from parcelflow.operators.merge_sql import CHANGE_MERGE_SQL
    from parcelflow.plans.models_sql import enriched_sales_sql

    return _NEWER_SALES.format(merge=CHANGE_MERGE_SQL, enriched=enriched_sales_sql("merged"), dimension=PROPERTY_DIMENSION_SQL)


# Facts of post-merge sales with no property in the pre-merge dimension.
UNMATCHED_FACT_KEYS_SQL = _newer_sales_cte() + "SELECT CAST(count(*) AS BIGINT) AS unmatched_properties FROM o"

# Orphan sales by which address parts are null.
ORPHAN_NULL_PROFILE_SQL = _newer_sales_cte() + """
SELECT CAST(count(*) AS BIGINT) AS unmatched_rows,
  CAST(count(*) FILTER (WHERE postcode IS NULL) AS BIGINT) AS null_postcodes,
  CAST(count(*) FILTER (WHERE paon IS NULL) AS BIGINT) AS null_paon,
  CAST(count(*) FILTER (WHERE saon IS NULL) AS BIGINT) AS null_saon
FROM o
"""

# The 20 orphan addresses with most sales, ties broken by address.
TOP_ORPHAN_ADDRESSES_SQL = _newer_sales_cte() + """
SELECT postcode, paon, saon, count(*) AS transaction_count FROM o GROUP BY 1, 2, 3
ORDER BY transaction_count DESC, postcode ASC NULLS FIRST, paon ASC NULLS FIRST, saon ASC NULLS FIRST LIMIT 20
"""
