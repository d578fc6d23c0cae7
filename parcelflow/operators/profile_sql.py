"""Reference SQL (DuckDB dialect) for the diagnostic profiles and summaries."""

from __future__ import annotations

from parcelflow.plans.models_sql import (
    CALENDAR_DIMENSION_SQL,
    ENRICHED_SALES_SQL,
    PROPERTY_DIMENSION_SQL,
    STAGED_SALES_SQL,
)

# Rows per file and stored status text.
FEED_STATUS_COUNTS_SQL = """
SELECT _source_file, record_status, count(*) AS row_count FROM change_feed GROUP BY 1, 2
"""

# All rows against distinct non-null ids.
KEY_CARDINALITY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT transaction_id) AS distinct_transaction_ids FROM price_paid
"""

# Sizes of raw, the models and marts, and rows last changed by a monthly merge.
OBJECT_SIZES_SQL = f"""
SELECT 'raw' AS object_name, count(*) AS row_count FROM price_paid
UNION ALL SELECT 'stg', count(*) FROM ({STAGED_SALES_SQL})
UNION ALL SELECT 'int', count(*) FROM ({ENRICHED_SALES_SQL})
UNION ALL SELECT 'dim_property', count(*) FROM ({PROPERTY_DIMENSION_SQL})
UNION ALL SELECT 'dim_date', count(*) FROM ({CALENDAR_DIMENSION_SQL})
UNION ALL SELECT 'fact', count(*) FROM price_paid
UNION ALL SELECT 'raw_changed', count(*) FROM price_paid WHERE record_status = 'C'
"""

# Raw price and date texts that do not type, with their row counts.
UNPARSEABLE_TEXTS_SQL = r"""
SELECT 'price' AS column_name, price AS raw_value, count(*) AS rows FROM price_paid
WHERE price IS NOT NULL AND (NOT regexp_full_match(trim(price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  OR TRY_CAST(trim(price, ' ') AS DECIMAL(38,0)) IS NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'date_of_transfer', date_of_transfer, count(*) FROM price_paid
WHERE date_of_transfer IS NOT NULL AND (NOT regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
  OR TRY_CAST(substr(date_of_transfer, 1, 10) AS DATE) IS NULL)
GROUP BY 1, 2
"""

# Property keys held by more than one address.
KEY_COLLISIONS_SQL = f"""
SELECT property_key, count(*) AS n_addresses FROM ({PROPERTY_DIMENSION_SQL}) GROUP BY 1 HAVING count(*) > 1
"""

# Sales, priced sales and total price per month and property type.
MONTHLY_SALES_SQL = f"""
SELECT transaction_month_start, property_type_description, count(*) AS sales, count(price) AS priced_sales,
  CAST(sum(price) AS DECIMAL(38,0)) AS total_price
FROM ({ENRICHED_SALES_SQL}) WHERE transaction_month_start IS NOT NULL GROUP BY 1, 2
"""

# Sales and exact distinct addresses per district.
DISTRICT_ADDRESSES_SQL = f"""
SELECT district, count(*) AS sales,
  count(DISTINCT (coalesce(postcode, chr(0)), postcode IS NULL, coalesce(paon, chr(0)), paon IS NULL,
                  coalesce(saon, chr(0)), saon IS NULL)) AS approx_addresses
FROM ({ENRICHED_SALES_SQL}) GROUP BY 1
"""

# The 20 most repeated ids of the enriched sales, ties broken by id.
TOP_REPEATED_IDS_SQL = f"""
SELECT transaction_id, count(*) AS transaction_count FROM ({ENRICHED_SALES_SQL})
GROUP BY 1 HAVING count(*) > 1
ORDER BY transaction_count DESC, transaction_id ASC NULLS FIRST LIMIT 20
"""

# The same ids with their numbers of distinct prices, dates and postcodes.
TOP_REPEATED_ID_CONFLICTS_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL}),
t AS (SELECT transaction_id, count(*) AS transaction_count FROM e GROUP BY 1 HAVING count(*) > 1
      ORDER BY transaction_count DESC, transaction_id ASC NULLS FIRST LIMIT 20)
SELECT t.transaction_id, t.transaction_count,
  count(DISTINCT e.price) AS distinct_prices, count(DISTINCT e.date_of_transfer) AS distinct_dates,
  count(DISTINCT e.postcode) AS distinct_postcodes
FROM t JOIN e ON t.transaction_id IS NOT DISTINCT FROM e.transaction_id
GROUP BY t.transaction_id, t.transaction_count
"""
