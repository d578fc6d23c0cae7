"""Reference SQL (DuckDB dialect) for the analytics whose results are exact."""

from __future__ import annotations

from parcelflow.plans.models_sql import ENRICHED_SALES_SQL

# The ten busiest postcodes, ties broken by postcode.
BUSIEST_POSTCODES_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL})
SELECT postcode, count(*) AS sales, count(*) / (SELECT count(*) FROM e) AS share,
  count(DISTINCT (coalesce(paon, chr(1)), paon IS NULL, coalesce(saon, chr(1)), saon IS NULL)) AS addresses
FROM e GROUP BY postcode ORDER BY sales DESC, postcode ASC NULLS FIRST LIMIT 10
"""

# Each resale with the previous sale of its address, by date then id.
REPEAT_SALES_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL}),
once AS (SELECT transaction_id FROM e WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
s AS (SELECT * FROM e WHERE transaction_id IN (SELECT transaction_id FROM once) AND date_of_transfer IS NOT NULL AND price > 0),
w AS (SELECT postcode, paon, saon, transaction_id, price, date_of_transfer,
        lag(transaction_id) OVER o AS prev_transaction_id, lag(price) OVER o AS prev_price,
        lag(date_of_transfer) OVER o AS prev_date
      FROM s WINDOW o AS (PARTITION BY postcode, paon, saon ORDER BY date_of_transfer, transaction_id))
SELECT postcode, paon, saon, prev_transaction_id, transaction_id, prev_price, price,
  CAST(date_of_transfer - prev_date AS INTEGER) AS days_between
FROM w WHERE prev_transaction_id IS NOT NULL
"""
