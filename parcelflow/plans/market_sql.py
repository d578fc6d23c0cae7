"""Reference SQL (DuckDB dialect) for the market figures."""

from __future__ import annotations

from parcelflow.plans.models_sql import ENRICHED_SALES_SQL

_HOME = "(coalesce(postcode, chr(1)), postcode IS NULL, coalesce(paon, chr(1)), paon IS NULL, coalesce(saon, chr(1)), saon IS NULL)"
_AREAS = {"all": [], "county": ["county"], "district": ["county", "district"]}


def _total(level: str, all_types: bool, all_years: bool) -> str:
    held = [*_AREAS[level], *([] if all_types else ["property_type_description"]), *([] if all_years else ["transaction_year"])]
    value = lambda c: c if c in held else f"NULL AS {c}"
    return f"""SELECT '{level}' AS area_level, {value('county')}, {value('district')}, {all_types} AS all_types, {value('property_type_description')},
      {all_years} AS all_years, {value('transaction_year')}, count(*) AS sales, sum(price) AS total_price, count(DISTINCT {_HOME}) AS addresses
    FROM e {'GROUP BY ' + ', '.join(held) if held else 'HAVING count(*) > 0'}"""


# Totals for each area level, with property types and years apart or together.
SALES_CUBE_SQL = f"WITH e AS ({ENRICHED_SALES_SQL}) " + " UNION ALL ".join(_total(a, t, y) for a in _AREAS for t in (False, True) for y in (False, True))

# Runs of a street's sales at most 7 days apart, with 5 homes or more.
BULK_SALES_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE street IS NOT NULL AND date_of_transfer IS NOT NULL),
marked AS (SELECT *, coalesce(date_of_transfer - lag(date_of_transfer) OVER w > 7, true) AS begins
  FROM e WINDOW w AS (PARTITION BY street, town_city, district, county ORDER BY date_of_transfer)),
runs AS (SELECT *, sum(begins::int) OVER (PARTITION BY street, town_city, district, county ORDER BY date_of_transfer ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT street, town_city, district, county, min(date_of_transfer) AS first_date, max(date_of_transfer) AS last_date, count(*) AS sales,
  count(DISTINCT {_HOME}) AS addresses, sum(price) AS total_price
FROM runs GROUP BY street, town_city, district, county, run HAVING count(DISTINCT {_HOME}) >= 5
"""

# Each priced sale beside the median of the latest earlier month with sales of its kind.
MARKET_AT_SALE_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE price > 0 AND date_of_transfer IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY district, property_type, transaction_month_start ORDER BY price) AS r,
  count(*) OVER (PARTITION BY district, property_type, transaction_month_start) AS n FROM e),
f AS (SELECT district, property_type, transaction_month_start AS market_month, n AS market_sales, price AS market_price FROM ranked WHERE r = (n + 1) // 2)
SELECT transaction_id, e.district, e.property_type, date_of_transfer, price, market_month, market_sales, market_price,
  price::double / market_price::double AS price_ratio
FROM e LEFT JOIN f ON e.district IS NOT DISTINCT FROM f.district AND e.property_type IS NOT DISTINCT FROM f.property_type
  AND f.market_month = (SELECT max(g.market_month) FROM f g WHERE g.district IS NOT DISTINCT FROM e.district
    AND g.property_type IS NOT DISTINCT FROM e.property_type AND g.market_month < e.transaction_month_start)
"""

# Exact numbers of homes sold in the 12 months up to each county's month.
HOMES_SOLD_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE transaction_month_start IS NOT NULL),
m AS (SELECT DISTINCT county, transaction_month_start AS month FROM e)
SELECT m.county, month, count(*) AS sales, count(DISTINCT {_HOME}) AS homes_sold
FROM m JOIN e ON m.county IS NOT DISTINCT FROM e.county AND transaction_month_start BETWEEN month - INTERVAL 11 MONTH AND month
GROUP BY m.county, month
"""

# Each sale with its 5 best earlier sales of other addresses: same postcode first, then same street, then the latest.
COMPARABLE_SALES_SQL = f"""
WITH e AS (SELECT *, {_HOME} AS home FROM ({ENRICHED_SALES_SQL})
  WHERE transaction_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM e WHERE date_of_transfer IS NOT NULL AND price > 0)
SELECT a.transaction_id, row_number() OVER (PARTITION BY a.transaction_id ORDER BY
    CASE WHEN a.postcode = b.postcode AND trim(a.postcode) <> '' THEN 0 WHEN a.street = b.street AND a.town_city = b.town_city THEN 1 ELSE 2 END,
    b.date_of_transfer DESC, b.transaction_id)::int AS rank,
  b.transaction_id AS comparable_id, b.date_of_transfer AS comparable_date, b.price::decimal(38,0) AS comparable_price
FROM s a JOIN s b ON a.property_type = b.property_type AND a.district = b.district AND a.county = b.county
  AND b.date_of_transfer BETWEEN a.date_of_transfer - 730 AND a.date_of_transfer - 1 AND a.home <> b.home
QUALIFY rank <= 5
"""
