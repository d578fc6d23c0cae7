"""Reference SQL (DuckDB dialect) for the star-schema models, used to test them.

Each statement reads the input tables by name (``price_paid`` ...) and states the
model's result independently of the Spark code.
"""

from __future__ import annotations


def staged_sales_sql(source: str) -> str:
    """Staged sales of any table in the raw table's shape."""
    return _STAGED_TEMPLATE.replace("FROM price_paid", f"FROM {source}")


def enriched_sales_sql(source: str) -> str:
    """Enriched sales of any table in the raw table's shape."""
    return _ENRICHED_TEMPLATE.replace("__STAGED__", staged_sales_sql(source))


# Staged sales: typed price and date, tidied codes and address text.
_STAGED_TEMPLATE = r"""
SELECT
  transaction_id,
  CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(price, ' ') AS DECIMAL(38,0)) END AS price,
  CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
       THEN TRY_CAST(substr(date_of_transfer, 1, 10) AS DATE) END AS date_of_transfer,
  upper(trim(postcode, ' ')) AS postcode,
  upper(trim(property_type, ' ')) AS property_type,
  upper(trim(old_new, ' ')) AS old_new,
  upper(trim(duration, ' ')) AS duration,
  nullif(trim(paon, ' '), '') AS paon,
  nullif(trim(saon, ' '), '') AS saon,
  nullif(trim(street, ' '), '') AS street,
  nullif(trim(locality, ' '), '') AS locality,
  nullif(trim(town_city, ' '), '') AS town_city,
  nullif(trim(district, ' '), '') AS district,
  nullif(trim(county, ' '), '') AS county,
  upper(trim(ppd_category_type, ' ')) AS ppd_category_type,
  upper(trim(record_status, ' ')) AS record_status,
  _source_file,
  CAST(_loaded_at AS TIMESTAMP) AS _loaded_at
FROM price_paid
"""
STAGED_SALES_SQL = _STAGED_TEMPLATE

# Enriched sales: staging plus calendar parts and labels.
_ENRICHED_TEMPLATE = """
WITH s AS (__STAGED__)
SELECT
  transaction_id, price, date_of_transfer,
  CAST(year(date_of_transfer) AS INTEGER) AS transaction_year,
  CAST(month(date_of_transfer) AS INTEGER) AS transaction_month,
  CAST(date_trunc('month', date_of_transfer) AS DATE) AS transaction_month_start,
  postcode, property_type,
  CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached' WHEN 'T' THEN 'Terraced'
       WHEN 'F' THEN 'Flat or Maisonette' WHEN 'O' THEN 'Other' ELSE 'Unknown' END AS property_type_description,
  old_new,
  CASE old_new WHEN 'Y' THEN 'New Build' WHEN 'N' THEN 'Established' ELSE 'Unknown' END AS property_age_category,
  duration,
  CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE 'Unknown' END AS tenure_description,
  paon, saon, street, locality, town_city, district, county,
  ppd_category_type, record_status, _source_file, _loaded_at
FROM s
"""
ENRICHED_SALES_SQL = enriched_sales_sql("price_paid")

PROPERTY_KEY_SQL = (
    "md5(concat_ws('-', coalesce(postcode, '_dbt_utils_surrogate_key_null_'), "
    "coalesce(paon, '_dbt_utils_surrogate_key_null_'), coalesce(saon, '_dbt_utils_surrogate_key_null_')))"
)

# Property dimension: attributes of each address's latest sale by (date, id, attributes).
PROPERTY_DIMENSION_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY postcode, paon, saon
    ORDER BY date_of_transfer DESC NULLS LAST, transaction_id DESC NULLS LAST,
      street DESC NULLS LAST, locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST,
      county DESC NULLS LAST, property_type DESC NULLS LAST, property_type_description DESC NULLS LAST,
      property_age_category DESC NULLS LAST, tenure_description DESC NULLS LAST) AS rn
  FROM e)
SELECT {PROPERTY_KEY_SQL} AS property_key, postcode, paon, saon, street, locality, town_city, district, county,
  property_type, property_type_description, property_age_category, tenure_description
FROM r WHERE rn = 1
"""

# Calendar dimension between the first and last sale, at most 20,000 days.
CALENDAR_DIMENSION_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL}),
b AS (SELECT min(date_of_transfer) AS lo, max(date_of_transfer) AS hi FROM e),
d AS (SELECT CAST(lo + CAST(i AS INTEGER) AS DATE) AS date_day FROM b, range(0, least(hi - lo, 19999) + 1) t(i) WHERE lo IS NOT NULL)
SELECT date_day,
  CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
  CAST(month(date_day) AS INTEGER) AS month, strftime(date_day, '%b') AS month_name,
  CAST(weekofyear(date_day) AS INTEGER) AS week, CAST(day(date_day) AS INTEGER) AS day,
  CAST(dayofweek(date_day) AS INTEGER) AS day_of_week, strftime(date_day, '%a') AS day_name
FROM d
"""

# Sales fact: one row per enriched sale with its property key.
SALES_FACT_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL})
SELECT transaction_id, {PROPERTY_KEY_SQL} AS property_key, date_of_transfer, transaction_year, transaction_month,
  transaction_month_start, price, ppd_category_type, record_status, _source_file, _loaded_at
FROM e
"""

# Least and greatest valid sale date.
SALE_DATE_BOUNDS_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL})
SELECT min(date_of_transfer) AS min_date, max(date_of_transfer) AS max_date FROM e
"""

# Rows of each written mart.
MART_SIZES_SQL = f"""
SELECT 'dim_property' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM ({PROPERTY_DIMENSION_SQL})
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM ({CALENDAR_DIMENSION_SQL})
UNION ALL SELECT 'fact_property_transactions', CAST(count(*) AS BIGINT) FROM price_paid
"""
