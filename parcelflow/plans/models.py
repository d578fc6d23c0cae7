"""The star schema: staging, enriched sales, property and date dimensions, sales fact.

Each model is a lazy ``DataFrame -> DataFrame`` function, so a build is one Catalyst
plan per written mart. Staging and enriched data are published as views; the three
marts are written as tables by ``parcelflow.plans.marts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions import (
    add_days,
    blank_to_null,
    day_name,
    day_of_week,
    decode_age,
    decode_property_type,
    decode_tenure,
    iso_week,
    month_name,
    month_start,
    normalize_code,
    surrogate_key,
    try_date,
    try_number,
)

# The calendar never runs longer than this many days from the first sale.
CALENDAR_CAPACITY = 20_000


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Type and tidy raw sale records into the staging shape; no row is dropped.

    Prices become whole numbers (``decimal(38,0)``), dates become dates, codes are
    trimmed and upper-cased, free-text address parts are trimmed with blanks nulled.
    Values that do not parse become null rather than failing the load.
    """
    out = []
    for c in S.STAGING_COLUMNS:
        if c == "price":
            out.append(try_number(F.col(c)).alias(c))
        elif c == "date_of_transfer":
            out.append(try_date(F.col(c)).alias(c))
        elif c in S.CODE_COLUMNS:
            out.append(normalize_code(F.col(c)).alias(c))
        elif c in S.TEXT_COLUMNS:
            out.append(blank_to_null(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def enrich_transactions(staged: DataFrame) -> DataFrame:
    """Add calendar parts and readable labels for type, age and tenure to each sale."""
    d = F.col("date_of_transfer")
    derived = {
        "transaction_year": F.year(d),
        "transaction_month": F.month(d),
        "transaction_month_start": month_start(d),
        "property_type_description": decode_property_type(F.col("property_type")),
        "property_age_category": decode_age(F.col("old_new")),
        "tenure_description": decode_tenure(F.col("duration")),
    }
    return staged.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in S.ENRICHED_COLUMNS])


def property_key() -> Column:
    """The property surrogate key of a sale or dimension row, from its address."""
    return surrogate_key(*S.ADDRESS)


def latest_sales(enriched: DataFrame) -> DataFrame:
    """The latest sale of each address: its date, id and descriptive attributes."""
    latest = F.max(F.struct(F.col("date_of_transfer"), F.col("transaction_id"), *[F.col(c) for c in S.PROPERTY_ATTRIBUTES]))
    return enriched.groupBy(*S.ADDRESS).agg(latest.alias("_latest")).select(*S.ADDRESS, "_latest.*")


def dim_property(enriched: DataFrame) -> DataFrame:
    """One row per address (postcode, paon, saon), nulls grouping together.

    The descriptive attributes come from the address's latest sale, ordered by
    (date, id) with null dates lowest and the attributes themselves breaking any
    remaining tie, so rebuilds are reproducible. The aggregate is partial: each
    task reduces its share of a busy address before the shuffle, so a hot address
    costs no more than a cold one.
    """
    return latest_sales(enriched).select(property_key().alias("property_key"), *S.ADDRESS, *S.PROPERTY_ATTRIBUTES)


def date_bounds(enriched: DataFrame) -> DataFrame:
    """One row: the least and greatest non-null sale date (both null when none)."""
    d = F.col("date_of_transfer")
    return enriched.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def dim_date(enriched: DataFrame, capacity: int = CALENDAR_CAPACITY) -> DataFrame:
    """Every day from the first to the last sale, at most ``capacity`` days.

    The bounds are one aggregate row; the days are generated from it with
    ``sequence``, so the calendar never depends on the number of sales and holds at
    most ``capacity`` rows. No valid date gives no rows.
    """
    bounds = date_bounds(enriched)
    last = F.least(F.col("max_date"), add_days(F.col("min_date"), capacity - 1))
    days = bounds.select(F.explode(F.sequence(F.col("min_date"), last)).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
    )


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join where a null key part matches a null; right key columns are dropped.

    Spark plans ``<=>`` as an equi-join on (coalesce, isnull) pairs, so this stays a
    hash or sort-merge join rather than a nested loop.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def fact_transactions(enriched: DataFrame, properties: DataFrame | None = None) -> DataFrame:
    """One row per sale with its property key, date, price and lineage.

    When the property dimension is built from the same sales, every address has a
    row and its key is a function of the address alone, so the key is computed in
    place and the fact needs no join at all. Passing an older ``properties``
    dimension looks each address up with a null-safe left join instead, leaving the
    key null for addresses it lacks. The calendar contributes no column, so it is
    not joined.
    """
    if properties is None:
        keyed = enriched.withColumn("property_key", property_key())
    else:
        keyed = null_safe_left_join(enriched, properties.select(*S.ADDRESS, "property_key"), S.ADDRESS)
    return keyed.select(*S.FACT_COLUMNS)


def star_schema(raw: DataFrame) -> dict[str, DataFrame]:
    """All five models of one build, keyed by their published names."""
    stg = clean_transactions(raw)
    enriched = enrich_transactions(stg)
    return {
        "stg": stg,
        "int": enriched,
        "dim_property": dim_property(enriched),
        "dim_date": dim_date(enriched),
        "fact": fact_transactions(enriched),
    }
