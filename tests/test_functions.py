"""Column functions and models on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions import blank_to_null, day_of_week, iso_week, month_name, day_name, normalize_code, surrogate_key, try_date, try_number
from parcelflow.plans import models


def test_try_number(spark):
    cases = {"12.5": 13, "-12.5": -13, " 7 ": 7, "1e3": 1000, "250e3": 250000, "1,000": None, "abc": None,
             "NaN": None, "\t7": None, "£250000": None, "0": 0, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", try_number("v").alias("n")).collect()}
    assert got == {k: (None if v is None else Decimal(v)) for k, v in cases.items()}


def test_try_date(spark):
    cases = {"2025-01-05 00:00": dt.date(2025, 1, 5), "2025-01-05": dt.date(2025, 1, 5),
             "2025-01-05 12:30:45": dt.date(2025, 1, 5), "2025-02-30": None, "2025": None,
             "2025-01-05 junk": None, "26/07/2019": None, "2021-13-01": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", try_date("v").alias("d")).collect()}
    assert got == cases


def test_codes_and_text(spark):
    df = spark.createDataFrame([(" ", " "), (" f", "a "), (None, None)], "c string, t string")
    got = df.select(normalize_code("c").alias("c"), blank_to_null("t").alias("t")).collect()
    assert [tuple(r) for r in got] == [("", None), ("F", "a "), (None, None)]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2024, 12, 30),)], "d date")
    got = df.select(month_name("d"), day_name("d"), iso_week("d"), day_of_week("d")).collect()
    assert [tuple(r) for r in got] == [("Jan", "Sun", 1, 0), ("Dec", "Mon", 1, 1)]


def test_surrogate_key(spark):
    df = spark.createDataFrame([("AB1 2CD", "10", None), ("X", "1-2", "3"), ("X", "1", "2-3")], "p string, a string, s string")
    keys = [r[0] for r in df.select(surrogate_key("p", "a", "s")).collect()]
    assert keys[0] == "bdfab4ab04e84782e9064faa75f8604a"
    assert keys[1] == keys[2]


def _raw(spark, rows):
    full = [tuple(r.get(c) for c in S.SOURCE_FIELDS) + ("f.csv", dt.datetime(2026, 1, 1)) for r in rows]
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def test_dim_date_empty_and_capped(spark):
    empty = models.enrich_transactions(models.clean_transactions(_raw(spark, [{"transaction_id": "a", "date_of_transfer": "bad"}])))
    assert models.dim_date(empty).count() == 0
    wide = models.enrich_transactions(models.clean_transactions(_raw(spark, [
        {"transaction_id": "a", "date_of_transfer": "1900-01-01"}, {"transaction_id": "b", "date_of_transfer": "2025-01-01"}])))
    cal = models.dim_date(wide)
    assert cal.count() == 20_000
    assert cal.agg(F.min("date_day")).first()[0] == dt.date(1900, 1, 1)


def test_null_addresses_share_one_property(spark):
    rows = [{"transaction_id": "a", "date_of_transfer": "2020-01-01"}, {"transaction_id": "b", "date_of_transfer": "2021-01-01"}]
    enriched = models.enrich_transactions(models.clean_transactions(_raw(spark, rows)))
    dim = models.dim_property(enriched)
    assert dim.count() == 1
    fact = models.fact_transactions(enriched, dim)
    assert fact.filter(F.col("property_key").isNull()).count() == 0
    assert fact.count() == 2


def test_clock_ignores_session_zone(spark):
    from parcelflow.functions import clock_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(clock_literal(dt.datetime(2026, 9, 1, 6, 0)).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2026, 9, 1, 6, 0)
