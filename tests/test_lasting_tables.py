"""Tables outlive the process that wrote them, and results don't depend on how tasks are laid out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from parcelflow import jobs
from parcelflow.functions.cleaning import try_date, try_number
from parcelflow.operators import audit
from parcelflow.sources.tables import LEDGER, RAW, Warehouse, create_tables


def test_tables_are_found_by_root_alone(spark, sf):
    first = Warehouse(spark)
    create_tables(first)
    sales = spark.read.parquet(f"{sf}/price_paid.parquet")
    first.write(RAW, sales)
    later = Warehouse(spark, first.root)
    create_tables(later)
    assert later.read(RAW).count() == sales.count()
    assert later.read(LEDGER).count() == 0
    later.truncate(RAW)
    assert Warehouse(spark, first.root).read(RAW).count() == 0


def test_create_tables_describes_and_keeps(spark, sf):
    rows = {r.table_name: tuple(r)[1:] for r in jobs.create_tables(spark, sf).collect()}
    assert rows == {
        "raw": (spark.read.parquet(f"{sf}/price_paid.parquet").count(), 18, 18),
        "ledger": (spark.read.parquet(f"{sf}/ingest_audit.parquet").count(), 12, 12),
    }


def test_repeat_sales_in_any_layout(spark, sf):
    pairs = jobs.repeat_sales(spark, sf)
    alone = sorted(map(str, pairs.collect()))
    assert sorted(map(str, pairs.coalesce(1).collect())) == alone
    assert sorted(map(str, pairs.limit(0).union(pairs).collect())) == alone


def test_line_feed_after_a_value_is_no_value(spark):
    row = spark.createDataFrame([("250000\n", "2025-01-05\n", "250000")], "a string, b string, c string").select(try_number("a"), try_date("b"), try_number("c")).first()
    assert tuple(row) == (None, None, Decimal(250000))


def test_stuck_file_without_a_name_is_listed(spark):
    t = dt.datetime(2026, 1, 1)
    ledger = spark.createDataFrame([(1, None, None, "LANDED", t, t)], "audit_id bigint, file_type string, file_name string, status string, started_ts timestamp_ntz, updated_ts timestamp_ntz")
    assert [(r.audit_id, r.age_hours) for r in audit.stale_ledger_files(ledger, dt.datetime(2026, 1, 3)).collect()] == [(1, 48.0)]


def _sales(spark, rows):
    # Invented sales.
    return spark.createDataFrame(rows, "postcode string, paon string, saon string, transaction_id string, date_of_transfer date, price decimal(38,0), county string, transaction_year int")
