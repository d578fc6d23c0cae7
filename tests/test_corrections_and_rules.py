"""Corrections, quarantine, folder loads, reloads and the repeat-sales index, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow import schemas as S
from parcelflow.operators import merge, quality
from parcelflow.plans import loads, models
from parcelflow.sources.tables import DIM_PROPERTY, LEDGER, QUALITY, RAW, Warehouse, create_tables


def _rows(spark, *rows):
    """Invented sales with a few fields set."""
    blank = dict.fromkeys([*S.SOURCE_FIELDS, "_source_file"])
    schema = ", ".join(f"{c} string" for c in blank)
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], schema)


def test_corrections_name_each_altered_field(spark):
    stored = _rows(spark, {"transaction_id": "a", "price": "1", "paon": "x"}, {"transaction_id": "b"}, {"transaction_id": None}, {"transaction_id": "c", "price": "5"})
    feed = _rows(
        spark,
        {"transaction_id": "a", "price": "2", "saon": "", "paon": "x", "record_status": "C", "_source_file": "f"},
        {"transaction_id": "b", "record_status": "D", "_source_file": "f"},
        {"transaction_id": "c", "price": "5", "record_status": "C", "_source_file": "f"},
        {"transaction_id": None, "record_status": "D", "_source_file": "f"},
        {"transaction_id": "new", "record_status": "A", "_source_file": "f"},
    )
    assert sorted(map(tuple, merge.corrections(stored, feed).collect()), key=str) == [
        ("f", "a", "C", "price", "1", "2"), ("f", "a", "C", "saon", None, ""), ("f", "b", "D", None, None, None)
    ]


def test_judged_sales_agree_with_the_report(spark, sf):
    enriched = jobs.enrich_transactions(spark, sf)
    judged = quality.judge_sales(enriched, jobs.AS_OF)
    assert judged.count() == enriched.count()
    found = {r[0]: r[1] for r in judged.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()}
    report = {(r.model, r.column_name, r.rule): r.failures for r in quality.quality_report(enriched, jobs.AS_OF).collect()}
    assert found["not_null:price"] == report["stg", "price", "not_null"]
    assert found.get("positive_price", 0) == report["int", "price", "positive_price"]
    assert found.get("no_future_date", 0) == report["int", "date_of_transfer", "no_future_date"]


def test_annual_folder_with_a_good_and_a_bad_file(spark, tmp_path):
    # Invented records; the good file has no line feed at its end.
    record = ",".join(f'"{v}"' for v in ["{A}", "100", "2020-01-01", *["x"] * 12, "A"])
    texts = {2020: record, 2021: record + "\n" + record + ",1\n"}
    for year, text in texts.items():
        (tmp_path / f"annual/{year}").mkdir(parents=True)
        (tmp_path / f"annual/{year}/pp-{year}.csv").write_text(text)
    wh = create_tables(Warehouse(spark))
    digest = {y: hashlib.sha256(t.encode()).hexdigest() for y, t in texts.items()}
    path = "annual/{0}/pp-{0}.csv".format
    first = sorted(map(tuple, loads.load_annual_folder(wh, str(tmp_path)).collect()))
    assert first == [(path(2020), digest[2020], "LOADED", 1, 1), (path(2021), digest[2021], "FAILED", None, None)]
    kept = wh.folders(RAW)
    again = sorted(map(tuple, loads.load_annual_folder(Warehouse(spark, wh.root), str(tmp_path)).collect()))
    assert [r[2] for r in again] == ["SKIPPED", "FAILED"] and Warehouse(spark, wh.root).folders(RAW) == kept
    assert spark.table(RAW).count() == 1

    wh.write(DIM_PROPERTY, wh.read(DIM_PROPERTY).limit(0))
    loads.check_quality(wh, jobs.AS_OF)
    assert wh.read(QUALITY).filter("model = 'fact' and column_name = 'property_key' and rule = 'relationships'").first().failures == 1


def test_reload_stops_when_a_loaded_file_is_missing(spark, data_root):
    d = f"{data_root}/sf0.001"
    wh = jobs.seeded_warehouse(spark, d)
    before = wh.folders(RAW), wh.folders(LEDGER)
    files = jobs.read_table(spark, d, "past_feed").filter("_source_file <> 'annual/2001/pp-2001.csv'").withColumn("landing", F.lit(0))
    with pytest.raises(loads.MissingFiles, match="1 loaded file.*pp-2001.csv"):
        loads.full_reload(wh, jobs.read_table(spark, d, "landed_files"), files)
    assert (wh.folders(RAW), wh.folders(LEDGER)) == before


def test_sales_are_judged_where_they_are(spark):
    """Only the ids that repeat travel, not the sales."""
    columns = ", ".join(f"{c} string" for c in S.RAW_COLUMNS)
    raw = spark.createDataFrame([], columns)
    judged = quality.judge_sales(models.enrich_transactions(models.clean_transactions(raw)))
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
