"""The monthly stream's batch sink: digest gate, exactly-once application, ledger rows."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from parcelflow import jobs, schemas as S
from parcelflow.operators import audit
from parcelflow.sources import landing
from parcelflow.sources.tables import LEDGER, MONTH_TOTALS, RAW, Warehouse
from parcelflow.streaming import monthly_stream
from parcelflow.streaming.month_totals import month_totals, revise_totals, start_totals
from parcelflow.streaming.monthly_stream import MonthlyStream, PROGRESS


def _records(rows) -> list[str]:
    out = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="").writerow(["" if r[c] is None else r[c] for c in S.SOURCE_FIELDS])
        out.append(buf.getvalue())
    return out


def test_batch_applied_once(spark, data_root):
    d = f"{data_root}/sf0.01"
    wh = jobs.seeded_warehouse(spark, d)
    landed = jobs.read_table(spark, d, "landed_files")
    feed = jobs.read_table(spark, d, "change_feed")
    first = audit.changed_monthly_files(landing.landing_manifest(landed), wh.read(LEDGER)).orderBy("run_order").first()["path"]
    root = "/landing"
    batch = spark.createDataFrame(
        [(f"file:{root}/{first}", rec) for rec in _records(feed.filter(F.col("_source_file") == first).collect())],
        "file_path string, record string",
    )
    sink = MonthlyStream(wh, root, landed, jobs.CLOCK, rebuild_marts=False)
    sink(batch, 0)
    after_once = wh.read(RAW)
    expected = jobs.monthly_load(spark, d)
    assert after_once.exceptAll(expected).count() == 0 and expected.exceptAll(after_once).count() == 0
    version = wh.folders(RAW)
    sink(batch, 0)
    sink(batch, 1)
    assert wh.folders(RAW) == version
    outcomes = [r["outcome"] for r in wh.read(PROGRESS).orderBy("batch_id").collect()]
    assert outcomes[0] == "LOADED" and outcomes[1] == "SKIPPED"
    ledger = wh.read(LEDGER).filter(F.col("s3_path") == "landing/price-paid/" + first).collect()
    assert [r["status"] for r in ledger] == ["LOADED"]


def test_batch_cut_short_after_raw_is_not_merged_again(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    wh = jobs.seeded_warehouse(spark, d)
    landed, feed = jobs.read_table(spark, d, "landed_files"), jobs.read_table(spark, d, "change_feed")
    first = audit.changed_monthly_files(landing.landing_manifest(landed), wh.read(LEDGER)).orderBy("run_order").first()["path"]
    # A made-up added sale without an id, which a second merge would add again.
    rows = [r.asDict() for r in feed.filter(F.col("_source_file") == first).collect()]
    rows.append(rows[0] | {"transaction_id": None, "record_status": "A"})
    batch = spark.createDataFrame([(f"/landing/{first}", rec) for rec in _records(rows)], "file_path string, record string")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(monthly_stream, "record_outcomes", stop)
        with pytest.raises(KeyboardInterrupt):
            MonthlyStream(wh, "/landing", landed, jobs.CLOCK, rebuild_marts=False)(batch, 0)
    merged = wh.folders(RAW)
    later = Warehouse(spark, wh.root)
    MonthlyStream(later, "/landing", landed, jobs.CLOCK, rebuild_marts=False)(batch, 0)
    assert later.folders(RAW) == merged
    assert [r["status"] for r in later.read(LEDGER).filter(F.col("s3_path").endswith(first)).collect()] == ["LOADED"]


def test_files_of_one_run_rewrite_only_the_sales_they_name(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    wh = jobs.seeded_warehouse(spark, d)
    landed, feed = jobs.read_table(spark, d, "landed_files"), jobs.read_table(spark, d, "change_feed")
    gate = audit.changed_monthly_files(landing.landing_manifest(landed), wh.read(LEDGER)).filter("load")
    for i, r in enumerate(gate.orderBy("run_order").limit(2).collect()):
        file = tmp_path / "landing" / r["path"]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(_records(feed.filter(F.col("_source_file") == r["path"]).collect())))
        os.utime(file, (1_700_000_000 + i,) * 2)
    start_totals(wh)
    monthly_stream.run_monthly_stream(wh, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", landed, jobs.CLOCK, rebuild_marts=False, after_merge=revise_totals)
    first, second = (r["folders"] for r in spark.read.parquet(f"{wh.root}/raw/price_paid/versions").filter("label is not null").orderBy("seq").collect())
    assert first[0] == second[0] and first[1] != second[1]
    totals, want = wh.read(MONTH_TOTALS).drop("last_revised_by"), month_totals(wh.read(RAW))
    assert totals.exceptAll(want).count() == want.exceptAll(totals).count() == 0
