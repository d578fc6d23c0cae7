"""Load runs: gating, failure isolation, reruns and ledger bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelflow import jobs, schemas as S
from parcelflow.operators import audit
from parcelflow.plans import loads
from parcelflow.sources import landing
from parcelflow.sources.tables import FACT, LEDGER, RAW

T = jobs.CLOCK


def _setup(spark, sf):
    return jobs.seeded_warehouse(spark, sf), jobs.read_table(spark, sf, "landed_files"), jobs.read_table(spark, sf, "feed_lines")


def test_annual_load_isolates_bad_file_and_reruns_cleanly(spark, sf):
    wh, landed, lines = _setup(spark, sf)
    before = wh.read(RAW).count()
    report = loads.annual_load(wh, landed, lines, T)
    status = {p: s for p, _, s, _, _ in report.files}
    loadable = {r["file_path"]: r["loadable"] for r in landing.strict_load(lines).collect()}
    candidates = {r["path"] for r in audit.new_annual_files(landing.landing_manifest(landed), jobs.read_table(spark, sf, "ingest_audit")).collect()}
    assert set(status) == candidates
    for path in candidates:
        assert status[path] == (S.LOADED if loadable[path] else S.FAILED)
    assert wh.read(RAW).count() >= before
    assert wh.read(FACT).count() == wh.read(RAW).count()
    ledger = wh.read(LEDGER)
    failed = ledger.filter(F.col("status") == S.FAILED).filter(F.col("s3_path").endswith("pp-2026.csv")).collect()
    assert failed and failed[0]["error_message"] and failed[0]["completed_ts"] == T
    after_first = wh.read(RAW).count()
    second = loads.annual_load(wh, landed, lines, T)
    assert {p for p, *_ in second.files} == {p for p in candidates if not loadable[p]}
    assert wh.read(RAW).count() == after_first


def test_monthly_gate_contents(spark):
    # Made-up digests standing for file contents X, X, Y, X.
    x, y = "a" * 64, "b" * 64
    rows = [(f"monthly/archive/2026/2026010{i}_pp-monthly-update_{d}.csv", "MONTHLY", dt.datetime(2026, 1, i)) for i, d in enumerate([x, x, y, x], start=1)]
    landed = spark.createDataFrame(rows, "path string, file_type string, landed_ts timestamp_ntz")
    ledger = spark.createDataFrame([], S.LEDGER_SCHEMA)
    gate = audit.changed_monthly_files(landing.landing_manifest(landed), ledger).orderBy("run_order").collect()
    assert [r["load"] for r in gate] == [True, False, True, True]


def test_update_keeps_message_and_restamps(spark):
    ledger = spark.createDataFrame(
        [(7, "PRICE_PAID", "f.csv", "ANNUAL", "c", "landing/price-paid/f.csv", "LANDED", None, None, dt.datetime(2026, 1, 1), None, dt.datetime(2026, 1, 1))],
        S.LEDGER_SCHEMA,
    )
    events = spark.createDataFrame(
        [(7, 1, dt.datetime(2026, 1, 2), "FAILED", None, "boom"), (7, 2, dt.datetime(2026, 1, 3), "LOADED", None, None), (99, 3, dt.datetime(2026, 1, 4), "LOADED", 5, None)],
        "audit_id bigint, seq bigint, event_ts timestamp_ntz, status string, row_count bigint, error_message string",
    )
    r = audit.audit_lifecycle(ledger, events).collect()
    assert len(r) == 1
    assert (r[0]["status"], r[0]["error_message"], r[0]["completed_ts"], r[0]["updated_ts"]) == ("LOADED", "boom", dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 3))


def test_rehearsal_restores_raw(spark, sf):
    wh = jobs.seeded_warehouse(spark, sf)
    original = wh.read(RAW)
    row = loads.merge_test_cycle(wh, jobs._default_feed(spark, sf), T).first()
    counts = jobs.merge_counts(spark, sf).join(jobs._default_feed(spark, sf).select("_source_file").distinct(), "_source_file").first()
    assert row["target_rows_after"] == row["target_rows_before"] + row["rows_inserted"] - row["rows_deleted"]
    assert (row["rows_inserted"], row["rows_updated"], row["rows_deleted"]) == (counts["rows_inserted"], counts["rows_updated"], counts["rows_deleted"])
    assert (row["adds_missing"], row["deletes_left"]) == (0, 0)
    restored = wh.read(RAW)
    assert restored.exceptAll(original).count() == 0 and original.exceptAll(restored).count() == 0


def test_truncate_keeps_schemas(spark, sf):
    sizes = {r["table_name"]: (r["row_count"], r["column_count"]) for r in jobs.truncate_all(spark, sf).collect()}
    assert sizes == {"raw": (0, 18), "ledger": (0, 12), "dim_property": (0, 13), "dim_date": (0, 9), "fact_property_transactions": (0, 11)}


def test_load_stores_quality_report_and_can_fail_on_it(spark, sf):
    from parcelflow.sources.tables import QUALITY

    wh, landed, _ = _setup(spark, sf)
    loads.monthly_load(wh, landed, jobs.read_table(spark, sf, "change_feed"), T)
    report = wh.read(QUALITY)
    assert report.count() == 29
    wh2, _, _ = _setup(spark, sf)
    run = loads.monthly_load(wh2, landed, jobs.read_table(spark, sf, "change_feed"), T, fail_on_violations=True)
    statuses = {s for _, _, s, _, _ in run.files}
    has_failures = report.filter("failures > 0").count() > 0
    assert statuses == ({S.FAILED} if has_failures else {S.LOADED})
    if has_failures:
        row = wh2.read(LEDGER).filter(F.col("status") == S.FAILED).orderBy(F.col("audit_id").desc()).first()
        assert "not_null" in row["error_message"] or "unique" in row["error_message"]


def test_failed_run_is_retried(spark, sf):
    wh, landed, lines = _setup(spark, sf)
    first = loads.annual_load(wh, landed, lines, T, fail_on_violations=True)
    failed_paths = {p for p, _, s, _, _ in first.files if s == S.FAILED}
    assert failed_paths
    retry = loads.annual_load(wh, landed, lines, T)
    retried = {p for p, *_ in retry.files}
    assert failed_paths <= retried
    statuses = {p: s for p, _, s, _, _ in retry.files}
    loadable = {r["file_path"]: r["loadable"] for r in landing.strict_load(lines).collect()}
    for p in retried:
        assert statuses[p] == (S.LOADED if loadable[p] else S.FAILED)
    clean, _, _ = _setup(spark, sf)
    loads.annual_load(clean, landed, lines, T)
    # The failed run left raw as it was, so no record is added twice, not even one without an id.
    assert wh.read(RAW).exceptAll(clean.read(RAW)).count() == 0
    assert clean.read(RAW).exceptAll(wh.read(RAW)).count() == 0
