"""Loads taken up where they stopped, and months completed by their late registrations."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelflow import jobs, schemas as S
from parcelflow.operators import audit, merge
from parcelflow.plans import loads, market
from parcelflow.sources.tables import LEDGER, RAW


def test_unfinished_files_are_finished_once(spark, data_root):
    d = f"{data_root}/sf0.01"
    wh, past = jobs.seeded_warehouse(spark, d), jobs.read_table(spark, d, "past_feed")
    waiting = {r["path"]: r for r in audit.unfinished_files(wh.read(LEDGER)).collect()}
    assert {r["status"] for r in waiting.values()} == {S.LANDED, S.STAGED}
    want = wh.read(RAW)
    for path, r in waiting.items():
        if r["status"] == S.LANDED:
            want = merge.merge_changes(want, past.filter(past["_source_file"] == path), jobs.CLOCK)
    found = loads.resume_loads(wh, past, jobs.CLOCK).collect()
    assert {(r.path, r.old_status, r.new_status) for r in found} == {(p, r["status"], S.LOADED) for p, r in waiting.items()}
    assert all(r.rows_inserted == r.rows_updated == r.rows_deleted == 0 for r in found if r.old_status == S.STAGED)
    assert wh.read(RAW).exceptAll(want).count() == want.exceptAll(wh.read(RAW)).count() == 0
    assert loads.resume_loads(wh, past, jobs.CLOCK).collect() == []


def test_months_grow_by_their_late_registrations(spark):
    file = lambda month: f"monthly/archive/2024/2024{month:02}15_x_{'a' * 64}.csv"
    sale = lambda i, sold, month, status="A": (i, status, sold, file(month))
    rows = [sale(f"a{i}", "2024-01-05 00:00", 1) for i in range(4)] + [sale(f"b{i}", "2024-01-09 00:00", 2) for i in range(2)]
    rows += [sale(f"c{i}", "2024-02-09 00:00", 2) for i in range(8)] + [sale("c0", "2024-02-10 00:00", 3), sale("d", "2024-02-10 00:00", 3)]
    rows += [sale(f"e{i}", "2024-03-09 00:00", 3) for i in range(5)]
    rows += [sale(None, "2024-03-09 00:00", 3), sale("f", None, 3), sale("g", "2024-03-09 00:00", 2), sale("h", "2024-03-09 00:00", 3, "C"), sale("i", "2023-12-09 00:00", 1)]
    feeds = spark.createDataFrame(rows, "transaction_id string, record_status string, date_of_transfer string, _source_file string")
    got = market.month_completeness(feeds, longest_delay=2).collect()
    growth = (6 + 9) / (4 + 8)
    assert [r.registered for r in got] == [6, 9, 5] and [r.sale_month for r in got] == [dt.date(2024, m, 1) for m in (1, 2, 3)]
    assert [r.expected for r in got] == pytest.approx([6, 9, 5 * growth])
    assert got[2].completeness == pytest.approx(1 / growth)
    assert market.month_completeness(feeds.limit(0)).collect() == []
