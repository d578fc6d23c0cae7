"""Merge outcomes on hand-built rows, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelflow import schemas as S
from parcelflow.operators import merge
from parcelflow.sources.tables import Warehouse

T = dt.datetime(2026, 9, 1, 6, 0)


def _rows(spark, rows, with_lineage=True):
    out = []
    for r in rows:
        base = tuple(r.get(c) for c in S.SOURCE_FIELDS)
        out.append(base + (r.get("_source_file", "old.csv"), dt.datetime(2020, 1, 1)) if with_lineage else base + (r.get("_source_file", "feed.csv"),))
    schema = S.RAW_SCHEMA if with_lineage else "transaction_id string, price string, date_of_transfer string, postcode string, property_type string, old_new string, duration string, paon string, saon string, street string, locality string, town_city string, district string, county string, ppd_category_type string, record_status string, _source_file string"
    return spark.createDataFrame(out, schema)


def _by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def test_insert_only(spark):
    target = _rows(spark, [{"transaction_id": "k1", "price": "1"}])
    source = _rows(spark, [{"transaction_id": "k1", "price": "2"}, {"transaction_id": "k2", "record_status": "D"},
                           {"transaction_id": None, "price": "3"}, {"transaction_id": None, "price": "4"}], False)
    out = merge.merge_insert_only(target, source.drop("_source_file"), "annual/x.csv", T).collect()
    assert len(out) == 4
    assert [r["price"] for r in out if r["transaction_id"] == "k1"] == ["1"]


def test_change_merge_rules(spark):
    target = _rows(spark, [{"transaction_id": "k1", "price": "1", "postcode": "AB1 1AA"}, {"transaction_id": "k2", "price": "2"},
                           {"transaction_id": "k3", "price": "3"}, {"transaction_id": None, "price": "9"}])
    feed = _rows(spark, [
        {"transaction_id": "k1", "price": "10", "postcode": None, "record_status": "C"},
        {"transaction_id": "k2", "record_status": "D"},
        {"transaction_id": "k3", "price": "30", "record_status": "c"},
        {"transaction_id": "k4", "price": "40", "record_status": "A"},
        {"transaction_id": "k4", "price": "41", "record_status": "C"},
        {"transaction_id": "k5", "price": "50", "record_status": "C"},
        {"transaction_id": "k1", "price": "11", "record_status": "A"},
    ], False)
    out = merge.merge_changes(target, feed, T)
    got = _by_id(out)
    assert set(got) == {"k1", "k3", "k4", None}
    assert got["k1"]["price"] == "10" and got["k1"]["postcode"] is None and got["k1"]["_loaded_at"] == T
    assert got["k1"]["_source_file"] == "feed.csv"
    assert got["k3"]["price"] == "3"
    assert got["k4"]["price"] == "40"
    assert out.count() == 4


def test_change_merge_conflict_fails(spark):
    target = _rows(spark, [{"transaction_id": "k1", "price": "1"}])
    feed = _rows(spark, [{"transaction_id": "k1", "record_status": "C"}, {"transaction_id": "k1", "record_status": "D"}], False)
    with pytest.raises(merge.MergeConflict):
        merge.merge_changes(target, feed, T)


def test_counts_and_reconcile(spark):
    target = _rows(spark, [{"transaction_id": "k1"}, {"transaction_id": "k1"}, {"transaction_id": "k2"}])
    feed = _rows(spark, [{"transaction_id": "k1", "record_status": "C"}, {"transaction_id": "k2", "record_status": "D"},
                         {"transaction_id": "k9", "record_status": "A"}, {"transaction_id": "k2", "record_status": "A"}], False)
    c = merge.merge_counts(target, feed).first()
    assert (c["rows_inserted"], c["rows_updated"], c["rows_deleted"], c["conflict"]) == (1, 2, 1, False)
    b = merge.reconcile_before(target, feed).first()
    assert (b["target_rows"], b["add_rows"], b["adds_new"], b["adds_present"], b["changes_matched"], b["deletes_matched"]) == (3, 2, 1, 1, 2, 1)
    merged = merge.merge_changes(target, feed, T)
    a = merge.reconcile_after(target, feed, merged).first()
    assert (a["adds_missing"], a["changes_applied"], a["deletes_left"]) == (0, 2, 0)
