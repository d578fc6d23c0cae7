"""A monthly merge at the size of one recorded production run, with its recorded counts.

The target and feed are generated (made up for the test) from id ranges chosen so
that the run's published counts must come out: 907,694 stored rows; a file of 85,791
adds, 3,057 changes and 1,439 deletes, of which 801 changes and 850 deletes match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.operators import merge

T = dt.datetime(2026, 9, 1, 6, 0)
FEED_RANGES = [(0, 801, "C"), (801, 1651, "D"), (907694, 993485, "A"), (993485, 995741, "C"), (995741, 996330, "D")]


def _rows(spark, lo: int, hi: int, status: str, price: str, source: str):
    ids = spark.range(lo, hi).select(F.format_string("T%09d", F.col("id")).alias("transaction_id"))
    fields = {c: F.lit(None).cast("string") for c in S.SOURCE_FIELDS}
    fields.update(
        transaction_id=F.col("transaction_id"),
        price=F.lit(price),
        date_of_transfer=F.lit("2026-07-01 00:00"),
        postcode=F.lit("AB1 2CD"),
        record_status=F.lit(status),
    )
    return ids.select(*[fields[c].alias(c) for c in S.SOURCE_FIELDS], F.lit(source).alias("_source_file"))


def test_recorded_counts(spark):
    target = _rows(spark, 0, 907694, "A", "100000", "annual/2025/pp-2025.csv").withColumn("_loaded_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    parts = [_rows(spark, lo, hi, s, "200000", "monthly/archive/2026/20260801_pp-monthly-update_x.csv") for lo, hi, s in FEED_RANGES]
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    counts = merge.merge_counts(target, feed).first()
    assert (counts["rows_inserted"], counts["rows_updated"], counts["rows_deleted"], counts["conflict"]) == (85791, 801, 850, False)
    before = merge.reconcile_before(target, feed).first()
    assert (before["target_rows"], before["add_rows"], before["adds_present"], before["changes_matched"], before["deletes_matched"]) == (907694, 85791, 0, 801, 850)
    merged = merge.merge_changes(target, feed, T)
    assert merged.count() == 992635
    after = merge.reconcile_after(target, feed, merged).first()
    assert (after["adds_missing"], after["changes_applied"], after["deletes_left"]) == (0, 801, 0)
    assert merged.filter(F.col("price") == "200000").count() == 85791 + 801
