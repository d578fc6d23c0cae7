"""Record parsing, whole-file rejection, digests and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import hashlib

from parcelflow import schemas as S
from parcelflow.sources import csv_files, landing


def _rec(*fields):
    return ",".join(fields)


def _lines(spark, files):
    rows = [(path, i + 1, rec) for path, recs in files.items() for i, rec in enumerate(recs)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, record string")


GOOD = _rec('"{ID-1}"', '"a,b"', "", '""', "NULL", '"NULL"', '"a ""q"" b"', '"c\\"', " x ", "", "", "", "", "", "A", "A")


def test_fields_and_null_tokens(spark):
    out = landing.csv_scan(_lines(spark, {"f.csv": [GOOD]})).first()
    assert out["transaction_id"] == "{ID-1}"
    assert out["price"] == "a,b"
    assert [out[c] for c in ("date_of_transfer", "postcode", "property_type", "old_new")] == [None] * 4
    assert out["duration"] == 'a "q" b'
    assert out["paon"] == "c\\"
    assert out["saon"] == " x "


def test_malformed_file_rejected(spark):
    fifteen = ",".join(["x"] * 15)
    seventeen = ",".join(["x"] * 17)
    stray = '"a"b,' + ",".join(["x"] * 15)
    files = {"good.csv": [GOOD, GOOD], "short.csv": [GOOD, fifteen], "long.csv": [seventeen], "stray.csv": [stray]}
    checks = {r["file_path"]: (r["record_count"], r["malformed_count"], r["loadable"]) for r in landing.strict_load(_lines(spark, files)).collect()}
    assert checks == {"good.csv": (2, 0, True), "short.csv": (2, 1, False), "long.csv": (1, 1, False), "stray.csv": (1, 1, False)}
    scanned = landing.csv_scan(_lines(spark, files))
    assert {r["file_path"] for r in scanned.collect()} == {"good.csv"}


def test_header_skipped(spark):
    lines = _lines(spark, {"f.csv": [GOOD.replace("ID-1", "HEADER"), GOOD]})
    rows = landing.csv_scan_header(lines).collect()
    assert [r["line_no"] for r in rows] == [2]


def test_checksums_match_hashlib(spark):
    recs = [GOOD, "é,ü," + ",".join(["y"] * 14), GOOD]
    got = landing.file_checksums(_lines(spark, {"f.csv": recs})).first()
    body = "".join(r + "\n" for r in recs).encode("utf-8")
    assert got["sha256"] == hashlib.sha256(body).hexdigest()
    assert got["byte_length"] == len(body)
    assert got["record_count"] == 3


def test_csv_round_trip(spark, tmp_path):
    # Made-up values chosen to stress quoting: commas, quotes, backslashes, spaces, non-ASCII.
    values = ['a,b', 'say "hi"', "back\\", " ", "  pad  ", "ŴŶÉÆŒÜ", "x y", None]
    rows = [tuple((values[(i + j) % len(values)]) for j in range(16)) for i in range(len(values))]
    df = spark.createDataFrame(rows, S.SOURCE_SCHEMA)
    folder = csv_files.write_landing_csv(df, str(tmp_path / "out"))
    back = csv_files.parse_records(csv_files.read_records(spark, folder)).drop("file_path")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_manifest_patterns(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4)
    h = "a" * 64
    rows = [("annual/2024/pp-2024.csv", ts), ("annual/2024/pp-2023.csv", ts), (f"monthly/archive/2026/20260102_pp-monthly-update_{h}.csv", ts),
            (f"monthly/archive/2025/20260102_pp-monthly-update_{h}.csv", ts), (f"monthly/archive/2026/20260230_x_{h}.csv", ts),
            ("monthly/current/pp-monthly-update.csv", ts), ("monthly/archive/2026/README.txt", ts)]
    m = {r["path"]: r["kind"] for r in landing.landing_manifest(spark.createDataFrame(rows, "path string, landed_ts timestamp_ntz")).collect()}
    assert m == {"annual/2024/pp-2024.csv": "annual", f"monthly/archive/2026/20260102_pp-monthly-update_{h}.csv": "archive"}


def test_spark_csv_reader_agrees_and_rejects(spark, sf, tmp_path):
    import pytest

    from parcelflow import jobs

    raw = jobs.read_table(spark, sf, "price_paid")
    folder = csv_files.write_landing_csv(raw, str(tmp_path / "landed"))
    by_reader = csv_files.read_landing_csv(spark, folder).drop("file_path")
    by_rules = csv_files.parse_records(csv_files.read_records(spark, folder)).drop("file_path")
    assert by_reader.exceptAll(by_rules).count() == 0 and by_rules.exceptAll(by_reader).count() == 0
    for name, text in {"short": ",".join(["x"] * 15), "long": ",".join(["x"] * 17), "stray": '"a"b,' + ",".join(["x"] * 15)}.items():
        bad = tmp_path / f"{name}.csv"
        bad.write_text(GOOD + "\n" + text + "\n")
        with pytest.raises(Exception):
            csv_files.read_landing_csv(spark, str(bad)).select("transaction_id").collect()


def test_spark_csv_reader_multi_line(spark, tmp_path):
    # A made-up record whose street holds a line break inside quotes.
    row = tuple(["{ML-1}", "100", "2020-01-01", "AB1 2CD", "D", "N", "F", "1", None, "LINE ONE\nLINE TWO", None, "T", "D", "C", "A", "A"])
    df = spark.createDataFrame([row], S.SOURCE_SCHEMA)
    folder = csv_files.write_landing_csv(df, str(tmp_path / "ml"))
    back = csv_files.read_landing_csv(spark, folder, multi_line=True).first()
    assert back["street"] == "LINE ONE\nLINE TWO" and back["saon"] is None


def test_nothing_may_follow_a_closing_quote(spark):
    """A carriage return there rejects the file; inside a value it is text."""
    inside = GOOD.replace('"a,b"', '"a\rb"')
    files = {"good.csv": [GOOD], "inside.csv": [inside], "after.csv": [GOOD[:-1] + '"A"\r'], "feed.csv": [GOOD[:-1] + '"A"\n']}
    assert {r["file_path"]: r["loadable"] for r in landing.strict_load(_lines(spark, files)).collect()} == {"good.csv": True, "inside.csv": True, "after.csv": False, "feed.csv": False}


def test_carriage_returns_survive_the_round_trip(spark, tmp_path):
    row = ["{ID-1}", "1\r2", "\r", *["x"] * (len(S.SOURCE_FIELDS) - 3)]
    folder = csv_files.write_landing_csv(spark.createDataFrame([row], S.SOURCE_SCHEMA), str(tmp_path / "out"))
    back = csv_files.parse_records(csv_files.read_records(spark, folder)).drop("file_path").collect()
    assert [list(r) for r in back] == [row]


def test_preview_shows_ten_stored_rows(spark, data_root):
    from parcelflow import jobs

    raw = jobs.read_table(spark, f"{data_root}/odd", "price_paid")
    shown = jobs.raw_preview(spark, f"{data_root}/odd")
    assert shown.count() == 10 and shown.columns == raw.columns
    assert shown.exceptAll(raw).count() == 0
