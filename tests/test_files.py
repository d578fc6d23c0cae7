"""Landed files on disk: listing, digests, and the catalog column dictionary."""

from __future__ import annotations

import hashlib
import os

from parcelflow.sources import files, tables


def test_listing_and_digests(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "annual" / "2025").mkdir(parents=True)
    (root / "monthly" / "current").mkdir(parents=True)
    a = root / "annual" / "2025" / "pp-2025.csv"
    b = root / "monthly" / "current" / "pp-monthly-update.csv"
    a.write_bytes('"{A}","1"\n'.encode())
    b.write_bytes("x,y\n".encode() * 3)
    (root / "notes.txt").write_text("not a landing file")
    listing = {r["path"]: r["length"] for r in files.list_landed_files(spark, str(root)).collect()}
    assert listing == {"annual/2025/pp-2025.csv": a.stat().st_size, "monthly/current/pp-monthly-update.csv": b.stat().st_size, "notes.txt": 18}
    digests = {r["path"]: r["sha256"] for r in files.file_digests(spark, str(root)).collect()}
    assert digests == {
        "annual/2025/pp-2025.csv": hashlib.sha256(a.read_bytes()).hexdigest(),
        "monthly/current/pp-monthly-update.csv": hashlib.sha256(b.read_bytes()).hexdigest(),
    }
    assert os.path.exists(a)


def test_catalog_column_dictionary(spark):
    wh = tables.Warehouse(spark)
    tables.create_tables(wh)
    cols = tables.describe_columns(spark, tables.LEDGER).collect()
    assert [c["column_name"] for c in cols][:3] == ["audit_id", "source_name", "file_name"]
    assert [c["ordinal"] for c in cols] == list(range(1, 13))
