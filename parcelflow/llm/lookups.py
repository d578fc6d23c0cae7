"""Joins that add one row of a table to many rows, however many of them share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one key may spread.
SHARES = 256


def look_up(rows: DataFrame, tables: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """Join ``rows`` to each table by the column that names it; a table has one row per key.

    Rows are dealt into shares, and a table's row is copied only to the shares that ask for
    it. So a key with a third of all rows fills no single task, and a rare key costs no copies.
    ``rows`` is read once for itself and once per table: pass a stored one.
    """
    out = shared = rows.withColumn("share", F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)))
    for key, table in tables.items():
        asked = shared.select(key, "share").distinct().join(table, key)
        out = out.join(asked, [key, "share"], how)
    return out.drop("share")
