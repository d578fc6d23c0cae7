"""Intermediate tables in the cluster's shared folder.

Writing a table cuts its lineage: later jobs read files that every executor can reach,
so a lost executor costs one task, and values that depend on how tasks were laid out
(row numbers, partition numbers) are fixed once written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.session import scratch_folder

# Rows that may be broadcast: at some 50 bytes each, about 50 MB on every executor.
BROADCAST_ROWS = 1_000_000


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and return it as read from there."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only for a stored table of at most ``limit`` rows; a larger one is shuffled."""
    return F.broadcast(stored) if stored.count() <= limit else stored


def text_or_empty(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))
