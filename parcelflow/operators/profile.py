"""Diagnostic profiles of the raw table and models: sizes, repeats, statuses, bad values.

All are aggregates that Spark computes partially on each task before shuffling, so
a hot key (the null id, a busy postcode) is reduced where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions import try_date, try_number


def row_counts(objects: dict[str, DataFrame]) -> DataFrame:
    """Rows per named object (repeats included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count") for name, df in objects.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_counts(feed: DataFrame) -> DataFrame:
    """Rows per (file, record_status as stored text), ordered by file then status, nulls last."""
    return (
        feed.groupBy("_source_file", "record_status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("_source_file").asc_nulls_last(), F.col("record_status").asc_nulls_last())
    )


def _repeated_ids(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(S.KEY)
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .filter(F.col("transaction_count") > 1)
    )


def _top(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(F.col("transaction_count").desc(), F.col(S.KEY).asc_nulls_first()).limit(k)


def duplicate_keys(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most repeated transaction ids (null ids form one group); a top-k report."""
    return _top(_repeated_ids(df), k)


def duplicate_conflicts(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most repeated ids with their numbers of distinct prices, dates and postcodes.

    The top ids are found first (an aggregate and a top-k); only their rows are then
    profiled, through a semi join against at most ``k`` keys, so the distinct counts
    never touch the rest of the table.
    """
    top = _top(_repeated_ids(df), k)
    keys = top.select(S.KEY)
    rows = df.join(F.broadcast(keys), df[S.KEY].eqNullSafe(keys[S.KEY]), "left_semi")
    prof = rows.groupBy(S.KEY).agg(
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("date_of_transfer").alias("distinct_dates"),
        F.count_distinct("postcode").alias("distinct_postcodes"),
    )
    joined = top.join(prof, top[S.KEY].eqNullSafe(prof[S.KEY]), "left").select(
        top[S.KEY], "transaction_count", "distinct_prices", "distinct_dates", "distinct_postcodes"
    )
    return joined


def key_cardinality(df: DataFrame) -> DataFrame:
    """All rows against distinct non-null transaction ids."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(S.KEY).alias("distinct_transaction_ids"),
    )


def raw_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; a quick look that reads only as many rows as it needs."""
    return df.limit(n)


def surrogate_key_collisions(properties: DataFrame) -> DataFrame:
    """Property keys shared by several dimension rows, i.e. different addresses."""
    return (
        properties.groupBy("property_key")
        .agg(F.count(F.lit(1)).alias("n_addresses"))
        .filter(F.col("n_addresses") > 1)
    )


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Raw price and date texts that staging turns into null, with their row counts."""
    cells = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("column_name"), F.col("price").alias("raw_value"), try_number("price").isNull().alias("bad")),
                F.struct(
                    F.lit("date_of_transfer").alias("column_name"),
                    F.col("date_of_transfer").alias("raw_value"),
                    try_date("date_of_transfer").isNull().alias("bad"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    return (
        cells.filter(F.col("raw_value").isNotNull() & F.col("bad"))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
