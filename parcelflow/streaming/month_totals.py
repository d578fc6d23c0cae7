"""Monthly sales totals that stay right while change files stream in.

After each merged file the totals are those of the raw table it left, compared with those
before. Raw's folders never change once written, so each is read once, from two columns. So a sale that arrives years late, a correction or a
deletion adjusts the month it belongs to, and no state has to be kept for as long as
sales can be late. Each write carries the file's label: a replayed file counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import month_start, try_date, try_number
from parcelflow.sources.tables import FOLDER_TOTALS, MONTH_TOTALS, RAW, Warehouse


def month_totals(raw: DataFrame) -> DataFrame:
    """Sales and total price of each month, over all rows with a valid date."""
    month = month_start(try_date(F.col("date_of_transfer"))).alias("transaction_month_start")
    sales = raw.select(month, try_number(F.col("price")).alias("price")).filter("transaction_month_start is not null")
    return sales.groupBy("transaction_month_start").agg(F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(38,0)").alias("total_price"))


def raw_totals(wh: Warehouse) -> DataFrame:
    """Month totals of the raw table, added up over its folders; only new folders are read."""
    folders = wh.folders(RAW)
    parts, known = [], set()
    if wh.has(FOLDER_TOTALS):
        parts = [wh.read(FOLDER_TOTALS).filter(F.col("folder").isin(folders))]
        known = {r[0] for r in parts[0].select("folder").distinct().collect()}
    parts += [month_totals(wh.spark.read.parquet(f)).withColumn("folder", F.lit(f)) for f in folders if f not in known]
    kept = wh.write(FOLDER_TOTALS, reduce(DataFrame.unionByName, parts))
    return kept.groupBy("transaction_month_start").agg(F.sum("sales").alias("sales"), F.sum("total_price").cast("decimal(38,0)").alias("total_price"))


def start_totals(wh: Warehouse) -> None:
    """Write the totals of the raw table as it is, unless they are kept already."""
    if not wh.has(MONTH_TOTALS):
        wh.write(MONTH_TOTALS, raw_totals(wh).withColumn("last_revised_by", F.lit(None).cast("string")))


def revise_totals(wh: Warehouse, path: str, label: str) -> None:
    """Bring the totals up to date with raw after one file's merge, and note which months it revised."""
    if wh.written(MONTH_TOTALS, label):
        return
    before = wh.read(MONTH_TOTALS).select("transaction_month_start", F.col("sales").alias("_sales"), F.col("total_price").alias("_total"), "last_revised_by")
    now = raw_totals(wh).join(before, "transaction_month_start", "left")
    same = F.col("sales").eqNullSafe(F.col("_sales")) & F.col("total_price").eqNullSafe(F.col("_total"))
    revised = F.when(same, F.col("last_revised_by")).otherwise(F.lit(path))
    wh.write(MONTH_TOTALS, now.select("transaction_month_start", "sales", "total_price", revised.alias("last_revised_by")), label)
