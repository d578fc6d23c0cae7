"""Market figures over the enriched sales: drill-down totals, bulk sales, prices beside their market, homes sold in a span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions import try_date
from parcelflow.session import stored
from parcelflow.sources.landing import ARCHIVE_PATTERN
from parcelflow.sources.tables import MONTHLY_HOMES, Warehouse


def _together(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on equal keys, null equal to null; the right side's keys are dropped."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(named, same, how).drop(*[f"_{k}" for k in keys])


def sales_cube(enriched: DataFrame) -> DataFrame:
    """Sales by area, property type and year with all subtotals, and how many different homes each total holds.

    Sales are first added up per district, type and year; only these sums are added up
    further. Homes are counted by address: each names the totals that hold it, once each, so
    no home is shuffled for every total and even the grand total is spread over all tasks.
    """
    areas = {"all": [], "county": ["county"], "district": ["county", "district"]}
    kind, year = "property_type_description", "transaction_year"
    finest = ["county", "district", kind, year]

    def total(at: Column, level: str, all_types: bool, all_years: bool) -> Column:
        held = [*areas[level], *([] if all_types else [kind]), *([] if all_years else [year])]
        values = [(at[c] if c in held else F.lit(None).cast("int" if c == year else "string")).alias(c) for c in finest]
        return F.struct(F.lit(level).alias("area_level"), F.lit(all_types).alias("all_types"), F.lit(all_years).alias("all_years"), *values)

    totals = lambda at: F.array(*[total(at, level, t, y) for level in areas for t in (False, True) for y in (False, True)])
    money = lambda c: F.sum(c).cast("decimal(38,0)").alias("total_price")
    sums = enriched.groupBy(F.struct(*finest).alias("at")).agg(F.count(F.lit(1)).alias("sales"), money("price"))
    sums = sums.select(F.explode(totals(F.col("at"))).alias("total"), "sales", "total_price", F.lit(0).cast("bigint").alias("addresses"))
    homes = enriched.groupBy(*S.ADDRESS).agg(F.collect_set(F.struct(*finest)).alias("ats"))
    homes = homes.select(F.explode(F.array_distinct(F.flatten(F.transform("ats", totals)))).alias("total")).groupBy("total").agg(F.count(F.lit(1)).alias("addresses"))
    homes = homes.select("total", F.lit(0).cast("bigint").alias("sales"), F.lit(None).cast("decimal(38,0)").alias("total_price"), "addresses")
    cube = sums.unionByName(homes).groupBy("total").agg(F.sum("sales").alias("sales"), money("total_price"), F.sum("addresses").alias("addresses"))
    order = ["area_level", "county", "district", "all_types", kind, "all_years", year]
    return cube.select(*[f"total.{c}" for c in order], "sales", "total_price", "addresses")


def bulk_sales(enriched: DataFrame, gap_days: int = 7, least_homes: int = 5) -> DataFrame:
    """Runs of sales in one street, at most ``gap_days`` apart, that hold at least ``least_homes`` different homes.

    Runs are found on a street's sale dates, of which there are few however many sales a
    street has; the sales, added up by home and date, then take their run from the date.
    """
    street = ["street", "town_city", "district", "county"]
    dated = enriched.filter(F.col("street").isNotNull() & F.col("date_of_transfer").isNotNull())
    homes = stored(dated.groupBy(*street, "date_of_transfer", *S.ADDRESS).agg(F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(38,0)").alias("total_price")), "street-sales")
    in_order = Window.partitionBy(*street).orderBy("date_of_transfer")
    days = homes.select(*street, "date_of_transfer").distinct().withColumn("previous", F.lag("date_of_transfer").over(in_order))
    begins = F.when(F.col("previous").isNull() | (F.datediff("date_of_transfer", "previous") > gap_days), F.col("date_of_transfer"))
    runs = days.withColumn("first_date", F.max(begins).over(in_order)).drop("previous")

    placed = _together(homes, runs, [*street, "date_of_transfer"], "inner")
    sums = [F.sum("sales").alias("sales"), F.sum("total_price").cast("decimal(38,0)").alias("total_price"), F.max("date_of_transfer").alias("date_of_transfer")]
    by_home = placed.groupBy(*street, "first_date", *S.ADDRESS).agg(*sums)
    found = by_home.groupBy(*street, "first_date").agg(F.max("date_of_transfer").alias("last_date"), F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("addresses"), F.sum("total_price").cast("decimal(38,0)").alias("total_price"))
    return found.filter(F.col("addresses") >= least_homes).select(*street, "first_date", "last_date", "sales", "addresses", "total_price")


def market_at_sale(enriched: DataFrame) -> DataFrame:
    """Each priced sale beside the median price of the latest earlier month with sales of its kind in its district.

    Every sale's own month has a figure, so each figure is first given the one before it,
    and sales then meet the figure of their month: an equal join instead of a search.
    Medians are read off the running count of sales by price.
    """
    group, month = ["district", "property_type"], "transaction_month_start"
    sales = enriched.filter((F.col("price") > 0) & F.col("date_of_transfer").isNotNull())
    by_price = sales.groupBy(*group, month, "price").agg(F.count(F.lit(1)).alias("n"))
    of_month = Window.partitionBy(*group, month)
    counted = by_price.select("*", F.sum("n").over(of_month.orderBy("price")).alias("upto"), F.sum("n").over(of_month).alias("all"))
    figures = counted.filter(2 * F.col("upto") >= F.col("all")).groupBy(*group, month).agg(F.first("all").alias("market_sales"), F.min("price").alias("market_price"))
    in_order = Window.partitionBy(*group).orderBy(month)
    earlier = {"market_month": month, "market_sales": "market_sales", "market_price": "market_price"}
    before = figures.select(*group, month, *[F.lag(c).over(in_order).alias(name) for name, c in earlier.items()])

    beside = _together(sales, before, [*group, month], "left")
    ratio = F.col("price").cast("double") / F.col("market_price").cast("double")
    return beside.select(S.KEY, *group, "date_of_transfer", "price", *earlier, ratio.alias("price_ratio"))


# Summaries are exact up to 2 ** this many homes; beyond, a span's number is off by some 0.8%.
_SUMMARY_SIZE = 14


def summarize_months(wh: Warehouse, enriched: DataFrame) -> DataFrame:
    """Write a small summary of each county's month: its sales, and a sketch of the homes sold that merges with others."""
    home = F.xxhash64(*[F.col(c) for c in S.ADDRESS], *[F.col(c).isNull() for c in S.ADDRESS])
    dated = enriched.filter(F.col("transaction_month_start").isNotNull())
    months = dated.groupBy("county", "transaction_month_start").agg(F.count(F.lit(1)).alias("sales"), F.theta_sketch_agg(home, _SUMMARY_SIZE).alias("homes"))
    return wh.write(MONTHLY_HOMES, months)


def homes_sold(wh: Warehouse, months: int = 12) -> DataFrame:
    """Sales and different homes sold in the span of ``months`` up to each county's month, from the summaries alone."""
    kept = wh.read(MONTHLY_HOMES)
    month = "transaction_month_start"
    counts_in = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months(month, n)))
    spread = kept.select("county", counts_in.alias(month), "sales", "homes")
    spans = _together(spread, kept.select("county", month), ["county", month], "left_semi")
    merged = spans.groupBy("county", month).agg(F.sum("sales").alias("sales"), F.theta_union_agg("homes", _SUMMARY_SIZE).alias("homes"))
    return merged.select("county", month, "sales", F.theta_sketch_estimate("homes").cast("bigint").alias("homes_sold"))


def month_completeness(feeds: DataFrame, longest_delay: int = 12) -> DataFrame:
    """How many sales each recent month will have once late registrations are in.

    ``feeds`` holds the rows of monthly files. How much a month grows from one month of
    delay to the next is taken from all months that are old enough; the missing growth
    steps of newer months are then made up for. Spark counts sales by month and delay;
    only these counts, one row for each pair, are worked on afterwards.
    """
    file_date = F.try_to_date(F.regexp_extract("_source_file", ARCHIVE_PATTERN, 2), "yyyyMMdd")
    archived = feeds.select(S.KEY, "record_status", try_date(F.col("date_of_transfer")).alias("sold"), file_date.alias("file_date")).filter("file_date is not null")
    number = lambda c: F.year(c) * 12 + F.month(c) - 1
    first, last = archived.agg(F.min(number("file_date")), F.max(number("file_date"))).first()
    columns = "sale_month date, registered bigint, expected double, completeness double"
    if first is None:
        return feeds.sparkSession.createDataFrame([], columns)
    added = archived.filter((F.col("record_status") == "A") & F.col(S.KEY).isNotNull())
    sales = added.groupBy(S.KEY).agg(number(F.min("sold")).alias("month"), number(F.min("file_date")).alias("file_month"))
    delay = F.col("file_month") - F.col("month")
    counted = sales.filter((F.col("month") >= first) & delay.between(0, longest_delay)).groupBy("month", delay.alias("delay")).count().collect()

    by_delay = {(r["month"], r["delay"]): r["count"] for r in counted}
    upto = lambda month, most: sum(by_delay.get((month, d), 0) for d in range(most + 1))
    growth = {}
    for d in range(1, longest_delay + 1):
        old_enough = range(first, last - d + 1)
        before = sum(upto(m, d - 1) for m in old_enough)
        growth[d] = sum(upto(m, d) for m in old_enough) / before if before else 1.0
    rows = []
    for month in range(first, last + 1):
        known = min(longest_delay, last - month)
        registered = upto(month, known)
        expected = float(registered)
        for d in range(last - month + 1, longest_delay + 1):
            expected *= growth[d]
        rows.append((dt.date(month // 12, month % 12 + 1, 1), registered, expected, registered / expected if expected else None))
    return feeds.sparkSession.createDataFrame(rows, columns)
