"""Building and publishing the star schema in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.operators.profile import row_counts
from parcelflow.plans import models
from parcelflow.session import stored
from parcelflow.sources.tables import DIM_DATE, DIM_PROPERTY, ENRICHED_VIEW, FACT, RAW, STAGING_VIEW, Warehouse


def build_marts(wh: Warehouse, raw_table: str = RAW) -> DataFrame:
    """Rebuild the marts from the raw table; return (mart, row_count) of what was written.

    Staging and enriched data are published as views, not stored. Each mart is
    written as a new table version that fully replaces the previous one. The fact
    derives its property key from the address (the dimension is built from the same
    sales), so the three marts are three independent scans of raw, with no join.
    """
    m = models.star_schema(wh.read(raw_table))
    wh.publish_view(STAGING_VIEW, m["stg"])
    wh.publish_view(ENRICHED_VIEW, m["int"])
    written = {
        "dim_property": wh.write(DIM_PROPERTY, m["dim_property"]),
        "dim_date": wh.write(DIM_DATE, m["dim_date"]),
        "fact_property_transactions": wh.write(FACT, m["fact"]),
    }
    return row_counts(written).withColumnRenamed("object_name", "mart")


class FollowedMarts:
    """Marts brought up to date after each monthly merge of a run, as a rebuild would leave them.

    What no file of the run can alter is written once: the facts of sales that none names,
    and the dimension's rows of addresses at which no named sale was or will be. Every
    version of a mart holds these and, beside them, the other rows, worked out anew. The
    calendar follows the first and last date, so it can shrink too.
    """

    def __init__(self, wh: Warehouse, others: DataFrame, facts: DataFrame, named: DataFrame):
        """``others`` and their ``facts`` are never named; ``named`` holds all that the named sales are or can become."""
        self.wh = wh
        address = F.xxhash64(*S.ADDRESS, *[F.col(c).isNull() for c in S.ADDRESS]).alias("_address")
        touched = stored(_enrich(named).select(address).distinct(), "touched-addresses")
        at = lambda df, how: df.withColumn("_address", address).join(touched, "_address", how).drop("_address")
        self.facts = wh.put(FACT, facts)
        self.properties = wh.put(DIM_PROPERTY, at(wh.read(DIM_PROPERTY), "left_anti"))
        self.latest = stored(models.latest_sales(at(_enrich(others), "left_semi")), "latest-sales")
        ends = models.date_bounds(wh.spark.read.parquet(self.facts))
        self.dates = stored(ends.select(F.explode(F.array("min_date", "max_date")).alias("date_of_transfer")), "dates")

    def follow(self, sales: DataFrame) -> None:
        """Write the marts with the named sales as they are now."""
        enriched = _enrich(sales)
        self.wh.write(FACT, models.fact_transactions(enriched), beside=self.facts)
        self.wh.write(DIM_PROPERTY, models.dim_property(self.latest.unionByName(enriched.select(*self.latest.columns))), beside=self.properties)
        self.wh.write(DIM_DATE, models.dim_date(self.dates.unionByName(enriched.select("date_of_transfer"))))


def _enrich(raw: DataFrame) -> DataFrame:
    return models.enrich_transactions(models.clean_transactions(raw))
