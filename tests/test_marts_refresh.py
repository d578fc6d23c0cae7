"""Marts that follow each monthly merge, against marts rebuilt from the merged raw table."""

from __future__ import annotations

import pytest
from pyspark.testing import assertDataFrameEqual

from parcelflow import jobs
from parcelflow.plans import loads, marts, models
from parcelflow.sources.tables import DIM_DATE, DIM_PROPERTY, FACT, RAW


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_followed_marts_equal_rebuilt_ones(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    wh = jobs.seeded_warehouse(spark, d)
    marts.build_marts(wh)
    loads.monthly_backlog(wh, jobs.read_table(spark, d, "landed_files"), jobs.read_table(spark, d, "change_feed"), jobs.CLOCK, follow_marts=True)
    rebuilt = models.star_schema(wh.read(RAW))
    for table, name in ((DIM_PROPERTY, "dim_property"), (DIM_DATE, "dim_date"), (FACT, "fact")):
        assertDataFrameEqual(wh.read(table), rebuilt[name])
    # Facts of sales that no file names are written once, for all versions.
    followed = [r["folders"] for r in spark.read.parquet(wh._versions(FACT)).orderBy("seq").collect()][1:]
    assert len(followed) > 1 and len({folders[0] for folders in followed}) == 1
