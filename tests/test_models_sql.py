"""The star-schema models against their reference SQL."""

from __future__ import annotations

import pytest

from parcelflow import jobs
from parcelflow.plans import models_sql
from tests.compare import assert_same, duck

CASES = {
    "clean_transactions": (jobs.clean_transactions, models_sql.STAGED_SALES_SQL),
    "enrich_transactions": (jobs.enrich_transactions, models_sql.ENRICHED_SALES_SQL),
    "dim_property": (jobs.dim_property, models_sql.PROPERTY_DIMENSION_SQL),
    "dim_date": (jobs.dim_date, models_sql.CALENDAR_DIMENSION_SQL),
    "fact_transactions": (jobs.fact_transactions, models_sql.SALES_FACT_SQL),
    "date_bounds": (jobs.date_bounds, models_sql.SALE_DATE_BOUNDS_SQL),
    "mart_build": (jobs.mart_build, models_sql.MART_SIZES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)
