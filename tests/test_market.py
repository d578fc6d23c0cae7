"""Market figures against reference SQL."""

from __future__ import annotations

import pytest

from parcelflow import jobs
from parcelflow.plans import market_sql
from tests.compare import assert_same, duck

CASES = {
    "sales_cube": (jobs.sales_cube, market_sql.SALES_CUBE_SQL),
    "bulk_sales": (jobs.bulk_sales, market_sql.BULK_SALES_SQL),
    "market_at_sale": (jobs.market_at_sale, market_sql.MARKET_AT_SALE_SQL),
    "comparable_sales": (jobs.comparable_sales, market_sql.COMPARABLE_SALES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_equal_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_homes_sold_are_close_and_small_numbers_exact(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {r[:2]: r[2:] for r in duck(d).execute(market_sql.HOMES_SOLD_SQL).fetchall()}
    found = {(r[0], r[1]): (r[2], r[3]) for r in jobs.period_sketches(spark, d).collect()}
    assert found.keys() == exact.keys()
    for key, (sales, homes) in exact.items():
        assert found[key][0] == sales
        assert abs(found[key][1] - homes) <= (0 if homes < 100 else 0.05 * homes)


def test_cube_shuffles_no_home_for_every_total(spark, sf):
    plan = jobs.sales_cube(spark, sf)._jdf.queryExecution().executedPlan().toString()
    by_total = [line for line in plan.splitlines() if "hashpartitioning(total#" in line]
    assert by_total and not any("postcode#" in line for line in by_total)
