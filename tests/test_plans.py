"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

from parcelflow import jobs
from parcelflow.operators import merge
from parcelflow.plans import models


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_stay_in_the_jvm(spark, sf):
    raw = jobs.read_table(spark, sf, "price_paid")
    for name, df in models.star_schema(raw).items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_fact_build_needs_no_join_or_shuffle(spark, sf):
    plan = _plan(models.fact_transactions(models.enrich_transactions(models.clean_transactions(jobs.read_table(spark, sf, "price_paid")))))
    assert "Join" not in plan and "Exchange" not in plan


def test_null_safe_lookup_is_an_equi_join(spark, sf):
    enriched = jobs.enrich_transactions(spark, sf)
    plan = _plan(models.fact_transactions(enriched, models.dim_property(enriched)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_narrow_job_reads_only_its_columns(spark, sf):
    df = jobs.check_positive_price(spark, sf)
    df.collect()
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line][0]
    assert "transaction_id" in scan and "price" in scan and "postcode" not in scan and "street" not in scan


def test_merge_never_joins_all_target_keys(spark, sf):
    raw = jobs.read_table(spark, sf, "price_paid")
    feed = merge.select_feed_file(jobs.read_table(spark, sf, "change_feed"))
    plan = _plan(merge.merge_add(raw, feed, jobs.CLOCK))
    assert "LeftSemi" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
