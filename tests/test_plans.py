"""Physical-plan properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from venuelens.plans import jobs
from venuelens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_row_uses_partial_group_limit(spark, sf_small):
    plan = _plan(jobs.stage_listings(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_crosswalk_join_is_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in _plan(jobs.dimension(spark, sf_small))


def test_core_chain_stays_in_the_jvm(spark, sf_small):
    for df in (jobs.dimension(spark, sf_small), jobs.hours(spark, sf_small), jobs.search_listings(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_listings")
    df = raw.where(F.col("rating") > 4).select("id", "rating")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(rating), GreaterThan(rating,4.0)]" in plan
    assert "ReadSchema: struct<id:string,rating:double>" in plan


@pytest.mark.parametrize("name", [
    "batch_saved_searches", "saved_search_counts", "listings_per_cell", "uncovered_listings",
    "overlapping_cell_groups", "dimension_by_quarter", "category_pairs", "open_listings_by_hour",
    "match_vs_total", "stale_listings",
])
def test_no_cross_products(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
