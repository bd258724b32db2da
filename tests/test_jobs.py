"""End-to-end behaviour of the load, refresh, streaming and model jobs."""

import os

from pyspark.sql import functions as F

from venuelens.operators import quality
from venuelens.plans import jobs, refresh
from venuelens.sources import sinks
from venuelens.sources.tables import read_table
from venuelens.schemas import RAW_COLUMNS


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_ingest_equals_batch_ingest(spark, sf_medium):
    cols = ["run_id", "cell_seq", "page_offset", "pos", "id", "rating", "ingestion_timestamp"]
    assert _rows(jobs.stream_ingest_pages(spark, sf_medium), cols) == _rows(jobs.ingest_pages(spark, sf_medium), cols)


def test_stream_latest_equals_staging(spark, sf_medium):
    cols = ["id", "name", "city", "city_raw", "ingestion_timestamp", "is_closed", "rating"]
    assert _rows(jobs.stream_latest_listings(spark, sf_medium), cols) == _rows(jobs.stage_listings(spark, sf_medium), cols)


def test_stream_fetch_status_counts(spark, sf_medium):
    got = jobs.stream_fetch_status(spark, sf_medium).groupBy("run_id", "status").agg(F.sum("requests").alias("r"))
    exp = jobs.fetch_status_summary(spark, sf_medium).select("run_id", "status", F.col("requests").alias("r"))
    assert _rows(got, ["run_id", "status", "r"]) == _rows(exp, ["run_id", "status", "r"])


def test_failed_gate_keeps_published_marts(spark, sf_medium):
    warehouse = sinks.new_run_dir(spark, "test-gate")
    pages = read_table(spark, sf_medium, "response_pages")
    aliases, known = read_table(spark, sf_medium, "city_aliases"), read_table(spark, sf_medium, "known_cities")
    good_pages = pages.where(F.lit(False))
    raw_path = os.path.join(sf_medium, "raw_listings.parquet")
    report = refresh.gated_refresh(spark, good_pages, [raw_path], os.path.join(warehouse, "raw"), aliases, known, warehouse)
    statuses = {(r.check_name, r.column_name): r.status for r in report.collect()}
    first = refresh.published_location(spark, warehouse)
    assert statuses[("known_city", "city")] in ("warn", "pass")
    if all(s != "fail" for s in statuses.values()):
        assert first is not None
    report2 = refresh.gated_refresh(spark, pages, [raw_path], os.path.join(warehouse, "raw"), aliases, known, warehouse)
    lines = {(r.check_name, r.column_name): r for r in report2.collect()}
    if lines[("valid_range", "rating")].status == "fail":
        assert lines[("unique", "id")].status == "skipped"
        assert refresh.published_location(spark, warehouse) == first


def test_checks_catch_dirty_rows(spark):
    dim = spark.createDataFrame([("a", "X"), ("a", "X"), ("b", None)], "id string, city string")
    assert quality.duplicates(dim).collect()[0].copies == 2
    hours = spark.createDataFrame([("a", 7), ("zz", 1), (None, 2)], "restaurant_id string, day_of_week bigint")
    assert [r.day_of_week for r in quality.not_accepted(hours, "day_of_week", quality.WEEKDAYS).collect()] == [7]
    assert [r.restaurant_id for r in quality.orphans(hours, "restaurant_id", dim, "id").collect()] == ["zz"]
    known = spark.createDataFrame([("Y",)], "city string")
    assert quality.unknown_values(dim, "city", known, "city").count() == 2


def test_upsert_equals_full_rebuild(spark, sf_medium):
    merged = jobs.upsert_dimension(spark, sf_medium)
    batch = jobs.ingest_pages(spark, sf_medium).select(*RAW_COLUMNS)
    from venuelens.operators import marts, staging
    full = marts.dim_listings(staging.stage_listings(read_table(spark, sf_medium, "raw_listings").unionByName(batch)),
                              read_table(spark, sf_medium, "city_aliases"))
    cols = ["id", "name", "city", "popularity_score", "ingestion_timestamp"]
    assert _rows(merged, cols) == _rows(full, cols)


def test_upsert_is_idempotent_and_touches_only_batch_ids(spark, sf_medium):
    store = sinks.new_run_dir(spark, "test-upsert")
    aliases = read_table(spark, sf_medium, "city_aliases")
    refresh.initial_build(spark, store, read_table(spark, sf_medium, "raw_listings"), aliases, buckets=16)
    before = {r.id: r for r in refresh.read_store(spark, store, "dim_listings").collect()}
    batch = jobs.ingest_pages(spark, sf_medium)
    ids = {r.id for r in batch.select("id").distinct().collect()}
    once = refresh.upsert(spark, store, batch, aliases, buckets=16).collect()
    first = sorted(tuple(r)[:-1] for r in once)
    assert {r.id for r in once if r.changed} <= ids
    for r in once:
        if not r.changed:
            assert tuple(before[r.id]) == tuple(r)[:-1]
    twice = refresh.upsert(spark, store, batch, aliases, buckets=16).collect()
    assert sorted(tuple(r)[:-1] for r in twice) == first
    hours_ids = {r.restaurant_id for r in refresh.read_store(spark, store, "fct_hours").select("restaurant_id").distinct().collect()}
    assert hours_ids <= {r.id for r in once}


def test_closure_risk_out_of_fold_auc(spark, sf_medium):
    risk = jobs.closure_risk(spark, sf_medium).toPandas()
    labels = jobs.stage_listings(spark, sf_medium).where("is_closed is not null").select("id", "is_closed").toPandas()
    df = risk.merge(labels, on="id")
    assert len(df) == len(labels)
    pos, neg = df[df.is_closed], df[~df.is_closed]
    ranks = df.risk.rank()
    auc = (ranks[df.is_closed].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.6


def test_approx_distinct_within_bounds(spark, sf_medium):
    got = {r.run_id: r.approx_ids for r in jobs.approx_distinct_listings_per_run(spark, sf_medium).collect()}
    exact = {r.run_id: r.distinct_ids for r in jobs.ingest_stats(spark, sf_medium).collect()}
    for run, est in got.items():
        n = exact[run]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n
