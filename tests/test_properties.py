"""Properties of staging and search that must hold on any data."""

from pyspark.sql import functions as F

from venuelens.functions.cities import clean_city
from venuelens.operators import search, staging
from venuelens.plans import jobs
from venuelens.sources.tables import read_table

COLS = ["id", "name", "city", "city_raw", "ingestion_timestamp", "is_closed"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_staging_ignores_partitioning(spark, sf_medium):
    raw = read_table(spark, sf_medium, "raw_listings")
    assert _rows(staging.stage_listings(raw.repartition(7, "ingest_seq"))) == _rows(staging.stage_listings(raw))


def test_staging_is_idempotent_on_its_winners(spark, sf_medium):
    raw = read_table(spark, sf_medium, "raw_listings")
    once = staging.latest_per_key(staging.drop_null_keys(raw))
    twice = staging.latest_per_key(once)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_adding_a_facet_never_adds_rows(spark, sf_medium):
    dim, fct = jobs.marts_once(spark, sf_medium)
    cities = ["Port Ellery", "West Halloway", "Quarry Row"]
    wide = {r.id for r in search.filter_cities(dim, cities).select("id").collect()}
    narrower = {r.id for r in search.filter_categories(search.filter_cities(dim, cities), ["Thai"]).select("id").collect()}
    narrowest = {r.id for r in search.listings_open_at(
        search.filter_categories(search.filter_cities(dim, cities), ["Thai"]), fct, 0, "19:00:00").select("id").collect()}
    assert narrowest <= narrower <= wide
    assert search.filter_cities(dim, []).count() == dim.count()


def test_unicode_white_space_is_stripped(spark):
    df = spark.createDataFrame([(" Larkin ",), ("　port  ellery ca",)], "c string")
    assert [r[0] for r in df.select(clean_city(F.col("c"))).collect()] == ["Larkin", "Port Ellery"]
