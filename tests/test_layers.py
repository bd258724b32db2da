"""Raw append checks, stamping, batch unions, seeds and layer materialisation."""

import datetime as dt
import os

import pytest

from venuelens.plans import jobs, layers
from venuelens.sources import sinks
from venuelens.sources.tables import read_seed_csv, read_table


def test_seed_csv(spark, tmp_path_factory):
    # A made-up crosswalk file for the test.
    folder = tmp_path_factory.mktemp("seeds")
    path = folder / "city_aliases.csv"
    path.write_text("raw_city,canonical_city\nW Halloway,West Halloway\n")
    rows = read_seed_csv(spark, str(path), "city_aliases").collect()
    assert [tuple(r) for r in rows] == [("W Halloway", "West Halloway")]


def test_materialize_layers(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_listings")
    aliases = read_table(spark, sf_small, "city_aliases")
    out = layers.materialize_layers(raw, aliases, sinks.new_run_dir(spark, "test-layers"), view_prefix="t_")
    assert spark.table("t_stg_listings").count() == jobs.stage_listings(spark, sf_small).count()
    assert spark.table("t_int_listings_city_mapped").columns[-1] == "city"
    assert out.dim.count() == jobs.dimension(spark, sf_small).count()
    assert out.hours.count() == jobs.hours(spark, sf_small).count()
