"""Duplicate venues, the refresh that sets rows aside, and search alerts."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from venuelens.functions.geo import EARTH_RADIUS_M
from venuelens.operators import venues
from venuelens.plans import quarantine, refresh
from venuelens.schemas import CITY_ALIASES, RAW

NOON = dt.datetime(2026, 1, 1, 12)
OPEN = {"day": 0, "start": "0900", "end": "1700", "is_overnight": False}
SOUND = dict(name="Cafe", rating=4.0, review_count=10, is_closed=False, city="Port Ellery", ingestion_timestamp=NOON, ingest_seq=1, transactions=[], categories="[]")


def _raw(spark, *rows):
    return spark.createDataFrame([tuple((SOUND | r).get(f.name) for f in RAW.fields) for r in rows], RAW)


def _hours(*periods):
    return json.dumps([{"open": list(periods), "hours_type": "REGULAR"}])


def _distance(a, b):
    (p, l), (q, m) = ([math.radians(v) for v in x] for x in (a, b))
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def test_venues_match_a_comparison_of_all_pairs(spark):
    step = 150 / 111_195  # degrees of latitude in 150 m
    rows = [(f"c{i:02}", "  Golden  WOK " if i % 2 else "golden wok", 10 + i * step, 179.9999 if i % 3 else -179.9999) for i in range(12)]
    rows += [(f"g{i:03}", "Noodle Bar", 60 + (i * 37 % 101) / 9000, 5 + (i * 53 % 97) / 4000) for i in range(120)]
    rows += [("alone", "Golden Wok", 11.0, 0.0), ("other", "Gölden Wok", 10.0, 179.9999), ("e1", " ", 1.0, 1.0), ("e2", " ", 1.0, 1.0), ("n1", None, 1.0, 1.0), ("n2", "golden wok", None, 179.9)]
    dim = spark.createDataFrame(rows + rows[:1], "id string, name string, latitude double, longitude double")
    usable = {r[0]: (" ".join((r[1] or "").lower().split()), r[2:]) for r in rows if r[2] is not None and (r[1] or "").strip()}
    root = {i: i for i in usable}
    changed = True
    while changed:
        changed = False
        for a, (name, at) in usable.items():
            for b, (other, there) in usable.items():
                if name == other and root[b] > root[a] and _distance(at, there) <= 200:
                    root[b], changed = root[a], True
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    want = {i: (r, sizes[r]) for i, r in root.items() if sizes[r] > 1}
    got = venues.duplicate_venues(dim).collect()
    assert len(got) == len(want) and {r.id: (r.venue_id, r.listings) for r in got} == want
    assert want["c11"] == ("c00", 12)


def test_neighbouring_cubes_meet_inside_tiles(spark):
    """All neighbours are found, and no cube is sent on for each place around it."""
    rng = np.random.default_rng(5)
    spots = spark.createDataFrame(pd.DataFrame({"latitude": 35.5 + rng.random(3000) / 20, "longitude": -119.5 + rng.random(3000) / 20}))
    cubes = spots.select(F.lit("same").alias("name"), *venues._cube(200.0)).distinct().withColumn("least", F.concat_ws(" ", "x", "y", "z")).localCheckpoint()
    at = np.array([(r.x, r.y, r.z) for r in cubes.collect()])
    a, b = np.nonzero((np.abs(at[:, None] - at).max(axis=2) <= 2) & np.triu(np.ones((len(at), len(at)), bool), 1))
    got = [frozenset([r.least, r.least2]) for r in venues._neighbours(cubes).collect()]
    assert len(got) == len(a) and set(got) == {frozenset(" ".join(map(str, at[i])) for i in pair) for pair in zip(a, b)}
    assert venues._in_tiles(cubes).count() < 3 * len(at)


def test_sound_listings_are_published_and_others_held_back(spark, tmp_path):
    raw = _raw(
        spark,
        {"id": "good", "business_hours": _hours(OPEN, OPEN)},
        {"id": "older"}, {"id": "older", "rating": 7.5, "ingest_seq": 2, "is_closed": True},
        {"id": "unrated", "rating": None, "city": None},
        {"id": "day", "business_hours": _hours(OPEN, {**OPEN, "day": 7})},
        {"id": "time", "business_hours": _hours({"day": 1, "start": "0900"})},
        {"id": "twice", "city": "Pt Ellery"},
        {"id": "same", "city": "W Halloway"},
        {"id": "closed", "is_closed": True},
    )
    aliases = spark.createDataFrame([("Pt Ellery", "Port Ellery"), ("Pt Ellery", "Ellery"), ("W Halloway", "West Halloway"), ("W Halloway", "West Halloway")], CITY_ALIASES)
    got = {r.id: (r.published, r.reasons, r.hours_rows) for r in quarantine.quarantine_refresh(spark, raw, aliases, str(tmp_path)).collect()}
    assert got == {
        "good": (True, [], 2), "older": (True, [], 0), "same": (True, [], 0),
        "unrated": (False, ["null_rating", "null_popularity_score", "null_city"], 0),
        "day": (False, ["bad_hours"], 0), "time": (False, ["bad_hours"], 0), "twice": (False, ["repeated_id"], 0),
    }
    assert sorted(r.id for r in refresh.read_published(spark, str(tmp_path), "dim_listings").collect()) == ["good", "older", "same"]
    assert refresh.read_published(spark, str(tmp_path), "fct_hours").count() == 2
    (aside,) = (tmp_path / "quarantine").iterdir()
    assert [r.rating for r in spark.read.parquet(str(aside / "raw_listings")).collect()] == [7.5]
