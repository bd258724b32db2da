"""Crowded places: results equal a comparison of all pairs, and tiles hand on
few rows, however many listings lie inside however many discs."""

import numpy as np
import pandas as pd
import pytest

from venuelens.functions.strips import distance_m
from venuelens.operators import choices, coverage, geo

LISTINGS, ANCHORS = 1500, 200


@pytest.fixture(scope="module")
def crowd(spark):
    """Made-up listings and anchors within a few streets, some at the same spot."""
    rng = np.random.default_rng(3)
    at = lambda n: (35.5 + rng.normal(0, 0.01, n).round(4), -119.5 + rng.normal(0, 0.01, n).round(4))
    (lat, lng), (a_lat, a_lng) = at(LISTINGS), at(ANCHORS)
    lat[0] = 35.9
    listings = pd.DataFrame({"id": [f"v{i:04d}" for i in range(LISTINGS)], "latitude": lat, "longitude": lng, "rating": rng.integers(2, 10, LISTINGS) / 2, "review_count": rng.integers(0, 300, LISTINGS)})
    anchors = pd.DataFrame({"anchor_id": np.arange(ANCHORS), "latitude": a_lat, "longitude": a_lng, "radius_m": rng.choice([0, 400, 1500, 3000], ANCHORS).astype("int32")})
    apart = distance_m(a_lat[:, None], a_lng[:, None], lat, lng)
    return listings, anchors, apart, spark.createDataFrame(listings), spark.createDataFrame(anchors)


@pytest.fixture
def handed(monkeypatch):
    """Numbers of rows that tasks have handed on from tiles."""
    rows, meet = [], geo._cogrouped

    def counted(*args):
        out = meet(*args)
        rows.append(out.count())
        return out

    monkeypatch.setattr(geo, "_cogrouped", counted)
    return rows


def test_listings_per_cell(crowd, handed):
    _, anchors, apart, listings, cells = crowd
    got = {r.cell_seq: r.listings for r in geo.listings_per_cell(cells.withColumnRenamed("anchor_id", "cell_seq"), listings).collect()}
    assert got == dict(enumerate((apart <= anchors["radius_m"].to_numpy()[:, None]).sum(axis=1)))
    assert max(handed) <= 4 * ANCHORS


def test_nearest_listings(crowd, handed):
    _, _, apart, points, anchors = crowd
    rows = geo.nearest_listings(anchors, points, 3).collect()
    assert len({(r.anchor_id, r.id) for r in rows}) == 3 * ANCHORS
    got = {(r.anchor_id, r["rank"]): (round(r.distance_m, 5), round(apart[r.anchor_id, int(r.id[1:])], 5)) for r in rows}
    assert got == {(a, n + 1): (round(d, 5),) * 2 for a in range(ANCHORS) for n, d in enumerate(np.sort(apart[a])[:3])}
    assert max(handed) < 200 * ANCHORS


def test_uncovered_listings(crowd, handed):
    listings, anchors, apart, points, cells = crowd
    got = {r.id for r in geo.uncovered_listings(cells.withColumnRenamed("anchor_id", "cell_seq"), points).collect()}
    outside = (apart > anchors["radius_m"].to_numpy()[:, None]).all(axis=0)
    assert got == set(listings["id"][outside]) and got and handed[0] == len(got)


def test_overlapping_cell_groups(crowd, handed):
    _, anchors, _, _, cells = crowd
    got = {r.cell_seq: r.group_id for r in geo.overlapping_cell_groups(cells.withColumnRenamed("anchor_id", "cell_seq")).collect()}
    lat, lng, r = (anchors[c].to_numpy(float) for c in ("latitude", "longitude", "radius_m"))
    linked = (distance_m(lat[:, None], lng[:, None], lat, lng) < r[:, None] + r) | np.eye(ANCHORS, dtype=bool)
    group = np.arange(ANCHORS)
    for _ in range(ANCHORS):
        group = np.where(linked, group, ANCHORS).min(axis=1)
    assert got == dict(enumerate(group)) and max(handed) <= 4 * ANCHORS


def test_best_choices_nearby(crowd, handed):
    listings, anchors, apart, points, places = crowd
    got = {(r.anchor_id, r.id) for r in choices.best_choices_nearby(places, points).collect()}
    expected, (stars, reviews) = set(), (listings[c].to_numpy() for c in ("rating", "review_count"))
    for a, radius in enumerate(anchors["radius_m"]):
        near = np.flatnonzero(apart[a] <= radius)
        s, n, d = stars[near], reviews[near], apart[a][near]
        as_good = (s[:, None] >= s) & (n[:, None] >= n) & (d[:, None] <= d)
        better = (s[:, None] > s) | (n[:, None] > n) | (d[:, None] < d)
        expected |= {(a, listings["id"][i]) for i in near[~(as_good & better).any(axis=0)]}
    assert got == expected and max(handed) < 100 * ANCHORS


def test_seen_listings_count_once_whatever_their_places(spark, handed):
    """Payloads place one listing a little or far apart; it counts once in a cell."""
    cells = spark.createDataFrame([(1, 35.5, -119.5, 1000), (2, 35.6, -119.5, 1000)], "cell_seq long, latitude double, longitude double, radius_m int")
    edge = 35.5 + 1000 / geo.M_PER_DEG
    rows = [(1, 1, "near", edge - 1e-5, -119.5), (1, 2, "near", edge + 1e-5, -119.5), (1, 1, "moved", 35.5, -119.5), (1, 1, "moved", 35.6, -119.5), (1, 1, "moved", 35.5, -119.501), (1, 1, "out", edge + 1e-5, -119.5)]
    got = coverage.unseen_listings_per_cell(cells, spark.createDataFrame(rows, "run_id long, cell_seq long, id string, latitude double, longitude double"))
    assert {tuple(r)[:4] for r in got.collect()} == {(1, 2, 1, 1), (2, 1, 1, 0)} and handed


def test_a_disc_touches_few_tiles_at_any_latitude(spark):
    """Made-up places from the equator to the pole, on both sides of the 180 degree line."""
    rng = np.random.default_rng(5)
    lat, lng = np.concatenate([np.linspace(-89.99, 89.99, 400), rng.uniform(89.8, 90, 200)]), np.concatenate([np.tile([-179.999, 179.999, 10, 10.01], 100), rng.uniform(-180, 180, 200)])
    points = pd.DataFrame({"id": np.arange(600), "latitude": lat, "longitude": lng})
    discs = pd.DataFrame({"cell_seq": np.arange(600), "latitude": lat[::-1] + 0.001 * (lat[::-1] < 0), "longitude": lng[::-1], "radius_m": np.tile([500, 3000], 300)})
    given = spark.createDataFrame(points), spark.createDataFrame(discs)
    reached = geo._tiled(*given, "cell_seq", "radius_m")[1]
    assert reached.where("abs(d_lat) < 89").groupBy("cell_seq").count().where("count > 6").isEmpty()
    apart = distance_m(*(discs[c].to_numpy()[:, None] for c in ("latitude", "longitude")), lat, lng)
    inside = zip(*np.nonzero(apart <= discs["radius_m"].to_numpy()[:, None]))
    assert sorted((r.cell_seq, r.id) for r in geo.discs_covering(*given, "cell_seq").collect()) == sorted(inside)
