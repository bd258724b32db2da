"""Search drift, cell plans, schedules, comparisons of quarters and sweeps, on
small rows with known answers and against brute force."""

import datetime as dt
import itertools
import json
import math
import os
import random

import numpy as np
import pandas as pd
import pytest

from venuelens.operators import cellplan, choices, coverage, geo, quarters, schedule
from venuelens.plans import refresh, sweep
from venuelens.schemas import RAW, TABLE_SCHEMAS
from venuelens.sources import sinks
from venuelens.streaming import lost

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def sightings(spark, rows):
    """Raw rows from dicts; what a row leaves out is NULL."""
    names = RAW.fieldNames()
    full = [{"transactions": [], "ingest_seq": i, "is_closed": False, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], RAW)


def metres(a, b):
    (p, q), (r, s) = np.radians(a), np.radians(b)
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_density_plan_matches_recursive_splits(spark):
    rng = random.Random(1)
    points = [(60 + rng.gauss(0, 0.02), 179.99 + rng.gauss(0, 0.02)) for _ in range(60)] + [(60.001, 179.5)] * 7 + [(10.0, 10.0), (-89.0, 0.0)]
    points = [(a, b if b < 180 else b - 360) for a, b in points]

    def plan(depth, x, y):
        h, w = 180 / 2**depth, 360 / 2**depth
        inside = [p for p in points if y * h <= p[0] + 90 < (y + 1) * h and x * w <= p[1] + 180 < (x + 1) * w]
        if not inside:
            return {}
        mid = ((y + 0.5) * h - 90, (x + 0.5) * w - 180)
        radius = math.ceil(max(metres(mid, (y * h - 90, mid[1] + w / 2)), metres(mid, ((y + 1) * h - 90, mid[1] + w / 2))))
        held = sum(metres(mid, p) <= radius for p in points)
        if radius > 100 and (radius > 40_000 or held > 5):
            return {k: v for a, b in itertools.product((0, 1), repeat=2) for k, v in plan(depth + 1, 2 * x + a, 2 * y + b).items()}
        return {(depth, x, y): (radius, held)}

    rows = [(str(i), *p) for i, p in enumerate(points)] + [("off", 90.0, 0.0), ("none", None, 1.0), ("nan", float("nan"), 1.0)]
    got = cellplan.density_cell_plan(spark.createDataFrame(rows, "id string, latitude double, longitude double"), most=5).collect()
    assert {(r.depth, r.x, r.y): (r.radius_m, r.listings) for r in got} == plan(0, 0, 0)
    assert not cellplan.density_cell_plan(spark.createDataFrame([], "id string, latitude double, longitude double")).collect()


def test_schedule_joins_periods_around_the_week(spark):
    rows = [
        ("join", 6, "20:00:00", "02:00:00", True), ("join", 0, "02:00:00", "03:00:00", False), ("join", 2, "10:00:00", "11:00:00", None),
        ("join", 2, "10:30:00", "10:45:00", False), ("never", 1, "12:00:00", "12:00:00", False), ("once", 3, "00:00:00", "00:00:00", True),
        *(("always", d, "00:00:00", "00:00:00", True) for d in range(7)), *(("twice", 6, a, "00:00:00", True) for a in ("22:00:00", "23:00:00")),
    ]
    hours = spark.createDataFrame(rows, "restaurant_id string, day_of_week long, start_time string, end_time string, is_overnight boolean")
    got = sorted(tuple(r) for r in schedule.weekly_schedule(hours).collect())
    assert got == [
        ("always", 0, 10080, 0), ("join", 3480, 60, 6300), ("join", 9840, 420, 3300), ("once", 4320, 1440, 8640), ("twice", 9960, 120, 9960),
    ]


def test_unbeaten_matches_all_pairs():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({
        "anchor_id": 1, "id": [str(i) for i in range(400)], "rating": rng.integers(0, 6, 400) / 2,
        "review_count": rng.integers(0, 12, 400), "distance_m": rng.integers(0, 12, 400).astype(float),
    })
    v = rows[["rating", "review_count"]].assign(near=-rows["distance_m"]).to_numpy()
    beaten = [any((v >= x).all(1) & (v > x).any(1)) for x in v]
    assert sorted(choices.unbeaten(rows)["id"]) == sorted(rows["id"][~np.array(beaten)])


def test_unseen_listings_by_hand(spark):
    cells = spark.createDataFrame([(1, 0.0, 0.0, 500), (2, 0.0, 1.0, 500)], "cell_seq long, latitude double, longitude double, radius_m int")
    payloads = [(1, 1, "a", 0.0, 0.0), (1, 1, "a", 0.0, 0.0), (1, 9, "b", 0.001, 0.0), (2, 9, "b", None, None), (1, 1, "c", 0.0, 0.001), (1, 1, None, 0.0, 0.0), (1, 1, "A", 0.0, 0.0)]
    got = coverage.unseen_listings_per_cell(cells, spark.createDataFrame(payloads, "run_id long, cell_seq long, id string, latitude double, longitude double"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 4, 3, 1, 1.5), (2, 0, 0, 0, 0.0)]


def test_cells_overlap_across_the_date_line(spark):
    cells = spark.createDataFrame([(1, 0.0, 179.995, 800), (2, 0.0, -179.995, 500), (3, 0.0, 0.0, 500)], "cell_seq long, latitude double, longitude double, radius_m int")
    got = geo.overlapping_cell_groups(cells).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


def test_quarters_match_exact_figures(spark):
    rng = np.random.default_rng(7)
    rows = [{"id": f"x{rng.integers(400 * q, 400 * q + 900)}", "ingestion_timestamp": day(92 * q), "rating": float(rng.normal(q / 4, 1)), "latitude": float("nan")} for q in range(3) for _ in range(1500)]
    rows += [{"id": "x1", "ingestion_timestamp": day(5), "longitude": 1.0}, {"id": "x1", "ingestion_timestamp": day(200), "longitude": 2.0}, {"id": "late"}]
    raw = sightings(spark, rows)
    ids = {q: {r["id"] for r in rows if r.get("ingestion_timestamp") and (r["ingestion_timestamp"].month - 1) // 3 == q} for q in range(3)}
    got = {(r.earlier, r.later): (r.shared, r.lost, r.gained) for r in quarters.quarter_overlap(quarters.quarter_sketches(raw)).collect()}
    assert got == {(f"2025Q{a + 1}", f"2025Q{b + 1}"): (len(ids[a] & ids[b]), len(ids[a] - ids[b]), len(ids[b] - ids[a])) for a in range(3) for b in range(a + 1, 3)}
    shifts = {(r.column_name, r.quarter): (r.previous_quarter, r.row_count, r["shift"]) for r in quarters.value_shifts(raw).collect()}
    assert shifts[("longitude", "2025Q3")] == ("2025Q1", 1, 1.0) and len(shifts) == 3
    for q in (1, 2):
        a, b = (np.sort([r["rating"] for r in rows[1500 * k : 1500 * k + 1500]]) for k in (q - 1, q))
        every = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, every, "right") - np.searchsorted(b, every, "right")).max() / 1500
        assert shifts[("rating", f"2025Q{q + 1}")][:2] == (f"2025Q{q}", 1500) and abs(shifts[("rating", f"2025Q{q + 1}")][2] - exact) < 0.005


def test_lost_listings_are_corrected_by_late_rows(spark):
    run = sinks.new_run_dir(spark, "test-lost")
    folder, store, checkpoint = (os.path.join(run, n) for n in ("in", "store", "checkpoint"))

    def arrive(name, rows):
        sightings(spark, [{"id": i, "ingestion_timestamp": None if d is None else day(d)} for i, d in rows]).coalesce(1).write.parquet(os.path.join(folder, name))
        got = lost.stream_lost_listings(spark, folder, "*.parquet", store, checkpoint, max_files=1)
        first = lambda t: None if t is None else round((t - day(0).replace(tzinfo=None)).total_seconds() / 86_400)
        return sorted((r.id, first(r.last_seen), first(r.returned_at)) for r in got.collect())

    assert arrive("one", [("a", 0), ("b", 0), ("b", None), ("c", 150)]) == []
    assert arrive("two", [("a", 401), ("a", 401), ("c", 350)]) == [("a", 0, 401), ("b", 0, None)]
    assert arrive("three", [("a", 200), ("B", 390)]) == [("a", 200, 401), ("b", 0, None)]
    assert arrive("four", [("a", 300), ("b", 380)]) == [("b", 0, 380)]


def test_sweep_withholds_faulty_marts_and_refuses_bad_replies(spark, sf_small):
    cells = spark.createDataFrame([(4, 0.0, 0.0, 500), (5, 0.0, 0.1, 500)], "cell_seq long, latitude double, longitude double, radius_m int")
    # Made-up replies of a service with one page for each cell.
    listing = lambda i, **more: {"id": i, "name": i, "rating": 4.0, "review_count": 9, "is_closed": False, "location": {"city": "Pellham"}, **more}

    def run(replies, history):
        warehouse = sinks.new_run_dir(spark, "test-sweep")
        snapshot = os.path.join(warehouse, "snapshot")
        sightings(spark, history).write.parquet(snapshot)
        lookups = {n: os.path.join(sf_small, f"{n}.parquet") for n in ("city_aliases", "known_cities")}
        page = lambda cell, offset: replies[int(cell["cell_seq"])] if offset == 0 else (404, None)
        got = sweep.quarterly_sweep(spark, cells, page, [snapshot], lookups, warehouse, day(900), pause_s=0.0)
        return {r.id: r.outcome for r in got.collect()}, refresh.published_location(spark, warehouse)

    page = lambda *found: (200, json.dumps({"businesses": found}))
    old = [{"id": i, "rating": 4.0, "review_count": 1, "city": "Pellham", "ingestion_timestamp": day(0)} for i in ("here", "gone", "shut")]
    outcome, published = run({4: page(listing("here"), listing("new")), 5: page(listing("shut", is_closed=True))}, old)
    assert outcome == {"here": "seen", "gone": "unseen", "shut": "left", "new": "entered"} and published
    outcome, published = run({4: page(listing("here", rating=7.0)), 5: (400, "{}")}, old)
    assert outcome == {"here": "seen", "gone": "unseen", "shut": "unseen"} and not published
    for bad in ((503, None), page({"name": "no id"})):
        with pytest.raises(sweep.SweepError):
            run({4: bad, 5: page()}, old)
