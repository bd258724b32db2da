"""Skew-safe scans, global ranking and spatial joins against brute force."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from venuelens.functions.geo import haversine_m
from venuelens.functions.ranking import rank_all
from venuelens.operators import geo, history
from venuelens.plans import jobs
from venuelens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.01")


def test_rank_all_is_a_dense_total_order(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), F.col("id").cast("string").alias("k"))
    ranked = rank_all(df, [F.col("g").desc(), F.col("k").asc()], partitions=5).toPandas()
    expected = ranked.sort_values(["g", "k"], ascending=[False, True])["rank"].tolist()
    assert expected == list(range(1, 5001))


def test_late_arrivals_match_brute_force(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_listings")
    got = history.late_arrivals(raw, buckets=8).toPandas()
    pdf = raw.where("id is not null").dropDuplicates(["ingest_seq"]).select("id", "ingest_seq", "ingestion_timestamp").toPandas()
    exp = []
    for _, g in pdf.groupby("id"):
        best = None
        for _, row in g.sort_values("ingest_seq").iterrows():
            ts = row.ingestion_timestamp
            if pd.notna(ts) and best is not None and best > ts:
                exp.append((row.ingest_seq, best))
            if pd.notna(ts) and (best is None or ts > best):
                best = ts
    assert sorted((int(a), pd.Timestamp(b)) for a, b in zip(got.ingest_seq, got.newer_stamp)) == sorted(
        (int(a), pd.Timestamp(b)) for a, b in exp
    )


def test_listing_versions_match_brute_force(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_listings")
    got = history.listing_versions(raw, buckets=8).toPandas()
    pdf = raw.where("id is not null").dropDuplicates(["ingest_seq"]).toPandas()
    pdf["has_ts"] = pdf.ingestion_timestamp.notna()
    expected = []
    for lid, g in pdf.groupby("id"):
        g = g.sort_values(["has_ts", "ingestion_timestamp", "ingest_seq"])
        versions, prev = [], None
        for _, r in g.iterrows():
            cur = tuple(None if pd.isna(r[c]) else r[c] for c in history.TRACKED)
            if prev is None or cur != prev:
                versions.append([lid, len(versions) + 1, r.ingestion_timestamp, 0, cur])
            versions[-1][3] += 1
            prev = cur
        for k, v in enumerate(versions):
            valid_to = versions[k + 1][2] if k + 1 < len(versions) else None
            expected.append((v[0], v[1], _ts(v[2]), _ts(valid_to), v[3]) + v[4])
    cols = ["id", "version", "valid_from", "valid_to", "n_rows"] + history.TRACKED
    got_rows = [tuple(None if (not isinstance(x, str) and pd.isna(x)) else x for x in row) for row in got[cols].itertuples(index=False)]
    got_rows = [r[:2] + (_ts(r[2]), _ts(r[3])) + r[4:] for r in got_rows]
    assert sorted(got_rows, key=repr) == sorted(expected, key=repr)


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v)


def test_dimension_by_quarter_matches_rebuilds(spark, sf_small):
    got = {r.cutoff: r for r in jobs.dimension_by_quarter(spark, sf_small).collect()}
    raw = read_table(spark, sf_small, "raw_listings")
    aliases = read_table(spark, sf_small, "city_aliases")
    prev = set()
    for cut in jobs.QUARTERS:
        sliced = raw.where(F.col("ingestion_timestamp").isNotNull() & (F.col("ingestion_timestamp") < history.utc(cut)))
        ids = {r.id for r in history.dimension_from(sliced, aliases).select("id").distinct().collect()}
        row = got[cut.replace(tzinfo=None)]
        assert (row.active, row.entered, row.departed) == (len(ids), len(ids - prev), len(prev - ids))
        prev = ids


def test_subdivide_and_spacing(spark):
    anchors = spark.createDataFrame([(1, "a", 34.0407, -118.2468, 3000)], "anchor_id bigint, name string, latitude double, longitude double, radius_m int")
    cells = geo.subdivide_cells(anchors).orderBy("cell_seq").collect()
    assert [c.cell_seq for c in cells] == [4, 5, 6, 7] and all(c.radius_m == 1500 for c in cells)
    assert cells[0].latitude > 34.0407 and cells[0].longitude > -118.2468
    spacing = {(r.quadrant_a, r.quadrant_b): r.ratio for r in geo.cell_spacing(geo.subdivide_cells(anchors)).collect()}
    assert len(spacing) == 6 and abs(spacing[(0, 1)] - 1.0) < 0.05


def test_geo_joins_match_brute_force(spark, sf_medium):
    anchors = read_table(spark, sf_medium, "search_anchors")
    cells = geo.subdivide_cells(anchors)
    listings = jobs._located(spark, sf_medium).select("id", "latitude", "longitude")
    dist = listings.join(cells.select(F.col("cell_seq"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"), "radius_m"), how="cross") \
        .withColumn("d", haversine_m(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lng"))).toPandas()
    inside = dist[dist.d <= dist.radius_m].groupby("cell_seq").id.nunique().to_dict()
    per_cell = {r.cell_seq: r.listings for r in geo.listings_per_cell(cells, listings).collect()}
    assert {k: v for k, v in per_cell.items() if v} == inside
    covered = set(dist[dist.d <= dist.radius_m].id)
    nearest = dist.sort_values(["d", "cell_seq"]).groupby("id").first()
    expect = {i: int(nearest.loc[i, "cell_seq"]) for i in set(dist.id) - covered}
    got = {r.id: r.nearest_cell for r in geo.uncovered_listings(cells, listings).collect()}
    assert got == expect


def test_nearest_listings_match_brute_force(spark, sf_small):
    anchors = read_table(spark, sf_small, "search_anchors")
    listings = jobs._located(spark, sf_small).select("id", "latitude", "longitude")
    got = {(r.anchor_id, r.rank): r.id for r in geo.nearest_listings(anchors, listings, 10).collect()}
    pairs = anchors.select("anchor_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng")).join(listings, how="cross")
    pdf = pairs.withColumn("d", haversine_m(F.col("a_lat"), F.col("a_lng"), F.col("latitude"), F.col("longitude"))).toPandas()
    exp = {}
    for a, g in pdf.groupby("anchor_id"):
        for i, (_, r) in enumerate(g.sort_values(["d", "id"]).head(10).iterrows()):
            exp[(a, i + 1)] = r.id
    assert got == exp


def test_overlapping_groups_match_union_find(spark, sf_medium):
    cells = geo.subdivide_cells(read_table(spark, sf_medium, "search_anchors"))
    got = {r.cell_seq: (r.group_id, r.group_size) for r in geo.overlapping_cell_groups(cells).collect()}
    c = cells.toPandas()
    pairs = cells.alias("a").join(cells.alias("b"), F.col("a.cell_seq") < F.col("b.cell_seq")).where(
        haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) < F.col("a.radius_m") + F.col("b.radius_m")
    ).select(F.col("a.cell_seq").alias("x"), F.col("b.cell_seq").alias("y")).collect()
    parent = {int(s): int(s) for s in c.cell_seq}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        a, b = find(p.x), find(p.y)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    exp = {s: (min(m), len(m)) for m in groups.values() for s in m}
    assert got == exp
