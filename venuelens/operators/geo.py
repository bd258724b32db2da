"""Fetch-cell planning and proximity reports.

Spatial matching never compares every listing with every cell.  Points are
put on a latitude/longitude tile grid; a disc is matched only against the
tiles its bounding box touches, and exact haversine distance decides.  Counts
and searches are answered inside the tile's task, so that no list of all pairs
is stored or moved.  Nearest-neighbour search meets only the tiles that can hold
one of the k nearest points, so results are exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.components import connected_components
from venuelens.functions.geo import EARTH_RADIUS_M, QUADRANT_SIGNS, degrees_lat, degrees_lng, haversine_m
from venuelens.functions.strips import Strips, distance_m, ranges
from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables

# Places of one listing that lie within so many metres count as one spot with some slack.
SPOT_M = 50.0

# Metres per degree of latitude on the haversine sphere.
M_PER_DEG = EARTH_RADIUS_M * math.pi / 180.0


def subdivide_cells(anchors: DataFrame) -> DataFrame:
    """Split each anchor into four half-radius cells in the order NE, NW, SE,
    SW; ``cell_seq = anchor_id * 4 + quadrant``."""
    r = F.floor(F.col("radius_m") / 2).cast("int")
    quads = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(a).alias("sa"), F.lit(b).alias("sb")) for i, (a, b) in enumerate(QUADRANT_SIGNS)])
    x = anchors.select("anchor_id", "latitude", "longitude", r.alias("r"), F.explode(quads).alias("quad"))
    dlat = degrees_lat(F.col("r").cast("double"))
    dlng = degrees_lng(F.col("r").cast("double"), F.col("latitude"))
    return x.select(
        (F.col("anchor_id") * 4 + F.col("quad.q")).cast("long").alias("cell_seq"),
        "anchor_id",
        F.col("quad.q").cast("int").alias("quadrant"),
        (F.col("latitude") + F.col("quad.sa") * dlat).alias("latitude"),
        (F.col("longitude") + F.col("quad.sb") * dlng).alias("longitude"),
        F.col("r").alias("radius_m"),
    )


def refine_cells(cells: DataFrame, cut_off: DataFrame) -> DataFrame:
    """The cell plan of the next sweep: ``cells`` as they are (part 0), but those
    in ``cut_off`` (distinct cell_seq) split into four (parts 1 to 4: NE, NW, SE,
    SW)."""
    columns = ["cell_seq", "part", "latitude", "longitude", "radius_m"]
    whole = cells.join(cut_off, "cell_seq", "left_anti").withColumn("part", F.lit(0))
    split = subdivide_cells(cells.join(cut_off, "cell_seq", "left_semi").drop("anchor_id").withColumnRenamed("cell_seq", "anchor_id"))
    split = split.drop("cell_seq").withColumnRenamed("anchor_id", "cell_seq").withColumn("part", F.col("quadrant") + 1)
    return whole.select(columns).unionByName(split.select(columns))


def cell_spacing(cells: DataFrame) -> DataFrame:
    """Haversine spacing of the four cell centres of each anchor (six pairs),
    and its ratio to twice the cell radius.  The pairs are formed inside each
    anchor's own four cells."""
    per_anchor = cells.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("quadrant", "latitude", "longitude", "radius_m"))).alias("c")
    )
    pairs = per_anchor.select(
        "anchor_id",
        F.explode(F.array(*[F.struct(F.col("c")[i].alias("a"), F.col("c")[j].alias("b")) for i in range(4) for j in range(i + 1, 4)])).alias("p"),
    ).where(F.col("p.a").isNotNull() & F.col("p.b").isNotNull())
    d = haversine_m(F.col("p.a.latitude"), F.col("p.a.longitude"), F.col("p.b.latitude"), F.col("p.b.longitude"))
    return pairs.select(
        "anchor_id",
        F.col("p.a.quadrant").alias("quadrant_a"),
        F.col("p.b.quadrant").alias("quadrant_b"),
        d.alias("distance_m"),
        (d / (F.col("p.a.radius_m") * 2)).alias("ratio"),
    )


def _tile(value: Column, tile_deg: float) -> Column:
    return F.floor(value / F.lit(tile_deg)).cast("long")


def tile_size(discs: DataFrame, radius_col: str = "radius_m") -> float:
    """Tile edge in degrees of latitude: tiles are as high as the largest disc."""
    return max(2.0 * float(discs.agg(F.max(radius_col)).first()[0] or 1000.0) / M_PER_DEG, 1e-4)


def _tiled(points: DataFrame, discs: DataFrame, disc_key: str, radius_col: str) -> tuple[DataFrame, DataFrame]:
    """``points`` with their tile ``ty``, ``tx``, and ``discs`` once for every tile that
    their bounding box touches.  Tiles close up at the 180 degree line.

    Each row of tiles has as many as fit around the globe at its latitude, so a disc
    touches few of them, wherever it and all others lie."""
    tile_deg = tile_size(discs, radius_col)
    # The edge nearer to the pole is the shorter one.
    edge = F.least(F.greatest(F.abs(F.col("ty")), F.abs(F.col("ty") + 1)) * F.lit(tile_deg), F.lit(90.0))
    around = F.greatest(F.floor(F.cos(F.radians(edge)) * F.lit(360 / tile_deg)), F.lit(1)).cast("long")
    column = lambda lng: F.floor((lng + 180) * F.col("around") / F.lit(360.0)).cast("long")
    lat_span = F.col(radius_col) / F.lit(M_PER_DEG) + F.lit(1e-9)
    # Farthest east and west that a disc reaches; all around if it holds a pole.
    share = F.sin(F.radians(lat_span)) / F.cos(F.radians("latitude"))
    lng_span = F.when((F.abs("latitude") + lat_span < 90) & (share < 1), F.degrees(F.asin(share)) + F.lit(1e-9)).otherwise(F.lit(180.0))
    d = discs.select(
        disc_key, F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lng"), F.col(radius_col).alias("d_r"), lng_span.alias("span"),
        F.explode(F.sequence(_tile(F.col("latitude") - lat_span, tile_deg), _tile(F.col("latitude") + lat_span, tile_deg))).alias("ty"),
    ).withColumn("around", around)
    touched = F.sequence(column(F.col("d_lng") - F.col("span")), column(F.col("d_lng") + F.col("span")))
    d = d.withColumn("tx", F.explode(F.array_distinct(F.transform(touched, lambda x: F.pmod(x, F.col("around")))))).drop("span", "around")
    p = points.withColumn("ty", _tile(F.col("latitude"), tile_deg)).withColumn("around", around)
    return p.withColumn("tx", F.pmod(column(F.col("longitude")), F.col("around"))).drop("around"), d


def discs_covering(points: DataFrame, discs: DataFrame, disc_key: str, radius_col: str = "radius_m") -> DataFrame:
    """(point, disc) pairs with the point inside the disc (distance <= radius).

    Points meet discs by an equi-join on the tile, then exact distance decides.
    The pairs grow with points times discs in a crowded area: to count or choose
    among them, use :func:`meet_in_tiles`."""
    p, d = _tiled(points, discs, disc_key, radius_col)
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("d_lat"), F.col("d_lng"))
    return p.join(d, ["ty", "tx"]).withColumn("distance_m", dist).where(F.col("distance_m") <= F.col("d_r")).drop("ty", "tx")


def _cogrouped(left: DataFrame, right: DataFrame, keys: list[str], answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``answer`` of the rows of both sides for every value of ``keys``."""
    spark = prepare_workers(left.sparkSession)
    # A fixed number, as few bytes here can mean much work.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = [df.repartition(n, *keys).groupBy(*keys) for df in (left, right)]
    return dealt[0].cogroup(dealt[1]).applyInPandas(answer, schema)


def meet_in_tiles(points: DataFrame, discs: DataFrame, disc_key: str, answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, radius_col: str = "radius_m") -> DataFrame:
    """What ``answer`` gives for the points of each tile and the discs (``disc_key``,
    ``d_lat``, ``d_lng``, ``d_r``) that may reach into it.  Every point is in one tile."""
    return _cogrouped(*_tiled(points, discs, disc_key, radius_col), ["ty", "tx"], answer, schema)


def ids_inside(places: DataFrame, discs: DataFrame, disc_key: str, *marks: str) -> DataFrame:
    """Distinct ids with a place inside each disc: ``(disc_key, n, *marks)``, the sums
    of the whole-number columns ``marks``, which are the same in all rows of an id.
    Discs without any give no row.

    An id whose places lie close together is met as one spot; only ids with places
    far apart are listed disc by disc."""
    valid = places.where("not isnan(latitude) and not isnan(longitude)").select("id", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lng"), *marks)
    lows, highs = [F.min("p_lat"), F.min("p_lng")], [F.max("p_lat"), F.max("p_lng")]
    spots = valid.groupBy("id").agg(
        ((lows[0] + highs[0]) / 2).alias("latitude"), ((lows[1] + highs[1]) / 2).alias("longitude"), haversine_m(*lows, *highs).alias("spread")
    )
    met = RunTables(places.sparkSession, "spots").store(valid.join(spots, "id"))
    sums = ["n", *marks]

    def count(rows: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or around.empty:
            return pd.DataFrame(columns=[disc_key, *sums])
        strips = Strips(rows["latitude"].to_numpy(), rows["longitude"].to_numpy())
        code, first = pd.factorize(rows["id"])[0], ~rows["id"].duplicated().to_numpy()
        worth = np.column_stack([np.ones(len(rows)), *(rows[m].to_numpy(float) for m in marks)])
        before = np.vstack([np.zeros(len(sums)), np.cumsum((worth * first[:, None])[strips.order], axis=0)])
        p_lat, p_lng = rows["p_lat"].to_numpy(), rows["p_lng"].to_numpy()
        lat, lng, radius = (around[c].to_numpy(float) for c in ("d_lat", "d_lng", "d_r"))
        radius, total = radius - SPOT_M, np.zeros((len(around), len(sums)))
        for disc, a, b, c, d in strips.crossings(lat, lng, radius, 0.0 if first.all() else SPOT_M):
            owner, at = ranges(np.concatenate([a, c]), np.concatenate([b, d]))
            which, point = np.concatenate([disc, disc])[owner], strips.order[at]
            hit = distance_m(p_lat[point], p_lng[point], lat[which], lng[which]) <= radius[which]
            which, point = which[hit], point[hit]
            if not first.all():
                once = np.unique(which * len(rows) + code[point], return_index=True)[1]
                which, point = which[once], point[once]
            for i in range(len(sums)):
                total[:, i] += np.bincount(disc, before[c, i] - before[b, i], len(total)) + np.bincount(which, worth[point, i], len(total))
        found = total[:, 0] > 0
        return pd.DataFrame({disc_key: around[disc_key].to_numpy()[found], **{s: total[found, i].astype(np.int64) for i, s in enumerate(sums)}})

    kind = discs.schema[disc_key].dataType.simpleString()
    wide = discs.withColumn("reach", F.col("radius_m") + F.lit(SPOT_M))
    near = meet_in_tiles(met.where(F.col("spread") <= SPOT_M), wide, disc_key, count, ", ".join([f"{disc_key} {kind}", *(f"{s} long" for s in sums)]), "reach")
    apart = met.where(F.col("spread") > SPOT_M).select("id", F.col("p_lat").alias("latitude"), F.col("p_lng").alias("longitude"), *marks)
    pairs = discs_covering(apart, discs, disc_key).select(disc_key, "id", *marks).distinct()
    far = pairs.groupBy(disc_key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in marks])
    return near.unionByName(far).groupBy(disc_key).agg(*[F.sum(s).cast("long").alias(s) for s in sums])


def listings_per_cell(cells: DataFrame, listings: DataFrame, depth_limit: int = 1000) -> DataFrame:
    """Listings within each cell's radius (a listing may count in several
    cells); ``over_limit`` when a cell holds more than one walk can reach."""
    pts = listings.select("id", "latitude", "longitude")
    counts = ids_inside(pts, cells.select("cell_seq", "latitude", "longitude", "radius_m"), "cell_seq")
    out = cells.select("cell_seq").join(counts, "cell_seq", "left").select("cell_seq", F.coalesce("n", F.lit(0)).cast("long").alias("listings"))
    return out.withColumn("over_limit", F.col("listings") > depth_limit)


def _edges(points: DataFrame, columns: list[str], parts: int) -> dict[str, list[float]]:
    """Inner edges that cut each column into parts of about equal size."""
    if parts < 2:
        return {c: [] for c in columns}
    shares = [i / parts for i in range(1, parts)]
    found = points.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in columns]).first()
    return {c: sorted(set(found[c] or [])) for c in columns}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once for each row however often it
    is read; a column that a lambda reads would be worked out for every element."""
    return F.transform(F.array(value), use)[0]


def nearest(queries: DataFrame, q_key: str, points: DataFrame, p_key: str, k: int, bands: int = 48) -> DataFrame:
    """The ``k`` nearest points of every query by haversine distance, ranked
    1..k (ties by point key); fewer points give fewer rows.  Exact at any
    distance.

    Points are cut into at most ``bands`` x ``bands`` tiles of about equal size, fewer
    if there are few points.
    Each tile is summarised by the middle of its points' bounding box, a distance
    from there that covers the box, and its number of points.  From these every query knows a
    distance within which k points must lie, and only meets the tiles that
    reach into it.
    """
    spark = queries.sparkSession
    tables = RunTables(spark, "nearest")
    pts = tables.store(points.select(F.col(p_key).alias("__p"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lng")).where("p_lat is not null and p_lng is not null"))
    bands = min(bands, 1 + int((9 * pts.count()) ** 0.25))  # about as many tiles to look at as points in the nine tiles around
    edges = _edges(pts, ["p_lat", "p_lng"], bands)
    part = lambda c: F.size(F.filter(F.lit(edges[c]), lambda e: e <= F.col(c))) if edges[c] else F.lit(0)
    tiled = pts.withColumn("tile", (part("p_lat") * bands + part("p_lng")).cast("int"))
    middle = lambda c: ((F.min(c) + F.max(c)) / 2, F.radians(F.max(c) - F.min(c)) / 2)
    (c_lat, up), (c_lng, along) = middle("p_lat"), middle("p_lng")
    # From the middle along its parallel, then along a meridian: no point of the box is farther.
    reach = F.lit(EARTH_RADIUS_M) * (up + F.cos(F.radians(c_lat)) * along)
    tiles = tiled.groupBy("tile").agg(c_lat.alias("c_lat"), c_lng.alias("c_lng"), reach.alias("reach"), F.count(F.lit(1)).alias("n"))
    known = json.dumps([r.asDict() for r in tiles.collect()])  # at most bands x bands rows
    todo = queries.select(F.col(q_key).alias("__q"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lng"))
    listed = F.from_json(F.lit(known), "array<struct<tile:int,c_lat:double,c_lng:double,reach:double,n:bigint>>")
    away = lambda t: haversine_m(F.col("q_lat"), F.col("q_lng"), t["c_lat"], t["c_lng"])
    bounds = F.transform(listed, lambda t: F.struct((away(t) + t["reach"]).alias("most"), (away(t) - t["reach"]).alias("least"), t["tile"].alias("tile"), t["n"].alias("n")))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(float("inf")).cast("double").alias("within"))
    reached = lambda s, t: F.struct((s["n"] + t["n"]).alias("n"), F.when(s["n"] < k, t["most"]).otherwise(s["within"]).alias("within"))
    within = lambda b: F.array_min(b)["most"] if k == 1 else F.aggregate(F.array_sort(b), start, reached)["within"]  # every tile holds a point
    near = _once(bounds, lambda b: _once(within(b), lambda w: F.filter(b, lambda t: t["least"] <= w + 2)))
    todo = todo.select("__q", "q_lat", "q_lng", F.explode(near["tile"]).alias("tile"))
    q_type, p_type = (df.schema[c].dataType.simpleString() for df, c in ((todo, "__q"), (pts, "__p")))
    found = _cogrouped(todo, tiled, ["tile"], lambda asked, held: _closest(asked, held, k), f"__q {q_type}, __p {p_type}, distance_m double")
    w = Window.partitionBy("__q").orderBy(F.col("distance_m").asc(), F.col("__p").asc())
    top = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("__q").alias(q_key), F.col("rank").cast("long"), F.col("__p").alias(p_key), "distance_m")


def _in_space(lat: pd.Series, lng: pd.Series) -> list[np.ndarray]:
    """Positions on the unit sphere."""
    y, x = np.radians(lat.to_numpy()), np.radians(lng.to_numpy())
    return [np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)]


def _closest(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the points ``held`` by one tile, for every query."""
    out, width = [pd.DataFrame(columns=["__q", "__p", "distance_m"])], max(1, 1_000_000 // max(len(held), 1))
    points, queries = _in_space(held["p_lat"], held["p_lng"]), _in_space(asked["q_lat"], asked["q_lng"])
    for at in range(0, len(asked) if len(held) else 0, width):
        some = slice(at, at + width)
        apart = sum((q[some, None] - p) ** 2 for q, p in zip(queries, points))
        last = np.partition(apart, min(k, len(held)) - 1, axis=1)[:, min(k, len(held)) - 1]
        # Rounding may not part equally near points; those without a position count as farthest.
        row, point = np.nonzero(~(apart > np.square(np.sqrt(last) + 1e-13)[:, None]))
        near, by = asked.iloc[some].iloc[row], held.iloc[point]
        far = distance_m(*(near[c].to_numpy() for c in ("q_lat", "q_lng")), *(by[c].to_numpy() for c in ("p_lat", "p_lng")))
        rows = pd.DataFrame({"row": row, "__q": near["__q"].to_numpy(), "__p": by["__p"].to_numpy(), "distance_m": far})
        out.append(rows.sort_values(["row", "distance_m", "__p"]).groupby("row").head(k).drop(columns="row"))
    return pd.concat(out[1:] or out)


def nearest_listings(anchors: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest listings to every search anchor."""
    return nearest(anchors, "anchor_id", listings.select("id", "latitude", "longitude"), "id", k)


def _outside(rows: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
    """The points of a tile that lie in none of the discs."""
    placed = np.flatnonzero(rows["latitude"].notna() & rows["longitude"].notna())
    covered = np.zeros(len(rows), bool)
    if len(placed) and len(around):
        p_lat, p_lng = (rows[c].to_numpy()[placed] for c in ("latitude", "longitude"))
        lat, lng, radius = (around[c].to_numpy(float) for c in ("d_lat", "d_lng", "d_r"))
        strips, inside = Strips(p_lat, p_lng), np.zeros(len(placed), bool)
        for disc, a, b, c, d in strips.crossings(lat, lng, radius):
            begun = np.bincount(b, minlength=len(placed) + 1) - np.bincount(c, minlength=len(placed) + 1)
            inside |= np.cumsum(begun)[:-1] > 0
            owner, at = ranges(np.concatenate([a, c]), np.concatenate([b, d]))
            owner, at = owner[~inside[at]], at[~inside[at]]
            which, point = np.concatenate([disc, disc])[owner], strips.order[at]
            inside[at[distance_m(p_lat[point], p_lng[point], lat[which], lng[which]) <= radius[which]]] = True
        covered[placed[strips.order[inside]]] = True
    return rows.loc[~covered, ["id", "latitude", "longitude"]]


def uncovered_listings(cells: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings outside every fetch cell, with the nearest cell centre and the
    gap from its edge."""
    pts = listings.select("id", "latitude", "longitude")
    outside = meet_in_tiles(pts, cells.select("cell_seq", "latitude", "longitude", "radius_m"), "cell_seq", _outside, "id string, latitude double, longitude double")
    outside = RunTables(cells.sparkSession, "uncovered").store(outside)
    near = nearest(outside, "id", cells.select("cell_seq", "latitude", "longitude"), "cell_seq", 1)
    radius = cells.select("cell_seq", "radius_m")
    return near.join(radius, "cell_seq").select(
        "id", F.col("cell_seq").alias("nearest_cell"), (F.col("distance_m") - F.col("radius_m")).alias("gap_m")
    )


def geo_grid_density(listings: DataFrame, step_deg: float = 0.01) -> DataFrame:
    """Listings and mean popularity per fixed latitude/longitude bin."""
    return listings.groupBy(
        _tile(F.col("latitude"), step_deg).alias("lat_bin"), _tile(F.col("longitude"), step_deg).alias("lng_bin")
    ).agg(F.count(F.lit(1)).alias("listings"), F.avg("popularity_score").alias("avg_popularity"))


def _joined(rows: pd.DataFrame, around: pd.DataFrame, widest: float) -> pd.DataFrame:
    """Links that join overlapping discs among those that may reach into a tile: each
    disc and the first of its group.

    Discs of like size whose centres share a small square overlap for certain, and
    two squares are compared only while they are not yet in one group."""
    if rows.empty or around.empty:
        return pd.DataFrame(columns=["a", "b"])
    lat, lng, radius = around["d_lat"].to_numpy(), around["d_lng"].to_numpy(), around["d_r"].to_numpy(float) - widest
    size = np.exp2(np.floor(np.log2(np.maximum(radius, 1))))
    across = (lng - lng[0] + 180) % 360 * np.cos(np.radians(np.abs(lat).min()))
    square = pd.DataFrame({"size": size, "y": lat * M_PER_DEG // size, "x": across * M_PER_DEG // size, "alone": np.where(radius > 0, -1, np.arange(len(lat)))})
    group = square.groupby(list(square.columns)).ngroup().to_numpy()
    order = np.argsort(group, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
    head = np.array([m[np.argmax(radius[m])] for m in members])
    least = list(range(len(members)))

    def root(i):
        while least[i] != i:
            least[i] = i = least[least[i]]
        return i

    # A disc lies at most 1.5 sizes from the head of its square.
    strips, far = Strips(lat[head], lng[head]), 1.5 * size[head]
    for disc, a, _, _, d in strips.crossings(lat[head], lng[head], radius[head] + far + (radius[head] + far).max()):
        owner, at = ranges(a, d)
        one, two = disc[owner], strips.order[at]
        one, two = one[one < two], two[one < two]
        gap = distance_m(lat[head[one]], lng[head[one]], lat[head[two]], lng[head[two]]) - radius[head[one]] - radius[head[two]]
        open_ = gap < far[one] + far[two]
        for i in np.flatnonzero(open_)[np.argsort(gap[open_])]:
            p, q = root(one[i]), root(two[i])
            if p != q:
                m, n = members[one[i]], members[two[i]][:, None]
                if gap[i] < 0 or (distance_m(lat[m], lng[m], lat[n], lng[n]) < radius[m] + radius[n]).any():
                    least[max(p, q)] = min(p, q)
    first = np.array([members[root(i)][0] for i in range(len(members))])[group]
    keys = around["b"].to_numpy()
    return pd.DataFrame({"a": keys[first], "b": keys})


def overlapping_cell_groups(cells: DataFrame) -> DataFrame:
    """Connected components of overlapping cell discs (centre distance below
    the sum of radii).

    group_id is the least cell_seq of the component, however long the chain of
    overlaps.  Each tile first joins its own cells, so that a crowded one hands on
    one link for each cell and not all overlaps.
    """
    c = cells.select("cell_seq", "latitude", "longitude", "radius_m")
    widest = c.agg(F.max("radius_m")).first()[0] or 0
    reach = c.select(F.col("cell_seq").alias("b"), "latitude", "longitude", (F.col("radius_m") + widest).alias("reach"))
    links = meet_in_tiles(c.select("latitude", "longitude"), reach, "b", partial(_joined, widest=widest), "a long, b long", "reach")
    found = connected_components(links, "a", "b")
    labels = c.join(found, F.col("cell_seq") == F.col("node"), "left").select(F.col("cell_seq").alias("a"), F.coalesce("component", "cell_seq").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("a").alias("cell_seq"), F.col("label").alias("group_id"), F.col("group_size").cast("long")
    )
