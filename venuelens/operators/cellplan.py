"""Fetch cells sized by how many listings they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.geo import haversine_m
from venuelens.operators.geo import discs_covering
from venuelens.sources.runtables import RunTables

#: A tile of this depth is smaller than any service's least radius.
DEEPEST = 30


def _disc_radius(depth: Column, y: Column) -> Column:
    """Whole metres from the middle of a tile to its farthest corner; tiles of one
    row are alike."""
    height = F.lit(180.0) / F.pow(F.lit(2.0), depth)
    middle, none = (y + 0.5) * height - 90, F.lit(0.0)
    corner = lambda lat: haversine_m(middle, none, lat, height)  # half a tile is as wide as a whole one is high
    return F.ceil(F.greatest(corner(middle - height / 2), corner(middle + height / 2))).cast("int")


def density_cell_plan(listings: DataFrame, most: int = 1000, max_radius_m: int = 40_000, min_radius_m: int = 100) -> DataFrame:
    """Search discs that cover all ``listings`` (distinct ``id``, ``latitude``,
    ``longitude``), none over ``max_radius_m`` and, as far as possible, none with
    more than ``most`` listings: ``(depth, x, y, latitude, longitude, radius_m,
    listings)``.

    The map is halved both ways ``depth`` times; ``x`` counts tiles from the west,
    ``y`` from the south.  A tile with a listing is split into four while the disc
    around it is too large or holds too many listings, those of its neighbours
    included, but not at ``min_radius_m`` or less.  Positions off the map are left
    out.

    The first depth at which each listing's tile is small enough follows from its
    latitude alone.  From there the plan goes down level by level, and only
    listings in tiles that are still split go along.  A tile that is too full by
    itself is split without a look at its neighbours.
    """
    tables = RunTables(listings.sparkSession, "cell-plan")
    on_map = "latitude >= -90 and latitude < 90 and longitude >= -180 and longitude < 180"
    share = [((F.col("longitude") + 180) / 360).alias("u"), ((F.col("latitude") + 90) / 180).alias("v")]
    points = listings.where(on_map).select("id", "latitude", "longitude", *share)
    small = F.filter(F.sequence(F.lit(0), F.lit(DEEPEST)), lambda d: _disc_radius(d, F.floor(F.col("v") * F.pow(F.lit(2.0), d))) <= max_radius_m)
    points = tables.store(points.withColumn("depth", F.array_min(small)))
    left, planned = points, []
    first = points.agg(F.min("depth")).first()[0]
    for depth in range(DEEPEST + 1 if first is None else first, DEEPEST + 1):
        if left.isEmpty():
            break
        tile = [F.floor(F.col("u") * 2**depth).alias("x"), F.floor(F.col("v") * 2**depth).alias("y")]
        here = left.where(F.col("depth") <= depth).select(*tile).groupBy("x", "y").agg(F.count(F.lit(1)).alias("own"))
        size = 360.0 / 2**depth
        here = here.withColumns({
            "radius_m": _disc_radius(F.lit(depth), F.col("y")), "latitude": (F.col("y") + 0.5) * (size / 2) - 90, "longitude": (F.col("x") + 0.5) * size - 180,
        })
        here = tables.store(here.where((F.col("own") <= most) | (F.col("radius_m") <= min_radius_m)).withColumn("tile", F.struct("x", "y")))
        inside = discs_covering(points.select("id", "latitude", "longitude"), here, "tile").groupBy("tile").agg(F.count(F.lit(1)).alias("listings"))
        done = here.join(inside, "tile").where((F.col("listings") <= most) | (F.col("radius_m") <= min_radius_m))
        done = tables.store(done.select(F.lit(depth).alias("depth"), "x", "y", "latitude", "longitude", "radius_m", "listings"))
        planned.append(done)
        # Both sides grow with the listings, so neither is broadcast.
        ends = left.withColumns({"x": tile[0], "y": tile[1]}).join(done.select("x", "y").hint("merge"), ["x", "y"], "left_anti").drop("x", "y")
        left = tables.store(ends)
    if not planned:
        return points.select("depth", *(F.lit(0).cast("long").alias(c) for c in ("x", "y")), "latitude", "longitude", F.lit(0).alias("radius_m"), F.lit(0).cast("long").alias("listings"))
    return reduce(DataFrame.unionByName, planned)
