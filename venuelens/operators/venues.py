"""Venues that the search service lists under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.components import connected_components
from venuelens.functions.geo import EARTH_RADIUS_M, haversine_m
from venuelens.sources.runtables import RunTables


#: Cubes along each edge of a tile.
TILE = 16


def venue_name(name: Column) -> Column:
    """A name as venues are compared: lower case, each run of white space one
    space, none at the ends."""
    return F.trim(F.lower(F.regexp_replace(name, r"(?U)\s+", " ")))


def _cube(within_m: float) -> list[Column]:
    """The cube of space that holds a position.  Two positions in one cube are
    always within reach; positions within reach are at most two cubes apart."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    edge = F.lit(EARTH_RADIUS_M / (within_m * 0.575))
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return [F.floor(value * edge).cast("long").alias(axis) for axis, value in axes.items()]


def _in_tiles(cubes: DataFrame) -> DataFrame:
    """``cubes`` as neighbours see them (``x2``, ``y2``, ``z2``, ``least2``), in
    every tile ``tx``, ``ty``, ``tz`` that a neighbour may lie in: mostly one."""
    out = cubes.select("name", *(F.col(a).alias(f"{a}2") for a in "xyz"), F.col("least").alias("least2"))
    for a in "xyz":
        out = out.withColumn(f"t{a}", F.explode(F.sequence(F.floor((F.col(f"{a}2") - 2) / TILE), F.floor((F.col(f"{a}2") + 2) / TILE))))
    return out


def _neighbours(cubes: DataFrame) -> DataFrame:
    """Each two of ``cubes`` with the same name that are at most two apart, once.

    They meet inside tiles.  Positions lie on the globe's surface, so a tile has
    a few hundred cubes of one name at most, however many listings share it."""
    own = cubes.select("*", *(F.floor(F.col(a) / TILE).alias(f"t{a}") for a in "xyz"))
    met = own.join(_in_tiles(cubes), ["name", "tx", "ty", "tz"]).where(F.array("x2", "y2", "z2") > F.array("x", "y", "z"))
    return met.where(" and ".join(f"abs({a}2 - {a}) <= 2" for a in "xyz")).drop("tx", "ty", "tz")


def duplicate_venues(dim: DataFrame, within_m: float = 200.0) -> DataFrame:
    """Listings of the same name within ``within_m`` metres of each other,
    directly or through others, as one venue: ``(id, venue_id, listings)`` with
    the smallest id of the venue and its number of ids.  Listings that are alone
    give no row, nor do those without a name or a coordinate.

    A name that very many listings share costs no more than others: listings in
    one cube of space are linked through the smallest id there, and neighbouring
    cubes by the first pair of positions found within reach.
    """
    tables = RunTables(dim.sparkSession, "venues")
    placed = dim.where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")
    placed = placed.select("id", venue_name(F.col("name")).alias("name"), "latitude", "longitude").where("name != ''").dropDuplicates(["id"])
    placed = tables.store(placed)
    shared = placed.groupBy("name").count().where("count > 1").select("name")
    points = tables.store(placed.join(shared, "name", "left_semi").select("*", *_cube(within_m)))
    cube = ["name", "x", "y", "z"]
    cubes = tables.store(points.groupBy(cube).agg(F.min("id").alias("least")))

    beside = _neighbours(cubes)
    near = points.select(*cube, "latitude", "longitude").distinct()
    far = near.select(*(F.col(c).alias(f"o_{c}") for c in near.columns))
    reach = haversine_m(F.col("latitude"), F.col("longitude"), F.col("o_latitude"), F.col("o_longitude")) <= within_m
    same_cube = (F.col("name") == F.col("o_name")) & (F.col("x2") == F.col("o_x")) & (F.col("y2") == F.col("o_y")) & (F.col("z2") == F.col("o_z"))
    across = near.join(beside, cube).join(far, same_cube & reach, "left_semi").select(F.col("least").alias("a"), F.col("least2").alias("b"))
    inside = points.join(cubes, cube).select(F.col("least").alias("a"), F.col("id").alias("b"))

    found = connected_components(inside.unionByName(across.distinct()), "a", "b")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("listings"))
    return found.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("venue_id"), "listings")
