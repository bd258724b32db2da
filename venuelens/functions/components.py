"""Connected components of a link table, at any size and chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.sources.runtables import RunTables


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, component)`` per node that has a link to another node;
    ``component`` is the smallest node reachable.  Nodes can be numbers or
    strings (compared by code point).  Links may repeat, point either way or
    join a node to itself; rows with a null end are ignored.

    Every pass lets each node hand its larger neighbours, then its smaller
    ones, to the smallest node it knows of.  Chains shorten by a factor each
    pass, so the number of passes grows with the logarithm of the longest
    chain.  Passes go on until nothing changes; the links stay distributed
    and each pass starts from stored files.
    """
    tables = RunTables(links.sparkSession, "components")
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    edges = tables.store(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        best = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
        wide = tables.store(both.where("v > u").join(best, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        down = wide.join(_least_neighbour(wide), "u")
        moved = down.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        new = tables.store(moved.unionByName(down.select("u", F.col("m").alias("v"))).distinct())
        state = new.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        tables.drop(edges, wide)
        edges = new
        if state == seen:
            break
        seen = state
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
