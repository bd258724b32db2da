"""How much of each planned cell the fetch walks have shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.geo import ids_inside
from venuelens.sources.runtables import RunTables


def unseen_listings_per_cell(cells: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per planned cell, the distinct listings that lie in it (``seen``), those
    that just one and just two walks returned, and an estimate of the listings that
    none has shown (``unseen``).

    ``payloads`` are landed listings with ``run_id``, ``cell_seq``, ``id``,
    ``latitude`` and ``longitude``.  A walk is a cell of a run.  A listing lies in a
    cell when any payload places it there, whichever walk returned it; it counts
    its walks over the whole log.  The estimate is the bias-corrected Chao1 formula:
    many listings met once and few met twice mean that many are still unmet.
    """
    named = payloads.where(F.col("id").isNotNull()).select("id", "run_id", "cell_seq", "latitude", "longitude")
    named = RunTables(cells.sparkSession, "coverage").store(named)  # replies are parsed once
    # Walks first, so that a listing that most walks return is counted in parts.
    walks = named.select("id", "run_id", "cell_seq").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("walks"))
    places = named.select("id", "latitude", "longitude").where("latitude is not null and longitude is not null").distinct()
    marks = walks.select("id", *[(F.col("walks") == n).cast("int").alias(name) for name, n in (("seen_once", 1), ("seen_twice", 2))])
    met = ids_inside(places.join(marks, "id"), cells.select(F.col("cell_seq").alias("cell"), "latitude", "longitude", "radius_m"), "cell", "seen_once", "seen_twice")
    met = met.withColumnRenamed("n", "seen")
    out = cells.select("cell_seq").join(met, F.col("cell_seq") == F.col("cell"), "left").drop("cell").fillna(0, ["seen", "seen_once", "seen_twice"])
    once = F.col("seen_once").cast("double")
    return out.withColumn("unseen", once * (once - 1) / (2 * (F.col("seen_twice") + 1)) + F.lit(0.0))
