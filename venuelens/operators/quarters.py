"""Comparing quarterly loads through small stored summaries.

The summaries are mergeable: Spark combines those of its tasks, so a quarter may
hold any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ["rating", "review_count", "latitude", "longitude"]


def quarter_of(stamp: Column) -> Column:
    """Calendar quarter (UTC) of a stamp, like '2025Q3'."""
    return F.concat(F.year(stamp).cast("string"), F.lit("Q"), F.quarter(stamp).cast("string"))


def quarter_sketches(raw: DataFrame, log_entries: int = 16) -> DataFrame:
    """One row per quarter with sightings: ``quarter`` and a sketch of its distinct
    ids.  A sketch keeps up to ``2 ** log_entries`` ids exactly and takes at most
    half a megabyte; beyond that its counts err by about 0.4 %."""
    seen = raw.where(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    return seen.groupBy(quarter_of(F.col("ingestion_timestamp")).alias("quarter")).agg(F.theta_sketch_agg("id", log_entries).alias("ids"))


def quarter_overlap(sketches: DataFrame) -> DataFrame:
    """For every two quarters of stored :func:`quarter_sketches`, about how many
    ids both hold (``shared``), only the earlier (``lost``) and only the later
    (``gained``)."""
    names = [r["quarter"] for r in sketches.select("quarter").collect()]  # four a year
    pairs = sketches.select(F.col("quarter").alias("earlier"), F.col("ids").alias("a"), F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("later"))
    pairs = pairs.where("earlier < later").join(sketches.select(F.col("quarter").alias("later"), F.col("ids").alias("b")), "later")
    size = lambda c, name: F.theta_sketch_estimate(c).cast("double").alias(name)
    return pairs.select(
        "earlier", "later", size(F.theta_intersection("a", "b"), "shared"), size(F.theta_difference("a", "b"), "lost"), size(F.theta_difference("b", "a"), "gained")
    )


def value_shifts(raw: DataFrame, columns: list[str] = COMPARED, points: int = 1000) -> DataFrame:
    """How differently each column's values are spread in a quarter and in the one
    before that has values: ``(column_name, quarter, previous_quarter, row_count,
    shift)``.

    ``shift`` is the greatest difference, over all numbers, between the two
    quarters' shares of values up to it: 0 for the same spread, 1 for no overlap.  It
    is computed from ``points`` quantiles of each quarter, which errs by less than
    0.002.  Repeated rows count each; rows without a stamp and NULL or NaN values
    are left out.
    """
    stamped = raw.where(F.col("ingestion_timestamp").isNotNull())
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))
    values = stamped.select(quarter_of(F.col("ingestion_timestamp")).alias("quarter"), values.alias("x")).select("quarter", "x.*").where("v is not null and not isnan(v)")
    shares = [i / points for i in range(1, points + 1)]
    spread = values.groupBy("column_name", "quarter").agg(F.count(F.lit(1)).alias("row_count"), F.percentile_approx("v", shares, 10_000).alias("q"))
    by_time = Window.partitionBy("column_name").orderBy("quarter")
    pairs = spread.withColumns({"previous_quarter": F.lag("quarter").over(by_time), "p": F.lag("q").over(by_time)}).where("p is not null")
    sides = F.concat(F.transform("q", lambda v: F.struct(v.alias("v"), F.lit(1).alias("n"))), F.transform("p", lambda v: F.struct(v.alias("v"), F.lit(-1).alias("n"))))
    key = ["column_name", "quarter", "previous_quarter", "row_count"]
    steps = pairs.select(*key, F.explode(sides).alias("s")).select(*key, "s.*").withColumn("ahead", F.sum("n").over(Window.partitionBy("column_name", "quarter").orderBy("v")))
    return steps.groupBy(*key).agg((F.max(F.abs("ahead")) / points).alias("shift"))
