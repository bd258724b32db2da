"""Weekly opening schedules merged from opening periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.hours import minutes_of

DAY = 24 * 60
WEEK = 7 * DAY


def weekly_schedule(hours: DataFrame) -> DataFrame:
    """Merge the periods of each listing of the hours fact into real opening times
    on a circular week: ``(restaurant_id, opens_at, open_minutes,
    closed_minutes)``, minute 0 being Monday 00:00.

    An overnight period runs to its end on the next day, any other only to a later
    time of its own day.  Periods that overlap or touch are one, across Sunday
    midnight too.  ``closed_minutes`` lasts until the next opening, which may be
    the same one a week later; a listing that never closes has one row 0, 10080, 0.
    """
    start = F.col("day_of_week") * DAY + minutes_of(F.col("start_time"))
    length = minutes_of(F.col("end_time")) - minutes_of(F.col("start_time")) + F.when(F.col("is_overnight"), DAY).otherwise(0)
    spans = hours.select("restaurant_id", start.alias("a"), (start + length).alias("b")).where("b > a")
    # What runs past the end of the week goes on at its start.
    cut = F.array(F.struct(F.col("a"), F.least("b", F.lit(WEEK)).alias("b")), F.struct(F.lit(0).cast("long").alias("a"), (F.col("b") - WEEK).alias("b")))
    spans = spans.select("restaurant_id", F.explode(cut).alias("s")).select("restaurant_id", "s.*").where("b > a")
    own = Window.partitionBy("restaurant_id")
    before = F.max("b").over(own.orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("a") > before, F.lit(True)).cast("int")
    spans = spans.withColumn("begins", begins).withColumn("part", F.sum("begins").over(own.orderBy("a", "b").rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("restaurant_id", "part").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    # An opening at the very start of the week belongs to one that ends with it.
    merged = merged.withColumns({"first": F.min(F.struct("a", "b")).over(own), "last": F.max(F.struct("a", "b")).over(own)})
    wraps = (F.col("first.a") == 0) & (F.col("last.b") == WEEK) & (F.col("last.a") > 0)
    merged = merged.where(~(wraps & (F.col("a") == 0))).withColumn("b", F.when(wraps & (F.col("b") == WEEK), WEEK + F.col("first.b")).otherwise(F.col("b")))
    following = F.coalesce(F.lead("a").over(own.orderBy("a")), F.min("a").over(own) + WEEK)
    return merged.select(
        "restaurant_id", F.col("a").cast("int").alias("opens_at"), (F.col("b") - F.col("a")).cast("int").alias("open_minutes"), (following - F.col("b")).cast("int").alias("closed_minutes")
    )
