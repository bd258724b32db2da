"""Profiles of the listing dimension and the hours fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.hours import covers_same_day, minutes_of
from venuelens.operators.search import distinct_listings, listings_by_city


def city_category_summary(dim: DataFrame) -> DataFrame:
    """Listings, mean rating and mean popularity per (city, category title)."""
    rows = listings_by_city(dim).select(
        "id", "city", "rating", "popularity_score", F.explode(F.array_distinct("category_titles")).alias("title")
    )
    return rows.groupBy("city", "title").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rating").alias("avg_rating"),
        F.avg("popularity_score").alias("avg_popularity"),
    )


def price_tier_summary(dim: DataFrame) -> DataFrame:
    """Listings and mean rating per (city, price tier)."""
    return listings_by_city(dim).groupBy("city", "price").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("rating").alias("avg_rating")
    )


def transaction_mix_by_city(dim: DataFrame) -> DataFrame:
    """Share of each city's listings offering each transaction code.

    One aggregate over listings exploded by code gives the per-code counts; a
    second over listings gives the city totals; they meet on city, a key with
    few distinct values on either side.
    """
    d = listings_by_city(dim).select("id", "city", "transactions")
    per_code = d.select("city", F.explode(F.array_distinct("transactions")).alias("code")).groupBy("city", "code").agg(
        F.count(F.lit(1)).alias("listings")
    )
    totals = d.groupBy("city").agg(F.count(F.lit(1)).alias("city_listings"))
    out = per_code.join(totals, per_code["city"].eqNullSafe(totals["city"])).select(
        per_code["city"], "code", "listings", "city_listings"
    )
    return out.withColumn("share", F.col("listings") / F.col("city_listings"))


def category_pairs(dim: DataFrame) -> DataFrame:
    """How many listings carry each pair of category titles (title_a < title_b).

    Pairs are formed inside each listing's own short title list, never across
    listings, so the work grows with listings times their titles squared."""
    titles = distinct_listings(dim).select(F.array_sort(F.array_distinct("category_titles")).alias("t"))
    pairs = titles.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.size("t"), F.lit(1))),
                    lambda i: F.transform(
                        F.slice("t", i + 1, F.greatest(F.size("t") - i, F.lit(0)) + 1),
                        lambda b: F.struct(F.element_at("t", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair")
    ).where(F.col("pair.a").isNotNull() & F.col("pair.b").isNotNull() & (F.col("pair.a") < F.col("pair.b")))
    return pairs.groupBy(F.col("pair.a").alias("title_a"), F.col("pair.b").alias("title_b")).agg(
        F.count(F.lit(1)).alias("listings")
    )


def hours_coverage(hours: DataFrame) -> DataFrame:
    """Open weekdays, scheduled minutes per week and overnight periods of each
    listing, over distinct periods; overlapping periods are summed."""
    periods = hours.distinct()
    start, end = minutes_of(F.col("start_time")), minutes_of(F.col("end_time"))
    minutes = F.when(F.coalesce(F.col("is_overnight"), F.lit(False)), F.lit(1440) - start + end).otherwise(
        F.greatest(end - start, F.lit(0))
    )
    return periods.groupBy("restaurant_id").agg(
        F.count_distinct("day_of_week").alias("open_days"),
        F.sum(minutes).cast("long").alias("weekly_minutes"),
        F.count_if(F.col("is_overnight") == F.lit(True)).alias("overnight_periods"),
    )


def open_listings_by_hour(dim: DataFrame, hours: DataFrame) -> DataFrame:
    """Distinct dimension listings open at the top of every hour of the week.

    Each hours row is expanded to the (at most 24) full hours of its own day
    it covers, so the work is linear in the hours fact; the 168-slot spine is
    generated by Spark and left-joined so empty hours report 0.
    """
    ids = distinct_listings(dim).select(F.col("id").alias("restaurant_id"))
    h = hours.join(ids, "restaurant_id", "left_semi")
    slots = h.select(
        "restaurant_id", "day_of_week", "start_time", "end_time", "is_overnight",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    at = F.format_string("%02d:00:00", F.col("hour_of_day"))
    rule = covers_same_day(F.col("day_of_week"), F.col("start_time"), F.col("end_time"), F.col("is_overnight"), F.col("day_of_week"), at)
    covering = slots.where(rule)
    counts = covering.groupBy("day_of_week", "hour_of_day").agg(F.count_distinct("restaurant_id").alias("open_listings"))
    spine = dim.sparkSession.range(7 * 24).select(
        (F.col("id") / 24).cast("long").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour_of_day")
    )
    return spine.join(counts, ["day_of_week", "hour_of_day"], "left").select(
        "day_of_week", "hour_of_day", F.coalesce("open_listings", F.lit(0)).cast("long").alias("open_listings")
    )


def hours_anomalies(hours: DataFrame) -> DataFrame:
    """Opening periods that look wrong, with the reasons, over distinct
    periods of the hours fact:

    * ``zero_length``: start equals end and the period is not overnight;
    * ``reversed_without_overnight``: end before start without the overnight
      flag (such a period covers nothing);
    * ``overnight_not_crossing``: flagged overnight although end is after
      start;
    * ``overlap``: an ordinary period starting before an earlier-starting
      ordinary period of the same listing and day has ended.

    Overlaps come from a running maximum of end times per (listing, day) in
    start order, so no pairs of periods are formed.
    """
    p = hours.distinct()
    over = F.coalesce(F.col("is_overnight"), F.lit(False))
    ordinary = ~over & (F.col("end_time") > F.col("start_time"))
    w = Window.partitionBy("restaurant_id", "day_of_week").orderBy(
        "start_time", "end_time", F.col("is_overnight").asc_nulls_first()
    ).rowsBetween(
        Window.unboundedPreceding, -1
    )
    p = p.withColumn("__prev_end", F.max(F.when(ordinary, F.col("end_time"))).over(w))
    reasons = F.array_compact(F.array(
        F.when(~over & (F.col("start_time") == F.col("end_time")), F.lit("zero_length")),
        F.when(~over & (F.col("end_time") < F.col("start_time")), F.lit("reversed_without_overnight")),
        F.when(over & (F.col("end_time") > F.col("start_time")), F.lit("overnight_not_crossing")),
        F.when(ordinary & (F.col("start_time") < F.col("__prev_end")), F.lit("overlap")),
    ))
    flagged = p.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return flagged.select("restaurant_id", "day_of_week", "start_time", "end_time", "is_overnight", "reasons")
