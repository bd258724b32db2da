"""The listing dimension and the opening-hours fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.hours import day_name, overnight_flag, typed_day, typed_time
from venuelens.functions.joins import broadcast_if_small
from venuelens.functions.scoring import category_titles, default_price, popularity_score
from venuelens.schemas import DIM_COLUMNS, HOURS_COLUMNS, HOURS_JSON


def canonicalize_city(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace a cleaned city by its crosswalk target (exact, one hop).

    A left join: unmatched cities keep their value, and a spelling listed n
    times in the crosswalk yields the listing n times (the uniqueness check
    reports that).  The crosswalk is a small lookup, broadcast after a size
    check.
    """
    lookup = broadcast_if_small(aliases.select("raw_city", "canonical_city"))
    joined = listings.join(lookup, listings["city"] == lookup["raw_city"], "left")
    return joined.withColumn("city", F.coalesce(F.col("canonical_city"), listings["city"])).drop(
        "raw_city", "canonical_city"
    )


def active_only(df: DataFrame) -> DataFrame:
    """Keep listings known to be open; a closed or NULL flag drops them."""
    return df.where(F.col("is_closed") == F.lit(False))


def dim_listings(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the listing dimension from staged listings.

    Canonical city, open listings only (after deduplication, so an older open
    row never resurfaces), default price tier, category titles and the
    popularity score.
    """
    dim = active_only(canonicalize_city(staged, aliases))
    return dim.select(
        "id", "name", "rating", "review_count",
        default_price(F.col("price")).alias("price"),
        "categories",
        category_titles(F.col("categories")).alias("category_titles"),
        "latitude", "longitude",
        popularity_score(F.col("rating"), F.col("review_count")).alias("popularity_score"),
        "is_closed", "address1", "address2", "address3", "city", "city_raw", "zip_code",
        "state", "country", "transactions", "business_hours", "ingestion_timestamp",
    ).select(*DIM_COLUMNS)


def has_hours(df: DataFrame) -> DataFrame:
    """Keep listings with hours text."""
    return df.where(F.col("business_hours").isNotNull() & (F.col("business_hours") != "[]"))


def fct_hours(dim: DataFrame) -> DataFrame:
    """One typed row per open period of every dimension row.

    Every block counts whatever its type; blocks without periods give none and
    repeated periods stay.  A weekday outside 0 to 6 or a time that is not a
    valid HHMM fails the job.  No shuffle: the explode is row-local.
    """
    blocks = has_hours(dim).select(
        F.col("id").alias("restaurant_id"),
        F.explode(F.from_json("business_hours", HOURS_JSON)).alias("block"),
    )
    periods = blocks.select("restaurant_id", F.explode("block.open").alias("p"))
    typed = periods.select(
        "restaurant_id",
        typed_day(F.col("p.day")).alias("day_of_week"),
        typed_time(F.col("p.start")).alias("start_time"),
        typed_time(F.col("p.end")).alias("end_time"),
        overnight_flag(F.col("p.is_overnight")).alias("is_overnight"),
    )
    return typed.withColumn("day_name", day_name(F.col("day_of_week"))).select(*HOURS_COLUMNS)
