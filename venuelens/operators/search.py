"""Faceted, ranked search over the listing dimension and its derived views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.hours import covers_same_day, covers_spillover
from venuelens.functions.joins import broadcast_if_small, relabel_codes
from venuelens.functions.ranking import rank_all, top_ranked
from venuelens.operators.staging import latest_per_key

def popularity_order() -> list[Column]:
    """Most popular first, NULL scores last, then id by code point."""
    return [F.col("popularity_score").desc_nulls_last(), F.col("id").asc()]

RESULT_COLUMNS = [
    "id", "name", "city", "category_titles", "transactions", "price", "rating",
    "review_count", "popularity_score", "zip_code",
]


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def filter_cities(dim: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """City is any of ``cities`` (exact); an empty selection is no filter."""
    return dim.where(F.col("city").isin(list(cities))) if cities else dim


def filter_categories(dim: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Holds any of ``categories``; a NULL array never matches."""
    if not categories:
        return dim
    return dim.where(F.coalesce(F.arrays_overlap("category_titles", _strings(categories)), F.lit(False)))


def filter_transactions(dim: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Offers any of the transaction ``codes``; a NULL array never matches."""
    if not codes:
        return dim
    return dim.where(F.coalesce(F.arrays_overlap("transactions", _strings(codes)), F.lit(False)))


def filter_facets(
    dim: DataFrame, cities: Sequence[str] | None = None, categories: Sequence[str] | None = None, transactions: Sequence[str] | None = None
) -> DataFrame:
    """Rows that pass all three filters; an empty selection is no filter."""
    return filter_transactions(filter_categories(filter_cities(dim, cities), categories), transactions)


def periods_open_at(hours: DataFrame, day: int, time: str, spillover: bool = False) -> DataFrame:
    """Hours rows covering ``day`` (Monday = 0) at ``time`` ('HH:mm:ss').

    By default the source's rule applies: only periods of that day count and
    an overnight period wraps within its own day.  ``spillover=True`` moves the
    after-midnight part of an overnight period to the next day.
    """
    rule = covers_spillover if spillover else covers_same_day
    cond = rule(F.col("day_of_week"), F.col("start_time"), F.col("end_time"), F.col("is_overnight"), day, time)
    return hours.where(cond)


def listings_open_at(dim: DataFrame, hours: DataFrame, day: int, time: str, spillover: bool = False) -> DataFrame:
    """Dimension rows with at least one covering hours row (a semi-join, so a
    listing with several covering periods is kept once per dimension row)."""
    open_ids = periods_open_at(hours, day, time, spillover).select(F.col("restaurant_id").alias("__open_id"))
    return dim.join(open_ids, dim["id"] == open_ids["__open_id"], "left_semi")


def search_listings(
    dim: DataFrame,
    hours: DataFrame | None,
    cities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    transactions: Sequence[str] | None = None,
    open_day: int | None = None,
    open_time: str | None = None,
    spillover: bool = False,
) -> DataFrame:
    """Faceted search, ranked by popularity.

    Values within a facet are ORed and facets ANDed; an empty facet is no
    filter.  When ``open_day`` is given, a listing must have a covering hours
    row.  Repeated dimension rows stay repeated.  ``rank`` numbers matches from
    1 by popularity (NULLs last), then id.
    """
    hits = filter_facets(dim, cities, categories, transactions)
    if open_day is not None:
        hits = listings_open_at(hits, hours, open_day, open_time, spillover)
    order = popularity_order() + [F.col("city").asc_nulls_first(), F.col("ingestion_timestamp").asc_nulls_first()]
    ranked = rank_all(hits.select(*RESULT_COLUMNS, "latitude", "longitude", "address1", "ingestion_timestamp"), order)
    return ranked


def result_columns(ranked: DataFrame) -> DataFrame:
    """The ten display columns of a ranked search, after its rank."""
    return ranked.select("rank", *RESULT_COLUMNS)


def distinct_listings(dim: DataFrame) -> DataFrame:
    """One row per dimension id (a repeated dimension row counts once).  Of a
    listing with several cities, the row of the first by name."""
    return latest_per_key(dim, "id", [F.col("city").asc_nulls_last()])


def listings_by_city(dim: DataFrame) -> DataFrame:
    """One row per dimension id and city."""
    return dim.dropDuplicates(["id", "city"])


def facet_cities(dim: DataFrame) -> DataFrame:
    """City options: distinct non-NULL cities with listing counts, numbered in
    code-point order."""
    counts = dim.where(F.col("city").isNotNull()).groupBy("city").agg(F.count_distinct("id").alias("listings"))
    return rank_all(counts, [F.col("city").asc()], "ordinal")


def facet_categories(dim: DataFrame) -> DataFrame:
    """Category options: distinct titles with listing counts, numbered in
    code-point order."""
    titles = dim.select("id", F.explode(F.array_distinct("category_titles")).alias("title"))
    counts = titles.groupBy("title").agg(F.count_distinct("id").alias("listings"))
    return rank_all(counts, [F.col("title").asc()], "ordinal")


def facet_transactions(dim: DataFrame, labels: DataFrame) -> DataFrame:
    """Transaction options: distinct codes (case counts) with their display
    label, or the code itself when it has none, numbered by code."""
    codes = dim.select("id", F.explode(F.array_distinct("transactions")).alias("code"))
    counts = codes.groupBy("code").agg(F.count_distinct("id").alias("listings"))
    lookup = broadcast_if_small(labels.select(F.col("code").alias("__code"), "label"))
    labelled = counts.join(lookup, counts["code"] == lookup["__code"], "left").select(
        "code", F.coalesce("label", "code").alias("label"), "listings"
    )
    return rank_all(labelled, [F.col("code").asc()], "ordinal").select("code", "label", "listings", "ordinal")


def relabel_transactions(ranked: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each transaction code by its display label (exact match),
    keeping unknown codes, order and repeats; a NULL array stays NULL."""
    return relabel_codes(ranked, "transactions", labels)


def search_kpis(result: DataFrame) -> DataFrame:
    """Count, mean rating, mean popularity and distinct cities of a result."""
    return result.agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rating").alias("avg_rating"),
        F.avg("popularity_score").alias("avg_popularity"),
        F.count_distinct("city").alias("cities"),
    )


def match_vs_total(result: DataFrame, dim: DataFrame) -> DataFrame:
    """Matching rows beside the unfiltered total; both count repeated rows."""
    tagged = result.select(F.lit(1).alias("m"), F.lit(0).alias("t")).unionByName(
        dim.select(F.lit(0).alias("m"), F.lit(1).alias("t"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("total"),
    )
    return counts.withColumn("filtered", F.col("matches") != F.col("total"))


def _plain_decimal(x: Column) -> Column:
    """A double written as a plain decimal with at least one fractional digit."""
    text = F.regexp_replace(F.format_number(x, 10).cast("string"), ",", "")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def _or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def map_points(ranked: DataFrame) -> DataFrame:
    """Map markers for a ranked search: position, tooltip and a plain-text,
    five-line label (name; rating and reviews; price; address and city).
    Rows missing either coordinate are left out; NULL parts print as ''."""
    with_pos = ranked.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    label = F.concat_ws(
        "\n",
        _or_empty(F.col("name")),
        F.concat(_or_empty(_plain_decimal(F.col("rating"))), F.lit(" ("), _or_empty(F.col("review_count").cast("string")), F.lit(" reviews)")),
        _or_empty(F.col("price")),
        F.concat(_or_empty(F.col("address1")), F.lit(", "), _or_empty(F.col("city"))),
    )
    return with_pos.select("rank", "id", "latitude", "longitude", F.col("name").alias("tooltip"), label.alias("label"))


def lookup_listing(dim: DataFrame, listing_id: str) -> DataFrame:
    """One dimension row by exact id; repeated rows give one; no match gives
    nothing."""
    hit = dim.where(F.col("id") == F.lit(listing_id)).select(
        "id", "name", "latitude", "longitude", "city", "popularity_score"
    )
    return hit.limit(1)


def top_listings(dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most popular distinct listings, ranked from 1."""
    return top_ranked(distinct_listings(dim), popularity_order(), k).select(
        "rank", "id", "name", "city", "popularity_score", "rating", "review_count"
    )
