"""Listing scores and category extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.schemas import CATEGORIES_JSON


def popularity_score(rating: Column, review_count: Column) -> Column:
    """``round(rating * ln(review_count + 1), 3)``, halves away from zero.

    NULL when either input is NULL; zero reviews score 0.
    """
    return F.round(rating * F.log(review_count + F.lit(1)), 3)


def category_titles(categories_json: Column) -> Column:
    """Titles of a JSON array of ``{alias, title}`` in source order.

    Repeats are kept, entries without a title are skipped, and NULL, '' or
    '[]' (or unparsable text) give an empty array.
    """
    parsed = F.from_json(categories_json, CATEGORIES_JSON)
    titles = F.transform(parsed, lambda e: e["title"])
    return F.coalesce(F.filter(titles, lambda t: t.isNotNull()), F.array().cast("array<string>"))


def default_price(price: Column, default: str = "Unknown") -> Column:
    """A NULL price tier becomes ``default``; an empty string is kept."""
    return F.coalesce(price, F.lit(default))
