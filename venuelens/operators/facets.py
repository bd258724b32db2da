"""Options of the search with the number of listings each would give."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.hours import open_at, opening_periods


def facet_counts(
    dim: DataFrame, cities: Sequence[str] = (), categories: Sequence[str] = (), transactions: Sequence[str] = (), open_day: int | None = None, open_time: str | None = None
) -> DataFrame:
    """Per facet and option of the dimension, how many listings have the option and
    pass the rest of the selection: its other two facets and its opening time.

    Values chosen within the option's own facet don't count, since they are
    alternatives.  Options without a listing stay, with 0.  ``selected`` marks the
    chosen ones.  A listing counts once, also with several dimension rows.

    One pass notes which parts of the selection each row fails; an option then
    counts the rows that fail nothing but its own facet.
    """
    chosen = {"city": list(cities), "category": list(categories), "transaction": list(transactions)}
    held = {"city": F.array("city"), "category": F.col("category_titles"), "transaction": F.col("transactions")}

    def passes(facet: str) -> Column:
        if not chosen[facet]:
            return F.lit(True)
        return F.coalesce(F.arrays_overlap(held[facet], F.array(*map(F.lit, chosen[facet]))), F.lit(False))

    is_open = F.lit(True) if open_day is None else open_at(opening_periods(F.col("business_hours")), open_day, open_time)
    rows = dim.select("id", *(held[f].alias(f) for f in held), *(passes(f).alias(f"in_{f}") for f in held), is_open.alias("is_open"))

    def options(facet: str) -> Column:
        others = F.col("is_open")
        for other in held:
            if other != facet:
                others = others & F.col(f"in_{other}")
        one = lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value"), others.alias("counts"))
        return F.transform(F.filter(F.array_distinct(F.coalesce(facet, F.array().cast("array<string>"))), lambda v: v.isNotNull()), one)

    listed = rows.select("id", F.explode(F.concat(*map(options, held))).alias("o")).select("id", "o.*")
    counts = listed.groupBy("facet", "value").agg(F.count_distinct(F.when(F.col("counts"), F.col("id"))).alias("listings"))
    marks = [F.col("value").isin(v) & (F.col("facet") == f) for f, v in chosen.items() if v]
    selected = F.lit(False)
    for mark in marks:
        selected = selected | mark
    return counts.select("facet", "value", "listings", selected.alias("selected"))
