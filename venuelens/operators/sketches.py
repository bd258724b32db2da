"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.search import listings_by_city


def popularity_quantiles(dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of popularity per city from a mergeable
    quantile summary (rank error at most n / ``accuracy``), with the exact
    listing count; NULL city is its own group."""
    d = listings_by_city(dim).where(F.col("popularity_score").isNotNull())
    q = F.percentile_approx("popularity_score", [0.5, 0.9], accuracy)
    return d.groupBy("city").agg(F.count(F.lit(1)).alias("listings"), q.alias("q")).select(
        "city", "listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
