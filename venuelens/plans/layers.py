"""Materialising the layers: staging and the city-mapped listings as views,
the dimension and the hours fact as replaced tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators import marts, staging
from venuelens.sources import sinks


@dataclass
class Layers:
    staged: DataFrame
    city_mapped: DataFrame
    dim: DataFrame
    hours: DataFrame


def city_mapped(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Staged listings with the canonical city as the last column (all
    listings, closed ones included)."""
    mapped = marts.canonicalize_city(staged, aliases)
    return mapped.select(*[c for c in mapped.columns if c != "city"], F.col("city"))


def materialize_layers(raw: DataFrame, aliases: DataFrame, target_dir: str, view_prefix: str = "") -> Layers:
    """Register ``stg_listings`` and ``int_listings_city_mapped`` as temporary
    views (lazy, recomputed on use) and write ``dim_listings`` and
    ``fct_hours`` under ``target_dir`` as replaced tables, the fact read
    from the written dimension."""
    staged = staging.stage_listings(raw)
    mapped = city_mapped(staged, aliases)
    staged.createOrReplaceTempView(view_prefix + "stg_listings")
    mapped.createOrReplaceTempView(view_prefix + "int_listings_city_mapped")
    dim = sinks.replace_table(marts.dim_listings(staged, aliases), os.path.join(target_dir, "dim_listings"))
    hours = sinks.replace_table(marts.fct_hours(dim), os.path.join(target_dir, "fct_hours"))
    return Layers(staged=staged, city_mapped=mapped, dim=dim, hours=hours)
