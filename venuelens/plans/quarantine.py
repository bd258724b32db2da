"""A refresh that publishes every sound listing and sets the others aside."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.hours import valid_day, valid_time
from venuelens.operators import marts, staging
from venuelens.plans import refresh
from venuelens.schemas import DIM_COLUMNS, HOURS_JSON
from venuelens.sources import sinks


def has_bad_hours(business_hours: Column) -> Column:
    """Whether any open period lacks a weekday from 0 to 6 or a valid HHMM
    start or end."""
    sound = lambda p: F.coalesce(valid_day(p["day"]) & valid_time(p["start"]) & valid_time(p["end"]), F.lit(False))
    in_block = lambda b: F.coalesce(F.exists(b["open"], lambda p: ~sound(p)), F.lit(False))
    return F.coalesce(F.exists(F.from_json(business_hours, HOURS_JSON), in_block), F.lit(False))


def hold_back_reasons(dim: DataFrame) -> DataFrame:
    """``(id, reasons)`` of every dimension id; no reasons, no objection.  Equal
    rows count once."""
    per_id = dim.select(*DIM_COLUMNS).distinct().groupBy("id").agg(
        (F.count(F.lit(1)) > 1).alias("repeated_id"),
        *(F.bool_or(F.col(c).isNull()).alias(f"null_{c}") for c in ("rating", "popularity_score", "city")),
        F.bool_or(has_bad_hours(F.col("business_hours"))).alias("bad_hours"),
    )
    return per_id.select("id", F.array_compact(F.array(*(F.when(F.col(c), F.lit(c)) for c in per_id.columns[1:]))).alias("reasons"))


def quarantine_refresh(spark: SparkSession, history: DataFrame, aliases: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild and publish the marts from all sound rows of ``history``.

    Raw rows with a rating outside 0 to 5 are stored under ``warehouse`` as
    ``quarantine/<build>/raw_listings``, so an older row of the listing may
    count; listings held back are stored beside them with their reasons.  The
    new marts pass every error check before both are published together.
    Returns ``(id, published, reasons, hours_rows)``, one row per listing.
    """
    build = refresh.new_build_id()
    aside, build_dir = os.path.join(warehouse, "quarantine", build), os.path.join(warehouse, "builds", build)
    bad_rating = F.coalesce((F.col("rating") < 0) | (F.col("rating") > 5), F.lit(False))
    sinks.replace_table(history.where(bad_rating), os.path.join(aside, "raw_listings"))
    dim = sinks.replace_table(marts.dim_listings(staging.stage_listings(history.where(~bad_rating)), aliases), os.path.join(aside, "candidates"))
    verdicts = sinks.replace_table(hold_back_reasons(dim), os.path.join(aside, "verdicts"))
    held = verdicts.where(F.size("reasons") > 0)
    sinks.replace_table(dim.join(held, "id"), os.path.join(aside, "dim_listings"))

    sound = dim.join(held, "id", "left_anti").select(*DIM_COLUMNS).distinct()
    new_dim = sinks.replace_table(sound, os.path.join(build_dir, "dim_listings"))
    hours = sinks.replace_table(marts.fct_hours(new_dim), os.path.join(build_dir, "fct_hours"))
    failed = [line[1:4] for line in refresh.mart_gate(new_dim, hours) if line[6] == "fail"]
    if failed:
        raise RuntimeError(f"the marts were not published, checks failed: {failed}")
    refresh.publish(spark, warehouse, build_dir)

    periods = hours.groupBy(F.col("restaurant_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return verdicts.join(periods, "id", "left").select("id", (F.size("reasons") == 0).alias("published"), "reasons", F.coalesce("n", F.lit(0)).cast("long").alias("hours_rows"))
