"""From the raw sighting history to the current, cleaned listing per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.cities import clean_city
from venuelens.schemas import STAGE_COLUMNS

def newest_first() -> list[Column]:
    """Greatest stamp first (NULL stamps last), then greatest load order."""
    return [F.col("ingestion_timestamp").desc_nulls_last(), F.col("ingest_seq").desc()]


def drop_null_keys(raw: DataFrame, key: str = "id") -> DataFrame:
    """Remove keyless rows before deduplication."""
    return raw.where(F.col(key).isNotNull())


def latest_per_key(df: DataFrame, key: str = "id", order: list[Column] | None = None) -> DataFrame:
    """Keep the newest whole row per ``key``.

    A row_number = 1 filter is planned as a partial per-partition group limit
    before the shuffle on ``key`` and a final one after it, so a listing seen
    millions of times ships at most one row per input partition.
    """
    w = Window.partitionBy(key).orderBy(*(order or newest_first()))
    return df.withColumn("__newest", F.row_number().over(w)).where(F.col("__newest") == 1).drop("__newest")


def stage_listings(raw: DataFrame, state_code: str = "ca") -> DataFrame:
    """Newest version of each listing with the owner-typed city cleaned.

    The whole winning row is kept, NULLs included; nothing is taken from older
    rows.  ``city_raw`` keeps the original text.  Cleaning runs after the
    deduplication, on surviving rows only.
    """
    return clean_newest(latest_per_key(drop_null_keys(raw)), state_code)


def clean_newest(newest: DataFrame, state_code: str = "ca") -> DataFrame:
    """Staged columns of rows that are already the newest per id: the city is
    cleaned and the original kept as ``city_raw``."""
    return newest.withColumn("city_raw", F.col("city")).withColumn(
        "city", clean_city(F.col("city_raw"), state_code)
    ).select(*STAGE_COLUMNS)
