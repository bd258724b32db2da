"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from venuelens import schemas
from venuelens.session import prepare
from venuelens.sources.sinks import replace_table


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema
    (and apply the session settings the operators rely on)."""
    prepare(spark)
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the raw sighting history, which may span several Parquet locations
    (for example an archived snapshot plus the live append folder)."""
    prepare(spark)
    return spark.read.schema(schemas.RAW).parquet(*paths)


def read_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a headed CSV lookup (city aliases, known cities, labels) as a table."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).option("header", True).csv(path)


def load_lookup(spark: SparkSession, path: str, name: str, target: str) -> DataFrame:
    """Store a lookup file, headed CSV or Parquet, as the table at ``target`` and
    return it as read back."""
    prepare(spark)
    rows = read_seed_csv(spark, path, name) if path.endswith(".csv") else spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)
    return replace_table(rows, target)
