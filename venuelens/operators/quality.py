"""Data-quality checks on the raw history, the lookups and the marts.

Every check can return its violating rows; :func:`report_row` turns a
failure count into one line of a check report
``(stage, check_name, table_name, column_name, severity, failures, status)``.
Checks that only count are folded into one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.joins import broadcast_if_small

WEEKDAYS = [0, 1, 2, 3, 4, 5, 6]


def status_of(failures: Column, warn: bool = False) -> Column:
    """'pass' at zero failures, else 'fail' (or 'warn' for warn-level checks)."""
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("warn" if warn else "fail"))


def row_count(df: DataFrame) -> DataFrame:
    """The table is not empty: one row with ``n_rows`` and a status."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "status", F.when(F.col("n_rows") > 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def missing(df: DataFrame, column: str = "id") -> Column:
    """Count of rows whose ``column`` is NULL, as an aggregate expression."""
    return F.count_if(F.col(column).isNull())


def out_of_range(df: DataFrame, column: str = "rating", low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside [low, high]."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < low) | (c > high)))


def duplicates(df: DataFrame, column: str = "id") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2
    )


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """NULL counts of several columns in one pass, one row per column."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("failures").cast("long"))


def not_accepted(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(values)).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with row counts."""
    keys = parent.select(F.col(parent_key).alias("__pk")).distinct()
    c = child.where(F.col(key).isNotNull())
    missing_rows = c.join(keys, c[key] == keys["__pk"], "left_anti")
    return missing_rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def unknown_values(df: DataFrame, column: str, accepted: DataFrame, accepted_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` is not an accepted value (exact)."""
    known = broadcast_if_small(accepted.select(F.col(accepted_column).alias("__ok")).distinct())
    rows = df.where(F.col(column).isNotNull())
    return rows.join(known, rows[column] == known["__ok"], "left_anti")


def alias_duplicates(aliases: DataFrame) -> DataFrame:
    """Crosswalk spellings listed more than once, with their row count and
    number of distinct targets."""
    return aliases.groupBy("raw_city").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("canonical_city").alias("targets")
    ).where(F.col("copies") >= 2)


def check_missing_report(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Keyless rows in the raw history ('raw') and in every flattened landed
    payload ('landed')."""
    tagged = raw.select(F.lit("raw").alias("source"), "id").unionByName(landed.select(F.lit("landed").alias("source"), "id"))
    counts = tagged.groupBy("source").agg(missing(tagged).cast("long").alias("failures"))
    spine = raw.sparkSession.createDataFrame([("raw",), ("landed",)], "source string")
    out = spine.join(counts, "source", "left").select("source", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
    return out.withColumn("status", status_of(F.col("failures")))


def valid_range_rows(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Ratings outside 0 to 5 in the raw history and the appended landed rows."""
    cols = ["id", "rating", "ingestion_timestamp"]
    both = raw.select(F.lit("raw").alias("source"), *cols).unionByName(landed.select(F.lit("landed").alias("source"), *cols))
    return out_of_range(both, "rating")


def mart_not_null(dim: DataFrame, hours: DataFrame) -> DataFrame:
    """NULL counts of the seven required mart columns, with statuses."""
    out = null_counts(dim, "dim_listings", ["id", "rating", "popularity_score", "is_closed", "city"]).unionByName(
        null_counts(hours, "fct_hours", ["restaurant_id", "day_of_week"])
    )
    return out.withColumn("status", status_of(F.col("failures")))
