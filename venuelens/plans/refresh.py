"""Refreshing the marts: the gated full rebuild and the incremental merge.

Plain Parquet has no atomic overwrite, and Spark will not overwrite a table
it is reading.  Every build therefore goes to a fresh folder under the
warehouse, and a small append-only publication log names the folder readers
should use; publishing is one appended row, written only after the checks
pass, so a failed build leaves the previously published marts in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import marts, quality, staging
from venuelens.plans import loading
from venuelens.schemas import DIM_COLUMNS, HOURS_COLUMNS, RAW_COLUMNS
from venuelens.sources import rawstore, sinks

REPORT_SCHEMA = (
    "stage string, check_name string, table_name string, column_name string, "
    "severity string, failures bigint, status string"
)


def publication_log(warehouse: str) -> str:
    return os.path.join(warehouse, "_publications")


def new_build_id() -> str:
    """A fresh name for a build, in order of time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, warehouse: str, build_dir: str) -> None:
    """Record ``build_dir`` as the current marts (one appended row)."""
    row = spark.createDataFrame(
        [(build_dir, dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex)],
        "location string, published_at timestamp, build_id string",
    )
    sinks.append_table(row.coalesce(1), publication_log(warehouse))


def published_location(spark: SparkSession, warehouse: str) -> str | None:
    """The most recently published build folder, or None."""
    if not sinks.path_exists(spark, publication_log(warehouse)):
        return None
    latest = spark.read.parquet(publication_log(warehouse)).orderBy(F.col("published_at").desc()).limit(1).collect()
    return latest[0]["location"] if latest else None


def read_published(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A published mart (``dim_listings`` or ``fct_hours``)."""
    loc = published_location(spark, warehouse)
    if loc is None:
        raise FileNotFoundError(f"no marts published under {warehouse}")
    return spark.read.parquet(os.path.join(loc, table))


def build_marts(history: DataFrame, aliases: DataFrame, build_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the dimension, then the hours fact read from it, in ``build_dir``."""
    dim = sinks.replace_table(marts.dim_listings(staging.stage_listings(history), aliases), os.path.join(build_dir, "dim_listings"))
    return dim, sinks.replace_table(marts.fct_hours(dim), os.path.join(build_dir, "fct_hours"))


def _line(stage, check, table, column, severity, failures):
    if failures is None:
        status = "skipped"
    elif failures == 0:
        status = "pass"
    else:
        status = "warn" if severity == "warn" else "fail"
    return (stage, check, table, column, severity, None if failures is None else int(failures), status)


def raw_gate(history: DataFrame) -> list[tuple]:
    """Row count, missing ids and out-of-range ratings of the whole history,
    folded into one aggregate."""
    r = F.col("rating")
    agg = history.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("id").isNull()).alias("missing"),
        F.count_if(r.isNotNull() & ((r < 0) | (r > 5))).alias("bad_rating"),
    ).first()
    return [
        _line("raw", "row_count", "raw_listings", "", "error", 1 if agg["n"] == 0 else 0),
        _line("raw", "missing", "raw_listings", "id", "error", agg["missing"]),
        _line("raw", "valid_range", "raw_listings", "rating", "error", agg["bad_rating"]),
    ]


MART_CHECKS = [
    ("unique", "dim_listings", "id", "error"),
    ("not_null", "dim_listings", "id", "error"),
    ("not_null", "dim_listings", "rating", "error"),
    ("not_null", "dim_listings", "popularity_score", "error"),
    ("not_null", "dim_listings", "is_closed", "error"),
    ("not_null", "dim_listings", "city", "error"),
    ("known_city", "dim_listings", "city", "warn"),
    ("not_null", "fct_hours", "restaurant_id", "error"),
    ("not_null", "fct_hours", "day_of_week", "error"),
    ("accepted_values", "fct_hours", "day_of_week", "error"),
    ("relationship", "fct_hours", "restaurant_id", "error"),
]


def mart_gate(dim: DataFrame, hours: DataFrame, known: DataFrame | None = None) -> list[tuple]:
    """The mart checks over stored marts: null counts folded into one
    aggregate per table; uniqueness, accepted values, relationship and
    known-city checks as their own passes.  Without ``known`` cities that check is
    skipped."""
    dn = dim.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("id", "rating", "popularity_score", "is_closed", "city")]).first()
    hn = hours.agg(
        F.count_if(F.col("restaurant_id").isNull()).alias("restaurant_id"),
        F.count_if(F.col("day_of_week").isNull()).alias("day_of_week"),
    ).first()
    counts = {
        ("unique", "dim_listings", "id"): quality.duplicates(dim, "id").count(),
        ("known_city", "dim_listings", "city"): None if known is None else quality.unknown_values(dim, "city", known, "city").count(),
        ("accepted_values", "fct_hours", "day_of_week"): quality.not_accepted(hours, "day_of_week", quality.WEEKDAYS).count(),
        ("relationship", "fct_hours", "restaurant_id"): quality.orphans(hours, "restaurant_id", dim, "id").agg(
            F.coalesce(F.sum("n_rows"), F.lit(0))
        ).first()[0],
    }
    for c in ("id", "rating", "popularity_score", "is_closed", "city"):
        counts[("not_null", "dim_listings", c)] = dn[c]
    for c in ("restaurant_id", "day_of_week"):
        counts[("not_null", "fct_hours", c)] = hn[c]
    return [_line("mart", ch, t, col, sev, counts[(ch, t, col)]) for ch, t, col, sev in MART_CHECKS]


def gated_refresh(
    spark: SparkSession,
    pages: DataFrame,
    snapshot_paths: list[str],
    append_dir: str,
    aliases: DataFrame,
    known: DataFrame,
    warehouse: str,
) -> DataFrame:
    """Append landed runs, gate the raw history, rebuild both marts in a fresh
    folder, gate them and publish only when no error-level check failed.

    Returns the check report.  When a raw check fails the marts are not
    built and their checks are reported as skipped.
    """
    build_id = new_build_id()
    load = loading.load_landed_runs(spark, pages, snapshot_paths, append_dir)
    rejected = load.verdicts.where(~F.col("accepted")).count()
    lines = [_line("append", "rejected_runs", "response_pages", "", "warn", rejected)]
    history = rawstore.read_history(spark, snapshot_paths, append_dir)
    raw_lines = raw_gate(history)
    lines += raw_lines
    if any(l[6] == "fail" for l in raw_lines):
        lines += [_line("mart", ch, t, col, sev, None) for ch, t, col, sev in MART_CHECKS]
    else:
        build_dir = os.path.join(warehouse, "builds", build_id)
        dim, hours = build_marts(history, aliases, build_dir)
        mart_lines = mart_gate(dim, hours, known)
        lines += mart_lines
        if not any(l[6] == "fail" for l in mart_lines):
            publish(spark, warehouse, build_dir)
    return spark.createDataFrame(lines, REPORT_SCHEMA)


# Incremental store: state, dimension and hours carry a hash bucket of the
# listing id.  A merge writes the buckets its batch touches as a new version of
# all three tables; one appended log entry per bucket then makes it current.
DEFAULT_BUCKETS = 64
VERSIONS = "_versions"


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def current_state(raw: DataFrame) -> DataFrame:
    """The newest raw row of every listing, closed ones included, in the raw
    layout: the state an incremental merge starts from."""
    return staging.latest_per_key(staging.drop_null_keys(raw)).select(*RAW_COLUMNS)


def merge_batch(
    current: DataFrame, dim: DataFrame, hours: DataFrame, batch: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a batch of new raw rows into the current state, the dimension and
    the hours fact, touching only the ids present in the batch.

    Newest-row-wins is associative, so the new state of a touched id is the
    newest of its current row and its batch rows; untouched ids keep their
    rows.  Returns (state, dimension with a ``changed`` flag, hours).
    Merging the same batch twice gives the same tables.
    """
    rows = batch.select(*RAW_COLUMNS).where(F.col("id").isNotNull())
    ids = rows.select("id").distinct()
    touched_state = staging.latest_per_key(current.join(ids, "id", "left_semi").unionByName(rows))
    state = current.join(ids, "id", "left_anti").unionByName(touched_state)
    fresh_dim = marts.dim_listings(staging.clean_newest(touched_state), aliases)
    kept = dim.join(ids, "id", "left_anti")
    new_dim = kept.withColumn("changed", F.lit(False)).unionByName(fresh_dim.withColumn("changed", F.lit(True)))
    kept_hours = hours.join(ids.withColumnRenamed("id", "restaurant_id"), "restaurant_id", "left_anti")
    new_hours = kept_hours.unionByName(marts.fct_hours(fresh_dim))
    return state, new_dim.select(*DIM_COLUMNS, "changed"), new_hours.select(*HOURS_COLUMNS)


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("bucket int, version long, folder string").parquet(os.path.join(store, VERSIONS))


def has_store(spark: SparkSession, store: str) -> bool:
    """Whether anything has been stored under ``store``."""
    return sinks.path_exists(spark, os.path.join(store, VERSIONS))


def touched_buckets(rows: DataFrame, buckets: int) -> list[int]:
    """The buckets that hold ids of ``rows``."""
    return [r[0] for r in rows.select(_bucket("id", buckets).alias("b")).distinct().collect()]


def write_version(spark: SparkSession, store: str, tables: dict[str, DataFrame], touched: list[int], buckets: int) -> None:
    """Store the given buckets of all tables, empty ones too, and make them
    current together."""
    folder = f"version-{uuid.uuid4().hex}"
    for name, df in tables.items():
        key = "restaurant_id" if name == "fct_hours" else "id"
        # Dealt by hash: ranges would first be sampled, which merges everything twice.
        dealt = df.withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
        dealt.write.parquet(os.path.join(store, folder, name))
    version = 1
    if has_store(spark, store):
        version += _versions(spark, store).agg(F.max("version")).first()[0] or 0
    log = spark.createDataFrame([(b, version, folder) for b in touched], "bucket int, version long, folder string")
    sinks.append_table(log.coalesce(1), os.path.join(store, VERSIONS))


def initial_build(spark: SparkSession, store: str, raw: DataFrame, aliases: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Full build of state, dimension and hours under ``store``; the dimension
    is materialised before the hours fact is derived from it."""
    state = sinks.cut_lineage(current_state(raw))
    dim = sinks.cut_lineage(marts.dim_listings(staging.clean_newest(state), aliases))
    tables = {"state": state, "dim_listings": dim, "fct_hours": marts.fct_hours(dim)}
    write_version(spark, store, tables, list(range(buckets)), buckets)


def read_store(spark: SparkSession, store: str, table: str, only: list[int] | None = None) -> DataFrame:
    """A table of the incremental store: the current version of every bucket,
    or of the buckets in ``only``."""
    newest = _versions(spark, store).groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    parts: dict[str, list[int]] = {}
    for row in newest.collect():
        if only is None or row["bucket"] in only:
            parts.setdefault(row["folder"], []).append(row["bucket"])
    found = [spark.read.parquet(os.path.join(store, f, table)).where(F.col("bucket").isin(b)) for f, b in sorted(parts.items())]
    return rawstore.union_batches(*found).drop("bucket")


def upsert(spark: SparkSession, store: str, batch: DataFrame, aliases: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``batch`` into the stored state, dimension and hours fact.

    Only the buckets holding ids of the batch are read, merged and written, as
    a new version; a listing that closed leaves its bucket, even when it was the
    last one.  Returns the whole merged dimension with ``changed`` true for rows
    whose id is in the batch.
    """
    rows = sinks.cut_lineage(batch.select(*RAW_COLUMNS).where(F.col("id").isNotNull()))
    touched = touched_buckets(rows, buckets)
    if touched:
        old = {t: read_store(spark, store, t, touched) for t in ("state", "dim_listings", "fct_hours")}
        state, dim, hours = merge_batch(old["state"], old["dim_listings"].select(*DIM_COLUMNS), old["fct_hours"], rows, aliases)
        tables = {"state": state, "dim_listings": dim.drop("changed"), "fct_hours": hours}
        write_version(spark, store, tables, touched, buckets)
    ids = rows.select("id").distinct().withColumn("changed", F.lit(True))
    merged = read_store(spark, store, "dim_listings").select(*DIM_COLUMNS)
    return merged.join(ids, "id", "left").withColumn("changed", F.coalesce("changed", F.lit(False))).select(*DIM_COLUMNS, "changed")
