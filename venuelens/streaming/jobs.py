"""Streaming versions of the load, the newest-listing state and the fetch
monitor.

Every job reads files as a stream and applies each micro-batch with
``foreachBatch`` to stored Parquet tables: applying a batch twice (a retry after a
failure) gives the same tables, so a restart from the checkpoint never duplicates
output.  No watermark drops late rows: state is kept in the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import ingest, staging
from venuelens.plans import loading, refresh
from venuelens.schemas import FLAT_COLUMNS, PAGE_KEY, RAW, RAW_COLUMNS, RESPONSE_PAGES
from venuelens.sources import rawstore, sinks
from venuelens.sources.responses import log_once
from venuelens.session import prepare

# Current listings are stored in this many hash buckets of id, so a batch
# rewrites only the buckets it touched.
STATE_BUCKETS = 64


def stream_files(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int | None = None) -> DataFrame:
    """Files matching ``file_glob`` anywhere under ``folder`` (arrivals may
    land in sub-folders) as a stream."""
    prepare(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# --- streaming load ---------------------------------------------------------

def stream_ingest_pages(
    spark: SparkSession, pages_folder: str, pages_glob: str, raw_paths: list[str], store: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Load landed pages continuously until the available files are done;
    returns the accepted rows as stored (the same rows a batch load gives).

    Each micro-batch is one load of the append-only store, which skips pages
    that it already holds, so a repeated micro-batch adds nothing."""
    base = ingest.max_ingest_seq(spark.read.schema(RAW).parquet(*raw_paths))
    append_dir = os.path.join(store, "raw_appended")
    source = stream_files(spark, pages_folder, pages_glob, RESPONSE_PAGES, max_files)
    query = (
        source.writeStream.foreachBatch(lambda df, _id: loading.load_pages(spark, df, append_dir, base))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rawstore.appended_rows(spark, append_dir).select(*PAGE_KEY, *FLAT_COLUMNS, "ingest_seq")


# --- newest listing per id --------------------------------------------------

def upsert_latest(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Merge a micro-batch of raw sightings into the stored current listings.  A
    row replaces the stored one only if it is newer (stamp, NULLs last, then load
    order), so late rows never win over newer ones.

    The hash buckets that the batch touches are written as a new version, which
    counts once it is whole; a crash before that leaves the stored ones as they
    were, and the repeated batch gives the same listings."""
    rows = sinks.cut_lineage(staging.latest_per_key(staging.drop_null_keys(batch.select(*RAW_COLUMNS))))
    touched = refresh.touched_buckets(rows, STATE_BUCKETS)
    if refresh.has_store(spark, store):
        rows = staging.latest_per_key(refresh.read_store(spark, store, "current", touched).unionByName(rows)) if touched else rows
    else:
        touched = list(range(STATE_BUCKETS))
    if touched:
        refresh.write_version(spark, store, {"current": rows}, touched, STATE_BUCKETS)


def stream_latest_listings(
    spark: SparkSession, raw_folder: str, raw_glob: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Maintain the newest cleaned version of every listing while sightings
    stream in; returns the current listings after the available files."""
    source = stream_files(spark, raw_folder, raw_glob, RAW, max_files)
    query = (
        source.writeStream.foreachBatch(lambda df, _id: upsert_latest(spark, df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return staging.clean_newest(refresh.read_store(spark, table, "current").select(*RAW_COLUMNS))


# --- fetch monitor ----------------------------------------------------------

def fetch_status_stream(pages: DataFrame) -> DataFrame:
    """Requests and retried requests per run, UTC hour and status, exact
    repeats once; no row is dropped for lateness.  The stream remembers the page
    and time of each request, never its reply."""
    return log_once(pages).groupBy("run_id", F.window("fetched_at", "1 hour").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("attempts") > 1).alias("retried")
    ).select("run_id", F.col("w.start").alias("window_start"), "status", "requests", "retried")


def stream_fetch_status(
    spark: SparkSession, pages_folder: str, pages_glob: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Run the fetch monitor over the available files; each micro-batch
    replaces the result table with the complete, updated counts."""
    counts = fetch_status_stream(stream_files(spark, pages_folder, pages_glob, RESPONSE_PAGES, max_files))
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _id: df.write.mode("overwrite").parquet(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)
