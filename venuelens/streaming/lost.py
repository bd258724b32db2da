"""Listings that the search service stopped showing, watched as a stream.

The state is small and only ever grows outwards: the first and last sighting of
each listing within every stretch of half the allowed absence.  Sightings of one
stretch are never too far apart, so all absences can be told from these rows, in
whatever order the sightings arrive.  A late row changes its stretch, and with it
what the next report says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.schemas import RAW
from venuelens.streaming.jobs import stream_files

DAY_US = 86_400 * 1_000_000
STATE = "id string, stretch long, first long, last long"


def sighting_stretches(raw: DataFrame, days: int = 200) -> DataFrame:
    """First and last sighting (in microseconds) per listing and stretch of time;
    works on a stream as well, without dropping late rows."""
    at = F.unix_micros("ingestion_timestamp")
    seen = raw.where(F.col("id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    return seen.groupBy("id", F.floor(at / F.lit(days * DAY_US // 2)).alias("stretch")).agg(F.min(at).alias("first"), F.max(at).alias("last"))


def lost_listings(stretches: DataFrame, days: int = 200) -> DataFrame:
    """Absences of more than ``days`` days: ``id``, ``last_seen`` and ``returned_at``
    (NULL while the listing has not come back).  A listing also counts as absent
    from its last sighting to the greatest stamp of any.  Repeated and outdated rows
    of a stretch do no harm."""
    whole = stretches.groupBy("id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    newest = stretches.agg(F.max("last")).first()[0] or 0
    back = F.lead("first").over(Window.partitionBy("id").orderBy("stretch"))
    gaps = whole.withColumn("back", back).where(F.coalesce("back", F.lit(newest)) - F.col("last") > days * DAY_US)
    return gaps.select("id", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("back").alias("returned_at"))


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The newest report under ``store``; can be read while the stream runs."""
    reports = spark.read.schema("batch long, id string, last_seen timestamp, returned_at timestamp").parquet(os.path.join(store, "reports"))
    newest = reports.agg(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == newest).where("id is not null").drop("batch")


def stream_lost_listings(spark: SparkSession, raw_folder: str, raw_glob: str, store: str, checkpoint: str, days: int = 200, max_files: int | None = None) -> DataFrame:
    """Keep a report of lost listings while sightings stream in; returns the report
    after the available files.

    Every micro-batch stores the stretches it changed, then a new report.  A batch
    repeated after a crash replaces its own files only, and the stream goes on from
    its checkpoint.
    """
    changed = os.path.join(store, "stretches")

    def report(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changed, f"batch={number}"))
        known = spark.read.schema(STATE).parquet(changed)
        # One row without an id, so that a report without absences is there too.
        found = lost_listings(known, days).unionByName(spark.sql("select string(null) id, timestamp(null) last_seen, timestamp(null) returned_at"))
        found.write.mode("overwrite").parquet(os.path.join(store, "reports", f"batch={number}"))

    source = stream_files(spark, raw_folder, raw_glob, RAW, max_files)
    query = (
        sighting_stretches(source, days).writeStream.outputMode("update").foreachBatch(report)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_report(spark, store)
