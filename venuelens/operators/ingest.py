"""Fetch-log analytics and the load of landed pages into the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.schemas import KNOWN_PAYLOAD_KEYS
from venuelens.sources.responses import flatten_payloads, log_once, page_sizes, unnest_pages, usable_pages

# Deepest offset a walk may request, and the page size of the service.
MAX_OFFSET = 950
PAGE_SIZE = 50


def landed_rows(pages: DataFrame) -> DataFrame:
    """Flattened payload rows of the pages a load uses: status 200 with a
    listing array, latest row per page, exact repeats once."""
    return flatten_payloads(unnest_pages(usable_pages(pages, require_listings=True)))


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Rows of runs without a keyless payload."""
    bad = rows.where(F.col("id").isNull()).select("run_id").distinct()
    return rows.join(bad, "run_id", "left_anti")


def max_ingest_seq(raw: DataFrame) -> int:
    """Greatest stored ``ingest_seq`` (0 for an empty history); a single
    scalar read back to the driver."""
    value = raw.agg(F.max("ingest_seq")).first()[0]
    return int(value) if value is not None else 0


def ingest_stats(pages: DataFrame) -> DataFrame:
    """Per run with a usable page: payloads fetched, distinct ids among them
    and payloads without id (0, 0, 0 for runs whose pages were empty)."""
    usable = usable_pages(pages)
    exploded = usable.select(
        "run_id", F.posexplode_outer("parsed.businesses").alias("pos", "payload")
    ).withColumn("id", F.get_json_object("payload", "$.id"))
    return exploded.groupBy("run_id").agg(
        F.count("pos").alias("listings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("pos").isNotNull() & F.col("id").isNull()).alias("missing_ids"),
    )


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Request log per run and status: requests, retried requests and the
    first and last fetch time (exact repeats once)."""
    return log_once(pages).groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def cell_yield(pages: DataFrame) -> DataFrame:
    """What each cell walk of each run yielded; ``truncated`` flags walks
    that the service cut short (a reported total above what was fetched, or
    an offset-limit rejection), which need finer cells."""
    usable = usable_pages(pages)
    per_page = usable.select(
        "run_id", "cell_seq", "page_offset", F.col("parsed.total").alias("total"),
        F.coalesce(F.size("parsed.businesses"), F.lit(0)).alias("n"),
        F.transform(F.coalesce("parsed.businesses", F.array().cast("array<string>")),
                    lambda p: F.get_json_object(p, "$.id")).alias("ids"),
    )
    per_cell = per_page.groupBy("run_id", "cell_seq").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.greatest(F.col("n"), F.lit(0))).cast("long").alias("listings"),
        F.max("page_offset").alias("deepest_offset"),
        F.max("total").alias("reported_total"),
    )
    ids = per_page.select("run_id", "cell_seq", F.explode("ids").alias("id")).groupBy("run_id", "cell_seq").agg(
        F.count_distinct("id").alias("distinct_ids")
    )
    rejected = pages.where(F.col("status") == 400).select("run_id", "cell_seq").distinct().withColumn("had_400", F.lit(True))
    out = per_cell.join(ids, ["run_id", "cell_seq"], "left").join(rejected, ["run_id", "cell_seq"], "left")
    return out.select(
        "run_id", "cell_seq", "pages", "listings",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        "deepest_offset", "reported_total",
        (F.coalesce(F.col("reported_total") > F.col("listings"), F.lit(False)) | F.coalesce("had_400", F.lit(False))).alias("truncated"),
    )


def payload_key_drift(pages: DataFrame, known_keys: list[str] | None = None) -> DataFrame:
    """Top-level payload keys the raw layout does not map, with the number of
    payloads holding each and the first run it appeared in."""
    known = F.array(*[F.lit(k) for k in (known_keys or KNOWN_PAYLOAD_KEYS)])
    keys = unnest_pages(usable_pages(pages)).select(
        "run_id", F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("key_name")
    )
    unknown = keys.where(~F.array_contains(known, F.col("key_name")))
    return unknown.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("run_id").alias("first_run")
    )


def invalid_reasons(flat: DataFrame) -> DataFrame:
    """Flattened payloads with the reasons they could not be loaded or mapped:
    missing_id, rating_out_of_range, missing_coordinates (in that order).
    Rows without a reason get an empty array."""
    reasons = F.array_compact(F.array(
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(F.col("rating").isNotNull() & ((F.col("rating") < 0) | (F.col("rating") > 5)), F.lit("rating_out_of_range")),
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_coordinates")),
    ))
    return flat.withColumn("reasons", reasons)


def offset_cap(pages: DataFrame, max_offset: int = MAX_OFFSET, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per run, the usable offset limit learned from rejected deep pages
    (least of ``max_offset`` and each 400's offset minus a page), with the
    number of rejected (cell, offset) probes.  A 400 at offset 0 would give a
    negative cap and fails the job."""
    per_run = pages.groupBy("run_id").agg(
        F.min(F.when(F.col("status") == 400, F.col("page_offset") - page_size)).alias("low"),
        F.count_distinct(F.when(F.col("status") == 400, F.struct("cell_seq", "page_offset"))).alias("probes"),
    )
    cap = F.least(F.lit(max_offset), F.coalesce(F.col("low"), F.lit(max_offset)))
    checked = F.when(cap >= 0, cap).otherwise(
        F.raise_error(F.concat(F.lit("offset limit below zero in run "), F.col("run_id").cast("string")))
    )
    return per_run.select("run_id", checked.cast("int").alias("cap"), F.col("probes").cast("long"))


def cut_off_cells(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Cells (distinct cell_seq) with a full page at the offset limit of a run:
    more listings lie behind it."""
    full = page_sizes(pages).where(F.col("n") >= page_size)
    at_limit = full.join(offset_cap(pages, page_size=page_size), "run_id").where(F.col("page_offset") == F.col("cap"))
    return at_limit.select("cell_seq").distinct()


def resume_fetch_plan(pages: DataFrame, max_offset: int = MAX_OFFSET, page_size: int = PAGE_SIZE) -> DataFrame:
    """For each unfinished cell walk of each run, the next page a restart must
    request.

    A walk is finished by a short latest usable page, a full page at the
    deepest offset, or an offset-limit rejection.  Otherwise the next offset
    is one page above the deepest full page (0 without one), unless the run's
    learned limit already excludes it.
    """
    latest_page = Window.partitionBy("run_id", "cell_seq").orderBy(F.col("page_offset").desc())
    walk = page_sizes(pages).withColumn("__r", F.row_number().over(latest_page)).groupBy("run_id", "cell_seq").agg(
        F.max(F.when(F.col("n") >= page_size, F.col("page_offset"))).alias("deepest_full"),
        F.max(F.when((F.col("__r") == 1) & (F.col("n") < page_size), F.lit(True))).alias("short_end"),
    )
    cells = pages.groupBy("run_id", "cell_seq").agg(F.max(F.col("status") == 400).alias("had_400"))
    limits = pages.where(F.col("status") == 400).groupBy("run_id").agg(
        (F.min("page_offset") - page_size).alias("limit")
    )
    state = cells.join(walk, ["run_id", "cell_seq"], "left").join(limits, "run_id", "left")
    next_offset = F.coalesce(F.col("deepest_full") + page_size, F.lit(0))
    finished = (
        F.coalesce(F.col("short_end"), F.lit(False))
        | F.coalesce(F.col("deepest_full") >= max_offset, F.lit(False))
        | F.col("had_400")
        | F.coalesce(next_offset > F.col("limit"), F.lit(False))
    )
    return state.where(~finished).select("run_id", "cell_seq", next_offset.cast("int").alias("next_offset"))


def approx_distinct_per_run(unnested: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listing ids per run from a mergeable HLL sketch
    (relative standard error about 1.04 / sqrt(2^lg_config_k), under 1% at
    the default), beside the exact payload count.  Small sets are held
    exactly by the sketch's list mode."""
    with_id = unnested.withColumn("id", F.get_json_object("payload", "$.id")).where(F.col("id").isNotNull())
    return with_id.groupBy("run_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).cast("double").alias("approx_ids"),
        F.count(F.lit(1)).alias("listings"),
    )
