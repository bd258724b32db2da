"""A quarterly sweep from end to end: fetch, load, rebuild, check and publish."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import marts, staging
from venuelens.operators.ingest import max_ingest_seq
from venuelens.plans import refresh
from venuelens.plans.layers import materialize_layers
from venuelens.sources import fetch, rawstore, sinks
from venuelens.sources.responses import flatten_payloads, unnest_pages, usable_pages
from venuelens.sources.tables import load_lookup


class SweepError(RuntimeError):
    """The sweep met a reply it cannot load; nothing was added to the history."""


#: What the walk notes for a request that ends it without listings.
END = 204


def page_or_end(page: fetch.PageFunction) -> fetch.PageFunction:
    """``page``, with requests beyond the service's last page or offset limit as a
    plain end of the walk.  Each cell then finds its own limit."""

    def ask(cell: dict, offset: int) -> tuple[int, str | None]:
        status, body = page(cell, offset)
        return (END, None) if status in (400, 404) else (status, body)

    return ask


def sweep_rows(cells: DataFrame, page: fetch.PageFunction, store: str, pause_s: float = 0.2) -> DataFrame:
    """Walk every cell, keep the replies under ``store`` and return their listings
    in the raw layout.  Raises :class:`SweepError` for any other status than a page
    or an end, and for a listing without id."""
    log = sinks.replace_table(fetch.fetch_cells(cells, page_or_end(page), run_id=1, pause_s=pause_s), os.path.join(store, "response_pages"))
    bad = log.where(~F.col("status").isin(200, END)).first()
    if bad:
        raise SweepError(f"cell {bad['cell_seq']} got status {bad['status']} at offset {bad['page_offset']}")
    rows = sinks.replace_table(flatten_payloads(unnest_pages(usable_pages(log, require_listings=True))), os.path.join(store, "listings"))
    if not rows.where("id is null").isEmpty():
        raise SweepError("the sweep returned a listing without id")
    return rows


def quarterly_sweep(
    spark: SparkSession, cells: DataFrame, page: fetch.PageFunction, snapshot_paths: list[str], lookup_paths: dict[str, str], warehouse: str, loaded_at: dt.datetime, pause_s: float = 0.2
) -> DataFrame:
    """Run one sweep and show what became of each listing: ``(id, outcome,
    popularity_score)``.

    The listings found are appended to the raw history with one load time.  The
    lookup files (``city_aliases`` and ``known_cities``) are loaded as tables, the
    staged and city-mapped layers exposed as views, and both marts built apart and
    published together when no check of error level fails.  A failed check withholds
    the publication, not this report.

    ``outcome`` is ``entered`` or ``left`` for listings in the dimension only after
    or before the sweep, else ``seen`` or ``unseen``, by whether the sweep returned
    them.
    """
    appended = os.path.join(warehouse, "raw_appended")
    before = rawstore.read_history(spark, snapshot_paths)
    found = sweep_rows(cells, page, os.path.join(warehouse, "sweep"), pause_s)
    stamped = rawstore.stamp_ingestion(found, loaded_at, max_ingest_seq(before), ["cell_seq", "page_offset", "pos"])
    rawstore.append_raw(stamped, appended)
    added = rawstore.read_history(spark, [appended])
    history = rawstore.union_batches(before, added)
    checks = refresh.raw_gate(history)
    lookups = {name: load_lookup(spark, path, name, os.path.join(warehouse, name)) for name, path in lookup_paths.items()}
    build = os.path.join(warehouse, "builds", refresh.new_build_id())
    layers = materialize_layers(history, lookups["city_aliases"], build)
    checks += refresh.mart_gate(layers.dim, layers.hours, lookups["known_cities"])
    if not any(line[6] == "fail" for line in checks):
        refresh.publish(spark, warehouse, build)
    sinks.replace_table(spark.createDataFrame(checks, refresh.REPORT_SCHEMA), os.path.join(warehouse, "checks"))

    old = marts.dim_listings(staging.stage_listings(before), lookups["city_aliases"]).select("id").distinct().withColumn("old", F.lit(True))
    new = layers.dim.groupBy("id").agg(F.max("popularity_score").alias("popularity_score"), F.lit(True).alias("new"))
    returned = added.select("id").distinct().withColumn("returned", F.lit(True))
    both = old.join(new, "id", "full").join(returned, "id", "left")
    outcome = F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left").when(F.col("returned"), "seen").otherwise("unseen")
    return both.select("id", outcome.alias("outcome"), "popularity_score")
