"""Runnable jobs over a folder of stored tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that must leave a
stored table behind write it under the session's shared workspace (see
:func:`venuelens.sources.sinks.workspace`) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import (
    cellplan, choices, closure, coverage, drift, facets, geo, history, ingest, marts, profiles, quality, quarters, saved, schedule, search, sketches, staging, venues,
)
from venuelens.plans import loading, quarantine, refresh, sweep
from venuelens.schemas import DIM_COLUMNS, HOURS_COLUMNS, RAW_COLUMNS
from venuelens.sources import fetch, rawstore, responses, sinks
from venuelens.sources.runtables import RunTables
from venuelens.sources.tables import read_table
from venuelens.streaming import jobs as streaming_jobs
from venuelens.streaming import lost

# The flagship search: Korean or Thai places in Port Ellery or West Halloway
# that deliver and are open on Monday at 19:00, most popular first.
FLAGSHIP = dict(
    cities=["Port Ellery", "West Halloway"],
    categories=["Korean", "Thai"],
    transactions=["delivery"],
    open_day=0,
    open_time="19:00:00",
)

FLAGSHIP_FACETS = {name: FLAGSHIP[name] for name in ("cities", "categories", "transactions")}

# What stored searches read of the dimension.
SEARCHED_COLUMNS = ["id", "city", "category_titles", "transactions", "rating", "popularity_score", "business_hours"]

# The listing the map is centred on in the lookup report.
LOOKUP_ID = "zQ7hXv2Lk9PmR4tWc8YbNa"


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "raw_listings")


def _aliases(spark, base_dir):
    return read_table(spark, base_dir, "city_aliases")


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest cleaned version of every listing."""
    return staging.stage_listings(_raw(spark, base_dir))


def dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing dimension, computed lazily from the raw history."""
    return marts.dim_listings(staged(spark, base_dir), _aliases(spark, base_dir))


def hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hours fact, computed lazily from the dimension."""
    return marts.fct_hours(dimension(spark, base_dir))


def marts_once(spark: SparkSession, base_dir: str, columns: list[str] = DIM_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """The dimension materialised once (checkpointed) and the hours fact
    derived from it, for jobs that use both in several branches.  ``columns``
    are those of the dimension that the job needs, hours among them."""
    dim = sinks.cut_lineage(dimension(spark, base_dir).select(*columns))
    return dim, marts.fct_hours(dim)


def build_marts(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the dimension, then the hours fact read from the written
    dimension, as replaced tables under ``target_dir``; return both as read
    back."""
    target = target_dir or sinks.new_run_dir(spark, "marts")
    dim = sinks.replace_table(dimension(spark, base_dir), os.path.join(target, "dim_listings"))
    fct = sinks.replace_table(marts.fct_hours(dim), os.path.join(target, "fct_hours"))
    return dim, fct


def stage_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce the raw history to the newest cleaned version of each listing."""
    return staged(spark, base_dir)


def dim_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the listing dimension and store it as a replaced table."""
    target = sinks.new_run_dir(spark, "dim")
    return sinks.replace_table(dimension(spark, base_dir), os.path.join(target, "dim_listings")).select(*DIM_COLUMNS)


def fct_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the dimension, then explode its hours into the stored fact."""
    _, fct = build_marts(spark, base_dir)
    return fct.select(*HOURS_COLUMNS)


def flagship_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked flagship search, with the extra columns the map views need.  Only
    listings that pass the filters are stored, and only their hours are read."""
    hits = sinks.cut_lineage(search.filter_facets(dimension(spark, base_dir), **FLAGSHIP_FACETS))
    return search.search_listings(hits, marts.fct_hours(hits), open_day=FLAGSHIP["open_day"], open_time=FLAGSHIP["open_time"])


def search_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Korean or Thai places in Port Ellery or West Halloway that deliver and
    are open Monday 19:00, most popular first."""
    return search.result_columns(flagship_search(spark, base_dir))


def result_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship result for display, transaction codes shown as labels."""
    labels = read_table(spark, base_dir, "transaction_labels")
    return search.relabel_transactions(search_listings(spark, base_dir), labels)


def map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map markers for the flagship result."""
    return search.map_points(flagship_search(spark, base_dir))


def search_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean rating, mean popularity and cities of the flagship result."""
    columns = ["id", "city", "rating", "popularity_score", "business_hours"]
    hits = sinks.cut_lineage(search.filter_facets(dimension(spark, base_dir), **FLAGSHIP_FACETS).select(*columns))
    return search.search_kpis(search.listings_open_at(hits, marts.fct_hours(hits), FLAGSHIP["open_day"], FLAGSHIP["open_time"]))


def match_vs_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship matches beside the size of the unfiltered dimension."""
    dim, _ = marts_once(spark, base_dir, ["id", "city", "category_titles", "transactions", "business_hours"])
    hits = search.filter_facets(dim, **FLAGSHIP_FACETS)
    return search.match_vs_total(search.listings_open_at(hits, marts.fct_hours(hits), FLAGSHIP["open_day"], FLAGSHIP["open_time"]), dim)


def facet_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """City options of the search."""
    return search.facet_cities(dimension(spark, base_dir))


def facet_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category options of the search."""
    return search.facet_categories(dimension(spark, base_dir))


def facet_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction options of the search, with display labels."""
    return search.facet_transactions(dimension(spark, base_dir), read_table(spark, base_dir, "transaction_labels"))


def facet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that each search option would give under the rest of the flagship
    selection."""
    return facets.facet_counts(dimension(spark, base_dir), **FLAGSHIP)


def periods_open_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening periods covering Monday 01:00 under the same-day overnight rule."""
    return search.periods_open_at(hours(spark, base_dir), 0, "01:00:00").select(*HOURS_COLUMNS)


def listings_open_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings open Saturday 23:30 under the same-day overnight rule."""
    dim, fct = marts_once(spark, base_dir, ["id", "city", "business_hours"])
    return search.listings_open_at(search.distinct_listings(dim), fct, 5, "23:30:00").select("id")


def listings_open_at_spillover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings open Monday 01:00 when after-midnight hours belong to the next day."""
    dim, fct = marts_once(spark, base_dir, ["id", "city", "business_hours"])
    return search.listings_open_at(search.distinct_listings(dim), fct, 0, "01:00:00", spillover=True).select("id")


def lookup_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """One listing by id from the unfiltered dimension."""
    return search.lookup_listing(dimension(spark, base_dir), LOOKUP_ID)


def top_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most popular listings."""
    return search.top_listings(dimension(spark, base_dir), 100)


# --- landed pages and the fetch log ---------------------------------------

def _pages(spark, base_dir):
    return read_table(spark, base_dir, "response_pages")


def unnest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing payload of the usable landed pages."""
    return responses.unnest_responses(_pages(spark, base_dir))


def flatten_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed payload in the raw column layout, nothing rejected."""
    return responses.flatten_listing(_pages(spark, base_dir))


def ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed runs into a raw history whose snapshot is ``base_dir``'s
    raw table; returns the accepted rows with their new ``ingest_seq``."""
    run = sinks.new_run_dir(spark, "ingest")
    result = loading.load_landed_runs(
        spark, _pages(spark, base_dir), [os.path.join(base_dir, "raw_listings.parquet")],
        os.path.join(run, "raw_appended"),
    )
    return result.batch


def ingest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings fetched against distinct listings, per fetch run."""
    return ingest.ingest_stats(_pages(spark, base_dir))


def fetch_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request log per run and status, with retry use."""
    return ingest.fetch_status_summary(_pages(spark, base_dir))


def cell_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yield of each cell walk of each run, with truncation flags."""
    return ingest.cell_yield(_pages(spark, base_dir))


def payload_key_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload keys the raw layout does not map."""
    return ingest.payload_key_drift(_pages(spark, base_dir))


def invalid_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine unloadable or unmappable payloads apart from loadable ones;
    returns the quarantined rows with their reasons."""
    flagged = ingest.invalid_reasons(responses.flatten_listing(_pages(spark, base_dir)))
    run = sinks.new_run_dir(spark, "quarantine")
    stored = sinks.replace_table(flagged, os.path.join(run, "flagged"))
    sinks.replace_table(stored.where(F.size("reasons") == 0).drop("reasons"), os.path.join(run, "loadable"))
    quarantined = sinks.replace_table(stored.where(F.size("reasons") > 0), os.path.join(run, "quarantine"))
    return quarantined.select("run_id", "cell_seq", "page_offset", "pos", "id", "reasons")


def offset_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable offset limit learned per fetch run."""
    return ingest.offset_cap(_pages(spark, base_dir))


def resume_fetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next page to request for every unfinished cell walk."""
    return ingest.resume_fetch_plan(_pages(spark, base_dir))


def fetch_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk every cell of every anchor page by page against the search service
    kept in ``service_pages``, and land one log row per request."""
    replies = fetch.recorded_replies(read_table(spark, base_dir, "service_pages"))
    cells = geo.subdivide_cells(_anchors(spark, base_dir)).join(replies, "cell_seq", "left")
    log = fetch.fetch_cells(cells, fetch.recorded_page, run_id=1, pause_s=0.0)
    return sinks.replace_table(log, os.path.join(sinks.new_run_dir(spark, "fetch"), "response_pages"))


def restart_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request only the pages that stopped runs lack, land and load the replies;
    returns the usable pages that each run then holds."""
    run = sinks.new_run_dir(spark, "restart")
    log, service = _pages(spark, base_dir), read_table(spark, base_dir, "service_pages")
    replies = fetch.restart_runs(log, fetch.recorded_replies(service), fetch.recorded_page, pause_s=0.0)
    landed = sinks.replace_table(replies, os.path.join(run, "response_pages"))
    loading.load_landed_runs(
        spark, log.unionByName(landed), [os.path.join(base_dir, "raw_listings.parquet")], os.path.join(run, "raw_appended")
    )
    both = log.withColumn("restarted", F.lit(False)).unionByName(landed.withColumn("restarted", F.lit(True)))
    listings = F.coalesce(F.size("parsed.businesses"), F.lit(0)).cast("long").alias("listings")
    return responses.usable_pages(both).select("run_id", "cell_seq", "page_offset", listings, "restarted")


def refine_cell_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next sweep's cells: those cut off by the offset limit are split."""
    return geo.refine_cells(geo.subdivide_cells(_anchors(spark, base_dir)), ingest.cut_off_cells(_pages(spark, base_dir)))


def approx_distinct_listings_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct listing count per run, beside the payload count."""
    return ingest.approx_distinct_per_run(responses.unnest_responses(_pages(spark, base_dir)))


def status_changes_in_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose open/closed flag in the landed runs differs from the raw history."""
    landed = ingest.accepted_rows(ingest.landed_rows(_pages(spark, base_dir)))
    return history.status_changes(staged(spark, base_dir), landed)


# --- the raw history --------------------------------------------------------

def listing_sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sighting count and span of every listing."""
    return history.listing_sightings(_raw(spark, base_dir))


def closed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that dropped out because their newest sighting is closed."""
    raw = _raw(spark, base_dir)
    return history.closed_listings(raw, staging.stage_listings(raw))


def stale_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension listings not seen for over a year."""
    return history.stale_listings(dimension(spark, base_dir), _raw(spark, base_dir), 365)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings loaded after a later-stamped sighting of the same listing."""
    return history.late_arrivals(_raw(spark, base_dir))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows stored more than once."""
    return history.exact_duplicate_rows(_raw(spark, base_dir))


def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each listing's tracked attributes."""
    return history.listing_versions(_raw(spark, base_dir))


def rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating movement between each listing's first and last rated sighting."""
    return history.rating_changes(_raw(spark, base_dir))


AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
QUARTERS = history.quarter_starts(dt.datetime(2024, 4, 1), dt.datetime(2026, 10, 1))


def dimension_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension as it stood on 2025-07-01 00:00 UTC."""
    return history.dimension_as_of(_raw(spark, base_dir), _aliases(spark, base_dir), AS_OF).select(*DIM_COLUMNS)


def dimension_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension size, entries and departures after each quarterly refresh."""
    return history.dimension_by_quarter(_raw(spark, base_dir), _aliases(spark, base_dir), QUARTERS)


def raw_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and empty counts of every raw column."""
    return history.raw_null_profile(_raw(spark, base_dir))


def city_cleaning_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaning and canonicalisation of every raw city spelling."""
    return history.city_cleaning_map(
        _raw(spark, base_dir), _aliases(spark, base_dir), read_table(spark, base_dir, "known_cities")
    )


def quarter_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that any two quarterly loads share, lost and gained, estimated from
    one stored sketch per quarter."""
    stored = os.path.join(sinks.new_run_dir(spark, "quarters"), "sketches")
    return quarters.quarter_overlap(sinks.replace_table(quarters.quarter_sketches(_raw(spark, base_dir)), stored))


def value_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose values are spread differently from one quarter to the next,
    over the raw history and the accepted landed rows."""
    columns = ["ingestion_timestamp", *quarters.COMPARED]
    raw = _raw(spark, base_dir).dropDuplicates(["ingest_seq"]).select(columns)
    return quarters.value_shifts(raw.unionByName(_accepted_landed(spark, base_dir).select(columns)))


# --- cells and proximity ----------------------------------------------------

def _anchors(spark, base_dir):
    return read_table(spark, base_dir, "search_anchors")


def _located(spark, base_dir):
    """Distinct dimension listings with both coordinates."""
    d = search.distinct_listings(dimension(spark, base_dir))
    return d.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def subdivide_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four fetch cells of every search anchor."""
    return geo.subdivide_cells(_anchors(spark, base_dir))


def cell_spacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle spacing between the cell centres of each anchor."""
    return geo.cell_spacing(geo.subdivide_cells(_anchors(spark, base_dir)))


def nearest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest listings of every search anchor."""
    return geo.nearest_listings(_anchors(spark, base_dir), _located(spark, base_dir), 10)


def listings_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings inside each planned fetch cell."""
    return geo.listings_per_cell(geo.subdivide_cells(_anchors(spark, base_dir)), _located(spark, base_dir))


def uncovered_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings outside every planned fetch cell."""
    return geo.uncovered_listings(geo.subdivide_cells(_anchors(spark, base_dir)), _located(spark, base_dir))


def density_cell_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search discs for the next sweep, small enough for one walk to reach every
    listing inside."""
    return cellplan.density_cell_plan(_located(spark, base_dir))


def unseen_listings_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that the landed walks have shown of every planned cell, and an
    estimate of those they have not."""
    return coverage.unseen_listings_per_cell(geo.subdivide_cells(_anchors(spark, base_dir)), responses.flatten_listing(_pages(spark, base_dir)))


def best_choices_nearby(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings near every search anchor that no other beats on rating, reviews
    and distance together."""
    return choices.best_choices_nearby(_anchors(spark, base_dir), _located(spark, base_dir))


def geo_grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing density on a 0.01-degree grid."""
    return geo.geo_grid_density(_located(spark, base_dir))


def overlapping_cell_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of overlapping fetch cells."""
    return geo.overlapping_cell_groups(geo.subdivide_cells(_anchors(spark, base_dir)))


def duplicate_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues listed under several ids: same name, within 200 m of each other."""
    return venues.duplicate_venues(dimension(spark, base_dir))


# --- profiles ---------------------------------------------------------------

def city_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings, rating and popularity per city and category."""
    return profiles.city_category_summary(dimension(spark, base_dir))


def price_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings and rating per city and price tier."""
    return profiles.price_tier_summary(dimension(spark, base_dir))


def transaction_mix_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each city's listings offering each transaction."""
    return profiles.transaction_mix_by_city(dimension(spark, base_dir))


def category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-occurrence counts of category titles."""
    return profiles.category_pairs(dimension(spark, base_dir))


def hours_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open days and weekly minutes of every listing with hours."""
    return profiles.hours_coverage(hours(spark, base_dir))


def weekly_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's merged opening times and closed gaps of a week."""
    return schedule.weekly_schedule(hours(spark, base_dir))


def open_listings_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings open at the top of every hour of the week."""
    dim, fct = marts_once(spark, base_dir, ["id", "city", "business_hours"])
    return profiles.open_listings_by_hour(dim, fct)


# --- quality gates ----------------------------------------------------------

def _accepted_landed(spark, base_dir):
    return ingest.accepted_rows(ingest.landed_rows(_pages(spark, base_dir)))


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw history plus the accepted landed rows is not empty."""
    rows = _raw(spark, base_dir).select("id").unionByName(_accepted_landed(spark, base_dir).select("id"))
    return quality.row_count(rows)


def check_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyless rows in the raw history and in every landed payload."""
    return quality.check_missing_report(_raw(spark, base_dir), responses.flatten_listing(_pages(spark, base_dir)))


def check_valid_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings outside 0 to 5 in the raw history and the accepted landed rows."""
    return quality.valid_range_rows(_raw(spark, base_dir), _accepted_landed(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension ids held by more than one row."""
    return quality.duplicates(dimension(spark, base_dir), "id")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the required mart columns."""
    dim, fct = marts_once(spark, base_dir)
    return quality.mart_not_null(dim, fct)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday values of the hours fact outside 0 to 6."""
    return quality.not_accepted(hours(spark, base_dir), "day_of_week", quality.WEEKDAYS)


def check_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours rows whose listing is absent from the dimension."""
    dim, fct = marts_once(spark, base_dir, ["id", "business_hours"])
    return quality.orphans(fct, "restaurant_id", dim, "id")


def unknown_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows whose canonical city is not an accepted city (warn)."""
    known = read_table(spark, base_dir, "known_cities")
    return quality.unknown_values(dimension(spark, base_dir), "city", known, "city").select("id", "city", "city_raw")


def check_alias_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosswalk spellings listed more than once."""
    return quality.alias_duplicates(_aliases(spark, base_dir))


# --- refreshes --------------------------------------------------------------

def gated_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full, gated refresh in a fresh warehouse whose raw snapshot is
    ``base_dir``'s raw table; returns the check report."""
    warehouse = sinks.new_run_dir(spark, "refresh")
    return refresh.gated_refresh(
        spark, _pages(spark, base_dir), [os.path.join(base_dir, "raw_listings.parquet")],
        os.path.join(warehouse, "raw_appended"), _aliases(spark, base_dir),
        read_table(spark, base_dir, "known_cities"), warehouse,
    )


SWEEP_LOADED_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def quarterly_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk every cell against the search service kept in ``service_pages``, load
    and publish the result; returns what became of each listing."""
    replies = fetch.recorded_replies(read_table(spark, base_dir, "service_pages"))
    cells = geo.subdivide_cells(_anchors(spark, base_dir)).join(replies, "cell_seq", "left")
    at = lambda name: os.path.join(base_dir, f"{name}.parquet")
    return sweep.quarterly_sweep(
        spark, cells, fetch.recorded_page, [at("raw_listings")], {n: at(n) for n in ("city_aliases", "known_cities")},
        sinks.new_run_dir(spark, "sweep"), SWEEP_LOADED_AT, pause_s=0.0,
    )


def quarantine_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the marts with every sound listing, after loading the landed runs;
    returns each listing's verdict."""
    warehouse = sinks.new_run_dir(spark, "quarantine-refresh")
    snapshot, append_dir = [os.path.join(base_dir, "raw_listings.parquet")], os.path.join(warehouse, "raw_appended")
    loading.load_landed_runs(spark, _pages(spark, base_dir), snapshot, append_dir)
    return quarantine.quarantine_refresh(spark, rawstore.read_history(spark, snapshot, append_dir), _aliases(spark, base_dir), warehouse)


PUBLISHED_BEFORE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def search_published_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship search over the marts published at the start of 2026Q3,
    while newer raw rows wait for their refresh."""
    warehouse = sinks.new_run_dir(spark, "published")
    build_dir = os.path.join(warehouse, "builds", "first")
    history = _raw(spark, base_dir).where(F.col("ingestion_timestamp") < F.lit(PUBLISHED_BEFORE))
    refresh.build_marts(history, _aliases(spark, base_dir), build_dir)
    refresh.publish(spark, warehouse, build_dir)
    dim, fct = (refresh.read_published(spark, warehouse, t) for t in ("dim_listings", "fct_hours"))
    return search.result_columns(search.search_listings(dim, fct, **FLAGSHIP))


def upsert_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts from the raw snapshot, then merge the accepted landed
    runs incrementally; returns the merged dimension with its change flag."""
    store = sinks.new_run_dir(spark, "upsert")
    aliases = _aliases(spark, base_dir)
    refresh.initial_build(spark, store, _raw(spark, base_dir), aliases)
    load = loading.load_landed_runs(
        spark, _pages(spark, base_dir), [os.path.join(base_dir, "raw_listings.parquet")],
        os.path.join(store, "raw_appended"),
    )
    return refresh.upsert(spark, store, load.batch, aliases)


# --- saved searches ---------------------------------------------------------

def batch_saved_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-ranked listings of every saved search."""
    dim, fct = marts_once(spark, base_dir, SEARCHED_COLUMNS)
    return saved.batch_saved_searches(read_table(spark, base_dir, "saved_searches"), dim, sinks.cut_lineage(fct))


def saved_search_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match counts and summary figures of every saved search."""
    dim, fct = marts_once(spark, base_dir, SEARCHED_COLUMNS)
    return saved.saved_search_counts(read_table(spark, base_dir, "saved_searches"), dim, sinks.cut_lineage(fct))


def saved_search_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that newly match a saved search once the landed runs are loaded.
    Only the newest sightings, before and after the load, of listings in those
    runs are read into marts."""
    tables = RunTables(spark, "alerts")
    append_dir = os.path.join(sinks.new_run_dir(spark, "alerts"), "raw_appended")
    load = loading.load_landed_runs(spark, _pages(spark, base_dir), [os.path.join(base_dir, "raw_listings.parquet")], append_dir)
    newest = lambda rows: staging.latest_per_key(staging.drop_null_keys(rows)).select(*RAW_COLUMNS)
    batch = tables.store(newest(load.batch))
    # An inner join with unique ids, as a semi join would be moved before the choice and shuffle the whole history.
    seen = tables.store(newest(_raw(spark, base_dir)).join(batch.select("id"), "id").select(*RAW_COLUMNS))

    def built(rows):
        dim = tables.store(marts.dim_listings(staging.stage_listings(rows), _aliases(spark, base_dir)).select(*SEARCHED_COLUMNS))
        return dim, marts.fct_hours(dim)

    return saved.new_matches(read_table(spark, base_dir, "saved_searches"), built(seen), built(seen.unionByName(batch)))


def saved_search_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every saved search matched when it was created, what it matches now,
    and what stayed."""
    return drift.search_drift(read_table(spark, base_dir, "saved_searches"), _raw(spark, base_dir), _aliases(spark, base_dir))


# --- estimates and models ---------------------------------------------------

def approx_popularity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per city."""
    return sketches.popularity_quantiles(dimension(spark, base_dir))


def closure_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold closure probability of every labelled staged listing."""
    raw = _raw(spark, base_dir)
    return closure.closure_risk(raw, staging.stage_listings(raw))


# --- streaming --------------------------------------------------------------

def _arrivals(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str]:
    """Folder and file names under which the files of a table arrive, be it one
    file or a folder of part files."""
    path = os.path.join(base_dir, f"{table}.parquet")
    return (path, "*.parquet") if sinks.is_folder(spark, path) else (base_dir, f"{table}.parquet")


def stream_ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``base_dir``'s landed pages into a fresh raw append store."""
    run = sinks.new_run_dir(spark, "stream-ingest")
    return streaming_jobs.stream_ingest_pages(
        spark, *_arrivals(spark, base_dir, "response_pages"), [os.path.join(base_dir, "raw_listings.parquet")],
        os.path.join(run, "store"), os.path.join(run, "checkpoint"),
    )


def stream_latest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``base_dir``'s raw sightings into a keyed table of current listings."""
    run = sinks.new_run_dir(spark, "stream-latest")
    return streaming_jobs.stream_latest_listings(
        spark, *_arrivals(spark, base_dir, "raw_listings"), os.path.join(run, "current"), os.path.join(run, "checkpoint")
    )


def stream_lost_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch ``base_dir``'s raw sightings as a stream for listings that went missing
    for over 200 days."""
    run = sinks.new_run_dir(spark, "stream-lost")
    return lost.stream_lost_listings(spark, *_arrivals(spark, base_dir, "raw_listings"), os.path.join(run, "store"), os.path.join(run, "checkpoint"))


def stream_fetch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitor ``base_dir``'s request log as a stream."""
    run = sinks.new_run_dir(spark, "stream-status")
    return streaming_jobs.stream_fetch_status(
        spark, *_arrivals(spark, base_dir, "response_pages"), os.path.join(run, "status"), os.path.join(run, "checkpoint")
    )


def hours_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening periods that contradict their overnight flag or overlap."""
    return profiles.hours_anomalies(hours(spark, base_dir))


def unknown_city_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest accepted city for every unknown canonical city value."""
    return history.unknown_city_suggestions(city_cleaning_map(spark, base_dir), read_table(spark, base_dir, "known_cities"))
