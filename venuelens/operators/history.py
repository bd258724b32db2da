"""Analytics over the raw sighting history: sightings, versions, late rows,
closures, replays of past refreshes and data profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.cities import clean_city
from venuelens.functions.joins import broadcast_if_small
from venuelens.functions.scans import prior_max, quantile_bucket
from venuelens.operators import marts, staging
from venuelens.schemas import RAW_COLUMNS, RAW_FIELDS
from venuelens.sources.sinks import cut_lineage
from pyspark.sql.types import ArrayType, StringType

TRACKED = ["name", "rating", "review_count", "price", "is_closed", "city", "business_hours"]


def utc(ts: dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def sightings(raw: DataFrame) -> DataFrame:
    """Raw rows with an id, one per ``ingest_seq`` (rows sharing it are copies)."""
    return raw.where(F.col("id").isNotNull()).dropDuplicates(["ingest_seq"])


def listing_sightings(raw: DataFrame) -> DataFrame:
    """How often and over what span each listing was seen."""
    return sightings(raw).groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
        F.count_if(F.col("ingestion_timestamp").isNull()).alias("null_stamps"),
        F.count_distinct("name").alias("names"),
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in all columns (NULL equal to NULL), with their
    size; one row per group with two or more members."""
    groups = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("ingest_seq", "id", "copies")


def late_arrivals(raw: DataFrame, buckets: int = 64) -> DataFrame:
    """Sightings loaded after an earlier-loaded sighting of the same listing
    with a later stamp; ``newer_stamp`` is the greatest such stamp.  Such rows
    never win the newest-row selection over those stamps."""
    rows = cut_lineage(sightings(raw).select("id", "ingest_seq", "ingestion_timestamp"))
    rows = quantile_bucket(rows, F.col("ingest_seq"), buckets, "__b")
    scanned = prior_max(rows, "id", [F.col("ingest_seq")], "__b", "ingestion_timestamp", "newer_stamp")
    late = scanned.where(
        F.col("ingestion_timestamp").isNotNull() & (F.col("newer_stamp") > F.col("ingestion_timestamp"))
    )
    return late.select("ingest_seq", "id", "ingestion_timestamp", "newer_stamp")


def listing_versions(raw: DataFrame, buckets: int = 64) -> DataFrame:
    """Validity intervals of each listing's tracked attributes.

    History order is stamp ascending (NULL stamps first), then load order.  A
    row whose tracked values differ from the previous row's (NULL equal to
    NULL) starts a new version.

    Rows are cut into stamp buckets (quantiles, so a very frequent listing is
    spread over many tasks).  One window per (listing, bucket) finds each
    row's predecessor inside the bucket and counts version starts so far; one
    summary row per (listing, bucket) (first row, last row, inner starts) and
    a small scan over those summaries per listing carry the chain across
    bucket edges.
    """
    rows = cut_lineage(sightings(raw).select("id", "ingest_seq", "ingestion_timestamp", *TRACKED))
    rows = quantile_bucket(rows, F.unix_micros("ingestion_timestamp"), buckets, "__b")
    order = [F.col("ingestion_timestamp").asc_nulls_first(), F.col("ingest_seq").asc()]
    key = F.struct(F.col("ingestion_timestamp").isNotNull(), F.col("ingestion_timestamp"), F.col("ingest_seq"))
    tracked = F.struct(*TRACKED)
    w = Window.partitionBy("id", "__b").orderBy(*order)
    x = rows.withColumn("__t", tracked).withColumn("__prev", F.lag("__t").over(w))
    x = x.withColumn("__chg", F.when(F.col("__prev").isNotNull() & ~F.col("__t").eqNullSafe(F.col("__prev")), 1).otherwise(0))
    x = x.withColumn("__inner", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = x.groupBy("id", "__b").agg(
        F.min_by("__t", key).alias("__first"), F.max_by("__t", key).alias("__last"), F.sum("__chg").alias("__n_inner")
    )
    cw = Window.partitionBy("id").orderBy("__b")
    chunks = chunks.withColumn("__prev_last", F.lag("__last").over(cw)).withColumn(
        "__opens", F.when(F.col("__prev_last").isNull() | ~F.col("__first").eqNullSafe(F.col("__prev_last")), 1).otherwise(0)
    )
    chunks = chunks.withColumn(
        "__before", F.coalesce(F.sum(F.col("__opens") + F.col("__n_inner")).over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("id", "__b", "__opens", "__before")
    numbered = x.join(chunks, ["id", "__b"]).withColumn(
        "version", (F.col("__before") + F.col("__opens") + F.col("__inner")).cast("long")
    )
    versions = numbered.groupBy("id", "version").agg(
        F.min_by(F.struct("ingestion_timestamp", *TRACKED), key).alias("first"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    # Each version ends where the next starts: shift the starts by one version.
    starts = versions.select("id", (F.col("version") - 1).alias("version"), F.col("first.ingestion_timestamp").alias("valid_to"))
    out = versions.join(starts, ["id", "version"], "left")
    return out.select(
        "id", "version", F.col("first.ingestion_timestamp").alias("valid_from"), "valid_to",
        "n_rows", *[F.col("first." + c).alias(c) for c in TRACKED],
    )


def rating_changes(raw: DataFrame) -> DataFrame:
    """First and last rating of each listing in stamp order, and the change
    between them, over rated and stamped sightings (exact repeats once)."""
    rows = raw.where(
        F.col("id").isNotNull() & F.col("rating").isNotNull() & F.col("ingestion_timestamp").isNotNull()
    ).dropDuplicates(["ingest_seq"])
    key = F.struct("ingestion_timestamp", "ingest_seq")
    agg = rows.groupBy("id").agg(
        F.min_by("rating", key).alias("first_rating"),
        F.max_by("rating", key).alias("last_rating"),
        F.count(F.lit(1)).alias("rated_sightings"),
    )
    return agg.where(F.col("rated_sightings") >= 2).select(
        "id", "first_rating", "last_rating", (F.col("last_rating") - F.col("first_rating")).alias("change"), "rated_sightings"
    )


def closed_listings(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Listings whose newest sighting is closed or unflagged although an older
    sighting was open, with the last time they were seen open."""
    gone = staged.where(F.col("is_closed").isNull() | F.col("is_closed")).select("id", F.col("is_closed").alias("newest_flag"))
    open_seen = raw.where((F.col("is_closed") == F.lit(False)) & F.col("id").isNotNull()).groupBy("id").agg(
        F.max("ingestion_timestamp").alias("last_open_seen")
    )
    return gone.join(open_seen, "id").select("id", "newest_flag", "last_open_seen")


def stale_listings(dim: DataFrame, raw: DataFrame, days: int = 365) -> DataFrame:
    """Dimension listings whose newest sighting is more than ``days`` days
    older than the newest sighting of any listing (or has no stamp)."""
    latest = raw.agg(F.max(F.unix_micros("ingestion_timestamp"))).first()[0]
    d = dim.dropDuplicates(["id"]).select("id", "ingestion_timestamp")
    if latest is None:
        return d.where(F.col("ingestion_timestamp").isNull()).withColumn("days_stale", F.lit(None).cast("long"))
    lag_us = F.lit(latest) - F.unix_micros(F.col("ingestion_timestamp"))
    day_us = 86_400 * 1_000_000
    stale = d.where(F.col("ingestion_timestamp").isNull() | (lag_us > F.lit(days * day_us)))
    return stale.select("id", "ingestion_timestamp", F.floor(lag_us / F.lit(day_us)).cast("long").alias("days_stale"))


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULL and empty counts of every raw column in one pass: '' is empty for
    text and [] for arrays; values of other types are never empty."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, typ in RAW_FIELDS:
        c = F.col(name)
        if isinstance(typ, StringType):
            empty = c == F.lit("")
        elif isinstance(typ, ArrayType):
            empty = F.size(c) == 0
        else:
            empty = F.lit(False)
        aggs += [F.count_if(c.isNull()).alias(f"n__{name}"), F.count_if(F.coalesce(empty, F.lit(False))).alias(f"e__{name}")]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{n}', `n__{n}`, `e__{n}`" for n, _ in RAW_FIELDS)
    long = wide.selectExpr("__rows", f"stack({len(RAW_FIELDS)}, {stack}) as (column_name, nulls, empties)")
    return long.select(
        "column_name", F.col("nulls").cast("long"), F.col("empties").cast("long"),
        F.when(F.col("__rows") > 0, F.col("nulls") / F.col("__rows")).alias("share"),
    )


def dimension_from(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """The listing dimension over any slice of the raw history."""
    return marts.dim_listings(staging.stage_listings(raw), aliases)


def dimension_as_of(raw: DataFrame, aliases: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The dimension as it stood at ``cutoff``: built from the rows stamped at
    or before it, with every rule of the full build."""
    cut = raw.where(F.col("ingestion_timestamp").isNotNull() & (F.col("ingestion_timestamp") <= utc(cutoff)))
    return dimension_from(cut, aliases)


def quarter_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Calendar-quarter starts from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while dt.datetime(y, m, 1) <= last.replace(tzinfo=None):
        out.append(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc))
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
    return out


def dimension_by_quarter(raw: DataFrame, aliases: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """Replay quarterly refreshes without rebuilding once per cutoff.

    For each cutoff the dimension is built from rows stamped strictly before
    it.  Rows are first reduced, on the few columns the replay needs, to the
    newest row per (listing, interval between cutoffs); each winner is then
    carried to every later cutoff (at most ``len(cutoffs)`` copies of a
    listing-interval winner, never of raw rows), and the newest per
    (cutoff, listing) decides whether the listing is active there.  Active
    sets of consecutive cutoffs are compared to count entries and departures.
    """
    n = len(cutoffs)
    stamps = [utc(c) for c in cutoffs]
    ts = F.col("ingestion_timestamp")
    interval = sum((F.when(ts >= s, 1).otherwise(0) for s in stamps), F.lit(0))
    rows = raw.where(F.col("id").isNotNull() & ts.isNotNull()).select(
        "id", "ingestion_timestamp", "ingest_seq", "is_closed", "city"
    ).withColumn("__iv", interval).where(F.col("__iv") < n)
    per_interval = staging.latest_per_key(rows.withColumn("__key", F.struct("__iv", "id")), "__key").drop("__key")
    carried = per_interval.withColumn("__cut", F.explode(F.sequence(F.col("__iv"), F.lit(n - 1))))
    newest = staging.latest_per_key(carried.withColumn("__key", F.struct("__cut", "id")), "__key").drop("__key")
    cleaned = newest.withColumn("city", clean_city(F.col("city")))
    active = marts.active_only(marts.canonicalize_city(cleaned, aliases)).select("__cut", "id").distinct()
    prev = active.select((F.col("__cut") + 1).alias("__cut"), "id", F.lit(True).alias("__was"))
    now = active.withColumn("__is", F.lit(True))
    both = now.join(prev, ["__cut", "id"], "full_outer").where(F.col("__cut") < n)
    per_cut = both.groupBy("__cut").agg(
        F.count_if(F.col("__is")).alias("active"),
        F.count_if(F.col("__is") & F.col("__was").isNull()).alias("entered"),
        F.count_if(F.col("__was") & F.col("__is").isNull()).alias("departed"),
    )
    spine = raw.sparkSession.range(n).select(F.col("id").cast("int").alias("__cut"))
    out = spine.join(per_cut, "__cut", "left")
    cut_ts = F.element_at(F.array(*stamps), F.col("__cut") + 1)
    return out.select(
        cut_ts.alias("cutoff"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("active", "entered", "departed")],
    )


def city_cleaning_map(raw: DataFrame, aliases: DataFrame, known: DataFrame) -> DataFrame:
    """How every distinct raw city spelling is cleaned and canonicalised, how
    many raw rows carry it, and whether the result is an accepted city.

    Spellings are counted first, so the string work runs once per distinct
    spelling, not once per row."""
    spellings = raw.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"))
    cleaned = spellings.withColumn("cleaned", clean_city(F.col("city")))
    lookup = broadcast_if_small(aliases.select("raw_city", "canonical_city").distinct())
    mapped = cleaned.join(lookup, cleaned["cleaned"] == lookup["raw_city"], "left").withColumn(
        "canonical", F.coalesce("canonical_city", "cleaned")
    )
    known_set = broadcast_if_small(known.select(F.col("city").alias("__known")).distinct())
    out = mapped.join(known_set, mapped["canonical"] == known_set["__known"], "left")
    return out.select(
        "city", "cleaned", "canonical",
        F.when(F.col("canonical").isNull(), F.lit(None)).otherwise(F.col("__known").isNotNull()).alias("known"),
        "n_rows",
    )


def newest_landed(landed: DataFrame) -> DataFrame:
    """Per id, the landed row with the latest stamp, ties broken by the
    highest (run, cell, offset, pos)."""
    order = [F.col("ingestion_timestamp").desc_nulls_last()] + [F.col(c).desc() for c in ("run_id", "cell_seq", "page_offset", "pos")]
    return staging.latest_per_key(landed, "id", order)


def status_changes(staged: DataFrame, landed: DataFrame) -> DataFrame:
    """Listings whose open/closed flag in newly landed runs differs from
    their newest flag in the raw history (NULL is a value of its own)."""
    new = newest_landed(landed).select("id", F.col("is_closed").alias("landed_closed"))
    old = staged.select("id", F.col("is_closed").alias("raw_closed"))
    both = old.join(new, "id")
    return both.where(~F.col("raw_closed").eqNullSafe(F.col("landed_closed"))).select("id", "raw_closed", "landed_closed")


def _words(c: Column) -> Column:
    """Lower-cased words of a name, punctuation dropped."""
    norm = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}\s]", ""))
    return F.filter(F.split(norm, r"\s+"), lambda w: w != "")


def unknown_city_suggestions(cleaning_map: DataFrame, known: DataFrame) -> DataFrame:
    """For every canonical city value that is not an accepted city, the
    closest accepted city as a crosswalk suggestion.

    Candidates are accepted cities sharing the value's first or last word
    (case and punctuation ignored), found by an equi-join on that word, so
    no value is compared with every accepted city.  The suggestion has the
    least edit distance between the lower-cased, punctuation-free names,
    ties by name; NULL when no accepted city shares a word.
    """
    unknown = cleaning_map.where(F.col("known") == F.lit(False)).groupBy("canonical").agg(
        F.sum("n_rows").cast("long").alias("n_rows")
    ).where(F.size(_words(F.col("canonical"))) > 0)
    u = unknown.withColumn("__w", _words(F.col("canonical")))
    u_words = u.select("canonical", F.explode(F.array_distinct(F.array(F.element_at("__w", 1), F.element_at("__w", -1)))).alias("word"))
    k = known.select(F.col("city").alias("suggestion")).distinct().withColumn("__w", _words(F.col("suggestion")))
    k_words = k.select("suggestion", F.explode(F.array_distinct(F.array(F.element_at("__w", 1), F.element_at("__w", -1)))).alias("word"))
    cand = u_words.join(broadcast_if_small(k_words), "word").select("canonical", "suggestion").distinct()
    scored = cand.withColumn(
        "distance", F.levenshtein(F.array_join(_words(F.col("canonical")), " "), F.array_join(_words(F.col("suggestion")), " "))
    )
    best = scored.groupBy("canonical").agg(F.min_by(F.struct("suggestion", "distance"), F.struct("distance", "suggestion")).alias("b"))
    return unknown.join(best, "canonical", "left").select(
        F.col("canonical").alias("city"), "n_rows", F.col("b.suggestion").alias("suggestion"), F.col("b.distance").cast("int").alias("distance")
    )
