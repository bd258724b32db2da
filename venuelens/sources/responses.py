"""Landed response pages: usable-page selection, unnesting and flattening.

A response page is one row of the fetch request log; a 200 body is a JSON
object whose ``businesses`` array holds up to one page of listing payloads.
Everything here is row-local except the choice of the latest row per page,
which shuffles on the page key only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.joins import broadcast_if_small
from venuelens.schemas import FLAT_COLUMNS, PAGE_KEY, PAYLOAD, RESPONSE_BODY

PAGE = ["run_id", "cell_seq", "page_offset"]


def _is_object(body):
    """Whether the whole body parses as one JSON object, which may repeat a key or
    start with white space; a reply that was cut off does not."""
    return F.json_object_keys(body).isNotNull()


def log_once(pages: DataFrame) -> DataFrame:
    """The request log without repeated rows and reply bodies.  Rows of the same
    page and time are copies, so no body is compared or moved."""
    return pages.drop("body").dropDuplicates([*PAGE, "fetched_at"])


def _parsed(pages: DataFrame) -> DataFrame:
    ok = pages.where((F.col("status") == 200) & _is_object(F.col("body")))
    return ok.withColumn("parsed", F.from_json("body", RESPONSE_BODY))


def _latest(ok: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PAGE).orderBy(F.col("fetched_at").desc())
    return ok.withColumn("__latest", F.row_number().over(w)).where(F.col("__latest") == 1).drop("__latest")


def page_sizes(pages: DataFrame) -> DataFrame:
    """The number of listings ``n`` of every page that :func:`usable_pages` gives (0
    without a ``businesses`` array), counted before any row is moved."""
    size = F.coalesce(F.size("parsed.businesses"), F.lit(0))
    return _latest(_parsed(pages).select(*PAGE, "fetched_at", F.greatest(size, F.lit(0)).alias("n"))).drop("fetched_at")


def usable_pages(pages: DataFrame, require_listings: bool = False) -> DataFrame:
    """Status-200 pages whose body is a JSON object (with a ``businesses``
    array when ``require_listings``), one per (run, cell, offset): the latest
    ``fetched_at`` wins and exact repeats count once.  Adds the parsed
    ``parsed`` struct (businesses as JSON text per element, total).

    Only pages that were answered more than once are compared; the others stay
    where they are, so that no task has to sort all their bodies."""
    answered = pages.where(F.col("status") == 200)
    repeated = answered.groupBy(*[F.col(c).alias(f"__{c}") for c in PAGE]).count().where("count > 1").drop("count")
    repeated = broadcast_if_small(repeated.hint("shuffle_hash"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in PAGE])

    def parsed(rows):
        ok = _parsed(rows)
        return ok.where(F.col("parsed.businesses").isNotNull()) if require_listings else ok

    return parsed(answered.join(repeated, same, "left_anti")).unionByName(_latest(parsed(answered.join(repeated, same, "left_semi"))))


def unnest_pages(usable: DataFrame) -> DataFrame:
    """One row per element of each usable page's listing array, with its
    0-based position, the page's fetch time and the element as JSON text."""
    return usable.select(
        *PAGE, "fetched_at", F.posexplode("parsed.businesses").alias("pos", "payload")
    ).withColumn("pos", F.col("pos").cast("int"))


def unnest_responses(pages: DataFrame) -> DataFrame:
    """Response pages to one row per listing payload, keeping where in the
    walk each came from (run, cell, offset, position)."""
    return unnest_pages(usable_pages(pages)).select(*PAGE_KEY, "payload")


def flatten_payloads(unnested: DataFrame, *kept: str) -> DataFrame:
    """Map payload JSON to the raw column layout.

    Absent scalars give NULL; coordinates and location are flattened (a
    missing or null object gives NULLs); categories and business_hours keep
    the payload value as JSON text ('[]' when missing or null); transactions
    is the array as given ([] when missing or null); the stamp is the page's
    fetch time.  Unknown keys are dropped and nothing is rejected.  Columns
    ``kept`` stay beside these.
    """
    p = F.from_json("payload", PAYLOAD)
    empty = F.array().cast("array<string>")
    return unnested.withColumn("p", p).select(
        *PAGE_KEY,
        F.col("p.id").alias("id"),
        F.col("p.name").alias("name"),
        F.col("p.rating").alias("rating"),
        F.col("p.review_count").alias("review_count"),
        F.col("p.price").alias("price"),
        F.coalesce(F.col("p.categories"), F.lit("[]")).alias("categories"),
        F.col("p.coordinates.latitude").alias("latitude"),
        F.col("p.coordinates.longitude").alias("longitude"),
        F.col("fetched_at").alias("ingestion_timestamp"),
        F.col("p.is_closed").alias("is_closed"),
        F.col("p.location.address1").alias("address1"),
        F.col("p.location.address2").alias("address2"),
        F.col("p.location.address3").alias("address3"),
        F.col("p.location.city").alias("city"),
        F.col("p.location.zip_code").alias("zip_code"),
        F.col("p.location.state").alias("state"),
        F.col("p.location.country").alias("country"),
        F.coalesce(F.col("p.transactions"), empty).alias("transactions"),
        F.coalesce(F.col("p.business_hours"), F.lit("[]")).alias("business_hours"),
        *kept,
    )


def flatten_listing(pages: DataFrame) -> DataFrame:
    """Every unnested payload in the raw layout, payloads without id included."""
    return flatten_payloads(unnest_pages(usable_pages(pages))).select(*PAGE_KEY, *FLAT_COLUMNS)
