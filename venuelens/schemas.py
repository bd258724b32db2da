"""Declared schemas of every stored table.

Inputs are always read with a declared schema, never an inferred one, so a
drifting file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(ddl_fields):
    return StructType([StructField(n, t, True) for n, t in ddl_fields])


STRINGS = ArrayType(StringType())

# The 20 columns of the append-only raw sighting history, in stored order.
RAW_FIELDS = [
    ("id", StringType()),
    ("name", StringType()),
    ("rating", DoubleType()),
    ("review_count", LongType()),
    ("price", StringType()),
    ("categories", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("ingestion_timestamp", TimestampType()),
    ("is_closed", BooleanType()),
    ("address1", StringType()),
    ("address2", StringType()),
    ("address3", StringType()),
    ("city", StringType()),
    ("zip_code", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("transactions", STRINGS),
    ("business_hours", StringType()),
    ("ingest_seq", LongType()),
]
RAW = _struct(RAW_FIELDS)
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

RESPONSE_PAGES = _struct(
    [
        ("run_id", LongType()),
        ("cell_seq", LongType()),
        ("page_offset", IntegerType()),
        ("status", IntegerType()),
        ("attempts", IntegerType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ]
)

SERVICE_PAGES = _struct(
    [("cell_seq", LongType()), ("page_offset", IntegerType()), ("status", IntegerType()), ("body", StringType())]
)

SEARCH_ANCHORS = _struct(
    [
        ("anchor_id", LongType()),
        ("name", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("radius_m", IntegerType()),
    ]
)

SAVED_SEARCHES = _struct(
    [
        ("search_id", LongType()),
        ("cities", STRINGS),
        ("categories", STRINGS),
        ("transactions", STRINGS),
        ("open_day", StringType()),
        ("open_time", StringType()),
        ("top_k", IntegerType()),
        ("created_at", TimestampType()),
    ]
)

CITY_ALIASES = _struct([("raw_city", StringType()), ("canonical_city", StringType())])
KNOWN_CITIES = _struct([("city", StringType())])
TRANSACTION_LABELS = _struct([("code", StringType()), ("label", StringType())])

TABLE_SCHEMAS = {
    "raw_listings": RAW,
    "response_pages": RESPONSE_PAGES,
    "service_pages": SERVICE_PAGES,
    "search_anchors": SEARCH_ANCHORS,
    "saved_searches": SAVED_SEARCHES,
    "city_aliases": CITY_ALIASES,
    "known_cities": KNOWN_CITIES,
    "transaction_labels": TRANSACTION_LABELS,
}

# Staged listing: raw columns without ingest_seq, with the original city kept
# as city_raw just before the cleaned city.
STAGE_COLUMNS = [
    "id", "name", "rating", "review_count", "price", "categories", "latitude",
    "longitude", "ingestion_timestamp", "is_closed", "address1", "address2",
    "address3", "city_raw", "city", "zip_code", "state", "country",
    "transactions", "business_hours",
]

# Listing dimension, 22 columns.
DIM_COLUMNS = [
    "id", "name", "rating", "review_count", "price", "categories",
    "category_titles", "latitude", "longitude", "popularity_score", "is_closed",
    "address1", "address2", "address3", "city", "city_raw", "zip_code", "state",
    "country", "transactions", "business_hours", "ingestion_timestamp",
]

# Hours fact, 6 columns; times are zero-padded 'HH:mm:ss' text.
HOURS_COLUMNS = [
    "restaurant_id", "day_of_week", "day_name", "start_time", "end_time",
    "is_overnight",
]

# Flattened payload columns shared by the landed-page readers.
FLAT_COLUMNS = [
    "id", "name", "rating", "review_count", "price", "categories", "latitude",
    "longitude", "ingestion_timestamp", "is_closed", "address1", "address2",
    "address3", "city", "zip_code", "state", "country", "transactions",
    "business_hours",
]
PAGE_KEY = ["run_id", "cell_seq", "page_offset", "pos"]

# Top-level keys of a listing payload that the raw layout knows about.
KNOWN_PAYLOAD_KEYS = [
    "id", "alias", "name", "image_url", "is_closed", "url", "review_count",
    "categories", "rating", "coordinates", "transactions", "price", "location",
    "phone", "display_phone", "distance", "business_hours",
]

# A listing payload as the search service returns it.  categories and
# business_hours are read as raw JSON text (a string field keeps the value's
# JSON), and so are the scalars whose type the source does not guarantee.
PAYLOAD = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("rating", DoubleType()),
        StructField("review_count", LongType()),
        StructField("price", StringType()),
        StructField("is_closed", BooleanType()),
        StructField("categories", StringType()),
        StructField("coordinates", StructType([
            StructField("latitude", DoubleType()),
            StructField("longitude", DoubleType()),
        ])),
        StructField("transactions", STRINGS),
        StructField("location", StructType([
            StructField("address1", StringType()),
            StructField("address2", StringType()),
            StructField("address3", StringType()),
            StructField("city", StringType()),
            StructField("zip_code", StringType()),
            StructField("country", StringType()),
            StructField("state", StringType()),
        ])),
        StructField("business_hours", StringType()),
    ]
)

# A response body: only the listing array is needed, kept as JSON text per
# element so that each payload can be parsed (and its keys inspected) apart.
RESPONSE_BODY = StructType(
    [
        StructField("businesses", ArrayType(StringType())),
        StructField("total", LongType()),
    ]
)

# Opening hours: blocks of periods.  Period fields are read as text and typed
# afterwards, because the source sends day both as a number and as numeric
# text, and is_overnight may be missing.
HOURS_JSON = ArrayType(
    StructType(
        [
            StructField("open", ArrayType(StructType([
                StructField("day", StringType()),
                StructField("start", StringType()),
                StructField("end", StringType()),
                StructField("is_overnight", StringType()),
            ]))),
            StructField("hours_type", StringType()),
        ]
    )
)

CATEGORIES_JSON = ArrayType(StructType([StructField("title", StringType())]))
