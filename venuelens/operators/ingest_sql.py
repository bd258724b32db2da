"""Reference SQL (DuckDB) for the landed-page reports; compared with
:mod:`venuelens.sources.responses` and :mod:`venuelens.operators.ingest`."""

from venuelens.operators.marts_sql import DIM_LISTINGS

# Status-200 pages whose body is a JSON object, latest row per page.
_USABLE = """
usable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, cell_seq, page_offset ORDER BY fetched_at DESC) AS rn
    FROM response_pages WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') WHERE rn = 1
),
elements AS (
  SELECT run_id, cell_seq, page_offset, fetched_at, CAST(pos AS INTEGER) AS pos,
         json_extract(body, '$.businesses[' || pos || ']') AS payload
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.businesses') AS BIGINT))) AS pos
        FROM usable WHERE json_type(body, '$.businesses') = 'ARRAY')
)
"""


def _json_text(path: str) -> str:
    return (f"CASE WHEN json_type(payload, '{path}') IS NULL OR json_type(payload, '{path}') = 'NULL' THEN '[]' "
            f"ELSE CAST(json_extract(payload, '{path}') AS VARCHAR) END")


_FLAT = f"""
flat AS (
  SELECT run_id, cell_seq, page_offset, pos,
         json_extract_string(payload, '$.id') AS id,
         json_extract_string(payload, '$.name') AS name,
         CAST(json_extract(payload, '$.rating') AS DOUBLE) AS rating,
         CAST(json_extract(payload, '$.review_count') AS BIGINT) AS review_count,
         json_extract_string(payload, '$.price') AS price,
         {_json_text('$.categories')} AS categories,
         CAST(json_extract(payload, '$.coordinates.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(payload, '$.coordinates.longitude') AS DOUBLE) AS longitude,
         fetched_at AS ingestion_timestamp,
         CAST(json_extract(payload, '$.is_closed') AS BOOLEAN) AS is_closed,
         json_extract_string(payload, '$.location.address1') AS address1,
         json_extract_string(payload, '$.location.address2') AS address2,
         json_extract_string(payload, '$.location.address3') AS address3,
         json_extract_string(payload, '$.location.city') AS city,
         json_extract_string(payload, '$.location.zip_code') AS zip_code,
         json_extract_string(payload, '$.location.state') AS state,
         json_extract_string(payload, '$.location.country') AS country,
         coalesce(CAST(json_extract(payload, '$.transactions') AS VARCHAR[]), []::VARCHAR[]) AS transactions,
         {_json_text('$.business_hours')} AS business_hours
  FROM elements
)
"""

FLATTEN_LISTING = f"WITH {_USABLE}, {_FLAT} SELECT * FROM flat"

INGEST_STATS = f"""
WITH {_USABLE}
SELECT u.run_id, count(e.pos) AS listings, count(DISTINCT json_extract_string(e.payload, '$.id')) AS distinct_ids,
       count(e.pos) FILTER (WHERE json_extract_string(e.payload, '$.id') IS NULL) AS missing_ids
FROM usable u LEFT JOIN elements e USING (run_id, cell_seq, page_offset)
GROUP BY u.run_id
"""

CELL_YIELD = f"""
WITH {_USABLE},
pages AS (SELECT run_id, cell_seq, count(*) AS pages, max(page_offset) AS deepest_offset,
                 max(CAST(json_extract(body, '$.total') AS BIGINT)) AS reported_total FROM usable GROUP BY ALL),
items AS (SELECT run_id, cell_seq, count(*) AS listings, count(DISTINCT json_extract_string(payload, '$.id')) AS distinct_ids
          FROM elements GROUP BY ALL),
rejected AS (SELECT DISTINCT run_id, cell_seq FROM response_pages WHERE status = 400)
SELECT p.run_id, p.cell_seq, p.pages, coalesce(i.listings, 0) AS listings, coalesce(i.distinct_ids, 0) AS distinct_ids,
       p.deepest_offset, p.reported_total,
       coalesce(p.reported_total > coalesce(i.listings, 0), false) OR r.run_id IS NOT NULL AS truncated
FROM pages p LEFT JOIN items i USING (run_id, cell_seq) LEFT JOIN rejected r USING (run_id, cell_seq)
"""

PAYLOAD_KEY_DRIFT = f"""
WITH {_USABLE},
keys AS (SELECT run_id, pos, cell_seq, page_offset, unnest(json_keys(payload)) AS key_name FROM elements
         WHERE json_type(payload) = 'OBJECT')
SELECT key_name, count(*) AS payloads, min(run_id) AS first_run FROM (SELECT DISTINCT * FROM keys)
WHERE key_name NOT IN ('id', 'alias', 'name', 'image_url', 'is_closed', 'url', 'review_count', 'categories', 'rating',
                       'coordinates', 'transactions', 'price', 'location', 'phone', 'display_phone', 'distance',
                       'business_hours')
GROUP BY key_name
"""

INVALID_PAYLOADS = f"""
WITH {_USABLE}, {_FLAT},
r AS (SELECT run_id, cell_seq, page_offset, pos, id,
             list_filter([CASE WHEN id IS NULL THEN 'missing_id' END,
                          CASE WHEN rating IS NOT NULL AND (rating < 0 OR rating > 5) THEN 'rating_out_of_range' END,
                          CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates' END],
                         lambda x: x IS NOT NULL) AS reasons FROM flat)
SELECT * FROM r WHERE len(reasons) > 0
"""

CHECK_MISSING = f"""
WITH {_USABLE}, {_FLAT},
c AS (SELECT 'raw' AS source, count(*) FILTER (WHERE id IS NULL) AS failures FROM raw_listings
      UNION ALL SELECT 'landed', count(*) FILTER (WHERE id IS NULL) FROM flat)
SELECT source, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
"""

# Accepted landed rows: usable pages with a listing array, runs without a keyless payload.
_ACCEPTED = f"""
{_USABLE.replace("json_type(body) = 'OBJECT')", "json_type(body) = 'OBJECT' AND json_type(body, '$.businesses') = 'ARRAY')")}, {_FLAT},
accepted AS (SELECT * FROM flat WHERE run_id NOT IN (SELECT run_id FROM flat WHERE id IS NULL))
"""

INGEST_PAGES = f"""
WITH {_ACCEPTED}
SELECT *, (SELECT max(ingest_seq) FROM raw_listings) +
          row_number() OVER (ORDER BY run_id, cell_seq, page_offset, pos) AS ingest_seq
FROM accepted
"""

CHECK_ROW_COUNT = f"""
WITH {_ACCEPTED}
SELECT n AS n_rows, CASE WHEN n > 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT (SELECT count(*) FROM raw_listings) + (SELECT count(*) FROM accepted) AS n)
"""

CHECK_VALID_RANGE = f"""
WITH {_ACCEPTED}
SELECT 'raw' AS source, id, rating, ingestion_timestamp FROM raw_listings WHERE rating < 0 OR rating > 5
UNION ALL
SELECT 'landed', id, rating, ingestion_timestamp FROM accepted WHERE rating < 0 OR rating > 5
"""

UNNEST_RESPONSES = f"WITH {_USABLE} SELECT run_id, cell_seq, page_offset, pos, CAST(payload AS VARCHAR) AS payload FROM elements"

SQL = {
    "unnest_responses": UNNEST_RESPONSES,
    "flatten_listing": FLATTEN_LISTING,
    "ingest_stats": INGEST_STATS,
    "cell_yield": CELL_YIELD,
    "payload_key_drift": PAYLOAD_KEY_DRIFT,
    "invalid_payloads": INVALID_PAYLOADS,
    "check_missing": CHECK_MISSING,
    "ingest_pages": INGEST_PAGES,
    "check_row_count": CHECK_ROW_COUNT,
    "check_valid_range": CHECK_VALID_RANGE,
}


def _gated_refresh_sql() -> str:
    from venuelens.operators.marts_sql import DIM_LISTINGS, FCT_HOURS

    def over_history(sql: str) -> str:
        return sql.replace("FROM raw_listings WHERE id IS NOT NULL", "FROM history WHERE id IS NOT NULL")

    return f"""
WITH {_ACCEPTED},
history AS (SELECT * FROM raw_listings UNION ALL SELECT * EXCLUDE (run_id, cell_seq, page_offset, pos), 0 AS ingest_seq FROM accepted),
dim AS ({over_history(DIM_LISTINGS)}),
hours AS ({over_history(FCT_HOURS)}),
rejected AS (SELECT count(DISTINCT run_id) AS n FROM flat WHERE id IS NULL),
raw_checks AS (
  SELECT 'raw' AS stage, 'row_count' AS check_name, 'raw_listings' AS table_name, '' AS column_name, 'error' AS severity,
         CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS failures FROM history
  UNION ALL SELECT 'raw', 'missing', 'raw_listings', 'id', 'error', count(*) FILTER (WHERE id IS NULL) FROM history
  UNION ALL SELECT 'raw', 'valid_range', 'raw_listings', 'rating', 'error', count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM history),
raw_failed AS (SELECT bool_or(failures > 0) AS f FROM raw_checks),
mart_checks AS (
  SELECT 'mart' AS stage, 'unique' AS check_name, 'dim_listings' AS table_name, 'id' AS column_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT id FROM dim WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'mart', 'not_null', 'dim_listings', 'id', 'error', (SELECT count(*) FILTER (WHERE id IS NULL) FROM dim)
  UNION ALL SELECT 'mart', 'not_null', 'dim_listings', 'rating', 'error', (SELECT count(*) FILTER (WHERE rating IS NULL) FROM dim)
  UNION ALL SELECT 'mart', 'not_null', 'dim_listings', 'popularity_score', 'error', (SELECT count(*) FILTER (WHERE popularity_score IS NULL) FROM dim)
  UNION ALL SELECT 'mart', 'not_null', 'dim_listings', 'is_closed', 'error', (SELECT count(*) FILTER (WHERE is_closed IS NULL) FROM dim)
  UNION ALL SELECT 'mart', 'not_null', 'dim_listings', 'city', 'error', (SELECT count(*) FILTER (WHERE city IS NULL) FROM dim)
  UNION ALL SELECT 'mart', 'known_city', 'dim_listings', 'city', 'warn',
                   (SELECT count(*) FROM dim WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM known_cities))
  UNION ALL SELECT 'mart', 'not_null', 'fct_hours', 'restaurant_id', 'error', (SELECT count(*) FILTER (WHERE restaurant_id IS NULL) FROM hours)
  UNION ALL SELECT 'mart', 'not_null', 'fct_hours', 'day_of_week', 'error', (SELECT count(*) FILTER (WHERE day_of_week IS NULL) FROM hours)
  UNION ALL SELECT 'mart', 'accepted_values', 'fct_hours', 'day_of_week', 'error',
                   (SELECT count(DISTINCT day_of_week) FROM hours WHERE day_of_week NOT IN (0, 1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'mart', 'relationship', 'fct_hours', 'restaurant_id', 'error',
                   (SELECT count(*) FROM hours WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM dim))),
lines AS (
  SELECT 'append' AS stage, 'rejected_runs' AS check_name, 'response_pages' AS table_name, '' AS column_name,
         'warn' AS severity, n AS failures FROM rejected
  UNION ALL SELECT * FROM raw_checks
  UNION ALL SELECT stage, check_name, table_name, column_name, severity,
                   CASE WHEN (SELECT f FROM raw_failed) THEN NULL ELSE failures END FROM mart_checks)
SELECT stage, check_name, table_name, column_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures IS NULL THEN 'skipped' WHEN failures = 0 THEN 'pass'
            WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM lines
"""


SQL["gated_refresh"] = _gated_refresh_sql()


def _upsert_dimension_sql() -> str:
    from venuelens.operators.marts_sql import DIM_LISTINGS

    merged = DIM_LISTINGS.replace("FROM raw_listings WHERE id IS NOT NULL", "FROM history WHERE id IS NOT NULL")
    return f"""
WITH batch AS ({INGEST_PAGES}),
history AS (SELECT * FROM raw_listings UNION ALL SELECT * EXCLUDE (run_id, cell_seq, page_offset, pos) FROM batch),
merged AS ({merged})
SELECT m.*, m.id IN (SELECT id FROM batch) AS changed FROM merged m
"""


SQL["upsert_dimension"] = _upsert_dimension_sql()

# Listings before and after a sweep that gets every page the service has.
QUARTERLY_SWEEP = f"""
WITH older AS (SELECT * FROM raw_listings), service AS (SELECT DISTINCT cell_seq, page_offset, status, body FROM service_pages),
planned AS (SELECT anchor_id * 4 + unnest([0, 1, 2, 3]) AS cell_seq FROM search_anchors),
found AS (
  WITH response_pages AS (
    SELECT 1::BIGINT AS run_id, cell_seq, page_offset, status, 1 AS attempts, TIMESTAMP '2027-01-01' AS fetched_at, body FROM service SEMI JOIN planned USING (cell_seq)
  ) SELECT * FROM ({FLATTEN_LISTING})
), old AS (SELECT DISTINCT id FROM ({DIM_LISTINGS})),
new AS (
  WITH raw_listings AS (
    SELECT * FROM older UNION ALL BY NAME
    SELECT * EXCLUDE (run_id, cell_seq, page_offset, pos), 1000000000000 + row_number() OVER (ORDER BY cell_seq, page_offset, pos) AS ingest_seq FROM found
  ) SELECT id, max(popularity_score) AS popularity_score FROM ({DIM_LISTINGS}) GROUP BY id
)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'entered' WHEN n.id IS NULL THEN 'left' WHEN n.id IN (SELECT id FROM found) THEN 'seen' ELSE 'unseen' END AS outcome, popularity_score
FROM old o FULL JOIN new n ON o.id = n.id
"""

SQL["quarterly_sweep"] = QUARTERLY_SWEEP
