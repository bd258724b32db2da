"""Reference SQL (DuckDB) for reports over the raw history and the fetch
log; compared with :mod:`venuelens.operators.history` and
:mod:`venuelens.operators.ingest`."""

from venuelens.operators.ingest_sql import _ACCEPTED, _USABLE
from venuelens.operators.marts_sql import DIM_LISTINGS, STAGE_LISTINGS
from venuelens.operators.profiles_sql import CITY_CLEANING_MAP

_SIGHTINGS = "(SELECT DISTINCT ON (ingest_seq) * FROM raw_listings WHERE id IS NOT NULL)"

LISTING_SIGHTINGS = f"""
SELECT id, count(*) AS sightings, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
       count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_stamps, count(DISTINCT name) AS names
FROM {_SIGHTINGS} GROUP BY id
"""

RATING_CHANGES = """
WITH r AS (SELECT DISTINCT ON (ingest_seq) * FROM raw_listings
           WHERE id IS NOT NULL AND rating IS NOT NULL AND ingestion_timestamp IS NOT NULL),
a AS (SELECT id, arg_min(rating, (ingestion_timestamp, ingest_seq)) AS first_rating,
             arg_max(rating, (ingestion_timestamp, ingest_seq)) AS last_rating, count(*) AS rated_sightings
      FROM r GROUP BY id)
SELECT id, first_rating, last_rating, last_rating - first_rating AS change, rated_sightings FROM a WHERE rated_sightings >= 2
"""

EXACT_DUPLICATE_ROWS = """
SELECT ingest_seq, id, count(*) AS copies FROM raw_listings GROUP BY ALL HAVING count(*) >= 2
"""

CLOSED_LISTINGS = f"""
WITH s AS ({STAGE_LISTINGS})
SELECT s.id, s.is_closed AS newest_flag, max(r.ingestion_timestamp) AS last_open_seen
FROM s JOIN raw_listings r ON r.id = s.id AND r.is_closed = false
WHERE s.is_closed IS NULL OR s.is_closed
GROUP BY s.id, s.is_closed
"""

FETCH_STATUS_SUMMARY = """
SELECT run_id, status, count(*) AS requests, count(*) FILTER (WHERE attempts > 1) AS retried,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM (SELECT DISTINCT * FROM response_pages) GROUP BY run_id, status
"""

OFFSET_CAP = """
SELECT run_id, CAST(least(950, coalesce(min(page_offset - 50) FILTER (WHERE status = 400), 950)) AS INTEGER) AS cap,
       count(DISTINCT (cell_seq, page_offset)) FILTER (WHERE status = 400) AS probes
FROM response_pages GROUP BY run_id
"""

CHECK_ALIAS_UNIQUE = """
SELECT raw_city, count(*) AS copies, count(DISTINCT canonical_city) AS targets FROM city_aliases
GROUP BY raw_city HAVING count(*) >= 2
"""

SQL = {
    "listing_sightings": LISTING_SIGHTINGS,
    "rating_changes": RATING_CHANGES,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "closed_listings": CLOSED_LISTINGS,
    "fetch_status_summary": FETCH_STATUS_SUMMARY,
    "offset_cap": OFFSET_CAP,
    "check_alias_unique": CHECK_ALIAS_UNIQUE,
}


DIMENSION_AS_OF = DIM_LISTINGS.replace(
    "FROM raw_listings WHERE id IS NOT NULL",
    "FROM raw_listings WHERE id IS NOT NULL AND ingestion_timestamp <= TIMESTAMPTZ '2025-07-01 00:00:00+00'",
)

RAW_NULL_PROFILE = """
WITH n AS (SELECT count(*) AS rows FROM raw_listings),
c AS (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id = '') AS empties FROM raw_listings
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE name = '') FROM raw_listings
  UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL), 0 FROM raw_listings
  UNION ALL SELECT 'review_count', count(*) FILTER (WHERE review_count IS NULL), 0 FROM raw_listings
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FILTER (WHERE price = '') FROM raw_listings
  UNION ALL SELECT 'categories', count(*) FILTER (WHERE categories IS NULL), count(*) FILTER (WHERE categories = '') FROM raw_listings
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL), 0 FROM raw_listings
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL), 0 FROM raw_listings
  UNION ALL SELECT 'ingestion_timestamp', count(*) FILTER (WHERE ingestion_timestamp IS NULL), 0 FROM raw_listings
  UNION ALL SELECT 'is_closed', count(*) FILTER (WHERE is_closed IS NULL), 0 FROM raw_listings
  UNION ALL SELECT 'address1', count(*) FILTER (WHERE address1 IS NULL), count(*) FILTER (WHERE address1 = '') FROM raw_listings
  UNION ALL SELECT 'address2', count(*) FILTER (WHERE address2 IS NULL), count(*) FILTER (WHERE address2 = '') FROM raw_listings
  UNION ALL SELECT 'address3', count(*) FILTER (WHERE address3 IS NULL), count(*) FILTER (WHERE address3 = '') FROM raw_listings
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE city = '') FROM raw_listings
  UNION ALL SELECT 'zip_code', count(*) FILTER (WHERE zip_code IS NULL), count(*) FILTER (WHERE zip_code = '') FROM raw_listings
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL), count(*) FILTER (WHERE state = '') FROM raw_listings
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL), count(*) FILTER (WHERE country = '') FROM raw_listings
  UNION ALL SELECT 'transactions', count(*) FILTER (WHERE transactions IS NULL), count(*) FILTER (WHERE len(transactions) = 0) FROM raw_listings
  UNION ALL SELECT 'business_hours', count(*) FILTER (WHERE business_hours IS NULL), count(*) FILTER (WHERE business_hours = '') FROM raw_listings
  UNION ALL SELECT 'ingest_seq', count(*) FILTER (WHERE ingest_seq IS NULL), 0 FROM raw_listings)
SELECT column_name, nulls, empties, CASE WHEN n.rows > 0 THEN nulls / n.rows END AS share FROM c, n
"""

LATE_ARRIVALS = """
WITH s AS (SELECT DISTINCT ON (ingest_seq) id, ingest_seq, ingestion_timestamp FROM raw_listings WHERE id IS NOT NULL),
p AS (SELECT *, max(ingestion_timestamp) OVER (PARTITION BY id ORDER BY ingest_seq
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_stamp FROM s)
SELECT ingest_seq, id, ingestion_timestamp, newer_stamp FROM p
WHERE ingestion_timestamp IS NOT NULL AND newer_stamp > ingestion_timestamp
"""

STATUS_CHANGES_IN_RUNS = f"""
WITH {_ACCEPTED},
landed AS (SELECT id, is_closed FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC,
                               cell_seq DESC, page_offset DESC, pos DESC) AS rn FROM accepted) WHERE rn = 1),
newest AS (SELECT id, is_closed FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, ingest_seq DESC) AS rn
  FROM raw_listings WHERE id IS NOT NULL) WHERE rn = 1)
SELECT n.id, n.is_closed AS raw_closed, l.is_closed AS landed_closed
FROM newest n JOIN landed l ON n.id = l.id WHERE n.is_closed IS DISTINCT FROM l.is_closed
"""

RESUME_FETCH_PLAN = f"""
WITH log AS (SELECT DISTINCT * FROM response_pages),
{_USABLE.replace("FROM response_pages WHERE", "FROM log WHERE")},
pages AS (SELECT run_id, cell_seq, page_offset,
                 coalesce(json_array_length(body, '$.businesses'), 0) AS n FROM usable),
cells AS (SELECT run_id, cell_seq, bool_or(status = 400) AS had_400 FROM log GROUP BY ALL),
walk AS (SELECT run_id, cell_seq, max(page_offset) FILTER (WHERE n >= 50) AS deepest_full,
                arg_max(n, page_offset) < 50 AS short_end FROM pages GROUP BY ALL),
lim AS (SELECT run_id, min(page_offset) - 50 AS lim FROM log WHERE status = 400 GROUP BY run_id),
st AS (SELECT c.run_id, c.cell_seq, c.had_400, w.deepest_full, coalesce(w.short_end, false) AS short_end, l.lim,
              CAST(coalesce(w.deepest_full + 50, 0) AS INTEGER) AS next_offset
       FROM cells c LEFT JOIN walk w USING (run_id, cell_seq) LEFT JOIN lim l USING (run_id))
SELECT run_id, cell_seq, next_offset FROM st
WHERE NOT (short_end OR coalesce(deepest_full >= 950, false) OR had_400 OR coalesce(next_offset > lim, false))
"""

_WORDS = "list_filter(string_split_regex(trim(regexp_replace(lower({c}), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')), '\\s+'), lambda w: w <> '')"

UNKNOWN_CITY_SUGGESTIONS = f"""
WITH m AS ({CITY_CLEANING_MAP}),
u AS (SELECT canonical, CAST(sum(n_rows) AS BIGINT) AS n_rows, {_WORDS.format(c="canonical")} AS w
      FROM m WHERE known = false GROUP BY canonical),
u2 AS (SELECT * FROM u WHERE len(w) > 0),
k AS (SELECT DISTINCT city AS suggestion, {_WORDS.format(c="city")} AS w FROM known_cities),
cand AS (SELECT DISTINCT u2.canonical, k.suggestion,
                levenshtein(array_to_string(u2.w, ' '), array_to_string(k.w, ' ')) AS distance
         FROM u2 JOIN k ON len(k.w) > 0 AND (u2.w[1] IN (k.w[1], k.w[-1]) OR u2.w[-1] IN (k.w[1], k.w[-1]))),
best AS (SELECT canonical, arg_min(suggestion, (distance, suggestion)) AS suggestion, min(distance) AS distance
         FROM cand GROUP BY canonical)
SELECT u2.canonical AS city, u2.n_rows, best.suggestion, CAST(best.distance AS INTEGER) AS distance
FROM u2 LEFT JOIN best USING (canonical)
"""

_QUARTERS = ", ".join(
    f"TIMESTAMPTZ '{y}-{m:02d}-01 00:00:00+00'"
    for y, m in [(2024, 4), (2024, 7), (2024, 10), (2025, 1), (2025, 4), (2025, 7), (2025, 10), (2026, 1), (2026, 4), (2026, 7), (2026, 10)]
)

DIMENSION_BY_QUARTER = f"""
WITH cuts AS (SELECT unnest([{_QUARTERS}]) AS cutoff),
r AS (SELECT c.cutoff, x.id, x.is_closed,
             row_number() OVER (PARTITION BY c.cutoff, x.id ORDER BY x.ingestion_timestamp DESC, x.ingest_seq DESC) AS rn
      FROM cuts c JOIN raw_listings x ON x.ingestion_timestamp < c.cutoff WHERE x.id IS NOT NULL),
a AS (SELECT cutoff, id FROM r WHERE rn = 1 AND is_closed = false),
p AS (SELECT cutoff, lag(cutoff) OVER (ORDER BY cutoff) AS prev_cutoff FROM cuts)
SELECT p.cutoff,
       (SELECT count(*) FROM a WHERE a.cutoff = p.cutoff) AS active,
       (SELECT count(*) FROM a WHERE a.cutoff = p.cutoff
          AND a.id NOT IN (SELECT a2.id FROM a a2 WHERE a2.cutoff = p.prev_cutoff)) AS entered,
       (SELECT count(*) FROM a a2 WHERE a2.cutoff = p.prev_cutoff
          AND a2.id NOT IN (SELECT a3.id FROM a a3 WHERE a3.cutoff = p.cutoff)) AS departed
FROM p
"""

LISTING_VERSIONS = """
WITH s AS (SELECT DISTINCT ON (ingest_seq) id, ingest_seq, ingestion_timestamp, name, rating, review_count, price,
                  is_closed, city, business_hours FROM raw_listings WHERE id IS NOT NULL),
o AS (SELECT *, lag((name, rating, review_count, price, is_closed, city, business_hours))
                  OVER (PARTITION BY id ORDER BY ingestion_timestamp ASC NULLS FIRST, ingest_seq) AS prev
      FROM s),
f AS (SELECT *, CASE WHEN prev IS NULL
                          OR prev IS DISTINCT FROM (name, rating, review_count, price, is_closed, city, business_hours)
                     THEN 1 ELSE 0 END AS starts FROM o),
n AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY ingestion_timestamp ASC NULLS FIRST, ingest_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM f),
v AS (SELECT id, version, count(*) AS n_rows,
             arg_min((ingestion_timestamp, name, rating, review_count, price, is_closed, city, business_hours),
                     (ingestion_timestamp IS NOT NULL, ingestion_timestamp, ingest_seq)) AS first
      FROM n GROUP BY id, version)
SELECT v.id, CAST(v.version AS BIGINT) AS version, v.first[1] AS valid_from, w.first[1] AS valid_to, v.n_rows,
       v.first[2] AS name, v.first[3] AS rating, v.first[4] AS review_count, v.first[5] AS price,
       v.first[6] AS is_closed, v.first[7] AS city, v.first[8] AS business_hours
FROM v LEFT JOIN v w ON w.id = v.id AND w.version = v.version + 1
"""

STREAM_FETCH_STATUS = """
SELECT run_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, status,
       count(*) AS requests, count(*) FILTER (WHERE attempts > 1) AS retried
FROM (SELECT DISTINCT * FROM response_pages) GROUP BY ALL
"""

SQL.update({
    "stream_fetch_status": STREAM_FETCH_STATUS,
    "stream_latest_listings": STAGE_LISTINGS,
    "listing_versions": LISTING_VERSIONS,
    "dimension_by_quarter": DIMENSION_BY_QUARTER,
    "unknown_city_suggestions": UNKNOWN_CITY_SUGGESTIONS,
    "dimension_as_of": DIMENSION_AS_OF,
    "raw_null_profile": RAW_NULL_PROFILE,
    "late_arrivals": LATE_ARRIVALS,
    "status_changes_in_runs": STATUS_CHANGES_IN_RUNS,
    "resume_fetch_plan": RESUME_FETCH_PLAN,
})

STREAM_LOST_LISTINGS = """
WITH s AS (SELECT DISTINCT id, ingestion_timestamp AS t FROM raw_listings WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL),
n AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS back, (SELECT max(t) FROM s) AS newest FROM s)
SELECT id, t AS last_seen, back AS returned_at FROM n WHERE epoch_us(coalesce(back, newest)) - epoch_us(t) > 200 * 86400000000
"""

SQL["stream_lost_listings"] = STREAM_LOST_LISTINGS
