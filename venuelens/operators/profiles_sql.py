"""Reference SQL (DuckDB) for the display outputs, mart checks, profiles and
cell reports built on the dimension; compared with the Spark operators."""

from venuelens.operators.marts_sql import DIM_LISTINGS, FCT_HOURS, STAGE_LISTINGS
from venuelens.operators.search_sql import SEARCH_LISTINGS

_MARTS = f"dim AS ({DIM_LISTINGS}), hours AS ({FCT_HOURS})"
_D = "(SELECT DISTINCT ON (id) * FROM dim)"
_BY_CITY = "(SELECT DISTINCT ON (id, city) * FROM dim)"
_SEARCH = f"s AS ({SEARCH_LISTINGS})"

RESULT_TABLE = f"""
WITH {_SEARCH},
lm AS (SELECT map_from_entries(list({{'k': code, 'v': label}})) AS m FROM transaction_labels)
SELECT rank, id, name, city, category_titles,
       CASE WHEN transactions IS NULL THEN NULL
            ELSE list_transform(transactions, lambda t: coalesce(map_extract_value(lm.m, t), t)) END AS transactions,
       price, rating, review_count, popularity_score, zip_code
FROM s, lm
"""

SEARCH_KPIS = f"""
WITH {_SEARCH}
SELECT count(*) AS listings, avg(rating) AS avg_rating, avg(popularity_score) AS avg_popularity,
       count(DISTINCT city) AS cities FROM s
"""

MATCH_VS_TOTAL = f"""
WITH {_SEARCH}, {_MARTS}
SELECT m AS matches, t AS total, m <> t AS filtered
FROM (SELECT (SELECT count(*) FROM s) AS m, (SELECT count(*) FROM dim) AS t)
"""

MAP_POINTS = f"""
WITH {_SEARCH}, {_MARTS}, pos AS (SELECT DISTINCT ON (id) id, latitude, longitude, address1 FROM dim)
SELECT s.rank, s.id, p.latitude, p.longitude, s.name AS tooltip,
       coalesce(s.name, '') || chr(10) ||
       coalesce(CASE WHEN s.rating IS NULL THEN NULL
                     WHEN s.rating = floor(s.rating) THEN CAST(CAST(s.rating AS BIGINT) AS VARCHAR) || '.0'
                     ELSE CAST(s.rating AS VARCHAR) END, '') || ' (' || coalesce(CAST(s.review_count AS VARCHAR), '') || ' reviews)' || chr(10) ||
       coalesce(s.price, '') || chr(10) || coalesce(p.address1, '') || ', ' || coalesce(s.city, '') AS label
FROM s JOIN pos p ON s.id = p.id
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""

LOOKUP_LISTING = f"""
WITH {_MARTS}
SELECT id, name, latitude, longitude, city, popularity_score FROM {_D} WHERE id = 'zQ7hXv2Lk9PmR4tWc8YbNa'
"""

UNKNOWN_CITIES = f"""
WITH {_MARTS}
SELECT id, city, city_raw FROM dim WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM known_cities)
"""

CHECK_UNIQUE = f"WITH {_MARTS} SELECT id, count(*) AS copies FROM dim WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"

CHECK_NOT_NULL = f"""
WITH {_MARTS},
c AS (
  SELECT 'dim_listings' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM dim
  UNION ALL SELECT 'dim_listings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM dim
  UNION ALL SELECT 'dim_listings', 'popularity_score', count(*) FILTER (WHERE popularity_score IS NULL) FROM dim
  UNION ALL SELECT 'dim_listings', 'is_closed', count(*) FILTER (WHERE is_closed IS NULL) FROM dim
  UNION ALL SELECT 'dim_listings', 'city', count(*) FILTER (WHERE city IS NULL) FROM dim
  UNION ALL SELECT 'fct_hours', 'restaurant_id', count(*) FILTER (WHERE restaurant_id IS NULL) FROM hours
  UNION ALL SELECT 'fct_hours', 'day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM hours)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
"""

CHECK_ACCEPTED_VALUES = f"""
WITH {_MARTS}
SELECT day_of_week, count(*) AS n_rows FROM hours WHERE day_of_week NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY day_of_week
"""

CHECK_RELATIONSHIP = f"""
WITH {_MARTS}
SELECT restaurant_id, count(*) AS n_rows FROM hours
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM dim) GROUP BY restaurant_id
"""

CITY_CATEGORY_SUMMARY = f"""
WITH {_MARTS}, d AS (SELECT id, city, rating, popularity_score, unnest(list_distinct(category_titles)) AS title FROM {_BY_CITY})
SELECT city, title, count(*) AS listings, avg(rating) AS avg_rating, avg(popularity_score) AS avg_popularity
FROM d GROUP BY city, title
"""

PRICE_TIER_SUMMARY = f"""
WITH {_MARTS}
SELECT city, price, count(*) AS listings, avg(rating) AS avg_rating FROM {_BY_CITY} GROUP BY city, price
"""

TRANSACTION_MIX_BY_CITY = f"""
WITH {_MARTS}, d AS {_BY_CITY},
t AS (SELECT city, code, count(*) AS listings FROM (SELECT city, unnest(list_distinct(transactions)) AS code FROM d) GROUP BY ALL),
c AS (SELECT city, count(*) AS city_listings FROM d GROUP BY city)
SELECT t.city, t.code, t.listings, c.city_listings, t.listings / c.city_listings AS share
FROM t JOIN c ON t.city IS NOT DISTINCT FROM c.city
"""

CATEGORY_PAIRS = f"""
WITH {_MARTS}, t AS (SELECT id, unnest(list_distinct(category_titles)) AS title FROM {_D})
SELECT a.title AS title_a, b.title AS title_b, count(*) AS listings
FROM t a JOIN t b ON a.id = b.id AND a.title < b.title GROUP BY ALL
"""

HOURS_COVERAGE = f"""
WITH {_MARTS}, h AS (SELECT DISTINCT * FROM hours),
m AS (SELECT *, CAST(start_time[1:2] AS INT) * 60 + CAST(start_time[4:5] AS INT) AS s,
                CAST(end_time[1:2] AS INT) * 60 + CAST(end_time[4:5] AS INT) AS e FROM h)
SELECT restaurant_id, count(DISTINCT day_of_week) AS open_days,
       CAST(sum(CASE WHEN coalesce(is_overnight, false) THEN 1440 - s + e ELSE greatest(e - s, 0) END) AS BIGINT) AS weekly_minutes,
       count(*) FILTER (WHERE is_overnight) AS overnight_periods
FROM m GROUP BY restaurant_id
"""

OPEN_LISTINGS_BY_HOUR = f"""
WITH {_MARTS},
slots AS (SELECT d AS day_of_week, CAST(h AS INTEGER) AS hour_of_day, lpad(CAST(h AS VARCHAR), 2, '0') || ':00:00' AS t
          FROM range(7) r(d), range(24) q(h)),
hits AS (
  SELECT s.day_of_week, s.hour_of_day, count(DISTINCT x.restaurant_id) AS n
  FROM slots s JOIN hours x ON x.day_of_week = s.day_of_week AND x.restaurant_id IN (SELECT id FROM dim)
   AND CASE WHEN coalesce(x.is_overnight, false) THEN s.t >= x.start_time OR s.t <= x.end_time
            ELSE s.t BETWEEN x.start_time AND x.end_time END
  GROUP BY ALL)
SELECT s.day_of_week, s.hour_of_day, coalesce(h.n, 0) AS open_listings
FROM slots s LEFT JOIN hits h USING (day_of_week, hour_of_day)
"""

GEO_GRID_DENSITY = f"""
WITH {_MARTS}
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS lat_bin, CAST(floor(longitude / 0.01) AS BIGINT) AS lng_bin,
       count(*) AS listings, avg(popularity_score) AS avg_popularity
FROM {_D} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""

STALE_LISTINGS = f"""
WITH {_MARTS}, l AS (SELECT max(ingestion_timestamp) AS latest FROM raw_listings)
SELECT id, ingestion_timestamp,
       CAST(floor((epoch_us(l.latest) - epoch_us(ingestion_timestamp)) / 86400000000.0) AS BIGINT) AS days_stale
FROM {_D}, l
WHERE ingestion_timestamp IS NULL OR epoch_us(l.latest) - epoch_us(ingestion_timestamp) > 365 * 86400000000
"""

SUBDIVIDE_CELLS = """
SELECT anchor_id * 4 + q AS cell_seq, anchor_id, CAST(q AS INTEGER) AS quadrant,
       latitude + (CASE WHEN q < 2 THEN 1 ELSE -1 END) * (radius_m // 2) / 111000.0 AS latitude,
       longitude + (CASE WHEN q % 2 = 0 THEN 1 ELSE -1 END) * (radius_m // 2) / (111000.0 * cos(radians(latitude))) AS longitude,
       CAST(radius_m // 2 AS INTEGER) AS radius_m
FROM search_anchors, range(4) t(q)
"""

_CELLS = f"cells AS ({SUBDIVIDE_CELLS})"
_HAV = ("2 * 6371000 * asin(sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2) + "
        "cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lng - {a}lng) / 2), 2)))")

CELL_SPACING = f"""
WITH {_CELLS}, c AS (SELECT cell_seq, anchor_id, quadrant, latitude AS lat, longitude AS lng, radius_m FROM cells)
SELECT a.anchor_id, a.quadrant AS quadrant_a, b.quadrant AS quadrant_b,
       {_HAV.format(a='a.', b='b.')} AS distance_m,
       {_HAV.format(a='a.', b='b.')} / (2 * a.radius_m) AS ratio
FROM c a JOIN c b ON a.anchor_id = b.anchor_id AND a.quadrant < b.quadrant
"""

_LOCATED = f"loc AS (SELECT id, latitude AS lat, longitude AS lng FROM {_D} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"

LISTINGS_PER_CELL = f"""
WITH {_MARTS}, {_CELLS}, {_LOCATED},
c AS (SELECT cell_seq, latitude AS lat, longitude AS lng, radius_m FROM cells),
hit AS (SELECT c.cell_seq, count(DISTINCT l.id) AS n FROM c, loc l
        WHERE {_HAV.format(a='c.', b='l.')} <= c.radius_m GROUP BY c.cell_seq)
SELECT c.cell_seq, coalesce(hit.n, 0) AS listings, coalesce(hit.n, 0) > 1000 AS over_limit
FROM c LEFT JOIN hit USING (cell_seq)
"""

UNCOVERED_LISTINGS = f"""
WITH {_MARTS}, {_CELLS}, {_LOCATED},
c AS (SELECT cell_seq, latitude AS lat, longitude AS lng, radius_m FROM cells),
d AS (SELECT l.id, c.cell_seq, c.radius_m, {_HAV.format(a='l.', b='c.')} AS dist FROM loc l, c),
agg AS (SELECT id, bool_and(dist > radius_m) AS outside, arg_min(cell_seq, (dist, cell_seq)) AS nearest_cell,
               arg_min(dist - radius_m, (dist, cell_seq)) AS gap_m FROM d GROUP BY id)
SELECT id, nearest_cell, gap_m FROM agg WHERE outside
"""

NEAREST_LISTINGS = f"""
WITH {_MARTS}, {_LOCATED},
d AS (SELECT a.anchor_id, l.id, {_HAV.format(a='a.', b='l.')} AS distance_m
      FROM (SELECT anchor_id, latitude AS lat, longitude AS lng FROM search_anchors) a, loc l),
r AS (SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY distance_m, id) AS rank FROM d)
SELECT anchor_id, rank, id, distance_m FROM r WHERE rank <= 10
"""

CITY_CLEANING_MAP = f"""
WITH s AS (SELECT city, count(*) AS n_rows FROM raw_listings GROUP BY city),
cleaned AS (
  SELECT city AS cleaned_of, cleaned FROM (
    SELECT r.city, x.city AS cleaned FROM (SELECT city, 'x' AS id, 1 AS ingest_seq FROM s) r
    JOIN ({STAGE_LISTINGS.replace("FROM raw_listings WHERE id IS NOT NULL", "FROM (SELECT DISTINCT city, city AS id, 1 AS ingest_seq, NULL::TIMESTAMP AS ingestion_timestamp, NULL AS name, NULL::DOUBLE AS rating, NULL::BIGINT AS review_count, NULL AS price, NULL AS categories, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::BOOLEAN AS is_closed, NULL AS address1, NULL AS address2, NULL AS address3, NULL AS zip_code, NULL AS state, NULL AS country, NULL::VARCHAR[] AS transactions, NULL AS business_hours FROM raw_listings WHERE city IS NOT NULL)")}) x
    ON x.city_raw = r.city))
SELECT s.city, c.cleaned, coalesce(a.canonical_city, c.cleaned) AS canonical,
       CASE WHEN coalesce(a.canonical_city, c.cleaned) IS NULL THEN NULL
            ELSE coalesce(a.canonical_city, c.cleaned) IN (SELECT city FROM known_cities) END AS known,
       s.n_rows
FROM s LEFT JOIN cleaned c ON c.cleaned_of = s.city
LEFT JOIN (SELECT DISTINCT raw_city, canonical_city FROM city_aliases) a ON a.raw_city = c.cleaned
"""

HOURS_ANOMALIES = f"""
WITH {_MARTS}, p AS (SELECT DISTINCT * FROM hours),
w AS (SELECT *, coalesce(is_overnight, false) AS ov,
             max(CASE WHEN NOT coalesce(is_overnight, false) AND end_time > start_time THEN end_time END)
               OVER (PARTITION BY restaurant_id, day_of_week ORDER BY start_time, end_time, is_overnight NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM p),
r AS (SELECT restaurant_id, day_of_week, start_time, end_time, is_overnight,
             list_filter([CASE WHEN NOT ov AND start_time = end_time THEN 'zero_length' END,
                          CASE WHEN NOT ov AND end_time < start_time THEN 'reversed_without_overnight' END,
                          CASE WHEN ov AND end_time > start_time THEN 'overnight_not_crossing' END,
                          CASE WHEN NOT ov AND end_time > start_time AND start_time < prev_end THEN 'overlap' END],
                         lambda x: x IS NOT NULL) AS reasons FROM w)
SELECT * FROM r WHERE len(reasons) > 0
"""

OVERLAPPING_CELL_GROUPS = f"""
WITH RECURSIVE {_CELLS},
c AS (SELECT cell_seq, latitude AS lat, longitude AS lng, radius_m FROM cells),
links AS (SELECT a.cell_seq AS x, b.cell_seq AS y FROM c a JOIN c b
          ON a.cell_seq <> b.cell_seq AND {_HAV.format(a='a.', b='b.')} < a.radius_m + b.radius_m),
reach(cell, label) AS (
  SELECT cell_seq, cell_seq FROM c
  UNION
  SELECT l.y, r.label FROM reach r JOIN links l ON l.x = r.cell),
g AS (SELECT cell AS cell_seq, min(label) AS group_id FROM reach GROUP BY cell)
SELECT cell_seq, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

SQL = {
    "overlapping_cell_groups": OVERLAPPING_CELL_GROUPS,
    "hours_anomalies": HOURS_ANOMALIES,
    "result_table": RESULT_TABLE,
    "search_kpis": SEARCH_KPIS,
    "match_vs_total": MATCH_VS_TOTAL,
    "map_points": MAP_POINTS,
    "lookup_listing": LOOKUP_LISTING,
    "unknown_cities": UNKNOWN_CITIES,
    "check_unique": CHECK_UNIQUE,
    "check_not_null": CHECK_NOT_NULL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationship": CHECK_RELATIONSHIP,
    "city_category_summary": CITY_CATEGORY_SUMMARY,
    "price_tier_summary": PRICE_TIER_SUMMARY,
    "transaction_mix_by_city": TRANSACTION_MIX_BY_CITY,
    "category_pairs": CATEGORY_PAIRS,
    "hours_coverage": HOURS_COVERAGE,
    "open_listings_by_hour": OPEN_LISTINGS_BY_HOUR,
    "geo_grid_density": GEO_GRID_DENSITY,
    "stale_listings": STALE_LISTINGS,
    "subdivide_cells": SUBDIVIDE_CELLS,
    "cell_spacing": CELL_SPACING,
    "listings_per_cell": LISTINGS_PER_CELL,
    "uncovered_listings": UNCOVERED_LISTINGS,
    "nearest_listings": NEAREST_LISTINGS,
    "city_cleaning_map": CITY_CLEANING_MAP,
}

# Every open minute of the week by itself, then the minutes that follow a closed one.
WEEKLY_SCHEDULE = f"""
WITH hours AS ({FCT_HOURS}), p AS (
  SELECT restaurant_id AS id, day_of_week * 1440 + CAST(start_time[1:2] AS INT) * 60 + CAST(start_time[4:5] AS INT) AS a,
         CAST(end_time[1:2] AS INT) * 60 + CAST(end_time[4:5] AS INT) - CAST(start_time[1:2] AS INT) * 60 - CAST(start_time[4:5] AS INT)
           + CASE WHEN is_overnight THEN 1440 ELSE 0 END AS n
  FROM hours
), minutes AS (SELECT DISTINCT id, m % 10080 AS m FROM (SELECT DISTINCT id, unnest(range(a, a + n)) AS m FROM p WHERE n > 0)
), sums AS (SELECT id, count(*) AS total FROM minutes GROUP BY id
), marks AS (
  SELECT id, m, lag(m) OVER w AS before, last_value(m) OVER (PARTITION BY id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
  FROM minutes WINDOW w AS (PARTITION BY id ORDER BY m)
), opens AS (SELECT id, m AS a FROM marks WHERE coalesce(before, final - 10080) <> m - 1
), shuts AS (SELECT m.id, m.m + 1 AS b FROM minutes m ANTI JOIN minutes n ON m.id = n.id AND n.m = (m.m + 1) % 10080
), runs AS (
  SELECT o.id, o.a, min((s.b - o.a + 10079) % 10080 + 1) AS open, (SELECT min((q.a - o.a + 10079) % 10080 + 1) FROM opens q WHERE q.id = o.id) AS next
  FROM opens o JOIN shuts s ON o.id = s.id GROUP BY ALL
)
SELECT id AS restaurant_id, CAST(a AS INT) AS opens_at, CAST(open AS INT) AS open_minutes, CAST(next - open AS INT) AS closed_minutes FROM runs
UNION ALL SELECT id, 0, 10080, 0 FROM sums WHERE total = 10080
"""

SQL["weekly_schedule"] = WEEKLY_SCHEDULE
