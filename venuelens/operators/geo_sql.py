"""Reference SQL (DuckDB) for reports on cells and places: every listing is
compared with every disc."""

from venuelens.operators.ingest_sql import FLATTEN_LISTING
from venuelens.operators.marts_sql import DIM_LISTINGS


def _metres(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return (
        f"2 * 6371000.0 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)))"
    )


_CELLS = """
SELECT anchor_id * 4 + q AS cell_seq, r AS radius_m, latitude + a * r / 111000.0 AS latitude,
       longitude + b * r / (111000.0 * cos(radians(latitude))) AS longitude
FROM (SELECT *, radius_m // 2 AS r FROM search_anchors), (VALUES (0, 1, 1), (1, 1, -1), (2, -1, 1), (3, -1, -1)) AS quadrants(q, a, b)
"""

UNSEEN_LISTINGS_PER_CELL = f"""
WITH cells AS ({_CELLS}), flat AS ({FLATTEN_LISTING}),
walks AS (SELECT id, count(DISTINCT (run_id, cell_seq)) AS n FROM flat WHERE id IS NOT NULL GROUP BY id),
met AS (
  SELECT DISTINCT c.cell_seq, f.id FROM cells c JOIN flat f ON {_metres('c.latitude', 'c.longitude', 'f.latitude', 'f.longitude')} <= c.radius_m
), counts AS (
  SELECT c.cell_seq, count(m.id) AS seen, coalesce(count_if(w.n = 1), 0) AS seen_once, coalesce(count_if(w.n = 2), 0) AS seen_twice
  FROM cells c LEFT JOIN met m ON c.cell_seq = m.cell_seq LEFT JOIN walks w ON m.id = w.id GROUP BY c.cell_seq
)
SELECT *, seen_once * (seen_once - 1) / (2.0 * (seen_twice + 1)) AS unseen FROM counts
"""

BEST_CHOICES_NEARBY = f"""
WITH dim AS (SELECT DISTINCT id, latitude, longitude, rating, review_count FROM ({DIM_LISTINGS})),
near AS (
  SELECT a.anchor_id, d.id, d.rating, d.review_count, {_metres('a.latitude', 'a.longitude', 'd.latitude', 'd.longitude')} AS distance_m, a.radius_m
  FROM search_anchors a, dim d WHERE d.rating IS NOT NULL AND d.review_count IS NOT NULL
), c AS (SELECT * EXCLUDE (radius_m) FROM near WHERE distance_m <= radius_m)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c o WHERE o.anchor_id = c.anchor_id AND o.rating >= c.rating AND o.review_count >= c.review_count AND o.distance_m <= c.distance_m
    AND (o.rating > c.rating OR o.review_count > c.review_count OR o.distance_m < c.distance_m))
"""

SQL = {
    "unseen_listings_per_cell": UNSEEN_LISTINGS_PER_CELL,
    "best_choices_nearby": BEST_CHOICES_NEARBY,
}

# Every tile of every depth that holds a listing, and the listings in its disc.
DENSITY_CELL_PLAN = f"""
WITH RECURSIVE d AS MATERIALIZED (
  SELECT DISTINCT id, latitude AS lat, longitude AS lng FROM ({DIM_LISTINGS}) WHERE latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180
), tiles AS (
  SELECT DISTINCT depth, CAST(floor((lng + 180) / 360 * pow(2, depth)) AS BIGINT) AS x, CAST(floor((lat + 90) / 180 * pow(2, depth)) AS BIGINT) AS y
  FROM d, range(0, 19) AS t(depth)
), discs AS (
  SELECT *, (y + 0.5) * 180 / pow(2, depth) - 90 AS c_lat, (x + 0.5) * 360 / pow(2, depth) - 180 AS c_lng,
         y * 180 / pow(2, depth) - 90 AS south, (y + 1) * 180 / pow(2, depth) - 90 AS north, x * 360 / pow(2, depth) - 180 AS west FROM tiles
), sized AS (
  SELECT *, CAST(ceil(greatest({_metres('c_lat', 'c_lng', 'south', 'west')}, {_metres('c_lat', 'c_lng', 'north', 'west')})) AS INT) AS radius_m FROM discs
), full_tiles AS MATERIALIZED (
  SELECT s.depth, s.x, s.y, any_value(c_lat) AS latitude, any_value(c_lng) AS longitude, any_value(radius_m) AS radius_m,
         count_if({_metres('c_lat', 'c_lng', 'd.lat', 'd.lng')} <= radius_m) AS listings
  FROM sized s, d GROUP BY s.depth, s.x, s.y
), plan AS (
  SELECT * FROM full_tiles WHERE depth = 0
  UNION ALL
  SELECT f.* FROM plan p JOIN full_tiles f ON f.depth = p.depth + 1 AND f.x // 2 = p.x AND f.y // 2 = p.y
  WHERE p.radius_m > 100 AND (p.radius_m > 40000 OR p.listings > 1000)
)
SELECT CAST(depth AS INT) AS depth, x, y, latitude, longitude, radius_m, listings FROM plan WHERE radius_m <= 100 OR (radius_m <= 40000 AND listings <= 1000)
"""

SQL["density_cell_plan"] = DENSITY_CELL_PLAN
