"""Reference SQL (DuckDB) for the flagship search and the reports built on
the listing dimension; compared with :mod:`venuelens.operators.search`."""

from venuelens.operators.marts_sql import DIM_LISTINGS, FCT_HOURS

_MARTS = f"dim AS ({DIM_LISTINGS}), hours AS ({FCT_HOURS})"

_OPEN_MON_1900 = """
  SELECT DISTINCT restaurant_id FROM hours
  WHERE day_of_week = 0 AND CASE WHEN coalesce(is_overnight, false)
        THEN '19:00:00' >= start_time OR '19:00:00' <= end_time
        ELSE '19:00:00' BETWEEN start_time AND end_time END
"""

SEARCH_LISTINGS = f"""
WITH {_MARTS},
hits AS (
  SELECT * FROM dim
  WHERE city IN ('Port Ellery', 'West Halloway')
    AND list_has_any(category_titles, ['Korean', 'Thai'])
    AND list_has_any(transactions, ['delivery'])
    AND id IN ({_OPEN_MON_1900})
)
SELECT row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, id) AS rank,
       id, name, city, category_titles, transactions, price, rating, review_count, popularity_score, zip_code
FROM hits
"""

FACET_CITIES = f"""
WITH {_MARTS}
SELECT city, count(DISTINCT id) AS listings, row_number() OVER (ORDER BY city COLLATE "C") AS ordinal
FROM dim WHERE city IS NOT NULL GROUP BY city
"""

FACET_CATEGORIES = f"""
WITH {_MARTS}, t AS (SELECT id, unnest(category_titles) AS title FROM dim)
SELECT title, count(DISTINCT id) AS listings, row_number() OVER (ORDER BY title COLLATE "C") AS ordinal
FROM t GROUP BY title
"""

FACET_TRANSACTIONS = f"""
WITH {_MARTS}, t AS (SELECT id, unnest(transactions) AS code FROM dim),
c AS (SELECT code, count(DISTINCT id) AS listings FROM t GROUP BY code)
SELECT c.code, coalesce(l.label, c.code) AS label, c.listings, row_number() OVER (ORDER BY c.code COLLATE "C") AS ordinal
FROM c LEFT JOIN transaction_labels l ON c.code = l.code
"""

PERIODS_OPEN_AT = f"""
WITH {_MARTS}
SELECT * FROM hours
WHERE day_of_week = 0 AND CASE WHEN coalesce(is_overnight, false)
      THEN '01:00:00' >= start_time OR '01:00:00' <= end_time
      ELSE '01:00:00' BETWEEN start_time AND end_time END
"""

LISTINGS_OPEN_AT = f"""
WITH {_MARTS}
SELECT DISTINCT d.id FROM dim d JOIN hours h ON d.id = h.restaurant_id
WHERE h.day_of_week = 5 AND CASE WHEN coalesce(h.is_overnight, false)
      THEN '23:30:00' >= h.start_time OR '23:30:00' <= h.end_time
      ELSE '23:30:00' BETWEEN h.start_time AND h.end_time END
"""

LISTINGS_OPEN_AT_SPILLOVER = f"""
WITH {_MARTS}
SELECT DISTINCT d.id FROM dim d JOIN hours h ON d.id = h.restaurant_id
WHERE CASE WHEN coalesce(h.is_overnight, false)
      THEN (h.day_of_week = 0 AND '01:00:00' >= h.start_time) OR ((h.day_of_week + 1) % 7 = 0 AND '01:00:00' <= h.end_time)
      ELSE h.day_of_week = 0 AND '01:00:00' BETWEEN h.start_time AND h.end_time END
"""

TOP_LISTINGS = f"""
WITH {_MARTS}, d AS (SELECT DISTINCT ON (id) * FROM dim)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, id COLLATE "C") AS rank,
         id, name, city, popularity_score, rating, review_count FROM d) WHERE rank <= 100
"""

SQL = {
    "search_listings": SEARCH_LISTINGS,
    "facet_cities": FACET_CITIES,
    "facet_categories": FACET_CATEGORIES,
    "facet_transactions": FACET_TRANSACTIONS,
    "periods_open_at": PERIODS_OPEN_AT,
    "listings_open_at": LISTINGS_OPEN_AT,
    "listings_open_at_spillover": LISTINGS_OPEN_AT_SPILLOVER,
    "top_listings": TOP_LISTINGS,
}

_FLAGS = f"""
WITH {_MARTS},
flags AS (
  SELECT id, city, category_titles, transactions, coalesce(city IN ('Port Ellery', 'West Halloway'), false) AS c,
         coalesce(list_has_any(category_titles, ['Korean', 'Thai']), false) AS k, coalesce(list_has_any(transactions, ['delivery']), false) AS t,
         id IN ({_OPEN_MON_1900}) AS o
  FROM dim
)
"""

FACET_COUNTS = _FLAGS + """
SELECT 'city' AS facet, city AS value, count(DISTINCT id) FILTER (k AND t AND o) AS listings, city IN ('Port Ellery', 'West Halloway') AS selected
FROM flags WHERE city IS NOT NULL GROUP BY city
UNION ALL SELECT 'category', v, count(DISTINCT id) FILTER (c AND t AND o), v IN ('Korean', 'Thai') FROM (SELECT *, unnest(category_titles) AS v FROM flags) GROUP BY v
UNION ALL SELECT 'transaction', v, count(DISTINCT id) FILTER (c AND k AND o), v = 'delivery' FROM (SELECT *, unnest(transactions) AS v FROM flags) GROUP BY v
"""

SQL["facet_counts"] = FACET_COUNTS
