"""Stores that later rows change: expected rows are written by hand."""

import datetime as dt
import json
import os

from venuelens.plans import refresh
from venuelens.schemas import CITY_ALIASES, RAW
from venuelens.sources import sinks


def _page(run, offset, day, *ids):
    # Made-up request log row for the test.
    body = json.dumps({"businesses": [{"id": i} for i in ids]})
    return (run, 1, offset, 200, 1, dt.datetime(2026, 10, day), body)


def _listing(spark, id, closed, day):
    hours = '[{"open": [{"day": 0, "start": "0900", "end": "1700", "is_overnight": false}], "hours_type": "REGULAR"}]'
    values = dict.fromkeys(RAW.fieldNames()) | {
        "id": id, "name": id, "rating": 4.0, "review_count": 3, "categories": "[]", "is_closed": closed, "city": "Port Ellery",
        "transactions": [], "business_hours": hours, "ingest_seq": day, "ingestion_timestamp": dt.datetime(2026, 10, day),
    }
    return spark.createDataFrame([tuple(values[c] for c in RAW.fieldNames())], RAW)


def test_last_listing_of_a_bucket_can_close(spark):
    store = sinks.new_run_dir(spark, "test-store")
    aliases = spark.createDataFrame([], CITY_ALIASES)
    refresh.initial_build(spark, store, _listing(spark, "a", False, 1), aliases, buckets=4)
    assert [r.restaurant_id for r in refresh.read_store(spark, store, "fct_hours").collect()] == ["a"]
    assert refresh.upsert(spark, store, _listing(spark, "a", True, 2), aliases, buckets=4).count() == 0
    assert refresh.read_store(spark, store, "fct_hours").count() == 0
    again = refresh.upsert(spark, store, _listing(spark, "a", False, 3), aliases, buckets=4).collect()
    assert [(r.id, r.changed) for r in again] == [("a", True)]


def test_a_merge_is_worked_out_once_when_stored(spark):
    worked = spark.sparkContext.accumulator(0)

    def passed(row):
        worked.add(1)
        return row

    rows = spark.createDataFrame(spark.sparkContext.parallelize([(f"v{i}",) for i in range(100)], 4).map(passed), "id string")
    store = sinks.new_run_dir(spark, "test-once")
    refresh.write_version(spark, store, {"current": rows}, [0, 1, 2, 3], 4)
    assert worked.value == 100 and refresh.read_store(spark, store, "current").count() == 100
