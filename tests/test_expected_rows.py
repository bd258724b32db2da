"""Small cases with expected rows written by hand."""

import datetime as dt
import json

from venuelens.functions.joins import relabel_codes
from venuelens.operators import geo, history, ingest
from venuelens.plans import jobs
from venuelens.schemas import RAW, RESPONSE_PAGES
from venuelens.sources.responses import unnest_responses

NOON = dt.datetime(2026, 1, 1, 12)


def _raw(spark, *rows):
    names = [f.name for f in RAW.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW)


def test_a_far_anchor_gets_its_ten_nearest(spark):
    points = spark.createDataFrame([(f"p{i:02}", 1.0, i / 100) for i in range(30)], "id string, latitude double, longitude double")
    anchors = spark.createDataFrame([(1, 60.0, -150.0), (2, 1.0, 0.101)], "anchor_id long, latitude double, longitude double")
    got = {(r.anchor_id, r.rank): r.id for r in geo.nearest_listings(anchors, points).collect()}
    assert len(got) == 20 and [got[2, i] for i in (1, 2, 3)] == ["p10", "p11", "p09"]
    assert [got[1, i] for i in range(1, 11)] == [f"p{i:02}" for i in range(10)]


def test_listings_far_from_every_cell_and_across_the_date_line(spark):
    cells = spark.createDataFrame([(1, 0.0, 179.999, 1000)], "cell_seq long, latitude double, longitude double, radius_m int")
    listings = spark.createDataFrame([("in", 0.0, -179.999), ("far", 50.0, 10.0)], "id string, latitude double, longitude double")
    assert [(r.cell_seq, r.listings) for r in geo.listings_per_cell(cells, listings).collect()] == [(1, 1)]
    assert [(r.id, r.nearest_cell) for r in geo.uncovered_listings(cells, listings).collect()] == [("far", 1)]


def test_a_long_chain_of_overlapping_cells_is_one_group(spark):
    chain = [(i, 0.0, i * 0.01, 600) for i in range(90)] + [(500, 10.0, 0.0, 600)]
    cells = spark.createDataFrame(chain, "cell_seq long, latitude double, longitude double, radius_m int")
    got = {r.cell_seq: (r.group_id, r.group_size) for r in geo.overlapping_cell_groups(cells).collect()}
    assert got == {**{i: (0, 90) for i in range(90)}, 500: (500, 1)}


def test_a_cut_off_reply_does_not_replace_a_good_page(spark):
    body = json.dumps({"businesses": [{"id": "a"}, {"id": "b"}], "total": 2})
    rows = [(1, 0, 0, 200, 1, NOON, body), (1, 0, 0, 200, 1, NOON + dt.timedelta(hours=1), body[:-12])]  # the second is cut off on purpose
    names = ["run_id", "cell_seq", "page_offset", "status", "attempts", "fetched_at", "body"]
    pages = spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in RESPONSE_PAGES.fields) for r in rows], RESPONSE_PAGES)
    assert sorted(json.loads(r.payload)["id"] for r in unnest_responses(pages).collect()) == ["a", "b"]


def test_only_text_and_arrays_can_be_empty(spark):
    raw = _raw(spark, {"id": "a", "name": "", "is_closed": False, "review_count": 0, "rating": 0.0, "transactions": [], "ingest_seq": 0})
    got = {r.column_name: (r.nulls, r.empties) for r in history.raw_null_profile(raw).collect()}
    assert (got["name"], got["transactions"], got["is_closed"], got["review_count"], got["city"]) == ((0, 1), (0, 1), (0, 0), (0, 0), (1, 0))


def test_days_stale_do_not_depend_on_the_machine(spark):
    raw = _raw(spark, {"id": "a", "ingestion_timestamp": NOON}, {"id": "b", "ingestion_timestamp": NOON - dt.timedelta(days=365, seconds=1)}, {"id": "c", "ingestion_timestamp": NOON - dt.timedelta(days=365)})
    assert [(r.id, r.days_stale) for r in history.stale_listings(raw, raw).collect()] == [("b", 365)]


def test_streams_read_a_table_stored_as_a_folder(spark, sf_small, tmp_path):
    for name in ("response_pages", "raw_listings"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_latest_listings, jobs.stream_fetch_status):
        want = job(spark, sf_small)
        assert want.count() > 0 and sorted(map(str, job(spark, str(tmp_path)).select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_labels_replace_known_codes(spark):
    rows = [(1, ["b", "x", "a", "b"]), (2, None), (3, []), (4, ["x"]), (5, ["a", None]), (6, ["a", None])]
    labels = spark.createDataFrame([("a", "A"), ("b", "B")], "code string, label string")
    got = relabel_codes(spark.createDataFrame(rows, "id long, codes array<string>"), "codes", labels).collect()
    assert {r.id: r.codes for r in got} == {1: ["B", "x", "A", "B"], 2: None, 3: [], 4: ["x"], 5: ["A", None], 6: ["A", None]} and len(got) == 6


def test_repeated_log_rows_count_once_without_their_replies(spark):
    at = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(1, 2, 0, 200, 2, at, "{}")] * 3 + [(1, 2, 50, 200, 1, at, "{}")], RESPONSE_PAGES)
    once = ingest.fetch_status_summary(log)
    assert [(r.requests, r.retried) for r in once.collect()] == [(2, 1)]
