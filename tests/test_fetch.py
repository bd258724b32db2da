"""The paged walk, driven by a stub page function (no network)."""

import datetime as dt
import json

import pandas as pd
import pytest

from venuelens.operators import geo, ingest
from venuelens.schemas import RESPONSE_PAGES, SERVICE_PAGES
from venuelens.sources import fetch
from venuelens.sources.responses import unnest_responses


def _body(n):
    # Made-up listing payloads for the test.
    return json.dumps({"businesses": [{"id": f"x{i}"} for i in range(n)]})


def _cells(*seqs):
    return pd.DataFrame({"cell_seq": list(seqs), "latitude": 34.0, "longitude": -118.0, "radius_m": 1500})


def _walk(cells, page, **options):
    limits = {}
    return pd.concat([fetch.walk_cell(c, page, 1, limits, **options) for c in cells.to_dict("records")])


def test_offset_limit_is_learned_and_shared():
    calls = []

    def page(cell, offset):
        calls.append((cell["cell_seq"], offset))
        return (400, '{"error": {}}') if offset >= 200 else (200, _body(50))

    log = _walk(_cells(1, 2), page, sleep=lambda s: None)
    first = log[log.cell_seq == 1]
    assert list(first.page_offset) == [0, 50, 100, 150, 200] and first.status.iloc[-1] == 400
    assert (2, 200) not in calls and list(log[log.cell_seq == 2].page_offset) == [0, 50, 100, 150]


def test_max_offset_bounds_the_walk():
    log = _walk(_cells(1), lambda cell, offset: (200, _body(50)), max_offset=150, sleep=lambda s: None)
    assert list(log.page_offset) == [0, 50, 100, 150]


def test_rate_limit_is_retried():
    state = {"n": 0}

    def page(cell, offset):
        state["n"] += 1
        return (429, None) if state["n"] == 1 else (200, _body(1))

    waits = []
    log = _walk(_cells(1), page, sleep=waits.append)
    assert list(log.status) == [200] and list(log.attempts) == [2] and waits == [2.0]


def test_first_page_rejected_fails():
    with pytest.raises(RuntimeError):
        _walk(_cells(1), lambda cell, offset: (400, None), sleep=lambda s: None)


def test_distributed_fetch_covers_every_cell(spark):
    anchors = spark.createDataFrame([(i, f"a{i}", 34.0 + i / 100, -118.0, 3000) for i in range(10)],
                                    "anchor_id bigint, name string, latitude double, longitude double, radius_m int")
    cells = geo.subdivide_cells(anchors)
    log = fetch.fetch_cells(cells, lambda cell, offset: (200, _body(3)), run_id=7, tasks=4, pause_s=0.0)
    assert log.select("cell_seq").distinct().count() == 40
    stats = ingest.ingest_stats(log).collect()
    assert stats[0].listings == 120 and stats[0].distinct_ids == 3
    assert unnest_responses(log).count() == 120


def test_restart_requests_only_missing_pages(spark, tmp_path):
    # Made-up log: cell 1 stopped after its first page, cell 2 is finished.
    at = dt.datetime(2099, 1, 1)
    log = spark.createDataFrame(
        [(5, 1, 0, 200, 1, at, _body(50)), (5, 1, 50, 503, 1, at, None), (5, 2, 0, 200, 1, at, _body(3))], RESPONSE_PAGES
    )
    service = spark.createDataFrame(
        [(1, 0, 200, _body(50)), (1, 50, 200, _body(50)), (1, 100, 200, _body(7)), (2, 0, 200, _body(9))], SERVICE_PAGES
    )
    replies = fetch.restart_runs(log, fetch.recorded_replies(service), fetch.recorded_page, pause_s=0.0)
    replies.write.parquet(str(tmp_path / "replies"))
    replies = spark.read.schema(RESPONSE_PAGES).parquet(str(tmp_path / "replies"))
    assert sorted((r.run_id, r.cell_seq, r.page_offset, r.fetched_at > at) for r in replies.collect()) == [(5, 1, 50, True), (5, 1, 100, True)]
    again = fetch.restart_runs(log.unionByName(replies), fetch.recorded_replies(service), fetch.recorded_page, pause_s=0.0)
    assert again.count() == 0


def test_cut_off_cells_are_split(spark):
    at = dt.datetime(2026, 10, 1)
    log = spark.createDataFrame([(5, 4, 100, 200, 1, at, _body(50)), (5, 4, 150, 400, 1, at, None), (5, 5, 50, 200, 1, at, _body(50))], RESPONSE_PAGES)
    cells = geo.subdivide_cells(spark.createDataFrame([(1, 34.0, -118.0, 3001)], "anchor_id bigint, latitude double, longitude double, radius_m int"))
    plan = geo.refine_cells(cells, ingest.cut_off_cells(log))
    assert sorted((r.cell_seq, r.part, r.radius_m) for r in plan.collect()) == [
        (4, 1, 750), (4, 2, 750), (4, 3, 750), (4, 4, 750), (5, 0, 1500), (6, 0, 1500), (7, 0, 1500)
    ]
