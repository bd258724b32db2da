import datetime as dt

from venuelens.schemas import TABLE_SCHEMAS
from venuelens.sources import responses


def test_only_pages_answered_twice_are_compared(spark):
    """Bodies of pages with one answer are neither moved nor sorted."""
    at = lambda hour: dt.datetime(2026, 10, 1, hour, tzinfo=dt.timezone.utc)
    body = lambda *ids: '{"businesses":[' + ",".join(f'{{"id":"{i}"}}' for i in ids) + '],"total":1}'
    # A made-up request log: one page asked once, one asked again, one stored twice, one cut off at its second answer.
    log = [
        (1, 4, 0, 200, 1, at(1), body("once")), (1, 4, 50, 200, 1, at(1), body("old")), (1, 4, 50, 200, 1, at(2), body("new")),
        (1, 8, 0, 200, 1, at(1), body("copy")), (1, 8, 0, 200, 1, at(1), body("copy")),
        (1, 8, 50, 200, 1, at(1), body("whole")), (1, 8, 50, 200, 1, at(2), '{"businesses":['), (1, 8, 100, 503, 3, at(1), None),
    ]
    names = ["run_id", "cell_seq", "page_offset", "status", "attempts", "fetched_at", "body"]
    pages = spark.createDataFrame(log, ", ".join(f"{n} {TABLE_SCHEMAS['response_pages'][n].dataType.simpleString()}" for n in names))
    usable = responses.usable_pages(pages)
    assert sorted(r.id for r in responses.flatten_payloads(responses.unnest_pages(usable)).collect()) == ["copy", "new", "once", "whole"]
    assert usable._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
