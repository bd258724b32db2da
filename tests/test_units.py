"""Unit cases for city cleaning, hours typing, open-at rules and staging."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venuelens.functions.cities import clean_city
from venuelens.operators import marts, search, staging
from venuelens.schemas import RAW


CITY_CASES = [
    ("  port   ellery ", "Port Ellery"),
    ("PORT ELLERY CA", "Port Ellery"),
    ("Port Ellery (Harbor)", "Port Ellery"),
    ("Port Ellery CA, (Old Town)", "Port Ellery"),
    ("Port Ellery, CA", "Port Ellery,"),
    ("Port Ellery CA 93012", "Port Ellery Ca 93012"),
    ("Larkin,", "Larkin"),
    ("Larkin\t", "Larkin"),
    ("CA", "Ca"),
    ("(PE)", ""),
    ("", ""),
    ("mid-harbor", "Mid-Harbor"),
    ("w halloway ca", "W Halloway"),
    (None, None),
]


def test_clean_city(spark):
    df = spark.createDataFrame([(a,) for a, _ in CITY_CASES], "c string")
    got = [r[0] for r in df.select(clean_city(F.col("c"))).collect()]
    assert got == [b for _, b in CITY_CASES]


def _hours(spark, rows):
    return spark.createDataFrame(rows, "restaurant_id string, day_of_week bigint, day_name string, start_time string, end_time string, is_overnight boolean")


OPEN_CASES = [
    # (day, start, end, overnight, ask_day, ask_time, same_day_rule, spillover_rule)
    (0, "11:00:00", "14:00:00", False, 0, "11:00:00", True, True),
    (0, "11:00:00", "14:00:00", False, 0, "14:00:00", True, True),
    (0, "11:00:00", "14:00:00", False, 0, "14:01:00", False, False),
    (0, "17:00:00", "02:00:00", True, 0, "19:00:00", True, True),
    (0, "17:00:00", "02:00:00", True, 0, "01:00:00", True, False),
    (0, "17:00:00", "02:00:00", True, 1, "01:00:00", False, True),
    (6, "20:00:00", "03:00:00", True, 0, "01:00:00", False, True),
    (0, "00:00:00", "00:00:00", True, 0, "12:00:00", True, True),
    (0, "00:00:00", "00:00:00", False, 0, "12:00:00", False, False),
    (0, "00:00:00", "00:00:00", None, 0, "00:00:00", True, True),
]


@pytest.mark.parametrize("case", OPEN_CASES)
def test_open_rules(spark, case):
    day, start, end, over, ask_day, ask_time, same, spill = case
    h = _hours(spark, [("x", day, "d", start, end, over)])
    assert (search.periods_open_at(h, ask_day, ask_time).count() == 1) == same
    assert (search.periods_open_at(h, ask_day, ask_time, spillover=True).count() == 1) == spill


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(RAW.fieldNames())
        base.update(transactions=[], ingest_seq=0)
        base.update(r)
        full.append(tuple(base[c] for c in RAW.fieldNames()))
    return spark.createDataFrame(full, RAW)


T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 4, 1)


def test_newest_row_wins_whole(spark):
    raw = _raw(spark, [
        dict(id="a", ingest_seq=1, ingestion_timestamp=T1, is_closed=False, price="$$", city="Larkin"),
        dict(id="a", ingest_seq=2, ingestion_timestamp=T2, is_closed=False, price=None, city="Larkin"),
        dict(id="b", ingest_seq=3, ingestion_timestamp=T1, is_closed=False, city="Larkin"),
        dict(id="b", ingest_seq=4, ingestion_timestamp=T2, is_closed=None, city="Larkin"),
        dict(id="c", ingest_seq=5, ingestion_timestamp=T2, is_closed=False, name="first", city="Larkin"),
        dict(id="c", ingest_seq=6, ingestion_timestamp=T2, is_closed=False, name="second", city="Larkin"),
        dict(id="d", ingest_seq=9, ingestion_timestamp=None, is_closed=False, name="nostamp", city="Larkin"),
        dict(id="d", ingest_seq=7, ingestion_timestamp=T1, is_closed=False, name="stamped", city="Larkin"),
        dict(id=None, ingest_seq=8, ingestion_timestamp=T2, is_closed=False),
    ])
    aliases = spark.createDataFrame([], "raw_city string, canonical_city string")
    staged = {r.id: r for r in staging.stage_listings(raw).collect()}
    assert set(staged) == {"a", "b", "c", "d"}
    assert staged["c"].name == "second" and staged["d"].name == "stamped"
    dim = {r.id: r for r in marts.dim_listings(staging.stage_listings(raw), aliases).collect()}
    assert dim["a"].price == "Unknown"
    assert "b" not in dim


def test_scores_and_titles(spark):
    raw = _raw(spark, [
        dict(id="a", ingest_seq=1, is_closed=False, rating=4.3, review_count=729, categories='[{"alias":"x","title":"Thai"},{"alias":"y"},{"alias":"x","title":"Thai"}]'),
        dict(id="b", ingest_seq=2, is_closed=False, rating=4.0, review_count=0, categories=""),
        dict(id="c", ingest_seq=3, is_closed=False, rating=None, review_count=5, categories=None),
    ])
    aliases = spark.createDataFrame([("Larkin", "Larkin")], "raw_city string, canonical_city string")
    dim = {r.id: r for r in marts.dim_listings(staging.stage_listings(raw), aliases).collect()}
    assert dim["a"].popularity_score == pytest.approx(28.35)
    assert dim["a"].category_titles == ["Thai", "Thai"]
    assert dim["b"].popularity_score == 0.0 and dim["b"].category_titles == []
    assert dim["c"].popularity_score is None and dim["c"].category_titles == []


def test_alias_repeats_multiply_rows(spark):
    raw = _raw(spark, [dict(id="a", ingest_seq=1, is_closed=False, city="w halloway")])
    aliases = spark.createDataFrame([("W Halloway", "West Halloway"), ("W Halloway", "West Halloway")], "raw_city string, canonical_city string")
    rows = marts.dim_listings(staging.stage_listings(raw), aliases).collect()
    assert [r.city for r in rows] == ["West Halloway", "West Halloway"]


@pytest.mark.parametrize("hours_text", [
    '[{"open":[{"day":7,"start":"1000","end":"1100"}]}]',
    '[{"open":[{"day":1,"start":"2400","end":"1100"}]}]',
    '[{"open":[{"day":1,"start":"900","end":"1100"}]}]',
])
def test_bad_hours_fail_the_build(spark, hours_text):
    dim = spark.createDataFrame([("a", hours_text)], "id string, business_hours string")
    with pytest.raises(Exception):
        marts.fct_hours(dim).collect()


def test_hours_typing(spark):
    text = '[{"open":[{"day":"3","start":"1730","end":"0200","is_overnight":true},{"day":0,"start":"0900","end":"1000"}],"hours_type":"SPECIAL"},{"open":[]}]'
    dim = spark.createDataFrame([("a", text), ("b", "[]"), ("c", None)], "id string, business_hours string")
    rows = sorted(marts.fct_hours(dim).collect())
    assert [tuple(r) for r in rows] == [
        ("a", 0, "Monday", "09:00:00", "10:00:00", None),
        ("a", 3, "Thursday", "17:30:00", "02:00:00", True),
    ]


def test_hours_anomalies(spark):
    from venuelens.operators.profiles import hours_anomalies

    h = _hours(spark, [
        ("a", 0, "Monday", "09:00:00", "12:00:00", False),
        ("a", 0, "Monday", "11:00:00", "14:00:00", False),
        ("a", 0, "Monday", "15:00:00", "15:00:00", None),
        ("a", 1, "Tuesday", "20:00:00", "01:00:00", None),
        ("a", 2, "Wednesday", "08:00:00", "10:00:00", True),
        ("a", 3, "Thursday", "00:00:00", "00:00:00", True),
        ("a", 3, "Thursday", "00:00:00", "00:00:00", True),
    ])
    got = {(r.day_of_week, r.start_time): r.reasons for r in hours_anomalies(h).collect()}
    assert got == {
        (0, "11:00:00"): ["overlap"],
        (0, "15:00:00"): ["zero_length"],
        (1, "20:00:00"): ["reversed_without_overnight"],
        (2, "08:00:00"): ["overnight_not_crossing"],
    }


def test_unknown_city_suggestions(spark):
    from venuelens.operators.history import unknown_city_suggestions

    cmap = spark.createDataFrame([
        ("port ellery, ca", "Port Ellery,", "Port Ellery,", False, 5),
        ("PT ELLERY", "Pt Ellery", "Port Ellery", True, 3),
        ("Kestrel Hls", "Kestrel Hls", "Kestrel Hls", False, 2),
        ("Zzyzx", "Zzyzx", "Zzyzx", False, 1),
        ("", "", "", False, 4),
    ], "city string, cleaned string, canonical string, known boolean, n_rows long")
    known = spark.createDataFrame([("Port Ellery",), ("Kestrel Hills",), ("East Kestrel",)], "city string")
    got = {r.city: (r.n_rows, r.suggestion, r.distance) for r in unknown_city_suggestions(cmap, known).collect()}
    assert got == {
        "Port Ellery,": (5, "Port Ellery", 0),
        "Kestrel Hls": (2, "Kestrel Hills", 2),
        "Zzyzx": (1, None, None),
    }
