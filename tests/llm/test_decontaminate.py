"""Benchmark passages, against a comparison of every window with every text."""

import random
import re

import pytest

from venuelens.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, width):
    found, hit, here = set(), set(), words(text)
    for name, item in items:
        there = words(item)
        size = min(width, len(there))
        windows = {tuple(there[i : i + size]) for i in range(len(there) - size + 1)} if there else set()
        for i in range(len(here) - size + 1):
            if size and tuple(here[i : i + size]) in windows:
                found.add(name)
                hit.update(range(i, i + size))
    return len(here), hit, sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("options", [{}, {"part_bytes": 300}, {"width": 3}])
def test_passages_match_brute_force(spark, options):
    """Made-up texts over few words, so that parts of items turn up everywhere."""
    rng = random.Random(2)
    some = lambda n, of=6: " ".join(rng.choice(["Ab", "c-d", "é", "x1", "ab", "\n"][:of]) for _ in range(n))
    items = [(i, some(rng.choice([1, 4, 9, 10, 11, 25]))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "!?"), (3, items[3][1]), (5, "other words"), (None, some(12)), (100, "naïve ÉTÉ")]
    texts = [None, "", "...", "Other, WORDS", "naïve ÉTÉ naïve été", *(some(rng.randint(1, 40), rng.randint(2, 6)) for _ in range(60))]
    texts += [f"{some(5)} {items[5][1]} {items[4][1]}", some(3000), items[6][1], items[6][1], "zz " * 700 + items[7][1]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, items string, n_words int").repartition(3)
    tests = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    got = {r.doc_id: r for r in decontaminate.find_passages(docs, tests, **options).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = brute_force(text, items, options.get("width", 10))
        spans = [(s.start, s.end) for s in got[i].spans]
        assert (got[i].n_words, {w for a, b in spans for w in range(a, b)}, got[i]["items"]) == (n, hit, found), text
        assert all(a < b for a, b in spans) and all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_empty_tables(spark):
    docs, tests = "doc_id long, text string", "item_id string, text string"
    one = spark.createDataFrame([(1, "a b")], docs)
    none = decontaminate.find_passages(one, spark.createDataFrame([], tests)).collect()
    assert [(r.n_words, r.spans, r["items"]) for r in none] == [(2, [], [])]
    assert not decontaminate.find_passages(spark.createDataFrame([], docs), spark.createDataFrame([("q", "a b")], tests)).collect()
