import random

from venuelens.functions.components import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_random_links_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _union_find(pairs)


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in connected_components(chain, "a", "b").collect()} == {0}


def test_text_nodes_and_no_links(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("é", "z")], "a string, b string")
    assert {(r.node, r.component) for r in connected_components(links, "a", "b").collect()} == {
        ("a", "a"), ("b", "a"), ("c", "a"), ("z", "z"), ("é", "z")}
    assert connected_components(links.limit(0), "a", "b").collect() == []
