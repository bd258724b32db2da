"""Operators on pages, conversations and vectors."""

import html
import random
import time

import numpy as np
import pytest

from venuelens.llm import chat_format, embedding_dedup, html_text, url_filter


def test_article_text_of_unseen_layouts():
    labeller = html_text.default_labeller()
    made = list(html_text.layout_pages(300, seed=77))
    found = [html_text.blocks(page) for page, _ in made]
    own = labeller.label([html_text.vectors(f) for f in found])
    right = [[t for (t, *_), k in zip(f, o) if k] == [" ".join(html.unescape(a).split()) for a in article] for f, o, (_, article) in zip(found, own, made)]
    assert np.mean(right) >= 0.9


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var t="</p><p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav>
    <article><h1>A &amp; B&nbsp;c</h1><p>First   line
    goes <b>on</b> here and there.<p>Second<br>one is a line too.</article><footer>&copy; example &middot; All rights reserved.</footer></body></html>"""
    pages = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<"), (4, page * 40)], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.default_labeller()).collect()}
    assert got[0] == "A & B c\nFirst line goes on here and there.\nSecond one is a line too."
    assert got[1] == got[2] == "" and len(got) == 5


@pytest.mark.parametrize("markup", ["<a x ", "<div>x", '<a b="c ', "<div>x</p>", "<!-- x", "< x", "<p class=a>x"])
def test_hard_pages_take_linear_time(markup):
    """Pages made up to be slow: tags, quotes and comments that never end, and deep nesting."""
    def seconds(times):
        start = time.process_time()
        html_text.vectors(html_text.blocks(markup * times))
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 40 * max(seconds(8000), 0.05)


def test_no_pages(spark):
    assert not html_text.extract_text(spark.createDataFrame([], "page_id long, html string"), html_text.default_labeller()).collect()


@pytest.mark.parametrize("body", ["<body>", ""])
def test_head_without_end_tag(body):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style><script>var a;</script>{body}<p>First line.<p>Second line.</html>"
    open_head, closed_head = (html_text.blocks(p) for p in (page, page.replace("</script>", "</script></head>")))
    assert [b[0] for b in open_head] == [b[0] for b in closed_head] and (html_text.vectors(open_head) == html_text.vectors(closed_head)).all()
    assert [text for text, *_ in html_text.blocks(page)] == ["First line.", "Second line."]


def test_url_rules_and_model(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = ["http://A.Example.org/es/1?x", "https://example.org/es", "http://notexample.org/es/", "http://x.com/de/", None, "no scheme/de/", "http://org", "http://casino-win.example.net/fr/7", "http://museum.example.net/fr/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, url_filter.default_model()).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "org/", "org/", "com/de/", None, None, None, None, None]
    assert (got[0].host, got[0].path, got[4].host, got[4].path, got[6].host, got[6].path) == ("a.example.org", "/es/1", "", "", "org", "")
    assert [got[i].verdict for i in (0, 1, 2, 3, 7, 8)] == ["block", "allow", "allow", "block", "block", "allow"]


def test_url_model_on_hosts_it_has_not_seen():
    model = url_filter.default_model()
    judged = lambda url: bool(model.blocked([url_filter.ngrams(*url_filter.split_url(url))])[0] >= 0.5)
    assert all(map(judged, ["http://casino-bonus.example/en/9", "http://my-cheap-pills.example/de/1", "http://free-casino-bets.example/"]))
    assert not any(map(judged, ["http://thening.example/en/9", "http://village-library.example/de/1", "http://www.gardens.example/"]))


@pytest.mark.parametrize("budget,history", [(2048, 512), (60, 20), (10, 0)])
def test_conversations_read_back_exactly(spark, budget, history):
    rng = random.Random(3)
    pieces = ["<|", "<||", "<|im_end|>\n", "<|im_start|>assistant\n", "<|n", "\n", "<", "|", "é", "word ", ""]  # made up to break the marks
    rows = []
    for conv in range(25):
        roles = (["system"] if conv % 2 else []) + ["user", "assistant"] * (conv % 9)
        rows += [(conv, i, role, "".join(rng.choices(pieces, k=rng.randint(0, 12))) or None) for i, role in enumerate(roles)]
    rows += [(90, 0, None, None), (90, 0, "a\nb", "x"), (91, 3, "assistant", "same"), (91, 3, "assistant", "same")]
    windows = chat_format.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history)
    got = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((turn, role or "", text or ""))
    assert set(got) == set(want)
    for conv, turns in want.items():
        turns.sort()
        assert [(t.role, t.text) for t in got[conv].turns] == [t[1:] for t in turns]
        assert got[conv].targets == [text for _, role, text in turns if role == "assistant"]


def test_windows_repeat_the_system_turn_and_limited_history(spark):
    rows = [(1, 0, "system", "rules")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"{i} " + "x" * 38) for i in range(1, 21)]
    windows = chat_format.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 100, 40).orderBy("window").collect()
    assert len(windows) > 2 and all(w.text.startswith("<|im_start|>system\nrules<|im_end|>\n") for w in windows)
    assert all(0 < w.text[: w.fresh_from].count("<|im_start|>") <= 4 for w in windows[1:])


def test_windows_keep_the_budget(spark):
    """Made-up turns of given token counts: even ones, mixed ones and some that fill or exceed a window."""
    rng = random.Random(8)
    talks = [[100] + [450] * 12, [1600] + [rng.randint(7, 700) for _ in range(40)], [300, 1900, 50, 3000, 60, 2048, 70], [2500, 400, 900, 1800, 20]]
    rows = [(c, i, "system" if i == 0 else "user" if i % 2 else "assistant", "x" * (n - 6) * 4) for c, talk in enumerate(talks) for i, n in enumerate(talk)]
    windows = chat_format.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for w in windows:
        sizes = [len(t.split("\n", 1)[1]) // 4 + 6 for t in w.text.split("<|im_end|>\n")[:-1]]
        assert sum(sizes) <= 2048 or len(sizes) == 1
    assert sorted(w.window for w in windows if w.conv_id == 0) == [0, 1, 2, 3]
    assert all(w.text.startswith("<|im_start|>system\n") for w in windows if w.conv_id == 0)


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_vector_links_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    x = [*np.repeat(centres[:1], 90, 0) + rng.normal(scale=0.1, size=(90, 24)), *centres, *centres[:30] * 3 + rng.normal(scale=0.05, size=(30, 24))]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (905, [1.0, 2.0])]
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=block_rows).collect()}
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(900, 906))
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicate_vectors(none).collect() == []


def test_equal_vectors_and_vectors_of_other_lengths(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 8))
    near = x[0] + 0.01
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(i, x[0].tolist(), "b") for i in range(100, 3100)] + [(i, near.tolist(), None) for i in range(5000, 5010)]
    rows += [(6000, [1.0, 2.0], "c"), (6001, [2.0, 4.0], "c"), (6002, [-0.0, 1.0], "c"), (6003, [0.0, 1.0], "c"), (6004, [3.0], "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, digest string")
    for sample_rows in (8192, 1):  # a sample of one leaves most lengths without reference points
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table, sample_rows=sample_rows, block_rows=16).collect()}
        assert len(got) == len(rows)
        assert {got[i] for i in [0, *range(100, 3100), *range(5000, 5010)]} == {(3010, 0)}
        assert got[6000] == got[6001] == (1, 6000) and got[6002] == got[6003] == (1, 6002) and got[6004] == (0, 6004)


@pytest.mark.parametrize("count", [100, 1024])
def test_most_borderline_pairs_meet_in_a_list(count):
    """Pairs exactly at the limit, the hardest to find, with few and with many reference points."""
    rng = np.random.default_rng(2)
    points, a, other = (embedding_dedup.unit_rows(rng.normal(size=(n, 64))) for n in (count, 2000, 2000))
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * embedding_dedup.unit_rows(other - (other * a).sum(1, keepdims=True) * a)
    ours, theirs = (embedding_dedup.nearest_points(x, points) for x in (a, b))
    meet = (embedding_dedup.list_keys(ours)[:, :, None] == embedding_dedup.list_keys(theirs)[:, None, :]).any((1, 2))
    shared = (ours[:, :, None] == theirs[:, None, :]).sum((1, 2))
    assert (meet & (shared >= embedding_dedup.SHARED)).mean() >= 0.95


def test_url_model_on_addresses_left_out():
    table = [(*url_filter.split_url(url), blocked) for url, blocked in url_filter.labelled_urls()]
    right = {True: [], False: []}
    for fold in range(4):
        model = url_filter.UrlModel([row for i, row in enumerate(table) if i % 4 != fold])
        for host, path, blocked in table[fold::4]:
            right[blocked].append((model.blocked([url_filter.ngrams(host, path)])[0] >= 0.5) == blocked)
    assert np.mean(right[True]) >= 0.85 and np.mean(right[False]) >= 0.95


def test_urls_keep_clashing_columns_and_long_addresses(spark):
    rows = [(1, "http://a.example/" + "x/" * 50_000, "mine", "old"), (1, "http://a.example/" + "x/" * 50_000, "mine", "old")]
    table = spark.createDataFrame(rows, "page_id long, url string, _host string, host string")
    got = url_filter.judge_urls(table, [], url_filter.default_model())
    assert [(r["_host"], r["host"], len(r["path"])) for r in got.collect()] == [("mine", "a.example", 100_001)] * 2
    assert url_filter.judge_urls(table.limit(0), [], url_filter.default_model()).collect() == []
