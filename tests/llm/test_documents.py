"""Operators on documents, against brute force and exact round trips."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from venuelens.llm import exact_dedup, language_id, minhash_dedup, mixing, packing, quality, tokens

SCHEMA = "doc_id long, text string, source string, count int, length string, value string"


def table(spark, texts, sources=None):
    """Documents with extra columns named like those the operators use inside."""
    rows = [(i, t, (sources or [None])[i % len(sources or [None])], 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with few and many changes, copies of white space, blanks and a long one."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=80)
    near = [" ".join(rng.choice(words) if rng.random() < share else w for w in base) for share in (0.01, 0.03, 0.05, 0.08, 0.12) for _ in range(12)]
    other = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    return [None, "", " ", "one", "ONE", "one", "a b", "A  b", "a\tb", "é È", *near, *near[:5], *other, " ".join(rng.choices(words, k=6000)), "x y"]


@pytest.mark.parametrize("width,options", [(2, {}), (5, {}), (2, {"block_rows": 7, "k": 16})])
def test_near_duplicates_match_brute_force(spark, texts, width, options):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(table(spark, texts), width=width, **options).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("chunk_bytes", [4_000_000, 100])
def test_exact_duplicates_match_grouping(spark, texts, chunk_bytes):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_dedup.exact_duplicates(table(spark, texts), chunk_bytes=chunk_bytes).collect()
    assert len(got) == len(texts) and {r.doc_id: tuple(r)[1:] for r in got} == want


def test_fingerprints_that_collide_are_told_apart(spark, monkeypatch):
    prints = exact_dedup.fingerprints
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda *a: prints(*a).selectExpr("id", "text_sha256", "0 size", "0 h0", "0 h1"))
    got = exact_dedup.exact_duplicates(table(spark, ["a", "b", "a", None, ""]))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got.collect()} == {0: (0, 2), 2: (0, 2), 1: (1, 1), 3: (3, 2), 4: (3, 2)}


def test_packing_is_complete_and_tight(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [*texts, "don't ΣΑΣ it's\x1cx <|endoftext|> 12² é", "'s's", "_a_b"]
    got = packing.pack_documents(table(spark, odd), path, capacity=256).collect()
    plain, ids, sequences = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    for r in got:
        ids[r.doc_id][r.start] = np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd):
        assert sum((v for _, v in sorted(ids[i].items())), []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) * 1.05 + 1


def test_sequences_follow_the_mixed_order(spark):
    """Sources of different text lengths keep their shares along the sequences."""
    sources = ["a", "b", "c", "a"]
    docs = table(spark, ["w " * ({"a": 5, "b": 40, "c": 90}[sources[i % 4]] + i % 7) for i in range(1600)], sources)
    out = corpus_pipeline.packed(spark, docs, "").select("doc_id", "piece", "length", "sequence_id", "offset").collect()
    assert len({(r.doc_id, r.piece) for r in out}) == len(out) == 1600
    filled, last = defaultdict(list), max(r.sequence_id for r in out)
    for r in out:
        filled[r.sequence_id].append((r.offset, r.length))
    assert sorted(filled) == list(range(last + 1))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(places[-1]) <= 4096
    half = Counter(sources[r.doc_id % 4] for r in out if r.sequence_id <= last // 2)
    assert all(half[s] > 100 for s in "abc")
    place = {r.doc_id: r.position for r in mixing.mix(docs, mixing.tempered_weights(docs)).collect()}
    stretches = [place[r.doc_id] // 64 for r in sorted(out, key=lambda r: r.sequence_id)]
    assert stretches == sorted(stretches)


def test_two_documents_replace_the_smallest():
    plan = packing.packing_plan({60: 1, 30: 1, 25: 1, 15: 1}, 100)
    assert set(plan[plan["sequence"] == 0]["length"]) == {60, 25, 15}


def test_mix_stays_within_a_block_of_its_shares(spark):
    docs = table(spark, ["t"] * 3000, ["a", "a", "a", "a", "b", None])
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), (None, 2.0), ("absent", 9.0)], "source string, weight double")
    got = mixing.mix(docs, weights, block_docs=10, cycle=10).collect()
    assert len({r.doc_id for r in got}) == 3000
    turns = {r.position: r.source for r in got}
    assert sorted(turns) == list(range(len({(r.source, r.block) for r in got})))
    shares = {"a": 5, "b": 3, None: 2}
    seen = dict.fromkeys(shares, 0)
    for n in range(150):  # every source still has blocks
        seen[turns[n]] += 1
        assert all(abs(seen[s] - (n + 1) * share / 10) < 1 for s, share in shares.items())
    ordered = mixing.in_mixed_order(docs, weights, block_docs=10, cycle=10).collect()
    place = {r.doc_id: (r.position, r.place) for r in got}
    assert [place[r.doc_id] for r in ordered] == sorted(place.values())


@pytest.mark.parametrize("sizes,weights", [([900] + [95] * 19, [30.0] + [9.747] * 19), ([700] + [4] * 150, [150.0] + [1.0] * 150), ([40, 333, 501], [0.017, 2**0.5, 3.1])])
def test_mix_keeps_shares_that_do_not_divide_a_cycle(spark, sizes, weights):
    names = [f"s{i:03d}" for i in range(len(sizes))]
    docs = table(spark, ["t"] * sum(sizes), [n for n, size in zip(names, sizes) for _ in range(size)])
    got = mixing.mix(docs, spark.createDataFrame(list(zip(names, weights)), "source string, weight double"), block_docs=1).collect()
    assert sorted(r.position for r in got) == list(range(sum(sizes))) and len({r.doc_id for r in got}) == sum(sizes)
    seen = dict.fromkeys(names, 0)
    for n, r in enumerate(sorted(got, key=lambda r: r.position), 1):
        seen[r.source] += 1
        if n * max(w / size for w, size in zip(weights, sizes)) > sum(weights):
            break  # the first source runs out
        assert all(abs(seen[s] - n * w / sum(weights)) < 1 + 1e-6 for s, w in zip(names, weights))


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "of", "the", "small,", "evening."], k=rng.randint(5, 200)))
    bad = lambda: " ".join(w.upper() + "!!" for w in good().split())
    texts = [bad() if i % 3 == 0 else good() for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit(docs, labels)).collect()}
    assert sum((scored[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)) >= 195
    assert len(scored) == 602 and all(0 <= s <= 1 for s in scored.values()) and scored[600] == scored[601]


def test_languages_of_known_and_unseen_words(spark):
    learned = [("en", "the house and the garden with flowers")] * 3 + [("de", "das haus und der garten mit blumen")] * 3
    model = language_id.LanguageModel(learned)
    docs = spark.createDataFrame([(0, "The GARDEN"), (1, "Gartenhaus!"), (2, None), (3, "12 ++"), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert {r.lang_pred for r in language_id.identify(docs, language_id.LanguageModel([])).collect()} == {"und"}


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(none, labels)
    for out in (
        minhash_dedup.near_duplicates(none), exact_dedup.exact_duplicates(none), packing.pack_documents(none, path),
        mixing.mix(none, mixing.tempered_weights(none)), quality.score_quality(none, model), language_id.identify(none, language_id.fit(none, lang_col="source")),
    ):
        assert out.collect() == []


def test_word_tokenizer_matches_its_file():
    """Random texts of letters with accents to compose, odd cases, spaces and signs."""
    rng, letters = random.Random(1), "aTte\u0308E\u0301 I\u0307\u0130\u00dfsK'sS12.,- \u0345\u03a3\u03c3\u03c2\ufb01\u65e5\u200d\u01c5\u03a9\u2126\u00c5\n\x1f"
    texts = ["", " ", *("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20_000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    assert tokens.WordTokenizer(path)(texts) == want
