"""Token alignment, against a comparison of every byte of every text."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from venuelens.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up texts: several scripts, control strings, odd spaces and characters that one side does not keep.
TEXTS = [
    None, "", " ", "a", "The  tokens of\tthis\n text", "naïve été, 12345 ½ ﬁ", "日本語のテキスト", "▁", "<s> <|endoftext|> <0x41>", "a\x00b", "emoji 👩‍👩‍👧 and ́",
    "unhappiness unhappily", "unhappiness unhappily", "  two", "two  ", "ᏣᎳᎩ ꬰ \x1c\x85", "x" * 3000, "y z " * 2000,
]


def brute_force(texts):
    own, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    own.encode_special_tokens = True
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    rows, counts = [], Counter()
    for text in texts:
        sides = [[], []]
        if text:
            encoded = own.encode(" " + text, add_special_tokens=False)
            sides[0] = [(i, bytes(letters[c] for c in own.id_to_token(i))) for i in encoded.ids]
            for i in model.encode(text):
                piece = model.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = [[], []]
        at = [[n for n, (_, t) in enumerate(side) for _ in t] for side in sides]
        links = sorted(set(zip(*at)))
        links = [(sides[0][a][0], sides[1][b][0]) for a, b in links]
        counts.update(links)
        groups, open_ = [], ([], [])
        for byte in range(len(at[0])):
            done = []
            for side, where, mine in zip(sides, at, open_):
                done.append(byte + 1 == len(where) or where[byte + 1] != where[byte])
                if done[-1]:
                    mine.append(str(side[where[byte]][0]))
            if all(done):
                groups.append("|".join(",".join(mine) for mine in open_))
                open_ = ([], [])
        rows.append((len(sides[0]), len(sides[1]), len(groups), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), text) for a, b, g, x, text in rows]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 200}])
def test_alignment_matches_brute_force(spark, options):
    rng = random.Random(5)
    letters = "aeinst  ABé.1'日 \n"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, copies int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *FILES, **options).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(brute_force(texts)):
        assert got[i] == want, texts[i]


def test_both_libraries_agree_on_settled_characters():
    vocabulary, own = token_alignment.byte_vocabulary(FILES[0]), Tokenizer.from_file(FILES[0])
    texts = [f" a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}  .{chr(c)}" for c in [*range(0x2100), *range(0x3000, 0x3100), *range(0x4E00, 0x9FA6, 97)]]
    texts = [t for t in texts if token_alignment.SETTLED.fullmatch(t)]
    assert len(texts) > 500 and vocabulary.encode(texts) == [own.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_table(spark):
    assert not token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect()
