"""How two public tokenizers cut the same texts, and which tokens meet.

Each distinct text is tokenized and aligned once, however many documents hold
it, and its pairs of tokens count as often as it occurs.  Texts are aligned in
blocks.  No token of either side runs over a single space, so a block aligns each
of its distinct words once.  What it needs to know about the pairs of the whole
corpus is looked up once per block and pair.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuelens.llm.words import in_slices
from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables

#: How the byte-level vocabulary cuts text into words before it merges bytes.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that every version of Unicode puts in the same class; texts with others go to the vocabulary file's own library.
SETTLED = regex.compile(r"[\x00-\x1b\x20-\x84\x86-ɏΑ-ΡΣ-ώА-я‐-‧ぁ-ゖァ-ヺ一-龥가-힣]*")


class Vocabulary(NamedTuple):
    """A tokenizer, with the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary file; special tokens in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token.content for token in own.get_added_tokens_decoder().values()}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token.encode() if token in special else bytes(byte_of[c] for c in token)
    ranks = {tokens[i]: i for token, i in ids.items() if token not in special}
    fast = tiktoken.Encoding("bytes", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[list[int]]:
        if SETTLED.fullmatch("".join(texts)):
            return list(map(fast.encode_ordinary, texts))
        return [fast.encode_ordinary(t) if SETTLED.fullmatch(t) else own.encode(t, add_special_tokens=False).ids for t in texts]

    return Vocabulary(encode, tokens)


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


class Aligner:
    """Aligns texts cut by two vocabularies, many at once."""

    def __init__(self, byte_file: str, piece_file: str):
        self.sides = [byte_vocabulary(byte_file), piece_vocabulary(piece_file)]
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.pieces = len(self.sides[1].tokens)
        # Each id written with what follows it in a group: another id, the other side, another group.
        self._written = [f"{i}{end}" for side in self.sides for end in ",|;" for i in range(len(side.tokens))]

    def _ids(self, texts: list[str]) -> list[list[list[int]]]:
        """Ids of both sides; none where either differs from the text."""
        spaced = [" " + t for t in texts]
        found = [self.sides[0].encode(spaced), self.sides[1].encode(texts)]
        for i, text in enumerate(spaced):
            data = text.encode("utf-8", "surrogatepass")
            if len(text) == 1 or any(b"".join(map(side.tokens.__getitem__, ids[i])) != data for side, ids in zip(self.sides, found)):
                found[0][i], found[1][i] = [], []
        return found

    def __call__(self, texts: list[str], chars: int = 1_000_000) -> dict:
        """:meth:`align`, about ``chars`` at a time, to hold few tokens at once."""
        piece = np.cumsum([len(t) for t in texts]) // chars
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
        done = [self.align(texts[a:b]) for a, b in zip(cuts, cuts[1:])]
        return {c: sum((d[c] for d in done), []) if c == "groups" else np.concatenate([d[c] for d in done]) for c in done[0]}

    def align(self, texts: list[str]) -> dict:
        """Per text ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``
        (written out), and ``links``: the code ``a * pieces + b`` of every pair of
        tokens that share a byte, text by text."""
        ids = self._ids(texts)
        counts = [np.array([len(x) for x in side], np.int64) for side in ids]
        flat = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(ids, counts)]
        # Both sides have the same bytes, so ends can be counted through all texts.
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, flat)]
        text_ends = [np.concatenate([[0], e])[np.cumsum(n)] for e, n in zip(ends, counts)][0]
        per_text = lambda at: np.diff(np.searchsorted(at, text_ends, "right"), prepend=0)
        common = np.intersect1d(*ends, assume_unique=True)
        edges = np.union1d(*ends)  # between two edges lies exactly one pair
        a, b = (x[np.searchsorted(e, edges)] for x, e in zip(flat, ends))
        return {
            "n_a": counts[0], "n_b": counts[1], "n_groups": per_text(common), "n_links": per_text(edges),
            "groups": self._groups(flat, ends, common, counts), "links": a * self.pieces + b,
        }

    def _groups(self, flat, ends, common, counts) -> list[str]:
        order, written = [], []
        for side, (ids, end) in enumerate(zip(flat, ends)):
            group = np.searchsorted(common, end)
            last = common[group] == end if len(end) else np.zeros(0, bool)
            mark = np.where(last, 1 + side, 0)
            base = side * 3 * len(self.sides[0].tokens)
            written.append(base + mark * len(self.sides[side].tokens) + ids)
            order.append(2 * group + side)
        codes = np.concatenate(written)[np.argsort(np.concatenate(order), kind="stable")].tolist()
        cuts = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        return ["".join(map(self._written.__getitem__, codes[a:b]))[:-1] for a, b in zip(cuts, cuts[1:])]


def cut(text: str) -> list[str]:
    """The parts of a text that are tokenized alike alone and together: its words,
    or all of it where spaces meet or stand at its ends."""
    return [text] if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner per pair of files and process."""
    return Aligner(byte_file, piece_file)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned_texts(texts: DataFrame, byte_file: str, piece_file: str, block_bytes: int) -> DataFrame:
    """Align every row of ``(same, text, copies)``.  ``block`` names the rows that
    were aligned together, and ``parts`` numbers the parts of each text.  The first
    row of a block has what all share: its distinct ``codes``, how often each occurs
    in the corpus (``times``), and the codes of each part (``held``, places in
    ``codes``, cut at ``first``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_file, piece_file)
        for batch in in_slices(batches, "text", block_bytes):
            number: dict[str, int] = {}
            numbers = []
            for text in batch.column("text"):
                parts = cut(text.as_py())
                for part in parts:
                    number.setdefault(part, len(number))
                numbers.append(np.fromiter(map(number.__getitem__, parts), np.int32, len(parts)))
            got = align(list(number))
            whole = got["n_a"] > 0
            good = [bool(whole[x].all()) for x in numbers]
            numbers = [x if fine else x[:0] for x, fine in zip(numbers, good)]
            owner, flat = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers]), np.concatenate(numbers)
            sums = [np.bincount(owner, got[c][flat], len(numbers)).astype(np.int64) for c in COUNTS]
            written = [";".join(map(got["groups"].__getitem__, x.tolist())) for x in numbers]
            codes, held = np.unique(got["links"], return_inverse=True)
            occurs = np.bincount(flat, batch.column("copies").to_numpy()[owner], len(number))
            times = np.bincount(held, np.repeat(occurs, got["n_links"]), len(codes)).astype(np.int64)
            first = np.concatenate([[0], np.cumsum(got["n_links"])])
            same, alone = batch.column("same"), lambda x, kind: pa.array([x] + [None] * (batch.num_rows - 1), kind)
            yield pa.RecordBatch.from_arrays(
                [
                    same, pa.array([same[0].as_py()] * batch.num_rows, same.type), *map(pa.array, sums), pa.array(written), pa.array([x.tobytes() for x in numbers], pa.binary()),
                    alone(codes, pa.list_(pa.int64())), alone(times, pa.list_(pa.int64())), alone(held.astype(np.int32).tobytes(), pa.binary()), alone(first.astype(np.int32).tobytes(), pa.binary()),
                ],
                ["same", "block", *COUNTS, "groups", "parts", "codes", "times", "held", "first"],
            )

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return texts.mapInArrow(run, f"same binary, block binary, {counts}, groups string, parts binary, codes array<long>, times array<long>, held binary, first binary")


def _measure(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Per text of a block, how many links are the best of their piece, and the
    sum of their counts."""
    shared = texts[texts["held"].notna()].iloc[0]
    held, first = np.frombuffer(shared["held"], np.int32), np.frombuffer(shared["first"], np.int32)
    totals = []
    for column in ("best", "count"):
        value = np.zeros(len(pairs), np.int64)
        value[pairs["at"]] = pairs[column]
        upto = np.concatenate([[0], np.cumsum(value[held])])
        per_part = upto[first[1:]] - upto[first[:-1]]
        totals.append([int(per_part[np.frombuffer(x, np.int32)].sum()) for x in texts["parts"]])
    return pd.DataFrame({"same": texts["same"], "n_best": totals[0], "count_sum": totals[1]})


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", groups: Column | None = None, block_bytes: int = 4_000_000) -> DataFrame:
    """Align the tokens of a byte-level vocabulary with those of a SentencePiece
    model in every document.

    Returns one row per document: ``id_col``, ``n_a`` and ``n_b`` (tokens of each),
    ``n_groups`` (smallest groups of tokens that cover the same bytes), ``n_links``
    (pairs of tokens that share a byte), ``n_best`` (links whose pair is the most
    frequent of its piece in the corpus, ties included), ``count_sum`` (corpus-wide
    counts of the pairs, over all links) and ``groups``: the ids of all groups,
    written like ``a1,a2|b1;a3|b2,b3``.  ``groups`` can be given as an expression
    over that column, such as a digest, to store less.

    A text that is null or empty, or that a tokenizer does not keep byte for byte,
    has no tokens: zeros and an empty text.  Texts may be of any length; a task
    holds one long text, or about ``block_bytes`` of short ones, at a time.  Repeated rows
    count each; other columns are ignored, whatever their names.
    """
    spark = prepare_workers(documents.sparkSession)
    tables = RunTables(spark, "token-alignment")
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    texts = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(digest.alias("same"), "text", "copies")
    aligned = tables.store(_aligned_texts(texts, byte_file, piece_file, block_bytes).withColumn("groups", F.col("groups") if groups is None else groups))

    pairs = aligned.where("codes is not null").select("block", F.posexplode(F.arrays_zip("codes", "times")).alias("at", "x")).select("block", "at", "x.*")
    counts = pairs.groupBy("codes").agg(F.sum("times").alias("count"))
    pieces = F.lit(aligner(byte_file, piece_file).pieces)
    counts = tables.store(counts.withColumn("piece", F.pmod("codes", pieces)))
    most = counts.groupBy("piece").agg(F.max("count").alias("most"))  # one row per piece of the vocabulary
    counts = counts.join(F.broadcast(most), "piece").select("codes", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = pairs.select(F.col("block").alias("of"), "at", "codes").join(counts.hint("merge"), "codes").select("of", "at", "count", "best")
    measured = aligned.select("block", "same", "parts", "held", "first").groupBy("block").cogroup(answers.groupBy("of"))
    measured = measured.applyInPandas(_measure, "same binary, n_best long, count_sum long")

    # Both lists grow with the corpus, so neither is broadcast.
    known = tables.store(aligned.select("same", *COUNTS, "groups").join(measured.hint("merge"), "same"))
    out = docs.select("id", F.when(F.col("text") != "", digest).alias("same")).join(known.hint("merge"), "same", "left")
    return out.select(F.col("id").alias(id_col), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*COUNTS, "n_best", "count_sum")), F.coalesce("groups", F.lit("")).alias("groups"))
