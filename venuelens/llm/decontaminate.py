"""Benchmark passages in documents, by Wu-Manber search over words.

The test strings are all windows of a few consecutive words of the benchmark's
items.  A search looks at the last two words of the place where a window could
end.  A shift table says how far the next possible end is, so most words are
never looked at.  Where the shift is zero, the hash of the words up to there
selects test strings, and a comparison of the texts confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import in_slices, lists
from venuelens.session import prepare_workers

SPACE = 32
#: What each byte counts as: letters in lower case, digits and all bytes of non-ASCII characters as they are, anything else as a space.
BYTES = np.array([b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE for b in range(256)], np.uint8)
_random = np.random.default_rng(13)
_PLACES, _WORDS = (_random.integers(1, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (1024, 64))
#: Windows that one search starts with; longer documents are searched from several places at once.
STRETCH = 128


class Words(NamedTuple):
    """The words of some texts, each followed by one space."""

    text: bytes
    start: np.ndarray  # of each word in ``text``, and the end of the last
    hashed: np.ndarray
    first: np.ndarray  # word of each text, and the number of words


def split_words(texts: list[str | None]) -> Words:
    parts = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    data = BYTES[np.frombuffer(b" ".join(parts) + b" ", np.uint8)]
    inside = data != SPACE
    after = np.concatenate([[False], inside[:-1]])
    begins = np.flatnonzero(inside & ~after)
    first = np.searchsorted(begins, np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]))
    data = data[inside | after]
    start = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    if len(start) == 1:
        return Words(b"", start, np.empty(0, np.uint64), first)
    place = (np.arange(len(data)) - np.repeat(start[:-1], np.diff(start))) & 1023
    hashed = np.add.reduceat(data * _PLACES[place], start[:-1])
    return Words(data.tobytes(), start, hashed ^ (hashed >> np.uint64(29)), first)


def _hash_up_to(hashed: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that end with each word of ``last``."""
    total = np.zeros(len(last), np.uint64)
    for back in range(width):
        total += hashed[last - back] * _WORDS[back % 64]
        total ^= total >> np.uint64(31)
    return total


class Windows:
    """All windows of one width: the shift table, the buckets and the items
    (by number) of each window."""

    def __init__(self, width: int, words: Words, items: np.ndarray):
        self.width, self.block = width, min(2, width)
        sizes = np.diff(words.first)
        place = np.arange(len(words.hashed)) - np.repeat(words.first[:-1], sizes)
        owner = np.repeat(items, sizes)
        ends = np.flatnonzero(place >= self.block - 1)
        blocks, shifts = _hash_up_to(words.hashed, ends, self.block), np.maximum(width - 1 - place[ends], 0)
        order = np.lexsort((shifts, blocks))
        self.blocks, least = np.unique(blocks[order], return_index=True)
        self.shifts = shifts[order][least]
        last = np.flatnonzero(place >= width - 1)
        numbers: dict[bytes, int] = {}
        spans = zip(words.start[last - width + 1].tolist(), words.start[last + 1].tolist())
        window = np.array([numbers.setdefault(words.text[a:b], len(numbers)) for a, b in spans], np.int64)
        _, at = np.unique(window, return_index=True)
        hashed = _hash_up_to(words.hashed, last[at], width)
        order = np.argsort(hashed, kind="stable")
        self.hashed, texts = hashed[order], list(numbers)
        self.texts = [texts[i] for i in order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        held = np.unique(np.stack([rank[window], owner[last]], 1), axis=0)
        self.items = held[:, 1]
        self.first_item = np.searchsorted(held[:, 0], np.arange(len(order) + 1))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """``(last word, window)`` of every occurrence in the texts."""
        begin, stop = words.first[:-1] + self.width - 1, words.first[1:]
        pieces = np.maximum(-(-(stop - begin) // STRETCH), 0)
        at = np.repeat(begin, pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        stop = np.minimum(at + STRETCH, np.repeat(stop, pieces))
        possible = []
        while len(at):
            block = _hash_up_to(words.hashed, at, self.block)
            row = np.minimum(np.searchsorted(self.blocks, block), len(self.blocks) - 1)
            shift = np.where(self.blocks[row] == block, self.shifts[row], self.width - self.block + 1)
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        last = np.concatenate(possible or [np.empty(0, np.int64)])
        hashed = _hash_up_to(words.hashed, last, self.width)
        low, high = np.searchsorted(self.hashed, hashed), np.searchsorted(self.hashed, hashed, "right")
        found = []
        for i in np.flatnonzero(low < high).tolist():
            text = words.text[words.start[last[i] - self.width + 1] : words.start[last[i] + 1]]
            found += [(last[i], w) for w in range(low[i], high[i]) if self.texts[w] == text]
        found = np.array(found, np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]


def build_windows(texts: list[str | None], width: int) -> list[Windows]:
    """The windows of all texts, numbered by place: ``width`` words each, or all
    words of a text that has fewer."""
    words = split_words(texts)
    sizes, built = np.minimum(np.diff(words.first), width), []
    for size in np.unique(sizes[sizes > 0]).tolist():
        members = np.flatnonzero(sizes == size)
        built.append(Windows(size, split_words([texts[i] for i in members]), members))
    return built


def _scan(documents: DataFrame, item_ids: list[str | None], windows: list[Windows]) -> DataFrame:
    """Words, spans and items found in every row of ``(id, text)``."""
    shared = documents.sparkSession.sparkContext.broadcast((item_ids, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = shared.value
        for batch in in_slices(batches, "text", 2_000_000):
            words = split_words(batch.column("text").to_pylist())
            edges, pairs = np.zeros(len(words.hashed) + 1, np.int64), [np.empty((0, 2), np.int64)]
            for table in tables:
                last, window = table.search(words)
                np.add.at(edges, last - table.width + 1, 1)
                np.add.at(edges, last + 1, -1)
                held = table.first_item[window + 1] - table.first_item[window]
                place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
                items = table.items[np.repeat(table.first_item[window], held) + place]
                pairs.append(np.stack([np.repeat(np.searchsorted(words.first, last, "right") - 1, held), items], 1))
            hit, opens = np.cumsum(edges[:-1]) > 0, np.zeros(len(edges), bool)
            opens[words.first] = True  # a span ends with its text
            begins = np.flatnonzero(hit & (np.concatenate([[True], ~hit[:-1]])[: len(hit)] | opens[:-1]))
            ends = np.flatnonzero(hit & (np.concatenate([~hit[1:], [True]])[: len(hit)] | opens[1:])) + 1
            owner = np.searchsorted(words.first, begins, "right") - 1
            base = words.first[owner]
            spans = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], ["start", "end"])
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = np.unique(np.concatenate(pairs), axis=0)
            named = [names[i] for i in found[:, 1].tolist()]
            per_row = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(cuts), spans),
                    pa.array([sorted({x for x in named[a:b] if x is not None}) for a, b in zip(per_row, per_row[1:])], pa.list_(pa.string())),
                ],
                ["id", "n_words", "spans", "items"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<string>")


def _joined_spans(spans):
    """Spans in order, those that touch or overlap as one."""
    start = F.array().cast("array<struct<start: long, end: long>>")

    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        meets = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), start, add)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", width: int = 10, part_bytes: int = 4_000_000
) -> DataFrame:
    """Where documents repeat ``width`` consecutive words of a benchmark item, or
    all words of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without the case of A-Z.  Returns one row per document: ``id_col``,
    ``n_words``, ``spans`` (first word and the one after the last, from 0, of each
    run of words found) and ``items`` (ids found, as sorted distinct strings).

    A text that is null, empty or without words has none and holds nothing; such
    an item is never found.  Repeated items count once by id; one without an id
    marks words but is not named.  Texts may be of any length.  Document ids must
    be unique; other columns are ignored, whatever their names.

    The benchmark is searched for in parts of about ``part_bytes`` of text (one
    item at least), each a pass over the documents, so that what tasks hold
    stays bounded.
    """
    prepare_workers(documents.sparkSession)
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = 1 + total // part_bytes, []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()  # about ``part_bytes``
        found.append(_scan(docs, [r["item"] for r in rows], build_windows([r["text"] for r in rows], width)))
    if parts > 1:
        every = lambda c: F.flatten(F.collect_list(c))
        merged = reduce(DataFrame.unionByName, found).groupBy("id").agg(
            F.first("n_words").alias("n_words"), _joined_spans(every("spans")).alias("spans"), F.array_sort(F.array_distinct(every("items"))).alias("items")
        )
        found = [merged]
    return found[0].withColumnRenamed("id", id_col)
