"""Exact duplicates by composable polynomial fingerprints.

A chunk of bytes has a polynomial hash; the hash of two chunks in a row is the
first one, shifted by the length of the second, plus the second.  Long texts
are therefore hashed in chunks by many tasks and put together afterwards, with
the same result as in one piece.  Equal fingerprints only propose duplicates:
their texts are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import in_slices
from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables

#: Pairs of (modulus, base); a product of a byte and a remainder, summed over a block, fits 64 bits.
FIELDS = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))
BLOCK = 1 << 16


def _powers(modulus: int, base: int) -> np.ndarray:
    out = [1]
    for _ in range(BLOCK - 1):
        out.append(out[-1] * base % modulus)
    return np.array(out[::-1], np.uint64)


_POWERS: list[np.ndarray] = []


def polynomial_hash(data: bytes, fields=FIELDS) -> list[int]:
    """One remainder per field, block by block."""
    if not _POWERS:
        _POWERS.extend(_powers(*f) for f in FIELDS)
    out = [0] * len(fields)
    for at in range(0, len(data), BLOCK):
        block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - at), at).astype(np.uint64)
        for i, (modulus, base) in enumerate(fields):
            part = int((block * _POWERS[i][BLOCK - len(block) :]).sum()) % modulus
            out[i] = (out[i] * pow(base, len(block), modulus) + part) % modulus
    return out


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with every run of ASCII white space made one space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return b" " if data else b""
    blank = b" \t\n\v\f\r"
    return b" " * (data[0] in blank) + b" ".join(words) + b" " * (data[-1] in blank)


def _described(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk: the hash of a whole short text, or the bytes of a
    chunk that another task shall hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                data = normalised(text)
                digest = hashlib.sha256(data).hexdigest()
                if len(data) <= chunk_bytes:
                    rows.append((key, 0, len(data), 0, digest, *polynomial_hash(data), None))
                    continue
                for at in range(0, len(data), chunk_bytes):
                    part = data[at : at + chunk_bytes]
                    rows.append((key, at // chunk_bytes, len(part), len(data) - at - len(part), digest, 0, 0, part))
            columns = list(zip(*rows))
            kinds = (batch.column("id").type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            names = ["id", "chunk", "size", "after", "text_sha256", "h0", "h1", "data"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, chunk long, size long, after long, text_sha256 string, h0 long, h1 long, data binary")


def _hashed(chunks: DataFrame) -> DataFrame:
    """Hash the chunks still given as bytes, and shift every hash to its place
    in the text, so that the hashes of a text only need to be added."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [batch.column("h0").to_pylist(), batch.column("h1").to_pylist()]
            for row, data in enumerate(batch.column("data")):
                if data.is_valid:
                    for i, h in enumerate(polynomial_hash(data.as_py())):
                        made[i][row] = h
            for i, (modulus, base) in enumerate(FIELDS):
                made[i] = [h * pow(base, after, modulus) % modulus if after else h for h, after in zip(made[i], batch.column("after").to_pylist())]
            keep = [batch.column(c) for c in ("id", "size", "text_sha256")]
            yield pa.RecordBatch.from_arrays([*keep, *(pa.array(m, pa.int64()) for m in made)], ["id", "size", "text_sha256", "h0", "h1"])

    kind = chunks.schema["id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"id {kind}, size long, text_sha256 string, h0 long, h1 long")


def fingerprints(docs: DataFrame, chunk_bytes: int = 4_000_000) -> DataFrame:
    """``(id, size, text_sha256, h0, h1)`` for every row of ``(id, text)``."""
    spread = _hashed(_described(docs, chunk_bytes).repartition("id", "chunk"))
    total = [F.pmod(F.sum(f"h{i}"), F.lit(m)).alias(f"h{i}") for i, (m, _) in enumerate(FIELDS)]
    return spread.groupBy("id").agg(F.sum("size").alias("size"), F.any_value("text_sha256").alias("text_sha256"), *total)


def _text_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            rows = []
            for key, text in zip(batch.column("print").to_pylist(), batch.column("text").to_pylist()):
                data = normalised(text)
                rows += [(key, at // chunk_bytes, data[at : at + chunk_bytes]) for at in range(0, len(data) or 1, chunk_bytes)]
            keys, numbers, parts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.column("print").type), pa.array(numbers, pa.int64()), pa.array(parts, pa.binary())], ["print", "chunk", "data"]
            )

    return docs.mapInArrow(run, f"print {docs.schema['print'].dataType.simpleString()}, chunk long, data binary")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 4_000_000) -> DataFrame:
    """Groups of documents with the same text, where any run of ASCII white
    space equals one space and a null text equals an empty one.

    Returns one row per document: ``id_col``, ``keep_id`` (smallest id with this
    text), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Ids must be unique and not null; other columns are ignored.

    All copies of a chunk are compared through their smallest and largest
    value, which every task first finds among its own rows: no task meets all
    copies of a frequent text.  Texts that share a fingerprint but differ are
    told apart by their SHA-256 digest.
    """
    tables = RunTables(prepare_workers(documents.sparkSession), "exact-duplicates")
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = tables.store(
        fingerprints(docs, chunk_bytes).select("id", "text_sha256", F.concat_ws(":", "size", "h0", "h1").alias("print"))
    )
    repeated = tables.store(prints.groupBy("print").count().where("count > 1").select("print"))
    members = tables.store(prints.join(repeated, "print").select("id", "print"))
    # The list of copies grows with the corpus, so it is never broadcast.
    parts = _text_chunks(docs.join(members.hint("merge"), "id").select("print", "text"), chunk_bytes)
    differing = parts.groupBy("print", "chunk").agg(F.min("data").alias("low"), F.max("data").alias("high")).where("low != high")
    split = tables.store(differing.select("print").distinct().withColumn("split", F.lit(True)))
    told = prints.join(split, "print", "left").select(
        "id", "text_sha256", F.when(F.col("split"), F.concat_ws(":", "print", "text_sha256")).otherwise(F.col("print")).alias("same")
    )
    groups = tables.store(told.groupBy("same").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return told.join(groups, "same").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
