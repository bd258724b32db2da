"""Best-two-fit packing of documents into training sequences.

A sequence is filled with the longest documents that still fit.  Then its
smallest document may give way to two others that together fill the gap more
tightly.  Documents of equal length are interchangeable, so the plan is made
on the number of documents per length, a table no longer than a sequence,
whatever the size of the corpus; each document then finds its place by its
rank among those of its length.

Documents that are to be trained on in a given order are packed stretch by
stretch of that order, each with a plan of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.ranks import rank_within
from venuelens.llm.tokens import tokenizer
from venuelens.llm.words import in_slices
from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables


def token_pieces(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize whole documents, each closed by ``end_id``, and cut those longer
    than ``capacity`` into pieces of that length (the last may be shorter).

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers).  A null text is an empty one: a single ``end_id``.
    """
    prepare_workers(documents.sparkSession)
    last = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_file)
        for batch in in_slices(batches, "text"):
            rows = []
            for key, ids in zip(batch.column("id").to_pylist(), encode([x or "" for x in batch.column("text").to_pylist()])):
                ids += last
                for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                    part = ids[at : at + capacity * 4]
                    rows.append((key, piece, at // 4, len(part) // 4, part))
            kinds = (batch.column("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [id_col, "piece", "start", "length", "ids"])

    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def _two_for_one(lengths: np.ndarray, left: np.ndarray, room: int, more_than: int) -> tuple[int, int] | None:
    """The two unpacked documents that fill ``room`` best, if together longer
    than ``more_than``."""
    first = lengths[(left > 0) & (lengths < room)]
    at = np.searchsorted(first, np.minimum(room - first, first), "right") - 1
    at = np.where((at >= 0) & (first[at] == first) & (left[np.searchsorted(lengths, first)] < 2), at - 1, at)
    total = np.where(at >= 0, first + first[at], 0)
    if not len(total) or (best := int(total.argmax())) < 0 or total[best] <= more_than:
        return None
    return int(first[best]), int(first[at[best]])


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the documents of each length go: rows of ``length``, ``rank`` (the
    first document of the row among those of its length), ``each`` (how many a
    sequence takes), ``sequence`` (the first sequence) and ``offset`` in it.

    A filling is repeated for as many sequences as its lengths last, so the
    work depends on the lengths that occur, not on how many documents have them.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    lengths = np.flatnonzero(left)
    while len(lengths):
        taken: dict[int, int] = {}
        gap, upto = capacity, len(lengths)
        while gap and (upto := int(np.searchsorted(lengths[:upto], gap, "right"))):
            length = int(lengths[upto - 1])
            taken[length] = n = int(min(left[length], gap // length))
            gap -= n * length
            upto -= 1
        if gap:
            smallest = min(taken)
            free = left[lengths].copy()
            free[np.searchsorted(lengths, list(taken))] -= list(taken.values())
            if pair := _two_for_one(lengths, free, gap + smallest, smallest):
                taken[smallest] -= 1
                for length in pair:
                    taken[length] = taken.get(length, 0) + 1
        taken = {k: n for k, n in taken.items() if n}
        times = min(int(left[k]) // n for k, n in taken.items())
        offset = 0
        for length, n in taken.items():
            rows.append((length, int(used[length]), n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
        sequence += times
        lengths = lengths[left[lengths] > 0]
    plan = pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, order: list[str], capacity: int = 4096) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` from 1 to ``capacity``) a
    ``sequence_id`` and its ``offset`` there; other columns pass through.

    ``pieces`` should be a stored table: it is read more than once.  ``order``
    names the columns that identify a row.
    """
    spark = prepare_workers(pieces.sparkSession)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = spark.sparkContext.broadcast(packing_plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = plan.value
        # Ranks stay far below 2 ** 48, so length and rank make one sortable number.
        row = np.searchsorted((table["length"].to_numpy() << 48) + table["rank"].to_numpy(), (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        at = table.iloc[row]
        nth = rank.to_numpy() - at["rank"].to_numpy()
        each = at["each"].to_numpy()
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + nth // each, "offset": at["offset"].to_numpy() + nth % each * length.to_numpy()})

    placed = rank_within(pieces, "length", order, "_rank").withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096) -> DataFrame:
    """Tokenize, cut and pack ``documents``: the pieces of :func:`token_pieces`
    with their ids, and their place in a sequence."""
    tables = RunTables(documents.sparkSession, "pieces")
    return pack(tables.store(token_pieces(documents, tokenizer_file, id_col, text_col, capacity)), [id_col, "piece"], capacity)


def _pack_stretch(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """``pieces``, in their order, with ``sequence`` and ``offset``; sequences
    are numbered from 0 by the mean place of their pieces."""
    length = pieces["length"].to_numpy()
    plan = packing_plan(pieces["length"].value_counts().to_dict(), capacity)
    rank = pieces.groupby("length").cumcount().to_numpy()
    at = plan.iloc[np.searchsorted((plan["length"].to_numpy() << 48) + plan["rank"].to_numpy(), (length << 48) + rank, "right") - 1]
    nth, each = rank - at["rank"].to_numpy(), at["each"].to_numpy()
    sequence = at["sequence"].to_numpy() + nth // each
    mean = np.bincount(sequence, np.arange(len(sequence))) / np.bincount(sequence)
    number = np.empty(len(mean), np.int64)
    number[np.argsort(mean, kind="stable")] = np.arange(len(mean))
    return pieces.assign(sequence=number[sequence], offset=at["offset"].to_numpy() + nth % each * length)


def pack_in_order(
    documents: DataFrame, places: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, stretch_blocks: int = 64
) -> DataFrame:
    """Like :func:`pack_documents`, with sequences that follow an order of the
    documents: ``places`` has the ``position`` of each document's block and its
    ``place`` there, as ``mixing.mix`` returns them.

    Each ``stretch_blocks`` positions are packed by themselves, and their
    sequences numbered after those of all positions before.
    """
    spark = prepare_workers(documents.sparkSession)
    tables = RunTables(spark, "pieces")
    pieces = tables.store(token_pieces(documents, tokenizer_file, id_col, text_col, capacity))
    order = places.select(F.col(id_col).alias("_id"), F.floor(F.col("position") / stretch_blocks).alias("stretch"), "position", "place")
    lengths = pieces.select(F.col(id_col).alias("id"), "piece", "length").join(order, F.col("id") == F.col("_id")).drop("_id")

    def pack_one(stretch: pd.DataFrame) -> pd.DataFrame:
        packed = _pack_stretch(stretch.sort_values(["position", "place", "piece"], ignore_index=True), capacity)
        return packed[["id", "piece", "stretch", "sequence", "offset"]]

    kind = lengths.schema["id"].dataType.simpleString()
    packed = tables.store(lengths.groupBy("stretch").applyInPandas(pack_one, f"id {kind}, piece int, stretch long, sequence long, offset long"))
    # One row per stretch, a small part of the documents.
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("_n"))
    starts = sizes.select(F.col("stretch").alias("_stretch"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = packed.join(starts, F.col("stretch") == F.col("_stretch")).select("id", F.col("piece").alias("_piece"), (F.col("_start") + F.col("sequence")).alias("sequence_id"), "offset")
    return pieces.join(placed, (F.col(id_col) == F.col("id")) & (F.col("piece") == F.col("_piece"))).select(*pieces.columns, "sequence_id", "offset")
