"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the reference points nearest to it, nearest first.  It
is filed in the inverted lists of those pairs of points that stand high in this
order.  Vectors that meet in a list and share enough of their nearest points are
candidates; their cosine decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.components import connected_components
from venuelens.llm.blocks import block_pairs, smallest_linked
from venuelens.llm.words import lists
from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables

#: Reference points that describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 10, 3

#: Places in the order (from 0) whose points name a list: the nearest point with any other, later ones with fewer.
PLACES = [(i, j) for i in range(NEAREST) for j in range(i + 1, NEAREST) if (i + 1) * (j + 1) <= NEAREST]


def unit_rows(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` in double precision, scaled to length 1."""
    x = x.astype(float)
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small numbers would not fit
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def usable_vectors(column: pa.Array) -> list[bytes | None]:
    """Each vector of a list column as bytes, or None if it is null, empty, zero or
    holds null or non-finite numbers."""
    kind = column.type.value_type.to_pandas_dtype()
    out = []
    for entry in column:
        values = entry.values
        x = None if values is None or values.null_count else values.to_numpy(zero_copy_only=False).astype(kind) + kind(0)  # -0.0 becomes 0.0
        out.append(x.tobytes() if x is not None and x.any() and np.isfinite(x).all() else None)
    return out


def choose_pivots(sample: np.ndarray, count: int, similarity: float) -> np.ndarray:
    """The first ``count`` unit vectors of the sample that are not within
    ``similarity`` of one chosen before, so that near copies do not crowd them."""
    chosen = sample[:0]
    for start in range(0, len(sample), 1024):
        block = sample[start : start + 1024]
        if len(chosen):
            block = block[(block @ chosen.T).max(1) < similarity]
        near, free = block @ block.T >= similarity, np.ones(len(block), bool)
        for i in range(len(block)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        chosen = np.concatenate([chosen, block[free]])[:count]
        if len(chosen) == count:
            break
    return chosen


def nearest_points(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Numbers of the points nearest to each row, nearest first; -1, -2 and so on
    stand in where there are fewer than ``NEAREST``."""
    out = np.tile(-np.arange(1, NEAREST + 1, dtype=np.int32), (len(x), 1))
    k, step = min(NEAREST, len(points)), max(1, (1 << 22) // max(1, len(points)))
    for start in range(0, len(x) if k else 0, step):
        away = -(x[start : start + step] @ points.T)
        top = np.sort(np.argpartition(away, k - 1, axis=1)[:, :k], 1)
        out[start : start + step, :k] = np.take_along_axis(top, np.argsort(np.take_along_axis(away, top, 1), axis=1, kind="stable"), 1)
    return out


def list_keys(order: np.ndarray) -> np.ndarray:
    """The lists in which rows with these nearest points are filed."""
    a, b = (order[:, [p[side] for p in PLACES]].astype(np.int64) + NEAREST for side in (0, 1))
    return np.minimum(a, b) << 32 | np.maximum(a, b)


def _packed(vectors: DataFrame) -> DataFrame:
    """Id, digest and bytes of every vector; the last two are null if it is unusable."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = usable_vectors(batch.column("v"))
            digests = [None if p is None else hashlib.blake2b(p, digest_size=16).digest() for p in packed]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["id", "digest", "packed"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, digest binary, packed binary")


def _filed(distinct: DataFrame, pivots: dict[int, np.ndarray], kind: type) -> DataFrame:
    """``distinct`` with the nearest points of each vector and its lists.  Vectors of
    a length without reference points share one list for each length."""
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("packed")).to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.nonzero(sizes == size)[0]))
                x = unit_rows(np.frombuffer(b"".join(part.column("packed").to_pylist()), kind).reshape(part.num_rows, -1))
                order = nearest_points(x, shared.value.get(int(size), x[:0]))
                keys = list_keys(order) if int(size) in shared.value else np.zeros((len(x), 1), np.int64)
                columns = [lists(order.ravel(), [NEAREST] * len(x)).cast(pa.list_(pa.int32())), lists(keys.ravel(), [keys.shape[1]] * len(x))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("id", "copies", "packed")] + columns, ["id", "copies", "packed", "points", "keys"])

    return distinct.mapInArrow(run, f"id {distinct.schema['id'].dataType.simpleString()}, copies long, packed binary, points array<int>, keys array<long>")


def linked_rows(group: np.ndarray, key: np.ndarray, block: np.ndarray, apart: np.ndarray, x: np.ndarray, order: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers within a ``group`` (rows of a group stand together) that
    are linked and meet in no list with a smaller key.  Where ``apart`` is set, rows
    of one ``block`` are compared elsewhere."""
    ends = np.searchsorted(group, group, side="right")
    at, found = np.arange(len(group)), []
    for distance in range(1, len(group)):
        at = at[at + distance < ends[at]]
        if not len(at):
            break
        a = at[~apart[at] | (block[at] != block[at + distance])]
        b = a + distance
        enough = (order[a][:, :, None] == order[b][:, None, :]).sum((1, 2)) >= SHARED
        a, b = a[enough], b[enough]
        close = np.einsum("ij,ij->i", x[a], x[b]) >= similarity
        a, b = a[close], b[close]
        if len(a):
            ours, theirs = list_keys(order[a]), list_keys(order[b])
            common = np.where((ours[:, :, None] == theirs[:, None, :]).any(2), ours, np.iinfo(np.int64).max).min(1)
            first = (key[a] == 0) | (common == key[a])
            found.append((a[first], b[first]))
    if not found:
        return at[:0], at[:0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _links(members: DataFrame, similarity: float, kind: type) -> DataFrame:
    """For each row with links in a list: the vectors linked there and the smallest
    id reachable.  Rows of a list arrive together, in the order of their ids."""
    id_type = members.schema["id"].dataType.simpleString()

    def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = (table if rest is None else pa.concat_tables([rest, table])).combine_chunks()
            marks = np.stack([table.column(c).to_numpy() for c in ("size", "key", "low", "high")], 1)
            group = np.concatenate([[0], np.cumsum((marks[1:] != marks[:-1]).any(1))]) if len(marks) else np.zeros(0, int)
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if last:
                yield table.slice(0, last), group[:last]
            rest = table.slice(last)
        if rest is not None and rest.num_rows:
            yield rest, np.zeros(rest.num_rows, int)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_lists(batches):
            sizes, packed = table.column("size").to_numpy(), table.column("packed").to_pylist()
            order = np.array(table.column("points").to_pylist(), np.int32)
            key, block, copies = (table.column(c).to_numpy() for c in ("key", "block", "copies"))
            apart = table.column("low").to_numpy() != table.column("high").to_numpy()
            for size in np.unique(sizes):
                own = np.nonzero(sizes == size)[0]
                x = unit_rows(np.frombuffer(b"".join(packed[i] for i in own), kind).reshape(len(own), -1))
                a, b = linked_rows(group[own], key[own], block[own], apart[own], x, order[own], similarity)
                weight = copies[own]
                n = np.bincount(a, weight[b], len(own)) + np.bincount(b, weight[a], len(own))
                has = np.nonzero(n)[0]
                ids, root = table.column("id").combine_chunks(), smallest_linked(a, b, len(own))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(own[has])), pa.array(n[has].astype(np.int64)), ids.take(pa.array(own[root[has]]))], ["id", "n", "root"])

    return members.mapInArrow(run, f"id {id_type}, n long, root {id_type}")


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95, sample_rows: int = 8192, block_rows: int = 1024
) -> DataFrame:
    """Groups of vectors whose cosine is ``similarity`` or more, directly or
    through others.

    Returns one row per vector: ``id_col``, ``n_links`` (vectors linked with it
    directly) and ``component_id`` (smallest id of its group).  A vector that is
    null, empty, zero or has null or non-finite numbers is linked with nothing, and
    vectors of different lengths are never linked.  Ids must be unique; other
    columns are ignored.

    Equal vectors are compared once and counted as often as they occur.  Every
    vector is indexed.  The number of reference points grows with the square root
    of the distinct vectors, so that lists keep their length; they come from a
    sample of ``sample_rows`` vectors, or four for each point if that is more.
    Long lists are compared in blocks of ``block_rows`` by many tasks.
    """
    spark = prepare_workers(vectors.sparkSession)
    tables = RunTables(spark, "near-duplicate-vectors")
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    kind = np.float32 if given.schema["v"].dataType.elementType.simpleString() == "float" else np.float64
    packed = tables.store(_packed(given if kind is np.float32 else given.withColumn("v", F.col("v").cast("array<double>"))))
    same = packed.where("digest is not null").groupBy("digest")
    distinct = tables.store(same.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("packed").alias("packed")))

    wanted = max(16, int(distinct.count() ** 0.5))
    drawn = [r["packed"] for r in distinct.orderBy("digest").limit(max(sample_rows, 4 * wanted)).select("packed").collect()]
    pivots = {}
    for size in sorted({len(p) for p in drawn}):
        sample = unit_rows(np.frombuffer(b"".join(p for p in drawn if len(p) == size), kind).reshape(-1, size // kind().itemsize))
        pivots[size] = choose_pivots(sample, max(16, int(wanted * (len(sample) / len(drawn)) ** 0.5)), similarity)

    filed = tables.store(_filed(distinct, pivots, kind)).withColumn("size", F.length("packed"))
    lengths = filed.select("size", F.explode("keys").alias("key")).groupBy("size", "key").count().where("count > 1")
    blocks = tables.store(lengths.select("size", "key", F.ceil(F.col("count") / block_rows).alias("blocks")))
    members = block_pairs(filed.withColumn("key", F.explode("keys")).drop("keys").join(blocks, ["size", "key"]), "id", "blocks")
    place = ["size", "key", "low", "high"]
    links = tables.store(_links(members.repartition(*place).sortWithinPartitions(*place, "id"), similarity, kind))

    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links, "id", "root").select(F.col("node").alias("id"), "component")
    classes = distinct.select("digest", "id", "copies").join(counts, "id", "left").join(groups, "id", "left").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = packed.select("id", "digest").where("digest is not null").join(classes, "digest").select(F.col("id").alias(id_col), "n_links", "component_id")
    alone = packed.where("digest is null").select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)
