"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The singular vectors of the centred table are its principal directions.  They
come from a small bidiagonal matrix that is built column by column: every step
is one pass over the table, in which tasks multiply their rows ``X`` with a
direction and the result with ``X`` transposed.  Only sums as long as a vector
leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables

WIDTHS = [np.int8, np.int16, np.int32, np.int64]
LEVEL_LIMIT = 2.0**53  # grid points beyond it are not exact in double precision


class Whitening(NamedTuple):
    """A fitted whitening of vectors on a grid of whole numbers."""

    rows: int
    sums: list[int]
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of the whitened rows' covariance minus the identity


def on_grid(vectors: pa.Array, size: int | None, per_unit: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and grid points ``floor(per_unit * entry)`` of the usable vectors:
    not null or empty, of finite numbers (and of ``size``)."""
    sizes = np.diff(vectors.offsets.to_numpy())
    good = vectors.is_valid().to_numpy(False) & ((sizes == size) if size else (sizes > 0))
    values = vectors.values.cast(pa.float64())
    flat = np.floor(values.fill_null(np.nan).to_numpy(False) * per_unit)
    fine = np.concatenate([[0], np.cumsum(~(np.abs(flat) < LEVEL_LIMIT))])
    offsets = vectors.offsets.to_numpy()
    good &= fine[offsets[1:]] == fine[offsets[:-1]]
    rows = np.flatnonzero(good)
    if size is None or not len(rows):
        return rows, np.empty((0, size or 0), np.int64)
    return rows, flat[offsets[rows][:, None] + np.arange(size)].astype(np.int64)


def _commonest_size(vectors: DataFrame, per_unit: float) -> int | None:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = on_grid(batch.column("v"), None, per_unit)
            sizes, counts = np.unique(np.diff(batch.column("v").offsets.to_numpy())[rows], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes.astype(np.int64)), pa.array(counts)], ["size", "n"])

    found = vectors.select("v").mapInArrow(run, "size long, n long").groupBy("size").agg(F.sum("n").alias("n"))
    best = found.orderBy(F.col("n").desc(), "size").first()
    return best and best["size"]


def _distinct_blocks(vectors: DataFrame, size: int, per_unit: float) -> DataFrame:
    """The distinct grid points, packed: rows of ``width`` (bytes per number) and
    ``data``, as many grid points as an Arrow batch has."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = on_grid(batch.column("v"), size, per_unit)
            most = np.maximum(x.max(1), ~x.min(1)) if len(x) else np.empty(0, np.int64)
            for kind, below in zip(WIDTHS, (0, *(np.iinfo(w).max + 1 for w in WIDTHS))):
                part = x[(most >= below) & (most <= np.iinfo(kind).max)].astype(kind)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in part], pa.binary())], ["point"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("point").to_pylist()
            for kind in WIDTHS:
                width = np.dtype(kind).itemsize
                if part := b"".join(p for p in column if len(p) == size * width):
                    yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([part], pa.binary())], ["width", "data"])

    return vectors.select("v").mapInArrow(points, "point binary").distinct().mapInArrow(blocks, "width int, data binary")


def _total(blocks: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``measure`` (a vector of fixed length) over all blocks of grid points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, data in zip(batch.column("width").to_pylist(), batch.column("data")):
                x = np.frombuffer(data.as_buffer(), f"<i{width}").reshape(-1, size)
                part = measure(x)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = blocks.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])  # as long as one measure


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (as rows) of a table ``X`` with
    ``size`` columns.

    ``product(p, P)`` is a pass over the table that gives, for ``u = X p``, the
    numbers ``u.u``, ``X'u`` and ``U'u`` with ``U = X P'``.  The long left vectors
    are never stored: each is ``X p`` for a short ``p``.  Every new vector is made
    orthogonal to all earlier ones on both sides.  All ``size`` steps are made, so
    that directions of equal deviation are all found.
    """
    random = np.random.default_rng(0)
    right, short, back = np.empty((0, size)), np.empty((0, size)), np.empty((0, size))
    matrix, largest = np.zeros((size, size)), 0.0

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    v = random.standard_normal(size)
    for k in range(size):
        v = apart(v)
        v /= np.linalg.norm(v)
        shared = back @ v
        p = v - short.T @ shared
        for _ in range(3):
            square, behind, overlap = product(p, short)
            if not len(overlap) or np.abs(overlap).max() <= 1e-11 * np.sqrt(square):
                break
            p, shared = p - short.T @ overlap, shared + overlap
        right = np.vstack([right, v])
        alpha = np.sqrt(square)
        largest = max(largest, alpha)
        if k:
            matrix[k - 1, k] = shared[-1]
        if alpha <= 1e-12 * largest or not alpha:  # nothing new on the left
            short, back = np.vstack([short, np.zeros(size)]), np.vstack([back, np.zeros(size)])
            v = random.standard_normal(size)
            continue
        matrix[k, k] = alpha
        short, back = np.vstack([short, p / alpha]), np.vstack([back, behind / alpha])
        v = apart(back[-1])
        if np.linalg.norm(v) <= 1e-12 * largest:  # nothing new on the right
            v = random.standard_normal(size)
    _, values, turned = np.linalg.svd(matrix)
    return values, turned @ right


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 16, per_unit: float = 64.0) -> Whitening | None:
    """Fit the leading ``components`` directions of the distinct grid points of
    ``vectors``; fewer where the table varies in fewer.  None without a usable
    vector."""
    tables = RunTables(prepare_workers(vectors.sparkSession), "whitening")
    given = vectors.select(F.col(vector_col).alias("v"))
    size = _commonest_size(given, per_unit)
    if size is None:
        return None
    blocks = tables.store(_distinct_blocks(given, size, per_unit))
    counted = _total(blocks, size, lambda x: np.concatenate([[len(x)], x.sum(0, dtype=np.int64)]), "long")
    rows, sums = int(counted[0]), [int(s) for s in counted[1:]]
    whole = np.array([s // rows for s in sums])
    rest = np.array([(s % rows) / rows for s in sums])
    centred = lambda x: (x - whole) - rest

    def product(p: np.ndarray, earlier: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def measure(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            u = x @ p
            back = u @ x
            return np.concatenate([[u @ u], back, earlier @ back])

        total = _total(blocks, size, measure)
        return float(total[0]), total[1 : size + 1], total[size + 1 :]

    values, directions = bidiagonalise(product, size)
    kept = int((values[:components] > 1e-10 * max(values[0], 1e-300)).sum())
    variances, scaled = values[:kept] ** 2 / rows, directions[:kept].T / values[:kept]

    def spread(x: np.ndarray) -> np.ndarray:
        x = centred(x)
        white = x @ scaled
        return np.concatenate([[np.square(x).sum() / rows], (white.T @ white).ravel()])

    spreads = _total(blocks, size, spread)
    error = np.abs(spreads[1:].reshape(kept, kept) - np.eye(kept)).max(initial=0.0)
    fitted = Whitening(rows, sums, directions[:kept], variances, float(spreads[0]), float(error))
    tables.drop(blocks)
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding", per_unit: float = 64.0) -> DataFrame:
    """Rows of ``id_col``, ``deviation`` (squared distance from the mean times the
    squared number of fitted rows, exact; null beyond a long) and ``whitened`` (the
    place along each component, in standard deviations) for every usable vector."""
    kind = vectors.schema[id_col].dataType.simpleString()
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    if fitted is None:
        return given.where("false").select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    rows, size = fitted.rows, len(fitted.sums)
    whole = np.array([s // rows for s in fitted.sums])
    left = np.array([s % rows for s in fitted.sums])
    scaled = fitted.components.T / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = on_grid(batch.column("v"), size, per_unit)
            x = x - whole
            about = np.square(x - left / rows).sum(1) * float(rows) ** 2
            short = about < 2.0**62
            exact = np.zeros(len(x), np.int64)
            exact[short] = np.square(x[short] * rows - left).sum(1)
            places = (x - left / rows) @ scaled
            out = pa.ListArray.from_arrays(pa.array((np.arange(len(x) + 1) * scaled.shape[1]).astype(np.int32)), pa.array(places.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), pa.array(exact, mask=~short), out], [id_col, "deviation", "whitened"])

    return given.mapInArrow(run, f"`{id_col}` {kind}, deviation long, whitened array<double>")
