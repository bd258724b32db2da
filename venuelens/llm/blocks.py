"""Comparing the members of large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, id_col: str, blocks: str) -> DataFrame:
    """Deal each row to one of its group's ``blocks`` (a column) and repeat it
    for every pair of blocks that it is compared in, named by the new columns
    ``low`` and ``high``; ``block`` is its own."""
    own = rows.withColumn("block", F.pmod(F.xxhash64(id_col), F.col(blocks)))
    own = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    return own.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other")


def smallest_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows, the first row reachable over the links
    ``a[i]``-``b[i]``."""
    root = np.arange(count)
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sets of distinct numbers."""
    sizes = [len(s) for s in sets]
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(counts > 1) - 1  # numbers that one set alone has meet nothing
    keep = counts[at] > 1
    row, at = row[keep], column[at[keep]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        a, b = np.searchsorted(at, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], at[a:b] - start] = 1
        out += part @ part.T
    out[np.diag_indices(len(sets))] = sizes
    return np.rint(out).astype(np.int64)
