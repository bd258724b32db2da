"""Nearby listings that no other beats on all counts."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.strips import Strips, distance_m, ranges
from venuelens.operators.geo import meet_in_tiles

SCHEMA = "anchor_id long, id string, rating double, review_count long, distance_m double"


# Anchors whose candidates a task holds at once, and anchors compared in one final group.
ANCHORS_AT_ONCE = 50
GROUP_ANCHORS = 2_000


def _front(distance: np.ndarray, rating: np.ndarray, reviews: np.ndarray) -> np.ndarray:
    """Numbers of the rows that no other matches or betters in all three while being
    strictly better in one.

    Rows are taken from the nearest on, the best first among equally near ones, so
    only an earlier row can beat a later one.  ``ratings`` rises and ``most`` falls:
    the most reviews among the rows so far of at least each rating.
    """
    order = np.lexsort([-reviews, -rating, distance])
    ratings, most, kept, last = [], [], [], None
    for i, row in zip(order, zip(distance[order].tolist(), rating[order].tolist(), reviews[order].tolist())):
        if row == last:
            if kept and same:
                kept.append(i)
            continue
        last, same = row, False
        _, stars, count = row
        at = bisect_left(ratings, stars)
        if at < len(ratings) and most[at] >= count:
            continue
        same = True
        kept.append(i)
        low = at
        while low and most[low - 1] <= count:
            low -= 1
        high = at + (at < len(ratings) and ratings[at] == stars)
        ratings[low:high], most[low:high] = [stars], [count]
    return np.array(kept, int)


def _contenders(distance: np.ndarray, rating: np.ndarray, reviews: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Numbers of the rows left after a few strong ones, near and of high ``rank``,
    have dropped all that they beat."""
    left, worth = np.arange(len(distance)), rank * (1.0001 * distance.max(initial=1.0) - distance) ** 2
    for _ in range(8):
        if len(left) < 50:
            break
        best = left[np.argmax(worth[left])]
        worth[best] = -1
        d, s, n = distance[left], rating[left], reviews[left]
        no_better = (d >= distance[best]) & (s <= rating[best]) & (n <= reviews[best])
        equal = (d == distance[best]) & (s == rating[best]) & (n == reviews[best])
        left = left[~no_better | equal]
    return left


def unbeaten(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that no other row matches or betters in rating, reviews and
    distance while being strictly better in one."""
    return rows.iloc[_front(*(rows[c].to_numpy() for c in ("distance_m", "rating", "review_count")))]


def _best_of_tile(rows: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
    """For every anchor that reaches into a tile, the unbeaten ones of its listings."""
    out = [pd.DataFrame(columns=["anchor_id", "id", "rating", "review_count", "distance_m"])]
    if rows.empty or around.empty:
        return out[0]
    p_lat, p_lng, rating, reviews = (rows[c].to_numpy() for c in ("latitude", "longitude", "rating", "review_count"))
    lat, lng, radius = (around[c].to_numpy(float) for c in ("d_lat", "d_lng", "d_r"))
    rank, strips = rows["rating"].rank(pct=True).to_numpy() * rows["review_count"].rank(pct=True).to_numpy(), Strips(p_lat, p_lng)
    anchors, found = [], []
    for disc, a, _, _, d in strips.crossings(lat, lng, radius, at_once=ANCHORS_AT_ONCE):
        owner, at = ranges(a, d)
        which, point = disc[owner], strips.order[at]
        far = distance_m(lat[which], lng[which], p_lat[point], p_lng[point])
        near = far <= radius[which]
        which, point, far = which[near], point[near], far[near]
        ends = np.flatnonzero(np.diff(which)) + 1
        for low, high in zip([0, *ends], [*ends, len(which)]):
            if low < high:
                held, gap = point[low:high], far[low:high]
                some = _contenders(gap, rating[held], reviews[held], rank[held])
                kept = some[_front(gap[some], rating[held[some]], reviews[held[some]])]
                anchors.append(np.full(len(kept), which[low]))
                found.append((held[kept], gap[kept]))
    if not found:
        return out[0]
    at = np.concatenate([f[0] for f in found])
    return pd.DataFrame({
        "anchor_id": around["anchor_id"].to_numpy()[np.concatenate(anchors)], "id": rows["id"].to_numpy()[at],
        "rating": rating[at], "review_count": reviews[at], "distance_m": np.concatenate([f[1] for f in found]),
    })


def _best_of_all(rows: pd.DataFrame) -> pd.DataFrame:
    """The unbeaten rows of every anchor in ``rows``."""
    distance, rating, reviews = (rows[c].to_numpy() for c in ("distance_m", "rating", "review_count"))
    kept = [at[_front(distance[at], rating[at], reviews[at])] for at in rows.groupby("anchor_id").indices.values()]
    return rows.iloc[np.concatenate(kept)].drop(columns="part")


def best_choices_nearby(anchors: DataFrame, listings: DataFrame) -> DataFrame:
    """Per search anchor, the listings within its radius that no other candidate of
    the anchor beats: none has at least its rating, at least its reviews and at most
    its distance, and is strictly better in one.

    Candidates equal in all three all stay.  Listings without position, rating or
    reviews are no candidates.  Candidates are compared within each tile first, and
    only those unbeaten there are moved to the final comparison of an anchor.
    """
    usable = listings.select("id", "latitude", "longitude", "rating", "review_count").dropna()
    local = meet_in_tiles(usable, anchors.select("anchor_id", "latitude", "longitude", "radius_m"), "anchor_id", _best_of_tile, SCHEMA)
    part = F.pmod(F.xxhash64("anchor_id"), F.lit(1 + anchors.count() // GROUP_ANCHORS)).alias("part")
    return local.distinct().select("*", part).groupBy("part").applyInPandas(_best_of_all, SCHEMA)
