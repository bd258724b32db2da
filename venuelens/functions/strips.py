"""Points of one tile in narrow strips, to find those inside discs.

A disc crosses each strip in one stretch.  All but the ends of that stretch lie
inside for certain, so a crowded disc is counted from two places in a sorted
list, and only points near its edge are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from venuelens.functions.geo import EARTH_RADIUS_M

MAX_STRIPS = 10_000
DISCS_AT_ONCE = 1_000
_PAD = 1e-8  # degrees, about a millimetre: covers rounding


def distance_m(lat1, lng1, lat2, lng2) -> np.ndarray:
    """Haversine distance in metres, as :func:`venuelens.functions.geo.haversine_m`."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lng2) - np.radians(lng1)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(a))


def ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``start`` up to its ``end``, and the range of each."""
    n = np.maximum(end - start, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + start[owner]


def _half_width(radius, lat, across, cos) -> np.ndarray:
    """Degrees of longitude from a disc's centre to its edge, ``across`` degrees
    of latitude away; -1 beyond the disc."""
    left = np.sin(radius / (2 * EARTH_RADIUS_M)) ** 2 - np.sin(np.radians(across) / 2) ** 2
    share = np.clip(left / np.maximum(np.cos(np.radians(lat)) * cos, 1e-12), 0, 1)
    return np.where(left < 0, -1.0, np.degrees(2 * np.arcsin(np.sqrt(share))))


class Strips:
    """``order`` lists the points (given by finite ``lat`` and ``lng``) strip by
    strip; :meth:`crossings` gives stretches of that list."""

    def __init__(self, lat: np.ndarray, lng: np.ndarray):
        self._south, self._west = lat.min(), lng[0] - 180
        x = (lng - self._west) % 360
        high, wide = np.ptp(lat), np.ptp(x) * np.cos(np.radians(lat[0]))
        # About as many strips to look at as points near the edge.
        self._step = max(np.sqrt(high * wide / len(lat)), high / MAX_STRIPS, 1e-7)
        strip = np.floor((lat - self._south) / self._step)
        self._last = int(strip.max())
        keys = strip * 1000 + x
        self.order = np.argsort(keys, kind="stable")
        self._keys = keys[self.order]

    def crossings(self, lat: np.ndarray, lng: np.ndarray, radius: np.ndarray, slack: float = 0.0, at_once: int = DISCS_AT_ONCE) -> Iterator[tuple]:
        """``(disc, a, b, c, d)`` for some discs at a time: points of ``order`` from b
        to c lie inside the disc by more than ``slack`` metres, those from a to b and
        from c to d perhaps; all others lie outside by more than that."""
        for at in range(0, len(lat), at_once):
            some = slice(at, at + at_once)
            reach = np.degrees((radius[some] + slack) / EARTH_RADIUS_M) + _PAD
            number = lambda edge: np.clip(np.floor((edge - self._south) / self._step), -1, self._last + 1).astype(int)
            disc, strip = ranges(np.maximum(number(lat[some] - reach), 0), np.minimum(number(lat[some] + reach), self._last) + 1)
            disc += at
            y, r = lat[disc], radius[disc]
            low, high = self._south + strip * self._step - _PAD, self._south + (strip + 1) * self._step + _PAD
            cos_low, cos_high = np.cos(np.radians(low)), np.cos(np.radians(high))
            most = _half_width(r + slack, y, np.maximum(0, np.maximum(low - y, y - high)), np.minimum(cos_low, cos_high)) + _PAD
            least = np.minimum(_half_width(np.maximum(r - slack, 0), y, low - y, cos_low), _half_width(np.maximum(r - slack, 0), y, high - y, cos_high)) - _PAD
            x = (lng[disc] - self._west) % 360
            around = (x - most < 0) | (x + most >= 360)  # near a pole or the far side: measure the whole strip
            find = lambda value, side: np.searchsorted(self._keys, strip * 1000 + value, side)
            a, d = find(np.where(around, 0, x - most), "left"), find(np.where(around, 360, x + most), "right")
            sure = (least > 0) & ~around
            b = np.where(sure, find(x - least, "left"), a)
            yield disc, a, b, np.where(sure, np.maximum(find(x + least, "right"), b), a), d
