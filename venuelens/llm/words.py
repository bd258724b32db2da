"""Per-word lookups shared by the operators that read whole texts in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


class WordCache:
    """What a worker process remembers about words.  Only the cache in use keeps
    its content, so a worker that runs one step after another does not pile
    them up."""

    _active: WordCache | None = None

    def take_over(self) -> None:
        if WordCache._active is not self:
            if WordCache._active is not None:
                WordCache._active.forget()
            WordCache._active = self

    def forget(self) -> None:
        raise NotImplementedError


class WordTable(WordCache):
    """One row of numbers per distinct word, computed when a word is first met.

    ``describe`` turns a list of new words into a matrix with one row each.
    The table is emptied once it holds ``limit`` words, so its memory stays
    bounded however many different words a corpus has."""

    def __init__(self, describe: Callable[[list], np.ndarray], limit: int = 300_000):
        self._describe, self._limit = describe, limit
        self._ids: dict = {}
        self._rows: np.ndarray | None = None

    def forget(self) -> None:
        self._ids.clear()
        self._rows = None

    def __call__(self, words: list) -> np.ndarray:
        """The row of every word of ``words``, in order."""
        self.take_over()
        ids = self._ids
        new = [w for w in dict.fromkeys(words) if w not in ids]
        if new:
            if len(ids) + len(new) > self._limit and ids:
                ids.clear()
                new = list(dict.fromkeys(words))
            start = len(ids)
            ids.update(zip(new, range(start, start + len(new))))
            made = self._describe(new)
            if self._rows is None or len(self._rows) < start + len(new):
                grown = np.empty((max(2 * (start + len(new)), 4096), *made.shape[1:]), made.dtype)
                if start:
                    grown[:start] = self._rows[:start]
                self._rows = grown
            self._rows[start : start + len(new)] = made
        if not words:
            return (self._rows if self._rows is not None else self._describe([""]))[:0]
        return self._rows[np.fromiter(map(ids.__getitem__, words), np.int64, len(words))]


def in_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text at most (one row
    at least), so that working memory follows the longest text, not the batch
    length."""
    for batch in batches:
        sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(text)], dtype=np.int64)
        group = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def lists(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``, ``sizes`` long, as a list column."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))
