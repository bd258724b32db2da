"""Document quality by attention over passages.

Labels exist for documents, not for the passages that make a document good or
bad.  Every passage of a text is encoded by what its words look like and how
they repeat; a gated attention learns from the document labels which passages
to weigh, and the weighted passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.samples import labelled_texts
from venuelens.llm.words import WordTable
from venuelens.session import prepare_workers

PASSAGE = 50
HASHED = 8
MARKS = ".,;:!?"


def _describe(words: list[str]) -> np.ndarray:
    """What a word looks like: length, letters, case, digits, punctuation, and
    a few numbers hashed from its ending."""
    rows = []
    for word in words:
        n, inner = len(word) or 1, word.rstrip(MARKS)
        if inner.isalpha():
            letters, digits, odd = len(inner), 0, 0
        else:
            letters, digits, odd = sum(map(str.isalpha, word)), sum(map(str.isdigit, word)), sum(not c.isalnum() for c in inner)
        row = [
            min(n, 30) / 10, letters / n, letters == 0, letters > 1 and word.isupper(), word[:1].isupper(),
            digits / n, len(inner) < len(word), len(word) - len(inner) > 1, odd / n, n > 25,
        ]
        code = hash_ending(inner)
        rows.append(row + [1.0 if code >> i & 1 else -1.0 for i in range(HASHED)])
    return np.array(rows, np.float32).reshape(len(words), -1)


def hash_ending(word: str) -> int:
    code = 2166136261
    for char in word[-3:].lower():
        code = (code ^ ord(char)) * 16777619 & 0xFFFFFFFF
    return code >> 8


_TABLE = WordTable(_describe)
WIDTH = 10 + HASHED + 4


def passages(text: str | None) -> np.ndarray:
    """One row per passage of ``PASSAGE`` words, the last one shorter; a text
    without words is one passage of zeros."""
    words = (text or "").split()
    if not words:
        return np.zeros((1, WIDTH), np.float32)
    starts = np.arange(0, len(words), PASSAGE)
    sizes = np.diff([*starts, len(words)]).astype(np.float32)
    means = np.add.reduceat(_TABLE(words), starts, 0) / sizes[:, None]
    different = np.array([len(set(words[i : i + PASSAGE])) for i in starts], np.float32)
    repeated = np.array([sum(map(eq, words[i : i + PASSAGE], words[i + 1 : i + PASSAGE])) for i in starts], np.float32)
    return np.column_stack([means, different / sizes, repeated / sizes, np.log(sizes), np.full(len(starts), np.log1p(len(words)) / 5)]).astype(np.float32)


class AttentionModel:
    """Gated attention over passages with a logistic output."""

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 7):
        rng = np.random.default_rng(seed)
        every = np.concatenate(bags) if bags else np.zeros((1, WIDTH))
        self.mean, self.scale = every.mean(0), every.std(0) + 0.05
        shapes = {"E": (WIDTH, hidden), "V": (hidden, hidden), "U": (hidden, hidden), "w": (hidden,), "c": (hidden,), "e": (hidden,), "b": (1,)}
        self.p = {k: rng.normal(0, 0.3 if len(s) == 2 else 0.1, s) * (k not in "be") for k, s in shapes.items()}
        moments = {k: [np.zeros(s), np.zeros(s)] for k, s in shapes.items()}
        step, rate = 0, 0.01
        for epoch in range(epochs if len(set(labels.tolist())) > 1 else 0):
            for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
                step += 1
                for k, g in self._gradient([bags[i] for i in batch], labels[batch]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    size = rate * (1 - 0.9 * epoch / epochs)
                    self.p[k] = self.p[k] - size * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(set(labels.tolist())) == 1:  # nothing to tell apart: every text gets the one label there is
            self.p["b"] = np.array([4.0 if labels[0] else -4.0])
            self.p["c"] = np.zeros(hidden)

    def _forward(self, bags: list[np.ndarray]) -> tuple:
        p, sizes = self.p, np.array([len(b) for b in bags])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        x = np.clip((np.concatenate(bags) - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        s = (t * g) @ p["w"]
        a = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, 0)
        return x, h, t, g, a, z, starts, sizes, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))

    def _gradient(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        x, h, t, g, a, z, starts, sizes, y = self._forward(bags)
        d = (y - labels) / len(labels)
        dz = np.repeat(np.outer(d, p["c"]), sizes, 0)
        da = (dz * h).sum(1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dt, dg = np.outer(ds, p["w"]) * g * (1 - t * t), np.outer(ds, p["w"]) * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
        out = {"E": x.T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ ds, "c": z.T @ d, "b": d.sum(keepdims=True)}
        return {k: v + 1e-4 * p[k] for k, v in out.items()}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        return self._forward(bags)[-1]


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 6000, max_chars: int = 20_000
) -> AttentionModel:
    """Learn from at most ``max_rows`` rows of ``labels`` (``id_col`` and a label
    of 0 or 1), chosen by a hash of their id.  A null text is an empty one; rows
    without a label and texts longer than ``max_chars`` characters are left out."""
    sample = labelled_texts(documents, labels, id_col, text_col, label_col, max_rows, max_chars)
    return AttentionModel([passages(text) for _, text, _ in sample], np.array([float(label) for *_, label in sample]))


def score_quality(documents: DataFrame, model: AttentionModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with a quality score from 0 to 1 for each whole text; null
    and empty texts get one too.  A column named ``score_col`` is replaced."""
    shared = prepare_workers(documents.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(shared.value.score([passages(text)])[0]) for text in texts], dtype=float)

    return documents.withColumn(score_col, judge(F.col(text_col)))
