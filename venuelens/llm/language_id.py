"""Language identification, word by word first.

A known word votes with its frequency in each language.  A word never seen
backs off to its longest character n-grams that are known, then to shorter
ones.  The votes of all words of a text are added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.samples import labelled_texts
from venuelens.llm.words import WordTable
from venuelens.session import prepare_workers

UNKNOWN = "und"


def letters(token: str) -> str:
    """The letters of a token in lower case."""
    token = token.lower()
    return token if token.isalpha() else "".join(filter(str.isalpha, token))


def _log_shares(tallies: list[Counter], smoothing: float) -> dict[str, np.ndarray]:
    """Log share of each key within each language, smoothed for keys that a
    language lacks."""
    keys = sorted(set().union(*tallies))
    if not keys:
        return {}
    counts = np.array([[t[k] for t in tallies] for k in keys], float).reshape(-1, len(tallies))
    shares = np.log((counts + smoothing) / (counts.sum(0) + smoothing * (len(keys) + 1)))
    return dict(zip(keys, shares.astype(np.float32)))


class LanguageModel:
    """Word and n-gram frequencies per language."""

    def __init__(self, texts: list[tuple[str, str]], longest: int = 5, least: int = 2):
        """``texts`` are (language, text) pairs; words seen fewer than ``least``
        times only count through their n-grams."""
        self.languages = sorted({lang for lang, _ in texts})
        self._longest = longest
        words = {lang: Counter() for lang in self.languages}
        for lang, text in texts:
            words[lang].update(w for w in map(letters, text.split()) if w)
        tallies = [words[lang] for lang in self.languages]
        total = sum(tallies, Counter())
        self._words = _log_shares([Counter({w: n for w, n in t.items() if total[w] >= least}) for t in tallies], 0.5)
        self._grams = []
        for size in range(1, longest + 1):
            grams = [Counter() for _ in tallies]
            for tally, out in zip(tallies, grams):
                for word, n in tally.items():
                    for gram in self._cut(word, size):
                        out[gram] += n
            self._grams.append(_log_shares(grams, 0.5))

    @staticmethod
    def _cut(word: str, size: int) -> list[str]:
        marked = f" {word} "
        return [marked[i : i + size] for i in range(len(marked) - size + 1)]

    def votes(self, word: str) -> np.ndarray:
        """Log-likelihood of a word under each language, up to a constant."""
        word = letters(word)
        if not word or not self.languages:
            return np.zeros(len(self.languages), np.float32)
        if word in self._words:
            return self._words[word]
        for size in range(min(self._longest, len(word) + 2), 0, -1):
            known = [self._grams[size - 1][g] for g in self._cut(word, size) if g in self._grams[size - 1]]
            if len(known) * 2 > len(word) + 3 - size:
                return np.mean(known, 0)
        return np.zeros(len(self.languages), np.float32)

    def describe(self, words: list[str]) -> np.ndarray:
        """One row per word: whether it has a letter, then its votes."""
        return np.array([[any(map(str.isalpha, w)), *self.votes(w)] for w in words], np.float32).reshape(len(words), -1)


def fit(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 6000, max_chars: int = 20_000) -> LanguageModel:
    """Learn from at most ``max_rows`` rows with a language, chosen by a hash of
    their id; texts longer than ``max_chars`` characters and null texts are left
    out."""
    sample = labelled_texts(documents, documents, id_col, text_col, lang_col, max_rows, max_chars)
    return LanguageModel([(lang, text) for _, text, lang in sample if text])


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` (a language of the model, or ``und`` for
    a null text, a text without letters and a model without languages) and
    ``score``, the share of belief in it from 0 to 1 (0 for ``und``).  Columns
    of these names are replaced."""
    spark = prepare_workers(documents.sparkSession)
    shared, languages = spark.sparkContext.broadcast(model), model.languages

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(shared.value.describe)
        for texts in batches:
            rows = []
            for text in texts:
                seen = table((text or "").split())
                if not languages or not seen[:, 0].any():
                    rows.append((UNKNOWN, 0.0))
                    continue
                votes = seen[:, 1:].sum(0, dtype=float)
                belief = np.exp(votes - votes.max())
                rows.append((languages[int(votes.argmax())], float(belief.max() / belief.sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    judged = documents.withColumn("_judged", judge(F.col(text_col)))
    return judged.withColumns({"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")
