"""URL verdicts from explicit rules and, where none fits, from a logistic
regression on hashed character n-grams of host and path."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.session import prepare_workers

BUCKETS = 1 << 15

#: Words in the names of sites to block: gambling, pharmacy and adult shops, link farms, trackers, loans, fakes.
BLOCKED_WORDS = """
casino poker slots jackpot betting bets gambling lottery roulette bingo pills meds viagra pharmacy steroids diet spam backlinks seo linkfarm
adult xxx sex porn cams escorts dating nude ads adserver banner popup tracker track clicks pixel payday loans credit prizes winner free cheap
replica fake warez cracks keygen torrent serials bonus discount
""".split()

#: Words in the names of ordinary sites.
ALLOWED_WORDS = """
news garden city library museum market train weather software university forum kitchen history school mountain orchestra health science
football bookshop translation theatre government parish photos recipes storms farm hotel town village river bridge station education nation
fiction tradition exhibition north south earth youth mother father brother athletics mathematics method truth path thinking things thought
thread other another together whether the and that this with from which people world house water music travel coffee cinema ocean forest
island bakery cycling sailing painting poetry drama letters journal review society council church hospital clinic teacher student research
physics chemistry biology geology astronomy engineering architecture design craft pottery wood stone metal glass paper
""".split()


def labelled_urls() -> list[tuple[str, bool]]:
    """The small table of addresses to learn from, with whether to block them.  Each
    site is named by two words of one kind; paths are alike in both kinds."""
    table = []
    for words, blocked in ((BLOCKED_WORDS, True), (ALLOWED_WORDS, False)):
        for i, word in enumerate(words):
            other = words[(i * 7 + 3) % len(words)]
            table.append((f"http://{word}{'-' if i % 2 else ''}{other}.example/{('en', 'fr', 'de', 'es')[i % 4]}/{i}", blocked))
    return table


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a
    text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (host, path, verdict) rules that fits, as a struct of
    ``rule`` and ``verdict``, or null.  A rule fits its host and every
    subdomain when the path starts with the rule's path."""
    fit = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fit = F.when(fits, value) if fit is None else fit.when(fits, value)
    return fit if fit is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def ngrams(host: str, path: str) -> np.ndarray:
    """Hashed buckets of the character 3- to 5-grams of host and path.  The
    last label of the host and the common first labels say nothing about a
    site; digits count as one sign."""
    labels = [x for x in host.lower().split(".") if x not in ("www", "m", "blog")]
    found = set()
    for kind, text in (("h", ".".join(labels[:-1] or labels)), ("p", path.lower())):
        marked = kind + "^" + re.sub(r"\d+", "0", text) + "$"
        found.update(marked[0] + marked[i : i + n] for n in (3, 4, 5) for i in range(1, len(marked) - n + 1))
    return np.unique([zlib.crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in found]).astype(np.int64)


class UrlModel:
    """Logistic regression on the n-grams of labelled addresses."""

    def __init__(self, labelled: list[tuple[str, str, bool]], epochs: int = 300):
        """``labelled`` are (host, path, blocked)."""
        rows = [ngrams(h, p) for h, p, _ in labelled]
        target = np.array([float(b) for *_, b in labelled])
        weight = np.where(target == 1, 1 - target.mean(), target.mean()) * 2  # both kinds count alike
        self.weights, self.bias = np.zeros(BUCKETS), 0.0
        for _ in range(epochs):
            for row, error in zip(rows, (self.blocked(rows) - target) * weight):
                self.weights[row] -= 0.5 * error / np.sqrt(len(row) or 1) + 1e-4 * self.weights[row]
                self.bias -= 0.01 * error

    def blocked(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability that each address should be blocked."""
        return np.array([1 / (1 + np.exp(-(self.weights[r].sum() / np.sqrt(len(r) or 1) + self.bias))) for r in rows])


def split_url(url: str) -> tuple[str, str]:
    """:func:`url_parts` of one text."""
    rest = url.partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.lower(), re.match(r"[^?#]*", rest[len(host) :])[0]


def default_model() -> UrlModel:
    """The model learned from :func:`labelled_urls`."""
    return UrlModel([(*split_url(url), blocked) for url, blocked in labelled_urls()])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], model: UrlModel, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``allow`` or ``block``).  Addresses without a host are judged
    by the model like any other, very long ones as a whole and repeated rows
    each.  Columns of these four names are replaced, all others kept."""
    shared = prepare_workers(pages.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def blocked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series(shared.value.blocked([ngrams(h, p) for h, p in zip(hosts, paths)]) >= 0.5, dtype=bool)

    host, path = url_parts(F.col(url_col))
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]).alias("page")
    split = pages.select(others, host.alias("host"), path.alias("path"))
    ruled = split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked", blocked("host", "path"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return ruled.select("page.*", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
