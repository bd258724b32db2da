"""Main text of web pages by labelling their blocks in sequence.

A page is cut into blocks: the text between two tags that start a new line.
Each block is a vector of its tag path, its hashed words and a few counts.  A
bidirectional LSTM reads the blocks of the whole page and says of each whether
it belongs to the article.  It is trained on pages put together from common
layouts, where every block's place is known.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.session import prepare_workers

#: A comment, a tag with its attributes or a declaration.  One that is never closed runs to the end of the page, and no part is read twice.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that leave a line as it is.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end, and tags whose content is no text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style title noscript template svg math iframe object canvas audio video select textarea".split())
PATH_SIZE, WORD_SIZE, COUNTS = 48, 16, 6
SIZE = PATH_SIZE + WORD_SIZE + COUNTS


@lru_cache(maxsize=200_000)
def _slot(kind: str, word: str, size: int) -> tuple[int, float]:
    code = zlib.crc32(f"{kind}{word}".encode("utf-8", "surrogatepass"))
    return code % size, 1.0 if code >> 16 & 1 else -1.0


class OpenTags:
    """The tags around the place that is being read, with a vector of their names
    and those of their classes.  Opening and closing a tag changes the vector by
    that tag alone, so deep nesting costs no more than shallow."""

    def __init__(self) -> None:
        self._tags: list[tuple[str, list[str]]] = []
        self._held: Counter[str] = Counter()
        self._sum = [0.0] * PATH_SIZE
        self._seen: tuple[np.ndarray, bool] | None = None

    def _count(self, name: str, change: int) -> None:
        before = self._held[name] > 0
        self._held[name] += change
        if before != (self._held[name] > 0):
            i, sign = _slot("t", name, PATH_SIZE)
            self._sum[i] += sign * change

    def innermost(self) -> str | None:
        return self._tags[-1][0] if self._tags else None

    def open(self, tag: str, classes: list[str]) -> None:
        names = [tag, *(f".{c}" for c in classes)]
        self._tags.append((tag, names))
        for name in names:
            self._count(name, 1)
        self._seen = None

    def close(self, tag: str) -> None:
        """Close the innermost such tag and all inside it; none without one."""
        while self._held[tag] > 0:
            last, names = self._tags.pop()
            for name in names:
                self._count(name, -1)
            self._seen = None
            if last == tag:
                break

    def place(self) -> tuple[np.ndarray, bool]:
        """The vector, and whether this is a plain heading."""
        if self._seen is None:
            heading = bool(self._tags) and self._tags[-1][1][-1] in ("h", "h1", "h2", "h3")
            self._seen = np.array(self._sum, np.float32), heading
        return self._seen


def blocks(page: str | None) -> list[tuple[str, tuple[np.ndarray, bool], float]]:
    """``(text, place among the tags, share of the text in links)`` of every block
    with text, in page order.  Character references are decoded and each run of
    white space is one space.  Unclosed tags end with the element around them.
    The page is read once from left to right, whatever its markup."""
    page = page or ""
    out, around, parts, linked = [], OpenTags(), [], 0
    at, links = 0, 0

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, around.place(), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while at < len(page):
        found = TOKEN.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) * (links > 0)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "head":  # its end tag may be missing; what it holds is hidden by itself
            continue
        if tag in HIDDEN:
            if not found[1] and not found[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if tag in INLINE:
            links = max(0, links + (tag == "a") * (-1 if found[1] else 1))
            if tag == "br":
                parts.append(" ")
            continue
        end()
        links = 0
        if found[1]:
            around.close(tag)
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and around.innermost() == tag:
                around.close(tag)
            around.open(tag, re.findall(r"[a-z]+", " ".join("".join(m) for m in NAMES.findall(found[3])).lower()))
    end()
    return out


def vectors(found: list[tuple[str, tuple[np.ndarray, bool], float]]) -> np.ndarray:
    """One row of ``SIZE`` numbers per block.  All its words count, each by
    its share of the block."""
    out = np.zeros((len(found), SIZE), np.float32)
    for row, (text, (path, heading), link) in zip(out, found):
        row[:PATH_SIZE] = path
        words = text.split()
        weight = 1.0 / max(len(words), 3)
        for word in words:
            i, sign = _slot("w", word.lower().strip(".,:;!?()"), WORD_SIZE)
            row[PATH_SIZE + i] += sign * weight
        row[-COUNTS:] = (np.log1p(len(words)) / 3, link, text[-1:] in ".!?", heading, text[:1] in "©®", 1.0)
    return out


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, hidden: int = 20, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {}
        for way in "fb":
            self.p["W" + way] = rng.normal(0, 0.15, (SIZE + hidden, 4 * hidden)).astype(np.float32)
            self.p["b" + way] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)
        self.p["o"] = rng.normal(0, 0.2, 2 * hidden + SIZE).astype(np.float32)
        self.p["c"] = np.zeros(1, np.float32)

    def _read(self, x: np.ndarray, way: str, training: bool) -> tuple[np.ndarray, list]:
        """Hidden states over ``x`` (steps, pages, numbers) and what training's way
        back needs."""
        n, w, b = self.hidden, self.p["W" + way], self.p["b" + way]
        given = x @ w[:SIZE] + b
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.zeros((len(x), x.shape[1], n), np.float32), []
        for t in range(len(x)):
            z = given[t] + h @ w[SIZE:]
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * n], -30, 30)))
            i, f, o, g = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :], np.tanh(z[:, 3 * n :])
            old_h, old_c, c = h, c, f * c + i * g
            th = np.tanh(c)
            h = states[t] = o * th
            if training:
                kept.append((old_h, old_c, i, f, o, g, th))
        return states, kept

    def _back(self, x: np.ndarray, way: str, kept: list, dh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, w = self.hidden, self.p["W" + way]
        dz = np.zeros((len(x), x.shape[1], 4 * n), np.float32)
        dw_h = np.zeros((n, 4 * n), np.float32)
        next_h = next_c = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            old_h, old_c, i, f, o, g, th = kept[t]
            d = dh[t] + next_h
            dc = next_c + d * o * (1 - th * th)
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * old_c * f * (1 - f), d * th * o * (1 - o), dc * i * (1 - g * g)], 1)
            dw_h += old_h.T @ dz[t]
            next_h, next_c = dz[t] @ w[SIZE:].T, dc * f
        return np.concatenate([np.tensordot(x, dz, ((0, 1), (0, 1))), dw_h]), dz.sum((0, 1))

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, the same with each page turned round, and which cells are blocks."""
        sizes = [len(p) for p in pages]
        x = np.zeros((max(sizes), len(pages), SIZE), np.float32)
        back, there = np.zeros_like(x), np.zeros(x.shape[:2], bool)
        for j, page in enumerate(pages):
            x[: len(page), j], back[: len(page), j], there[: len(page), j] = page, page[::-1], True
        return x, back, there

    @staticmethod
    def _turned(states: np.ndarray, there: np.ndarray) -> np.ndarray:
        out = np.zeros_like(states)
        for j, n in enumerate(there.sum(0)):
            out[:n, j] = states[:n, j][::-1]
        return out

    def _forward(self, pages: list[np.ndarray], training: bool = False) -> tuple:
        x, back, there = self._padded(pages)
        (f, kept_f), (b, kept_b) = self._read(x, "f", training), self._read(back, "b", training)
        top = np.concatenate([f, self._turned(b, there), x], 2)
        return x, back, there, kept_f, kept_b, top, 1 / (1 + np.exp(-np.clip(top @ self.p["o"] + self.p["c"], -30, 30)))

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, rate: float = 0.01, seed: int = 5) -> BlockLabeller:
        rng, step = np.random.default_rng(seed), 0
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        by_size = np.argsort([len(p) for p in pages], kind="stable")
        batches = np.array_split(by_size, max(1, len(pages) // 32))
        n = self.hidden
        for epoch in range(epochs):
            for k in rng.permutation(len(batches)):
                step += 1
                x, back, there, kept_f, kept_b, top, y = self._forward([pages[i] for i in batches[k]], training=True)
                wanted = np.zeros_like(y)
                for j, i in enumerate(batches[k]):
                    wanted[: len(labels[i]), j] = labels[i]
                d = ((y - wanted) * there / there.sum()).astype(np.float32)
                dtop = d[..., None] * self.p["o"]
                grads = {"o": np.tensordot(d, top, ((0, 1), (0, 1))), "c": d.sum(keepdims=True)[0]}
                grads["Wf"], grads["bf"] = self._back(x, "f", kept_f, dtop[..., :n])
                grads["Wb"], grads["bb"] = self._back(back, "b", kept_b, self._turned(dtop[..., n : 2 * n], there))
                for name, g in grads.items():
                    m, v = moments[name]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.p[name] = (self.p[name] - rate * (1 - 0.9 * epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray], cells: int = 20_000) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if len(pages[i])]
        while order:
            take = max(1, cells // len(pages[order[-1]]))
            group, order = order[-take:], order[:-take]
            y = self._forward([pages[i] for i in group])[-1]
            for j, i in enumerate(group):
                out[i] = y[: len(pages[i]), j] >= 0.5
        return out


def layout_pages(count: int, seed: int = 11) -> Iterator[tuple[str, list[str]]]:
    """Made-up pages in common layouts, each with the texts of its article
    blocks.  Words are invented, apart from those that menus, notices and
    forms usually show."""
    rng = random.Random(seed)
    syllables = "an ba che do er fi ga ho in ka lo mi na or pe qui ra st tu ver wen za é ü ó".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    line = lambda lo, hi: " ".join(word() for _ in range(rng.randint(lo, hi))).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])
    pick = rng.choice
    notice = {
        "nav": ["Home", "About", "Contact", "Products", "News", "Blog", "Login", "Search", "Menu"],
        "foot": ["© 2024 All rights reserved.", "Privacy policy", "Terms of use", "Copyright", "Imprint", "Contact us"],
        "cookie": ["We use cookies to improve your experience.", "Accept all cookies", "This site uses cookies.", "Accept"],
        "form": ["Subscribe to our newsletter", "Your email", "Sign up", "Send", "Name", "Search"],
        "side": ["Related articles", "Most read", "Popular posts", "Tags", "Categories", "Share this", "Follow us"],
        "talk": ["Comments", "Leave a reply", "Reply", "3 comments", "Log in to comment"],
    }

    def said(kind: str) -> str:
        return pick(notice[kind]) if rng.random() < 0.4 else line(1, 14)

    def box(tag: str, names: list[str], inner: str) -> str:
        name = pick(names)
        attribute = f' {pick(["class", "id"])}="{name}{pick(["", "", "-box", "-wrap", " block", "-1"])}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def menu() -> str:
        items = [said("nav").rstrip(".") for _ in range(rng.randint(2, 9))]
        inner = "<ul>" + "".join(f'<li><a href="/{i}">{x}</a></li>' for i, x in enumerate(items)) + "</ul>" if rng.random() < 0.8 else " ".join(f'<a href="#">{x}</a>' for x in items)
        return box(*pick([("nav", ["", "", "main-nav", "menu"]), ("div", ["menu", "nav", "navbar", "navigation", "breadcrumb"]), ("ul", ["menu", "nav"])]), inner)

    def noise(where: str) -> str:
        body = lambda kind, lo, hi: "".join(f"<{t}>{said(kind)}</{t}>" for t in [pick(["p", "div", "span", "li", "h3"]) for _ in range(rng.randint(lo, hi))])
        advert = box("div", ["ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo"], pick([line(2, 40), f"<p>{line(2, 40)}</p>", f'<a href="x">{line(2, 9)}</a>']))
        cookie = box(pick(["div", "section", "aside"]), ["cookie", "cookie-notice", "notice", "consent", "alert", "popup"], body("cookie", 1, 2))
        form = f'<form action="/s"><label>{said("form")}</label><input name="q"><button>{said("form")}</button></form>'
        share = box("div", ["share", "social", "related", "tags", "newsletter", "subscribe", "author-bio"], body("side", 1, 4))
        side = box(*pick([("aside", ["", "sidebar"]), ("div", ["sidebar", "side", "widget", "related"])]), pick([menu(), body("side", 2, 6), f"<h3>{said('side')}</h3><p>{line(5, 40)}</p>", advert]))
        talk = lambda: "".join(box(pick(["div", "li", "article"]), ["comment", "reply", "comment-body"], f"<p>{line(2, 40)}</p>") for _ in range(rng.randint(1, 5)))
        comments = box(pick(["div", "section", "ol"]), ["comments", "comment-list", "discussion", "disqus", "responses"], f"<h3>{said('talk')}</h3>{talk()}")
        header = box("header", ["", "site-header", "top"], pick([f"<p>{line(1, 6)}</p>", f"<h1>{line(1, 4)}</h1>" + menu(), f'<a href="/">{line(1, 3)}</a>']))
        text = f"{pick(['&copy;', '© 2023', 'Copyright', ''])} {line(1, 4)} &middot; {line(2, 25)}"
        footer = box(*pick([("footer", ["", "", "site-footer"]), ("div", ["footer", "bottom", "legal"])]), pick([text, f"<p>{text}</p>", body("foot", 1, 4), menu()]))
        return {"top": lambda: pick([menu(), menu(), header, advert, advert, cookie, form, side]), "in": lambda: pick([advert, share, form]), "low": lambda: pick([comments, comments, share, side, advert, form, cookie]), "end": lambda: footer}[where]()

    for _ in range(count):
        article: list[str] = []

        def own(lo: int, hi: int) -> str:
            article.append(line(lo, hi))
            return article[-1]

        parts = [f"<h1>{own(1, 12)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 9, 14])):
            kind = rng.random()
            if kind < 0.62:
                text = own(1, 70)
                parts.append(pick([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<p>{text}", f'<p><a href="/x">{text}</a></p>' if len(text) < 30 else f"<p><em>{text}</em></p>"]))
            elif kind < 0.72:
                parts.append(f"<h{(n := rng.randint(2, 4))}>{own(1, 8)}</h{n}>")
            elif kind < 0.80:
                parts.append("<ul>" + "".join(f"<li>{own(1, 20)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.85:
                parts.append(f"<blockquote><p>{own(3, 30)}</p></blockquote>")
            elif kind < 0.88:
                parts.append("<table><tr>" + "".join(f"<td>{own(1, 5)}</td>" for _ in range(3)) + "</tr></table>")
            elif kind < 0.94:
                parts.append(f"<div>{own(3, 50)}</div>")
            else:
                parts.append(noise("in"))
        if not article:
            parts = [f"<p>{own(1, 60)}</p>"]
        main = box(*pick([("article", ["", "", "post", "entry"]), ("article", [""]), ("main", ["", "content"]), ("div", ["content", "article", "post", "entry-content", "main", "story", "text", "article-body"]), ("section", ["content", "article", "post"])]), "".join(parts))
        if rng.random() < 0.3:
            main = box(pick(["div", "main"]), ["", "container", "wrapper", "page", "content"], main + (noise("low") if rng.random() < 0.4 else ""))
        top, low = "".join(noise("top") for _ in range(rng.randint(0, 3))), "".join(noise("low") for _ in range(rng.choice([0, 0, 1, 2])))
        end = noise("end") if rng.random() < 0.85 else ""
        yield f"<!DOCTYPE html><html><head><title>{line(2, 6)}</title></head><body>{top}{main}{low}{end}</body></html>", article


@lru_cache(maxsize=1)
def default_labeller(count: int = 2400) -> BlockLabeller:
    """A labeller trained on ``count`` pages of :func:`layout_pages`; the same
    in every run, so one per process is enough."""
    pages, labels = [], []
    for page, article in layout_pages(count):
        found, texts, at, own = blocks(page), [" ".join(html.unescape(a).split()) for a in article], 0, []
        for text, *_ in found:
            own.append(at < len(texts) and text == texts[at])
            at += own[-1]
        pages.append(vectors(found))
        labels.append(np.array(own, np.float32))
    return BlockLabeller().train(pages, labels)


def extract_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the article text of each whole page in ``text_col``, one
    line per block; empty for a null or empty page and for a page without an
    article.  Pages may be of any length and markup; repeated rows are judged each.
    A column named ``text_col`` is replaced."""
    shared = prepare_workers(pages.sparkSession).sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [blocks(page) for page in batch]
            own = shared.value.label([vectors(f) for f in found])
            yield pd.Series(["\n".join(text for (text, *_), keep in zip(f, o) if keep) for f, o in zip(found, own)], dtype=object)

    return pages.withColumn(text_col, main_text(F.col(html_col)))
