"""Token ids of whole texts with a public word-level BPE vocabulary."""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from venuelens.llm.words import WordCache

#: How the vocabulary cuts text into words before it merges characters.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters that end a word in Python but not in the vocabulary's own rule, or whose lower case depends on what follows, and the start of special tokens.
UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")


def _words(chunk: str) -> list[str]:
    """The words of a text without white space; plain words, alone or before a
    full stop or comma, need no pattern."""
    if chunk.isalpha():
        return [chunk]
    if chunk[-1] in ".," and chunk[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return WORD.findall(chunk)


class WordTokenizer(WordCache):
    """Tokenizes texts whose words repeat: a word is merged once and then
    looked up.  Results equal those of the tokenizer file on the whole text,
    without special tokens added."""

    def __init__(self, path: str, limit: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer, self._limit = Tokenizer.from_file(path), limit
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self._ends[ids]) + 1) * 4
        if len(ends) != len(words):
            self._words.update((w, self._whole(w)) for w in words)
            return
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self._words[word] = data[start:end]
            start = end

    def forget(self) -> None:
        self._chunks.clear()
        self._words.clear()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        self.take_over()
        plain = ["" if any(u in text for u in UNUSUAL) else text for text in texts]
        cut = pc.utf8_split_whitespace(pa.array(plain, pa.string()))
        met = cut.flatten().dictionary_encode()
        data, sizes = self._chunk_ids(met.dictionary.to_pylist())
        # Gather the ids of every word from those of the distinct ones.
        word = met.indices.to_numpy()
        lengths, starts = sizes[word], (np.cumsum(sizes) - sizes)[word]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = data[np.repeat(starts - upto[:-1], lengths) + np.arange(upto[-1])]
        ends = upto[cut.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() if text == given else self._whole(given) for text, given, a, b in zip(plain, texts, ends, ends[1:])]

    def _chunk_ids(self, met: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct texts without white space, and how many each has."""
        chunks = self._chunks
        new = [c for c in met if c not in chunks]
        if new and len(chunks) + len(new) > self._limit:
            self.forget()
            new = met
        if new:
            # Composed first: a letter may be composed only in upper case.
            parts = [_words((c if c.isascii() else unicodedata.normalize("NFC", c)).lower()) if c else [] for c in new]
            unknown = list({w for p in parts for w in p if w not in self._words})
            if unknown:
                self._learn_words(unknown)
            chunks.update((c, b"".join([self._words[w] for w in p])) for c, p in zip(new, parts))
        found = [chunks[c] for c in met]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and process."""
    return WordTokenizer(path)
