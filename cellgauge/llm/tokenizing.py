"""Exact subword encoding of whole texts through a cache of text units.

A unit is a stretch of text the tokenizer always encodes on its own: byte-level BPE
splits a text before a single space that opens a word, so " word" has the same ids
wherever it stands. Texts with longer runs of white space are cut before each run.

Latin text is encoded by tiktoken with the ranks of the same vocabulary file, which gives the
same ids in a fraction of the time. All other text, and what may hold a special string, goes
to the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

_WS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN_WITH_SPACE = re.compile(f"[{_WS}] (?:[{_WS}]|\\Z)")
_UNITS = re.compile(f"[{_WS}]*[^{_WS}]+|[{_WS}]+")
#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose Unicode class is the same in every version of the libraries.
_LATIN = {chr(c) for c in (*b"\t\n\r", *range(0x20, 0x7F), *range(0xA1, 0x250), *range(0x2010, 0x2028))}


def units(text: str) -> list:
    """Keys of a text's units in order: a string stands for itself after a space, a
    one-tuple for its text as it is."""
    if _RUN_WITH_SPACE.search(text):
        return [(u,) for u in _UNITS.findall(text)]
    parts: list = text.split(" ")
    parts[0] = (parts[0],)
    return parts


def unit_text(key) -> str:
    return key[0] if type(key) is tuple else " " + key


class LatinEncoder:
    """Ids of a text of Latin letters, digits, white space and common marks; None for any
    other text, and for one with very long words or gaps, which tiktoken is slow at."""

    def __init__(self, path: str, longest: int = 500):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, special = spec["model"]["vocab"], [t["content"] for t in spec["added_tokens"]]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {path} do not follow its merges")
        # Printable bytes stand for themselves in the file, the others for 256 and up in order.
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - shown))}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self._encode = tiktoken.Encoding("texts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        allowed = sorted(_LATIN - {s[0] for s in special})
        self._other, self._longest = re.compile(f"[^{re.escape(''.join(allowed))}]").search, longest

    def __call__(self, text: str) -> list[int] | None:
        if self._other(text):
            return None
        if len(text) > self._longest:
            words = list(map(len, text.split()))
            if max(words, default=0) > self._longest or len(text) - sum(words) > len(words) + self._longest:
                return None
        return self._encode(text)


class UnitCache:
    """Values derived from the ids of units: a fixed first tier, then a bounded cache
    that starts again from the first tier when it is full."""

    def __init__(self, path: str, value: Callable[[list[int]], object], first: dict | None = None, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self.latin = Tokenizer.from_file(path), LatinEncoder(path)
        self._value, self._first, self._limit = value, first or {}, limit
        self.values = dict(self._first)

    def load(self, lists: Iterable[list]) -> Callable:
        """Encode what ``lists`` of keys hold beyond the cache; returns the lookup."""
        wanted = set().union(*lists).difference(self.values)
        if len(self.values) + len(wanted) > self._limit:
            self.values = dict(self._first)
            wanted = set().union(*lists).difference(self.values)
        others = []
        for key in wanted:
            if (ids := self.latin(unit_text(key))) is None:
                others.append(key)
            else:
                self.values[key] = self._value(ids)
        encoded = self._tokenizer.encode_batch([unit_text(k) for k in others], add_special_tokens=False)
        self.values.update((k, self._value(e.ids)) for k, e in zip(others, encoded))
        return self.values.__getitem__


_CACHES: dict = {}


def worker_cache(name: str, make: Callable[[], UnitCache]) -> UnitCache:
    """One cache per Python worker and name, kept from task to task."""
    if name not in _CACHES:
        _CACHES.clear()
        _CACHES[name] = make()
    return _CACHES[name]
