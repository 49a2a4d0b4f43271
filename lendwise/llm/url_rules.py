"""URL filter rules matched together by one bit-parallel automaton.

A rule names a host and the start of a path.  It becomes the wildcard pattern
``*.host/path*`` over the canonical URL ``.host/path``.  All patterns are laid
out side by side in the bits of a few 64-bit words; reading a character shifts
every pattern one position at once and masks out those it doesn't fit.  The
URLs of a batch advance together, one array step per character position.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64


class Rule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Automaton:
    """Masks of all rules.  Bit i is set once the first i + 1 characters of a pattern were read."""

    def __init__(self, rules: list[Rule]):
        patterns = [f".{rule.host}{rule.path}".encode() for rule in rules]
        size = -(-(sum(map(len, patterns)) or 1) // WORD)
        self.accepts = np.zeros((256, size), np.uint64)
        self.first, self.last = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.ends, bit = [], 0
        for pattern in patterns:
            for place, byte in enumerate(pattern):
                word, one = bit // WORD, np.uint64(1 << bit % WORD)
                self.accepts[byte, word] |= one
                if place == 0:
                    self.first[word] |= one
                if place == len(pattern) - 1:
                    self.last[word] |= one
                    self.ends.append((word, one))
                bit += 1

    def step(self, state: np.ndarray, byte: np.ndarray, in_host: np.ndarray) -> np.ndarray:
        """Read one character per URL.  A pattern starts only inside the host."""
        shifted = state << np.uint64(1)
        shifted[:, 1:] |= state[:, :-1] >> np.uint64(WORD - 1)
        shifted &= ~self.first
        return (shifted | np.where(in_host[:, None], self.first, np.uint64(0))) & self.accepts[byte]

    def matches(self, urls: list[tuple[bytes, int]]) -> np.ndarray:
        """For each (canonical URL, length of its host part), which rules fit it."""
        order = sorted(range(len(urls)), key=lambda i: -len(urls[i][0]))
        lengths = np.array([len(urls[i][0]) for i in order], np.int64)
        hosts = np.array([urls[i][1] for i in order], np.int64)
        text = np.frombuffer(b"".join(urls[i][0] for i in order) or b"\0", np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.zeros((len(urls), len(self.first)), np.uint64)
        reached = np.zeros_like(state)
        for place in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -place, "left"))  # the others have ended
            state[:live] = self.step(state[:live], text[starts[:live] + place], place < hosts[:live])
            reached[:live] |= state[:live] & self.last
            if place >= hosts[:live].max() and not state[:live].any():
                break
        found = np.zeros((len(urls), len(self.ends)), bool)
        for rule, (word, one) in enumerate(self.ends):
            found[order, rule] = (reached[:, word] & one) != 0
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge(rules: list[Rule], host: Column, path: Column, default: str = "allow") -> Column:
    """Struct of ``rule`` and ``verdict``: the longest fitting rule's, else null and ``default``."""
    automaton = Automaton(rules)
    ranked = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    names = np.array([rules[i].name for i in ranked] + [None], object)
    verdicts = np.array([rules[i].verdict for i in ranked] + [default], object)

    @F.arrow_udf("rule string, verdict string")
    def verdict(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = [(b"." + h.encode() + p.encode(), 1 + len(h.encode()))
                for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        found = automaton.matches(urls)[:, ranked]
        best = np.where(found.any(axis=1), found.argmax(axis=1) if len(rules) else 0, len(rules))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(verdicts[best], pa.string())],
                                          names=["rule", "verdict"])

    return verdict(F.coalesce(host, F.lit("")), F.coalesce(path, F.lit("")))
