"""URL filter rules as globs, all matched at once by a bit-parallel automaton.

A bit stands for a place in a pattern: how much of it has matched.  The patterns of all rules
lie one after another in as many 64-bit words as they need.  Reading a character shifts every
bit to the next place, keeps those whose pattern has that character there, and keeps bits that
stand at a wildcard which accepts it.  A batch of URLs is read side by side, one character of
each at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str  # "allow" or "block"
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """Over ``.host/path``: ``*`` is any run without a slash, ``**`` any run."""
        return f"*.{self.host}{self.path}**"


class GlobSet:
    def __init__(self, globs: tuple[str, ...]):
        places = sum(len(glob.replace("*", "").encode()) + 1 for glob in globs)
        self.words = -(-places // 64)
        self.step = np.zeros((256, self.words), np.uint64)  # places that a byte leads into
        self.stay = np.zeros((256, self.words), np.uint64)  # places at a wildcard that accepts it
        self.first = np.zeros(self.words, np.uint64)
        self.last = np.zeros(len(globs), int)
        place = 0
        for number, glob in enumerate(globs):
            self.first[place // 64] |= self.bit(place)
            rest = glob.encode()
            while rest:
                if rest.startswith(b"*"):
                    accepted = [b for b in range(256) if rest.startswith(b"**") or b != ord("/")]
                    self.stay[accepted, place // 64] |= self.bit(place)
                    rest = rest.lstrip(b"*")
                else:
                    place += 1
                    self.step[rest[0], place // 64] |= self.bit(place)
                    rest = rest[1:]
            self.last[number] = place
            place += 1

    @staticmethod
    def bit(place: int) -> np.uint64:
        return np.uint64(1 << place % 64)

    def match(self, texts: pa.StringArray) -> np.ndarray:
        """For each text (not null) and glob, whether the glob fits the whole text."""
        texts = texts.cast(pa.large_string())
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")  # texts still being read come first
        starts, ends = starts[:-1][order], np.sort(lengths)
        places = np.tile(self.first, (len(texts), 1))
        for at in range(lengths.max(initial=0)):
            reading = len(ends) - np.searchsorted(ends, at, side="right")
            now, byte = places[:reading], data[starts[:reading] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            places[:reading] = moved & self.step[byte] | now & self.stay[byte]
        found = np.empty((len(texts), len(self.last)), bool)
        found[order] = places[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1) != 0
        return found


@lru_cache(maxsize=4)
def glob_set(globs: tuple[str, ...]) -> GlobSet:
    return GlobSet(globs)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null URL or one without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Index of the longest rule that fits, the first among equals; null if none does."""
    ranked = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    globs = tuple(rules[i].glob for i in ranked)

    @F.arrow_udf("int")
    def best(urls: pa.Array) -> pa.Array:
        found = glob_set(globs).match(urls)
        return pa.array(np.array(ranked, np.int32)[found.argmax(axis=1)], mask=~found.any(axis=1))

    return best(F.concat(F.lit("."), host, path))
