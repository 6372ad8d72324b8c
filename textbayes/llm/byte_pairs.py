"""Encode and decode with a byte-level BPE tokenizer file.

A text is split into words by the tokenizer's pattern, and BPE merges bytes inside each word.  Two
neighbouring bytes that are side by side in no token of the vocabulary are never merged: between
them a cut is certain.  So a word falls into fragments that are encoded independently, and their
ids are those of the word, one after another.  Long words, as whole lines of a script without
spaces, thus cost no more than their fragments.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from textbayes.llm.pieces import Memo, id_lists

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_TEXT = itemgetter(0)
# Words whose ids are put together at a time.
AT_ONCE = 4096


class ShortMemo(Memo):
    """Remembers no results of long arguments, so that its size in bytes is bounded too."""

    longest = 64

    def __missing__(self, key: str | bytes) -> bytes:
        return super().__missing__(key) if len(key) <= self.longest else self.compute(key)


def byte_of_char() -> dict[str, int]:
    """Tokenizer files write a byte as the character of that code if it is printable, and the others
    as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteCoder:
    """Vocabulary and merges of a tokenizer file."""

    def __init__(self, model: bytes):
        read = json.loads(model)
        bytes_of = byte_of_char()
        vocabulary = read["model"]["vocab"]
        self.token_bytes = {i: bytes(map(bytes_of.__getitem__, token)) for token, i in vocabulary.items()}
        merges = (pair if isinstance(pair, list) else pair.split(" ") for pair in read["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.first_ids = [vocabulary[char] for _, char in sorted((byte, char) for char, byte in bytes_of.items())]
        self.inside = {pair for token in self.token_bytes.values() for pair in zip(token, token[1:])}
        self.special = {token["content"]: token["id"] for token in read.get("added_tokens", [])}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        self.sections = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)").split
        self.word_ids, self.fragment_ids = ShortMemo(self.encode_word), ShortMemo(self.merge)

    def encode(self, text: str, special: bool = True) -> array:
        """Ids of a text.  With ``special``, strings of special tokens in it give those tokens."""
        ids = array("i")
        marks = regex.findall("|".join(map(regex.escape, self.special)), text) if special and self.special else []
        for i, section in enumerate(self.sections(text) if marks else [text]):
            if i:
                ids.append(self.special[marks[i - 1]])
            words = map(WORD_TEXT, WORDS.finditer(section))
            while found := b"".join(map(self.word_ids.__getitem__, islice(words, AT_ONCE))):
                ids.frombytes(found)
        return ids

    def fragments(self, word: bytes) -> Iterator[bytes]:
        start = 0
        for at, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in self.inside:
                yield word[start:at]
                start = at
        yield word[start:]

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self.fragment_ids.__getitem__, self.fragments(word.encode())))

    def merge(self, fragment: bytes) -> bytes:
        """BPE: the neighbours that come first in the list of merges are joined first, the leftmost among equals."""
        ids = [self.first_ids[byte] for byte in fragment]
        if len(ids) > ShortMemo.longest:
            return self.merge_long(ids)
        merges, last = self.merges, (len(self.merges), 0)
        found = [merges.get(pair, last) for pair in zip(ids, ids[1:])]
        while found and (first := min(found)) != last:
            at = found.index(first)
            ids[at : at + 2] = first[1:]
            del found[at]
            if at:
                found[at - 1] = merges.get((ids[at - 1], ids[at]), last)
            if at < len(found):
                found[at] = merges.get((ids[at], ids[at + 1]), last)
        return array("i", ids).tobytes()

    def merge_long(self, ids: list[int]) -> bytes:
        """The same with a heap of neighbours, so that time grows with the length and not its square."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*found, at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if (found := self.merges.get(pair))]
        heapify(heap)
        while heap:
            _, merged, at, pair = heappop(heap)
            right = after[at]
            if right == len(ids) or (ids[at], ids[right]) != pair:
                continue  # one of the two has been merged otherwise
            ids[at], ids[right] = merged, -1
            after[at] = right = after[right]
            if right < len(ids):
                before[right] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids):
                    pair = (ids[left], ids[after[left]])
                    if found := self.merges.get(pair):
                        heappush(heap, (*found, left, pair))
        return array("i", (i for i in ids if i >= 0)).tobytes()

    def decode(self, ids: array) -> str:
        """The text of some ids; bytes that are no text become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_coder(model: bytes) -> ByteCoder:
    """One per worker process, with all it has learnt from earlier batches."""
    return ByteCoder(model)


def encode_text(text: Column, model: bytes) -> Column:
    """Token ids of a text as ``array<int>``; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(byte_coder(model).encode(one.as_py() or "") for one in texts)

    return encode.asNondeterministic()(text)  # else Spark would encode again for every use of the column


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of token ids; a null list gives null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        decode_one = byte_coder(model).decode
        return pa.array((decode_one(one.values.to_pylist()) if one.is_valid else None for one in lists), pa.string())

    return decode(ids)
