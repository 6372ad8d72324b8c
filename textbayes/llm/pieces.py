"""The vocabulary of a SentencePiece BPE model, and encoding and decoding with it.

BPE merges the best-scored neighbours first, the leftmost among equals.  Two pieces can
stand side by side in its result exactly if merging their joined text yields the same two
pieces, so the encoding is the one path through the lattice of pieces whose neighbours all
fit.  A Viterbi pass keeps the piece that ends the surviving path at every boundary; it looks
back no further than the longest piece and hands out ids as soon as the paths of all
boundaries in that window run through a common one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Latest results that a memo keeps at least, and half of those it keeps at most.
MEMO_SIZE = 1 << 18


def read_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a model file, read once by the program that submits the job.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Memo(dict):
    """Results of ``compute`` by argument.

    When full, its entries step back, and those not asked for until it is full again are dropped.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, key):
        if len(self) >= MEMO_SIZE:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


class PieceTable:
    """Pieces with their ids, and the rule for pieces that may be neighbours."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [source.id_to_piece(i) for i in range(source.vocab_size())]
        self.first_byte = self.texts.index("<0x00>")
        special = {i for i in range(len(self.texts)) if source.is_byte(i) or source.is_control(i) or source.is_unknown(i)}
        self.ids = {text: i for i, text in enumerate(self.texts) if i not in special}
        self.longest = max(map(len, self.ids))
        self.endings: dict = {}  # pieces read backwards, a dictionary per character; ids stand under None
        for text, i in self.ids.items():
            node = self.endings
            for char in reversed(text):
                node = node.setdefault(char, {})
            node[None] = i
        self.silent = {i for i in special if not source.is_byte(i)}
        # No piece may lie across a line end or go on past a space: texts are read in stretches
        # that begin there, and each is encoded on its own.
        if any("\n" in text or SPACE in text.lstrip(SPACE) for text in self.ids):
            raise ValueError("pieces that hold a line end or go on past a space are not supported")
        self.stretches = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*").findall
        # By left id * vocabulary size + right id, where a control piece on the left stands for none.
        # A short text is merged on its own: the line end keeps it apart from the space in front.
        self.nothing = min(self.silent)
        self.size = len(self.texts)
        self.fits = Memo(lambda pair: self.stay_apart(source, *divmod(pair, self.size)))

    def stay_apart(self, source: sentencepiece.SentencePieceProcessor, left: int, right: int) -> bool:
        pair = [right] if left == self.nothing else [left, right]
        return source.encode("\n" + "".join(self.texts[i] for i in pair))[2:] == pair

    def split(self, text: str) -> list[str]:
        """The stretches of a text, which gets a space of its own in front."""
        return self.stretches(SPACE + text.replace(" ", SPACE)) if text else []

    def ids_of(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [self.first_byte + b for b in piece.encode()] if found is None else [found]


def viterbi(table: PieceTable, text: str) -> Iterator[int]:
    """Ids of one stretch, handed out while it is read.

    A character outside the vocabulary merges with nothing, so that a path through it is
    like one that begins anew.
    """
    fits, vocabulary, longest, size = table.fits, table.size, table.longest, len(text)
    before = [table.nothing]  # for each boundary, the piece that ends there on its surviving path
    begins = [0]  # and the boundary where that piece begins
    done = 0
    for end, char in enumerate(text, 1):
        last, begin, start = table.nothing, end - 1, end - 1
        node = table.endings.get(char)
        while node is not None:
            if None in node and fits[before[start] * vocabulary + node[None]]:
                last, begin = node[None], start
                break
            if start == done:
                break
            start -= 1
            node = node.get(text[start])
        before.append(last)
        begins.append(begin)
        if (end - done) % (4 * longest) == 0 and end < size:
            paths = (path_back(begins, done, at) for at in range(end - longest + 1, end + 1))
            shared = max(set.intersection(*map(set, paths)), default=done)
            yield from ids_on_path(table, text, before, begins, done, shared)
            done = shared
    yield from ids_on_path(table, text, before, begins, done, size)


def path_back(begins: list[int], done: int, at: int) -> list[int]:
    """The boundaries of a surviving path, from its end to the last one handed out."""
    path = []
    while at > done:
        path.append(at)
        at = begins[at]
    return path


def ids_on_path(table: PieceTable, text: str, before: list[int], begins: list[int], done: int, end: int) -> Iterator[int]:
    """Ids of the pieces between two boundaries; an unknown character gives those of its bytes."""
    for at in reversed(path_back(begins, done, end)):
        if before[at] == table.nothing:
            yield from table.ids_of(text[at - 1])
        else:
            yield before[at]


class PieceCoder:
    def __init__(self, model: bytes):
        self.table = PieceTable(model)
        self.stretch_ids = Memo(lambda stretch: tuple(viterbi(self.table, stretch)))
        table = self.table
        byte_ids = range(table.first_byte, table.first_byte + 256)
        self.bytes_of = [
            bytes([i - table.first_byte]) if i in byte_ids else b"" if i in table.silent else text.replace(SPACE, " ").encode()
            for i, text in enumerate(table.texts)
        ]

    def encode(self, text: str) -> list[int]:
        found: list[int] = []
        for stretch in self.table.split(text):
            found += self.stretch_ids[stretch]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text, without the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One per worker process, with all it has learnt from earlier batches."""
    return PieceCoder(model)


def id_lists(lists: Iterable[list[int]]) -> pa.ListArray:
    """An Arrow array of id lists, of which only one at a time is held as Python numbers."""
    ids, ends = array("i"), [0]
    for one in lists:
        ids.extend(one)
        ends.append(len(ids))
    values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def encode_text(text: Column, model: bytes) -> Column:
    """Piece ids of a text, without begin or end marks; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encode_one = coder(model).encode
        return id_lists(encode_one(one.as_py() or "") for one in texts)

    # Else Spark would encode again for every use of the column.
    return encode.asNondeterministic()(text)


def encode_and_restore(text: Column, model: bytes) -> Column:
    """A struct of a text's ``piece_ids`` and whether they decode to it again (``restored``).

    A null text counts as empty.  Both ways run in one pass, so that ids travel only once.
    """

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encode(texts: pa.Array) -> pa.Array:
        both_ways, restored = coder(model), []

        def checked_ids() -> Iterator[list[int]]:
            for one in texts:
                text = one.as_py() or ""
                ids = both_ways.encode(text)
                restored.append(both_ways.decode(ids) == text.replace(SPACE, " "))
                yield ids

        return pa.StructArray.from_arrays([id_lists(checked_ids()), pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of piece ids; a null list gives null.

    A text comes back as it was, but for U+2581, which the model does not tell from a space.
    """

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        decode_one = coder(model).decode
        return pa.array((decode_one(one.values.to_pylist()) if one.is_valid else None for one in lists), pa.string())

    return decode(ids)
