"""Token counts of whole texts by a tokenizer compiled to a finite-state transducer.

A state holds all that later characters can depend on: every boundary at which a piece still
being read may have begun, the piece before that boundary, and how many tokens lie between it
and the present place.  A transition reads one character and carries the change of the token
count.  States are compiled when a text first reaches them.

A chunk of text maps the state before it to the state behind it and the tokens added.  At the
start of a stretch (a run of spaces or a line end, with what follows) every state goes on alike,
so a chunk's map is a head still to be read from the state before it, a count, and a fixed state
behind it.  Such maps compose in any grouping: many tasks compute those of a long text's chunks, and
putting them together in order gives its count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.pieces import SPACE, Memo, PieceTable

CHUNK_CHARS = 1 << 16
MOST_STATES = 1 << 18


class ChunkMap(NamedTuple):
    head: str
    tokens: int
    behind: dict | None  # None: the whole chunk is head


class TokenCounter:
    def __init__(self, model: bytes):
        self.table = PieceTable(model)
        self.prefixes = {text[:n] for text in self.table.ids for n in range(1, len(text))}
        self.states: dict[tuple, dict] = {}
        self.start: dict = {}
        self.restart()
        self.stretch_tokens = Memo(lambda stretch: self.run(self.start, stretch)[1])
        self.head = re.compile(f"{SPACE}*[^{SPACE}\n]*")

    def restart(self) -> None:
        """Forget the compiled states; they are compiled again when needed."""
        self.states.clear()
        self.start = self.edges_of((("", self.table.nothing, 0),))

    def compile(self, state: tuple, char: str) -> tuple[dict, int]:
        """The transition of a state for a character: the next state's edges and the tokens added."""
        still_open, last, added = [], self.table.nothing, len(self.table.ids_of(char))
        for begun, before, tokens in state:
            piece = begun + char
            found = self.table.ids.get(piece)
            if found is not None and self.table.fits[before * self.table.size + found]:
                last, added = found, tokens + 1
            if piece in self.prefixes:
                still_open.append((piece, before, tokens))
        after = (*((piece, before, tokens - added) for piece, before, tokens in still_open), ("", last, 0))
        return self.edges_of(after), added

    def edges_of(self, state: tuple) -> dict:
        """Compiled transitions of a state by character; the state itself stands under None."""
        return self.states.setdefault(state, {None: state})

    def run(self, edges: dict, text: str) -> tuple[dict, int]:
        total = 0
        for char in text:
            if char not in edges:
                edges[char] = self.compile(edges[None], char)
            edges, added = edges[char]
            total += added
        return edges, total

    def chunk_map(self, chunk: str) -> ChunkMap:
        head = self.head.match(chunk)[0]
        stretches = self.table.stretches(chunk, len(head))
        if not stretches:
            return ChunkMap(chunk, 0, None)
        behind, tokens = self.run(self.start, stretches.pop())
        return ChunkMap(head, tokens + sum(map(self.stretch_tokens.__getitem__, stretches)), behind)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if left.behind is None:
            return ChunkMap(left.head + right.head, right.tokens, right.behind)
        state, tokens = self.run(left.behind, right.head)
        return ChunkMap(left.head, left.tokens + tokens + right.tokens, right.behind or state)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        if len(self.states) > MOST_STATES:
            self.restart()
        text = SPACE + text.replace(" ", SPACE)  # the model puts a space in front of every text
        chunks = (text[at : at + chunk_chars] for at in range(0, len(text), chunk_chars))
        return self.total(map(self.chunk_map, chunks))

    def total(self, maps: Iterable[ChunkMap]) -> int:
        whole = reduce(self.compose, maps)
        return self.run(self.start, whole.head)[1] + whole.tokens


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """One per worker process, with the states compiled for earlier batches."""
    return TokenCounter(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """Tokens of a text under a SentencePiece BPE model, without begin or end marks.

    A null or empty text has none.  Strings of special tokens count as ordinary text.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        count_one = counter(model).count
        return pa.array((count_one(x or "") for x in texts.to_pylist()), pa.int64())

    return count(text)


def with_token_counts(rows: DataFrame, text: str, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``rows`` with ``n_tokens`` instead of the text, counted as by ``count_tokens``.

    Texts of more than ``chunk_chars`` characters are cut, and their chunks dealt over all tasks.
    ``rows`` is read twice.
    """
    others = [name for name in rows.columns if name != text]
    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk_chars

    @F.arrow_udf("head string, tokens long, behind string")
    def map_of(chunks: pa.Array, numbers: pa.Array) -> pa.Array:
        found = []
        for chunk, number in zip(chunks.to_pylist(), numbers.to_pylist()):
            one = counter(model)
            if len(one.states) > MOST_STATES:
                one.restart()
            head, tokens, behind = one.chunk_map(SPACE * (number == 0) + chunk.replace(" ", SPACE))
            found.append({"head": head, "tokens": tokens, "behind": behind and json.dumps(behind[None])})
        return pa.array(found, pa.struct([("head", pa.string()), ("tokens", pa.int64()), ("behind", pa.string())]))

    @F.arrow_udf("long")
    def total(texts: pa.Array) -> pa.Array:
        one = counter(model)

        def read(chunk: dict) -> ChunkMap:
            behind = chunk["behind"] and one.edges_of(tuple(map(tuple, json.loads(chunk["behind"]))))
            return ChunkMap(chunk["head"], chunk["tokens"], behind)

        return pa.array((one.total(map(read, chunks)) for chunks in texts.to_pylist()), pa.int64())

    # Possessive, as a greedy repeat recurses where characters differ in width.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}+"), F.lit(0))
    cut = rows.filter(is_long).withColumn("_row", F.monotonically_increasing_id()).select("_row", *others, F.posexplode(chunks).alias("_number", "_chunk"))
    maps = cut.repartition("_row", "_number").select("_row", "_number", *others, map_of("_chunk", "_number").alias("_map"))
    in_order = F.sort_array(F.collect_list(F.struct("_number", "_map.head", "_map.tokens", "_map.behind")))
    long_rows = maps.groupBy("_row", *others).agg(in_order.alias("_maps")).select(*others, total("_maps").alias("n_tokens"))
    return rows.filter(~is_long).select(*others, count_tokens(F.col(text), model).alias("n_tokens")).unionByName(long_rows)
