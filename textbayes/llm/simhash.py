"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most four of 64 bits differ in at most two bits of one half.
Every fingerprint is entered, for each half, under the half itself and all halves one bit away,
so two halves at most two bits apart meet under a common value.  Complete distances are then
taken only between fingerprints that met.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.components import components
from textbayes.llm.running import with_values_of_many_groups

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
# Halves are entered with up to one changed bit, which finds distances up to this one.
INDEX_REACH = 5


def fingerprint_of(text: str, shingle_words: int) -> int:
    """A bit is set if it is set in more than half of the hashes of all shingles."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())  # bytes: only A-Z are lower-cased
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits as a long; zero for a null text or one without words."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(text or "", shingle_words) for text in texts.to_pylist()), pa.int64())

    return of_texts(text)


def index_entries(prints: DataFrame) -> DataFrame:
    """``(half, value)`` places at which each fingerprint of ``(node, bits)`` is entered."""
    low, high = F.col("bits").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("bits", 32)
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(32)))
    # The half's number takes a bit above its 32.
    places = F.concat(
        F.transform(flips, lambda flip: low.bitwiseXOR(flip)), F.transform(flips, lambda flip: high.bitwiseXOR(flip) + (1 << 32))
    )
    return prints.select(F.explode(places).alias("place"), "node", "bits")


def links_at_places(batches: Iterable[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between near fingerprints of rows sorted by place; places may run over batches."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        rows = [column.to_numpy() for column in batch.columns]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        held = [column[cut:] for column in rows]
        yield spanning_links(*(column[:cut] for column in rows), most_bits)
    if held is not None:
        yield spanning_links(*held, most_bits)


def spanning_links(place: np.ndarray, node: np.ndarray, bits: np.ndarray, most_bits: int) -> pa.RecordBatch:
    """Compare all fingerprints that share a place, but return only links that join two groups
    not linked yet: they connect what all near pairs would connect."""
    group = np.arange(len(place))

    def root(at: int) -> int:
        while group[at] != at:
            group[at] = at = group[group[at]]
        return at

    links = []
    bits = bits.view(np.uint64)
    first, step = np.arange(len(place)), 1
    while len(first := first[first + step < len(place)]) and len(first := first[place[first] == place[first + step]]):
        near = first[np.bitwise_count(bits[first] ^ bits[first + step]) <= most_bits]
        for a in near[group[near] != group[near + step]].tolist():
            one, other = root(a), root(a + step)
            if one != other:
                group[max(one, other)] = min(one, other)
                links.append((a, a + step))
        group = group[group]
        step += 1
    pairs = np.array(links, int).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])


def near_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, bits)``: the smallest id reachable over links between
    fingerprints that differ in at most ``most_bits`` bits, the document's own included.

    Copies share a fingerprint and are compared once.  ``prints`` is read several times.  A null
    id links nothing: its row has the group of those with the same fingerprint, or null.
    """
    if most_bits > INDEX_REACH:
        raise ValueError(f"the index finds distances up to {INDEX_REACH} bits")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    entries = index_entries(distinct.filter("node is not null")).repartition("place").sortWithinPartitions("place")
    links = entries.mapInArrow(lambda batches: links_at_places(batches, most_bits), "a long, b long")
    groups = distinct.join(components(links), "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return with_values_of_many_groups(prints, groups, "bits", "doc_id")
