"""Align the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes.  One pointer runs over the tokens of each side: where they
stand on two tokens that overlap there is a link, and the side whose token ends first moves on.
Where both end together there is a cut, and the tokens between two cuts are a group.  The pointers
of many texts move in lockstep, as one vector, from which finished texts are taken out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from textbayes.llm.byte_pairs import WORDS, ByteCoder
from textbayes.llm.pieces import SPACE
from textbayes.session import ensure_checkpoint_dir

# Texts aligned together: up to so many, of about so many characters.
TEXTS, CHARS = 4096, 1 << 21
# A text with more tokens enters as several stretches that begin at common ends.
STRETCH = 2048
# Pairs of ids whose counts every worker holds at most.
KNOWN_PAIRS = 1 << 21

Batches = Iterable[pa.RecordBatch]
NO_IDS = np.zeros(0, np.int64)


class Side:
    """Token ids of some texts, one text after another, and the byte where each token ends."""

    def __init__(self, texts: list[np.ndarray], lengths: np.ndarray):
        self.sizes = np.array([len(ids) for ids in texts], np.int64)
        self.ids = np.concatenate([NO_IDS, *texts])
        self.ends = np.cumsum(lengths[self.ids])
        self.starts = np.cumsum(self.sizes) - self.sizes


def stretches(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pointers start on both sides, and where the one on ``a`` stops."""
    firsts = [(a.starts[a.sizes > 0], b.starts[a.sizes > 0])]
    for text in np.flatnonzero(a.sizes > STRETCH):
        own, other = (slice(x.starts[text], x.starts[text] + x.sizes[text]) for x in (a, b))
        _, on_a, on_b = np.intersect1d(a.ends[own], b.ends[other], assume_unique=True, return_indices=True)
        chosen = np.unique(np.searchsorted(on_a, np.arange(STRETCH, a.sizes[text], STRETCH)))
        chosen = chosen[chosen < len(on_a) - 1]
        firsts.append((own.start + on_a[chosen] + 1, other.start + on_b[chosen] + 1))
    i, j = (np.sort(np.concatenate(x)) for x in zip(*firsts))
    return i, j, np.append(i[1:], len(a.ids))


def align(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of linked tokens on both sides, in order, and of the tokens before each cut.

    The texts must have the same bytes on both sides.
    """
    a_links, b_links, a_cuts = [NO_IDS], [NO_IDS], [NO_IDS]
    i, j, stop = stretches(a, b)
    while len(i):
        a_links.append(i)
        b_links.append(j)
        a_end, b_end = a.ends[i], b.ends[j]
        a_cuts.append(i[a_end == b_end])
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    a_links, b_links, a_cuts = map(np.concatenate, (a_links, b_links, a_cuts))
    order = np.argsort(a_links + b_links)
    a_cuts.sort()
    return a_links[order], b_links[order], a_cuts, np.searchsorted(b.ends, a.ends[a_cuts])


class Tokenizers:
    """A byte-level BPE file (side a) and a SentencePiece model (side b), which puts a space in front."""

    def __init__(self, a_model: bytes, b_model: bytes):
        a_tokens = ByteCoder(a_model)
        ranks = {token: i for i, token in a_tokens.token_bytes.items() if i not in a_tokens.special.values()}
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(pieces)]
        self.a_lengths = np.array([len(a_tokens.token_bytes[i]) for i in range(len(a_tokens.token_bytes))])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        # Every id as text, followed by what stands behind it within a group, and at the end of one.
        self.a_texts, self.b_texts = (
            np.array([f"{i}{mark}" for i in range(len(lengths)) for mark in marks], object)
            for lengths, marks in ((self.a_lengths, ",|"), (self.b_lengths, ",;"))
        )

    def encode(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Both sides of some texts; one whose bytes a tokenizer does not keep has no tokens."""
        a, b = [], []
        for text in texts:
            ids = self.b.encode(text) if text else []
            whole = b"".join(map(self.b_bytes.__getitem__, ids)) == f" {text}".encode()
            a.append(self.a.encode_to_numpy(f" {text}").astype(np.int64) if whole else NO_IDS)
            b.append(np.array(ids, np.int64) if whole else NO_IDS)
        return Side(a, self.a_lengths), Side(b, self.b_lengths)

    def groups(self, a: Side, b: Side, a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[str]:
        """Ids of each text by groups, as ``a1,a2|b1;a3|b2,b3``."""
        order, texts = [], []
        for side, cuts, names in ((a, a_cuts, self.a_texts), (b, b_cuts, self.b_texts)):
            last = np.zeros(len(side.ids), np.int64)
            last[cuts] = 1
            order.append(2 * (np.cumsum(last) - last) + len(order))
            texts.append(names[2 * side.ids + last])
        names = np.concatenate(texts)[np.argsort(np.concatenate(order), kind="stable")]
        ends = np.cumsum(a.sizes + b.sizes)
        return ["".join(names[start:end])[:-1] for start, end in zip(ends - a.sizes - b.sizes, ends)]


def parts(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in lists of a bounded size, and where each begins; a very long text ends its list."""
    found, size = [], 0
    for at, one in enumerate(texts):
        found.append(one.as_py())
        size += len(found[-1] or "")
        if len(found) == TEXTS or size > CHARS or at == len(texts) - 1:
            yield at + 1 - len(found), found
            found, size = [], 0


def aligned_tokens(texts: DataFrame, a_model: bytes, b_model: bytes) -> DataFrame:
    """``key, n_a, n_b, n_groups, groups, links`` for texts given as a key and a text, in this order.

    A group is written as its ids on both sides, ``a1,a2|b1``, and groups are joined by ``;``.  A
    link is the id on side a times 2^32 plus that on side b.  A text that is null or empty, or holds
    U+2581, which side b does not tell from a space, has no tokens.  Keys may be null or repeated.
    """
    names = ["key", "n_a", "n_b", "n_groups", "groups", "links"]

    def of_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(a_model, b_model)
        for batch in batches:
            for at, part in parts(batch.column(1)):
                a, b = tokenizers.encode(part)
                a_links, b_links, a_cuts, b_cuts = align(a, b)
                starts = np.append(a.starts, len(a.ids))
                links = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(a_links, starts), pa.int32()), pa.array(a.ids[a_links] << 32 | b.ids[b_links])
                )
                columns = [a.sizes, b.sizes, np.diff(np.searchsorted(a_cuts, starts)), tokenizers.groups(a, b, a_cuts, b_cuts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), *map(pa.array, columns), links], names)

    schema = StructType().add("key", texts.schema[0].dataType)
    for name in names[1:4]:
        schema = schema.add(name, "long")
    return texts.mapInArrow(of_texts, schema.add("groups", "string").add("links", ArrayType(LongType())))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, is_best``: how many links hold each pair of ids, and if no pair with the same id on side b has more."""
    ensure_checkpoint_dir(aligned.sparkSession)
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).checkpoint()
    b_id = F.col("link").bitwiseAND((1 << 32) - 1).alias("b_id")
    best = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    return counts.withColumn("b_id", b_id).join(best, "b_id").select("link", "n", (F.col("n") == F.col("most")).alias("is_best")).checkpoint()


def with_link_counts(aligned: DataFrame, key: str) -> DataFrame:
    """Rows of ``aligned`` with ``n_links`` instead of ``links``, and what all rows tell about those.

    ``n_best`` counts a row's links whose pair is the most frequent for its id on side b, ties
    included; ``count_sum`` adds up how many links of all rows hold the pair of each.  ``key``
    names a column that is never null and differs between rows.

    The most frequent ``KNOWN_PAIRS`` pairs are sent to all workers; only links with others are
    shuffled.
    """
    counts = pair_counts(aligned)
    n_pairs = counts.count()
    least = 0
    if n_pairs > KNOWN_PAIRS:
        least = counts.agg(F.percentile_approx("n", 1 - KNOWN_PAIRS / n_pairs, 10_000)).first()[0]
    known, rarer = F.broadcast(counts.filter(F.col("n") > least)), counts.filter(F.col("n") <= least)
    links = aligned.select(key, F.explode("links").alias("link"))
    sums = [F.sum(F.col("is_best").cast("long") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    found = links.join(known, "link").withColumn("times", F.lit(1)).groupBy(key).agg(*sums)
    if least:
        others = links.join(known, "link", "left_anti").groupBy(key, "link").agg(F.count("*").alias("times"))
        found = found.unionByName(others.join(rarer, "link").groupBy(key).agg(*sums))
        found = found.groupBy(key).agg(*(F.sum(name).alias(name) for name in ("n_best", "count_sum")))
    totals = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    rows = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return rows.join(found, key, "left").select(*rows.columns, *totals)
