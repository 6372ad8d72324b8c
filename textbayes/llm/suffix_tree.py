"""Language-model scores of texts by a probabilistic suffix tree over words.

Every text is its words (A-Z lower-cased) and one end mark.  The root of the tree predicts a
token from its count alone, over the whole vocabulary.  Deeper states are contexts: up to
``DEPTH`` preceding words, or fewer and the start of the text.  Every context that occurs
``LEAST`` times is counted, and it becomes a state if its next words diverge from those of the
context one word shorter by more than chance explains.  A token is predicted by the longest
suffix that is a state.

A state takes one off the count of each next word.  What that frees is shared out over all words
left without a count, as the shorter context predicts them.  So words seen once need no entry, and
contexts whose next words never repeat add nothing.

Texts are taken apart once and stored as hashes of their words.  Contexts and their next words grow
with the corpus and stay in tables, keyed by hashes of 64 bits.  Workers receive the most frequent
entries, ``KNOWN_ENTRIES`` at most, and filters of fixed size that tell which other sequences are
worth counting or a look into the tables.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.pieces import Memo
from textbayes.llm.running import with_values_of_many_groups
from textbayes.session import new_job_folder

DEPTH = 3
LEAST = 10
KNOWN_ENTRIES = 1 << 21
# A filter has so many cells of 64 bits at most, and fewer for fewer keys.
FILTER_CELLS = 1 << 21
# Next words are counted for one part of all pairs after another, so that only these are shuffled at a time.
ROUNDS = 2
SLICE = 1024
START, END = "\r", "\n"  # no word holds white space

Batches = Iterable[pa.RecordBatch]


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END.encode()]  # bytes: only A-Z are lower-cased, only ASCII splits


def hash_of_word(word: bytes) -> int:
    """As Spark's ``xxhash64`` of the string."""
    return xxhash.xxh64_intdigest(word, 42)


def hash_of_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """As Spark's ``xxhash64`` of two longs."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, by: int) -> np.ndarray:
        return x << np.uint64(by) | x >> np.uint64(64 - by)

    found = np.full(len(first), 42, np.uint64)
    for value in (first, second):
        found = turned((found + p5 + np.uint64(8)) ^ turned(value * p2, 31) * p1, 27) * p1 + p4
        found = (found ^ found >> np.uint64(33)) * p2
        found = (found ^ found >> np.uint64(29)) * p3
        found ^= found >> np.uint64(32)
    return found


def cell_bits(n_keys: int) -> int:
    """Bits of a cell's number in a filter: eight bits of the filter for every key, while it is not full."""
    return min(max(n_keys // 8, 64), FILTER_CELLS - 1).bit_length()


def filter_of(keys: DataFrame, key: str) -> np.ndarray:
    """Bits that are set for every key, and for few other hashes while keys are few."""
    bits = cell_bits(keys.count())
    cell = F.shiftrightunsigned(key, 64 - bits).alias("cell")
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))").alias("bit")
    found = keys.select(cell, bit).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    cells = np.zeros(1 << bits, np.uint64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return cells


def may_hold(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return cells[keys >> np.uint64(65 - len(cells).bit_length())] >> (keys & np.uint64(63)) & np.uint64(1) != 0


def word_hashes(text: Column) -> Column:
    """The hashes of a text's start mark and its tokens; a null text counts as empty."""
    hashes = Memo(hash_of_word)

    @F.arrow_udf("array<long>")
    def of_texts(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for text in texts:
            words = [START.encode(), *tokens_of(text.as_py())]
            found.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)).view(np.int64))
            ends.append(ends[-1] + len(words))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)) if found else pa.array([], pa.int64()))

    return of_texts.asNondeterministic()(text)  # else Spark would read texts again for every use of the column


def stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, or add to it, and go on from there."""
    rows.write.mode("append").option("compression", "zstd").parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def release_shuffles(spark: SparkSession) -> None:
    """Spark deletes what was shuffled for a table as soon as the garbage collector of the submitting
    program has found it unused, which can take longer than disks last."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def slices(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's row, the hashes of their words one after another, and
    the place of each in its text."""
    for at in range(0, len(column), SLICE):
        part = column.slice(at, SLICE)
        sizes = part.value_lengths().to_numpy()
        found = part.flatten().to_numpy().view(np.uint64)
        yield at, found, np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found, place in slices(batch.column(0)):
            words, counts = np.unique(found[place > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["key", "n"])


def next_words(texts: DataFrame, length: int, filters: Broadcast, turn: int) -> DataFrame:
    """``context, suffix, n``: how often each context of a length is followed by a word, if more than once.

    The suffix is the context's without its first word, and the next word.  Filters tell which
    contexts are frequent and which suffixes occur twice.  Only pairs of one of the ``ROUNDS`` are counted.
    """

    def pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        contexts, suffixes = filters.value
        for batch in batches:
            for _, found, place in slices(batch.column(0)):
                for _ in range(length - 1):
                    found = np.concatenate([found[:1], hash_of_pair(found[:-1], found[1:])])
                at = np.flatnonzero(place >= length)
                at = at[(found[at - 1] ^ found[at]) % np.uint64(ROUNDS) == turn]
                at = at[may_hold(contexts, found[at - 1]) & may_hold(suffixes, found[at])]
                yield pa.RecordBatch.from_arrays([pa.array(found[at - 1].view(np.int64)), pa.array(found[at].view(np.int64))], ["context", "suffix"])

    return texts.mapInArrow(pairs, "context long, suffix long").groupBy("context", "suffix").agg(F.count("*").alias("n")).filter("n > 1")


def grow(texts: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """The tree's entries, ``key, n, gain``, over the root's ``words (key, n, share)``.

    The log10 probability of a text is the root's and the gains of all sequences of up to
    ``DEPTH`` + 1 tokens in it, its start mark included: a state's gain is that of a next word
    without a count, and the entry of a next word with one makes up the difference.
    """
    start = words.filter(F.col("key") == F.xxhash64(F.lit(END))).withColumn("key", F.xxhash64(F.lit(START)))
    shorter = words.unionByName(start)
    for length in range(1, DEPTH + 1):
        contexts = shorter.filter(F.col("n") >= LEAST).select(F.col("key").alias("context"), F.col("n").alias("total"))
        filters = texts.sparkSession.sparkContext.broadcast((filter_of(contexts, "context"), filter_of(shorter.filter("n > 1"), "key")))
        for turn in range(ROUNDS):
            found = stored(next_words(texts, length, filters, turn), folder, f"pairs{length}")
            release_shuffles(texts.sparkSession)
        filters.unpersist()
        shares = shorter.select(F.col("key").alias("suffix"), "share")
        found = stored(with_values_of_many_groups(found, shares, "suffix", "context"), folder, f"shares{length}")
        states = found.groupBy("context").agg(
            F.count("*").alias("kinds"),
            F.sum(F.col("n") - 1).alias("counted"),
            F.sum((F.col("n") - 1) * F.log((F.col("n") - 1) / F.col("share"))).alias("logs"),
            F.sum("share").alias("shares"),
        )
        states = states.join(contexts, "context").withColumn("left", 1 - F.col("counted") / F.col("total"))
        states = states.withColumn("rest", F.col("left") / F.greatest(1 - F.col("shares"), F.lit(1e-12)))
        # Twice this is what a test of independence compares with the number of kinds.
        divergence = F.col("logs") - F.col("counted") * F.log("total") + F.col("total") * F.col("left") * F.log("rest")
        states = states.select("context", "total", F.when(divergence > F.col("kinds"), F.log10("rest")).alias("rest"))
        states = stored(states, folder, f"states{length}")
        own = (F.col("n") - 1) / F.col("total")
        is_state = F.isnotnull("rest")
        shorter = with_values_of_many_groups(found, states, "context", "suffix").select(
            F.xxhash64("context", "suffix").alias("key"),
            "n",
            F.when(is_state, own).otherwise(F.col("share")).alias("share"),
            F.when(is_state, F.log10(own / F.col("share")) - F.col("rest")).alias("gain"),
        )
        shorter = stored(shorter, folder, f"sequences{length}")
        stored(states.filter(is_state).select(F.col("context").alias("key"), F.col("total").alias("n"), F.col("rest").alias("gain")), folder, "entries")
        entries = stored(shorter.filter("gain is not null").select("key", "n", "gain"), folder, "entries")
    return entries


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of ``docs (doc_id, text)`` by a model of the texts in ``training (text)``; see below."""
    return score_words(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), training.select(word_hashes(F.col("text")).alias("words")))


def score_words(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of ``docs (doc_id, words)`` by a model of the texts in ``training (words)``.

    Texts are given as :func:`word_hashes`, and best stored, as they are read several times.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens, those that
    occur in training, all training tokens, and log10 probabilities by the root alone and by
    the tree.  A null text is empty and consists of its end.  Texts that share an id, or have
    none, are scored together in one row.
    """
    folder = new_job_folder(docs.sparkSession, "suffix_tree")
    words = stored(training.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), folder, "words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = n_tokens + 0.5 * (n_words + 1)

    def share(count: Column) -> Column:
        return (count + 0.5) / scale

    tree = grow(training, words.withColumn("share", share(F.col("n"))), folder)
    entries = words.select("key", "n", F.col("n").alias("count"), F.lit(0.0).alias("gain"))
    entries = entries.unionByName(tree.withColumn("count", F.lit(0).cast("long")))
    entries = entries.groupBy("key").agg(F.max("n").alias("n"), F.sum("count").alias("count"), F.sum("gain").alias("gain"))
    entries = stored(entries, folder, "all_entries")
    n_entries, least = entries.count(), 0
    if n_entries > KNOWN_ENTRIES:
        least = entries.agg(F.percentile_approx("n", 1 - KNOWN_ENTRIES / n_entries, 10_000)).first()[0]
    is_known = F.col("n") > least
    known = entries.filter(is_known).select("key", F.col("count").cast("double").alias("count"), "gain").toArrow()
    rarer = filter_of(entries.filter(~is_known & (F.col("gain") != 0)), "key")

    schema = "doc_id long, key long, kind int, n_tokens long, n_known long, base_score double, gain double"
    release_shuffles(docs.sparkSession)
    rows = docs.select("doc_id", "words").mapInArrow(partial_scores(known, rarer, scale), schema)
    found = entries.filter(~is_known).select("key", "count", F.col("gain").alias("more"))
    count = F.coalesce("count", F.lit(0))
    is_word = F.col("kind") == WORD
    return (
        rows.join(found, "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(is_word, (count > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
            F.sum(F.when(is_word, F.log10(share(count))).otherwise(F.col("base_score"))).alias("base_score"),
            F.sum(F.when(F.col("kind") == TEXT, F.col("gain")).otherwise(F.coalesce("more", F.lit(0.0)))).alias("gain"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", (F.col("base_score") + F.col("gain")).alias("score"))
    )


TEXT, WORD, SEQUENCE = range(3)


def partial_scores(known: pa.Table, rarer: np.ndarray, scale: float) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """One row per document with all that the ``known`` entries tell, and one for each occurrence
    of another word, or of a longer sequence that may have an entry in the table."""
    keys = known["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = np.append(keys[order], np.uint64(2**64 - 1))
    counts, gains = (np.append(known[name].to_numpy()[order], 0) for name in ("count", "gain"))
    # Most sequences have no entry; this tells so sooner than a search.
    bits = cell_bits(len(keys))
    cells = np.zeros(1 << bits, np.uint64)
    np.bitwise_or.at(cells, keys[:-1] >> np.uint64(64 - bits), np.uint64(1) << (keys[:-1] & np.uint64(63)))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, found, place in slices(batch.column(1)):
                text = np.cumsum(place == 0) - 1
                size = int(text[-1]) + 1
                n_known, base, gain = np.zeros(size), np.zeros(size), np.zeros(size)
                rows = [(np.arange(size), hash_of_pair(np.arange(first, first + size).astype(np.uint64), found[place == 0]), TEXT)]
                for length in range(1, DEPTH + 2):
                    if length > 1:
                        found = np.concatenate([found[:1], hash_of_pair(found[:-1], found[1:])])
                    here = np.flatnonzero(place >= length - 1)
                    may = may_hold(cells, found[here])
                    other, here = here[~may], here[may]
                    at = np.searchsorted(keys[:-1], found[here])
                    hit = keys[at] == found[here]
                    other, here, at = np.concatenate([other, here[~hit]]), here[hit], at[hit]
                    gain += np.bincount(text[here], gains[at], size)
                    if length == 1:
                        word = place[here] > 0
                        n_known += np.bincount(text[here[word]], counts[at[word]] > 0, size)
                        base += np.bincount(text[here[word]], np.log10((counts[at[word]] + 0.5) / scale), size)
                        rows.append((text[other[place[other] > 0]], found[other[place[other] > 0]], WORD))
                        other = other[place[other] == 0]
                    other = other[may_hold(rarer, found[other])]
                    rows.append((text[other], found[other], SEQUENCE))
                texts, sought = (np.concatenate([row[i] for row in rows]) for i in (0, 1))
                kinds = np.repeat([row[2] for row in rows], [len(row[0]) for row in rows]).astype(np.int32)
                rest = np.zeros(len(texts) - size)
                sums = [np.concatenate([x, rest]) for x in (np.bincount(text) - 1, n_known, base, gain)]
                arrays = [ids.take(pa.array(texts + first)), pa.array(sought.view(np.int64)), pa.array(kinds)]
                arrays += [pa.array(x.astype(np.int64)) for x in sums[:2]] + [pa.array(x) for x in sums[2:]]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "key", "kind", "n_tokens", "n_known", "base_score", "gain"])

    return run
