"""Counting statistics of a labelled corpus.

Every function takes documents as ``(..., label, tokens)`` rows and an optional
``by``: extra key columns (a fold, a run) that split the corpus into separate
corpora counted side by side in one job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from textbayes.functions.text import token_rows, tokens_of
from textbayes.operators.token_sums import token_lists

# Rows of a batch that a task sends on.
MOST_ROWS = 100_000


def _keys(by: Sequence[str]) -> list[str]:
    return list(by)


def token_occurrences(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: (by..., label, token)."""
    return token_rows(docs, *_keys(by), "label")


def token_class_counts(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n(w, c): occurrences of each token in each class, repeats and duplicate documents included."""
    return (
        token_occurrences(docs, by)
        .groupBy(*_keys(by), "label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Counts that a task holds before it sends them on.
HELD_COUNTS = 4_000_000


def _added_up(counts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """The counts of successive batches, added up as long as that leaves few enough rows to hold."""
    held: list[pa.Table] = []
    for table in counts:
        held.append(table)
        if sum(map(len, held)) > HELD_COUNTS:
            held = [_sum_of_counts(held)]
            if len(held[0]) > HELD_COUNTS // 2:
                yield held.pop()
    if held:
        yield _sum_of_counts(held)


def _sum_of_counts(tables: list[pa.Table]) -> pa.Table:
    if len(tables) == 1:
        return tables[0]
    names = tables[0].column_names
    found = pa.concat_tables(tables).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return found.rename_columns({"n_sum": "n"}).select(names)


def token_counts_of_batches(docs: DataFrame, keys: Sequence[str], add_up: bool = False) -> DataFrame:
    """(keys..., token, n): occurrences of each token, counted within some neighbouring documents.

    Add up ``n`` for the counts of all documents.  Whole batches are counted at once with Arrow, which takes half
    the time of a row per occurrence.  ``add_up`` adds up successive batches first, which pays if they share
    keys.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            tokens = token_lists(batch)
            document = pc.list_parent_indices(tokens)
            encoded = {key: batch[key].dictionary_encode() for key in keys}
            occurrences = pa.table({key: values.indices.take(document) for key, values in encoded.items()} | {"token": tokens.flatten()})
            found = occurrences.group_by([*keys, "token"], use_threads=False).aggregate([([], "count_all")])
            columns = {key: values.dictionary.take(found[key]) for key, values in encoded.items()}
            yield pa.table(columns | {"token": found["token"], "n": found["count_all"]})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(count(batches)) if add_up else count(batches):
            yield from table.to_batches(MOST_ROWS)

    rows = docs.select(*keys, tokens_of(docs))
    schema = StructType([rows.schema[key] for key in keys]).add("token", StringType()).add("n", LongType())
    return rows.mapInArrow(send, schema)


def class_document_stats(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """D(c) and T(c) per class in one pass over the documents, without exploding tokens."""
    return docs.groupBy(*_keys(by), "label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("n_tokens"),
    )


def class_doc_counts(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """D(c): documents per class, zero-token documents included."""
    return class_document_stats(docs, by).select(*_keys(by), "label", "n_docs")


def class_token_totals(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """T(c): all token occurrences per class."""
    return class_document_stats(docs, by).select(*_keys(by), "label", "n_tokens")


def total_doc_count(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """N: all documents."""
    return docs.groupBy(*_keys(by)).agg(F.count(F.lit(1)).alias("total_docs"))


def vocabulary(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The distinct tokens over all classes."""
    return token_rows(docs, *_keys(by)).distinct()


def vocabulary_size_of_counts(token_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """V, exact, from a token count table (one row per (by..., label, token))."""
    return token_counts.groupBy(*_keys(by)).agg(F.count_distinct("token").alias("vocab_size"))


def vocabulary_size(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return vocabulary(docs, by).groupBy(*_keys(by)).agg(F.count(F.lit(1)).alias("vocab_size"))


def token_document_frequency(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class, the number of documents holding each token at least once."""
    per_doc = token_rows(docs, *_keys(by), "doc_id", "label", distinct=True)
    return per_doc.groupBy(*_keys(by), "label", "token").agg(F.count(F.lit(1)).alias("n_docs"))


def approx_vocabulary_size(docs: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct tokens per class, and over all classes (label NULL).

    One pass, one shuffle of fixed-size sketches: the per-class and overall
    estimates come from a single rollup.
    """
    # A class without any token keeps a row with a NULL token, which counts as none.
    occurrences = docs.select("label", F.explode_outer("tokens").alias("token"))
    return (
        occurrences.rollup("label")
        .agg(F.approx_count_distinct("token", relative_sd).cast("double").alias("estimate"))
        .select("label", "estimate")
    )


def vocabulary_class_spread(token_counts: DataFrame) -> DataFrame:
    """How many vocabulary tokens occur in exactly k classes, for each k that occurs."""
    per_token = token_counts.groupBy("token").agg(F.count(F.lit(1)).cast("int").alias("k"))
    return per_token.groupBy("k").agg(F.count(F.lit(1)).alias("n_tokens"))


def top_tokens_per_class(token_counts: DataFrame, k: int = 10) -> DataFrame:
    """Each class's k most frequent tokens; ties by token in code-point order.

    ``row_number() <= k`` plans a per-partition group limit ahead of the
    shuffle, so a large class sends only k candidates per partition.
    """
    order = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("token"))
    return (
        token_counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int").alias("rank"), "token", "n")
    )


def corpus_profile(docs_with_files: DataFrame) -> DataFrame:
    """Files, empty files, token counts and lengths, distinct tokens, bytes and distinct contents
    per (split, label).  Input: documents with ``n_bytes`` and ``content`` carried along.
    """
    per_doc = docs_with_files.select(
        "split",
        "label",
        "tokens",
        F.size("tokens").cast("long").alias("len"),
        "n_bytes",
        # Distinct contents are counted by their SHA-256 digest, not the whole text.
        F.sha2("content", 256).alias("content_digest"),
    )
    doc_level = per_doc.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("len") == 0).alias("n_empty"),
        F.sum("len").alias("n_tokens"),
        F.min("len").alias("min_tokens"),
        F.max("len").alias("max_tokens"),
        F.sum("n_bytes").alias("n_bytes"),
        F.count_distinct("content_digest").alias("n_distinct_contents"),
    )
    distinct_tokens = (
        token_rows(per_doc, "split", "label")
        .groupBy("split", "label")
        .agg(F.count_distinct("token").alias("n_distinct_tokens"))
    )
    return doc_level.join(distinct_tokens, ["split", "label"], "left").select(
        "split",
        "label",
        "n_docs",
        "n_empty",
        "n_tokens",
        "min_tokens",
        "max_tokens",
        (F.col("n_tokens") / F.col("n_docs")).alias("mean_tokens"),
        F.coalesce("n_distinct_tokens", F.lit(0)).alias("n_distinct_tokens"),
        "n_bytes",
        "n_distinct_contents",
    )


def oov_token_counts(test_docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Test tokens absent from the vocabulary, with occurrences and documents holding them."""
    occurrences = token_rows(test_docs, "doc_id")
    per_doc = occurrences.groupBy("token", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_doc.join(vocab.select("token"), "token", "left_anti")
    return unknown.groupBy("token").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs")
    )


def oov_rates(test_docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per test document: tokens, out-of-vocabulary occurrences and their share."""
    occurrences = token_rows(test_docs, "doc_id")
    per_doc_token = occurrences.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("n"))
    unknown = (
        per_doc_token.join(vocab.select("token"), "token", "left_anti")
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_oov"))
    )
    lengths = test_docs.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"))
    return lengths.join(unknown, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        F.coalesce("n_oov", F.lit(0)).cast("long").alias("n_oov"),
        F.when(F.col("n_tokens") > 0, F.coalesce("n_oov", F.lit(0)) / F.col("n_tokens")).alias("oov_rate"),
    )
