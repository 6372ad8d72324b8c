"""Tokens given as one text: the same as the list of tokens."""

import pytest
from pyspark.sql import functions as F

from textbayes.functions.text import lines_before_blank, n_tokens_of, truncate_at_blank
from textbayes.operators import model, stats
from textbayes.sources.news_table import scan_documents

# Made-up texts: each kind of line end, blank lines at every place, and a byte-order mark.
TEXTS = ["", "\n", "\n\n", "a", "a\n", "a\n\n", "a\n\nb", "\na\n", "a\r\nb\ra\n", "﻿a\nb", "﻿", "a\n\n\nb\n", " \n\t\n", "é\né", "a\nb\n\n"]


@pytest.fixture
def documents(spark):
    rows = [(f"hdfs://x/c/train/L{i % 3}/{i}.txt", text) for i, text in enumerate(TEXTS)]
    return scan_documents(spark.createDataFrame(rows, "doc_path string, content string"), with_lines=True)


def counts(docs):
    return {row[:2]: row.n for row in stats.token_counts_of_batches(docs, ["doc_id"]).collect()}


def test_lines_hold_the_listed_tokens(documents):
    assert counts(documents) == counts(documents.drop("token_lines"))
    assert documents.where(n_tokens_of(documents) != F.size("tokens")).isEmpty()


def test_lines_are_cut_at_the_first_blank_one_as_lists_are(documents):
    cut = documents.select("doc_id", truncate_at_blank("tokens").alias("tokens"), lines_before_blank("token_lines").alias("token_lines"))
    assert counts(cut) == counts(cut.drop("token_lines"))
    assert cut.where(n_tokens_of(cut) != F.size("tokens")).isEmpty()


def test_batches_are_added_up_before_they_are_sent_on(spark):
    docs = spark.range(40, numPartitions=1).selectExpr("'A' as label", "array('x', 'x', 'y') as tokens")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        found = stats.token_counts_of_batches(docs, ["label"], add_up=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == [("A", "x", 80), ("A", "y", 40)]


def test_large_texts_are_added_up_in_more_parts(spark, documents, monkeypatch):
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert model.fit(documents, materialize=True).by_token.rdd.getNumPartitions() == width
    monkeypatch.setattr(model, "PART_BYTES", 1)
    assert model.fit(documents, materialize=True).by_token.rdd.getNumPartitions() > width
