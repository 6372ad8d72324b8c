"""Streams over arriving files: stopped and restarted, they give the batch results, each row once."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from textbayes.operators.model import fit
from textbayes.plans import holdout
from textbayes.sources import news_table
from textbayes.streaming import arrivals


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _arrive(tables, incoming, parts, first, last):
    """Copy row slices of the news table into ``incoming`` as separate files, in row order."""
    table = pq.read_table(os.path.join(tables, "news_docs.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), os.path.join(incoming, f"part-{i:03d}.parquet"))


def test_ingest_resumes_without_repeats(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    _arrive(tables, incoming, 6, 0, 3)
    for _ in range(2):
        stream = arrivals.read_arrivals(spark, incoming, max_files_per_trigger=1)
        arrivals.start_ingest(stream, f"{out}/corpus", f"{out}/quarantine", f"{out}/checkpoints")
        _arrive(tables, incoming, 6, 3, 6)
    news = spark.read.parquet(os.path.join(tables, "news_docs.parquet"))
    corpus = spark.read.parquet(f"{out}/corpus")
    assert corpus.count() == corpus.select("doc_id").distinct().count()
    assert rows_of(corpus.select("doc_id", "split", "label", "tokens", "n_tokens").collect()) == rows_of(
        news_table.corpus_rows(news).select("doc_id", "split", "label", "tokens", "n_tokens").collect()
    )
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == news_table.quarantined_rows(news).count()


def test_classification_resumes_without_repeats(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    news = spark.read.parquet(os.path.join(tables, "news_docs.parquet"))
    docs = news_table.scan_documents(news)
    model = fit(news_table.split_documents(docs, "train"), materialize=True)
    _arrive(tables, incoming, 5, 0, 2)
    for _ in range(2):
        stream = arrivals.read_arrivals(spark, incoming, max_files_per_trigger=1)
        arrivals.start_classification(
            stream, model, f"{out}/predictions", f"{out}/checkpoint", counts_path=f"{out}/counts"
        )
        _arrive(tables, incoming, 5, 2, 5)
    got = arrivals.read_predictions(spark, f"{out}/predictions")
    assert got.count() == got.select("doc_id").distinct().count()
    expected = holdout.labelled_predictions(model, news_table.split_documents(docs, "test"))
    assert rows_of(got.select("doc_id", "prediction").collect()) == rows_of(
        expected.select("doc_id", "prediction").collect()
    )
    counts = arrivals.read_hourly_counts(spark, f"{out}/counts")
    assert counts.agg(F.sum("n_docs")).first()[0] == expected.count()


def test_replayed_batch_is_not_written_twice(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    arrivals.write_batch_once(rows, f"{scratch}/t", 7)
    arrivals.write_batch_once(rows, f"{scratch}/t", 7)
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_what_a_stopped_batch_left_is_replaced(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    arrivals.write_batch_once(rows, f"{scratch}/t", 7)
    os.remove(f"{scratch}/t/batch_id=7/_SUCCESS")
    arrivals.write_batch_once(rows, f"{scratch}/t", 7)
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_training_resumes_without_double_counts(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    news = spark.read.parquet(os.path.join(tables, "news_docs.parquet"))
    _arrive(tables, incoming, 4, 0, 2)
    for _ in range(2):
        stream = arrivals.read_arrivals(spark, incoming, max_files_per_trigger=1)
        arrivals.start_training(stream, f"{scratch}/model", f"{scratch}/checkpoint")
        _arrive(tables, incoming, 4, 2, 4)
    got = arrivals.read_model(spark, f"{scratch}/model")
    expected = fit(news_table.split_documents(news_table.scan_documents(news), "train"))
    assert rows_of(got.classes.collect()) == rows_of(expected.classes.collect())
    assert rows_of(got.tokens.collect()) == rows_of(expected.tokens.collect())
