"""Structured Streaming over arriving document files.

Listed files arrive as rows of the news table layout (``doc_path``,
``modified_at``, ``n_bytes``, ``content``), read from a folder or glob of
Parquet files as they appear.  Four streams are offered:

* :func:`start_ingest` appends documents to a corpus table and non-documents
  to a quarantine table through file sinks, which commit each micro-batch
  exactly once and resume from their checkpoints;
* :func:`start_classification` classifies each arriving test document against
  a model trained beforehand;
* the same stream keeps per-hour counts of predicted classes by file time;
* :func:`start_training` keeps a model's counts current as training documents arrive.

Classification needs joins and aggregations per micro-batch, so it runs in
``foreachBatch``; each batch's output goes to a folder named by its batch id
and is written only if that batch has not committed before, so a batch
replayed after a stop never writes twice.  Counts per hour are kept as
per-batch partial counts and summed when read, so files arriving late — up to
any delay — still count in their own hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textbayes.functions.times import utc_hour_start
from textbayes.operators import scoring, stats
from textbayes.operators.model import NaiveBayesModel, model_from_counts
from textbayes.session import path_exists
from textbayes.sources import news_table

NEWS_SCHEMA = "doc_path string, modified_at timestamp, n_bytes bigint, content string"


def read_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of listed-file rows from the Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(NEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_ingest(
    arrivals: DataFrame,
    corpus_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    wait: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append documents to ``corpus_path`` and non-documents to ``quarantine_path`` as files arrive.

    Both are per-row projections of the stream, written by file sinks whose
    commit logs make each row land once however the stream is stopped and
    restarted from ``checkpoint_path``.
    """

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_path}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start(path)

    corpus = start(news_table.corpus_rows(arrivals), corpus_path, "corpus")
    quarantine = start(news_table.quarantined_rows(arrivals), quarantine_path, "quarantine")
    return _run(corpus, wait), _run(quarantine, wait)


def write_batch_once(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<table>/batch_id=<id>`` unless that batch already committed;
    what a stopped attempt left there is replaced."""
    target = f"{table}/batch_id={batch_id}"
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(target)


def write_classified(model: NaiveBayesModel, arrivals: DataFrame, table: str, batch_id: int) -> None:
    """Write (doc_id, modified_at, prediction) of the arriving test documents with at least one token, once.

    They are held only until they are written, so that a long stream leaves nothing behind.
    """
    docs = news_table.split_documents(news_table.scan_documents(arrivals, "modified_at"), "test")
    rows = scoring.numbered_documents(docs, keep=["modified_at"]).persist()
    write_batch_once(scoring.predict_numbered(model, rows), table, batch_id)
    rows.unpersist()


def hourly_counts(preds: DataFrame) -> DataFrame:
    """(window_start, prediction, n_docs) with window_start the UTC hour of the file time."""
    return preds.groupBy(utc_hour_start("modified_at").alias("window_start"), "prediction").agg(
        F.count(F.lit(1)).alias("n_docs")
    )


def classification_handler(
    model: NaiveBayesModel, predictions_path: str, counts_path: str | None
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_classified(model, batch, predictions_path, batch_id)
        if counts_path is not None:
            written = batch.sparkSession.read.parquet(f"{predictions_path}/batch_id={batch_id}")
            write_batch_once(hourly_counts(written), counts_path, batch_id)

    return handle


def start_classification(
    arrivals: DataFrame,
    model: NaiveBayesModel,
    predictions_path: str,
    checkpoint_path: str,
    counts_path: str | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Classify arriving test documents into ``predictions_path`` (and hourly counts into
    ``counts_path``), resuming from ``checkpoint_path``."""
    writer = arrivals.writeStream.foreachBatch(classification_handler(model, predictions_path, counts_path))
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait)


def start_training(arrivals: DataFrame, store: str, checkpoint_path: str, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Add the counts of arriving training documents to the class and token tables in ``store``.

    Counts add up, so the tables always hold what training on all files so far would count.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        docs = news_table.split_documents(news_table.scan_documents(batch), "train")
        write_batch_once(stats.class_doc_counts(docs), f"{store}/classes", batch_id)
        write_batch_once(stats.token_class_counts(docs), f"{store}/tokens", batch_id)

    writer = arrivals.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait)


def read_model(spark: SparkSession, store: str) -> NaiveBayesModel:
    """The model of all training documents that :func:`start_training` has counted in ``store``."""
    tokens = spark.read.parquet(f"{store}/tokens").groupBy("label", "token").agg(F.sum("n").alias("n"))
    classes = spark.read.parquet(f"{store}/classes").groupBy("label").agg(F.sum("n_docs").alias("n_docs"))
    return model_from_counts(tokens, classes)


def read_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    return spark.read.parquet(predictions_path).select("doc_id", "modified_at", "prediction")


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The hourly counts so far: every batch's partial counts summed per (hour, class)."""
    return (
        spark.read.parquet(counts_path)
        .groupBy("window_start", "prediction")
        .agg(F.sum("n_docs").cast("long").alias("n_docs"))
    )
