"""Streaming jobs over the news table: its file is read as a stream of arriving rows and processed
until everything available has been read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.model import fit, summary
from textbayes.plans.common import train_docs
from textbayes.session import new_job_folder
from textbayes.streaming import arrivals


def news_stream_source(tables_dir: str) -> str:
    """A glob that matches exactly the news table's file, as a streaming file source needs a pattern."""
    return f"{tables_dir.rstrip('/')}/news_docs[.]parquet"


def stream_ingest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_job_folder(spark, "stream_ingest_documents")
    stream = arrivals.read_arrivals(spark, news_stream_source(tables_dir))
    arrivals.start_ingest(stream, f"{folder}/corpus", f"{folder}/quarantine", f"{folder}/checkpoints")
    return spark.read.parquet(f"{folder}/corpus").select(
        "doc_id", "split", "label", "tokens", "n_tokens", "modified_at"
    )


def _classify(spark: SparkSession, tables_dir: str, job: str) -> str:
    folder = new_job_folder(spark, job)
    model = fit(train_docs(spark, tables_dir), materialize=True)
    stream = arrivals.read_arrivals(spark, news_stream_source(tables_dir))
    arrivals.start_classification(
        stream, model, f"{folder}/predictions", f"{folder}/checkpoint", counts_path=f"{folder}/hourly_counts"
    )
    return folder


def stream_classify_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _classify(spark, tables_dir, "stream_classify_arrivals")
    return arrivals.read_predictions(spark, f"{folder}/predictions")


def stream_hourly_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _classify(spark, tables_dir, "stream_hourly_class_counts")
    return arrivals.read_hourly_counts(spark, f"{folder}/hourly_counts").select(
        "window_start", "prediction", F.col("n_docs")
    )


def stream_train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count training documents as their files arrive; return the class table of the model so far."""
    folder = new_job_folder(spark, "stream_train_model")
    stream = arrivals.read_arrivals(spark, news_stream_source(tables_dir))
    arrivals.start_training(stream, f"{folder}/model", f"{folder}/checkpoint")
    return summary(arrivals.read_model(spark, f"{folder}/model"))
