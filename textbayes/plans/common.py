"""Shared steps of the jobs: reading the tables and training the hold-out model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textbayes.operators.model import NaiveBayesModel, fit
from textbayes.session import read_table
from textbayes.sources.news_table import scan_documents, split_documents

# Class scored as positive when a job is not told otherwise: the largest class of the corpus.
DEFAULT_POSITIVE = "VALM"


def news_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed-file table.

    One of fewer parts than the cluster has cores is dealt over all of them before its texts are
    split into tokens; a large one is read where it lies.
    """
    news, cores = read_table(spark, tables_dir, "news_docs"), spark.sparkContext.defaultParallelism
    return news.repartition(cores, "doc_path") if news.rdd.getNumPartitions() < cores else news


def documents(spark: SparkSession, tables_dir: str, *extra: str, with_lines: bool = False) -> DataFrame:
    return scan_documents(news_docs(spark, tables_dir), *extra, with_lines=with_lines)


def train_docs(spark: SparkSession, tables_dir: str, with_lines: bool = False) -> DataFrame:
    return split_documents(documents(spark, tables_dir, with_lines=with_lines), "train")


def test_docs(spark: SparkSession, tables_dir: str, *extra: str, with_lines: bool = False) -> DataFrame:
    return split_documents(documents(spark, tables_dir, *extra, with_lines=with_lines), "test")


def holdout_model(spark: SparkSession, tables_dir: str) -> NaiveBayesModel:
    """The model trained on the training split, materialised once in the checkpoint folder so that
    every later use (size checks, scoring, reports) reads the tables instead of retraining."""
    return fit(train_docs(spark, tables_dir, with_lines=True), materialize=True)
