"""Reading, validating and profiling the listed document files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators import stats
from textbayes.plans.common import documents, news_docs
from textbayes.session import new_job_folder, path_exists, read_table
from textbayes.sources import news_table


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_table.scan_documents(news_docs(spark, tables_dir))


def list_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_table.list_documents(news_docs(spark, tables_dir))


def label_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_table.labels_of_paths(news_docs(spark, tables_dir))


def corpus_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_table.corpus_issues(news_docs(spark, tables_dir), read_table(spark, tables_dir, "class_catalog"))


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.corpus_profile(documents(spark, tables_dir, "n_bytes", "content"))


def ingest(news: DataFrame, catalog: DataFrame, corpus_path: str, quarantine_path: str, report_path: str) -> DataFrame:
    """Append the listed documents to the corpus table, and the non-documents to the quarantine.

    Files already in the corpus (by doc_id) are skipped, so rerunning after a
    stop — whose append committed nothing — or after success writes each file
    once.  The report of unknown classes and empty documents is written beside it,
    and each later ingest adds what it does not hold yet.
    """
    spark = news.sparkSession
    rows = news_table.corpus_rows(news)
    quarantined = news_table.quarantined_rows(news)
    if path_exists(spark, corpus_path):
        rows = rows.join(spark.read.schema("doc_id string").parquet(corpus_path), "doc_id", "left_anti")
    if path_exists(spark, quarantine_path):
        quarantined = quarantined.join(spark.read.schema("doc_path string").parquet(quarantine_path), "doc_path", "left_anti")
    rows.write.mode("append").parquet(corpus_path)
    quarantined.write.mode("append").parquet(quarantine_path)
    issues = news_table.corpus_issues(news, catalog)
    if path_exists(spark, report_path):
        reported = spark.read.schema("doc_path string, issue string").parquet(report_path)
        issues = issues.join(reported, ["doc_path", "issue"], "left_anti")
    issues.write.mode("append").parquet(report_path)
    return spark.read.parquet(corpus_path)


def ingest_document_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_job_folder(spark, "ingest_document_files")
    return ingest(
        news_docs(spark, tables_dir),
        read_table(spark, tables_dir, "class_catalog"),
        f"{folder}/corpus",
        f"{folder}/quarantine",
        f"{folder}/report",
    )


def overlap_with_training(docs_with_content: DataFrame) -> DataFrame:
    """Test documents whose exact content also occurs among the training documents.

    The training side is first reduced to one row per content digest (its copy
    count and the sorted set of its labels), so a content copied many times
    never produces pairs of files: each test document meets one row.
    """
    digest = F.sha2("content", 256)
    training = (
        docs_with_content.where(F.col("split") == "train")
        .groupBy(digest.alias("digest"))
        .agg(
            F.count(F.lit(1)).alias("n_train_copies"),
            F.array_sort(F.collect_set("label")).alias("train_labels"),
        )
    )
    test = docs_with_content.where(F.col("split") == "test").select("doc_id", "label", digest.alias("digest"))
    return test.join(training, "digest").select("doc_id", "label", "n_train_copies", "train_labels")


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap_with_training(documents(spark, tables_dir, "content"))


def duplicate_contents(docs_with_content: DataFrame) -> DataFrame:
    """One row per content held by two or more documents: its SHA-256, how many files hold it,
    and the sorted sets of their labels and splits.

    Only counts and sets bounded by the number of classes and splits are kept
    per content — never the list of files, which for a much-copied content could
    be a large share of the corpus.
    """
    return (
        docs_with_content.groupBy(F.sha2("content", 256).alias("content_sha256"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.array_sort(F.collect_set("split")).alias("splits"),
        )
        .where(F.col("n_files") > 1)
        .select("content_sha256", "n_files", F.size("labels").cast("long").alias("n_labels"), "labels", "splits")
    )


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_contents(documents(spark, tables_dir, "content"))
