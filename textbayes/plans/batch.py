"""Batch runs: every submitted train-and-test request, trained and scored side by side in one job.

A request names training and test class directories, an output folder and an
optional positive class.  A run fails when a listed directory holds no
document, or when an earlier request (by submission time, then id) already
claimed its output folder.  Done runs are trained on their training
directories (a directory listed twice counts twice) and classify the
documents of their test directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textbayes.functions.paths import directory_of
from textbayes.functions.ratios import f1, ratio
from textbayes.operators import model as nb
from textbayes.operators import scoring
from textbayes.plans.common import news_docs
from textbayes.session import ensure_checkpoint_dir, new_job_folder, read_table
from textbayes.sources.news_table import scan_documents

KEY = "run_id"


def _requests(run_requests: DataFrame) -> DataFrame:
    """One row per request: identical repeated rows are the same request."""
    return run_requests.dropDuplicates([KEY])


def run_status(requests: DataFrame, dirs: DataFrame) -> DataFrame:
    """(run_id, status): 'failed' for an empty listed directory, training documents without any
    token or a claimed output folder.  ``dirs`` has every directory that holds documents, and whether it has tokens."""
    listed = requests.select(
        KEY, F.explode(F.array_union(F.array_distinct("train_dirs"), F.array_distinct("test_dirs"))).alias("dir")
    )
    filled = dirs.select("dir").withColumn("_filled", F.lit(True))
    empty_dirs = (
        listed.join(filled, "dir", "left")
        .groupBy(KEY)
        .agg(F.count_if(F.col("_filled").isNull()).alias("_empty"))
    )
    with_tokens = dirs.where("has_tokens").select("dir")
    trainable = (
        requests.select(KEY, F.explode(F.array_distinct("train_dirs")).alias("dir"))
        .join(with_tokens, "dir")
        .select(KEY, F.lit(True).alias("_trainable"))
        .distinct()
    )
    claim = Window.partitionBy("output_dir").orderBy("submitted_at", KEY)
    claimed = requests.select(KEY, (F.row_number().over(claim) > 1).alias("_claimed"))
    return (
        requests.select(KEY)
        .join(empty_dirs, KEY, "left")
        .join(trainable, KEY, "left")
        .join(claimed, KEY)
        .select(
            KEY,
            F.when(
                (F.coalesce("_empty", F.lit(0)) > 0) | F.col("_trainable").isNull() | F.col("_claimed"), F.lit("failed")
            )
            .otherwise(F.lit("done"))
            .alias("status"),
        )
    )


def _runs(run_requests: DataFrame, news: DataFrame):
    """Status of every request, the done requests, their predictions and their document counts."""
    ensure_checkpoint_dir(news.sparkSession)
    requests = _requests(run_requests)
    docs = scan_documents(news).withColumn("dir", directory_of("doc_id"))
    dirs = docs.groupBy("dir").agg(F.count(F.lit(1)).alias("_n"), F.max(F.size("tokens") > 0).alias("has_tokens")).checkpoint()
    status = run_status(requests, dirs).checkpoint()
    done = requests.join(status.where(F.col("status") == "done"), KEY, "left_semi")

    train_members = (
        done.select(KEY, F.explode("train_dirs").alias("dir"))
        .groupBy(KEY, "dir")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    model = nb.fit_from_groups(docs, "dir", train_members, KEY, materialize=True)

    test_members = done.select(KEY, F.explode(F.array_distinct("test_dirs")).alias("dir"))
    # Texts are split, stored and added up once; only their sums meet the runs.
    tested = docs.join(F.broadcast(test_members.select("dir").distinct()), "dir", "left_semi")
    rows = scoring.stored_documents(tested, ["dir"], ["label"])
    preds = scoring.predict_numbered(model, rows, asked=test_members)

    n_train = train_members.join(dirs, "dir").groupBy(KEY).agg(F.sum(F.col("_n") * F.col("weight")).alias("n_train"))
    n_test = test_members.join(dirs, "dir").groupBy(KEY).agg(F.sum("_n").alias("n_test"))
    return status, done, preds, n_train, n_test


def _report(status: DataFrame, done: DataFrame, preds: DataFrame, n_train: DataFrame, n_test: DataFrame) -> DataFrame:
    """Per run: status, document counts, accuracy and F1 of its positive class (NULL when failed)."""
    scored = preds.join(F.broadcast(done.select(KEY, "positive_label")), KEY)
    is_pos = F.col("label") == F.col("positive_label")
    said_pos = F.col("prediction") == F.col("positive_label")
    quality = scored.groupBy(KEY, "positive_label").agg(
        ratio(F.count_if(F.col("label") == F.col("prediction")), F.count(F.lit(1))).alias("accuracy"),
        F.count_if(is_pos & said_pos).alias("tp"),
        F.count_if(~is_pos & said_pos).alias("fp"),
        F.count_if(is_pos & ~said_pos).alias("fn"),
    )
    quality = quality.select(
        KEY,
        "accuracy",
        F.when(F.col("positive_label").isNotNull(), f1(F.col("tp"), F.col("fp"), F.col("fn"))).alias("f1"),
    )
    is_done = F.col("status") == "done"
    return (
        status.join(n_train, KEY, "left")
        .join(n_test, KEY, "left")
        .join(quality, KEY, "left")
        .select(
            KEY,
            "status",
            F.when(is_done, F.coalesce("n_train", F.lit(0))).cast("long").alias("n_train"),
            F.when(is_done, F.coalesce("n_test", F.lit(0))).cast("long").alias("n_test"),
            F.when(is_done, F.col("accuracy")).alias("accuracy"),
            F.when(is_done, F.col("f1")).alias("f1"),
        )
    )


def batch_report(run_requests: DataFrame, news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, predictions)`` for all requests: per-run status and quality, and the done runs'
    ``(run_id, output_dir, doc_id, label, prediction)`` rows."""
    status, done, preds, n_train, n_test = _runs(run_requests, news)
    return _report(status, done, preds, n_train, n_test), preds.join(done.select(KEY, "output_dir"), KEY)


def run_batch(run_requests: DataFrame, news: DataFrame, output_root: str) -> DataFrame:
    """Run every request and write, under ``output_root``, each done run's predictions and
    metrics, partitioned by the run's output folder; fails if ``output_root`` exists, so no earlier
    output is overwritten.  The report is computed from the written predictions, so scoring runs
    once.  Returns the report on all runs, failed ones included."""
    spark = news.sparkSession
    status, done, preds, n_train, n_test = _runs(run_requests, news)
    # A run's predictions go to few files, however many tasks made them.
    placed = preds.join(F.broadcast(done.select(KEY, "output_dir")), KEY).hint("rebalance", "output_dir")
    placed.write.mode("errorifexists").partitionBy("output_dir").parquet(
        f"{output_root}/predictions"
    )
    written = spark.read.parquet(f"{output_root}/predictions").select(KEY, "doc_id", "label", "prediction")
    report = _report(status, done, written, n_train, n_test).checkpoint()
    report.join(done.select(KEY, "output_dir"), KEY).write.mode("errorifexists").partitionBy(
        "output_dir"
    ).parquet(f"{output_root}/metrics")
    return report


def batch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_batch(
        read_table(spark, tables_dir, "run_requests"), news_docs(spark, tables_dir), new_job_folder(spark, "batch_runs")
    )
