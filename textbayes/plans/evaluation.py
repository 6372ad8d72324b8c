"""Hold-out quality reports over the predictions of the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.times import utc_month_start
from textbayes.operators import metrics
from textbayes.plans.common import DEFAULT_POSITIVE, documents, news_docs
from textbayes.plans.holdout import holdout_predictions, run_train_and_predict
from textbayes.session import new_job_folder, read_table


def confusion_counts(spark: SparkSession, tables_dir: str, positive: str = DEFAULT_POSITIVE) -> DataFrame:
    return metrics.confusion_counts(holdout_predictions(spark, tables_dir), positive)


def confusion_counts_strict(
    spark: SparkSession, tables_dir: str, positive: str = DEFAULT_POSITIVE
) -> DataFrame:
    return metrics.confusion_counts(holdout_predictions(spark, tables_dir), positive, strict=True)


def precision_recall_f1(spark: SparkSession, tables_dir: str, positive: str = DEFAULT_POSITIVE) -> DataFrame:
    return metrics.precision_recall_f1(holdout_predictions(spark, tables_dir), positive)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(holdout_predictions(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.per_class_metrics(holdout_predictions(spark, tables_dir))


def averaged_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.averaged_f1(metrics.per_class_metrics(holdout_predictions(spark, tables_dir)))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(holdout_predictions(spark, tables_dir))


def evaluation_row(preds: DataFrame, n_test: DataFrame, positive: str) -> DataFrame:
    """One row of hold-out quality: test and predicted counts, accuracy and the positive class's cells."""
    cells = metrics.with_ratios(metrics.confusion_counts(preds, positive))
    acc = metrics.accuracy(preds).select(F.col("n_docs").alias("n_predicted"), "accuracy")
    return n_test.crossJoin(acc).crossJoin(cells).select(
        "n_test", "n_predicted", "accuracy", "tp", "fn", "tn", "fp", "precision", "recall", "f1"
    )


def run_evaluate_holdout(news: DataFrame, output_dir: str, positive: str = DEFAULT_POSITIVE) -> DataFrame:
    """Train, classify the test split, and write the predictions and one metrics row under ``output_dir``."""
    from textbayes.sources.news_table import list_documents

    preds = run_train_and_predict(news, f"{output_dir}/run")
    n_test = list_documents(news).where(F.col("split") == "test").agg(F.count(F.lit(1)).alias("n_test"))
    evaluation_row(preds, n_test, positive).write.mode("errorifexists").parquet(f"{output_dir}/metrics")
    return news.sparkSession.read.parquet(f"{output_dir}/metrics")


def evaluate_holdout(spark: SparkSession, tables_dir: str, positive: str = DEFAULT_POSITIVE) -> DataFrame:
    return run_evaluate_holdout(news_docs(spark, tables_dir), new_job_folder(spark, "evaluate_holdout"), positive)


def accuracy_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy per catalog region of the true class (NULL region for unknown classes)."""
    regions = read_table(spark, tables_dir, "class_catalog").select("label", "region")
    preds = holdout_predictions(spark, tables_dir).join(regions, "label", "left")
    return metrics.accuracy(preds, by=["region"])


def accuracy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy by the month (first day, UTC) of each test file's modification time."""
    times = documents(spark, tables_dir, "modified_at").select(
        "doc_id", utc_month_start("modified_at").alias("month")
    )
    preds = holdout_predictions(spark, tables_dir).join(times, "doc_id")
    return metrics.accuracy(preds, by=["month"])


def posterior_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Hold-out accuracy per bin of the winning class's posterior: how far posteriors can be trusted.

    bin is floor(posterior * bins) / bins (a posterior of 1 falls in the top bin); one row per
    bin that holds a predicted test document.
    """
    from textbayes.operators import scoring
    from textbayes.plans.common import holdout_model, test_docs

    docs = test_docs(spark, tables_dir)
    best = scoring.predict_with_posterior(holdout_model(spark, tables_dir), docs)
    rows = docs.select("doc_id", "label").join(best, "doc_id")
    bin_of = F.least(F.floor(F.col("posterior") * bins), F.lit(bins - 1)) / bins
    return rows.groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
        F.avg("posterior").alias("mean_posterior"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_docs")).select(
        "bin", "n_docs", "n_correct", "accuracy", "mean_posterior"
    )
