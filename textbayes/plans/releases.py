"""Monthly releases: add each month's training files to the stored counts, and release the new model
only if it classifies the month's test files no worse than the released one.

A store is a folder with the tables ``tokens`` and ``classes`` (counts), ``released_tokens`` and
``released_classes`` (models) and ``report``.  All have one part per month, written once.  The
month's row in the report is written last: a release counts from then on, and a month that was
stopped before is taken up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.times import utc_month_start
from textbayes.operators import model as nb
from textbayes.operators import scoring, stats
from textbayes.plans.common import news_docs
from textbayes.plans.saved_results import merge_counts, merged_counts
from textbayes.session import new_job_folder, path_exists
from textbayes.sources.news_table import scan_documents, split_documents

REPORT = "month date, n_added long, n_test long, n_correct_new long, n_correct_released long, released boolean"


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """One row per month handled so far."""
    if not path_exists(spark, f"{store}/report"):
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(f"{store}/report").select("month", "n_added", "n_test", "n_correct_new", "n_correct_released", "released")


def released_model(spark: SparkSession, store: str) -> nb.NaiveBayesModel | None:
    """The model released last, or None."""
    month = read_report(spark, store).where("released").agg(F.max("month")).first()[0]
    if month is None:
        return None
    return nb.NaiveBayesModel(*(spark.read.parquet(f"{store}/released_{name}/batch={month}") for name in ("classes", "tokens")))


def count_correct(models: dict[str, nb.NaiveBayesModel], test: DataFrame) -> dict[str, int]:
    """Correct predictions of each model, all classified in one pass over the documents."""
    tables = []
    for name in ("classes", "tokens"):
        first, *others = (getattr(model, name).withColumn("model", F.lit(key)) for key, model in models.items())
        for other in others:
            first = first.unionByName(other)
        tables.append(first)
    preds = scoring.predict(nb.NaiveBayesModel(*tables, ("model",)), test, "label")
    correct = preds.where(F.col("label") == F.col("prediction")).groupBy("model").count()
    return dict.fromkeys(models, 0) | {row["model"]: row["count"] for row in correct.collect()}


def release_month(docs: DataFrame, store: str, month: str) -> None:
    """Add the training documents of a month to the store and judge the new model on its test documents."""
    spark = docs.sparkSession
    training = split_documents(docs, "train")
    test = split_documents(docs, "test").where(F.size("tokens") > 0)
    merge_counts(f"{store}/tokens", month, stats.token_class_counts(training))
    merge_counts(f"{store}/classes", month, stats.class_doc_counts(training))
    counts = merged_counts(spark, f"{store}/tokens", ["label", "token"], "n")
    correct: dict[str, int] = {}
    if not counts.isEmpty():
        new = nb.model_from_counts(counts, merged_counts(spark, f"{store}/classes", ["label"], "n_docs"), materialize=True)
        before = released_model(spark, store)
        correct = count_correct({"new": new} | ({"released": before} if before else {}), test)
        if correct["new"] >= correct.get("released", 0):
            merge_counts(f"{store}/released_tokens", month, new.tokens)
            merge_counts(f"{store}/released_classes", month, new.classes)
    released = "new" in correct and correct["new"] >= correct.get("released", 0)
    sizes = spark.read.parquet(f"{store}/classes/batch={month}").agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    row = (month, sizes[0], test.count(), correct.get("new"), correct.get("released"), released)
    row = spark.createDataFrame([row], REPORT.replace("date", "string")).withColumn("month", F.col("month").cast("date"))
    merge_counts(f"{store}/report", month, row)


def release_months(news: DataFrame, store: str) -> DataFrame:
    """Handle every month of a listed-file table that the store has not handled yet, in order of time.

    A month is the UTC month of the file time; files without a time belong to none.  Months that
    are in the report are left as they are, so run this once a month's files are complete.
    """
    spark = news.sparkSession
    docs = scan_documents(news, "modified_at").where(F.col("modified_at").isNotNull())
    time = F.unix_micros("modified_at")
    months = docs.groupBy(utc_month_start("modified_at").alias("month")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    for month, first, last in months.orderBy("month").collect():
        if not path_exists(spark, f"{store}/report/batch={month}/_SUCCESS"):
            # Bounds on the column itself let the scan skip files of other months.
            of_month = F.col("modified_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
            release_month(scan_documents(news.where(of_month)), store, str(month))
    return read_report(spark, store)


def release_monthly_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each month's model."""
    return release_months(news_docs(spark, tables_dir), new_job_folder(spark, "release_monthly_models"))
