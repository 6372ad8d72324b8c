"""Jobs over the saved text results of earlier runs: parsing, reloading models, re-scoring and
comparing predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.paths import doc_key
from textbayes.operators import metrics, scoring, stats
from textbayes.operators import model as nb
from textbayes.plans.common import DEFAULT_POSITIVE, news_docs, test_docs, train_docs
from textbayes.plans.holdout import holdout_predictions
from textbayes.session import new_job_folder, path_exists, read_table
from textbayes.sources import result_lines as saved


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_lines")


def scan_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.scan_key_values(_lines(spark, tables_dir))


def token_label_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.token_label_keys(_lines(spark, tables_dir))


def import_model(result_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the reloaded token table, class table and rejected lines under ``output_dir``;
    return the token table as written."""
    tokens, classes, rejected = saved.imported_counts(result_lines)
    tokens.write.mode("errorifexists").parquet(f"{output_dir}/tokens")
    classes.write.mode("errorifexists").parquet(f"{output_dir}/classes")
    rejected.write.mode("errorifexists").parquet(f"{output_dir}/rejected")
    return result_lines.sparkSession.read.parquet(f"{output_dir}/tokens")


def import_model_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return import_model(_lines(spark, tables_dir), new_job_folder(spark, "import_model_text"))


def saved_models(spark: SparkSession, tables_dir: str, materialize: bool = False) -> nb.NaiveBayesModel:
    """Every earlier run's reloaded model, keyed by ``run``."""
    tokens, classes, _ = saved.imported_counts(_lines(spark, tables_dir))
    return nb.from_counts(tokens, classes, by=["run"], materialize=materialize)


def saved_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens, classes, _ = saved.imported_counts(_lines(spark, tables_dir))
    per_class = tokens.groupBy("run", "label").agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct")
    )
    vocab = stats.vocabulary_size_of_counts(tokens, ["run"])
    return (
        classes.join(per_class, ["run", "label"], "left")
        .join(vocab, "run", "left")
        .select(
            "run",
            "label",
            "n_docs",
            F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"),
        )
    )


def predict_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the test documents with every earlier run's model, all runs in one job."""
    model = saved_models(spark, tables_dir, materialize=True)
    preds = scoring.predict(model, test_docs(spark, tables_dir))
    return preds.select("run", "doc_id", "prediction")


def merge_counts(store: str, batch_id: str, rows: DataFrame) -> None:
    """Add one batch of counts to a stored table, once.

    The store keeps each batch in its own folder ``batch=<id>``.  A batch that committed
    is not written again, so rerunning it changes nothing; what a stopped write left
    is replaced.
    """
    spark = rows.sparkSession
    target = f"{store}/batch={batch_id}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(target)


def merged_counts(spark: SparkSession, store: str, keys: list[str], value: str) -> DataFrame:
    """The stored table: each key's value summed over all merged batches."""
    return spark.read.parquet(store).groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def update_model(result_lines: DataFrame, training: DataFrame, store: str, batch_id: str) -> DataFrame:
    """Merge the saved counts (summed over runs) and the training documents' counts into ``store``.

    ``batch_id`` names these documents: a later batch of others needs another name, and one that was
    merged under its name already is not counted again.  The saved counts enter the store once.
    """
    spark = training.sparkSession
    tokens, classes, _ = saved.imported_counts(result_lines)
    saved_tokens = tokens.groupBy("label", "token").agg(F.sum("n").alias("n"))
    saved_classes = classes.groupBy("label").agg(F.sum("n_docs").alias("n_docs"))
    merge_counts(f"{store}/tokens", "saved_runs", saved_tokens)
    merge_counts(f"{store}/classes", "saved_runs", saved_classes)
    merge_counts(f"{store}/tokens", f"documents-{batch_id}", stats.token_class_counts(training))
    merge_counts(f"{store}/classes", f"documents-{batch_id}", stats.class_doc_counts(training))
    return merged_counts(spark, f"{store}/tokens", ["label", "token"], "n")


def update_model_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_job_folder(spark, "update_model_counts")
    return update_model(_lines(spark, tables_dir), train_docs(spark, tables_dir), store, "training_split")


def evaluate_saved(result_lines: DataFrame, positive: str = DEFAULT_POSITIVE) -> DataFrame:
    """Per run, the saved predictions' confusion cells and ratios; labels come from the URIs."""
    preds = saved.saved_predictions(result_lines)
    counts = metrics.confusion_counts(preds, positive, by=["run"])
    return metrics.with_ratios(counts).select("run", "tp", "fn", "tn", "fp", "precision", "recall", "f1")


def evaluate_saved_predictions(spark: SparkSession, tables_dir: str, positive: str = DEFAULT_POSITIVE) -> DataFrame:
    return evaluate_saved(_lines(spark, tables_dir), positive)


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved predictions next to this model's predictions of the same files, matched on 'LABEL/name'."""
    old = saved.saved_predictions(_lines(spark, tables_dir)).select(
        "run", "doc_key", F.col("prediction").alias("saved_prediction")
    ).distinct()
    # Files of one 'LABEL/name' under different roots are one key; the first path speaks for it.
    new = holdout_predictions(spark, tables_dir).groupBy(doc_key(F.col("doc_id")).alias("doc_key")).agg(
        F.min_by("prediction", "doc_id").alias("new_prediction")
    )
    return old.join(new, "doc_key").select(
        "run",
        "doc_key",
        "saved_prediction",
        "new_prediction",
        (F.col("saved_prediction") == F.col("new_prediction")).alias("agree"),
    )


def predict_new(news: DataFrame, result_lines: DataFrame, table: str) -> DataFrame:
    """Append predictions for test documents that no saved prediction and no earlier append covers.

    A rerun after a stop skips the documents that a committed append already holds, so each
    is predicted once.  Saved predictions are matched by 'LABEL/name', as their paths may lack the
    host; earlier appends by the whole path, so that a new file of the same name counts as new.
    """
    from textbayes.sources.news_table import scan_documents, split_documents

    spark = news.sparkSession
    docs = scan_documents(news)
    model = nb.fit(split_documents(docs, "train"), materialize=True)
    covered = saved.saved_predictions(result_lines).select("doc_key").distinct()
    todo = split_documents(docs, "test").withColumn("doc_key", doc_key(F.col("doc_id"))).join(covered, "doc_key", "left_anti")
    if path_exists(spark, table):
        todo = todo.join(spark.read.schema("doc_id string").parquet(table), "doc_id", "left_anti")
    scoring.predict(model, todo).write.mode("append").parquet(table)
    return spark.read.parquet(table).select("doc_id", "prediction")


def predict_new_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_new(
        news_docs(spark, tables_dir), _lines(spark, tables_dir), f"{new_job_folder(spark, 'predict_new_documents')}/predictions"
    )
