"""Hold-out classification: train on the training split, score and classify the test split.

Each function takes a Spark session and the folder holding the tables.  The
model is trained once per job and materialised before it is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.paths import file_name
from textbayes.functions.text import lines_before_blank
from textbayes.functions.text import truncate_at_blank as truncated
from textbayes.operators import model as nb
from textbayes.operators import scoring, stats
from textbayes.operators.metrics import accuracy
from textbayes.plans.common import holdout_model, news_docs, test_docs, train_docs
from textbayes.session import new_job_folder, read_table
from textbayes.sources.sinks import write_predictions_text


def token_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.token_scores(holdout_model(spark, tables_dir), test_docs(spark, tables_dir))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.document_scores(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.predict(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True))


def labelled_predictions(model: nb.NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """(doc_id, label, prediction): each predicted document with its true label."""
    return scoring.predict(model, docs, "label")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, prediction) for every test document with at least one token."""
    return labelled_predictions(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True))


def run_train_and_predict(news: DataFrame, output_dir: str) -> DataFrame:
    """The whole train-then-predict run, writing its outputs under ``output_dir``:

    ``model/`` (class table, token table, vocabulary), ``predictions/`` (Parquet)
    and ``predictions_text/`` (``URI<TAB>LABEL`` lines in key order).  Fails if
    any output exists.  Every table is written by one committed Spark job, so a rerun
    after a stop (into a new folder) gives the same outputs.
    """
    from textbayes.sources.news_table import scan_documents, split_documents
    from textbayes.plans.training import train_and_save

    spark = news.sparkSession
    docs = scan_documents(news, with_lines=True)
    model = train_and_save(split_documents(docs, "train"), f"{output_dir}/model")
    preds = labelled_predictions(model, split_documents(docs, "test"))
    preds.write.mode("errorifexists").parquet(f"{output_dir}/predictions")
    written = spark.read.parquet(f"{output_dir}/predictions")
    write_predictions_text(written, f"{output_dir}/predictions_text")
    return written


def train_and_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_train_and_predict(news_docs(spark, tables_dir), new_job_folder(spark, "train_and_predict"))


def train_and_predict_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the hold-out run, but each test document is cut at its first blank line first."""
    docs = test_docs(spark, tables_dir, with_lines=True).withColumn("token_lines", lines_before_blank("token_lines"))
    return scoring.predict(holdout_model(spark, tables_dir), docs)


def truncate_at_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = test_docs(spark, tables_dir)
    cut = truncated("tokens")
    return docs.select(
        "doc_id", cut.alias("tokens"), (F.size("tokens") - F.size(cut)).cast("long").alias("n_dropped")
    )


def class_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.class_posteriors(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True))


def top_k_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.top_k_classes(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True), 3)


def prediction_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.prediction_margin(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True))


def low_confidence_documents(spark: SparkSession, tables_dir: str, threshold: float = 1.0) -> DataFrame:
    """Test documents whose best class leads the runner-up by less than ``threshold`` nats."""
    return prediction_margin(spark, tables_dir).where(F.col("margin") < threshold)


def misclassified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents whose predicted class differs from their directory."""
    return scoring.disagreements(holdout_model(spark, tables_dir), test_docs(spark, tables_dir, with_lines=True))


def suspect_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training documents whose best class under the full model differs from their directory."""
    return scoring.disagreements(holdout_model(spark, tables_dir), train_docs(spark, tables_dir, with_lines=True))


def train_active_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train only on classes the catalog marks active, then classify every test document."""
    active = read_table(spark, tables_dir, "class_catalog").where(F.col("active")).select("label")
    training = train_docs(spark, tables_dir, with_lines=True).join(active, "label", "left_semi")
    model = nb.fit(training, materialize=True)
    return labelled_predictions(model, test_docs(spark, tables_dir, with_lines=True))


def oov_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.oov_rates(test_docs(spark, tables_dir), stats.vocabulary(train_docs(spark, tables_dir)))


def per_class_oov_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each class's test token occurrences that training never saw."""
    docs = test_docs(spark, tables_dir)
    rates = stats.oov_rates(docs, stats.vocabulary(train_docs(spark, tables_dir)))
    per_class = docs.select("doc_id", "label").join(rates, "doc_id").groupBy("label")
    sums = per_class.agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_oov").alias("n_oov"))
    return sums.withColumn("oov_rate", F.try_divide("n_oov", "n_tokens"))


def oov_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.oov_token_counts(test_docs(spark, tables_dir), stats.vocabulary(train_docs(spark, tables_dir)))


FOLDS = 5


def fold_of_path(path: str | F.Column, folds: int = FOLDS) -> F.Column:
    """(the integer of the file name's leading digits) mod folds; names without leading digits are fold 0.

    The remainder is folded digit by digit, so digit runs of any length are exact.
    """
    digits = F.regexp_extract(file_name(path), r"^([0-9]+)", 1)
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0).cast("long"),
        lambda acc, d: (acc * 10 + d.cast("long")) % folds,
    )
    return F.when(digits == "", F.lit(0)).otherwise(remainder).cast("int")


def cross_validate_k_fold(spark: SparkSession, tables_dir: str, folds: int = FOLDS) -> DataFrame:
    """k-fold accuracy over the training split, all folds trained and scored in one job.

    The k models (key ``fold``) come from one count of the corpus, each being the
    totals minus its own fold; each model scores only its held-out fold.
    """
    held_out = train_docs(spark, tables_dir).withColumn("fold", fold_of_path("doc_id", folds))
    model = nb.fit_complements(held_out, "fold", folds, materialize=True)
    per_fold = accuracy(scoring.predict(model, held_out, "label"), by=["fold"]).withColumnRenamed("n_docs", "n_predicted")
    sizes = held_out.groupBy("fold").agg(F.count(F.lit(1)).alias("n_docs"))
    return sizes.join(per_fold, "fold", "left").select(
        "fold",
        "n_docs",
        F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
        F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
        "accuracy",
    )
