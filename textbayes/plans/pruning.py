"""How many tokens a model needs: rank them by what they tell about the class and keep the best."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textbayes.functions.text import token_rows
from textbayes.operators import model as nb
from textbayes.operators import scoring, stats
from textbayes.operators.metrics import accuracy
from textbayes.plans.common import test_docs, train_docs
from textbayes.session import new_job_folder

VOCABULARY_SIZES = (1_000, 10_000, 100_000)


def token_information(docs: DataFrame) -> DataFrame:
    """(token, information): the mutual information, in nats, of a document's label and whether it
    holds the token.  Classes that never hold it are summed up together, not one by one."""
    classes = stats.class_doc_counts(docs)
    sized = classes.crossJoin(F.broadcast(classes.agg(F.sum("n_docs").alias("_all"))))
    pairs = stats.token_document_frequency(docs).withColumnRenamed("n_docs", "_with").join(F.broadcast(sized), "label")
    holders = pairs.groupBy("token").agg(F.sum("_with").alias("_holders"), F.sum("n_docs").alias("_their_classes"))
    pairs = pairs.join(holders, "token")

    def part(both: F.Column, one: F.Column) -> F.Column:
        """The share of documents in a cell times the log of its lift; an empty cell adds nothing."""
        return F.when(both > 0, both / F.col("_all") * F.log(F.col("_all") * both / (one * F.col("n_docs")))).otherwise(0.0)

    without = F.col("_all") - F.col("_holders")
    others = F.col("_all") - F.col("_their_classes")
    never = F.when(others > 0, others / F.col("_all") * F.log(F.col("_all") / without)).otherwise(0.0)
    held = F.sum(part(F.col("_with"), F.col("_holders")) + part(F.col("n_docs") - F.col("_with"), without))
    # Adding zero turns a negative zero into a plain one.
    return pairs.groupBy("token").agg((F.round(held + F.first(never), 12) + F.lit(0.0)).alias("information"))


def accuracy_by_vocabulary(training: DataFrame, test: DataFrame, output_dir: str, sizes: Sequence[int] = VOCABULARY_SIZES) -> DataFrame:
    """Accuracy on ``test`` when only the ``size`` best tokens are kept, for each size.

    The ranking of all tokens is written to ``<output_dir>/ranking``.
    """
    spark = training.sparkSession
    best_first = [F.desc("information"), F.asc("token")]
    token_information(training).orderBy(*best_first).write.mode("errorifexists").parquet(f"{output_dir}/ranking")
    # At most as many rows as the largest size.
    best = spark.read.parquet(f"{output_dir}/ranking").orderBy(*best_first).limit(max(sizes))
    best = best.select("token", F.row_number().over(Window.orderBy(*best_first)).alias("_rank"))
    every_size = F.array(*(F.lit(size).cast("long") for size in sizes))
    kept = best.select("token", F.explode(F.filter(every_size, lambda size: F.col("_rank") <= size)).alias("size"))
    kept.write.mode("errorifexists").parquet(f"{output_dir}/kept")
    kept = spark.read.parquet(f"{output_dir}/kept")
    n_kept = kept.groupBy("size").agg(F.count(F.lit(1)).alias("n_kept"))

    counts = stats.token_class_counts(training).join(F.broadcast(kept), "token")
    doc_counts = stats.class_doc_counts(training).crossJoin(F.broadcast(n_kept.select("size")))
    model = nb.model_from_counts(counts, doc_counts, ["size"], materialize=True)
    docs = token_rows(test, "doc_id", "label").join(F.broadcast(kept), "token")
    docs = docs.groupBy("size", "doc_id", "label").agg(F.collect_list("token").alias("tokens"))
    found = accuracy(scoring.predict(model, docs, "label"), by=["size"]).withColumnRenamed("n_docs", "n_predicted")
    all_sizes = spark.range(1).select(F.explode(every_size).alias("size"))
    return all_sizes.join(n_kept, "size", "left").join(found, "size", "left").select(
        "size", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_kept", "n_predicted", "n_correct")), "accuracy"
    )


def prune_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy with the 1,000, 10,000 and 100,000 most informative tokens."""
    folder = new_job_folder(spark, "prune_vocabulary")
    return accuracy_by_vocabulary(train_docs(spark, tables_dir), test_docs(spark, tables_dir), folder)
