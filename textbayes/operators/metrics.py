"""Evaluation of predictions: ``(label, prediction)`` rows, one per predicted document.

Every metric is one aggregation (partial per partition, then a small merge);
ratios with a zero denominator are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.ratios import f1, precision, ratio, recall


def _confusion_columns(positive: str, strict: bool) -> list[F.Column]:
    label, prediction = F.col("label"), F.col("prediction")
    is_pos = label.eqNullSafe(F.lit(positive))
    said_pos = prediction.eqNullSafe(F.lit(positive))
    correct = prediction.eqNullSafe(label)
    if strict:
        # A negative document sent to another negative class is a false positive.
        tn, fp = ~is_pos & correct, ~is_pos & ~correct
    else:
        tn, fp = ~is_pos & ~said_pos, ~is_pos & said_pos
    return [
        F.count_if(is_pos & said_pos).alias("tp"),
        F.count_if(is_pos & ~said_pos).alias("fn"),
        F.count_if(tn).alias("tn"),
        F.count_if(fp).alias("fp"),
    ]


def confusion_counts(
    preds: DataFrame, positive: str, strict: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """tp, fn, tn, fp for one positive class, one-vs-rest (or the strict cell rule)."""
    return preds.groupBy(*by).agg(*_confusion_columns(positive, strict))


def with_ratios(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {"precision": precision(tp, fp), "recall": recall(tp, fn), "f1": f1(tp, fp, fn)}
    )


def precision_recall_f1(preds: DataFrame, positive: str, by: Sequence[str] = ()) -> DataFrame:
    return with_ratios(confusion_counts(preds, positive, by=by)).select(
        *by, "precision", "recall", "f1"
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    return preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(preds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One-vs-rest counts and ratios for every class seen as a label or a prediction, in one pass.

    Each row contributes to its label's tp/fn and to its prediction's fp, so one
    aggregation keyed by class computes all classes together.
    """
    correct = F.col("label") == F.col("prediction")
    sides = preds.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.lit(True).alias("as_label"), correct.alias("ok")),
                F.struct(F.col("prediction").alias("cls"), F.lit(False).alias("as_label"), correct.alias("ok")),
            )
        ).alias("side"),
    ).select(*by, "side.*")
    counts = sides.groupBy(*by, F.col("cls").alias("label")).agg(
        F.count_if(F.col("as_label") & F.col("ok")).alias("tp"),
        F.count_if(~F.col("as_label") & ~F.col("ok")).alias("fp"),
        F.count_if(F.col("as_label") & ~F.col("ok")).alias("fn"),
    )
    return with_ratios(counts.withColumn("support", F.col("tp") + F.col("fn"))).select(
        *by, "label", "tp", "fp", "fn", "support", "precision", "recall", "f1"
    )


def averaged_f1(per_class: DataFrame) -> DataFrame:
    """Macro means (NULL metrics as 0), the support-weighted F1 and the micro F1."""
    zero = F.lit(0.0)
    return per_class.agg(
        F.avg(F.coalesce("precision", zero)).alias("macro_precision"),
        F.avg(F.coalesce("recall", zero)).alias("macro_recall"),
        F.avg(F.coalesce("f1", zero)).alias("macro_f1"),
        ratio(F.sum(F.coalesce("f1", zero) * F.col("support")), F.sum("support")).alias("weighted_f1"),
        ratio(
            2 * F.sum("tp"), 2 * F.sum("tp") + F.sum("fp") + F.sum("fn")
        ).alias("micro_f1"),
    )


def accuracy(preds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n_docs, n_correct and their ratio (NULL for no documents), per group of ``by``."""
    return preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    ).withColumn("accuracy", ratio(F.col("n_correct"), F.col("n_docs")))
