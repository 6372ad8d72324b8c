"""The catalogue of jobs by name, for the command line and for tests.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; ``REFERENCE_SQL``
holds DuckDB statements that state the same results where SQL can.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textbayes.plans import batch, cleaning, corpus, evaluation, exports, holdout, model_review, pruning, releases
from textbayes.plans import saved_results, streams, training, tuning, unlabelled
from textbayes.plans import reference_sql as statements

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "scan_documents": corpus.scan_documents,
    "list_documents": corpus.list_documents,
    "label_from_path": corpus.label_from_path,
    "corpus_validation_report": corpus.corpus_validation_report,
    "corpus_profile": corpus.corpus_profile,
    "train_test_overlap": corpus.train_test_overlap,
    "duplicate_content_groups": corpus.duplicate_content_groups,
    "ingest_document_files": corpus.ingest_document_files,
    "truncate_at_blank": holdout.truncate_at_blank,
    "class_token_totals": training.class_token_totals,
    "vocabulary": training.vocabulary,
    "vocabulary_size": training.vocabulary_size,
    "token_class_counts": training.token_class_counts,
    "class_doc_counts": training.class_doc_counts,
    "total_doc_count": training.total_doc_count,
    "log_priors": training.log_priors,
    "log_likelihoods": training.log_likelihoods,
    "unseen_log_likelihoods": training.unseen_log_likelihoods,
    "train_model": training.train_model,
    "token_document_frequency": training.token_document_frequency,
    "approx_vocabulary_size": training.approx_vocabulary_size,
    "vocabulary_class_spread": training.vocabulary_class_spread,
    "top_tokens_per_class": training.top_tokens_per_class,
    "discriminative_tokens": training.discriminative_tokens,
    "token_scores": holdout.token_scores,
    "document_scores": holdout.document_scores,
    "predict": holdout.predict,
    "train_and_predict": holdout.train_and_predict,
    "train_and_predict_parity": holdout.train_and_predict_parity,
    "class_posteriors": holdout.class_posteriors,
    "top_k_classes": holdout.top_k_classes,
    "prediction_margin": holdout.prediction_margin,
    "low_confidence_documents": holdout.low_confidence_documents,
    "misclassified_documents": holdout.misclassified_documents,
    "suspect_training_labels": holdout.suspect_training_labels,
    "train_active_classes": holdout.train_active_classes,
    "oov_rates": holdout.oov_rates,
    "per_class_oov_rates": holdout.per_class_oov_rates,
    "oov_token_counts": holdout.oov_token_counts,
    "cross_validate_k_fold": holdout.cross_validate_k_fold,
    "explain_predictions": model_review.explain_predictions,
    "monthly_retraining_backtest": model_review.monthly_retraining_backtest,
    "choose_current_model": model_review.choose_current_model,
    "prune_vocabulary": pruning.prune_vocabulary,
    "tune_smoothing": tuning.tune_smoothing,
    "clean_training_corpus": cleaning.clean_training_corpus,
    "release_monthly_models": releases.release_monthly_models,
    "learn_from_unlabelled": unlabelled.learn_from_unlabelled,
    "confusion_counts": evaluation.confusion_counts,
    "confusion_counts_strict": evaluation.confusion_counts_strict,
    "precision_recall_f1": evaluation.precision_recall_f1,
    "confusion_matrix": evaluation.confusion_matrix,
    "per_class_metrics": evaluation.per_class_metrics,
    "averaged_f1": evaluation.averaged_f1,
    "accuracy": evaluation.accuracy,
    "accuracy_by_region": evaluation.accuracy_by_region,
    "accuracy_by_month": evaluation.accuracy_by_month,
    "evaluate_holdout": evaluation.evaluate_holdout,
    "posterior_calibration": evaluation.posterior_calibration,
    "scan_key_values": saved_results.scan_key_values,
    "token_label_key": saved_results.token_label_key,
    "import_model_text": saved_results.import_model_text,
    "saved_model_summary": saved_results.saved_model_summary,
    "predict_with_saved_model": saved_results.predict_with_saved_model,
    "update_model_counts": saved_results.update_model_counts,
    "evaluate_saved_predictions": saved_results.evaluate_saved_predictions,
    "prediction_agreement": saved_results.prediction_agreement,
    "predict_new_documents": saved_results.predict_new_documents,
    "write_key_values": exports.write_key_values,
    "export_model_text": exports.export_model_text,
    "export_predictions_text": exports.export_predictions_text,
    "merge_by_class": exports.merge_by_class,
    "scan_class_files": exports.scan_class_files,
    "batch_runs": batch.batch_runs,
    "stream_ingest_documents": streams.stream_ingest_documents,
    "stream_classify_arrivals": streams.stream_classify_arrivals,
    "stream_hourly_class_counts": streams.stream_hourly_class_counts,
    "stream_train_model": streams.stream_train_model,
}


def reference_sql() -> dict[str, str]:
    """The DuckDB statement of every job that has one, by job name."""
    found = {}
    for name in JOBS:
        sql = getattr(statements, f"{name.upper()}_SQL", None)
        if sql is not None:
            found[name] = sql
    return found

