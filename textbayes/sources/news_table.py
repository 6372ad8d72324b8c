"""Documents from a table of listed files.

The input table has one row per listed file: ``doc_path``, ``modified_at``,
``n_bytes`` and ``content`` (the whole file, one token per line; NULL when the
file could not be read).  A row is a *document* when its content is readable,
its file name does not start with '_' or '.', and its path has the layout
``<split>/<LABEL>/<name>`` with split 'train' or 'test'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.paths import SPLITS, is_helper_file, label_from_path, split_of_path
from textbayes.functions.text import lines_from_parts, lines_of, token_lines, unified_text

DOCUMENT_COLUMNS = ("doc_id", "split", "label", "tokens")


def _is_document() -> F.Column:
    return (
        F.col("content").isNotNull()
        & ~is_helper_file("doc_path")
        & F.coalesce(split_of_path("doc_path").isin(*SPLITS), F.lit(False))
    )


def scan_documents(news_docs: DataFrame, *extra: str, with_lines: bool = False) -> DataFrame:
    """One row per document: doc_id (the path), split, label and the verbatim token list.

    ``extra`` names further input columns to carry along (for example ``modified_at``).  ``with_lines`` adds the
    same tokens as one text, ``token_lines``, from which they are counted faster.
    """
    # Two projections, so that the text is unified and split once per document.
    split_text = news_docs.where(_is_document()).select(
        F.col("doc_path").alias("doc_id"),
        split_of_path("doc_path").alias("split"),
        label_from_path("doc_path").alias("label"),
        unified_text("content").alias("_text"),
        *extra,
    ).withColumn("_parts", F.split("_text", "\n", -1))
    lines = [token_lines(F.col("_text")).alias("token_lines")] if with_lines else []
    return split_text.select(
        "doc_id", "split", "label", lines_from_parts(F.col("_text"), F.col("_parts")).alias("tokens"), *lines, *extra
    )


def split_documents(docs: DataFrame, split: str) -> DataFrame:
    return docs.where(F.col("split") == split)


def training_documents(news_docs: DataFrame) -> DataFrame:
    return split_documents(scan_documents(news_docs), "train")


def test_documents(news_docs: DataFrame, *extra: str) -> DataFrame:
    return split_documents(scan_documents(news_docs, *extra), "test")


def list_documents(news_docs: DataFrame) -> DataFrame:
    """The documents with split and label only; content is never split into tokens."""
    return news_docs.where(_is_document()).select(
        F.col("doc_path").alias("doc_id"),
        split_of_path("doc_path").alias("split"),
        label_from_path("doc_path").alias("label"),
    )


def labels_of_paths(news_docs: DataFrame) -> DataFrame:
    """The parent-directory label of every listed file, helper and malformed files included."""
    return news_docs.select("doc_path", label_from_path("doc_path").alias("label"))


def corpus_issues(news_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (doc_path, issue) for files that cannot be documents or need attention.

    Non-documents get 'helper_file', 'bad_layout' and 'unreadable'; documents get
    'unknown_class' (label not in the catalog) and 'empty_document' (no tokens).
    """
    known = catalog.select(F.col("label").alias("_known_label"), F.lit(True).alias("_in_catalog"))
    files = news_docs.select(
        "doc_path",
        is_helper_file("doc_path").alias("helper"),
        (~F.coalesce(split_of_path("doc_path").isin(*SPLITS), F.lit(False))).alias("bad_layout"),
        F.col("content").isNull().alias("unreadable"),
        label_from_path("doc_path").alias("label"),
        lines_of("content").alias("tokens"),
    )
    # The catalog is one row per known class; the planner broadcasts it by its file size.
    files = files.join(known, files["label"] == known["_known_label"], "left")
    is_doc = ~F.col("helper") & ~F.col("bad_layout") & ~F.col("unreadable")
    issues = F.array(
        F.when(F.col("helper"), F.lit("helper_file")),
        F.when(F.col("bad_layout"), F.lit("bad_layout")),
        F.when(F.col("unreadable"), F.lit("unreadable")),
        F.when(is_doc & F.col("_in_catalog").isNull(), F.lit("unknown_class")),
        F.when(is_doc & (F.size("tokens") == 0), F.lit("empty_document")),
    )
    return files.select("doc_path", F.explode(F.array_compact(issues)).alias("issue"))


def corpus_rows(news_docs: DataFrame) -> DataFrame:
    """The validated corpus layout: documents with their token count and file time."""
    return scan_documents(news_docs, "modified_at").select(
        "doc_id",
        "split",
        "label",
        "tokens",
        F.size("tokens").cast("long").alias("n_tokens"),
        "modified_at",
    )


def quarantined_rows(news_docs: DataFrame) -> DataFrame:
    """Listed files that are not documents, each with its issues (computed per row, no shuffle)."""
    issues = F.array(
        F.when(is_helper_file("doc_path"), F.lit("helper_file")),
        F.when(
            ~F.coalesce(split_of_path("doc_path").isin(*SPLITS), F.lit(False)), F.lit("bad_layout")
        ),
        F.when(F.col("content").isNull(), F.lit("unreadable")),
    )
    return (
        news_docs.select("doc_path", "modified_at", "n_bytes", F.array_compact(issues).alias("issues"))
        .where(F.size("issues") > 0)
    )
