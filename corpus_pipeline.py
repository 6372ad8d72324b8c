"""Prepare a training corpus: filter by quality, drop near copies, mix sources, encode as pieces.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep the
columns of ``docs``, whatever their names.  A null text counts as empty, and an empty table gives
an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm import mixing, quality, simhash
from textbayes.llm.jobs import PIECE_MODEL, SOURCE_WEIGHTS
from textbayes.llm.pieces import encode_text, read_model
from textbayes.llm.words import word_count
from textbayes.session import ensure_checkpoint_dir, new_job_folder, read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy; one without text does not."""
    return quality.keep(docs, "text")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near copies, the document with the smallest id.

    Of rows with the same id and text one stays.  Documents without an id are compared with one
    another only, and dropped where their texts are equal.
    """
    ensure_checkpoint_dir(spark)
    prints = docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("bits")).checkpoint()
    copies = simhash.near_groups(prints).filter(F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: up to three times, or not at all.

    A null source is a source of its own.  Rows that share an id, or have none, are taken equally often.
    """
    ensure_checkpoint_dir(spark)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    copies = mixing.mix(sizes, "doc_id", SOURCE_WEIGHTS).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeats = copies.select("doc_id", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return docs.alias("docs").join(repeats.alias("repeats"), F.expr("docs.doc_id <=> repeats.doc_id")).select("docs.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, ready for training."""
    pieces = encode_text(F.col("text"), read_model(PIECE_MODEL))
    return docs.select("doc_id", "source", pieces.alias("piece_ids"))


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("source mix", mixed_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
