"""The stages of the corpus pipeline on small made-up documents, odd rows included."""

import random

import pytest
import sentencepiece

import corpus_pipeline as pipeline
from textbayes.llm.pieces import read_model

# Columns beyond those of the table, named like columns that the stages work with.
SCHEMA = "doc_id long, text string, source string, size string, copies string, bits string, component_id string, number string"


def made_up_text(seed, words=60):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefgh", k=dice.randrange(2, 9))) for _ in range(words))


@pytest.fixture
def table(spark):
    def build(rows):
        return spark.createDataFrame([(*row, "s", "c", None, "i", "n") for row in rows], SCHEMA)

    return build


def ids(rows):
    return sorted((row.doc_id for row in rows.collect()), key=lambda i: (i is None, i))


def test_only_good_documents_stay(spark, table):
    docs = table([(1, made_up_text(1), "a"), (2, None, "a"), (3, "", None), (4, "too short", "a"), (None, made_up_text(2), None), (5, "again " * 900, "b")])
    kept = pipeline.good_documents(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [1, None]


def test_one_document_of_each_group_of_copies_stays(spark, table):
    first, second, lone = made_up_text(1), made_up_text(2), made_up_text(3)
    rows = [(5, first, "a"), (3, first.upper(), None), (9, second, "b"), (9, second, "b"), (8, lone, "b"), (6, None, "a"), (7, " ", "a")]
    docs = table([*rows, (None, first, "a"), (None, first, "a"), (None, lone + " x", "a")])
    kept = pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [3, 6, 8, 9, None, None]


def test_the_mix_repeats_documents_up_to_three_times(spark, table):
    rows = [(i, made_up_text(i, 20), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    docs = table([*rows, (7, rows[7][1], rows[7][2]), (None, "no id", "a"), (1000, None, "c"), (1001, "", None)])
    mixed = pipeline.mixed_documents(spark, docs, "")
    found = ids(mixed)
    assert mixed.columns == docs.columns
    assert max(found.count(i) for i in range(600) if i != 7) <= 3 and found.count(7) in (0, 2, 4, 6)
    words = {source: 20 * sum(row.source == source and row.doc_id is not None and row.doc_id < 1000 for row in mixed.collect()) for source in ("a", "b", "c")}
    assert words["b"] == pytest.approx(2 * words["a"], rel=0.05) and words["c"] == pytest.approx(3 * words["a"], rel=0.05)


def test_documents_become_piece_ids(spark, table):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model(pipeline.PIECE_MODEL))
    texts = {1: "some text", 2: None, 3: "", None: "x" * 5000}
    coded = pipeline.encoded_documents(spark, table([(i, text, None) for i, text in texts.items()]), "").collect()
    assert {row.doc_id: row.piece_ids for row in coded} == {i: library.encode(text or "") for i, text in texts.items()}


def test_the_whole_pipeline_reads_and_writes_tables(spark, table, scratch):
    good = [made_up_text(i) for i in range(30)]
    table([(i, text, "ab"[i % 2]) for i, text in enumerate([*good, *good, "short"])]).write.parquet(f"{scratch}/documents.parquet")
    assert set(ids(pipeline.run(spark, scratch))) <= set(range(30))
    table([]).write.parquet(f"{scratch}/none/documents.parquet")
    assert pipeline.run(spark, f"{scratch}/none").collect() == []
