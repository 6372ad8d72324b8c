import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from textbayes.llm import pieces
from textbayes.llm.pieces import SPACE, PieceCoder, decode_ids, encode_and_restore, encode_text, read_model
from textbayes.llm.token_counts import TokenCounter, count_tokens, with_token_counts

MODEL = read_model("piece_bpe_32k.model")
ODD_TEXTS = ["", " ", "   ", "a", "a  b ", "\n\n x", "a▁b", "</s> <0x0A>", "\x00é😀日本", "x" * 3000, " " * 40 + "y", "=-" * 500, "ab\r\n" * 30]


@pytest.fixture(scope="module")
def texts():
    """Odd texts and random runs of pieces and characters."""
    dice = random.Random(7)
    known = [text.replace(SPACE, " ") for text in PieceCoder(MODEL).table.ids]
    alphabet = " \n\t\rabcthe=-*é日😀"
    runs = ["".join(dice.choices(known, k=dice.randrange(60))) for _ in range(300)]
    return ODD_TEXTS + runs + ["".join(dice.choices(alphabet, k=dice.randrange(200))) for _ in range(300)]


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=MODEL), PieceCoder(MODEL)
    for text in texts:
        ids = coder.encode(text)
        assert ids == library.encode(text)
        assert coder.decode(ids) == text.replace(SPACE, " ")


@pytest.mark.parametrize("chunk_chars", [1, 3, 64, 1 << 16])
def test_counts_do_not_depend_on_where_a_text_is_cut(texts, chunk_chars):
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=MODEL), TokenCounter(MODEL)
    assert [counter.count(text, chunk_chars) for text in texts] == [len(library.encode(text)) for text in texts]


@pytest.mark.parametrize("chunk_chars", [3, 64])
def test_long_texts_are_counted_by_rows_of_chunks(spark, texts, chunk_chars):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    texts = [*texts, texts[-1], "😀a" * 70, None]
    rows = spark.createDataFrame([(None if i % 50 == 0 else i // 2, text) for i, text in enumerate(texts)], "id long, text string")
    found = with_token_counts(rows, "text", MODEL, chunk_chars).collect()
    expected = [(None if i % 50 == 0 else i // 2, len(library.encode(text or ""))) for i, text in enumerate(texts)]
    assert Counter((row.id, row.n_tokens) for row in found) == Counter(expected)


def test_columns_handle_null_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "the text"), (2, None), (3, "")], "id long, text string")
    found = rows.select("id", encode_text(F.col("text"), MODEL).alias("ids"), count_tokens(F.col("text"), MODEL).alias("n"))
    found = found.withColumn("text", decode_ids(F.col("ids"), MODEL)).orderBy("id").collect()
    assert [(row.n, len(row.ids), row.text) for row in found] == [(2, 2, "the text"), (0, 0, ""), (0, 0, "")]
    assert rows.filter("id > 3").select(count_tokens(F.col("text"), MODEL)).collect() == []


def test_both_ways_in_one_pass(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    rows = spark.createDataFrame([(None,), *((text,) for text in texts)], "text string")
    found = rows.select("text", encode_and_restore(F.col("text"), MODEL).alias("coded")).collect()
    assert len(found) == len(texts) + 1
    assert all(row.coded.restored and row.coded.piece_ids == library.encode(row.text or "") for row in found)


def test_forgetting_does_not_change_ids(texts, monkeypatch):
    coder = PieceCoder(MODEL)
    expected = [coder.encode(text) for text in texts[:100]]
    monkeypatch.setattr(pieces, "MEMO_SIZE", 3)
    forgetful = PieceCoder(MODEL)
    assert [forgetful.encode(text) for text in texts[:100]] == expected


def test_model_folder_can_be_named():
    assert read_model("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"]) == MODEL
