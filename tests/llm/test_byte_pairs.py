import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textbayes.llm.byte_pairs import ByteCoder, decode_ids, encode_text
from textbayes.llm.pieces import read_model

MODEL = read_model("byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "   ", "a  b ", "\n\n x", "it's we'LL", "\x00é😀日本", "x" * 3000, " " * 400 + "y", "=-" * 500, "日本語の長い文章" * 99, "ab\r\n" * 30]
ODD_TEXTS += ["<|endoftext|>", "  <|endoftext|>  <|endoftext|><|endoftext", "a<|endoftext|>b"]


@pytest.fixture(scope="module")
def texts():
    """Odd texts and random runs of tokens and characters."""
    dice = random.Random(7)
    tokens = [token.decode(errors="ignore") for token in ByteCoder(MODEL).token_bytes.values()]
    alphabet = " \n\t\r 　abcthe=-*é日😀١½'"
    runs = ["".join(dice.choices(tokens, k=dice.randrange(60))) for _ in range(1000)]
    return ODD_TEXTS + runs + ["".join(dice.choices(alphabet, k=dice.randrange(200))) for _ in range(1000)]


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    library, coder = Tokenizer.from_str(MODEL.decode()), ByteCoder(MODEL)
    for text in texts:
        ids = coder.encode(text)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text


def test_special_strings_can_be_plain_text(texts):
    library, coder = Tokenizer.from_str(MODEL.decode()), ByteCoder(MODEL)
    library.encode_special_tokens = True
    for text in texts:
        assert list(coder.encode(text, special=False)) == library.encode(text, add_special_tokens=False).ids


def test_any_ids_decode_as_the_library_does():
    library, coder, dice = Tokenizer.from_str(MODEL.decode()), ByteCoder(MODEL), random.Random(5)
    for _ in range(500):
        ids = [dice.randrange(50257) for _ in range(dice.randrange(30))]
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_fragments_meet_where_no_token_goes_on():
    coder = ByteCoder(MODEL)
    word = "日本語ßxÿ".encode()
    parts = list(coder.fragments(word))
    assert b"".join(parts) == word and len(parts) > 1
    for left, right in zip(parts, parts[1:]):
        assert not any(left[-1:] + right[:1] in token for token in coder.token_bytes.values())


def test_columns_handle_null_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "the text"), (2, None), (3, "")], "id long, text string")
    found = rows.select("id", encode_text(F.col("text"), MODEL).alias("ids"))
    found = found.withColumn("text", decode_ids(F.col("ids"), MODEL)).orderBy("id").collect()
    assert [(len(row.ids), row.text) for row in found] == [(2, "the text"), (0, ""), (0, "")]
    assert rows.filter("id > 3").select(encode_text(F.col("text"), MODEL)).collect() == []
