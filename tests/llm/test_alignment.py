import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from textbayes.llm import alignment
from textbayes.llm.alignment import aligned_tokens, with_link_counts
from textbayes.llm.byte_pairs import ByteCoder
from textbayes.llm.pieces import SPACE, PieceCoder, read_model

A_MODEL, B_MODEL = read_model("byte_bpe_50k.json"), read_model("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(11)
    tokens = [token.decode(errors="ignore") for token in ByteCoder(A_MODEL).token_bytes.values()]
    runs = ["".join(dice.choices(tokens, k=dice.randrange(80))) for _ in range(60)]
    return [None, "", " ", "a", " a", "😀日本", f"a{SPACE}b", "<|endoftext|> </s>", "the same text", "the same text", "word and " * 300, *runs]


def spans(tokens):
    end = 0
    for i, token in tokens:
        yield i, end, end + len(token)
        end += len(token)


def by_hand(texts):
    """Groups and links of every text, by comparing all tokens with all."""
    a_coder, pieces = ByteCoder(A_MODEL), PieceCoder(B_MODEL)
    a_library, b_library = Tokenizer.from_str(A_MODEL.decode()), sentencepiece.SentencePieceProcessor(model_proto=B_MODEL)
    a_library.encode_special_tokens = True
    for text in texts:
        a = [(i, a_coder.token_bytes[i]) for i in a_library.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, pieces.bytes_of[i]) for i in b_library.encode(text or "")]
        if b"".join(x for _, x in a) != b"".join(x for _, x in b):
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, start, end in a for j, first, last in b if start < last and first < end]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            sides = (",".join(str(i) for i, first, last in side if start <= first and last <= end) for side in (a, b))
            groups.append("|".join(sides))
            start = end
        yield len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("known_pairs", [1 << 21, 40])
def test_alignment_and_counts_equal_those_by_hand(spark, monkeypatch, texts, known_pairs):
    monkeypatch.setattr(alignment, "KNOWN_PAIRS", known_pairs)
    expected = list(by_hand(texts))
    counts = Counter(link for *_, links in expected for link in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)

    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    aligned = aligned_tokens(docs, A_MODEL, B_MODEL).checkpoint()
    rows = aligned.orderBy("key").collect()
    assert [(r.n_a, r.n_b, r.groups, [(x >> 32, x % 2**32) for x in r.links]) for r in rows] == expected
    assert [r.n_groups for r in rows] == [len(groups.split(";")) if groups else 0 for _, _, groups, _ in expected]
    found = [(r.n_links, r.n_best, r.count_sum) for r in with_link_counts(aligned, "key").orderBy("key").collect()]
    assert found == [(len(x), sum(counts[link] == most[link[1]] for link in x), sum(counts[link] for link in x)) for *_, x in expected]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert with_link_counts(aligned_tokens(docs, A_MODEL, B_MODEL), "key").collect() == []


def test_long_texts_are_aligned_in_stretches(monkeypatch, texts):
    a, b = alignment.Tokenizers(A_MODEL, B_MODEL).encode(texts)
    whole = alignment.align(a, b)
    monkeypatch.setattr(alignment, "STRETCH", 3)
    assert len(alignment.stretches(a, b)[0]) > len(texts)
    assert all((x == y).all() for x, y in zip(alignment.align(a, b), whole))
