import math
import random
from collections import Counter

import pytest

from textbayes.llm import suffix_tree
from textbayes.llm.suffix_tree import score, tokens_of

SCHEMA = "doc_id long, text string"
START = b"\r"


def made_up_texts(count, seed):
    """Two vocabularies with an order of their own, so that the last word tells much."""
    dice = random.Random(seed)
    texts = []
    for _ in range(count):
        words = dice.choice([["red", "green", "blue", "pink"], ["one", "two", "three", "four"]])
        texts.append(" ".join(words[i % 4] if dice.random() < 0.8 else f"rare{dice.randrange(3000)}" for i in range(dice.randrange(5, 60))))
    return texts


def test_base_scores_and_counts_equal_those_by_hand(spark):
    texts = [*made_up_texts(200, 1), None, "", "Zero ÉTÉ zero", "word " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    training = docs.filter("doc_id % 5 != 1").select("text")
    counts = Counter(token for i, text in enumerate(texts) if i % 5 != 1 for token in tokens_of(text))
    total = sum(counts.values())
    for row in score(docs, training).collect():
        tokens = tokens_of(texts[row.doc_id])
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(token in counts for token in tokens), total)
        assert row.base_score == pytest.approx(base, abs=1e-6)


def test_contexts_predict_held_out_texts_better(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(600, 2))), SCHEMA)
    found = score(docs.filter("doc_id % 5 = 1"), docs.filter("doc_id % 5 != 1").select("text")).collect()
    assert len(found) == 120
    assert sum(row.score for row in found) > 0.8 * sum(row.base_score for row in found)


class CountedByHand:
    """The same model with plain dictionaries: every sequence of words is looked up by its words."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            tokens = [START, *tokens_of(text)]
            for length in range(1, 5):
                self.counts.update(tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1))
        self.words = [key[0] for key in self.counts if len(key) == 1 and key[0] != START]
        self.total = sum(self.counts[(word,)] for word in self.words)
        self.next = {}
        for key, n in self.counts.items():
            if len(key) > 1 and n > 1:
                self.next.setdefault(key[:-1], {})[key[-1]] = n - 1
        self.states = {}

    def state(self, context):
        """What a next word without a count gets of its share in the shorter context; None: no state."""
        if context not in self.states:
            total, found = self.counts[context], self.next.get(context, {})
            self.states[context] = None
            if total >= 10 and found:
                shares = {word: self.share(context[1:], word) for word in found}
                left = 1 - sum(found.values()) / total
                rest = left / (1 - sum(shares.values()))
                divergence = sum(n * math.log(n / total / shares[word]) for word, n in found.items()) + total * left * math.log(rest)
                self.states[context] = rest if divergence > len(found) else None
        return self.states[context]

    def share(self, context, word):
        if not context:
            return (self.counts[(word,)] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))
        rest = self.state(context)
        if rest is None:
            return self.share(context[1:], word)
        n = self.next[context].get(word)
        return n / self.counts[context] if n else rest * self.share(context[1:], word)

    def score(self, text):
        tokens = [START, *tokens_of(text)]
        return sum(math.log10(self.share(tuple(tokens[max(i - 3, 0) : i]), tokens[i])) for i in range(1, len(tokens)))


@pytest.mark.parametrize("known_entries", [1 << 22, 20])
def test_scores_equal_those_by_hand(spark, monkeypatch, known_entries):
    monkeypatch.setattr(suffix_tree, "KNOWN_ENTRIES", known_entries)  # the smaller one leaves most entries to the table
    phrases = ["up to the top", "down to the floor", "in the house", "by the house"]  # the last word depends on up to three
    texts = [f"{text} {phrases[i % 4]} {phrases[i % 3]}" for i, text in enumerate(made_up_texts(400, 3))] + [None, "unseen words"]
    by_hand = CountedByHand(texts[:300])
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for row in score(docs, docs.filter("doc_id < 300").select("text")).collect():
        assert row.score == pytest.approx(by_hand.score(texts[row.doc_id]), abs=1e-6)
    states = [context for context, rest in by_hand.states.items() if rest is not None]
    assert {len(context) for context in states} == {1, 2, 3}
    for context in states:
        assert sum(by_hand.share(context, word) for word in [*by_hand.words, b"unseen"]) == pytest.approx(1)


def test_rare_contexts_count_in_a_large_corpus(spark):
    """Forty occurrences among 200,000 tokens tell what follows."""
    dice = random.Random(4)
    texts = [" ".join(f"w{dice.randrange(2000)}" for _ in range(500)) for _ in range(400)]
    texts = [f"{text} salt pepper {text[:20]}" if i % 10 == 0 else f"{text} pepper" for i, text in enumerate(texts)]
    training = spark.createDataFrame([(text,) for text in texts], "text string")
    docs = spark.createDataFrame([(1, "w1 salt pepper"), (2, "w1 pepper salt")], SCHEMA)
    found = {row.doc_id: row.score - row.base_score for row in score(docs, training).collect()}
    assert found[1] > found[2] + 1


def test_texts_that_share_an_id_are_scored_together(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], SCHEMA)
    found = {row.doc_id: (row.n_tokens, row.n_known) for row in score(docs, docs.select("text")).collect()}
    assert found == {1: (6, 6), None: (3, 3)}


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], SCHEMA)
    (row,) = score(docs, docs.filter("doc_id > 1").select("text")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score(docs.filter("doc_id > 1"), docs.select("text")).collect() == []
