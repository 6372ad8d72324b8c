import random
import re

from pyspark.sql import functions as F

from textbayes.llm.quality import BASE, CURRENT, POLICIES, RULES, ablations, fails_any, keep, ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(repeated),
    )


def sample_texts():
    dice = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b c d e", "a a a a a a", "a b c d e " * 3, "x\n\nx\n x\nx", "é# 😀* |<>\x1c\xa0 b", "w " * 4000]
    return texts + [" ".join(dice.choices("abc", k=dice.randrange(60))).replace("c a", "c\na") for _ in range(150)]


def test_measurements_equal_a_count_by_hand(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ledger(docs, "doc_id", "text").orderBy("doc_id").collect()
    assert [tuple(row)[1:7] for row in found] == [by_hand(text) for text in texts]


def test_policies_and_ablations_read_the_bits(spark):
    plain = " ".join(f"word{i}" for i in range(30))
    texts = {"plain": plain, "short": "a few words", "symbols": plain + " ####", "lines": (plain.replace(" ", "\n") + "\n") + "again\n" * 20}
    docs = spark.createDataFrame([(name, text, 1, "x") for name, text in texts.items()], "name string, text string, failed int, n_words string")
    rows = ledger(docs, "name", "text")
    failing = {row.name: {rule for bit, rule in enumerate(RULES) if row.failed >> bit & 1} for row in rows.select("name", "failed").collect()}
    assert failing == {"plain": set(), "short": {"few_words"}, "symbols": {"many_symbols"}, "lines": {"repeated_passages", "repeated_lines"}}
    assert {row.name for row in rows.filter(fails_any(F.col("failed"), BASE)).collect()} == {"short", "lines"}
    kept = keep(docs, "text")
    assert kept.columns == docs.columns and [row.name for row in kept.collect()] == ["plain"]
    costs = {row.rule: (row.failing, row.failing_only_this) for row in ablations(rows).collect()}
    assert costs == {"few_words": (1, 1), "many_symbols": (1, 1), "repeated_passages": (1, 0), "repeated_lines": (1, 0)}
    assert set(costs) <= set(POLICIES[CURRENT])
