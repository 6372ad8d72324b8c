"""Quality rules as a ledger of failure bits: measure once, judge by any policy later.

Every rule is evaluated once per document and leaves one bit, next to the measurements.  A
policy is a versioned set of rules; applying one, or asking what a rule costs, only reads bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.words import WHITE_SPACE, WORD, let

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Whether a document fails, by its measurements.  The place in this list is the rule's bit, so
# new rules go to the end.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}
BASE = ["few_words", "repeated_passages"]
POLICIES = {
    1: [*BASE, "many_symbols"],
    2: [*BASE, "many_symbols", "repeated_lines", "short_words", "long_words"],
}
CURRENT = max(POLICIES)


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of five words which occur twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            by_hash,
            lambda rows: F.filter(
                rows, lambda row, at: (row["h"] == F.get(rows, at - 1)["h"]) | (row["h"] == F.get(rows, at + 1)["h"])
            ),
        )
        starts = F.array_sort(F.transform(repeated, lambda row: row["i"]))
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            starts,
            zero,
            lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words")),
            lambda seen: seen["words"],
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
            lambda first, at: F.xxhash64(first, *(F.get(hashes, at + k) for k in range(1, WINDOW))),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda h: F.when(F.size(h) <= WINDOW, 0).otherwise(let(windows(h), count)))


def measures(text: Column) -> Column:
    """A struct of the measurements, all long; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        repeated = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(F.size(lines).alias("n_lines"), repeated.alias("n_dup_lines"))

    parts = F.struct(
        let(F.regexp_extract_all(text, F.lit(WORD), 0), of_words).alias("words"),
        let(F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD))), of_lines).alias("lines"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
    )

    def flat(m: Column) -> Column:
        places = {"n_words": m["words"], "n_repeat_words": m["words"], "n_lines": m["lines"], "n_dup_lines": m["lines"]}
        return F.struct(*(places.get(name, m)[name].cast("long").alias(name) for name in MEASURES))

    return let(parts, flat)


def failures(measured: Column) -> Column:
    """One bit for each rule that the measurements fail."""
    bits = (F.when(fails(measured), 1 << place).otherwise(0) for place, fails in enumerate(RULES.values()))
    return reduce(Column.bitwiseOR, bits).cast("long")


def mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: its key, the measurements and ``failed``, the rules' bits."""
    measured = docs.select(key, measures(F.col(text)).alias("_m"))
    return measured.select(key, *(F.col("_m")[name].alias(name) for name in MEASURES), failures(F.col("_m")).alias("failed"))


def fails_any(failed: Column, rules: list[str]) -> Column:
    return failed.bitwiseAND(mask(rules)) != 0


def keep(docs: DataFrame, text: str, policy: int = CURRENT) -> DataFrame:
    """The documents that pass a policy, with their columns as they were."""
    failed = let(measures(F.col(text)), failures)
    return docs.filter(~fails_any(failed, POLICIES[policy]))


def ablations(rows: DataFrame, policy: int = CURRENT) -> DataFrame:
    """What each rule of a policy costs, from ledger rows: documents that fail it, and those
    that fail nothing else, which dropping the rule would bring back.

    Rows are first counted by their bits, so the report costs one small shuffle.
    """
    bits = rows.groupBy(F.col("failed").bitwiseAND(mask(POLICIES[policy])).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).cast("long").alias("bit")) for rule in POLICIES[policy])))
    failing = bits.select("bits", "count", rules.alias("r")).filter(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    return failing.groupBy("r.rule").agg(
        F.sum("count").alias("failing"), F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_only_this")
    )
