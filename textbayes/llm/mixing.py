"""Mix documents of several sources to target weights by Pareto order sampling.

A source's target, in words, over its size says how many copies of each document to expect.
The whole part is certain.  For the fraction, documents are ranked by random odds over the
odds of their inclusion, and the first ones are taken until their words are used up.  Long
documents, of which a source can hold only few, are drawn first; the short ones then make up
for what that draw missed, so the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.llm.running import with_group_values, with_total_before

MOST_COPIES = 3
# A document is long if it holds more than this part of its source's words: at most 200 are.
LONG_PART = 1 / 200
BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: list[int], most: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``number`` in code point order (null last), ``source_size``, ``target``.

    Weights repeat over the sources.  All sizes together are shared out by weight; a target
    stops at ``most`` times its source's size, and the others share the excess by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    every = Window.partitionBy()
    # In this order sources reach their limit one after another as the share per weight grows.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    left = F.sum("source_size").over(every) - F.sum("limit").over(by_limit) + F.col("limit")
    weights_left = F.sum("weight").over(every) - F.sum("weight").over(by_limit) + F.col("weight")
    return (
        sources.withColumn("number", number)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("full", left * F.col("weight") >= F.col("limit") * weights_left)
        .withColumn("free", F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(every))
        .withColumn("free_weight", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every))
        .withColumn("target", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.try_divide(F.col("free") * F.col("weight"), "free_weight")))
        .select("source", "number", "source_size", "target")
    )


def draw_copies(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``copies``: the certain ones and those drawn, for rows with ``expected`` copies each.

    Where a whole number is expected there is nothing to draw: such rows take no part in the sort.
    """
    certain = F.floor("expected")
    chance = F.col("expected") - certain
    random = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key, "size"), 11) + 0.5) / 2.0**53
    rank = random * (1 - chance) / ((1 - random) * chance)
    settled = rows.filter(chance == 0).withColumn("copies", certain.cast("int"))
    rows = (
        rows.filter(chance > 0)
        .withColumn("_rank", rank)
        .withColumn("_bucket", F.floor(F.col("_rank") / (1 + F.col("_rank")) * buckets))
        .withColumn("_share", chance * F.col("size"))
    )
    totals = rows.groupBy("number").agg(F.sum("_share").alias("_wanted"))
    rows = with_total_before(rows, "number", "_bucket", ["_rank", key], "size", "_before")
    drawn = (
        with_group_values(rows, totals, ["number"], key)
        .withColumn("copies", (certain + F.when(F.col("_before") + F.col("size") / 2 <= F.col("_wanted"), 1).otherwise(0)).cast("int"))
        .drop("_rank", "_bucket", "_share", "_before", "_wanted")
    )
    return settled.unionByName(drawn)


def mix(sizes: DataFrame, key: str, weights: list[int], most: int = MOST_COPIES) -> DataFrame:
    """Copies of each document that the mix takes.

    ``sizes`` has the key, ``source`` and ``size`` in words (not null), and is read several
    times.  Returns those with ``source_size``, ``target`` and ``copies``, from 0 to ``most``.
    Choices follow from key and size alone, so reruns agree.  An empty document adds no words
    either way.  A source of few documents can miss its target by half of the smallest.
    """
    # A null source is a source like any other: it is joined by its text and whether it has one.
    name = {"_name": F.coalesce("source", F.lit("")), "_named": F.isnotnull("source")}
    targets = source_targets(sizes, weights, most).withColumns(name).drop("source")
    rows = with_group_values(sizes.withColumns(name), targets, list(name), key).drop(*name)
    is_long = F.col("size") > F.col("source_size") * LONG_PART
    long_rows = draw_copies(rows.filter(is_long).withColumn("expected", F.col("target") / F.col("source_size")), key, 1)
    taken = long_rows.groupBy("number").agg(
        F.sum(F.col("copies") * F.col("size")).alias("_taken"), F.sum("size").alias("_long_size")
    )

    def known(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    rest = F.try_divide(F.col("target") - known("_taken"), F.col("source_size") - known("_long_size"))
    short_rows = with_group_values(rows.filter(~is_long), taken, ["number"], key, "left")
    short_rows = short_rows.withColumn("expected", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rest)))
    short_rows = draw_copies(short_rows.withColumn("expected", F.coalesce("expected", F.lit(0.0))), key, BUCKETS)
    columns = [key, "source", "size", "source_size", "target", "copies"]
    return long_rows.select(columns).unionByName(short_rows.select(columns))
