"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node reachable.

    In every round each node links its larger neighbours to the smallest node it knows, and
    then its smaller ones and itself.  Groups turn into stars around their smallest node within
    a number of rounds that grows with the logarithm of their size.  The links are written to
    the checkpoint folder after each round, so a lost executor costs one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    state = None
    while state != (state := fingerprint(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        smaller = with_smallest(links)
        links = (
            smaller.select(F.col("a"), F.col("smallest").alias("b"))
            .unionByName(smaller.select(F.col("b").alias("a"), F.col("smallest").alias("b")))
            .filter("a != b")
            .distinct()
            .checkpoint()
        )
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def with_smallest(links: DataFrame) -> DataFrame:
    """Add the smallest of each ``a`` and its neighbours ``b``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    return links.join(smallest, "a").withColumn("smallest", F.least("a", "smallest"))


def fingerprint(links: DataFrame) -> Row:
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
