"""Shards by a weighted hash tree: a row descends from region to rack to shard.

At every level each child draws -ln(u) / weight, with u hashed from the row's key and the
child's name, and the smallest draw wins, so a child gets rows in proportion to its weight.
Draws do not depend on the siblings: when a weight grows, rows move only into that child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.running import with_total_before

RACK_SHARDS, REGION_RACKS = 4, 2
SLOT_BUCKETS = 1024

Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """Shards of equal weight, filling one rack and one region after another.

    When all racks and regions are full, the next shard opens a region of its own, and every
    row that moves goes to that shard.
    """
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // RACK_SHARDS
        tree.setdefault(rack // REGION_RACKS, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def weight(node: float | dict) -> float:
    return sum(map(weight, node.values())) if isinstance(node, dict) else node


def draw(key: Column, level: str, children: dict) -> Column:
    """The child that wins for a key; children of no weight never do."""

    def ticket(child: int, share: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level} {child}")), 11)
        return F.struct((-F.log((bits + 0.5) / 2.0**53) / share).alias("draw"), F.lit(child).alias("child"))

    tickets = [ticket(child, weight(node)) for child, node in children.items() if weight(node) > 0]
    return (F.least(*tickets) if len(tickets) > 1 else tickets[0])["child"]


def place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add the column ``name`` with each row's shard; a null key is a key like any other."""
    racks = {rack: shards for region in tree.values() for rack, shards in region.items()}

    def below(parent: str, nodes: dict, level: str) -> Column:
        return F.coalesce(*(F.when(F.col(parent) == n, draw(F.col(key), level, node)) for n, node in nodes.items() if weight(node) > 0))

    return (
        rows.withColumn("_region", draw(F.col(key), "region", tree))
        .withColumn("_rack", below("_region", tree, "rack"))
        .withColumn(name, below("_rack", racks, "shard"))
        .drop("_region", "_rack")
    )


def with_slots(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the rows of every ``shard`` from 0 without gaps, as ``slot``.

    Rows equal in ``order`` get neighbouring numbers in any order; a null key is a key like any other.
    """
    rows = rows.withColumns({"_bucket": F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(SLOT_BUCKETS)), "_one": F.lit(1)})
    return with_total_before(rows, "shard", "_bucket", order, "_one", "slot").drop("_bucket", "_one")
