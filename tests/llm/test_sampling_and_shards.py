import random
from collections import defaultdict

import pytest

from textbayes.llm.mixing import mix, source_targets
from textbayes.llm.shards import even_tree, place, with_slots

SIZES = "doc_id long, source string, size long"


def targets_by_hand(sizes, weights, most):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[name] for name in full)
        open_weight = sum(weight[name] for name in names if name not in full)
        share = {name: most * sizes[name] if name in full else left * weight[name] / open_weight for name in names}
        over = {name for name in names if name not in full and share[name] > most * sizes[name]}
        if not over:
            return share
        full |= over


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = {"a": 100, "B": 5, "é": 1, "z": 4000, "": 0, None: 30, "b": 700}
    rows = spark.createDataFrame([(i, *item) for i, item in enumerate(sizes.items())], SIZES)
    found = {row.source: row.target for row in source_targets(rows, [1, 2, 3]).collect()}
    assert found == pytest.approx(targets_by_hand(sizes, [1, 2, 3], 3))


def test_words_taken_come_near_the_target(spark):
    dice = random.Random(2)
    rows = [(i, dice.choice(["a", "a", "a", "b", "c", None]), int(dice.paretovariate(1.1) * 20)) for i in range(6000)]
    rows += [(6000, "a", 20000), (6001, "b", 9000), (6002, "b", 0), (6003, None, 7000)]
    sizes = spark.createDataFrame(rows, SIZES)
    found = mix(sizes, "doc_id", [1, 2, 3]).collect()
    assert sorted(row.doc_id for row in found) == [row[0] for row in rows]
    assert all(0 <= row.copies <= 3 for row in found)
    taken, target = defaultdict(int), {}
    for row in found:
        taken[row.source] += row.copies * row.size
        target[row.source] = row.target
    assert taken == pytest.approx(target, rel=0.01)
    again = mix(sizes.repartition(5), "doc_id", [1, 2, 3]).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert mix(sizes.filter("size < 0"), "doc_id", [1]).collect() == []


def test_a_source_at_its_limit_is_taken_three_times_whole(spark):
    rows = [(i, "small", i % 7) for i in range(1000)] + [(1000 + i, "large", 50) for i in range(2000)]
    found = mix(spark.createDataFrame(rows, SIZES), "doc_id", [5, 1]).collect()
    assert {row.copies for row in found if row.source == "small"} == {3}  # empty documents too


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    placed = place(place(rows, "doc_id", even_tree(24), "shard"), "doc_id", even_tree(25), "grown")
    found = placed.collect()
    moved = [row for row in found if row.shard != row.grown]
    assert {row.grown for row in moved} == {24}
    assert len(moved) == pytest.approx(20000 / 25, rel=0.15)
    for shard in range(24):
        assert sum(row.shard == shard for row in found) == pytest.approx(20000 / 24, rel=0.15)


def test_a_grown_weight_moves_rows_only_into_its_subtree(spark):
    tree, heavier = even_tree(16), even_tree(16)
    heavier[0][1][5] = 4.0
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    found = place(place(rows, "doc_id", tree, "shard"), "doc_id", heavier, "after").filter("shard != after").collect()
    assert found and all(row.after in tree[0][0] or row.after in tree[0][1] for row in found)
    assert all(row.after in tree[0][1] for row in found if row.shard in tree[0][0])


def test_slots_are_gapless_with_nulls_and_repeats(spark):
    rows = spark.createDataFrame([(None if i % 50 == 0 else i % 400, i % 3) for i in range(2000)], "doc_id long, shard int")
    slots = defaultdict(list)
    for row in with_slots(rows, "doc_id", ["doc_id"]).collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and len(slots) == 3
