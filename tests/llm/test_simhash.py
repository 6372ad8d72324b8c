import random

import xxhash
from pyspark.sql import functions as F

from textbayes.llm.components import components
from textbayes.llm.simhash import fingerprint, near_groups


def groups_by_hand(links, nodes):
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "One two\tTHREE  four five six É seven one two three four"
    words = "one two three four five six É seven one two three four".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    short = xxhash.xxh64_intdigest(b"a b", 42)
    rows = spark.createDataFrame([(0, text), (1, "A\n b"), (2, " \n"), (3, None)], "id long, text string")
    found = [row.bits % 2**64 for row in rows.select("id", fingerprint(F.col("text")).alias("bits")).orderBy("id").collect()]
    assert found == [expected, short, 0, 0]


def test_groups_equal_those_of_all_pairs(spark):
    dice = random.Random(3)
    seeds = [dice.getrandbits(64) for _ in range(25)]
    prints = []
    for _ in range(500):
        bits = dice.choice(seeds)
        for _ in range(dice.randrange(7)):
            bits ^= 1 << dice.randrange(64)
        prints.append(bits)
    prints += [0, 0, 15, 31, 2**64 - 1] + [dice.getrandbits(64) for _ in range(1500)]
    nodes = range(len(prints))
    links = [(a, b) for a in nodes for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    rows = spark.createDataFrame([(i, bits - (bits >> 63 << 64)) for i, bits in enumerate(prints)], "doc_id long, bits long")
    found = {row.doc_id: row.component_id for row in near_groups(rows).collect()}
    assert found == groups_by_hand(links, nodes)
    assert near_groups(rows.filter("doc_id < 0")).collect() == []


def test_repeated_rows_and_rows_without_id(spark):
    rows = spark.createDataFrame([(4, 0), (4, 0), (None, 0), (None, 1 << 40), (6, 3), (9, -1), (None, -1)], "doc_id long, bits long")
    found = [(row.doc_id, row.component_id) for row in near_groups(rows).collect()]
    assert sorted(found, key=repr) == [(4, 4), (4, 4), (6, 4), (9, 9), (None, 4), (None, 9), (None, None)]


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, (5, 5), (7, 9), (9, 7), (9, 8), *((3, i) for i in range(200, 230)), (229, 1)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [link for link in links if link[0] != link[1]]
    assert found == groups_by_hand(linked, {node for link in linked for node in link})
