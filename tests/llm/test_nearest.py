import numpy as np
import pytest

from textbayes.llm import nearest as module
from textbayes.llm.nearest import nearest


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_QUERIES", 20)


def by_hand(vectors, queries, k):
    found = {}
    for query in queries:
        scores = sorted((-float(np.dot(vectors[query], vectors[i])), i) for i in vectors if i != query)[:k]
        found[query] = [(i, -score) for score, i in scores]
    return found


def test_exact_search_equals_all_pairs(spark, small_parts):
    dice = np.random.default_rng(1)
    vectors = {i: dice.integers(-3, 4, 5).astype(float) for i in range(700)}
    vectors |= {i: np.array([2.0, 1, 0, 0, 1]) for i in range(700, 1000)}
    vectors = {i: vector for i, vector in vectors.items() if vector.any()}
    odd = [(1001, None), (1002, [0.0] * 5), (1003, [1.0, None, 0.0, 0.0, 0.0]), (1004, [float("nan")] * 5), (1005, [float("inf")] * 5), (1006, [])]
    rows = spark.createDataFrame([(i, vector.tolist()) for i, vector in vectors.items()] + odd, "id long, vector array<float>")
    found = {}
    for row in nearest(rows, rows.filter("id % 20 = 0"), 7, relax=1.0).orderBy("query_id", "rank").collect():
        assert row.rank == len(found.setdefault(row.query_id, [])) + 1
        found[row.query_id].append((row.vec_id, row.score))
    assert found == by_hand(vectors, [i for i in vectors if i % 20 == 0], 7)


def test_relaxed_search_keeps_most_neighbours(spark, small_parts):
    dice = np.random.default_rng(2)
    points = dice.normal(size=(2000, 64))
    vectors = dict(enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32).astype(float)))
    rows = spark.createDataFrame([(i, vector.tolist()) for i, vector in vectors.items()], "id long, vector array<float>")
    expected = by_hand(vectors, range(0, 2000, 20), 20)
    hits = sum(row.vec_id in dict(expected[row.query_id]) for row in nearest(rows, rows.filter("id % 20 = 0"), 20).collect())
    assert hits >= 0.9 * 20 * len(expected)


def test_repeated_rows_count_once_and_rows_without_id_not_at_all(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x"), (None, [9.0, 9.0], "x"), (2, [0.5, 0.0], None)]
    table = spark.createDataFrame(rows + rows, "id long, vector array<double>, shard string")
    found = nearest(table, table.filter("id = 0 or id is null"), 5).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]


def test_fewer_candidates_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "id long, vector array<float>")
    assert [tuple(row) for row in nearest(rows, rows.filter("id = 0"), 5).collect()] == [(0, 1, 1, 0.5)]
    assert nearest(rows.filter("id > 1"), rows, 5).collect() == []
