"""Nearest vectors by inner product, with a vantage-point tree per shard.

A vector gets one more component that makes all of a shard equally long.  Among such vectors
the nearest in Euclidean distance has the largest inner product, so the triangle inequality
can rule out parts of the tree.  A part is visited unless its lower bound, times ``relax``,
exceeds the distance of the worst neighbour held: 1 is exact, more skips parts that are
unlikely to help.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
LEAF_ROWS = 256
RELAX = 3.0
ROUNDING = 1e-9


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = squares.max()
        self.ids, self.vectors = ids, vectors
        self.rest = np.sqrt(self.square - squares)
        self.order = np.argsort(ids)
        self.root = self.split(0, len(ids))

    def split(self, start: int, stop: int) -> tuple:
        """A leaf is its range of ``order``; else a vantage point and, for each half of the rows
        by distance from it, the nearest and farthest distance and the node."""
        rows = self.order[start:stop]
        if len(rows) <= LEAF_ROWS:
            self.order[start:stop] = np.sort(rows)
            return start, stop
        point = rows[len(rows) // 2]
        inner = self.vectors[rows] @ self.vectors[point] + self.rest[rows] * self.rest[point]
        distances = np.sqrt(np.maximum(2 * (self.square - inner), 0))
        by_distance = np.argsort(distances, kind="stable")
        self.order[start:stop] = rows[by_distance]
        distances, middle = distances[by_distance], len(rows) // 2
        near = distances[0], distances[middle - 1], self.split(start, start + middle)
        far = distances[middle], distances[-1], self.split(start + middle, stop)
        return point, near, far

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best for each query but itself; where there are fewer, -inf is left."""
        found = np.full((len(ids), k), -1, np.int64)
        scores = np.full((len(ids), k), -np.inf)
        squares = np.einsum("ij,ij->i", queries, queries) + self.square

        def visit(node: tuple, active: np.ndarray) -> None:
            if not len(active):
                return
            if len(node) == 2:
                rows = self.order[slice(*node)]
                # Not a matrix product: equal vectors must get equal scores to the last digit.
                inner = np.einsum("ij,kj->ik", queries[active], self.vectors[rows])
                inner[ids[active][:, None] == self.ids[rows]] = -np.inf
                inner = np.hstack([scores[active], inner])
                names = np.hstack([found[active], np.broadcast_to(self.ids[rows], (len(active), len(rows)))])
                best = np.lexsort((names, -inner), axis=1)[:, :k]
                scores[active] = np.take_along_axis(inner, best, 1)
                found[active] = np.take_along_axis(names, best, 1)
                return
            point, *halves = node
            distances = np.sqrt(np.maximum(squares[active] - 2 * (queries[active] @ self.vectors[point]), 0))
            bounds = [np.maximum(np.maximum(low - distances, distances - high), 0) for low, high, _ in halves]
            first = (bounds[1] < bounds[0]).astype(int)
            for turn in (first, 1 - first):  # each query begins with the half that it is nearer to
                for half in (0, 1):
                    worst = np.sqrt(np.maximum(squares[active] - 2 * scores[active, -1], 0))
                    visit(halves[half][2], active[(turn == half) & (bounds[half] * relax <= worst + ROUNDING)])

        visit(self.root, np.arange(len(ids)))
        return found, scores


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def packed(vectors: DataFrame, parts: int, part: str, as_tree: bool) -> DataFrame:
    """Vectors dealt by a hash of their id into ``parts``, each one row of ``(part, data)``."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids, rows = np.unique(table["id"].to_numpy(), return_index=True)
        content = ids, matrix(table["vector"])[rows]
        data = pickle.dumps(VantageTree(*content) if as_tree else content)
        return pa.table({part: pa.array([key[0].as_py()], pa.int32()), "data": pa.array([data], pa.binary())})

    dealt = vectors.withColumn(part, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.groupBy(part).applyInArrow(pack, f"{part} int, data binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, relax: float = RELAX) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    Both tables have ``id`` (long) and ``vector``; all vectors are of one length.  Unusable
    vectors and those without an id take no part, and rows that repeat an id count once.  A query
    is not its own neighbour.  Equal scores rank by id.
    Every block of queries meets every shard's tree; the best of each are then merged.
    """
    takes_part = F.isnotnull("id") & usable(F.col("vector"))
    vectors, queries = (rows.select("id", "vector").filter(takes_part) for rows in (vectors, queries))
    shards = vectors.count() // SHARD_ROWS + 1
    trees = packed(vectors, shards, "shard", True)
    blocks = packed(queries, queries.count() // BLOCK_QUERIES + 1, "block", False).withColumnRenamed("data", "queries")
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(*batch.columns):
                ids, points = pickle.loads(block.as_py())
                found, scores = pickle.loads(tree.as_py()).search(ids, points, k, relax)
                some = scores > -np.inf
                columns = np.repeat(ids, some.sum(axis=1)), found[some], scores[some]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    pairs = trees.join(blocks, "shard").select("data", "queries")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
