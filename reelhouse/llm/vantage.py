"""Approximate nearest neighbours with vantage-point trees.

A tree halves the rows of a shard by their distance from one of them, again and again. The
triangle inequality says which half can't hold a row nearer than the best ones found so far.
In many dimensions it rarely says so; asking for less than it demands skips more. The factor
on the distance sets how much less: at one nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shards import Best, Cells, asked_point, largest_products, squares
from reelhouse.llm.vectors import whole_vectors
from reelhouse.workspace import stored

LEAF = 64  # rows that aren't divided further
FACTOR = 0.25  # finds 998 of 1000 neighbours among random directions in 64 dimensions
NODE = np.dtype([("start", "i4"), ("end", "i4"), ("vantage", "i4"), ("radius", "f8"), ("outer", "i4")])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, found in whole_vectors(batch.column(1)):
            fine = (found != 0).any(axis=1)
            at, found = at[fine], found[fine]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)),
                    pa.array(np.full(len(at), found.shape[1], np.int32)),
                    pa.array([v.tobytes() for v in found], pa.binary()),
                    pa.array(squares(found)),
                ],
                names=["id", "size", "vector", "length"],
            )


def grow(lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows in the tree, and its nodes, each before those inside it.

    The inner half follows its node at once; ``outer`` is the place of the other half, or
    zero for a leaf.
    """
    order, nodes = np.arange(len(lifted)), []

    def node(start: int, end: int) -> int:
        own = len(nodes)
        nodes.append((start, end, -1, 0.0, 0))
        some = order[start:end]
        if end - start > LEAF:
            vantage = some[len(some) // 2]
            distance = np.sqrt(squares(lifted[some] - lifted[vantage]))
            radius = np.median(distance)
            inner = distance <= radius
            if not inner.all():  # else the rows are too alike to be told apart from here
                order[start:end] = np.concatenate([some[inner], some[~inner]])
                middle = start + int(inner.sum())
                node(start, middle)
                nodes[own] = (start, end, vantage, radius, node(middle, end))
        return own

    node(0, len(lifted))
    nodes = np.array(nodes, NODE)
    place = np.argsort(order)
    inside = nodes["vantage"] >= 0
    nodes["vantage"][inside] = place[nodes["vantage"][inside]]
    return order, nodes


def _build(rows: np.ndarray, ids: np.ndarray, cells: Cells) -> bytes:
    order, nodes = grow(cells.lift(rows))
    return b"".join(
        [len(ids).to_bytes(8, "little"), ids[order].astype("<i8").tobytes(), rows[order].tobytes(), nodes.tobytes()]
    )


class Tree:
    """A tree read back from its bytes, with the queries that ask it."""

    def __init__(self, data: bytes, queries: np.ndarray, own: np.ndarray, best: Best, cells: Cells, factor: float):
        count, width = int.from_bytes(data[:8], "little"), queries.shape[1]
        self.ids = np.frombuffer(data, "<i8", count, 8)
        self.rows = np.frombuffer(data, "<f8", count * width, 8 + 8 * count).reshape(count, width)
        self.nodes = np.frombuffer(data, NODE, offset=8 + 8 * count * (width + 1))
        self.lifted, self.points = cells.lift(self.rows), asked_point(queries)
        self.queries, self.own, self.best, self.cells, self.factor = queries, own, best, cells, factor
        self.slack = 1e-12 * (squares(queries) + cells.longest)  # for rounding

    def _distance(self, who: np.ndarray, node: np.void) -> np.ndarray:
        return np.sqrt(squares(self.points[who] - self.lifted[node["vantage"]]))

    def _scores(self, who: np.ndarray, node: np.void) -> np.ndarray:
        rows = slice(node["start"], node["end"])
        scores = self.queries[who] @ self.rows[rows].T
        return np.where(self.own[who, None] != self.ids[rows], scores, -np.inf)

    def look_ahead(self, at: int, who: np.ndarray) -> None:
        """Sets each query's level by the one leaf on its side of every division."""
        node = self.nodes[at]
        if not len(who):
            return
        if node["outer"]:
            inner = self._distance(who, node) <= node["radius"]
            self.look_ahead(at + 1, who[inner])
            self.look_ahead(node["outer"], who[~inner])
        elif node["end"] - node["start"] > self.best.k:
            scores = self._scores(who, node)
            last = np.partition(scores, -self.best.k, axis=1)[:, -self.best.k]
            self.best.levels[who] = np.maximum(self.best.levels[who], last - self.slack[who])

    def visit(self, at: int, who: np.ndarray) -> None:
        """Takes in what the queries ``who`` find below a node."""
        node = self.nodes[at]
        if not len(who):
            return
        if node["outer"]:
            beyond = self._distance(who, node) - node["radius"]
            self.visit(at + 1, who[beyond <= self._reach(who)])
            self.visit(node["outer"], who[-beyond <= self._reach(who)])
            return
        scores = self._scores(who, node)
        query, row = np.nonzero((scores >= (self.best.levels - self.slack)[who, None]) & (scores > -np.inf))
        query, row = who[query], row + node["start"]
        # Summed in the same order for every pair, so that equal rows tie.
        self.best.add(query, self.ids[row], (self.queries[query] * self.rows[row]).sum(axis=1))

    def _reach(self, who: np.ndarray) -> np.ndarray:
        return self.factor * self.cells.reach(self.queries[who], self.best.levels[who])


def _search(factor: float):
    def search(shard, queries, ids, levels, cells, k):
        best, every = Best(levels, k, float), np.arange(len(ids))
        tree = Tree(shard, queries, ids, best, cells, factor)
        tree.look_ahead(0, every)
        tree.visit(0, every)
        return best.found()

    return search


def near_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    factor: float = FACTOR,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, key, score)``: up to ``k`` rows with the largest inner products found.

    ``queries`` is a condition on ``key`` that says which rows ask; each asks for rows with
    another key. With a ``factor`` of one the search is exact; a smaller one looks at fewer
    rows and misses some. Scores are exact, ties go to the smaller key. With fewer than ``k``
    others, a query may still miss none: rows are left out only once ``k`` are found.

    Vectors that are null, empty, zero or hold a null or non-finite component take no part, nor
    do rows with a null key; vectors of different dimensions aren't compared. A repeated query
    row asks once, repeated other rows count each. Other columns are ignored. An empty table
    gives an empty result.
    """
    source = vectors.select(F.col(key).cast("bigint"), vector).where(F.col(key).isNotNull())
    rows = stored(source.mapInArrow(_clean, "id bigint, size int, vector binary, length double"), "whole-vectors")
    asking = source.where(queries).select(F.col(key).alias("id"))
    found = largest_products(rows, asking, k, _build, _search(factor), factor=factor)
    return found.withColumnRenamed("id", key)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest other embeddings of every embedding whose id is divisible by 20.

    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (inner product).
    """
    return near_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
