"""Search for the largest inner products in shards of rows that lie close together.

Rows are lifted by one dimension so that all have the length of the longest. Then the row
nearest to a query, in the ordinary sense, is the one with the largest inner product, and the
triangle inequality tells which rows can't be it. Rows are divided by the nearest of a few
centres, and these cells into shards. A query first asks a shard near it. What it finds there
rules out the cells that are too far away; only the other shards are asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.workspace import stored

SHARD = 8192  # rows, about
CELLS = 256  # at most, of one dimension
ASKING = 2048  # queries that ask a shard together, about
PLACE = ["size", "cell", "part"]

#: ``(rows, ids, cells) -> bytes``: what a shard keeps.
Build = Callable[[np.ndarray, np.ndarray, "Cells"], bytes]
#: ``(shard, queries, ids, levels, cells, k) -> (query, id, score)``: the best ``k`` rows of each
#: query, of those that reach its level.
Search = Callable[[bytes, np.ndarray, np.ndarray, np.ndarray, "Cells", int], tuple[np.ndarray, ...]]


def matrix(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """Vectors of one dimension, stored as the bytes of ``kind``."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def squares(x: np.ndarray) -> np.ndarray:
    """The squared length of every row."""
    return (x.astype(float) ** 2).sum(axis=1)


@dataclass
class Cells:
    """How the rows of one dimension are divided."""

    longest: float  # squared length of the longest row
    centres: np.ndarray  # lifted
    radius: np.ndarray | None = None  # of each cell; below zero if it has no rows
    parts: np.ndarray | None = None  # shards of each cell

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` with the component that gives all the same length."""
        rest = np.sqrt(np.maximum(self.longest - squares(rows), 0))
        return np.column_stack([rows.astype(float), rest])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """From each row to each centre."""
        both = squares(lifted)[:, None] + squares(self.centres) - 2 * lifted @ self.centres.T
        return np.sqrt(np.maximum(both, 0))

    def reach(self, queries: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """How far from each query a row with an inner product of its level lies."""
        both = squares(queries) + self.longest
        return np.sqrt(np.maximum(both - 2 * levels, 0)) + 1e-7 * np.sqrt(both)  # for rounding


def asked_point(queries: np.ndarray) -> np.ndarray:
    """Queries among lifted rows."""
    return np.column_stack([queries.astype(float), np.zeros(len(queries))])


def _by_size(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            yield int(size), part, matrix(part.column("vector"), kind)


def _placed(cells: dict[int, Cells], kind: str) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() * 7919
        for size, batch, found in _by_size(batches, kind):
            distance = cells[size].distances(cells[size].lift(found))
            cell = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "size", "vector")),
                    pa.array(cell.astype(np.int32)),
                    pa.array(distance[np.arange(len(cell)), cell]),
                    pa.array(np.arange(turn, turn + len(cell))),
                ],
                names=["id", "size", "vector", "cell", "distance", "turn"],
            )
            turn += len(cell)

    return rows


def _asked(cells: dict[int, Cells], kind: str, factor: float, first: bool) -> Callable:
    """Queries to a row for each shard that they ask: the nearest, or all others within reach."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch, found in _by_size(batches, kind):
            own = cells[size]
            filled = own.radius >= 0
            distance = np.where(filled, own.distances(asked_point(found)), np.inf)
            home = distance.argmin(axis=1)
            part = batch.column("id").to_numpy() % own.parts[home]
            if first:
                query, cell = np.arange(len(found)), home
            else:
                reach = factor * own.reach(found, batch.column("level").to_numpy())
                near = filled & (distance - own.radius <= reach[:, None])
                query, cell = np.nonzero(near)
                times = own.parts[cell]
                start = np.repeat(np.cumsum(times) - times, times)
                query, cell, parts = np.repeat(query, times), np.repeat(cell, times), np.arange(times.sum()) - start
                new = (cell != home[query]) | (parts != part[query])
                query, cell, part = query[new], cell[new], parts[new]
            for at in range(0, len(query), 8192):
                some = slice(at, at + 8192)
                sent = batch.select(["id", "size", "vector", "level"]).take(pa.array(query[some]))
                yield pa.RecordBatch.from_arrays(
                    [*sent.columns, pa.array(cell[some].astype(np.int32)), pa.array(part[some].astype(np.int64))],
                    names=["id", "size", "vector", "level", "cell", "part"],
                )

    return rows


def _built(cells: dict[int, Cells], kind: str, build: Build) -> Callable[[tuple, pa.Table], pa.Table]:
    def shard(key: tuple, rows: pa.Table) -> pa.Table:
        made = build(matrix(rows["vector"], kind), rows["id"].to_numpy(), cells[key[0].as_py()])
        return pa.table([pa.array([k.as_py()], k.type) for k in key] + [pa.array([made])], [*PLACE, "shard"])

    return shard


def _found(cells: dict[int, Cells], kind: str, search: Search, k: int, score: pa.DataType) -> Callable:
    def group(key: tuple, shard: pa.Table, asking: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if shard.num_rows and asking.num_rows:
            ids, levels = asking["id"].to_numpy(), asking["level"].to_numpy()
            queries = matrix(asking["vector"], kind)
            query, row, score_ = search(shard["shard"][0].as_py(), queries, ids, levels, cells[key[0].as_py()], k)
            out = [ids[query], row, score_]
        kinds = [pa.int64(), pa.int64(), score]
        return pa.table([pa.array(c).cast(t) for c, t in zip(out, kinds, strict=True)], ["query_id", "id", "score"])

    return group


def _divide(rows: DataFrame, kind: str) -> tuple[DataFrame, dict[int, Cells]]:
    """``rows(id, size, vector, length)`` with the shard of each, and the cells of each dimension."""
    counts = rows.groupBy("size").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).collect()
    nth = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("id"), "id"))
    centres = rows.select("size", "vector", nth.alias("n")).where(F.col("n") <= CELLS).toPandas()
    cells = {}
    for size, count, longest in counts:
        own = centres[centres["size"] == size].sort_values("n").drop_duplicates("vector")["vector"]
        own = own[: max(1, -(-count // SHARD))]
        cells[size] = Cells(longest, np.empty((0, size)))
        cells[size].centres = cells[size].lift(matrix(pa.array(own, pa.binary()), kind))
    schema = "id bigint, size int, vector binary, cell int, distance double, turn bigint"
    placed = stored(rows.mapInArrow(_placed(cells, kind), schema), "cells")
    sizes = placed.groupBy("size", "cell").agg(
        F.max("distance").alias("radius"), F.ceil(F.count("*") / SHARD).cast("bigint").alias("parts")
    )  # CELLS rows of each dimension at most
    for own in cells.values():
        own.radius, own.parts = np.full(len(own.centres), -1.0), np.ones(len(own.centres), np.int64)
    for size, cell, radius, parts in sizes.collect():
        cells[size].radius[cell], cells[size].parts[cell] = radius, parts
    placed = placed.join(F.broadcast(sizes.select("size", "cell", "parts")), ["size", "cell"])
    return placed.withColumn("part", F.col("turn") % F.col("parts")), cells


def largest_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    build: Build,
    search: Search,
    kind: str = "<f8",
    factor: float = 1.0,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the best ``k`` other rows of each row whose ``id`` is in ``queries``.

    ``rows(id, size, vector, length)`` is a written table: vectors as the bytes of ``kind``, their
    dimension and squared length. ``build`` makes a shard, ``search`` asks it. A cell is asked
    unless it lies further away than ``factor`` times the query's current ``k``-th best row.
    """
    placed, cells = _divide(rows, kind)
    schema = "size int, cell int, part bigint, shard binary"
    shards = stored(placed.groupBy(*PLACE).applyInArrow(_built(cells, kind, build), schema), "shards")
    asking = rows.join(queries, "id", "left_semi").dropDuplicates(["id"]).withColumn("level", F.lit(float("-inf")))
    asking = stored(asking.select("id", "size", "vector", "level"), "queries")
    blocks = max(1, -(-asking.count() // ASKING))
    together = [*PLACE, "block"]
    # Few bytes mean much work here, so Spark mustn't merge these partitions by their size.
    tasks = min(4096, 2 * blocks * sum(int(own.parts.sum()) for own in cells.values()) + 1)
    score = "double" if kind == "<f8" else "bigint"
    arrow = pa.float64() if kind == "<f8" else pa.int64()

    def ask(who: DataFrame, first: bool) -> DataFrame:
        asked = who.mapInArrow(
            _asked(cells, kind, factor, first), "id bigint, size int, vector binary, level double, cell int, part bigint"
        ).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        needed = asked.select(*(F.col(c).alias(f"asked_{c}") for c in together)).distinct()
        copies = shards.join(needed, [F.col(c) == F.col(f"asked_{c}") for c in PLACE]).drop(*PLACE)
        keys = [f"asked_{c}" for c in together]
        return (
            copies.repartition(tasks, *keys)
            .groupBy(*keys)
            .cogroup(asked.repartition(tasks, *together).groupBy(*together))
            .applyInArrow(_found(cells, kind, search, k, arrow), f"query_id bigint, id bigint, score {score}")
        )

    near = stored(ask(asking, True), "near")
    level = near.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    level = level.where(F.col("n") >= k).select("id", F.col("least").cast("double"))
    informed = asking.drop("level").join(level, "id", "left")
    informed = stored(informed.withColumn("level", F.coalesce("least", F.lit(float("-inf")))), "levels")
    found = near.unionByName(ask(informed, False))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


class Best:
    """The best ``k`` rows met so far of every query: highest scores, ties to smaller ids."""

    def __init__(self, levels: np.ndarray, k: int, kind: type):
        self.levels, self.k = levels.copy(), k
        self.query, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.score = np.zeros(0, kind)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Takes in further rows; each row is added once."""
        if not len(query):
            return
        query, ids, score = (np.append(a, b) for a, b in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = order[place == self.k - 1]
        # A score of 64 bits may be rounded up as a double.
        self.levels[query[place == self.k - 1]] = np.nextafter(score[last].astype(float), -np.inf)
        order, self.query = order[place < self.k], query[place < self.k]
        self.id, self.score = ids[order], score[order]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)``."""
        return self.query, self.id, self.score
