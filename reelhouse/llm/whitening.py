"""Whitening of vectors: uncorrelated components of equal spread, by falling importance.

Every task reduces its centred rows to a triangular matrix, block by block, and these are
reduced further until one is left. It has the singular values and right singular vectors of all
rows together, without their squares ever being added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.singular import right_vectors
from reelhouse.llm.vectors import whole_vectors
from reelhouse.workspace import stored

COMPONENTS = 16
BLOCK = 4096  # rows reduced at once
MEETING = 64_000_000  # bytes of triangular matrices reduced in one task
LARGEST = 2.0**52  # no greater number is taken as an integer


def _integers(scale: float, offset: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in whole_vectors(batch.column(1)):
                values = np.clip(np.floor(scale * found), -LARGEST, LARGEST).astype("<i8") + offset
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at)),
                        pa.array(np.full(len(at), found.shape[1], np.int32)),
                        pa.array([v.tobytes() for v in values], pa.binary()),
                    ],
                    names=["id", "size", "vector"],
                )

    return rows


def _vectors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            column = batch.column("vector").slice(at, BLOCK)
            yield np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def _sums(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact sums of each dimension over a task's rows, in two halves that can't overflow."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for x in _vectors(batches, size):
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        columns = [pa.array(np.arange(size, dtype=np.int32)), pa.array(high), pa.array(low)]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "high", "low"])

    return rows


class Centred:
    """Differences from the mean: exact as whole numbers, and as doubles."""

    def __init__(self, count: int, sums: list[int]):
        self.count, self.sums = count, np.array(sums, object)
        self.whole = np.array([s // count for s in sums], np.int64)
        self.rest = np.array([s % count for s in sums], np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The squared length of ``count * x - sums``; nothing if it is beyond a long."""
        near = x - self.whole
        most = (float(np.abs(near).max(initial=0)) + 1) * self.count
        if most**2 * x.shape[1] < 2**63:
            return ((near * self.count - self.rest) ** 2).sum(axis=1).tolist()
        found = ((near.astype(object) * self.count - self.rest.astype(object)) ** 2).sum(axis=1)
        return [v if v < 2**63 else None for v in found]


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``, with as many rows as columns."""
    size = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(0, size - len(rows)), size))]), mode="r")


def _reduced(size: int, centred: Centred) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((size, size))
        for x in _vectors(batches, size):
            kept = _triangle(np.vstack([kept, centred(x)]))
        made = [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([kept.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(made, names=["part", "triangle"])

    return rows


def _met(size: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def group(key: tuple, rows: pa.Table) -> pa.Table:
        kept = np.zeros((size, size))
        for one in rows["triangle"]:
            kept = _triangle(np.vstack([kept, np.frombuffer(one.as_py()).reshape(size, size)]))
        return pa.table([pa.array([key[0].as_py()], pa.int64()), pa.array([kept.tobytes()])], ["part", "triangle"])

    return group


def _covariance(size: int, project: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the whitened rows' products, one row for each pair of components."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for x in _vectors(batches, size):
            white = project(x)
            white = np.column_stack([white, np.ones(len(white))])
            total = total + white.T @ white
        if isinstance(total, np.ndarray):
            a, b = np.indices(total.shape)
            columns = [pa.array(c.ravel()) for c in (a, b, total)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "total"])

    return rows


def whiten(
    vectors: DataFrame,
    most: int = COMPONENTS,
    scale: float = 64.0,
    offset: int = 1_000_000,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Each vector's first ``most`` whitened components, a row for each.

    Vectors are taken as integers ``floor(scale * entry) + offset``. Mean and components are those
    of the ``n`` different vectors, so copies don't count. Returns ``(key, component, n, deviation,
    whitened, explained, identity_error)``: the component from 1, the squared length of ``n`` times
    the vector less the sum of all, the value, the component's share of the variance, and how far
    the covariance of the values is from the identity at most.

    Left out are vectors that are null, empty or hold a null or non-finite entry, and those of
    another than the most frequent dimension. Components without variance don't return, so equal
    vectors alone, a single vector or an empty table give an empty result. Repeated rows and rows
    with a null key return each. Other columns are ignored. A deviation beyond a long is null.
    """
    source = vectors.select(F.col(key).cast("bigint"), vector)
    rows = stored(source.mapInArrow(_integers(scale, offset), "id bigint, size int, vector binary"), "integers")
    fit = stored(rows.select("size", "vector").distinct(), "different-vectors")
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    result = (
        f"{key} bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    fit = fit.where(F.col("size") == size).select("vector")
    count = fit.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], result)
    parts = fit.mapInArrow(_sums(size), "place int, high bigint, low bigint").groupBy("place")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    sums = {r["place"]: (int(r["high"]) << 32) + int(r["low"]) for r in parts.agg(*exact).collect()}
    centred = Centred(count, [sums[i] for i in range(size)])

    triangles = stored(fit.mapInArrow(_reduced(size, centred), "part bigint, triangle binary"), "triangles")
    together = max(2, MEETING // (8 * size * size))
    while triangles.count() > 1:
        groups = triangles.withColumn("part", F.floor(F.col("part") / together)).groupBy("part")
        triangles = stored(groups.applyInArrow(_met(size), "part bigint, triangle binary"), "triangles")
    triangle = np.frombuffer(triangles.first()["triangle"]).reshape(size, size)
    values, directions, total = right_vectors(triangle, most)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    ways = directions * np.sqrt(count / values)

    def project(x: np.ndarray) -> np.ndarray:
        return centred(x) @ ways

    products = fit.mapInArrow(_covariance(size, project), "a long, b long, total double")
    covariance = np.zeros((len(values) + 1,) * 2)
    for a, b, value in products.groupBy("a", "b").agg(F.sum("total")).collect():
        covariance[a, b] = value / count
    mean = covariance[-1, :-1]
    error = float(np.abs(covariance[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())
    explained = values / total

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for at, x in zip(range(0, len(ids), BLOCK), _vectors(iter([batch]), size), strict=True):
                each, times = np.repeat(np.arange(len(x)), len(mean)), len(x) * len(mean)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, BLOCK).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, len(mean) + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(times, count)),
                        pa.array(centred.deviation(x), pa.int64()).take(pa.array(each)),
                        pa.array(project(x).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(times, error)),
                    ],
                    names=[c.split()[0] for c in result.split(", ")],
                )

    return rows.where(F.col("size") == size).mapInArrow(whitened, result)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, a row for each.

    ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.
    """
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
