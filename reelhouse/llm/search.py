"""Exact search for the largest inner products, with tables of distances to pivots.

The distances of two vectors to a pivot differ by no more than the vectors' own distance.
So the largest such difference over many pivots bounds the distance from below, and the
inner product from above. Candidates are evaluated from the highest bound on, until the next
bound is under the current k-th score: no later candidate can be better. A few queries go
through the candidates together, so that their inner products are one product of matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shards import Best, Cells, asked_point, largest_products, squares
from reelhouse.llm.vectors import whole_vectors
from reelhouse.workspace import stored

PIVOTS = 32  # of a shard
TOGETHER = 64  # queries looked at together
STEP = 512  # candidates evaluated at once, at most


def _integers(scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in whole_vectors(batch.column(1)):
                values = np.clip(np.floor(scale * found), -(2.0**62), 2.0**62).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at)),
                        pa.array(np.full(len(at), found.shape[1], np.int32)),
                        pa.array([v.tobytes() for v in values], pa.binary()),
                        pa.array(squares(values)),
                    ],
                    names=["id", "size", "vector", "length"],
                )

    return rows


def exact_kind(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest type whose inner products of these vectors are exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    return next((t for t, top in ((np.float32, 2**24), (np.float64, 2**52), (np.int64, 2**62)) if most < top), object)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each query's inner products with every row; the nearest long if beyond one."""
    found = queries @ rows.T
    return (np.clip(found, 1 - 2**63, 2**63 - 1) if rows.dtype == object else found).astype(np.int64)


def _to_pivots(lifted: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squares(lifted - p) for p in pivots]))


def _build(rows: np.ndarray, ids: np.ndarray, cells: Cells) -> bytes:
    """The rows of a shard and their distances to pivots, which are some of them."""
    lifted = cells.lift(rows)
    pivots = lifted[np.linspace(0, len(rows) - 1, min(PIVOTS, len(rows))).astype(int)]
    parts = [ids.astype("<i8"), rows, pivots, _to_pivots(lifted, pivots)]
    return b"".join([np.array([len(ids), len(pivots)], "<i8").tobytes(), *(p.tobytes() for p in parts)])


def _read(shard: bytes, width: int) -> list[np.ndarray]:
    count, pivots = np.frombuffer(shard, "<i8", 2)
    out, at = [], 16
    for kind, shape in (
        ("<i8", (count,)), ("<i8", (count, width)), ("<f8", (pivots, width + 1)), ("<f8", (pivots, count)),
    ):
        size = int(np.prod(shape))
        out.append(np.frombuffer(shard, kind, size, at).reshape(shape))
        at += 8 * size
    return out


def _search(
    shard: bytes, queries: np.ndarray, own: np.ndarray, levels: np.ndarray, cells: Cells, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, rows, pivots, theirs = _read(shard, queries.shape[1])
    kind, out = exact_kind(queries, rows), []
    asked, rows = queries.astype(kind), rows.astype(kind)
    for first in range(0, len(queries), TOGETHER):
        who = slice(first, first + TOGETHER)
        best = Best(levels[who], k, np.int64)
        distance = np.zeros((len(best.levels), len(ids)))
        for mine, their in zip(_to_pivots(asked_point(queries[who]), pivots), theirs, strict=True):
            apart = mine[:, None] - their
            np.maximum(distance, np.abs(apart, out=apart), out=distance)
        both = squares(queries[who])[:, None] + cells.longest
        bound = (both - distance**2) / 2 + 1e-9 * both + 1e-6  # for rounding
        highest = bound.max(axis=0)
        order, at, step = np.argsort(-highest), 0, STEP // 8
        while at < len(ids) and highest[order[at]] >= best.levels.min():
            some = order[at : at + step]
            some = some[(bound[:, some] >= best.levels[:, None]).any(axis=0)]
            score = products(asked[who], rows[some])
            query, column = np.nonzero((score >= best.levels[:, None]) & (ids[some] != own[who, None]))
            best.add(query, ids[some[column]], score[query, column])
            at, step = at + step, min(2 * step, STEP)
        query, row, score = best.found()
        out.append((query + first, row, score))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` rows with the highest inner products.

    Vectors are compared as integers ``floor(scale * component)``. ``queries`` is a
    condition on ``key`` that says which rows ask; each is compared with every row that
    has another key. Ties go to the smaller key; with fewer than ``k`` others, all return.

    Vectors that are null, empty or hold a null or non-finite component take no part, nor
    do rows with a null key; vectors of different dimensions aren't compared. A repeated
    query row returns once. Repeated other rows count each. Other columns are ignored. A
    score beyond the range of a long is given as the nearest long.
    """
    source = vectors.select(F.col(key).cast("bigint"), vector).where(F.col(key).isNotNull())
    schema = "id bigint, size int, vector binary, length double"
    rows = stored(source.mapInArrow(_integers(scale), schema), "integers")
    asking = source.where(queries).select(F.col(key).alias("id"))
    return largest_products(rows, asking, k, _build, _search, "<i8").withColumnRenamed("id", key)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20.

    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (integer inner product).
    """
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
