"""Near-duplicate vectors by p-stable hashing, checked by their exact cosine.

Normalised vectors are projected on random directions; the rounded projections of a table
name a bucket. Close vectors share a bucket in some table with high probability. Only
vectors of one bucket are compared, by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.vectors import whole_vectors
from reelhouse.workspace import stored

TABLES = 20
PROJECTIONS = 8  # of a table
CELL = 1.8  # width of a rounded projection
BLOCK = 2048  # vectors of a bucket compared in one task


def _unit(found: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square overflows or vanishes."""
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.sqrt((found**2).sum(axis=1, keepdims=True))


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, found in whole_vectors(batch.column(1)):
            fine = (found != 0).any(axis=1)
            at, found = at[fine], found[fine] + 0.0  # no negative zeros
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array([v.tobytes() for v in found], pa.binary())],
                names=["id", "vector"],
            )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's bucket in every table, and turns it to length one."""
    for batch in batches:
        raw = batch.column(1)
        sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            found = np.frombuffer(b"".join(raw.take(pa.array(at)).to_pylist()), float).reshape(len(at), -1)
            found = _unit(found)
            rng = np.random.default_rng(found.shape[1])
            ways = rng.normal(size=(found.shape[1], TABLES * PROJECTIONS))
            cells = np.floor(found @ ways / CELL + rng.random(TABLES * PROJECTIONS)).astype(np.int64)
            mix = rng.integers(1, 1 << 62, PROJECTIONS) | 1
            buckets = (cells.reshape(len(at), TABLES, PROJECTIONS) * mix).sum(axis=2) + int(size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)),
                    pa.array([v.tobytes() for v in found], pa.binary()),
                    batch.column(2).take(pa.array(at)),
                    pa.array(list(buckets), pa.list_(pa.int64())),
                ],
                names=["id", "vector", "copies", "buckets"],
            )


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``count`` by the links ``a``-``b``."""
    root = np.arange(count)
    while True:
        now = root.copy()
        np.minimum.at(now, a, root[b])
        np.minimum.at(now, b, root[a])
        now = now[now]
        if (now == root).all():
            return root
        root = now


def _compare(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted by group, rows to ``(id, links, root)``: what one comparison adds to a vector."""

    def links(table: int, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, copies: np.ndarray, buckets: np.ndarray, cross: bool):
        if cross:  # two blocks of a large bucket
            left, right = np.flatnonzero(own), np.flatnonzero(~own)
            a, b = np.nonzero(vectors[left] @ vectors[right].T >= least)
            a, b = left[a], right[b]
        else:
            close = vectors @ vectors.T >= least
            if np.count_nonzero(close) <= len(ids):
                return None
            a, b = np.nonzero(np.triu(close, 1))
        for earlier in range(table):  # a pair counts in the first table that joins it
            new = buckets[a, earlier] != buckets[b, earlier]
            a, b = a[new], b[new]
        if not len(a):
            return None
        count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = np.flatnonzero(count)
        return ids[some], count[some].astype(np.int64), ids[_roots(len(ids), a, b)[some]]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            group = table.column("pair").to_numpy()
            full = int(np.flatnonzero(group != group[-1])[-1]) + 1 if (group != group[-1]).any() else 0
            if full:
                yield table.slice(0, full)
            held = table.slice(full).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            pair, number = table.column("pair").to_numpy(), table.column("table").to_numpy()
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            own, cross = (table.column(c).to_numpy() for c in ("own", "cross"))
            buckets = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
            raw = table.column("vector").to_pylist()
            out = [(np.zeros(0, np.int64),) * 3]
            cuts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            for start, end in zip(cuts, np.append(cuts[1:], len(pair)), strict=True):
                if end - start < 2 or len(set(map(len, raw[start:end]))) > 1:
                    continue
                at = slice(start, end)
                vectors = np.frombuffer(b"".join(raw[at]), float).reshape(end - start, -1)
                found = links(number[start], ids[at], vectors, own[at], copies[at], buckets[at], cross[start])
                if found:
                    out.append(found)
            columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "links", "root"])

    return rows


def linked_vectors(
    vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(key, n_links, component)`` per row: direct links and the smallest key reachable.

    Rows link if their cosine is ``least`` or more and a table puts them in one bucket: at
    a cosine of 0.9 that finds 97 of 100 links, at 0.95 and above practically all. No other
    rows link. Equal vectors stand for one node, and a large bucket is compared in blocks.

    Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, nor do rows with a null key. Repeated rows count as further vectors. Vectors of
    different dimensions don't link. Other columns are ignored; an empty table gives an
    empty result.
    """
    source = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    clean = stored(source.where("id is not null").mapInArrow(_clean, "id bigint, vector binary"), "vectors")
    nodes = clean.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    hashed = stored(
        nodes.select(F.col("first").alias("id"), "vector", "copies").mapInArrow(
            _hashed, "id bigint, vector binary, copies bigint, buckets array<bigint>"
        ),
        "buckets",
    )
    placed = hashed.select("id", F.posexplode("buckets").alias("table", "bucket"))
    sizes = placed.groupBy("table", "bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK)
    placed = placed.join(sizes, ["table", "bucket"]).withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    placed = placed.select(
        "id",
        "table",
        F.xxhash64("table", "bucket", low, high).alias("pair"),
        (F.col("block") == low).alias("own"),
        (low != high).alias("cross"),
    )
    found = (
        placed.join(hashed, "id")
        .select("id", "table", "pair", "own", "cross", "vector", "copies", "buckets")
        .repartition("pair")
        .sortWithinPartitions("pair")
        .mapInArrow(_compare(least), "id bigint, links bigint, root bigint")
    )
    found = stored(found, "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        nodes.join(counts, nodes["first"] == counts["id"], "left")
        .join(roots, nodes["first"] == roots["node"], "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "first").alias("component"),
        )
    )
    members = clean.join(groups, "vector").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component")
    )
    return (
        source.select("id")
        .join(members, "id", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every embedding, by a cosine of 0.9 or more.

    ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (it is its group's smallest id).
    """
    found = linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(
        "vec_id",
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("component") == F.col("vec_id")).alias("kept"),
    )
