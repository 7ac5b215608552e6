"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found without comparing all pairs. The 64 bits
form a ring of ``max_distance + 1`` segments. If two fingerprints differ in at most
``max_distance`` bits, some chain of consecutive segments keeps every one of its partial
sums of differences within its proportional share of the budget. So a chain exists whose
first segment is equal and whose first two segments differ in one bit at most: that is the
join key. Longer chains prune the candidates before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.frames import as_bytes, portions
from reelhouse.workspace import stored

HASH_SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, and repeated
    shingles count each time. A text with fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    hashed = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    shingles = map(hashed, map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)))
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        block = np.fromiter(shingles, np.uint64, min(BLOCK, total - at))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(
    documents: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, bits)`` of every document; ``bits`` is the fingerprint as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            bits = [fingerprint(x, shingle_words) for x in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits, pa.int64())], names=["key", "bits"]
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(rows, f"key {kind}, bits bigint")


def _rotated(bits: Column, by: int) -> Column:
    """``bits`` turned on its ring so that bit ``by`` comes first."""
    return bits if by == 0 else F.shiftrightunsigned(bits, by).bitwiseOR(F.shiftleft(bits, 64 - by))


def _mask(length: int) -> int:
    """The lowest ``length`` of 64 bits, as a signed long."""
    return (1 << length) - 1 if length < 64 else -1


def close_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of the values in ``distinct(bits)`` at 1 to ``max_distance`` bits.

    ``max_distance`` is 2 to 15. A pair can appear more than once.
    """
    segments = max_distance + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    exact, flipped, within = [], [], F.lit(False)
    for turn in range(segments):
        # Bits in the chain of the first 1, 2, ... segments from here on.
        ends = [(edges[(turn + n) % segments] - edges[turn]) % 64 or 64 for n in range(1, segments + 1)]
        chain = _rotated(F.col("bits"), edges[turn]).bitwiseAND(F.lit(_mask(ends[1])))
        exact.append(F.struct(F.lit(turn).alias("turn"), chain.alias("chain")))
        for flip in (0, *(1 << bit for bit in range(ends[0], ends[1]))):
            flipped.append(
                F.struct(F.lit(turn).alias("turn"), chain.bitwiseXOR(F.lit(flip)).alias("chain"))
            )
        differs, fits = _rotated(F.col("a").bitwiseXOR(F.col("b")), edges[turn]), F.col("turn") == turn
        for length in range(3, segments + 1):
            share = length * max_distance // segments
            fits &= F.bit_count(differs.bitwiseAND(F.lit(_mask(ends[length - 1])))) <= share
        within |= fits
    index = distinct.select(F.col("bits").alias("b"), F.inline(F.array(*exact)))
    probe = distinct.select(F.col("bits").alias("a"), F.inline(F.array(*flipped)))
    return probe.join(index, ["turn", "chain"]).where((F.col("a") != F.col("b")) & within).select("a", "b")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(key, bits, group)`` per row: the fingerprint and the smallest key reachable by links.

    Rows link if their fingerprints differ in at most ``max_distance`` bits. Texts that are
    null, empty or blank have fingerprint 0 and link like any other. Repeated rows each
    return once. Rows with a null key take part but never name a group; ``group`` is null
    if all keys of a group are. Other columns of ``documents`` are ignored, so their names
    can't clash. An empty table gives an empty result.

    Documents with equal fingerprints stand for one node, so thousands of copies cost one
    comparison, and nothing grows with the square of a group.
    """
    prints = stored(fingerprints(documents, shingle_words, key, text), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("key").alias("first"))
    found = components(close_pairs(nodes.select("bits"), max_distance))
    rooted = nodes.join(found, nodes["bits"] == found["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    rooted = stored(rooted, "fingerprint-groups")
    groups = rooted.groupBy("root").agg(F.min("first").alias("group"))
    labels = rooted.join(groups, "root").select("bits", "group")
    return prints.join(labels, "bits").select(F.col("key").alias(key), "bits", "group")


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates.

    ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest ``doc_id`` of
    the group). Four-word shingles; up to four differing bits link.
    """
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )
