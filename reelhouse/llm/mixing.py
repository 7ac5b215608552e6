"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. A document is taken once for each whole time
its source fits into the target; the rest is a probability. The cube method turns these
probabilities into yes or no: it moves them along directions that change neither the
expected words nor the expected number of documents, until they reach 0 or 1.

Documents far longer than the others of their source would stay open to the end. They are
decided first, and the others' probabilities make up for it.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.workspace import stored

BLOCK = 5000  # documents of a source that one task balances at a time
LANDING = 12  # documents of a source whose choice settles what the flight leaves open
LONG = 3  # times the mean of all shorter documents: decided before these
LONGEST = 100  # times the mean of a source of several blocks: decided before its blocks
TINY = 1e-9


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes(source, source_size)`` with the target of each source.

    ``weights`` repeat over the sources in code point order, null last. The targets add up
    to ``share`` times all sizes; one stops at ``most`` times its source, and the others
    share the excess by weight.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    # In order of limit per weight, the sources that stop at their limit come first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    on = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    return (
        sizes.select("source", "source_size", weight.cast("double").alias("weight"), limit.alias("limit"))
        .withColumn("all", F.sum("source_size").over(all_rows) * share)
        .withColumn("left", F.col("all") - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)))
        .withColumn("unit", F.col("left") / F.sum("weight").over(on))
        .withColumn("free", F.col("limit") / F.col("weight") > F.col("unit"))
        .withColumn("level", F.max(F.when(F.col("free"), F.col("unit"))).over(all_rows))
        .withColumn("target", F.when(F.col("free"), F.col("weight") * F.col("level")).otherwise(F.col("limit")))
        .select("source", "source_size", "target")
    )


def choose(size: float, chance: float, spare: float, room: float, rng: random.Random) -> int:
    """Whether to take a document when the others can give up ``spare`` words or add ``room``."""
    over, under = size * (1 - chance) - spare, size * chance - room
    if max(over, under) <= 0:
        return int(rng.random() < chance)
    return int(over < under)


def settle(sizes: list[float], chances: list[float], rng: random.Random) -> None:
    """Decides the documents far longer than those after them, which make up for it.

    ``sizes`` fall. The sum of chances times sizes stays as it is, if the others suffice.
    """
    size, chance = np.array(sizes, float), np.array(chances, float)
    after = size.sum() - np.cumsum(size)
    for i in range(len(size) - 1):
        if size[i] * (len(size) - 1 - i) <= LONG * after[i]:
            break
        rest = chance[i + 1 :]
        spare = float(size[i + 1 :] @ rest)
        room = float(after[i]) - spare
        taken = choose(size[i], chance[i], spare, room, rng)
        more = size[i] * (chance[i] - taken)  # words the others are to add
        if more > 0:
            rest += (1 - rest) * min(1.0, more / room if room > 0 else 1.0)
        elif more < 0:
            rest *= 1 - min(1.0, -more / spare if spare > 0 else 1.0)
        chance[i] = taken
    chances[:] = chance.tolist()


def _longest(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Decides the longest documents of a large source; all others have one chance."""
    rows = rows.sort_values(["size", "key"], ascending=[False, True], kind="stable")
    rng = random.Random(zlib.crc32(repr(group).encode()))
    left = float(rows["source_size"].iloc[0])
    due, made = left * rows["chance"].iloc[0], []
    for size in rows["size"].astype(float):
        chance = min(1.0, max(0.0, due / left))
        left -= size
        made.append(float(choose(size, chance, chance * left, (1 - chance) * left, rng)))
        due -= size * made[-1]
    return rows.assign(chance=made)


def fly(sizes: list[float], chances: list[float], rng: random.Random) -> None:
    """Moves ``chances`` in place until at most two aren't 0 or 1.

    Sums of chances and of chances times sizes stay as they are.
    """
    active: list[int] = []
    for unit in range(len(sizes)):
        if not TINY < chances[unit] < 1 - TINY:
            chances[unit] = round(chances[unit])
            continue
        active.append(unit)
        while len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            up = down = math.inf
            for i, step in zip(active, way, strict=True):
                if step:
                    to_one, to_zero = (1 - chances[i]) / abs(step), chances[i] / abs(step)
                    up = min(up, to_one if step > 0 else to_zero)
                    down = min(down, to_zero if step > 0 else to_one)
            move = up if rng.random() * (up + down) < down else -down
            for i, step in zip(active, way, strict=True):
                chances[i] += move * step
                if not TINY < chances[i] < 1 - TINY:
                    chances[i] = round(chances[i])
            active = [i for i in active if 0 < chances[i] < 1]


def land(sizes: list[float], chances: list[float], expected: float) -> None:
    """Decides the few open units so that the words taken come closest to ``expected``."""
    rest = [i for i, p in enumerate(chances) if 0 < p < 1]
    taken = sum(size for size, p in zip(sizes, chances, strict=True) if p == 1)
    ways = np.arange(1 << len(rest))[:, None] >> np.arange(len(rest)) & 1
    words = ways @ np.array([sizes[i] for i in rest], float) + taken
    for i, x in zip(rest, ways[np.abs(words - expected).argmin()].tolist(), strict=True):
        chances[i] = x


def _balance(last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def block(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that what stays open is small.
        rows = rows.sort_values(["size", "key"], ascending=[False, True], kind="stable")
        sizes, chances = rows["size"].astype(float).tolist(), rows["chance"].tolist()
        expected = sum(size * p for size, p in zip(sizes, chances, strict=True))
        rng = random.Random(zlib.crc32(repr(group).encode()))
        if last:
            settle(sizes, chances, rng)
        # The last block keeps a few documents of all sizes back for the landing.
        free = [i for i, p in enumerate(chances) if TINY < p < 1 - TINY]
        held = set(free[:: max(1, -(-len(free) // LANDING))]) if last else set()
        flying = [i for i in range(len(sizes)) if i not in held]
        moved = [chances[i] for i in flying]
        fly([sizes[i] for i in flying], moved, rng)
        for i, p in zip(flying, moved, strict=True):
            chances[i] = p
        if last:
            land(sizes, chances, expected)
        return rows.assign(chance=[float(p) for p in chances])

    return block


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``(key, size, source_size, target, copies)`` per row: how often the mix takes it.

    ``size`` is the number of words (runs without ASCII white space; null: 0). See
    :func:`targets` for the other arguments. The words taken of a source differ from its
    target by less than a small document, unless its other documents can't make up for a
    long one; ``copies`` never exceeds ``most``, rounded up.
    The result depends on nothing but the rows, so reruns agree.

    Rows with a null source form a source of their own. Repeated rows and rows with a null
    key are decided one by one. Sources without words have target 0. Other columns are
    ignored. An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    units = stored(
        documents.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")),
        "sizes",
    )
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = stored(sources, "sources")
    aims = targets(sources.select("source", "source_size"), weights, share, most)
    aims = stored(aims.join(sources.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "targets")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    near = F.round(ratio)
    times = F.when(F.abs(ratio - near) < TINY, near).otherwise(ratio)
    aims = aims.withColumnRenamed("source", "s").withColumn("times", times)
    open_ = units.join(aims, F.col("source").eqNullSafe(F.col("s"))).select(
        "key", "source", "size", "source_size", "target", "rows",
        F.floor("times").alias("whole"),
        (F.col("times") - F.floor("times")).alias("chance"),
    )
    large = F.col("rows") > BLOCK
    longest = large & (F.col("size") * F.col("rows") > LONGEST * F.col("source_size"))
    first = stored(open_.where(longest).groupBy("source").applyInPandas(_longest, open_.schema), "longest")
    gone = first.groupBy(F.col("source").alias("s")).agg(
        F.sum("size").alias("gone"), F.sum(F.col("size") * F.col("chance")).alias("got")
    )
    rest = (F.col("chance") * F.col("source_size") - F.col("got")) / (F.col("source_size") - F.col("gone"))
    chance = F.when(F.col("gone") < F.col("source_size"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), rest)))
    open_ = (
        open_.where(~longest)
        .join(gone, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("chance", F.coalesce(chance, "chance"))
        .select(first.columns)
    )
    # A source's last block has all its documents or, of a large source, some of all sizes.
    late = ~large | (F.pmod(F.xxhash64("key", "size", F.lit("last")), F.col("rows")) < BLOCK // 2)
    final, open_ = open_.where(late), open_.where(~late)
    largest = sources.agg(F.max("rows")).first()[0] or 0
    settled = F.col("chance").isin(0.0, 1.0)
    done = [first]
    while largest > BLOCK // 2:
        blocks = F.ceil(F.col("rows") / BLOCK)
        block = F.pmod(F.xxhash64("key", "size"), blocks).alias("block")
        moved = stored(open_.groupBy("source", block).applyInPandas(_balance(False), open_.schema), "balanced")
        done.append(moved.where(settled))
        largest = 2 * math.ceil(largest / BLOCK)  # each block leaves two at most
        open_ = moved.where(~settled).withColumn("rows", 2 * blocks)
    final = final.unionByName(open_)
    done.append(stored(final.groupBy("source").applyInPandas(_balance(True), final.schema), "landed"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("bigint").alias("copies")
    return out.select(F.col("key").alias(key), "size", "source_size", "target", copies)


def take(documents: DataFrame, decisions: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` with each row repeated as often as ``decisions(key, copies)`` says.

    Rows that share a key follow the largest of their decisions; rows with a null key or
    without a decision aren't taken. The columns stay as they are.
    """
    times = decisions.groupBy(F.col(key).alias("decided_key")).agg(F.max("copies").alias("decided_copies"))
    rows = documents.join(times.where("decided_copies > 0"), documents[key] == F.col("decided_key"))
    return rows.select(
        *(documents[c] for c in documents.columns),
        F.explode(F.sequence(F.lit(1), F.col("decided_copies"))).alias("decided_turn"),
    ).drop("decided_turn")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words a mix takes of every document: 3:1:2 over the sources, 150% of all words.

    ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and ``taken``.
    """
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
