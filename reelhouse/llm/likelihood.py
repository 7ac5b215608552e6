"""Log-probabilities of texts under a word-pair model kept in a Bloom filter.

How often word follows word is counted over the whole corpus, rounded to steps of a log
scale, and stored in a Bloom filter: a pair at step 3 is entered as (pair, 1), (pair, 2) and
(pair, 3), and reading asks for one after the other until the answer is no.

P(word | before) = (pair's count + PRIOR * P(word)) / (count of the word before + PRIOR).

The filter grows with the corpus, so it is a table of shards of bounded size, each with the
exact counts of its share of the words. Texts are scored in portions: a portion asks each shard
once for all its different words and pairs there, and adds the answers up for every text. The
table can be kept and used for texts that weren't part of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelhouse.llm.frames import as_bytes, portions
from reelhouse.llm.samples import held_out
from reelhouse.workspace import stored

FOLDS = 10
END = b"\n"  # the token after the last word; no word contains white space
STEP = 1.5  # ratio of neighbouring steps of the log scale
PROBES = 4
ROOM = 8  # bits per entry
PRIOR = 50.0  # weight of a word's own share against the pairs seen
SMOOTH = 0.1  # added to each word's count
PORTION = 2_000_000  # tokens that a task counts or scores together
SHARD = 32_000_000  # bytes of text for each shard of the filter
MARK = b" \xff "  # stands for the end when tokens are hashed
FACTOR = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
SPARE = np.uint64(16)  # bits of a pair's hash that aren't kept
MODEL = "shard bigint, shards bigint, words binary, counts binary, bits binary, top int, tokens bigint, vocabulary bigint"


def tokens(text: bytes) -> list[bytes]:
    """Words (runs without ASCII white space, A-Z lower-cased), then the end."""
    return [*text.lower().split(), END]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all others."""
    x = x * FACTOR
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> HALF


BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
BYTES[list(b" \t\n\r\v\f")] = 0


def hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each token of ``texts`` in a row, and each text's number of tokens."""
    values = BYTES[np.frombuffer(b"".join(part for x in texts for part in (x.lower(), MARK)), np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), FACTOR))
    found = np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0])
    marks = np.cumsum([len(x) + len(MARK) for x in texts]) - 2
    return mixed(found), np.diff(np.searchsorted(starts, marks), prepend=-1)


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed: first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """What was given to :func:`packed`."""
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


class CountFilter:
    """A Bloom filter of pairs with counts on a log scale."""

    def __init__(self, bits: np.ndarray, top: int):
        self.bits, self.top = bits, top  # eight bits a byte; the highest step

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter with room for these pairs."""
        steps = 1 + np.floor(np.log(counts) / math.log(STEP) + 1e-9).astype(np.int64)
        size = max(64, int(steps.sum()) * ROOM)
        made = cls(np.zeros((1 << (size - 1).bit_length()) // 8, np.uint8), int(steps.max(initial=0)))
        bits = np.zeros(len(made.bits) * 8, bool)
        for step in range(1, made.top + 1):
            for at in made._places(pairs[steps >= step], step):
                bits[at] = True
        made.bits = np.packbits(bits, bitorder="little")
        return made

    def _places(self, pairs: np.ndarray, step: int) -> Iterator[np.ndarray]:
        x = mixed(pairs ^ np.uint64(step << 48))
        ahead = x >> np.uint64(17) | np.uint64(1)
        for _ in range(PROBES):
            yield x & np.uint64(len(self.bits) * 8 - 1)
            x = x + ahead

    def steps(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's step; 0 if it isn't in the filter."""
        steps, asked = np.zeros(len(pairs), np.uint8), np.arange(len(pairs))
        for step in range(1, self.top + 1):
            found = np.ones(len(asked), np.uint8)
            for at in self._places(pairs[asked], step):
                found &= self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)
            asked = asked[found > 0]
            if not len(asked):
                break
            steps[asked] = step
        return steps


def middles(top: int) -> np.ndarray:
    """The count that each step up to ``top`` stands for: the middle of its whole numbers."""
    first = np.ceil(STEP ** np.arange(-1.0, top + 1) - 1e-9)
    return np.append(0.0, (first[1:-1] + first[2:] - 1) / 2)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values, rising, and the place of each value among them."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(values)]
    place = np.empty(len(values), np.uint32)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def pairs_of(tokens_: np.ndarray) -> np.ndarray:
    """A 48-bit hash of each token with the one before; the end also stands before a first word."""
    before = np.append(tokens_[-1], tokens_[:-1])
    return mixed(tokens_ ^ before * FACTOR) >> SPARE


def by_shard(words: np.ndarray, pairs: np.ndarray, shards: int) -> Iterator[tuple[int, slice, slice]]:
    """The shards that rising ``words`` and ``pairs`` belong to: each has its range of hashes."""
    homes = [(x >> HALF) * np.uint64(shards) >> HALF for x in (words, pairs << SPARE)]
    own = np.union1d(*homes)
    cuts = [np.searchsorted(home, own, side).tolist() for home in homes for side in ("left", "right")]
    for shard, a, b, c, d in zip(own.tolist(), *cuts, strict=True):
        yield shard, slice(a, b), slice(c, d)


def rising(values: np.ndarray) -> bytes:
    """Rising numbers, packed by their differences."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def joined(column: pa.ChunkedArray) -> tuple[np.ndarray, list[int]]:
    """The numbers that :func:`rising` packed in each row, in a row, and where rows after the first start."""
    parts = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in column.to_pylist()]
    return np.concatenate(parts), np.cumsum([len(x) for x in parts])[:-1].tolist()


def _gathered(
    batches: Iterator[pa.RecordBatch], column: int
) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Portions of texts: their rows, each text's number of tokens, and the tokens' hashes."""
    rows, sizes, found, count = [], [], [], 0
    for batch in portions(batches, column, most_bytes=1_000_000):
        now, size = hashes(as_bytes(batch.column(column)))
        rows.append(batch.select([0]))
        sizes.append(size)
        found.append(now)
        count += len(now)
        if count >= PORTION:
            yield rows, np.concatenate(sizes), np.concatenate(found)
            rows, sizes, found, count = [], [], [], 0
    if found:
        yield rows, np.concatenate(sizes), np.concatenate(found)


def _count(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to the counts of their words and pairs, a row per portion and shard."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, now in _gathered(batches, 0):
            (words, word), (pairs, pair) = distinct(now), distinct(pairs_of(now))
            times, seen = (np.bincount(x).astype(np.uint32) for x in (word, pair))
            out = [
                (shard, rising(words[w]), packed(times[w]), rising(pairs[p]), packed(seen[p]))
                for shard, w, p in by_shard(words, pairs, shards)
            ]
            kinds = [pa.int64(), *[pa.binary()] * 4]
            made = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(made, names=["shard", "words", "times", "pairs", "seen"])

    return rows


def _build(shards: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up the counts of a shard and enters its pairs into a filter."""

    def added(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        each, place = distinct(joined(keys)[0])
        times = np.concatenate([unpacked(x, np.uint32) for x in counts.to_pylist()])
        return each, np.bincount(place, times, len(each)).astype(np.int64)

    def shard(rows: pa.Table) -> pa.Table:
        words, times = added(rows["words"], rows["times"])
        made = CountFilter.of(*added(rows["pairs"], rows["seen"]))
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "shards": pa.array([shards], pa.int64()),
                "words": pa.array([rising(words)], pa.binary()),
                "counts": pa.array([packed(times)], pa.binary()),
                "bits": pa.array([made.bits.tobytes()], pa.binary()),
                "top": pa.array([made.top], pa.int32()),
                "tokens": pa.array([int(times.sum())], pa.int64()),
                "vocabulary": pa.array([len(words)], pa.int64()),
            }
        )

    return shard


def _shards(texts: DataFrame) -> int:
    """Shards for a corpus of the size of ``texts(text)``."""
    return max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD))


def learn(texts: DataFrame) -> DataFrame:
    """The model of all rows of ``texts(text)``: a written table with one row per shard.

    Null and empty texts count as an end token each. No rows give an empty model, under which
    every word is unknown.
    """
    shards = _shards(texts)
    counts = texts.mapInArrow(_count(shards), "shard bigint, words binary, times binary, pairs binary, seen binary")
    return stored(counts.groupBy("shard").applyInArrow(_build(shards), MODEL), "pair-filter")


def _ask(shards: int, blocks: int, kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to portions: a row that keeps the texts' tokens, and a row for each shard that is asked."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (some, sizes, now) in enumerate(_gathered(batches, 1), TaskContext.get().partitionId() << 32):
            (words, word), pairs = distinct(now), distinct(pairs_of(now))[0]
            asked = [(s, rising(words[w]), rising(pairs[p])) for s, w, p in by_shard(words, pairs, shards)]
            own, part_words, part_pairs = zip((-1 - number, rising(words), None), *asked, strict=True)
            none = [None] * len(asked)
            keys = [k for batch in some for k in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number] * len(own), pa.int64()),
                    pa.array(own, pa.int64()),
                    pa.array([number % blocks] * len(own), pa.int64()),
                    pa.array(part_words, pa.binary()),
                    pa.array(part_pairs, pa.binary()),
                    pa.array([keys, *none], pa.list_(kind)),
                    pa.array([packed(sizes.astype(np.int64)), *none], pa.binary()),
                    pa.array([packed(word), *none], pa.binary()),
                ],
                names=["portion", "shard", "block", "words", "pairs", "keys", "sizes", "places"],
            )

    return rows


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Replaces the words that a shard is asked for by their counts, the pairs by their steps."""
    if asked.num_rows and asked["shard"][0].as_py() >= 0:
        (words, ends), (pairs, cuts) = joined(asked["words"]), joined(asked["pairs"])
        counts, steps = np.zeros(len(words), np.int64), np.zeros(len(pairs), np.uint8)
        if model.num_rows:
            own = model.to_pylist()[0]
            known = np.cumsum(unpacked(own["words"], np.uint64), dtype=np.uint64)
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            if len(known):
                counts = np.where(known[at] == words, unpacked(own["counts"], np.int64)[at], 0)
            steps = CountFilter(np.frombuffer(own["bits"], np.uint8), own["top"]).steps(pairs)
        for name, values, parts in (("words", counts, ends), ("pairs", steps, cuts)):
            made = pa.array([packed(x) for x in np.split(values, parts)], pa.binary())
            asked = asked.set_column(asked.schema.get_field_index(name), name, made)
    return asked.drop_columns(["block"])


def _add_up(total: int, vocabulary: int) -> Callable[[pa.Table], pa.Table]:
    """The sums of each text of a portion, from the answers of all shards."""

    def portion(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")  # the texts come first, then words and pairs in their order
        texts, answers = rows.slice(0, 1).to_pylist()[0], rows.slice(1)
        place, sizes = unpacked(texts["places"], np.uint32), unpacked(texts["sizes"], np.int64)
        words = np.cumsum(unpacked(texts["words"], np.uint64), dtype=np.uint64)
        pair = distinct(pairs_of(words[place]))[1]
        counts = np.concatenate([unpacked(x, np.int64) for x in answers["words"].to_pylist()])
        steps = np.concatenate([unpacked(x, np.uint8) for x in answers["pairs"].to_pylist()])
        share = (counts + SMOOTH) / (total + SMOOTH * (vocabulary + 1))
        seen = middles(int(steps.max()))[steps]
        # Each token of a text is once the word before, so its count can be taken off in its own place.
        score = np.log10(seen[pair] + PRIOR * share[place]) - np.log10(counts + PRIOR)[place]
        starts = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "row": rows["keys"].slice(0, 1).combine_chunks().flatten(),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((counts > 0).astype(np.int64)[place], starts),
                "base_score": np.add.reduceat(np.log10(share)[place], starts),
                "score": np.add.reduceat(score, starts),
            }
        )

    return portion


def score(documents: DataFrame, model: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` per key, by a model of :func:`learn`.

    ``n_known`` counts tokens that the model has met, ``train_tokens`` all tokens it was made
    from. ``base_score`` is the log10 probability of the text if words were drawn one by one,
    ``score`` that of the pair model.

    A null or empty text is the end token alone. Rows that share a key return as one, with
    their sums; so do rows with a null key. Other columns are ignored. An empty table gives an
    empty result.
    """
    source = documents.select(F.col(key).alias("row"), F.col(text).alias("text"))
    sizes = model.agg(F.max("shards"), F.sum("tokens"), F.sum("vocabulary")).first()
    shards, total, vocabulary = (x or 0 for x in sizes)
    shards = max(1, shards)
    blocks = math.ceil(_shards(source) / shards)  # more texts than the model was made from: shards are copied
    field = source.schema["row"].dataType
    kept = f"keys array<{field.simpleString()}>, sizes binary, places binary"
    asked = source.mapInArrow(
        _ask(shards, blocks, to_arrow_type(field)),
        f"portion bigint, shard bigint, block bigint, words binary, pairs binary, {kept}",
    )
    copies = model.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    answers = (
        asked.groupBy("shard", "block")
        .cogroup(copies.groupBy("shard", "block"))
        .applyInArrow(_answer, f"portion bigint, shard bigint, words binary, pairs binary, {kept}")
    )
    sums = "n_tokens bigint, n_known bigint, base_score double, score double"
    found = answers.groupBy("portion").applyInArrow(
        _add_up(total, vocabulary), f"row {field.simpleString()}, {sums}"
    )
    return (
        found.groupBy("row")
        .agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
        .select(
            F.col("row").alias(key),
            "n_tokens",
            "n_known",
            F.lit(total).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        )
    )


def score_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`score` of all ``documents`` by a model of nine tenths of them, with ``held_out`` for the others.

    Which are held out depends on the key; rows with a null key count as training rows.
    """
    learnt = documents.where(~held_out(key, FOLDS)).select(F.col(text).alias("text"))
    scored = score(documents, learn(learnt), key, text)
    return scored.select(key, held_out(key, FOLDS).alias("held_out"), *scored.columns[1:])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents not held out.

    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
