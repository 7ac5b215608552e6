"""Phrases whose words occur together far more often than apart.

Words are numbered by falling frequency, so neighbours in the text form a table of pairs whose
busy part lies in one corner. Each task counts square tiles of it: busy ones in a dense array,
the others as sorted lists. Frequent pairs are then numbered in the same way and take the place of
the words. Two neighbouring pairs share a word, so a pair of pairs is a phrase of three words,
and so on. A phrase is only counted if both its parts are frequent, as they must be.

Workers know the numbers of the most frequent words and pairs, a bounded number. Others that are
frequent keep a hash of 62 bits as their number; a bitmap of fixed size tells them from rare
ones. Where it errs, rare phrases are counted too and dropped afterwards.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.frames import as_bytes, portions
from reelhouse.llm.likelihood import mixed
from reelhouse.workspace import stored

WORDS = 1 << 18  # most frequent words, known to every worker
LONG = 64  # bytes; no longer word is among them
PAIRS = 1 << 20  # most frequent phrases of each length, known to every worker
BITS = 1 << 27  # of the bitmap of all others
TILE = 512  # numbers on each side of a tile
BUSY = TILE * TILE // 8  # pairs of a portion that make a tile dense
DENSE = 32  # dense tiles that a task holds
HELD = 1_500_000  # entries of the lists that a task holds
NONE = -1  # stands for rare words and ends of pieces
UNKNOWN = "und"
BREAK = b"\xff"  # occurs in no text
PLAIN = bytes.maketrans(
    b".,;:!?\n\v\f\r" + bytes(range(65, 91)), BREAK * 10 + bytes(range(97, 123))
)  # ends pieces, and A-Z in lower case


def words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with a ``BREAK`` between its pieces."""
    return text.translate(PLAIN).replace(BREAK, b" \xff ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

    def table() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items() if word != BREAK]
        counts.clear()
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        kinds = [pa.string(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["lang", "word", "n"])

    for batch in portions(batches):
        for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
            counts[lang].update(words(text))
        if sum(map(len, counts.values())) > 400_000:
            yield table()
    yield table()


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts(..., n)`` with the highest counts, ``most`` of them or somewhat fewer."""
    level = F.floor(F.log("n") * 20)
    left, least = most, math.inf
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r["level"]
    return counts.where(level >= least)


def _bitmap(numbers: DataFrame) -> np.ndarray:
    """The bits set by the hashes in ``numbers(code)``; none if there are no rows."""
    place = F.pmod("code", F.lit(BITS)) + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = parts.collect()  # 4 KB each, BITS in all
    bits = np.zeros((BITS // 32768 if found else 0, 4096), np.uint8)
    for part, own in found:
        bits[part - 1] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def _hashed(x: np.ndarray) -> np.ndarray:
    """Numbers below ``NONE`` for whatever is not among the most frequent."""
    return -2 - (mixed(x.astype(np.uint64)) >> np.uint64(2)).astype(np.int64)


@dataclass
class Numbers:
    """The number of each frequent word or pair."""

    known: dict[str, dict[bytes, int]] | np.ndarray  # words by language, or sorted keys of pairs
    places: np.ndarray  # number of each of these pairs
    others: np.ndarray  # bitmap

    def _among_others(self, code: np.ndarray) -> np.ndarray:
        if not len(self.others):
            return np.full(len(code), NONE)
        place = code % BITS
        return np.where(self.others[place >> 3] >> (place & 7).astype(np.uint8) & 1, code, NONE)

    def of_words(self, lang: str, found: list[bytes]) -> np.ndarray:
        """The number of each word, ``NONE`` for rare ones."""
        codes = np.fromiter(map(self.known.get(lang, {}).get, found, repeat(NONE)), np.int64, len(found))
        if len(self.others):
            rest = [i for i in np.flatnonzero(codes == NONE) if found[i] != BREAK]
            codes[rest] = self._among_others(word_hashes(lang, [found[i] for i in rest]))
        return codes

    def of_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair, ``NONE`` for rare ones."""
        keys = pair_keys(a, b)
        if not len(self.known):
            return self._among_others(_hashed(keys))
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        return np.where(self.known[at] == keys, self.places[at], self._among_others(_hashed(keys)))


def word_hashes(lang: str, found: list[bytes]) -> np.ndarray:
    """The numbers of words that aren't among the most frequent."""
    start = lang.encode() + b"\n"
    return _hashed(np.fromiter((xxhash.xxh3_64_intdigest(start + w) for w in found), np.uint64, len(found)))


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One long for each pair of numbers: exact unless one of them is a hash."""
    exact = (a >= 0) & (b >= 0)
    return np.where(exact, a << 31 | b, _hashed(mixed(a.astype(np.uint64)) ^ b.astype(np.uint64)))


def _number_words(counts: DataFrame, most: int) -> tuple[Numbers, DataFrame]:
    """Numbers the words of ``counts(lang, word, n)``; ``(code, lang, phrase, n)``."""
    short = counts.where(F.octet_length("word") <= LONG)
    top = _most_frequent(short, most).toPandas().sort_values(["n", "lang", "word"], ascending=[False, True, True])
    known: dict[str, dict[bytes, int]] = defaultdict(dict)
    for place, (lang, word) in enumerate(zip(top["lang"], top["word"], strict=True)):
        known[lang][bytes(word)] = place
    known = dict(known)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, word = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            code = [
                known.get(own, {}).get(w, None) if len(w) <= LONG else None for own, w in zip(lang, word, strict=True)
            ]
            code = [int(word_hashes(o, [w])[0]) if c is None else c for c, o, w in zip(code, lang, word, strict=True)]
            columns = [pa.array(code, pa.int64()), batch.column(0), batch.column(1).cast(pa.string()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["code", "lang", "phrase", "n"])

    table = stored(counts.mapInArrow(rows, "code bigint, lang string, phrase string, n bigint"), "frequent-words")
    return Numbers(known, np.zeros(0, np.int64), _bitmap(table.where("code < 0"))), table


def _number_pairs(pairs: DataFrame, shorter: DataFrame, most: int) -> tuple[Numbers, DataFrame]:
    """Numbers the pairs of ``pairs(a, b, n)``; ``(code, lang, phrase, n)``.

    ``shorter`` is the same table of what ``a`` and ``b`` stand for.
    """
    top = _most_frequent(pairs, most).toPandas().sort_values(["n", "a", "b"], ascending=[False, True, True])
    keys = pair_keys(top["a"].to_numpy(np.int64), top["b"].to_numpy(np.int64))
    order = np.argsort(keys)
    numbers = Numbers(keys[order], order, np.full(BITS // 8, 255, np.uint8))  # every pair here is frequent

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = numbers.of_pairs(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(code), *batch.columns], names=["code", "a", "b", "n"])

    coded = pairs.mapInArrow(rows, "code bigint, a bigint, b bigint, n bigint")
    first = shorter.select(F.col("code").alias("a"), "lang", F.col("phrase").alias("first"))
    last = shorter.select(F.col("code").alias("b"), F.substring_index("phrase", " ", -1).alias("last"))
    named = coded.join(first, "a").join(last, "b")
    table = stored(named.select("code", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "n"), "frequent-phrases")
    return Numbers(numbers.known, numbers.places, _bitmap(table.where("code < 0"))), table


def _line(codes: list[np.ndarray]) -> pa.RecordBatch:
    """Numbers in a row, with a single ``NONE`` wherever some stood, as one compressed value."""
    row = np.concatenate([*codes, [NONE]])
    row = row[(row != NONE) | (np.append(NONE, row[:-1]) != NONE)]
    data = pa.compress(row.tobytes(), "zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([len(row)]), pa.array([data], pa.binary())], names=["size", "codes"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for size, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield np.frombuffer(pa.decompress(data.as_py(), 8 * size, "zstd"), np.int64)


def _word_lines(numbers: Numbers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True)
            yield _line([np.append(numbers.of_words(lang, words(text)), NONE) for lang, text in texts])

    return rows


def _pair_lines(numbers: Numbers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in _lines(batches):
            both, codes = (line[:-1] != NONE) & (line[1:] != NONE), np.full(len(line), NONE)
            codes[:-1][both] = numbers.of_pairs(line[:-1][both], line[1:][both])
            yield _line([codes])

    return rows


class PairCounts:
    """How often number follows number: busy tiles as dense arrays, the rest as sorted lists."""

    def __init__(self):
        self.tiles: dict[int, np.ndarray] = {}
        self.lists: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Counts the pairs ``(a, b)``."""
        tile = np.where((a >= 0) & (b >= 0), a // TILE << 31 | b // TILE, NONE)
        order = np.argsort(tile, kind="stable")
        a, b, tile = a[order], b[order], tile[order]
        cuts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else []
        sizes, rest = np.diff(np.append(cuts, len(tile))), np.ones(len(tile), bool)
        for start, size in zip(cuts, sizes, strict=True):
            own = int(tile[start])
            if own == NONE or (own not in self.tiles and (size < BUSY or len(self.tiles) >= DENSE)):
                continue
            some = slice(start, start + size)
            counted = np.bincount(a[some] % TILE * TILE + b[some] % TILE, minlength=TILE * TILE)
            self.tiles[own] = self.tiles.get(own, 0) + counted
            rest[some] = False
        self.lists.append(self._sorted(a[rest], b[rest], np.ones(int(rest.sum()), np.int64)))
        if sum(len(x[0]) for x in self.lists) > HELD:
            self.lists = [self._sorted(*(np.concatenate(c) for c in zip(*self.lists, strict=True)))]

    @staticmethod
    def _sorted(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(a):
            return a, b, n
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        return a[first], b[first], np.add.reduceat(n[order], first)

    def full(self) -> bool:
        """Whether it is time to pass the counts on."""
        return sum(len(x[0]) for x in self.lists) > HELD

    def taken(self) -> Iterator[pa.RecordBatch]:
        """All counts so far, which are forgotten."""
        found = [*self.lists]
        for tile, counts in self.tiles.items():
            at = np.flatnonzero(counts)
            found.append(((tile >> 31) * TILE + at // TILE, tile % (1 << 31) * TILE + at % TILE, counts[at]))
        self.tiles, self.lists = {}, []
        if found:
            merged = self._sorted(*(np.concatenate(c) for c in zip(*found, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged], names=["a", "b", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = PairCounts()
    for line in _lines(batches):
        both = (line[:-1] != NONE) & (line[1:] != NONE)
        counts.add(line[:-1][both], line[1:][both])
        if counts.full():
            yield from counts.taken()
    yield from counts.taken()


def frequent_phrases(
    texts: DataFrame, least: int = 100, longest: int = 5, known_words: int = WORDS, known_pairs: int = PAIRS
) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n, words)`` of phrases that occur ``least`` times, and ``(lang, total)``.

    ``texts(lang, text)``. Single words are phrases too; ``total`` counts all words of a language.
    """
    counts = texts.mapInArrow(_count_words, "lang string, word binary, n bigint")
    counts = stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    numbers, table = _number_words(counts.where(F.col("n") >= least), known_words)
    line = "size bigint, codes binary"
    lines, tables = stored(texts.mapInArrow(_word_lines(numbers), line), "word-lines"), [table]
    for size in range(2, longest + 1):
        pairs = lines.mapInArrow(_count_pairs, "a bigint, b bigint, n bigint")
        pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        numbers, table = _number_pairs(stored(pairs, "frequent-pairs"), table, known_pairs)
        tables.append(table)
        if size < longest:
            lines = stored(lines.mapInArrow(_pair_lines(numbers), line), "phrase-lines")
    sized = [t.select("lang", "phrase", "n", F.lit(i).alias("words")) for i, t in enumerate(tables, 1)]
    return reduce(DataFrame.unionByName, sized), counts.groupBy("lang").agg(F.sum("n").alias("total"))


def _whole(*names: str) -> Column:
    """The product of whole numbers, exact beyond 64 bits."""
    return reduce(lambda x, y: x * y, (F.col(c).cast("decimal(19,0)") for c in names))


def collocations(
    documents: DataFrame,
    most: int = 2000,
    least: int = 100,
    longest: int = 5,
    lang: str = "lang",
    text: str = "text",
    known_words: int = WORDS,
    known_pairs: int = PAIRS,
) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to ``longest`` words.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``: the phrase occurs ``a`` times, its two parts
    ``l`` and ``r`` times, and there are ``n`` words. The score is 1000 times how much more often
    the parts meet than by chance, for the cut where that is least. Phrases inside a longer one
    that occurs as often are left out, as are those that occur less than ``least`` times.

    Words are runs without spaces and tabs, with A-Z in lower case; phrases don't reach over
    ``. , ; : ! ?`` or line ends. A null text counts as empty, a null language as ``und``.
    Repeated rows count each. Other columns are ignored. An empty table gives an empty result.
    """
    source = documents.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    phrases, totals = frequent_phrases(source, least, longest, known_words, known_pairs)
    phrases = stored(phrases, "phrase-counts")

    parts, cut = F.split("phrase", " "), F.col("cut")
    first = F.array_join(F.slice(parts, F.lit(1), cut), " ")
    rest = F.array_join(F.slice(parts, cut + 1, F.col("words") - cut), " ")
    cuts = phrases.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", first.alias("first"), rest.alias("rest"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(F.broadcast(totals), "lang")
    scored = scored.withColumn("above", _whole("a", "total") * 1000).withColumn("below", _whole("l", "r"))
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("least")
    scored = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(weakest)

    # A phrase inside a longer one is also inside one with a single word more, which occurs as often or more.
    shorter = F.expr("array(substring_index(phrase, ' ', words - 1), substr(phrase, locate(' ', phrase) + 1))")
    inside = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "n")
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    own = scored.join(inside, ["lang", "phrase"], "left").where("inside is null or inside < a")
    found = own.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases: rank parts of it first.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    near = found.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    ranked = near.where(F.col("place") <= most).withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents.

    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
