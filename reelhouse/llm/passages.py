"""Removal of passages that already occur earlier in a collection of documents.

A passage of ``length`` bytes that occurs twice has the same anchor both times: the k-gram
in it with the smallest hash. So only places that share an anchor can repeat each other.

1. Each document is cut into surroundings: the bytes of all passages with one anchor.
2. Whole copies of a surrounding collapse to the earliest. An anchor with a single
   surrounding is done.
3. Different surroundings of an anchor overlap in part. Their text goes to one task, which
   finds the passages they share by a suffix array and its common prefixes.
4. The covered bytes are cut out of the documents.

An anchor with very many surroundings (a common line, say) is split further by longer
strings around it, which all passages at a few offsets from the anchor share.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.llm.frames import as_bytes, portions
from reelhouse.llm.suffix_array import repeats
from reelhouse.workspace import stored

GRAM = 20  # bytes of an anchor
BLOCK = 1_000_000  # bytes that one pass of the vectorised work holds
SLICE = 8  # offsets that share a string around an anchor
CROWDED = 4000  # surroundings of an anchor from which on they are split by longer strings
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes:
    """Hashes of any substring of a block, from one running sum."""

    powers = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + 4096, FACTOR, np.uint64)))
    inverses = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + 4096, INVERSE, np.uint64)))

    def __init__(self, text: np.ndarray):
        codes = BYTE_CODES[text] * self.powers[: len(text)]
        self.sums = np.append(np.uint64(0), np.cumsum(codes, dtype=np.uint64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def _tag(text: bytes) -> int:
    """Tells apart different texts under one key; goes above the position in a place."""
    return (zlib.crc32(text) & 0x7FFF) << 40


def _surroundings(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first and last passage and anchor of each surrounding.

    ``text`` is a block of texts one after the other; ``ends`` gives, for each position,
    where its text ends. No passage crosses that end.
    """
    width = length - GRAM + 1
    hashes = _Hashes(text)
    at = np.arange(len(text) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least = grams & np.uint64(0xFFFFFFFFFF000000) | at.astype(np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    passages = np.flatnonzero(np.arange(len(least)) + length <= ends[: len(least)])
    anchor = (least[passages] & np.uint64(0xFFFFFF)).astype(np.int64)
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (passages[1:] != passages[:-1] + 1))
    first = passages[new]
    last = passages[np.append(new[1:], True)]
    anchor = anchor[new]
    content = hashes.of(first, last + length) + _mixed((anchor - first).astype(np.uint64))
    return grams[anchor], content, first, last, anchor


def _earliest(
    anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Whether no other row with the same anchor and content stands earlier."""
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))
    origin = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = (doc == doc[origin]) & (place == place[origin])
    return out


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Texts joined to blocks: ``(row, offset in the text, offset in the block)`` and bytes.

    A text longer than a block is cut into parts that overlap by ``length - 1`` bytes.
    """
    parts, block, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), BLOCK // 2):
            part = text[at : at + BLOCK // 2 + length - 1]
            if len(part) < length:
                continue
            if size + len(part) > BLOCK:
                yield parts, b"".join(block)
                parts, block, size = [], [], 0
            parts.append((row, at, size))
            block.append(part)
            size += len(part)
    if parts:
        yield parts, b"".join(block)


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents to rows ``(anchor, content, doc, place, size, before, copy)``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            texts = as_bytes(batch.column(1))
            tags = np.array([_tag(x) for x in texts], np.int64)
            for parts, joined in _blocks(texts, length):
                row, at, offset = (np.array(x, np.int64) for x in zip(*parts, strict=True))
                sizes = np.diff(offset, append=len(joined))
                ends = np.repeat(offset + sizes, sizes)
                anchor, content, first, last, gram = _surroundings(
                    np.frombuffer(joined, np.uint8), ends, length
                )
                part = np.searchsorted(offset, first, side="right") - 1
                doc = docs[row[part]]
                place = tags[row[part]] + at[part] + first - offset[part]
                kept = _earliest(anchor, content, doc, place)
                # Later copies are settled; spread them instead of sending them to their anchor.
                spread = np.where(kept, anchor, _mixed(content + place.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(spread.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(doc),
                        pa.array(place),
                        pa.array((last - first + length).astype(np.int32)),
                        pa.array((gram - first).astype(np.int32)),
                        pa.array(~kept),
                    ],
                    names=["anchor", "content", "doc", "place", "size", "before", "copy"],
                )

    return rows


def _fetch(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents with their open surroundings to rows ``(key, doc, place, size, part)``.

    ``part`` is the text to compare, or null where an earlier copy settles it.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most_bytes=16_000_000):
            out: list[tuple[int, int, int, bytes]] = []
            seen: dict[tuple[int, bytes], tuple[int, int]] = {}
            settled: list[tuple[int, int, int]] = []
            docs = batch.column(0).to_pylist()
            for doc, text, marks in zip(
                docs, as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True
            ):
                tag = _tag(text)
                for m in marks:
                    start = m["place"] - tag
                    if not 0 <= start < 1 << 40:
                        continue  # of another text with the same key
                    if not m["crowded"]:
                        out.append((m["anchor"], doc, m["place"], text[start : start + m["size"]]))
                        continue
                    gram, last = start + m["before"], start + m["size"] - length
                    for turn in range((gram - last) // SLICE, m["before"] // SLICE + 1):
                        # Passages that begin SLICE * turn to SLICE * turn + SLICE - 1 bytes before
                        # the anchor all contain the string from `low` to `high`.
                        low, high = gram - SLICE * turn, gram - SLICE * turn - SLICE + 1 + length
                        a, b = max(start, high - length), min(last, low)
                        core = text[max(low, 0) : high]
                        if a > b:
                            continue
                        key = zlib.crc32(core, turn) << 31 ^ zlib.crc32(core[::-1]) ^ m["anchor"]
                        piece, here = text[a : b + length], (doc, a + tag)
                        other = seen.get((key, piece))
                        if other is None or here < other:
                            seen[key, piece] = here
                            here, other = other, here
                        if here is not None and here != other:
                            settled.append((*here, len(piece)))
            out += [(key, *here, piece) for (key, piece), here in seen.items()]
            both = [(k, d, p, len(x), x) for k, d, p, x in out]
            both += [(p, d, p, n, None) for d, p, n in settled]
            columns = list(zip(*both, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["key", "doc", "place", "size", "part"],
            )

    return rows


def _compare(parts: list[bytes], key: np.ndarray, doc: np.ndarray, place: np.ndarray, length: int):
    """Passages of ``parts`` that start earlier in another part under the same key."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(x) for x in parts], np.int64)
    owner = np.repeat(np.arange(len(parts)), sizes)
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(len(text)) - begins[owner]
    found, group = repeats(text, inside + length <= sizes[owner], length)
    own = owner[found]
    docs, places = doc[own], place[own] + inside[found]
    order = np.lexsort((places, docs, group))
    docs, places, group = docs[order], places[order], group[order]
    new = np.append(True, group[1:] != group[:-1])[: len(group)]
    origin = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
    later = (docs != docs[origin]) | (places != places[origin])
    docs, places = docs[later], places[later]
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1))[: len(docs)]
    ends = places[np.append(new[1:], True)[: len(docs)]]
    return docs[new], places[new], ends - places[new] + length


def _search(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted by key, rows ``(key, doc, place, part)`` to covered stretches."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        size = 0
        for whole in batches:
            for at in range(0, whole.num_rows, 5000):
                batch = whole.slice(at, 5000)
                held.append(batch)
                size += batch.column(3).nbytes
                if size < BLOCK // 2:
                    continue
                table = pa.Table.from_batches(held)
                keys = table.column(0).to_numpy()
                full = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if full:
                    yield table.slice(0, full)
                    held = table.slice(full).to_batches()
                    size = sum(x.column(3).nbytes for x in held)
        if held:
            yield pa.Table.from_batches(held)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            key, doc, place = (table.column(i).to_numpy() for i in range(3))
            doc, place, size = _compare(table.column(3).to_pylist(), key, doc, place, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(place), pa.array(size.astype(np.int32))],
                names=["doc", "place", "size"],
            )

    return rows


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the covered stretches out of each text."""
    for batch in portions(batches):
        kept, sizes, removed, spans = [], [], [], []
        lists = batch.column(2)
        bounds, rows = lists.offsets.to_numpy(), lists.values
        known = lists.is_valid().to_numpy(zero_copy_only=False)
        places, lengths = (rows.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        for i, text in enumerate(as_bytes(batch.column(1))):
            sizes.append(len(text))
            at = slice(bounds[i], bounds[i + 1]) if known[i] else slice(0, 0)
            start = places[at] - _tag(text) if at.stop > at.start else places[:0]
            own = (start >= 0) & (start < len(text))
            start, size = start[own], lengths[at][own]
            if not len(start):
                kept.append(text)
                removed.append(0)
                spans.append(0)
                continue
            order = np.argsort(start, kind="stable")
            start = start[order]
            reach = np.maximum.accumulate(start + size[order])
            new = np.append(True, start[1:] > reach[:-1])
            low, high = start[new], reach[np.append(new[1:], True)]
            edges = [0, *np.column_stack([low, high]).ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(int((high - low).sum()))
            spans.append(len(low))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(kept, pa.binary()),
                *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
            ],
            names=["doc", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def covered(documents: DataFrame, length: int) -> DataFrame:
    """``(doc, place, size)``: stretches of ``documents(doc, text)`` that occur earlier."""
    found = documents.mapInArrow(
        _cut(length),
        "anchor bigint, content bigint, doc bigint, place bigint, size int, before int, copy boolean",
    )
    here = F.struct("doc", "place")
    rows = Window.partitionBy("anchor").orderBy("content", "doc", "place")
    alone = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marks = found.select(
        "*",
        F.lag(F.struct("content", "doc", "place")).over(rows).alias("last"),
        (F.first("content").over(alone) != F.last("content").over(alone)).alias("open"),
    )
    repeated = F.col("last.content").eqNullSafe(F.col("content")) & (
        F.struct("last.doc", "last.place") != here
    )
    marks = marks.withColumn("copy", F.col("copy") | repeated).where("copy or open")
    marks = stored(marks.drop("last", "open", "content"), "surroundings")

    open_ = marks.where("not copy")
    crowded = open_.groupBy("anchor").count().where(F.col("count") > CROWDED)
    open_ = open_.join(crowded, "anchor", "left").select(
        "doc", F.struct("anchor", "place", "size", "before", F.col("count").isNotNull().alias("crowded")).alias("mark")
    )
    texts = documents.join(open_.groupBy("doc").agg(F.collect_list("mark").alias("marks")), "doc")
    parts = stored(
        texts.select("doc", "text", "marks").mapInArrow(
            _fetch(length), "key bigint, doc bigint, place bigint, size int, part binary"
        ),
        "overlaps",
    )
    shared = (
        parts.where("part is not null")
        .select("key", "doc", "place", "part")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_search(length), "doc bigint, place bigint, size int")
    )
    settled = parts.where("part is null").select("doc", "place", "size")
    return marks.where("copy").select("doc", "place", "size").unionByName(shared).unionByName(settled)


def without_repeats(
    documents: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document without the bytes of passages that start earlier in the collection.

    Returns ``(key, kept, n_bytes, n_removed, n_spans)``: the remaining UTF-8 bytes, the
    bytes before and removed, and the number of removed stretches. A byte goes if it lies
    in a string of ``length`` bytes (28 or more) that also starts under a smaller key, or
    under the same key further to the front. Strings are judged on the input texts, never
    across two of them.

    Null texts count as empty; texts shorter than ``length`` stay whole. ``key`` is a whole
    number. Rows that repeat a key and its text count as one document and get the same
    result each; different texts under one key count as documents in a fixed order. Rows
    with a null key stay whole and take no part. Other columns are ignored. An empty table
    gives an empty result.
    """
    source = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    spans = covered(source.where("doc is not null"), length)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("place", "size")).alias("spans"))
    cut = source.join(spans, "doc", "left").select("doc", "text", "spans")
    schema = "doc bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return cut.mapInArrow(_keep, schema).withColumnRenamed("doc", key)


@F.arrow_udf(StringType())
def readable(kept: pa.Array) -> pa.Array:
    """The text of remaining bytes; a character that a cut has split goes."""
    return pa.array([None if x is None else x.decode(errors="ignore") for x in kept.to_pylist()], pa.string())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 100-byte deduplication leaves of every document.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the SHA-256 of
    the remaining bytes.
    """
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
