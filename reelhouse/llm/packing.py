"""Packing of tokenised documents into sequences of a fixed length.

Each partition keeps a bounded number of open windows. A document goes to the window that
it fills best; if none has room, the fullest is closed. What is open at the end of a
partition is merged with that of other partitions.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.frames import as_bytes, portions
from reelhouse.workspace import stored

WINDOWS = 64  # open at a time in a partition
MERGED = 16  # partitions whose open windows are merged in one task
CACHED = 1_200_000  # words whose ids a worker remembers
MERGED_ID = 1 << 62  # merged sequences are numbered from here on
LAST_MARK = re.compile(rb"(?<=[a-z])([.,])(?=\s|$)")
FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def split(text: bytes) -> list[bytes]:
    """The words of a text, with capitals and a last point or comma set apart.

    The tokeniser lower-cases and drops white space, and merges nothing across white space
    or between letters and other characters. So the ids of these words in a row are the
    text's, and there are fewer different words to encode.
    """
    if b"<|" not in text:  # special tokens keep their case
        text = text.lower()
    return LAST_MARK.sub(rb" \1", text).split()


class _Words(dict):
    """Token ids of the words met so far, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.encode = Tokenizer.from_str(tokenizer).encode_batch_fast

    def ids(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of each text, given by its words; encodes words that aren't known yet."""
        out: list[bytes | None] = []
        new: set[bytes] = set()
        for words in texts:
            found = list(map(self.get, words))
            try:
                out.append(b"".join(found))
            except TypeError:  # a word is missing
                new.update(word for word, ids in zip(words, found, strict=True) if ids is None)
                out.append(None)
        if len(self) + len(new) > CACHED:
            self.clear()
            new = set().union(*(words for words, ids in zip(texts, out, strict=True) if ids is None))
        order = list(new)
        encoded = self.encode([x.decode(errors="replace") for x in order], add_special_tokens=False)
        for word, one in zip(order, encoded, strict=True):
            ids = one.ids
            self[word] = struct.pack(f"<{len(ids)}I", *ids)
        know = self.__getitem__
        return [b"".join(map(know, t)) if ids is None else ids for t, ids in zip(texts, out, strict=True)]


@cache
def _words(tokenizer: str) -> _Words:
    """One memory of words per worker and tokeniser; later tasks go on with it."""
    return _Words(tokenizer)


class _Shelf:
    """Open windows by free room, each a list of pieces."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.made = size, most, 0
        self.rooms: list[tuple[int, int]] = []  # (free room, window), sorted
        self.windows: dict[int, list] = {}

    def put(self, length: int, piece: object) -> list | None:
        """Places a piece; returns the pieces of a window that closed, if one did."""
        at, closed = bisect_left(self.rooms, (length, -1)), None
        if at < len(self.rooms):
            room, window = self.rooms.pop(at)
        else:
            if len(self.rooms) >= self.most:
                closed = self.windows.pop(self.rooms.pop(0)[1])
            room, window = self.size, self.made
            self.made += 1
            self.windows[window] = []
        self.windows[window].append((self.size - room, piece))
        if room > length:
            insort(self.rooms, (room - length, window))
            return closed
        full = self.windows.pop(window)
        return full if closed is None else closed + [None, *full]


def _sequences(closed: list | None) -> Iterator[list]:
    """The windows in what :meth:`_Shelf.put` returned."""
    if closed:
        cut = closed.index(None) if None in closed else len(closed)
        yield closed[:cut]
        if cut < len(closed):
            yield closed[cut + 1 :]


def _pack(tokenizer: str, size: int, end: int, kind: pa.DataType) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shelf, part = _words(tokenizer), _Shelf(size, WINDOWS), TaskContext.get().partitionId()
        stop, out, number = end.to_bytes(4, "little"), [], part << 32

        def table() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 8
            kinds = [kind, *[pa.int64()] * 5, pa.binary(), pa.bool_()]
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(made, names=["key", *FIELDS, "ids", "open"])

        for batch in portions(batches, most_bytes=2_000_000):
            texts = words.ids([split(x) for x in as_bytes(batch.column(1))])
            for key, ids in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids += stop
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    for window in _sequences(shelf.put(len(piece) // 4, (key, start, piece, total))):
                        out += [(k, s, len(p) // 4, n, number, at, p, False) for at, (k, s, p, n) in window]
                        number += 1
            yield table()
        for window in shelf.windows.values():
            out += [(k, s, len(p) // 4, n, part // MERGED, at, p, True) for at, (k, s, p, n) in window]
        yield table()

    return rows


def _merge(size: int) -> Callable[[pa.Table], pa.Table]:
    """Packs the pieces of open windows anew, long ones first."""

    def group(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        order = table.sort_by([("length", "descending"), ("key", "ascending"), ("start", "ascending")])
        shelf, place = _Shelf(size, len(lengths)), {}
        number = MERGED_ID + (table.column("sequence_id")[0].as_py() << 32)

        def close(window: list) -> None:
            nonlocal number
            place.update({row: (number, at) for at, row in window})
            number += 1

        for row, length in enumerate(order.column("length").to_pylist()):
            for window in _sequences(shelf.put(length, row)):
                close(window)
        for window in shelf.windows.values():
            close(window)
        ids, offsets = zip(*(place[i] for i in range(len(lengths))), strict=True)
        for name, values in (("sequence_id", ids), ("offset", offsets)):
            order = order.set_column(order.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        return order

    return group


def pack(
    documents: DataFrame,
    tokenizer: str,
    size: int = 2048,
    end: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every document's tokens as pieces of sequences of at most ``size`` tokens.

    ``tokenizer`` is the JSON of a tokeniser that drops white space; each document ends
    with the id ``end``. Returns ``(key, start, length, doc_tokens, sequence_id, offset,
    ids)`` per piece: the document's tokens before it, its tokens, the document's tokens,
    where it lies, and its ids as little-endian 32-bit numbers. Only documents longer than
    a sequence are cut.

    A null or empty text is just the end id. Repeated rows are packed each on their own,
    rows with a null key too. Other columns are ignored. An empty table gives an empty result.
    """
    field = documents.select(key).schema[0]
    kind = pa.int64() if field.dataType.simpleString() == "bigint" else pa.string()
    name = "bigint" if kind == pa.int64() else "string"
    schema = f"key {name}, " + ", ".join(f"{c} bigint" for c in FIELDS) + ", ids binary, open boolean"
    source = documents.select(F.col(key).cast(name), text)
    pieces = stored(source.mapInArrow(_pack(tokenizer, size, end, kind), schema), "pieces")
    merged = pieces.where("open").groupBy("sequence_id").applyInArrow(_merge(size), pieces.schema)
    both = pieces.where("not open").unionByName(merged)
    return both.select(F.col("key").alias(key), *FIELDS, "ids")


def tokenizer_file(folder: str | None = None) -> str:
    """The JSON of the word tokeniser in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def piece_table(documents: DataFrame) -> DataFrame:
    """The pieces of packed ``documents`` with a checksum in place of their ids."""
    pieces = pack(documents, tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row per piece.

    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    return piece_table(spark.read.parquet(f"{folder}/documents.parquet"))
