"""Small helpers shared by the operators: columns and batches of Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text of an Arrow column; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def each(column: pa.Array) -> Iterator:
    """The values of an Arrow column as Python objects, a few at a time."""
    for at in range(0, len(column), 256):
        yield from column.slice(at, 256).to_pylist()


def portions(
    batches: Iterator[pa.RecordBatch], column: int = 1, most_bytes: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most_bytes`` of the text in ``column``.

    A longer text forms a portion of its own. Bounds the memory of vectorised work.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
