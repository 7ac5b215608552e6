"""Reading vectors from Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors (as doubles) by dimension.

    Leaves out vectors that are null, empty or hold a null or non-finite component.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        found = flat.reshape(-1, size)  # a null component reads as NaN
        fine = np.isfinite(found).all(axis=1)
        yield rows[fine], found[fine]
