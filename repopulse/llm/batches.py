"""Working through Arrow batches of texts in parts, so that memory doesn't grow with a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text in a part; a longer text is a part of its own.
PART_BYTES = 4 << 20


def part_rows(texts: pa.Array, most: int = PART_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of consecutive parts with at most ``most`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop - start
        start = stop
