"""Arrow batches whose texts fit in memory together with what is made of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slices_by_text(batches: Iterator[pa.RecordBatch], text_col: str,
                   size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``size`` bytes of text, or of one row with a longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        read = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            end = max(int(np.searchsorted(read, read[start] + size, "right")) - 1, start + 1)
            yield batch.slice(start, end - start)
            start = end
