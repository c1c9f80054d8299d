"""Record batches cut by the size of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000


def by_text_size(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, since words held apart take many times that."""
    for batch in batches:
        if len(batch):
            sizes = pc.fill_null(pc.cast(pc.binary_length(batch[column]), pa.int64()), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // limit
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)], strict=True):
                yield batch.slice(start, end - start)
