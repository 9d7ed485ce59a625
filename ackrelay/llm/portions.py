"""Cutting Arrow batches by the size of their texts, so that a task's memory does not depend on how long they are."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task works on at once; a longer text is worked on alone.
PORTION_BYTES = 2_000_000


def text_portions(batches: Iterator[pa.RecordBatch], column: str = "text",
                  most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in batches of at most ``most`` text bytes or of one row."""
    for rows in batches:
        sizes = pc.fill_null(pc.binary_length(rows.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for at, size in enumerate(sizes.tolist()):
            if at > start and held + size > most:
                yield rows.slice(start, at - start)
                start, held = at, 0
            held += size
        if rows.num_rows > start:
            yield rows.slice(start)
