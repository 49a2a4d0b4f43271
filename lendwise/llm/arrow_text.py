"""Text columns as numpy views over Arrow buffers, in blocks of bounded size.

The operators that work on bytes read a text column as one ``uint8`` array per
block plus the start and end of every row in it, so a block costs a few array
passes instead of a Python loop over rows.  A block holds at most
``BLOCK_BYTES`` of text, except when a single row is longer than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20


class TextBlock(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: bytes, and each row's span in them."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column into blocks of whole rows; nulls read as empty text."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        base = offsets[first]
        yield TextBlock(first, last, data[base:offsets[last]],
                        offsets[first:last] - base, offsets[first + 1:last + 1] - base)
        first = last


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each row's UTF-8 bytes; nulls read as empty text."""
    for block in blocks(column):
        raw = block.data.tobytes()
        for start, end in zip(block.starts.tolist(), block.ends.tolist()):
            yield raw[start:end]
