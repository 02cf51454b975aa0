"""Byte n-grams of whole Arrow text columns, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; also the most that a long text adds to memory.
PIECE = 1 << 20


def byte_grams(texts: pa.Array, size: int, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, starts, stops, grams)`` for consecutive blocks of rows.

    Row ``first_row + k`` has the n-grams ``grams[starts[k]:stops[k]]``; a text
    longer than PIECE comes in several blocks with the same ``first_row``.
    ``table`` maps each byte to the one it counts as.  An n-gram of up to four
    bytes is the number that its bytes form.  Null has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)

    def block(first: int, start: int, stop: int, bounds: np.ndarray):
        piece = table[data[start:stop]].astype(np.uint32)
        count = max(len(piece) - size + 1, 0)
        grams = np.zeros(count, np.uint32)
        for k in range(size):
            grams = (grams << np.uint32(8)) | piece[k:k + count]
        starts = np.minimum(bounds[:-1] - start, count)
        return first, starts, np.maximum(np.minimum(bounds[1:] - start - size + 1, count), starts), grams

    at = 0
    while at < n:
        end = min(int(np.searchsorted(offsets, offsets[at] + PIECE, "right")) - 1, n)
        if end <= at:
            for start in range(int(offsets[at]), int(offsets[at + 1]), PIECE):
                stop = min(start + PIECE + size - 1, int(offsets[at + 1]))
                yield block(at, start, stop, np.array([start, stop]))
            end = at + 1
        else:
            yield block(at, int(offsets[at]), int(offsets[end]), offsets[at:end + 1])
        at = end


def row_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:stop]`` for each row."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[stops] - sums[starts]
