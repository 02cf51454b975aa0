"""Hashed words of whole Arrow text columns, computed with numpy on their byte buffers.

A word is a run of bytes other than space and U+0009..U+000D, or, where asked
for, of letters and digits only (bytes beyond U+007F count as letters).  ``A-Z``
count as ``a-z``.  A word's hash depends on its bytes alone, so equal words have
equal hashes in every task.  Memory is bounded by :data:`PIECE`, not by the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_TABLES: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    """Powers of the hash base, their inverses, and a random 64-bit value per byte (0 for separators)."""
    if not _TABLES:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("power", _BASE), ("inverse", inverse)):
            steps = np.full(PIECE + 1, base, np.uint64)
            steps[0] = 1
            _TABLES[name] = np.cumprod(steps, dtype=np.uint64)
        values = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        letters = np.zeros(256, bool)
        for first, last in (("0", "9"), ("A", "Z"), ("a", "z"), ("\x80", "\xff")):
            letters[ord(first):ord(last) + 1] = True
        _TABLES["alphanumeric"] = np.where(letters, values, np.uint64(0))
        values[[9, 10, 11, 12, 13, 32]] = 0
        _TABLES["spaced"] = values
    return _TABLES


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hash_bytes(data: np.ndarray, row_starts: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in at most PIECE bytes; no word spans two rows."""
    t = _tables()
    values = t[kind][data]
    is_word = values != 0
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    rows = row_starts[row_starts < len(data)]
    begins[rows] |= is_word[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * t["power"][:len(data)], dtype=np.uint64)])
    ends = np.append(starts[1:], len(data))
    return starts, mix((sums[ends] - sums[starts]) * t["inverse"][starts])


def _hash_long(data: np.ndarray, kind: str) -> np.ndarray:
    """Word hashes of one text longer than PIECE, cut between words."""
    t, found, at = _tables(), [], 0
    while at < len(data):
        piece = data[at:at + PIECE]
        if at + PIECE < len(data):
            gaps = np.flatnonzero(t[kind][piece] == 0)
            if not len(gaps):  # a word of PIECE bytes or more
                end = at
                while end < len(data):
                    gaps = np.flatnonzero(t[kind][data[end:end + PIECE]] == 0)
                    end = end + int(gaps[0]) if len(gaps) else min(end + PIECE, len(data))
                    if len(gaps):
                        break
                digest = hashlib.blake2b(data[at:end].tobytes().lower(), digest_size=8).digest()
                found.append(np.frombuffer(digest, np.uint64))
                at = end
                continue
            piece = piece[:int(gaps[-1]) + 1]
        found.append(_hash_bytes(piece, np.zeros(1, np.int64), kind)[1])
        at += len(piece)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def hashed_words(texts: pa.Array, kind: str = "spaced") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, words_per_row, hashes)`` for consecutive blocks of rows; null has no words.

    ``kind`` is ``spaced`` or ``alphanumeric``: what counts as a word.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + PIECE, "right")) - 1
        if end <= at:
            hashes = _hash_long(data[offsets[at]:offsets[at + 1]], kind)
            yield at, np.array([len(hashes)]), hashes
            at += 1
            continue
        end = min(end, n)
        local = offsets[at:end + 1] - offsets[at]
        starts, hashes = _hash_bytes(data[offsets[at]:offsets[end]], local[:-1], kind)
        yield at, np.diff(np.searchsorted(starts, local)), hashes
        at = end


def word_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; with fewer words, one for the whole sequence."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + n]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(28)
    return mix(out)
