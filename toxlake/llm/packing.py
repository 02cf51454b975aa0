"""Packing documents into training sequences of several permitted lengths.

Best fit, decreasing: pieces go, longest first, into the open sequence where
they leave the least room.  Where none has room, a new one opens with the length
whose cost per token is least, given the tokens still to come; at the end every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Pieces packed together at most; a task goes through its rows in runs of this many.
RUN = 500_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed share per sequence."""
    return capacity * (1 + capacity / 65_536) + 64


def pack(lengths: np.ndarray, capacities: list[int], cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, list[int]]:
    """``(sequence of each piece, length of each sequence)``; no piece may be longer than the largest capacity.

    Equal pieces keep their order, so the result depends on the input alone.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    to_come = int(lengths.sum())
    room: list[tuple[int, int]] = []  # of the open sequences, with their numbers
    used: list[int] = []
    owner = np.zeros(len(lengths), np.int64)
    for piece in order.tolist():
        size = int(lengths[piece])
        at = bisect_left(room, (size, 0))
        if at < len(room):
            left, number = room.pop(at)
        else:
            # A longer sequence pays only if enough text is left to fill it.
            left = min((c for c in capacities if c >= size), key=lambda c: (cost(c) / min(c, to_come), c))
            number = len(used)
            used.append(0)
        owner[piece] = number
        used[number] += size
        to_come -= size
        if left > size:
            insort(room, (left - size, number))
    return owner, [capacities[bisect_left(capacities, n)] for n in used]


def packed_sequences(docs: DataFrame, length: str, capacities: list[int]) -> DataFrame:
    """Place every token of every document: one row per piece.

    ``length`` names the column with the tokens of a document.  Documents longer
    than the largest capacity are cut into full pieces and a rest; null and
    lengths below 1 give no row.  Returns ``doc_id``, ``piece`` (from 0),
    ``start`` and ``n_tokens`` in the document, ``sequence`` (unique),
    ``capacity`` of that sequence and ``offset`` within it.

    Every task packs its own rows, so no row is shuffled and only the last few
    sequences of a task have room left, which shrinking them mostly removes.
    Run it on a stored table: ``sequence`` counts on the order of the rows.
    """
    largest = max(capacities)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        ids, sizes, n, done = [], [], 0, 0
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids.append(batch.column("doc_id"))
            sizes.append(batch.column("n").to_numpy())
            n += int(-(-sizes[-1] // largest).sum())
            if n >= RUN:
                table, done = _packed(ids, sizes, largest, capacities, first, done)
                yield from table.to_batches(max_chunksize=50_000)
                ids, sizes, n = [], [], 0
        if ids:
            table, done = _packed(ids, sizes, largest, capacities, first, done)
            yield from table.to_batches(max_chunksize=50_000)

    return (docs.select("doc_id", F.col(length).cast("long").alias("n")).where("n > 0").mapInArrow(
        run, f"doc_id {kind}, piece bigint, start bigint, n_tokens bigint, sequence bigint, capacity bigint, offset bigint"))


def _packed(ids: list[pa.Array], sizes: list[np.ndarray], largest: int, capacities: list[int], first: int,
            done: int) -> tuple[pa.Table, int]:
    """One run of rows as a table, and the sequences numbered so far."""
    sizes = np.concatenate(sizes)
    pieces = -(-sizes // largest)
    row = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(sizes[row] - piece * largest, largest)
    owner, capacity = pack(lengths, capacities)
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = np.concatenate([[True], np.diff(owner[order]) > 0]) if len(order) else np.zeros(0, bool)
    begin = np.maximum.accumulate(np.where(starts, ends - lengths[order], 0))
    columns = {
        "doc_id": pa.chunked_array(ids).take(pa.array(row[order])), "piece": piece[order], "start": piece[order] * largest,
        "n_tokens": lengths[order], "sequence": first + done + owner[order], "capacity": np.array(capacity, np.int64)[owner[order]],
        "offset": ends - lengths[order] - begin}
    return pa.table({k: v if k == "doc_id" else pa.array(np.asarray(v, np.int64)) for k, v in columns.items()}), done + len(capacity)
