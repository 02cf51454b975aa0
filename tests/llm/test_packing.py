import random
from collections import defaultdict

import numpy as np

from toxlake.llm import packing


def test_every_token_has_one_place(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(k, rng.choice([1, 7, 40, 64, 65, 100, 300, 1000]), "x") for k in range(3000)]
    rows += [(5000, None, "x"), (5001, 0, "x"), (5002, -3, "x"), (None, 10, "x"), (5003, 10_000, "x"), (0, 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, tokens int, piece string").coalesce(3)
    for run in (packing.RUN, 500):
        monkeypatch.setattr(packing, "RUN", run)
        placed = packing.packed_sequences(docs, "tokens", [64, 256, 128]).collect()
        assert sum(r["n_tokens"] for r in placed) == sum(n for _, n, _ in rows if n and n > 0)
        sequences, pieces = defaultdict(list), defaultdict(list)
        for r in placed:
            sequences[r["sequence"]].append(r)
            pieces[r["doc_id"]].append((r["start"], r["n_tokens"]))
        for own in sequences.values():
            own.sort(key=lambda r: r["offset"])
            ends = [0, *np.cumsum([r["n_tokens"] for r in own]).tolist()]
            assert [r["offset"] for r in own] == ends[:-1]
            assert {r["capacity"] for r in own} == {min(c for c in (64, 128, 256) if c >= ends[-1])}
        starts = sorted(pieces[5003])
        assert [s for s, _ in starts] == list(range(0, 10_000, 256)) and sum(n for _, n in starts) == 10_000
        used, room = sum(r["n_tokens"] for r in placed), sum(own[0]["capacity"] for own in sequences.values())
        assert used / room > 0.97


def test_pieces_go_where_they_leave_least_room():
    owner, capacity = packing.pack(np.array([60, 50, 30, 14, 4, 2]), [32, 64], cost=lambda c: c)
    assert owner.tolist() == [0, 1, 2, 1, 0, 2] and capacity == [64, 64, 32]


def test_empty_table(spark):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id string, n int"), "n", [8]).count() == 0
