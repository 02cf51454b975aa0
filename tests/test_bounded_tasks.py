"""Tasks take a few rows at a time, however large the batches are that they get."""

import tracemalloc

import numpy as np
import pyarrow as pa

from toxlake.operators import encode, isomorphism, linear


def test_fingerprints_are_written_out_a_few_rows_at_a_time():
    on = [[5, 1023, None, 2000, -1], None, []]
    maccs = ["1" + "0" * 165, "1" * 165, None]
    n = 3000
    pieces = list(encode._fingerprint_rows(iter([(pa.array(maccs * (n // 3)), pa.array(on * (n // 3), pa.list_(pa.int32())))])))
    assert max(map(len, pieces)) <= encode.ROWS_AT_ONCE and sum(map(len, pieces)) == n
    first, second, third = (np.array(row) for row in pieces[0][:3].to_pylist())
    assert np.flatnonzero(first).tolist() == [0, 166 + 5, 166 + 1023]
    assert np.isnan(second).all()
    assert np.isnan(third[:166]).all() and not third[166:].any()


def test_molecules_are_signed_a_few_at_a_time():
    n = 3 * isomorphism.MOLECULES_AT_ONCE + 1
    atom = {"atom_id": 7, "element": "C", "h_count": 4, "bonds": None}
    kind = pa.list_(pa.struct([("atom_id", pa.int32()), ("element", pa.string()), ("h_count", pa.int64()),
                               ("bonds", pa.list_(pa.struct([("nbr_id", pa.int32()), ("bond_order", pa.float64())])))]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([[atom]] * n, kind)], ["mol_id", "atoms"])
    pieces = list(isomorphism._signed([batch]))
    assert max(piece.num_rows for piece in pieces) <= isomorphism.MOLECULES_AT_ONCE
    assert [mol for piece in pieces for mol in piece.column("mol_id").to_pylist()] == list(range(n))
    assert len({s for piece in pieces for s in piece.column("signature").to_pylist()}) == 1


def test_products_are_summed_a_few_rows_at_a_time():
    x = np.random.default_rng(3).random((40_000, 20))
    batch = pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x.ravel(), 20).cast(pa.list_(pa.float64()))], ["x"])
    tracemalloc.start()
    pieces = list(linear._partial_sums(20, np.zeros(20), "x", None, None)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    sums = np.array(pieces[0].column("s").to_pylist()[0])
    assert sums[0] == len(x) and peak < x.nbytes / 4
    np.testing.assert_allclose(sums[22:422].reshape(20, 20), x.T @ x)


def test_fingerprints_stay_packed_until_their_products_are_summed():
    rng = np.random.default_rng(4)
    n, x = 6000, rng.random((6000, 3))
    maccs = ["".join(map(str, bits)) for bits in rng.integers(0, 2, (n, encode.MACCS_BITS))]
    on = [rng.choice(encode.MORGAN_BITS, 20, replace=False).tolist() for _ in range(n)]
    batch = pa.RecordBatch.from_arrays([pa.array(x.tolist()), pa.array(maccs), pa.array(on, pa.list_(pa.int32()))], ["x", "maccs", "on"])
    full = np.hstack([x, [[float(c) for c in bits] for bits in maccs], np.zeros((n, encode.MORGAN_BITS))])
    for row, bits in zip(full, on):
        row[3 + encode.MACCS_BITS + np.array(bits)] = 1.0
    d, shift = full.shape[1], np.full(full.shape[1], 0.25)
    tracemalloc.start()
    pieces = linear._partial_sums(d, shift, "x", None, None, ["maccs", "on"], encode.fingerprint_matrix)(iter([batch]))
    sums = np.concatenate([np.array(piece.column("s").to_pylist()[0]) for piece in pieces])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums[0] == n and peak < 1.5 * full.nbytes
    np.testing.assert_allclose(sums[2 + d:2 + d + d * d].reshape(d, d), (full - shift).T @ (full - shift))
