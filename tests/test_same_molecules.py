"""Equal molecules against trying every pairing of atoms, and atom groups on small graphs."""

import itertools
import random

import pytest

from toxlake.operators import graph, isomorphism

ATOMS, BONDS = "mol_id long, atom_id int, element string, h_count int", "mol_id long, src int, dst int, bond_order int"


def equal_by_hand(a, b):
    """``a`` and ``b`` are (labels, {(i, j): order})."""
    if sorted(map(str, a[0])) != sorted(map(str, b[0])) or len(a[1]) != len(b[1]):
        return False
    n = range(len(a[0]))
    return any(all(a[0][i] == b[0][p[i]] for i in n) and {tuple(sorted((p[i], p[j]))): o for (i, j), o in a[1].items()} == b[1]
               for p in itertools.permutations(n))


def rings(*sizes):
    bonds, start = {}, 0
    for size in sizes:
        bonds |= {tuple(sorted((start + i, start + (i + 1) % size))): 1 for i in range(size)}
        start += size
    return [("C", 2)] * start, bonds


def frames(spark, molecules, rng):
    """The molecules as tables, with shuffled atom numbers and bonds listed in any direction, some twice."""
    atoms, bonds = [], []
    for mol, (labels, pairs) in molecules.items():
        number = rng.sample(range(100), len(labels))
        atoms += [(mol, number[i], *label) for i, label in enumerate(labels)]
        for (i, j), order in pairs.items():
            ends = rng.sample([number[i], number[j]], 2)
            bonds += [(mol, *ends, order), (mol, *reversed(ends), order)][:rng.choice([1, 2])]
    return spark.createDataFrame(atoms, ATOMS), spark.createDataFrame(bonds, BONDS)


def test_same_molecules_match_all_pairings(spark):
    rng = random.Random(5)
    molecules = {1: rings(6), 2: rings(3, 3), 3: rings(6), 4: rings(3, 3), 5: ([("O", None)], {}), 6: ([("O", 0)], {}), 7: ([("O", None)], {})}
    for mol in range(10, 70):
        n = rng.choice([2, 3, 4, 5])
        pairs = [p for p in itertools.combinations(range(n), 2) if rng.random() < 0.6]
        molecules[mol] = [(rng.choice("CCN"), rng.choice([None, 1])) for _ in range(n)], {p: rng.choice([1, 1, 2]) for p in pairs}
    got = {r["mol_id"]: tuple(r)[1:] for r in isomorphism.same_molecules(*frames(spark, molecules, rng)).collect()}
    for mol, graph in molecules.items():
        same = [other for other, its in molecules.items() if equal_by_hand(graph, its)]
        assert got[mol] == (min(same), len(same), len(graph[0]))


@pytest.mark.parametrize("left, right, same", [((60,), (60,), True), ((3,) * 20, (3,) * 20, True), ((3,) * 20, (6,) * 10, False),
                                               ((6, 3, 3, 5, 5, 5), (3, 3, 3, 3, 5, 5, 5), False)])
def test_large_symmetric_graphs(left, right, same):
    def graph(sizes):
        labels, pairs = rings(*sizes)
        bonds = [{} for _ in labels]
        for (i, j), order in pairs.items():
            bonds[i][j] = bonds[j][i] = order
        return [{"element": e, "h_count": h, "bonds": b} for (e, h), b in zip(labels, bonds, strict=True)]

    assert isomorphism.same_graph(graph(left), graph(right)) is same


def test_many_bonds_are_dealt_out_to_many_tasks(spark, monkeypatch):
    """However small the files are, no task takes all bonds."""
    monkeypatch.setattr(graph, "ATOMS_PER_TASK", 10)
    atoms, bonds = frames(spark, {mol: rings(3) for mol in range(40)}, random.Random(2))
    assert graph.tasks_for(atoms) == 12
    pairs = graph.clean_edges(atoms, bonds)
    assert pairs.count() == 240
    assert f"{graph.tasks_for(bonds)}), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
