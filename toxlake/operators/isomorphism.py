"""Finding molecules that are the same graph under different numbers.

Every molecule gets a signature from its atoms and their neighbourhoods, which
equal molecules share.  The members of a signature are then compared with the
first of them, not with each other; those that differ from it are compared
with the first of what is left, and so on.
"""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxlake.operators.graph import clean_edges
from toxlake.session import discard, freeze

#: Molecules that a task holds as Python objects at a time.
MOLECULES_AT_ONCE = 256

Graph = list[dict]  #: per atom its ``element``, ``h_count`` and ``bonds`` (atom position, order)


def molecule_graphs(atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """``(mol_id, atoms)``: each molecule as one array of atoms with their bonds."""
    around = clean_edges(atoms, bonds).groupBy("mol_id", "atom_id").agg(
        F.collect_list(F.struct("nbr_id", F.col("bond_order").cast("double").alias("bond_order"))).alias("bonds"))
    atom = F.struct("atom_id", "element", F.col("h_count").cast("long").alias("h_count"), "bonds")
    return (atoms.select("mol_id", "atom_id", "element", "h_count").join(around, ["mol_id", "atom_id"], "left")
            .groupBy("mol_id").agg(F.collect_list(atom).alias("atoms")))


def _graph(atoms: list[dict]) -> Graph:
    place = {atom["atom_id"]: i for i, atom in enumerate(atoms)}
    return [atom | {"bonds": {place[b["nbr_id"]]: b["bond_order"] for b in atom["bonds"] or ()}} for atom in atoms]


def _colours(graph: Graph) -> list[int]:
    """A number per atom from its element and hydrogens."""
    return [zlib.crc32(repr((atom["element"], atom["h_count"])).encode()) for atom in graph]


def _refined(graph: Graph, colours: list[int]) -> list[int]:
    """Colours that also tell atoms with different surroundings apart, as far as repeated looks at neighbours can."""
    kinds = 0
    while len(set(colours)) > kinds:
        kinds = len(set(colours))
        colours = [hash((colours[i], *sorted((order, colours[j]) for j, order in atom["bonds"].items()))) for i, atom in enumerate(graph)]
    return colours


def _marked(colours: list[int], i: int) -> list[int]:
    return [*colours[:i], hash((colours[i], 1)), *colours[i + 1:]]


def _views(graph: Graph) -> list[int]:
    """What the molecule looks like from each of its atoms."""
    colours = _colours(graph)
    return sorted(hash(tuple(sorted(_refined(graph, _marked(colours, i))))) for i in range(len(graph)))


def _pairs_up(a: Graph, b: Graph, colours_a: list[int], colours_b: list[int]) -> bool:
    """Whether atoms of equal colour, each the only one, have equal elements, hydrogens and bonds."""
    at = {colour: i for i, colour in enumerate(colours_b)}
    to = [at[colour] for colour in colours_a]
    return all((x["element"], x["h_count"]) == (b[to[i]]["element"], b[to[i]]["h_count"])
               and {to[j]: order for j, order in x["bonds"].items()} == b[to[i]]["bonds"] for i, x in enumerate(a))


def same_graph(a: Graph, b: Graph) -> bool:
    """Whether the atoms of two molecules can be paired so that all bonds agree.

    Where several atoms look alike, one of ``a`` is marked and each of ``b``
    tried as its partner.  Equal molecules nearly always pair up without a step
    back; after as many tries as atoms, the views from single atoms are compared first.
    """
    tries, tried = [(_colours(a), _colours(b))], 0
    while tries:
        x, y = tries.pop()
        tried += 1
        if tried == len(a) + 2 and _views(a) != _views(b):
            return False
        x, y = _refined(a, x), _refined(b, y)
        if sorted(x) != sorted(y):
            continue
        alike = {colour: n for colour, n in Counter(x).items() if n > 1}
        if alike:
            colour = min(alike, key=lambda c: (alike[c], c))
            mine = _marked(x, x.index(colour))
            tries += [(mine, _marked(y, i)) for i, c in enumerate(y) if c == colour]
        elif _pairs_up(a, b, x, y):
            return True
    return False


def _signed(batches):
    for whole in batches:
        for start in range(0, whole.num_rows, MOLECULES_AT_ONCE):
            batch = whole.slice(start, MOLECULES_AT_ONCE)
            graphs = [_graph(atoms) for atoms in batch.column("atoms").to_pylist()]
            signatures = [hash(tuple(sorted(_refined(graph, _colours(graph))))) for graph in graphs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("mol_id"), pa.array(map(len, graphs), pa.int64()), pa.array(signatures, pa.int64()), batch.column("atoms")],
                ["mol_id", "n_atoms", "signature", "atoms"])


def _compared(batches):
    for batch in batches:
        same = []
        for mol, first, atoms, others in zip(*(batch.column(c) for c in ("mol_id", "group_id", "atoms", "first_atoms")), strict=True):
            same.append(mol == first or same_graph(_graph(atoms.as_py()), _graph(others.as_py())))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("mol_id", "group_id", "n_atoms")), pa.array(same, pa.bool_())],
                                         ["mol_id", "group_id", "n_atoms", "same"])


def same_molecules(atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """``(mol_id, group_id, n_copies, n_atoms)``: each molecule with the smallest id and the number of its copies, itself included."""
    graphs = molecule_graphs(atoms, bonds)
    left = freeze(graphs.mapInArrow(_signed, f"mol_id bigint, n_atoms bigint, signature bigint, {_field(graphs, 'atoms')}"))
    groups, stored = None, [left]
    while True:
        firsts = left.groupBy("signature").agg(F.min("mol_id").alias("group_id")).join(
            left.select(F.col("mol_id").alias("group_id"), F.col("atoms").alias("first_atoms")), "group_id")
        tested = freeze(left.join(firsts, "signature").mapInArrow(_compared, "mol_id bigint, group_id bigint, n_atoms bigint, same boolean"))
        found = tested.where("same").drop("same")
        groups = found if groups is None else groups.unionByName(found)
        others = tested.where("NOT same")
        stored.append(tested)
        if not others.limit(1).count():
            break
        left = freeze(left.join(others, "mol_id", "left_semi"))
        stored.append(left)
    copies = groups.groupBy("group_id").agg(F.count("*").alias("n_copies"))
    result = freeze(groups.join(copies, "group_id").select("mol_id", "group_id", "n_copies", "n_atoms"))
    for table in stored:
        discard(table)
    return result


def _field(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"
