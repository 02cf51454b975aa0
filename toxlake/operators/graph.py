"""Molecule graphs as two tables: atoms (mol_id, atom_id, element, h_count)
and bonds (mol_id, src, dst, bond_order).

Graph work is joins and grouped aggregates keyed by (mol_id, atom_id): one
round of neighbour aggregation is one join of the edge table with the atom
labels and one ``groupBy``.  Per-atom lists are bounded by the atom's degree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from toxlake.functions.hashing import md5_u32
from toxlake.session import discard, freeze

HYDROGEN_MASS = 1.008
FINGERPRINT_BITS = 1024
FINGERPRINT_RADIUS = 2
ATOMS_PER_TASK = 200_000


def tasks_for(rows: DataFrame) -> int:
    """Into how many tasks a table of atoms or bonds is dealt out.

    These tables are packed so tightly that a few megabytes hold millions of
    rows, so the size of their files doesn't tell how much a task can take.
    """
    return max(1, math.ceil(rows.count() / ATOMS_PER_TASK))


def molecular_weight(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Sum of element masses plus 1.008 per implicit hydrogen; null when an element is unknown."""
    masses = elements.select("element", "mass", F.lit(True).alias("_known"))
    joined = atoms.join(masses, "element", "left")
    unknown = F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0))
    weight = F.sum(F.col("mass") + F.lit(HYDROGEN_MASS) * F.coalesce(F.col("h_count"), F.lit(0)))
    per_mol = joined.groupBy("mol_id").agg(unknown.alias("_unknown"), weight.alias("_w"),
                                           F.count(F.lit(1)).alias("n_atoms"))
    return per_mol.select("mol_id", F.when(F.col("_unknown") == 0, F.col("_w")).alias("mol_wt"),
                          (F.col("_unknown") == 0).alias("valid"), F.col("n_atoms").cast("bigint"))


def undirected(bonds: DataFrame) -> DataFrame:
    """Bond rows with their unordered pair ``a <= b``."""
    return bonds.select("mol_id", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                        "src", "dst", "bond_order")


def validate(atoms: DataFrame, bonds: DataFrame, elements: DataFrame) -> DataFrame:
    """Per molecule: atom and bond counts and the defects that make a graph unusable."""
    known = elements.select("element", F.lit(True).alias("_known"))
    atom_stats = (atoms.join(known, "element", "left")
                  .groupBy("mol_id").agg(
                      F.count(F.lit(1)).alias("n_atoms"),
                      F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("n_unknown_elements")))
    ids = atoms.select("mol_id", "atom_id").distinct()
    ids_src = ids.select("mol_id", F.col("atom_id").alias("src"), F.lit(True).alias("_src_ok"))
    ids_dst = ids.select("mol_id", F.col("atom_id").alias("dst"), F.lit(True).alias("_dst_ok"))
    checked = (undirected(bonds).join(ids_src, ["mol_id", "src"], "left")
               .join(ids_dst, ["mol_id", "dst"], "left"))
    pairs = checked.groupBy("mol_id", "a", "b").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).alias("self"),
        F.sum(F.when(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull(), 1).otherwise(0)).alias("dangling"))
    bond_stats = pairs.groupBy("mol_id").agg(
        F.sum(F.when(F.col("a") != F.col("b"), 1).otherwise(0)).alias("n_bonds"),
        F.sum(F.col("rows") - 1).alias("n_repeat_bonds"),
        F.sum("self").alias("n_self_loops"), F.sum("dangling").alias("n_dangling"))
    out = atom_stats.join(bond_stats, "mol_id", "full")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        "mol_id", z("n_atoms").alias("n_atoms"), z("n_bonds").alias("n_bonds"),
        z("n_repeat_bonds").alias("n_repeat_bonds"), z("n_self_loops").alias("n_self_loops"),
        z("n_dangling").alias("n_dangling"), z("n_unknown_elements").alias("n_unknown_elements"),
        ((z("n_repeat_bonds") == 0) & (z("n_self_loops") == 0) & (z("n_dangling") == 0)
         & (z("n_unknown_elements") == 0) & (z("n_atoms") > 0)).alias("valid"))


def clean_edges(atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """Directed neighbour table ``mol_id, atom_id, nbr_id, bond_order`` of usable bonds.

    Self pairs and bonds to missing atoms are left out; a pair listed more than
    once counts once with its largest order.
    """
    ids = atoms.select("mol_id", "atom_id")
    pairs = (undirected(bonds).filter(F.col("a") != F.col("b")).repartition(tasks_for(bonds), "mol_id")
             .groupBy("mol_id", "a", "b").agg(F.max("bond_order").alias("bond_order")))
    pairs = (pairs.join(ids.withColumnRenamed("atom_id", "a"), ["mol_id", "a"], "left_semi")
             .join(ids.withColumnRenamed("atom_id", "b"), ["mol_id", "b"], "left_semi"))
    forward = pairs.select("mol_id", F.col("a").alias("atom_id"), F.col("b").alias("nbr_id"), "bond_order")
    backward = pairs.select("mol_id", F.col("b").alias("atom_id"), F.col("a").alias("nbr_id"), "bond_order")
    return forward.unionByName(backward)


def circular_fingerprint(atoms: DataFrame, bonds: DataFrame, radius: int = FINGERPRINT_RADIUS,
                         n_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Circular fingerprint of every molecule: ``mol_id, bits (sorted), n_bits``.

    Round 0 labels an atom by md5 of ``element|h|degree``; each further round
    hashes the previous label with the sorted ``order:label`` texts of its
    neighbours.  Every label of every round, modulo ``n_bits``, is a set bit.
    """
    edges = freeze(clean_edges(atoms, bonds))
    degree = edges.groupBy("mol_id", "atom_id").agg(F.count(F.lit(1)).alias("degree"))
    base = atoms.select("mol_id", "atom_id", "element", "h_count").join(degree, ["mol_id", "atom_id"], "left")
    label = md5_u32(F.concat_ws("|", F.col("element"),
                                F.coalesce(F.col("h_count"), F.lit(-1)).cast("string"),
                                F.coalesce(F.col("degree"), F.lit(0)).cast("string")))
    # Each atom keeps its labels of all rounds; storing them after each round keeps the plan from doubling.
    atoms_now = freeze(base.select("mol_id", "atom_id", F.array(label).alias("labels")))
    last = lambda: F.element_at("labels", -1).cast("string")
    for _ in range(radius):
        around = (edges.join(atoms_now.select("mol_id", F.col("atom_id").alias("nbr_id"), last().alias("nbr")), ["mol_id", "nbr_id"])
                  .select("mol_id", "atom_id", F.concat(F.col("bond_order").cast("string"), F.lit(":"), "nbr").alias("t"))
                  .groupBy("mol_id", "atom_id")
                  .agg(F.array_join(F.array_sort(F.collect_list("t")), ",").alias("env")))
        new = md5_u32(F.concat(last(), F.lit("|"), F.coalesce(F.col("env"), F.lit(""))))
        before = atoms_now
        atoms_now = freeze(before.join(around, ["mol_id", "atom_id"], "left")
                           .select("mol_id", "atom_id", F.concat("labels", F.array(new)).alias("labels")))
        discard(before)
    discard(edges)
    bits = atoms_now.select("mol_id", F.explode("labels").alias("id")) \
        .select("mol_id", F.pmod(F.col("id"), F.lit(n_bits)).cast("int").alias("bit")) \
        .groupBy("mol_id").agg(F.array_sort(F.collect_set("bit")).alias("bits"))
    return bits.select("mol_id", "bits", F.size("bits").alias("n_bits"))
