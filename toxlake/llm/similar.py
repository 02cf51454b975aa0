"""Similarity join of documents on word shingles, by T-occurrence search.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches the threshold (0.8).  For a set of n shingles this
asks for at least T = ceil(0.8 n) common ones, so a document can miss at most
n - T shingles of any partner.  The search keeps every link:

1. Equal sets form one class, whatever their number; classes are searched, not copies.
2. A class that holds more than n - T shingles that no other class holds has no partner.
   This is tested on a fixed part of the hash range first, then on all shingles.
3. As in DivideSkip, a class divides its inverted lists by length.  The n - T + 1
   shortest are merged (a sort-merge join on the shingle), the long ones only probed
   by binary search for candidates that can still reach the required overlap.
4. Each short list first links its members to one hub.  Only members that are still
   in different components are then compared with each other, so a large group of
   near copies does not cost a comparison for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from toxlake.llm.components import components
from toxlake.llm.words import hashed_words, word_windows
from toxlake.session import discard, freeze

#: Share of the hash range whose shingles are compared before whole sets are.
FIRST_PART = 0.4


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of the texts of one batch."""
    for first, counts, hashes in hashed_words(batch.column("text")):
        ends = np.cumsum(counts)
        for k, (count, end) in enumerate(zip(counts.tolist(), ends.tolist(), strict=True)):
            yield first + k, np.unique(word_windows(hashes[end - count:end], size).view(np.int64))


def _set_key(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sets(docs: DataFrame, size: int, part: float | None) -> DataFrame:
    """``(doc_id, n_shingles, set_key, shingles)``; equal sets have equal keys.

    ``part`` is the share of the hash range whose shingles are returned
    (None: no shingles, 1: all).  A text without words has a null key.
    """
    top = None if part is None else -(1 << 63) + int(part * (1 << 64)) - 1

    def run(batches):
        for batch in batches:
            n, keys, kept = [], [], []
            for _, shingles in _sets(batch, size):
                n.append(len(shingles))
                keys.append(_set_key(shingles))
                kept.append(shingles[:0] if top is None else
                            shingles[:np.searchsorted(shingles, top, "right")].copy())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                ["doc_id", "n_shingles", "set_key", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, set_key bigint, shingles array<bigint>")


def _spare(n: Column, percent: int) -> Column:
    """Shingles of a set of ``n`` that a partner may lack: n - ceil(percent * n / 100)."""
    return F.floor(n * (100 - percent) / 100).cast("long")


def _searchable(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``(set_key, n, shingles)`` of the classes that may have a partner, by the first part of the hash range."""
    low = shingle_sets(docs, size, FIRST_PART).select("set_key", F.explode("shingles").alias("shingle"))
    own = (low.groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
           .where("set_key = other").groupBy("set_key").agg(F.count("*").alias("own")))
    able = classes.join(own, "set_key", "left").where(F.coalesce("own", F.lit(0)) <= _spare(F.col("n"), percent))
    chosen = able.select(F.col("first_doc").alias("chosen"))
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")
    return (shingle_sets(texts, size, 1).where("set_key IS NOT NULL").groupBy("set_key")
            .agg(F.first("n_shingles").alias("n"), F.first("shingles").alias("shingles")))


def _short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The shortest inverted lists of each class: ``(shingle, set_key, n, most)``.

    Lists are ordered by length, then shingle.  ``most`` bounds the overlap
    with a partner whose first common list this is: the lists from here on.
    Lists with one member are not returned but take their place in the order.
    """
    postings = sets.select("set_key", "n", F.explode("shingles").alias("shingle"))
    lengths = postings.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    shared = (postings.join(lengths, "shingle").groupBy("set_key", "n")
              .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists")))
    room = _spare(F.col("n"), percent) + 1 - (F.col("n") - F.size("lists"))
    return (shared.where(room > 0).withColumn("room", room.cast("int"))
            .select("set_key", "n", F.size("lists").alias("listed"), F.posexplode(F.slice("lists", 1, F.col("room"))))
            .select(F.col("col.shingle").alias("shingle"), "set_key", "n", (F.col("listed") - F.col("pos")).alias("most")))


def _reachable(a: str, b: str, percent: int) -> Column:
    """Whether the lists left at a common shingle allow the required overlap of two classes."""
    most = F.least(F.col(f"{a}.most"), F.col(f"{b}.most"))
    return most * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the threshold; lists are probed by binary search."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = sorted((x.values.to_numpy(), y.values.to_numpy()), key=len)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def _central(members: DataFrame) -> DataFrame:
    """The member of each list that shares the largest part of its own lists, as its hub.

    The original of a group of edited copies holds few shingles of its own, so it
    links to more members than any copy does.
    """
    return (members.groupBy("shingle")
            .agg(F.max(F.struct((F.col("most") / F.col("n")).alias("core"), "set_key", "n", "most", "component")).alias("hub"))
            .select("shingle", "hub.*"))


def _outside(placed: DataFrame) -> DataFrame:
    """The members of each list that are in another component than its hub."""
    main = _central(placed).select("shingle", F.col("component").alias("main"))
    return placed.join(main, "shingle").where("component <> main").drop("main")


def _compared(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that share a list and can reach the required overlap."""
    return (members.alias("m").join(others.alias("o"), "shingle")
            .where((F.col("m.component") != F.col("o.component")) & _reachable("m", "o", percent))
            .select(F.least("m.set_key", "o.set_key").alias("a"), F.greatest("m.set_key", "o.set_key").alias("b")).distinct())


def linked_classes(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` over the keys of ``sets (set_key, n, shingles)`` that have a partner."""
    lists = freeze(_short_lists(sets, percent))
    postings, stored = lists.count(), [lists]
    placed, links = lists.withColumn("component", F.col("set_key")), None
    hubs = _central(placed)
    while True:
        found = freeze(_linked(_compared(placed, hubs, percent), sets, percent))
        links = found if links is None else links.unionByName(found)
        near = components(links)
        placed = freeze(lists.join(near, lists["set_key"] == near["node"], "left")
                        .select("shingle", "set_key", "n", "most", F.coalesce("component", "set_key").alias("component")))
        stored += [found, near, placed]
        outside = _outside(placed)
        # Hubs go on as long as they join components and comparing all that is left would take much more than one pass.
        left = (outside.groupBy("shingle").agg(F.count("*").alias("out")).join(placed.groupBy("shingle").agg(F.count("*").alias("all")), "shingle")
                .agg(F.sum(F.col("out") * F.col("all"))).first()[0]) or 0
        if left <= 4 * postings or not found.limit(1).count():
            break
        hubs = _central(outside)
    joined = components(links.unionByName(_linked(_compared(outside, placed, percent), sets, percent)))
    for table in stored:
        discard(table)
    return joined


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the groups of documents joined by links of high similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Links
    join documents with ``100 * common >= percent * union`` shingles of
    ``size`` words (texts with fewer words: the whole sequence), exactly.
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A null or
    empty text has no shingles and is its own group.  Repeated rows are copies
    like any other; a null ``doc_id`` belongs to its group but never names it,
    and groups of null ids alone have a null ``component_id``.
    """
    docs = docs.select("doc_id", "text")
    keys = freeze(shingle_sets(docs, size, None).drop("shingles"))
    classes = freeze(keys.where("set_key IS NOT NULL").groupBy("set_key")
                     .agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n")))
    sets = freeze(_searchable(docs, classes, size, percent))
    groups = linked_classes(sets, percent)
    discard(sets)

    members = classes.join(groups, classes["set_key"] == groups["node"], "left").select(
        "set_key", "first_doc", F.coalesce("component", "set_key").alias("component"))
    names = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = freeze(members.join(names, "component").select("set_key", "component_id"))
    discard(classes)
    discard(groups)
    return keys.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))
