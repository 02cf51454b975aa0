"""Grouping words with their spelling variants, one inserted, deleted or replaced letter apart.

Two words with one edit between them share their first or their last half.  Words
are therefore dealt out by these halves and by length.  The words of one half
start from one state of the vocabulary's acceptor; what follows is built as a
minimised acceptor, composed with a transducer that makes one edit and with the
acceptor again, and the accepted pairs are read off.  Words are never compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxlake.llm.text import lower_ascii
from toxlake.session import discard, freeze

_LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``text``, ``A-Z`` lower-cased; null has none."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode_outer(runs).alias("word")).where("word IS NOT NULL")


class Acceptor:
    """Minimised acceptor of sorted distinct words: equal endings share their states."""

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        known, last = {}, ""
        path = [[{}, False]]  # states along the last word, which may still get edges

        def settle(depth: int) -> int:
            """Give the states below ``depth`` their numbers; return the last one's."""
            state = -1
            while len(path) > depth:
                edges, final = path.pop()
                state = known.setdefault((final, tuple(edges.items())), len(self.edges))
                if state == len(self.edges):
                    self.edges.append(edges)
                    self.final.append(final)
                if path:
                    path[-1][0][last[len(path) - 1]] = state
            return state

        for word in words:
            same = len(commonprefix((last, word)))
            settle(same + 1)
            path.extend([{}, False] for _ in word[same:])
            path[-1][1] = True
            last = word
        self.start = settle(0)

    def _both(self, a: int, b: int, not_first: str = "") -> Iterator[str]:
        """Endings accepted from both states, but for those that begin with ``not_first``."""
        waiting, path = [(a, b, 0, "")], []
        while waiting:
            a, b, depth, letter = waiting.pop()
            path[max(depth - 1, 0):] = letter
            if self.final[a] and self.final[b]:
                yield "".join(path)
            waiting.extend((to, self.edges[b][c], depth + 1, c) for c, to in self.edges[a].items()
                           if c in self.edges[b] and (depth or c != not_first))

    def _edited_at(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings that differ by an edit of their first letter."""
        edges = self.edges[state]
        replaced = [(c + end, d + end) for (c, p), (d, q) in combinations(edges.items(), 2) for end in self._both(p, q)]
        # In a run of one letter only the last place counts for an inserted one.
        return replaced + [(end, c + end) for c, to in edges.items() for end in self._both(state, to, c)]

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words with one edit between them, once."""
        edited: dict[int, list[tuple[str, str]]] = {}  # words that lead to the same state share its pairs
        waiting, path = [(self.start, 0, "")], []
        while waiting:
            state, depth, letter = waiting.pop()
            path[max(depth - 1, 0):] = letter
            if state not in edited:
                edited[state] = self._edited_at(state)
            if edited[state]:
                before = "".join(path)
                yield from ((before + a, before + b) for a, b in edited[state])
            waiting.extend((to, depth + 1, c) for c, to in self.edges[state].items())


def near_pairs(words: list[str], shorter: int, at_start: bool) -> Iterator[tuple[str, str]]:
    """Pairs with one edit between them whose shorter word has ``shorter`` letters, among words that share a half.

    Pairs that share both halves belong to the words with the same start.
    """
    half = shorter // 2
    if at_start:
        shared, rests = words[0][:half], [w[half:] for w in words]
    else:
        shared, rests = words[0][half - shorter:], [w[:half - shorter][::-1] for w in words]
    for a, b in Acceptor(sorted(rests)).one_edit_pairs():
        a, b = (shared + a, shared + b) if at_start else (a[::-1] + shared, b[::-1] + shared)
        if min(len(a), len(b)) == shorter and (at_start or len(commonprefix((a, b))) < half):
            yield a, b


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shorter, at_start, words, counts = (column[row].as_py() for column in batch.columns)
            n = dict(zip(words, counts, strict=True))
            pairs = list(near_pairs(words, shorter, at_start))
            if pairs:
                one, other = zip(*pairs, *[(b, a) for a, b in pairs], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array([n[w] for w in other], pa.int64())],
                                                 ["word", "near", "near_n"])


def _by_half(vocabulary: DataFrame) -> DataFrame:
    """``shorter, at_start, words, counts``: words that share a half and may be one edit apart."""
    length = F.length("word")
    halves = F.explode(F.flatten(F.transform(F.array(length - 1, length), lambda shorter: F.array(
        F.struct(shorter.alias("shorter"), F.lit(True).alias("at_start"), F.left("word", F.floor(shorter / 2)).alias("half")),
        F.struct(shorter.alias("shorter"), F.lit(False).alias("at_start"), F.right("word", F.ceil(shorter / 2)).alias("half"))))))
    groups = vocabulary.select("word", "n", halves.alias("h")).groupBy("h").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    return groups.where(F.size("words") > 1).select("h.shorter", "h.at_start", "words.word", "words.n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms; every round doubles the steps taken."""
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = freeze(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        discard(roots)
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with the more common spelling that it is a variant of: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in its column ``word``; nulls are left
    out, and so are words of fewer than ``least_length`` (2 or more) letters or ``least_count``
    occurrences ``n``.  ``n_near`` counts the words one edit away.  The most common
    of them (the first in code-point order among equals) is the ``form`` if it
    occurs ``ratio`` times as often or more.  ``root`` ends the chain of forms and is the
    word itself where there is none.
    """
    vocabulary = freeze(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    near = _by_half(vocabulary).mapInArrow(_near_words, "word string, near string, near_n long")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    judged = freeze(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    discard(vocabulary)
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
