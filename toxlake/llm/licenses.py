"""Finding license texts and notices in documents.

Templates are whole license texts, standard headers and one-line notices.  Short
ones are indexed by every pair of neighbouring words, long ones by winnowed
fingerprints: of every few consecutive word n-grams the one with the smallest
hash.  Each candidate is aligned with its template word by word, in a band around
the diagonal on which they met, which tolerates edits and gives the covered share
of the template and the place in the document.  Of overlapping matches the one
that explains most words with fewest missing is reported, which tells look-alikes
such as GPL and AGPL apart.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from toxlake.llm.words import hashed_words, mix

GRAM = 3
WINDOW = 3
#: Templates of up to this many words are found by any two neighbouring words.
SHORT = 60
#: Words that an alignment may be off the diagonal at least; a fifth of the template if that is more.
BAND = 12

_GNU = ("{} is free software: you can redistribute it and/or modify it under the terms of the {{{{GNU {} Public License}}}} as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices, standard headers and whole texts.  A phrase in double braces must occur as it stands.
TEMPLATES = {
    **{f"{name} notice": f"Released under the {{{{{words}}}}} License." for name, words in {
        "MIT": "MIT", "ISC": "ISC", "BSD": "BSD", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause"}.items()},
    "Apache-2.0 notice": "Licensed under the {{Apache}} License, Version {{2.0}}.",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the {{Mozilla}} Public License, v. {{2.0}}.",
    **{f"{name}-{version}.0 notice": f"This work is licensed under the {{{{GNU {words}Public License}}}}, version {{{{{version}}}}}."
       for name, words, version in (("GPL", "General ", 2), ("GPL", "General ", 3), ("LGPL", "Lesser General ", 3),
                                    ("AGPL", "Affero General ", 3))},
    **{f"{name} header": _GNU.format("This program", words, version) for name, words, version in (
        ("GPL-2.0", "General", "{{2}}"), ("GPL-3.0", "General", "{{3}}"), ("LGPL-2.1", "Lesser General", "{{2.1}}"),
        ("LGPL-3.0", "Lesser General", "{{3}}"), ("AGPL-3.0", "Affero General", "{{3}}"))},
    **{f"CC-{kind}-4.0 notice": f"Licensed under {{{{CC {kind} 4.0}}}}." for kind in _CC},
    **{f"CC-{kind}-4.0 title": f"Creative Commons {{{{{words} 4.0 International}}}} Public License" for kind, words in _CC.items()},
    **{file.name.removesuffix(".txt"): file.read_text("utf-8")
       for file in sorted((files("toxlake.llm") / "license_texts").iterdir(), key=lambda file: file.name)},
}


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each two neighbouring words."""
    return mix(mix(words[:-1]) ^ words[1:])


def fingerprints(words: np.ndarray) -> np.ndarray:
    """For each window of word n-grams its smallest hash; empty with fewer than GRAM + WINDOW - 1 words."""
    n = len(words) - GRAM + 1
    if n < WINDOW:
        return np.zeros(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = mix(grams ^ words[k:k + n])
    least = grams[:n - WINDOW + 1].copy()
    for k in range(1, WINDOW):
        np.minimum(least, grams[k:n - WINDOW + 1 + k], out=least)
    return least


def align(template: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> np.ndarray:
    """Pairs ``(k, at)`` of equal words in the best alignment within ``band`` words of ``text[k + diagonal] = template[k]``."""
    width = 2 * band + 1
    score = np.zeros((len(template) + 1, width + 1), np.int32)
    equal = np.zeros((len(template), width), bool)
    for k, word in enumerate(template):
        first = k + diagonal - band
        low, high = max(first, 0), min(first + width, len(text))
        if low < high:
            equal[k, low - first:high - first] = text[low:high] == word
        # Either the words match, or the template's word or the text's word is skipped.
        score[k + 1, :width] = np.maximum.accumulate(np.maximum(score[k, :width] + equal[k], score[k, 1:]))
        score[k + 1, width] = 0
    k, b = len(template), int(np.argmax(score[len(template), :width]))
    pairs = []
    while k and score[k, b]:
        if equal[k - 1, b] and score[k, b] == score[k - 1, b] + 1:
            k -= 1
            pairs.append((k, k + diagonal + b - band))
        elif score[k, b] == score[k - 1, b + 1]:
            k, b = k - 1, b + 1
        else:
            b -= 1
    return np.array(pairs[::-1], np.int64).reshape(-1, 2)


def without_loose_ends(pairs: np.ndarray, least: float) -> np.ndarray:
    """Leave out first and last words that stand further off than they are many, while ``least`` pairs remain."""
    for _ in range(2):
        gaps = np.abs(np.diff(pairs[:, 1])) - 1
        loose = [i for i in range(1, len(pairs)) if gaps[i - 1] > i and len(pairs) - i >= least]
        pairs = pairs[max(loose, default=0):][::-1]
    return pairs


class TemplateIndex:
    """Inverted indexes from word pairs and fingerprints to templates and their places."""

    #: How texts are looked up, and the words that one mark covers.
    KINDS = ((word_pairs, 2), (fingerprints, GRAM + WINDOW - 1))

    def __init__(self, templates: dict[str, str]):
        split = lambda texts: [w for _, counts, hashes in hashed_words(pa.array(texts, pa.string()), "alphanumeric")
                               for w in np.split(hashes, np.cumsum(counts)[:-1])]
        self.names, self.words, self.phrases = list(templates), [], []
        for text in templates.values():
            parts = split(re.split(r"\{\{|\}\}", text))
            ends = np.cumsum([len(part) for part in parts])
            self.words.append(np.concatenate(parts))
            self.phrases.append([(int(end) - len(part), int(end)) for part, end in zip(parts[1::2], ends[1::2], strict=True)])
        self.places: list[dict[int, list[tuple[int, int]]]] = [defaultdict(list) for _ in self.KINDS]
        for t, words in enumerate(self.words):
            kind = int(len(words) > SHORT)
            for at, mark in enumerate(self.KINDS[kind][0](words).tolist()):
                self.places[kind][mark].append((t, at))
        self.marks = [np.array(sorted(places), np.uint64) for places in self.places]

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(kind, words covered, positions, marks)`` of the marks in ``words`` that the index holds."""
        for kind, (marks_of, covered) in enumerate(self.KINDS):
            marks, known = marks_of(words), self.marks[kind]
            if len(known) and len(marks):
                hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, marks), len(known) - 1)] == marks)
                yield kind, covered, hits, marks[hits]

    def occurrences(self, t: int, words: np.ndarray, hits: list[tuple[int, int]], least: float) -> list[tuple[int, int, int]]:
        """``(start, end, matched words)`` of template ``t``, none overlapping, near ``hits`` of text and template positions."""
        template, found, failed = self.words[t], [], set()
        need, band = least * len(template), max(BAND, len(template) // 5)
        if np.isin(template, words).sum() < need or not all(np.isin(template[a:b], words).all() for a, b in self.phrases[t]):
            return found
        for at, place in sorted(hits):
            while True:
                # Search only between the occurrences already found, so that none is returned again.
                i = bisect(found, (at, len(words), 0))
                low, high = found[i - 1][1] if i else 0, found[i][0] if i < len(found) else len(words)
                diagonal = at - place
                tried = (low, high, diagonal // (band // 2))
                if at < low or tried in failed:
                    break
                near = words[max(low, diagonal - band):max(0, min(high, diagonal + len(template) + band))]
                pairs = np.zeros((0, 2), np.int64)
                if np.isin(template, near).sum() >= need:
                    pairs = without_loose_ends(align(template, words[low:high], diagonal - low, band), need)
                places = dict(pairs.tolist())
                if not len(pairs) or len(pairs) < need or not all(
                        all(places.get(k, -1) - k == places.get(a, -1) - a and k in places for k in range(a, b)) for a, b in self.phrases[t]):
                    failed.add(tried)
                    break
                insort(found, (low + int(pairs[0, 1]), low + int(pairs[-1, 1]) + 1, len(pairs)))
        return found

    def matches(self, words: np.ndarray, hits: list[tuple[int, int, int]], least: float) -> list[tuple[str, float, int, int]]:
        """``(name, coverage, start, end)`` of the templates found near ``hits`` of kind, position and mark."""
        places = defaultdict(list)
        for kind, at, mark in hits:
            for t, place in self.places[kind][mark]:
                places[t].append((at, place))
        ranked = sorted((len(self.words[t]) - 2 * matched, t, start, end, matched) for t, near in places.items()
                        for start, end, matched in self.occurrences(t, words, near, least))
        best: list[tuple[int, int, int, int]] = []
        for _, t, start, end, matched in ranked:
            i = bisect(best, (start,))
            if (not i or best[i - 1][1] <= start) and (i == len(best) or best[i][0] >= end):
                best.insert(i, (start, end, t, matched))
        return [(self.names[t], matched / len(self.words[t]), start, end) for start, end, t, matched in best]


def license_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``(doc_id, license, coverage, start_word, end_word)``: one row per occurrence of a license.

    Words are runs of letters and digits, whatever their case; ``end_word`` is
    exclusive.  Occurrences that cover less than ``least`` of the template are
    left out, and of overlapping ones all but the best.  Null and empty texts, and
    templates of a single word, match nothing; repeated rows are reported each.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows, found = [], []
            for first, counts, hashes in hashed_words(batch.column("text"), "alphanumeric"):
                ends, near = np.cumsum(counts), defaultdict(list)
                for kind, covered, hits, marks in index.value.candidates(hashes):
                    owners = np.searchsorted(ends, hits, "right")
                    within = hits + covered <= ends[owners]  # no run that goes on into the next text
                    for row, at, mark in zip(owners[within].tolist(), hits[within].tolist(), marks[within].tolist(), strict=True):
                        near[row].append((kind, at - int(ends[row] - counts[row]), mark))
                for row, hits in sorted(near.items()):
                    for match in index.value.matches(hashes[int(ends[row] - counts[row]):int(ends[row])], hits, least):
                        rows.append(first + row)
                        found.append(match)
            names, coverage, starts, stops = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(coverage, pa.float64()),
                 pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["doc_id", "license", "coverage", "start_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, start_word bigint, end_word bigint")
