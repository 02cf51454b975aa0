"""Quality grades by ordinal regression on hashed text.

Graded ratings are ordered, so one set of weights places each text on a scale
and ordered thresholds cut the scale into grades (a cumulative-link model):
``P(grade >= k) = logistic(score - threshold k)``.  That gives an expected grade
for ranking and a tail probability for selection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxlake.llm.grams import byte_grams, row_sums
from toxlake.llm.labelled import bounded_sample
from toxlake.llm.words import hashed_words

#: Weights for hashed three-byte n-grams, after which come those for text shape.
GRAMS = 1 << 14
#: Weight of the n-grams of a whole text, which count by their share.
SCALE = 20.0
#: Rated documents per grade used for fitting, at most (about).
MOST_PER_GRADE = 1_500
STEPS = 300
RATE = 0.05
PENALTY = 1e-4

#: Shares of a text that describe its shape, in levels between these bounds.
_LEVELS = np.array([0.002, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7])
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", "#*$%&|<>", "\n")
_SHAPES = (len(_CLASSES) + 1) * (len(_LEVELS) + 1)
FEATURES = GRAMS + _SHAPES


def _blocks(texts: pa.Array):
    """``(first_row, starts, stops, hashed n-grams)`` for consecutive blocks of rows."""
    for first, starts, stops, grams in byte_grams(texts, 3, np.arange(256, dtype=np.uint8)):
        yield first, starts, stops, ((grams * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), grams


def _shape_features(shares: np.ndarray) -> np.ndarray:
    """One feature per share and text: the level it lies in."""
    levels = np.searchsorted(_LEVELS, shares, "right")
    return GRAMS + np.arange(shares.shape[1]) * (len(_LEVELS) + 1) + levels


def _shares(texts: pa.Array) -> np.ndarray:
    """For each text the shares of its bytes in the character classes and of its words that repeat earlier ones."""
    shares = np.zeros((len(texts), len(_CLASSES) + 1))
    total = np.zeros(len(texts))
    for first, starts, stops, chars in byte_grams(texts, 1, np.arange(256, dtype=np.uint8)):
        rows = slice(first, first + len(starts))
        total[rows] += stops - starts
        for k, members in enumerate(_CLASSES):
            inside = np.zeros(256, bool)
            inside[list(members.encode())] = True
            shares[rows, k] += row_sums(inside[chars], starts, stops)
    shares /= np.maximum(total, 1)[:, None]
    for first, counts, hashes in hashed_words(texts):
        for k, (n, end) in enumerate(zip(counts.tolist(), np.cumsum(counts).tolist(), strict=True)):
            shares[first + k, -1] = 1 - len(np.unique(hashes[end - n:end])) / max(n, 1)
    return shares


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text (rows) and each grade k from 1 on (columns)."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for first, starts, stops, hashed, _ in _blocks(texts):
            rows = slice(first, first + len(starts))
            total[rows] += row_sums(self.weights[hashed], starts, stops)
            count[rows] += stops - starts
        score = SCALE * total / np.maximum(count, 1) + self.weights[_shape_features(_shares(texts))].sum(axis=1)
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(docs: DataFrame) -> DataFrame:
    """``(grade, features, amounts)``: the hashed n-grams of each text with their shares, and its shape."""
    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            counts: list[dict[int, int] | np.ndarray] = [np.zeros(0)] * len(texts)
            for first, starts, stops, hashed, _ in _blocks(texts):
                for k, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist(), strict=True)):
                    new = np.bincount(hashed[start:stop], minlength=GRAMS)
                    counts[first + k] = new + counts[first + k] if len(counts[first + k]) else new
                    if len(starts) > 1:  # the text is complete
                        counts[first + k] = _sparse(counts[first + k])
            counts = [c if isinstance(c, tuple) else _sparse(c) for c in counts]
            shape = _shape_features(_shares(texts))
            names = [np.concatenate([c[0], s]).astype(np.int32) for c, s in zip(counts, shape, strict=True)]
            amounts = [np.concatenate([c[1], np.ones(len(s))]).astype(np.float32) for c, s in zip(counts, shape, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(names, pa.list_(pa.int32())),
                                              pa.array(amounts, pa.list_(pa.float32()))], ["grade", "features", "amounts"])

    return docs.select(F.col("grade").cast("int").alias("grade"), "text").mapInArrow(
        run, "grade int, features array<int>, amounts array<float>")


def _sparse(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names = np.flatnonzero(counts)
    return names, SCALE * counts[names] / max(counts.sum(), 1)


def fit(features: list[np.ndarray], amounts: list[np.ndarray], grades: np.ndarray, importance: np.ndarray,
        n_grades: int) -> OrdinalModel:
    """Maximum likelihood with a squared penalty; ``importance`` weighs the rated texts.

    The thresholds stay ordered because the gaps between them are fitted as logarithms.
    """
    columns, values = np.concatenate(features), np.concatenate(amounts).astype(np.float64)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    importance = importance / importance.sum()
    k = n_grades - 1
    x = np.zeros(FEATURES + k)  # the weights, the first threshold, the logarithms of the gaps
    mean, square = np.zeros_like(x), np.zeros_like(x)

    def thresholds():
        return x[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(x[FEATURES + 1:]))])

    for step in range(1, STEPS + 1):
        score = np.bincount(rows, weights=values * x[columns], minlength=len(features))
        reach = np.column_stack([np.ones(len(score)), _logistic(score[:, None] - thresholds()), np.zeros(len(score))])
        at = np.arange(len(score))
        above, below = reach[at, grades], reach[at, grades + 1]
        likely = np.maximum(above - below, 1e-12)
        by_score = -importance * (1 - above - below)
        by_threshold = np.zeros((len(score), k + 2))
        by_threshold[at, grades] += importance * above * (1 - above) / likely
        by_threshold[at, grades + 1] -= importance * below * (1 - below) / likely
        by_threshold = by_threshold[:, 1:-1].sum(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves every threshold after it
        gradient = np.concatenate([np.bincount(columns, weights=values * by_score[rows], minlength=FEATURES)
                                   + PENALTY * x[:FEATURES], tail[:1], tail[1:] * np.exp(x[FEATURES + 1:])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        x -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return OrdinalModel(x[:FEATURES], thresholds())


def learn(docs: DataFrame, ratings: DataFrame, n_grades: int) -> OrdinalModel:
    """Fit on a bounded sample of ``docs (doc_id, text)`` rated in ``ratings (doc_id, grade)``.

    Grades run from 0 to ``n_grades - 1``; other and null grades are ignored, and
    of several ratings of a document the lowest counts.  Every grade weighs as
    much as it has ratings.  Without ratings all grades are equally likely.
    """
    rated = ratings.where(F.col("grade").between(0, n_grades - 1)).groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen, sizes = bounded_sample(rated, "grade", MOST_PER_GRADE)
    sample = text_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow()
    if not len(sample):
        reach = 1 - np.arange(1, n_grades) / n_grades
        return OrdinalModel(np.zeros(FEATURES), np.log(1 / reach - 1))
    grades = sample.column("grade").to_numpy()
    drawn = np.bincount(grades, minlength=n_grades)
    importance = np.array([sizes.get(g, 0) for g in range(n_grades)]) / np.maximum(drawn, 1)
    lists = lambda name: [x.values.to_numpy() for x in sample.column(name)]
    return fit(lists("features"), lists("amounts"), grades, importance[grades], n_grades)


def with_grades(docs: DataFrame, model: OrdinalModel, wanted: int, least: float) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``selected`` to documents.

    ``tail_probability`` is P(grade >= ``wanted``); documents that reach ``least``
    are selected.  A null or empty text is judged by its shape alone, like any
    text without n-grams.  Columns of ``docs`` with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, tail double")
    def grade(texts):
        import pandas as pd

        reach = shared.value.reaching(pa.array(texts, pa.string(), from_pandas=True))
        return pd.DataFrame({"expected": reach.sum(axis=1), "tail": reach[:, wanted - 1]})

    return (docs.drop("expected_grade", "tail_probability", "selected").withColumn("_grade", grade("text"))
            .withColumns({"expected_grade": F.col("_grade.expected"), "tail_probability": F.col("_grade.tail"),
                          "selected": F.col("_grade.tail") >= least}).drop("_grade"))
