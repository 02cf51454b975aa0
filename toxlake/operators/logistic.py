"""Logistic regression by Newton steps, and the area under the ROC curve.

A step needs the loss, its gradient and its curvature: sums over the rows that
tasks fold with numpy.  Several models are fitted side by side, so each step is
one pass over the rows of all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from toxlake.operators.linear import add_pieces, in_pieces
from toxlake.operators.ranking import global_positions

MOST_STEPS = 100
#: A fit ends with the step that moves no weight by more than this.
SMALLEST_STEP = 1e-7


def _step_sums(weights: dict[int, np.ndarray]):
    """Per model: loss, gradient and curvature at ``weights`` (the intercept last), in one vector."""
    def fold(batches):
        sums = {}
        for pdf in batches:
            for g, rows in pdf.groupby("g"):
                x = np.column_stack([np.stack(rows["x"].to_numpy()), np.ones(len(rows))])
                side = 2 * rows["y"].to_numpy(float) - 1
                margin = side * (x @ weights[g])
                wrong = np.exp(-np.logaddexp(0, margin))  # probability of the other class
                part = np.concatenate([[np.logaddexp(0, -margin).sum()], -(side * wrong) @ x, ((x.T * (wrong * (1 - wrong))) @ x).ravel()])
                sums[g] = sums.get(g, 0) + part
        yield from in_pieces(sums)
    return fold


def fit(rows: DataFrame, sizes: dict[int, int], penalty: float = 1.0) -> dict[int, tuple[np.ndarray, float]]:
    """Weights and intercept of each model ``g`` of ``rows (g, x, y)``, where ``sizes`` has its number of features.

    They minimise Σ −ln(probability of the true class) + penalty/2·Σw².  Every
    model needs rows of both classes.
    """
    now = {g: np.zeros(d + 1) for g, d in sizes.items()}
    best, done = {}, {}
    for _ in range(MOST_STEPS):
        if not now:
            break
        sums = add_pieces(rows.where(F.col("g").isin(list(now))).select("g", "x", "y").mapInPandas(_step_sums(now), "g int, b int, s array<double>"))
        for g, w in list(now.items()):
            d, damped = len(w), np.append(np.full(len(w) - 1, penalty), 0.0)
            loss = sums[g][0] + 0.5 * damped @ w ** 2
            if g in best and loss > best[g][0] + 1e-9 * abs(best[g][0]):  # too long a step
                now[g] = (best[g][1] + w) / 2
                continue
            best[g] = loss, w
            slope, curvature = sums[g][1:d + 1] + damped * w, sums[g][d + 1:].reshape(d, d) + np.diag(damped)
            step = np.linalg.solve(curvature, slope)
            now[g] = w - step
            if np.abs(step).max() < SMALLEST_STEP:
                done[g] = now.pop(g)
    return {g: (w[:-1], float(w[-1])) for g, w in (done | now).items()}


def probability(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def log_loss(score: Column, label: Column) -> Column:
    """−ln(probability of the true class), exact for scores of any size."""
    margin = F.when(label == 1, score).otherwise(-score)
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def auc(scored: DataFrame, groups: list[str], label: str, score: str, key: str) -> DataFrame:
    """``groups, auc``: share of (positive, negative) pairs in which the positive has the greater score; ties count half.

    Rows are ranked by range partitioning, equal scores share their mean rank,
    and a group without one of the classes gets null.
    """
    ranked = global_positions(scored.select(*groups, label, score, key), [*groups, score, key], "_pos")
    ties = ranked.groupBy(*groups, score).agg(F.min("_pos").alias("low"), F.max("_pos").alias("high"),
                                              F.sum(F.col(label).cast("long")).alias("hits"))
    exact = lambda c: c.cast("decimal(38,0)")
    sums = ties.groupBy(*groups).agg(F.min("low").alias("first"), F.max("high").alias("last"), F.sum("hits").alias("hits"),
                                     F.sum(exact(F.col("hits")) * exact(F.col("low") + F.col("high"))).alias("ranks"))
    hits, misses = F.col("hits"), F.col("last") - F.col("first") + 1 - F.col("hits")
    # Twice the number of pairs won: twice the positives' ranks within the group, less those among themselves.
    won = exact(F.col("ranks")) - exact(hits) * exact(2 * F.col("first") + hits - 1)
    return sums.select(*groups, F.when((hits > 0) & (misses > 0), won.cast("double") / (2.0 * hits * misses)).alias("auc"))
