"""Linear models from distributed sufficient statistics.

One pass over the design table computes, per group (a fold, or everything),
``n, Σx, Σy, XᵀX, Xᵀy, yᵀy``: each task folds its rows into these sums with
numpy, and Spark's ``Summarizer`` adds the per-task vectors.  What reaches
the driver is d² numbers per group, whatever the row count.  Least squares,
ridge, lasso, principal components, truncated SVD and univariate F scores
are then small d×d problems.  Cross-validation takes the statistics of the
training folds as "all minus the held-out fold", so k folds cost one pass.

Predictions go back to the rows as JVM expressions over the feature array
with the weights as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

EIGEN_TOLERANCE = 1e-12


@dataclass
class Stats:
    """Sums over rows of a design (features shifted by ``shift``)."""
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float
    shift: np.ndarray

    def __sub__(self, other: "Stats") -> "Stats":
        return Stats(self.n - other.n, self.sx - other.sx, self.sy - other.sy, self.sxx - other.sxx,
                     self.sxy - other.sxy, self.syy - other.syy, self.shift)

    def __add__(self, other: "Stats") -> "Stats":
        return Stats(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.sxx + other.sxx,
                     self.sxy + other.sxy, self.syy + other.syy, self.shift)

    @property
    def d(self) -> int:
        return len(self.sx)

    def mean_x(self) -> np.ndarray:
        if self.n <= 0:
            return np.full(self.d, np.nan)
        return self.sx / self.n + self.shift

    def mean_y(self) -> float:
        return self.sy / self.n if self.n > 0 else float("nan")

    def centered(self):
        """(Cxx, Cxy, Cyy): sums of centred products (zeros without rows)."""
        if self.n <= 0:
            return np.zeros((self.d, self.d)), np.zeros(self.d), 0.0
        mx = self.sx / self.n
        my = self.sy / self.n
        cxx = self.sxx - self.n * np.outer(mx, mx)
        cxy = self.sxy - self.n * mx * my
        cyy = self.syy - self.n * my * my
        return (cxx + cxx.T) / 2, cxy, cyy

    def uncentered_xx(self) -> np.ndarray:
        """Σ x xᵀ of the original (unshifted) features."""
        s = self.shift
        return self.sxx + np.outer(self.sx, s) + np.outer(s, self.sx) + self.n * np.outer(s, s)

    def subset(self, idx: np.ndarray) -> "Stats":
        return Stats(self.n, self.sx[idx], self.sy, self.sxx[np.ix_(idx, idx)], self.sxy[idx],
                     self.syy, self.shift[idx])


STATS_CHUNK = 65536  # doubles per shipped piece of a statistics vector
TASK_GROUPS = 1024  # groups of tasks whose pieces are added first
ROWS_AT_ONCE = 512  # rows whose products a task computes at a time, which bounds its memory
PIECE = pa.schema([("g", pa.int32()), ("b", pa.int32()), ("s", pa.list_(pa.float64()))])


def _partial_sums(d: int, shift: np.ndarray, x_col: str, y_col: str | None, group_col: str | None,
                  packed_cols: list[str] | None = None, unpack: Callable[..., np.ndarray] | None = None):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                numbers = lambda column: column.to_numpy(zero_copy_only=False)
                unpacked = unpack(*map(rows.column, packed_cols)) if unpack else np.zeros((len(rows), 0))
                x = numbers(rows.column(x_col).flatten()).astype(float).reshape(len(rows), d - unpacked.shape[1])
                x = np.hstack([x, unpacked]) - shift
                y = numbers(rows.column(y_col)).astype(float) if y_col else np.zeros(len(rows))
                groups = numbers(rows.column(group_col)) if group_col else np.zeros(len(rows), dtype=int)
                for g in np.unique(groups):
                    m = groups == g
                    xg, yg = x[m], y[m]
                    parts = m.sum(), xg.sum(0), yg.sum(), (xg.T @ xg).ravel(), xg.T @ yg, yg @ yg
                    total, at = acc.setdefault(int(g), np.zeros(d * d + 2 * d + 3)), 0
                    for part in map(np.atleast_1d, parts):
                        total[at:at + len(part)] += part
                        at += len(part)
        for piece in in_pieces(acc):
            yield pa.RecordBatch.from_pandas(piece, PIECE, preserve_index=False)
    return fold


def in_pieces(sums: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    """The vector of each group as rows ``(g, b, s)`` of at most STATS_CHUNK numbers, one at a time."""
    for g, vec in sums.items():
        for b, start in enumerate(range(0, len(vec), STATS_CHUNK)):
            yield pd.DataFrame({"g": [g], "b": [b], "s": [vec[start:start + STATS_CHUNK]]})


def add_pieces(partial: DataFrame) -> dict[int, np.ndarray]:
    """Add up the pieces that tasks emitted and put each group's vector together.

    Pieces are added within groups of tasks first, so that no reducer gets one
    from every task.
    """
    added = partial.select("g", "b", (F.spark_partition_id() % TASK_GROUPS).alias("tasks"), array_to_vector("s").alias("v"))
    for keys in (["g", "b", "tasks"], ["g", "b"]):
        added = added.groupBy(*keys).agg(Summarizer.sum(F.col("v")).alias("v"))
    pieces: dict[int, dict[int, list]] = {}
    for row in added.select("g", "b", vector_to_array("v").alias("s")).toLocalIterator():
        pieces.setdefault(row["g"], {})[row["b"]] = row["s"]
    return {g: np.concatenate([np.asarray(parts[b], dtype=float) for b in sorted(parts)]) for g, parts in pieces.items()}


def zero_stats(d: int, shift: np.ndarray | None = None) -> Stats:
    return Stats(0.0, np.zeros(d), 0.0, np.zeros((d, d)), np.zeros(d), 0.0,
                 np.zeros(d) if shift is None else shift)


def design_stats(design: DataFrame, d: int, x_col: str = "x", y_col: str | None = "y",
                 group_col: str | None = None, shift: np.ndarray | None = None,
                 groups: list[int] | None = None, packed_cols: list[str] | None = None,
                 unpack: Callable[..., np.ndarray] | None = None) -> dict[int, Stats]:
    """Sufficient statistics of ``design`` per value of ``group_col`` (or one group 0).

    Each task emits its sums in pieces, which :func:`add_pieces` adds up.  Wide
    features can stay packed in ``packed_cols``: ``unpack`` turns these columns
    of a few rows at a time into the features that follow those of ``x_col``.
    """
    shift = np.zeros(d) if shift is None else np.asarray(shift, dtype=float)
    cols = [x_col] + ([y_col] if y_col else []) + ([group_col] if group_col else []) + (packed_cols or [])
    partial = design.select(*cols).mapInArrow(
        _partial_sums(d, shift, x_col, y_col, group_col, packed_cols, unpack), "g int, b int, s array<double>")
    out = {}
    for g, s in add_pieces(partial).items():
        i = 0
        n = s[i]; i += 1
        sx = s[i:i + d]; i += d
        sy = s[i]; i += 1
        sxx = s[i:i + d * d].reshape(d, d); i += d * d
        sxy = s[i:i + d]; i += d
        syy = s[i]
        out[g] = Stats(n, sx, sy, sxx, sxy, syy, shift)
    for g in (groups if groups is not None else ([] if group_col else [0])):
        out.setdefault(g, zero_stats(d, shift))
    return out


def total(stats: dict[int, Stats]) -> Stats:
    vals = list(stats.values())
    if not vals:
        raise ValueError("no statistics to add")
    acc = vals[0]
    for s in vals[1:]:
        acc = acc + s
    return acc


def _min_norm_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of a w = b for symmetric positive semi-definite a."""
    vals, vecs = np.linalg.eigh(a)
    if vals.size == 0:
        return np.zeros(0)
    keep = vals > EIGEN_TOLERANCE * max(vals.max(), 0.0)
    if not keep.any():
        return np.zeros(a.shape[0])
    v = vecs[:, keep]
    return v @ ((v.T @ b) / vals[keep])


def ols(stats: Stats) -> tuple[np.ndarray, float]:
    """Least squares with intercept; minimum-norm weights when the design is rank-deficient."""
    if stats.n <= 0:
        return np.zeros(stats.d), float("nan")
    cxx, cxy, _ = stats.centered()
    w = _min_norm_solve(cxx, cxy)
    b = stats.mean_y() - float(stats.mean_x() @ w)
    return w, b


def ridge(stats: Stats, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise Σ(y − b − x·w)² + alpha·Σw² with an unpenalised intercept."""
    if stats.n <= 0:
        return np.zeros(stats.d), float("nan")
    cxx, cxy, _ = stats.centered()
    w = np.linalg.solve(cxx + alpha * np.eye(stats.d), cxy)
    b = stats.mean_y() - float(stats.mean_x() @ w)
    return w, b


def _lasso_polish(cxx, cxy, thr, w, tol=1e-9):
    """Exact solution on the current active set and signs, if it meets the optimality conditions."""
    active = np.nonzero(w)[0]
    if active.size == 0:
        return None
    signs = np.sign(w[active])
    sub = cxx[np.ix_(active, active)]
    try:
        w_a = np.linalg.solve(sub, cxy[active] - thr * signs)
    except np.linalg.LinAlgError:
        return None
    if not np.all(np.sign(w_a) == signs):
        return None
    cand = np.zeros_like(w)
    cand[active] = w_a
    resid = cxy - cxx @ cand
    inactive = np.ones(len(w), dtype=bool)
    inactive[active] = False
    if np.any(np.abs(resid[inactive]) > thr * (1 + tol) + tol):
        return None
    return cand


def lasso(stats: Stats, alpha: float, max_sweeps: int = 10000, tol: float = 1e-9,
          start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Minimise (1/(2n))·Σ(y − b − x·w)² + alpha·Σ|w| by cyclic coordinate descent on the Gram matrix.

    Active-set schedule: a full sweep over all weights, then sweeps over the
    non-zero weights only until they settle.  After every round the exact
    solution for the current active set and signs is tried; it is accepted
    when it satisfies the optimality conditions, otherwise descent goes on.
    Stops when a full sweep changes no weight by more than ``tol``.
    """
    if stats.n <= 0:
        return np.zeros(stats.d), float("nan")
    cxx, cxy, _ = stats.centered()
    d = stats.d
    w = np.zeros(d) if start is None else start.copy()
    diag = np.diag(cxx).copy()
    grad = cxx @ w
    thr = alpha * stats.n

    def sweep(indices) -> float:
        biggest = 0.0
        for j in indices:
            dj = diag[j]
            if dj <= 0.0:
                continue
            wj = w[j]
            rho = cxy[j] - grad[j] + dj * wj
            new = (rho - thr if rho > thr else rho + thr if rho < -thr else 0.0) / dj
            delta = new - wj
            if delta != 0.0:
                grad[:] += cxx[j] * delta
                w[j] = new
                if abs(delta) > biggest:
                    biggest = abs(delta)
        return biggest

    everything = range(d)
    for _ in range(max_sweeps):
        if sweep(everything) < tol:
            break
        active = np.nonzero(w)[0]
        for _ in range(20):
            if sweep(active) < tol:
                break
        exact = _lasso_polish(cxx, cxy, thr, w)
        if exact is not None:
            w = exact
            break
    b = stats.mean_y() - float(stats.mean_x() @ w)
    return w, b


def lasso_path(stats: Stats, alphas: list[float]) -> dict[float, tuple[np.ndarray, float]]:
    """Lasso fits for several penalties, largest first, each warm-started from the previous."""
    out, start = {}, None
    for alpha in sorted(alphas, reverse=True):
        w, b = lasso(stats, alpha, start=start)
        out[alpha] = (w, b)
        start = w
    return out


def elastic_net_path(stats: Stats, alphas: list[float], l1_share: float = 0.5) -> dict[float, tuple[np.ndarray, float]]:
    """Minimise (1/(2n))·Σ(y − b − x·w)² + alpha·(share·Σ|w| + (1 − share)/2·Σw²) for several penalties.

    The squared part is added to the Gram matrix, which leaves a lasso problem.
    """
    out, start = {}, None
    for alpha in sorted(alphas, reverse=True):
        damped = replace(stats, sxx=stats.sxx + alpha * (1 - l1_share) * max(stats.n, 0) * np.eye(stats.d))
        out[alpha] = lasso(damped, alpha * l1_share, start=start)
        start = out[alpha][0]
    return out


def ols_any_scale(stats: Stats) -> tuple[np.ndarray, float]:
    """Least squares for features of very different sizes, solved on features of equal spread."""
    spread = np.sqrt(np.maximum(np.diag(stats.centered()[0]), 0))
    spread[spread == 0] = 1.0
    w, b = ols(replace(stats, sx=stats.sx / spread, sxx=stats.sxx / np.outer(spread, spread), sxy=stats.sxy / spread,
                       shift=stats.shift / spread))
    return w / spread, b


def principal_components(stats: Stats) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and eigenvectors of the sample covariance."""
    cxx, _, _ = stats.centered()
    vals, vecs = np.linalg.eigh(cxx / max(stats.n - 1, 1))
    order = np.argsort(vals)[::-1]
    return np.clip(vals[order], 0.0, None), vecs[:, order]


def components_to_keep(shares: np.ndarray, level: float = 0.95) -> int:
    """Smallest k whose cumulative variance share exceeds ``level``."""
    cum = np.cumsum(shares)
    above = np.nonzero(cum > level)[0]
    return int(above[0] + 1) if above.size else len(shares)


def pca_ols(stats: Stats, level: float = 0.95) -> tuple[np.ndarray, float, int]:
    """Least squares on the principal components reaching ``level``; weights on the features."""
    vals, vecs = principal_components(stats)
    total_var = vals.sum()
    k = components_to_keep(vals / total_var if total_var > 0 else vals, level)
    v = vecs[:, :k]
    cxx, cxy, _ = stats.centered()
    wz = _min_norm_solve(v.T @ cxx @ v, v.T @ cxy)
    w = v @ wz
    b = stats.mean_y() - float(stats.mean_x() @ w)
    return w, b, k


def f_scores(stats: Stats) -> np.ndarray:
    """Univariate regression F = r²/(1 − r²)·(n − 2); inf when r² = 1, nan for a constant feature."""
    cxx, cxy, cyy = stats.centered()
    var = np.diag(cxx)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = cxy / np.sqrt(var * cyy)
        r2 = r * r
        f = np.where(r2 >= 1.0, np.inf, r2 / (1.0 - r2) * (stats.n - 2))
    f[(var <= 0) | (cyy <= 0)] = np.nan
    return f


def kbest_order(names: list[str], scores: np.ndarray) -> list[int]:
    """Feature indices by F descending (inf first, nan last), ties by name."""
    def key(i):
        s = scores[i]
        return (1, 0.0, names[i]) if np.isnan(s) else (0, -s, names[i])
    return sorted(range(len(names)), key=key)


def dot_expr(x: Column, w: np.ndarray, b: float) -> Column:
    """b + x·w as a JVM expression over an array column."""
    weights = F.array(*[F.lit(float(v)) for v in w])
    prods = F.zip_with(x, weights, lambda a, c: a * c)
    return F.aggregate(prods, F.lit(float(b)), lambda acc, v: acc + v)


def fold_dot_expr(x: Column, fold: Column, weights: list[np.ndarray], intercepts: list[float]) -> Column:
    """b_f + x·w_f with the weights of the row's fold."""
    expr = F.lit(None).cast("double")
    for f in range(len(weights) - 1, -1, -1):
        expr = F.when(fold == f, dot_expr(x, weights[f], intercepts[f])).otherwise(expr)
    return expr


EPS = 2.220446049250313e-16


def score_exprs(actual: Column, pred: Column, mean_actual: Column) -> list[Column]:
    """n, r², MAPE (fraction) and MAE aggregates."""
    err = actual - pred
    return [F.count(F.lit(1)).alias("n"),
            (1 - F.sum(err * err) / F.sum((actual - mean_actual) * (actual - mean_actual))).alias("r2"),
            F.avg(F.abs(err) / F.greatest(F.abs(actual), F.lit(EPS))).alias("mape"),
            F.avg(F.abs(err)).alias("mae")]
