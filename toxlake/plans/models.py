"""Model jobs on the modelling table: least squares with train-fitted
encoding, coefficient stability over folds, feature selection and reduction,
penalised fits, explanations and score reports.

Every fit reads the design once per fold layout through
:func:`toxlake.operators.linear.design_stats`; weights return to the rows as
literal arrays inside JVM expressions.  Fitted encoders, scalers, models and
per-row contributions are written under a run folder in the shared
checkpoint folder.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from toxlake.functions.nulls import is_present, nan_to_null
from toxlake.operators import encode, graph, linear, split
from toxlake.operators.encode import maccs_valid
from toxlake.plans.modelling_table import descriptors_complete, features, prepare_variant1, prepare_variant2, prepared_variant2
from toxlake.plans.reuse import reuse
from toxlake.session import freeze, run_folder
from toxlake.sources.tables import read_table
from toxlake.sources.schemas import DESCRIPTOR_COLUMNS

CATEGORY_COLUMNS = ["exp_animal", "route"]
SPLIT_SEED = 123
FOLD_SEED = 42
KBEST = 500
PCA_LEVEL = 0.95
SVD_COMPONENTS = 600
LASSO_ALPHAS = [0.0001, 0.001, 0.01]
RIDGE_ALPHA = 1.0
WEIGHT_LIMIT = 10.0
INTERCEPT = "(intercept)"


@dataclass
class Design:
    """Rows with a feature array ``x`` and the fitted encoders behind it."""
    df: DataFrame
    names: list[str]
    categories: list[tuple[str, str]] = field(default_factory=list)
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    category_columns: list[str] = field(default_factory=list)

    @property
    def d(self) -> int:
        return len(self.names)


def _fit_encoders(fit_rows: DataFrame, cat_cols: list[str], num_cols: list[str]):
    cats = []
    if cat_cols:
        kept = encode.drop_first_category(encode.categories_of(fit_rows, cat_cols))
        rows = kept.collect()  # one feature each
        order = {c: i for i, c in enumerate(cat_cols)}
        cats = sorted(((r["column_name"], r["category"]) for r in rows),
                      key=lambda t: (order[t[0]], t[1].encode("utf-8")))
    ranges = {}
    if num_cols:
        for r in encode.fit_ranges(fit_rows, num_cols).collect():
            ranges[r["feature"]] = (r["min"], r["max"])
    return cats, ranges


def build_design(rows: DataFrame, fit_rows: DataFrame, cat_cols: list[str], num_cols: list[str],
                 keep: list[str]) -> Design:
    """Features: one-hot (first category dropped) then min-max scaled numbers, fitted on ``fit_rows``."""
    cats, ranges = _fit_encoders(fit_rows, cat_cols, num_cols)
    names = [f"{c}_{v}" for c, v in cats] + list(num_cols)
    df = freeze(rows.select(*keep, encoded(cat_cols, num_cols, cats, ranges).alias("x")))
    return Design(df, names, cats, ranges, list(cat_cols))


def encoded(cat_cols: list[str], num_cols: list[str], cats: list[tuple[str, str]], ranges: dict) -> Column:
    """The feature array of a row under fitted encoders: indicators, then scaled numbers."""
    parts = [encode.indicator_array(c, [v for column, v in cats if column == c]) for c in cat_cols]
    return F.concat(*parts, encode.minmax_array(num_cols, ranges))


def _memo(spark: SparkSession, data_dir: str, kind: str, build) -> Design:
    return reuse(spark, data_dir, "tox_features", f"design:{kind}", build)


def design_d(spark: SparkSession, data_dir: str) -> Design:
    """Design D: rows of preparation variant 2, hold-out split over them, encoders fitted on train rows."""
    return _memo(spark, data_dir, "d", lambda: _build_design_d(spark, data_dir))


def _build_design_d(spark: SparkSession, data_dir: str, graph_gate: bool = False) -> Design:
    if not graph_gate:
        prepared, dropped = prepared_variant2(spark, data_dir)
        return _design_from_prepared(prepared, dropped)
    # Leave out records whose molecule graph fails validation; records
    # without a graph keep the descriptors stored in the table.
    report = graph.validate(read_table(spark, data_dir, "atoms"), read_table(spark, data_dir, "bonds"),
                            read_table(spark, data_dir, "elements"))
    invalid = report.filter(~F.col("valid")).select("mol_id")
    prepared, dropped = prepare_variant2(features(spark, data_dir).join(invalid, "mol_id", "left_anti"))
    return _design_from_prepared(freeze(prepared), dropped)


def _design_from_prepared(prepared: DataFrame, dropped: list[str]) -> Design:
    """Split, encode and store materialised rows of preparation variant 2."""
    cat_cols = [c for c in CATEGORY_COLUMNS if c not in dropped]
    num_cols = [c for c in DESCRIPTOR_COLUMNS if c not in dropped]
    prepared = prepared.select("row_id", "ld50", "y", "maccs", "morgan_on", *cat_cols, *num_cols)
    splits = split.holdout_split(prepared, "row_id", SPLIT_SEED, 0.25)
    rows = prepared.join(splits, "row_id")
    return build_design(rows, rows.filter(F.col("split") == "train"), cat_cols, num_cols,
                        ["row_id", "split", "ld50", "y", "maccs", "morgan_on"])


def design_v1(spark: SparkSession, data_dir: str) -> Design:
    """Rows of preparation variant 1; scaling and indicators fitted on all of them."""
    return _memo(spark, data_dir, "v1", lambda: _build_design_v1(spark, data_dir))


def _build_design_v1(spark: SparkSession, data_dir: str) -> Design:
    prepared = prepare_variant1(features(spark, data_dir))
    rows = freeze(prepared.select("row_id", "ld50", "y", *CATEGORY_COLUMNS, *DESCRIPTOR_COLUMNS))
    return build_design(rows, rows, CATEGORY_COLUMNS, DESCRIPTOR_COLUMNS, ["row_id", "ld50", "y"])


def _train(design: Design) -> DataFrame:
    return design.df.filter(F.col("split") == "train")


def _with_folds(rows: DataFrame, k: int, seed: int | None) -> DataFrame:
    folds = split.kfold(rows.select("row_id"), k, "row_id", seed)
    return rows.join(folds, "row_id")


def _num(v) -> float | None:
    """A float for a result table; NaN (no rows to fit) becomes null."""
    v = float(v)
    return None if math.isnan(v) else v


def _coef_frame(spark: SparkSession, names: list[str], w: np.ndarray, b: float) -> DataFrame:
    # One row per feature plus the intercept: bounded by the feature count.
    rows = [(n, _num(v)) for n, v in zip(names, w)] + [(INTERCEPT, _num(b))]
    return spark.createDataFrame(rows, "feature string, coef double")


def store_encoders(spark: SparkSession, design: Design, out_dir: str) -> None:
    spark.createDataFrame(design.categories or [], "column_name string, category string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/encoder_categories")
    spark.createDataFrame([(k, v[0], v[1]) for k, v in design.ranges.items()],
                          "feature string, min double, max double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/scaler_ranges")
    spark.createDataFrame(list(enumerate(design.names)), "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/feature_names")
    spark.createDataFrame([(c,) for c in design.category_columns], "column_name string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/category_columns")


def store_model(spark: SparkSession, design: Design, w: np.ndarray, b: float, out_dir: str) -> None:
    """Write weights and encoders, all that :func:`with_stored_prediction` needs to score new rows."""
    _coef_frame(spark, design.names, w, b).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/model")
    store_encoders(spark, design, out_dir)


def with_stored_prediction(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add ``complete`` and ``prediction`` of a stored linear model to rows with its input columns.

    A row is complete when no input is null or NaN; others get a null
    prediction.  Nothing is fitted, so a row's prediction depends on that row alone.
    """
    stored = lambda name: rows.sparkSession.read.parquet(f"{model_dir}/{name}").collect()  # one row per column or feature
    names = [r["feature"] for r in sorted(stored("feature_names"), key=lambda r: r["position"])]
    kept = {(r["column_name"], r["category"]) for r in stored("encoder_categories")}
    ranges = {r["feature"]: (r["min"], r["max"]) for r in stored("scaler_ranges")}
    cat_cols = [r["column_name"] for r in stored("category_columns")]
    cats = sorted(kept, key=lambda c: names.index(f"{c[0]}_{c[1]}"))
    num_cols = names[len(cats):]
    weights = {r["feature"]: float("nan") if r["coef"] is None else r["coef"] for r in stored("model")}
    score = linear.dot_expr(encoded(cat_cols, num_cols, cats, ranges), np.array([weights[n] for n in names]), weights[INTERCEPT])
    complete = descriptors_complete(rows, [*cat_cols, *num_cols])
    return rows.withColumn("complete", complete).withColumn("prediction", F.when(F.col("complete"), nan_to_null(score)))


def exp_report(scored: DataFrame, group_cols: list[str], pred_col: str = "pred") -> DataFrame:
    """n, r², MAPE and MAE of exp(y) against exp(prediction) per group."""
    a, p = F.exp(F.col("y")), F.exp(F.col(pred_col))
    base = scored.select(*group_cols, a.alias("a"), p.alias("p"))
    means = base.groupBy(*group_cols).agg(F.avg("a").alias("_mean"))
    joined = base.join(F.broadcast(means), group_cols)
    return joined.groupBy(*group_cols).agg(*linear.score_exprs(F.col("a"), F.col("p"), F.col("_mean")))


# --------------------------------------------------------------------------
# hold-out least squares

def fit_holdout_ols(spark: SparkSession, data_dir: str):
    design = design_d(spark, data_dir)
    stats = linear.design_stats(_train(design), design.d)[0]
    w, b = linear.ols(stats)
    return design, stats, w, b


def ols_holdout_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test r², MAPE and MAE of least squares on ln(LD50); model and encoders stored."""
    design, _, w, b = fit_holdout_ols(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "ols_holdout_report")
    store_model(spark, design, w, b, out_dir)
    scored = design.df.withColumn("pred", linear.dot_expr(F.col("x"), w, b))
    return exp_report(scored, ["split"]).select(
        "split", F.col("n").cast("bigint"), "r2", "mape", "mae")


def predict_unmeasured_ld50(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """LD50 predicted by the stored hold-out model for every record without a measured one.

    ``model_dir`` holds what :func:`ols_holdout_report` stored; without it that
    job runs first.  Records that lack an input of the model are ``incomplete``.
    The predictions are written as a table.
    """
    if model_dir is None:
        model_dir = run_folder(spark, "ols_holdout_report")
        ols_holdout_report(spark, data_dir, model_dir)
    unmeasured = features(spark, data_dir).where(~is_present(F.col("ld50"), T.DoubleType()))
    scored = with_stored_prediction(unmeasured, model_dir).select(
        "row_id", F.when(F.col("complete"), "scored").otherwise("incomplete").alias("status"), F.col("prediction").alias("predicted_log"),
        F.exp("prediction").alias("predicted_ld50"))
    out_dir = out_dir or run_folder(spark, "predict_unmeasured_ld50")
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def _ranked(names: list[str], values: np.ndarray, descending_key) -> dict[str, int]:
    order = sorted(range(len(names)), key=lambda i: descending_key(i))
    return {names[i]: r + 1 for r, i in enumerate(order)}


def ols_coefficients_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the hold-out model with ranks; the ten largest are flagged."""
    design, _, w, b = fit_holdout_ols(spark, data_dir)
    rank = _ranked(design.names, w, lambda i: (-w[i], design.names[i]))
    rows = [(n, _num(v), rank[n], rank[n] <= 10) for n, v in zip(design.names, w)]
    rows.append((INTERCEPT, _num(b), None, False))
    return spark.createDataFrame(rows, "feature string, coef double, rank int, top10 boolean")


def actual_vs_predicted(spark: SparkSession, data_dir: str, n_rows: int = 100) -> DataFrame:
    """LD50 and the hold-out model's prediction for the first hundred test rows by row_id."""
    design, _, w, b = fit_holdout_ols(spark, data_dir)
    test = design.df.filter(F.col("split") == "test")
    return (test.select("row_id", F.col("ld50").alias("actual"),
                        F.exp(linear.dot_expr(F.col("x"), w, b)).alias("predicted"))
            .orderBy("row_id").limit(n_rows))


def linear_shap_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact additive contributions w·(x − train mean) on test rows; features by mean |contribution|."""
    design, stats, w, b = fit_holdout_ols(spark, data_dir)
    means = stats.mean_x()
    names = F.array(*[F.lit(n) for n in design.names])
    weights = F.array(*[F.lit(float(v)) for v in w])
    centre = F.array(*[F.lit(float(v)) for v in means])
    phis = F.zip_with(F.zip_with(F.col("x"), centre, lambda x, m: x - m), weights, lambda dx, ww: dx * ww)
    test = design.df.filter(F.col("split") == "test")
    contrib = test.select("row_id", F.posexplode(phis).alias("i", "phi")) \
        .select("row_id", F.get(names, F.col("i")).alias("feature"), "phi")
    out_dir = out_dir or run_folder(spark, "linear_shap_ranking")
    contrib.write.mode("overwrite").parquet(f"{out_dir}/contributions")
    stored = spark.read.parquet(f"{out_dir}/contributions")
    mean_abs = {r["feature"]: r["m"] for r in
                stored.groupBy("feature").agg(F.avg(F.abs("phi")).alias("m")).collect()}
    vals = np.array([mean_abs.get(n, 0.0) or 0.0 for n in design.names])
    rank = _ranked(design.names, vals, lambda i: (-vals[i], design.names[i]))
    rows = [(n, float(vals[i]), rank[n]) for i, n in enumerate(design.names)]
    return spark.createDataFrame(rows, "feature string, mean_abs_phi double, rank int")


# --------------------------------------------------------------------------
# selection, reduction, penalised fits

def kbest_f_regression(spark: SparkSession, data_dir: str, k: int = KBEST) -> DataFrame:
    """Univariate F statistic of each feature against ln(LD50) on train rows; best k selected."""
    design = design_d(spark, data_dir)
    stats = linear.design_stats(_train(design), design.d)[0]
    scores = linear.f_scores(stats)
    order = linear.kbest_order(design.names, scores)
    rows = []
    for r, i in enumerate(order):
        s = scores[i]
        rows.append((design.names[i], None if np.isnan(s) else float(s), r + 1, r + 1 <= k))
    return spark.createDataFrame(rows, "feature string, f_score double, rank int, selected boolean")


def pca_variance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Variance share per principal component of the train design; projection stored and applied."""
    design = design_d(spark, data_dir)
    stats = linear.design_stats(_train(design), design.d)[0]
    vals, vecs = linear.principal_components(stats)
    shares = vals / vals.sum() if vals.sum() > 0 else vals
    k = linear.components_to_keep(shares, PCA_LEVEL)
    out_dir = out_dir or run_folder(spark, "pca_variance")
    means = stats.mean_x()
    # The projection: d×k loadings and d means, bounded by the feature count.
    spark.createDataFrame([(j + 1, design.names[i], float(vecs[i, j])) for j in range(k) for i in range(design.d)],
                          "component int, feature string, loading double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/projection")
    centre = F.array(*[F.lit(float(v)) for v in means])
    centred = F.zip_with(F.col("x"), centre, lambda x, m: x - m)
    scores = F.array(*[linear.dot_expr(centred, vecs[:, j], 0.0) for j in range(k)])
    design.df.select("row_id", "split", scores.alias("scores")) \
        .write.mode("overwrite").parquet(f"{out_dir}/scores")
    cum = np.cumsum(shares)
    rows = [(j + 1, float(shares[j]), float(cum[j]), j < k) for j in range(len(shares))]
    return spark.createDataFrame(rows, "component int, share double, cumulative double, kept boolean")


def truncated_svd(spark: SparkSession, data_dir: str, n_components: int = SVD_COMPONENTS) -> DataFrame:
    """Singular values and variance shares of the uncentred train design with fingerprint bits."""
    design = design_d(spark, data_dir)
    rows = _train(design).filter(maccs_valid(F.col("maccs")) & F.col("morgan_on").isNotNull())
    d = design.d + encode.MACCS_BITS + encode.MORGAN_BITS
    stats = linear.design_stats(rows, d, y_col=None, packed_cols=["maccs", "morgan_on"], unpack=encode.fingerprint_matrix)[0]
    xx = stats.uncentered_xx()
    vals, vecs = np.linalg.eigh((xx + xx.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    rank = int((vals > linear.EIGEN_TOLERANCE * max(vals[0], 0.0)).sum()) if vals.size else 0
    cov_pop = stats.centered()[0] / stats.n
    total_var = float(np.trace(cov_pop))
    out = []
    for j in range(min(n_components, rank)):
        v = vecs[:, j]
        share = float(v @ cov_pop @ v) / total_var if total_var > 0 else None
        out.append((j + 1, float(math.sqrt(vals[j])), share))
    return spark.createDataFrame(out, "component int, sigma double, share double")


def _lasso_cv(design: Design, alphas: list[float], k: int = 4, path=linear.lasso_path):
    """Mean negative MAE over k contiguous folds of the train rows for each alpha."""
    rows = _with_folds(_train(design), k, None)
    per_fold = linear.design_stats(rows, design.d, group_col="fold", groups=list(range(k)))
    total = linear.total(per_fold)
    paths = [path(total - per_fold[f], [a for a in alphas if a > 0]) for f in range(k)]
    preds = []
    for a_i, alpha in enumerate(alphas):
        ws, bs = [], []
        for f in range(k):
            w, b = linear.ols(total - per_fold[f]) if alpha == 0 else paths[f][alpha]
            ws.append(w)
            bs.append(b)
        preds.append(linear.fold_dot_expr(F.col("x"), F.col("fold"), ws, bs).alias(f"p{a_i}"))
    scored = rows.select("fold", "y", *preds)
    maes = scored.groupBy("fold").agg(*[F.avg(F.abs(F.col("y") - F.col(f"p{i}"))).alias(f"m{i}")
                                        for i in range(len(alphas))]).collect()
    means = [float(np.mean([-r[f"m{i}"] for r in maes if r[f"m{i}"] is not None]))
             if any(r[f"m{i}"] is not None for r in maes) else float("nan") for i in range(len(alphas))]
    best = max(range(len(alphas)), key=lambda i: (-np.inf if np.isnan(means[i]) else means[i], -alphas[i]))
    return means, best, total


def lasso_grid_cv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lasso penalty chosen by four contiguous folds (negative MAE); best model refitted and stored."""
    design = design_d(spark, data_dir)
    means, best, total = _lasso_cv(design, LASSO_ALPHAS)
    rows = []
    refits = {}
    path = linear.lasso_path(total, LASSO_ALPHAS)
    for i, alpha in enumerate(LASSO_ALPHAS):
        w, b = path[alpha]
        refits[i] = (w, b)
        rows.append((alpha, _num(means[i]), i == best, int(np.count_nonzero(w))))
    out_dir = out_dir or run_folder(spark, "lasso_grid_cv")
    w, b = refits[best]
    _coef_frame(spark, design.names, w, b).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/model")
    return spark.createDataFrame(rows, "alpha double, mean_neg_mae double, best boolean, n_nonzero int")


def elastic_net_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic net (equal shares of both penalties) tuned like the lasso, refitted and scored on both splits; model and fold scores stored."""
    design = design_d(spark, data_dir)
    means, best, total = _lasso_cv(design, LASSO_ALPHAS, path=linear.elastic_net_path)
    alpha = LASSO_ALPHAS[best]
    w, b = linear.elastic_net_path(total, [alpha])[alpha]
    out_dir = out_dir or run_folder(spark, "elastic_net_holdout")
    _coef_frame(spark, design.names, w, b).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/model")
    spark.createDataFrame([(a, _num(m)) for a, m in zip(LASSO_ALPHAS, means, strict=True)], "alpha double, mean_neg_mae double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/fold_scores")
    scored = design.df.withColumn("pred", linear.dot_expr(F.col("x"), w, b))
    return exp_report(scored, ["split"]).select("split", F.lit(alpha).alias("alpha"), F.col("n").cast("bigint"), "r2", "mape", "mae")


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge weights (sum of squares plus alpha·Σw²) of ln(LD50) on the train design."""
    design = design_d(spark, data_dir)
    stats = linear.design_stats(_train(design), design.d)[0]
    w, b = linear.ridge(stats, alpha)
    return _coef_frame(spark, design.names, w, b)


def feature_domain_comparison(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Train and test scores of ridge regression on descriptors, structural keys, circular fingerprints and all of them.

    Every domain also gets the animal and route indicators.  The products of all
    features are summed once over the rows; each domain's fit takes its block of them.
    """
    design = design_d(spark, data_dir)
    n_indicators, bits = len(design.categories), (encode.MACCS_BITS, encode.MORGAN_BITS)
    edges = np.cumsum([0, n_indicators, design.d - n_indicators, *bits])
    blocks = [np.arange(a, b) for a, b in zip(edges, edges[1:])]
    domains = {"descriptors": blocks[1:2], "maccs": blocks[2:3], "morgan": blocks[3:], "all": blocks[1:]}
    packed = design.df.where(maccs_valid(F.col("maccs")) & F.col("morgan_on").isNotNull())
    rows = freeze(packed.select("split", "y", F.concat("x", encode.fingerprint_vector("maccs", "morgan_on")).alias("x")))
    stats = linear.design_stats(packed.where("split = 'train'"), int(edges[-1]), packed_cols=["maccs", "morgan_on"],
                                unpack=encode.fingerprint_matrix)[0]
    fits = []
    for name, parts in domains.items():
        chosen = np.concatenate([blocks[0], *parts])
        w = np.zeros(edges[-1])
        w[chosen], b = linear.ridge(stats.subset(chosen), alpha)
        fits.append(F.struct(F.lit(name).alias("domain"), F.lit(len(chosen)).alias("n_features"), linear.dot_expr(F.col("x"), w, b).alias("pred")))
    scored = rows.select("split", "y", F.explode(F.array(*fits)).alias("fit")).select("split", "y", "fit.*")
    return exp_report(scored, ["domain", "split", "n_features"]).select("domain", "split", "n_features", F.col("n").cast("bigint"), "r2", "mape")


def _kbest_ols(stats: linear.Stats, names: list[str], k: int = KBEST):
    order = linear.kbest_order(names, linear.f_scores(stats))
    chosen = np.array(sorted(order[:k]))
    w_sub, b = linear.ols(stats.subset(chosen))
    w = np.zeros(len(names))
    w[chosen] = w_sub
    return w, b


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test r² and MAPE of least squares, PCA, k-best and lasso variants."""
    design = design_d(spark, data_dir)
    stats = linear.design_stats(_train(design), design.d)[0]
    models = {"ols": linear.ols(stats)}
    w, b, _ = linear.pca_ols(stats, PCA_LEVEL)
    models["ols_pca"] = (w, b)
    models["ols_kbest"] = _kbest_ols(stats, design.names)
    _, best, total = _lasso_cv(design, LASSO_ALPHAS)
    models["lasso"] = linear.lasso(total, LASSO_ALPHAS[best])
    scored = None
    for name, (w, b) in models.items():
        part = design.df.select("split", "y", linear.dot_expr(F.col("x"), w, b).alias("pred"),
                                F.lit(name).alias("model"))
        scored = part if scored is None else scored.unionByName(part)
    return exp_report(scored, ["model", "split"]).select(
        "model", "split", F.col("n").cast("bigint"), "r2", "mape")


def cv_score_summary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated MAPE (mean and spread over k contiguous folds) of three least-squares variants."""
    design = design_d(spark, data_dir)
    rows = _with_folds(_train(design), k, None)
    per_fold = linear.design_stats(rows, design.d, group_col="fold", groups=list(range(k)))
    total = linear.total(per_fold)
    fits = {"ols": [], "ols_pca": [], "ols_kbest": []}
    for f in range(k):
        s = total - per_fold[f]
        fits["ols"].append(linear.ols(s))
        w, b, _ = linear.pca_ols(s, PCA_LEVEL)
        fits["ols_pca"].append((w, b))
        fits["ols_kbest"].append(_kbest_ols(s, design.names))
    preds = [linear.fold_dot_expr(F.col("x"), F.col("fold"), [w for w, _ in fs], [b for _, b in fs]).alias(m)
             for m, fs in fits.items()]
    scored = rows.select("fold", F.exp("y").alias("a"), *preds)
    eps = F.lit(linear.EPS)
    per = scored.groupBy("fold").agg(*[
        F.avg(F.abs(F.col("a") - F.exp(F.col(m))) / F.greatest(F.abs(F.col("a")), eps)).alias(m)
        for m in fits]).collect()
    out = []
    for m in fits:
        vals = np.array([r[m] for r in per if r[m] is not None], dtype=float)
        out.append((m, _num(vals.mean()) if vals.size else None, _num(vals.std(ddof=0)) if vals.size else None))
    return spark.createDataFrame(out, "model string, mape_mean double, mape_std double")


# --------------------------------------------------------------------------
# preparation-variant-1 folds: coefficient stability and the weight-filtered MAPE run

def fold_coefficients(spark: SparkSession, data_dir: str):
    """Weights of least squares fitted on each of five shuffled fold complements."""
    design = design_v1(spark, data_dir)
    rows = _with_folds(design.df, 5, FOLD_SEED)
    per_fold = linear.design_stats(rows, design.d, group_col="fold", groups=list(range(5)))
    total = linear.total(per_fold)
    coefs = np.array([linear.ols(total - per_fold[f])[0] for f in range(5)])
    return design, coefs


def coef_stability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean, spread and absolute mean weight per feature over five fold fits; long table stored."""
    design, coefs = fold_coefficients(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "coef_stability")
    long_rows = [(f, design.names[j], float(coefs[f, j])) for f in range(coefs.shape[0]) for j in range(design.d)]
    spark.createDataFrame(long_rows, "fold int, feature string, coef double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/fold_coefficients")
    stored = spark.read.parquet(f"{out_dir}/fold_coefficients")
    summary = stored.groupBy("feature").agg(F.avg("coef").alias("mean_coef"),
                                            F.stddev_samp("coef").alias("std_coef"))
    vals = {r["feature"]: (r["mean_coef"], r["std_coef"]) for r in summary.collect()}
    absm = np.array([abs(vals[n][0]) for n in design.names])
    if coefs.size and np.isnan(coefs).all():
        absm = np.zeros(len(design.names))
    rank = _ranked(design.names, absm, lambda i: (-absm[i], design.names[i]))
    rows = [(n, float(vals[n][0]), float(vals[n][1]), float(absm[i]), rank[n])
            for i, n in enumerate(design.names)]
    return spark.createDataFrame(rows, "feature string, mean_coef double, std_coef double, abs_mean double, rank int")


def _weight_filter_scores(spark: SparkSession, data_dir: str, k: int = 5):
    design, coefs = fold_coefficients(spark, data_dir)
    keep = np.nonzero(np.abs(coefs.mean(axis=0)) < WEIGHT_LIMIT)[0]
    rows = _with_folds(design.df, k, None)
    sub = rows.select("fold", "y", F.array(*[F.get(F.col("x"), int(j)) for j in keep]).alias("x"))
    per_fold = linear.design_stats(sub, len(keep), group_col="fold", groups=list(range(k)))
    total = linear.total(per_fold)
    fits = [linear.ols(total - per_fold[f]) for f in range(k)]
    pred = linear.fold_dot_expr(F.col("x"), F.col("fold"), [w for w, _ in fits], [b for _, b in fits])
    per = (sub.select("fold", "y", pred.alias("p")).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("y") - F.col("p")) / F.greatest(F.abs(F.col("y")), F.lit(linear.EPS))).alias("mape"))
        .collect())
    scores = sorted((r["fold"], r["n_test"], r["mape"]) for r in per)
    return scores, len(keep), design, coefs


def log_scale_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """r² and MAPE on ln(LD50) of three least-squares models on the rows of preparation variant 1.

    ``unscaled`` takes the descriptors as stored and an indicator for every
    category, ``scaled`` the design of the coefficient study, ``selected`` its
    features with a small mean weight.
    """
    scaled, coefs = fold_coefficients(spark, data_dir)
    keep = np.nonzero(np.abs(coefs.mean(axis=0)) < WEIGHT_LIMIT)[0]
    prepared = freeze(prepare_variant1(features(spark, data_dir)).select("row_id", "y", *CATEGORY_COLUMNS, *DESCRIPTOR_COLUMNS))
    groups = {c: [] for c in CATEGORY_COLUMNS}
    for r in encode.categories_of(prepared, CATEGORY_COLUMNS).orderBy("column_name", "category").collect():  # one feature each
        groups[r["column_name"]].append(r["category"])
    raw = F.concat(*[encode.indicator_array(c, found) for c, found in groups.items()], F.array(*[F.col(c).cast("double") for c in DESCRIPTOR_COLUMNS]))
    splits = freeze(split.holdout_split(prepared, "row_id", SPLIT_SEED, 0.25).select("row_id", "split"))
    designs = {
        "unscaled": (prepared.select("row_id", "y", raw.alias("x")), sum(map(len, groups.values())) + len(DESCRIPTOR_COLUMNS)),
        "scaled": (scaled.df.select("row_id", "y", "x"), scaled.d),
        "selected": (scaled.df.select("row_id", "y", F.array(*[F.get("x", int(j)) for j in keep]).cast("array<double>").alias("x")), len(keep)),
    }
    scored = None
    for name, (rows, d) in designs.items():
        rows = rows.join(splits, "row_id")
        w, b = linear.ols_any_scale(linear.design_stats(rows.filter(F.col("split") == "train"), d)[0])
        part = rows.select(F.lit(name).alias("model"), "split", F.col("y").alias("a"), linear.dot_expr(F.col("x"), w, b).alias("p"))
        scored = part if scored is None else scored.unionByName(part)
    means = scored.groupBy("model", "split").agg(F.avg("a").alias("_mean"))
    return (scored.join(means, ["model", "split"]).groupBy("model", "split")
            .agg(*linear.score_exprs(F.col("a"), F.col("p"), F.col("_mean"))).select("model", "split", F.col("n").cast("bigint"), "r2", "mape"))


def weight_filter_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on features with |mean weight| < 10, scored by five contiguous folds (log-scale MAPE)."""
    scores, n_features, _, _ = _weight_filter_scores(spark, data_dir)
    mean = float(np.mean([s[2] for s in scores])) if scores else None
    rows = [(f, int(n), float(m), mean, n_features) for f, n, m in scores]
    return spark.createDataFrame(rows, "fold int, n_test bigint, mape double, mean_mape double, n_features int")


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the five fold scores (population) and of each feature's fold weights (sample)."""
    scores, _, design, coefs = _weight_filter_scores(spark, data_dir)
    mapes = np.array([s[2] for s in scores], dtype=float)
    rows = [("score", "mape", _num(mapes.mean()) if mapes.size else None,
             _num(mapes.std(ddof=0)) if mapes.size else None)]
    for j, n in enumerate(design.names):
        rows.append(("coef", n, _num(coefs[:, j].mean()), _num(coefs[:, j].std(ddof=1))))
    return spark.createDataFrame(rows, "kind string, metric string, mean double, std double")


# --------------------------------------------------------------------------

def end_to_end_ld50_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw modelling table to a stored, cross-validated LD50 regression model and its report.

    Leaves out records whose molecule graph (atoms, bonds, elements) is
    invalid, prepares the rows, builds the train-fitted design, chooses between least
    squares and the lasso grid by four-fold contiguous cross-validation on the
    train rows (MAE of ln LD50), refits the winner on all train rows, stores
    model and encoders, and reports hold-out scores of the stored model.
    """
    design = _memo(spark, data_dir, "d_valid_graphs", lambda: _build_design_d(spark, data_dir, graph_gate=True))
    out_dir = out_dir or run_folder(spark, "end_to_end_ld50_model")
    candidates = [0.0] + LASSO_ALPHAS
    means, best, total = _lasso_cv(design, candidates)
    alpha = candidates[best]
    w, b = linear.ols(total) if alpha == 0.0 else linear.lasso(total, alpha)
    store_model(spark, design, w, b, out_dir)
    scored = design.df.withColumn("pred", linear.dot_expr(F.col("x"), w, b))
    report = exp_report(scored, ["split"]).select(
        F.lit("ols" if alpha == 0.0 else "lasso").alias("model"), F.lit(alpha).alias("alpha"),
        F.lit(means[best]).alias("cv_neg_mae"), "split", F.col("n").cast("bigint"), "r2", "mape", "mae")
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
