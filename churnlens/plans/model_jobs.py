"""Model jobs: train, tune, save, score and explain churn classifiers.

Scoring jobs reuse the newest saved bundle for the source folder when one
exists and train it otherwise, so a fresh cluster can run any of them.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import DEFAULT_AS_OF
from churnlens.operators import attributions as attr
from churnlens.operators.features import CATEGORICAL, CORE_FEATURES, PROFILE_FEATURES
from churnlens.operators.prep import align_long
from churnlens.operators.quality import feature_errors
from churnlens.plans import boosting_search, feature_jobs
from churnlens.plans import models as mdl
from churnlens.session import new_run_dir
from churnlens.sources.tables import labels_distinct, read_table, requests_distinct

VISUAL_NUMERIC = [c for c in PROFILE_FEATURES if c not in CATEGORICAL]
CORE_NUMERIC = [c for c in CORE_FEATURES if c not in CATEGORICAL]
VISUAL_CANDIDATES = [mdl.LOGISTIC, mdl.FOREST, mdl.GRADIENT_BOOSTING, mdl.BOOSTED_FAST]


def _visual_prepared(spark: SparkSession, source_dir: str) -> mdl.Prepared:
    profile = feature_jobs.features_visual(spark, source_dir)
    return mdl.prepare_onehot(profile, VISUAL_NUMERIC, CATEGORICAL)


def _metrics_row(name: str, model, prepared: mdl.Prepared, folds: list[dict]) -> dict:
    test = prepared.rows.filter(F.col("split") == "test")
    m = mdl.evaluate(model, test)
    mean, std = mdl.cv_summary(folds)
    return {"model": name, "test_auc": m["auc"], "test_accuracy": m["accuracy"],
            "test_precision": m["precision"], "test_recall": m["recall"], "test_f1": m["f1"],
            "cv_auc_mean": mean, "cv_auc_std": std}


def train_churn_model_visual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four classifiers on the visual profile; the best test AUC is saved with its encoder."""
    prepared = _visual_prepared(spark, source_dir)
    results = mdl.fit_with_folds(VISUAL_CANDIDATES, prepared.rows)
    fitted = {name: model for name, (model, _) in results.items()}
    rows = [_metrics_row(c.name, results[c.name][0], prepared, results[c.name][1])
            for c in VISUAL_CANDIDATES]
    best = sorted(rows, key=lambda r: (-(r["test_auc"] if r["test_auc"] is not None else -1.0),
                                       r["model"]))[0]["model"]
    path = mdl.save_bundle(spark, fitted[best], best, prepared, source_dir, "visual")
    _check_reload(spark, path, fitted[best], prepared)
    for r in rows:
        r["is_best"] = r["model"] == best
    schema = ("model string, test_auc double, test_accuracy double, test_precision double, "
              "test_recall double, test_f1 double, cv_auc_mean double, cv_auc_std double, "
              "is_best boolean")
    cols = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _check_reload(spark: SparkSession, path: str, model, prepared: mdl.Prepared) -> None:
    """The saved bundle must score the test rows exactly as the fitted model did."""
    test = prepared.rows.filter(F.col("split") == "test")
    reloaded = mdl.load_bundle(spark, path).model
    a = mdl.scored_frame(model, test)
    b = mdl.scored_frame(reloaded, test)
    if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
        raise RuntimeError(f"reloaded model at {path} scores differently")


def ensure_bundle(spark: SparkSession, source_dir: str, profile: str = "visual") -> mdl.Bundle:
    """Newest saved bundle for the profile, training it when none exists."""
    bundle = mdl.latest_bundle(spark, source_dir, profile)
    if bundle is None:
        trainers = {"visual": train_churn_model_visual, "sql": train_churn_model_sql,
                    "core_tuned": train_churn_model_tuned,
                    "visual_logistic": train_logistic, "visual_forest": train_forest}
        trainers[profile](spark, source_dir).collect()
        bundle = mdl.latest_bundle(spark, source_dir, profile)
    return bundle


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the visual training rows; its coefficients."""
    prepared = _visual_prepared(spark, source_dir)
    model = mdl.fit(mdl.LOGISTIC, prepared.rows)
    mdl.save_bundle(spark, model, "logistic_regression", prepared, source_dir, "visual_logistic")
    names = prepared.spec.names
    coef = model.coefficients.toArray().tolist()
    data = [(n, float(c)) for n, c in zip(names, coef)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(data, "feature string, coefficient double")


def train_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """100-tree forest of depth at most 10 on the visual training rows."""
    prepared = _visual_prepared(spark, source_dir)
    model = mdl.fit(mdl.FOREST, prepared.rows)
    mdl.save_bundle(spark, model, "random_forest", prepared, source_dir, "visual_forest")
    m = mdl.evaluate(model, prepared.rows.filter(F.col("split") == "test"))
    depth = max(t.depth for t in model.trees)
    return spark.createDataFrame(
        [("random_forest", model.getNumTrees, int(depth), m["auc"], m["accuracy"])],
        "model string, trees int, max_depth_reached int, test_auc double, test_accuracy double")


def train_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four boosted presets on the visual training rows, each saved."""
    prepared = _visual_prepared(spark, source_dir)
    presets, out = [mdl.GRADIENT_BOOSTING, mdl.BOOSTED_FAST, mdl.BOOSTED_DEEP, mdl.BOOSTED_LIGHT], []
    for cand, (model,) in zip(presets, mdl.fit_all(presets, prepared.rows, [None]), strict=True):
        mdl.save_bundle(spark, model, cand.name, prepared, source_dir, f"visual_{cand.name}")
        m = mdl.evaluate(model, prepared.rows.filter(F.col("split") == "test"))
        out.append((cand.name, cand.params["maxIter"], float(cand.params["stepSize"]),
                    cand.params["maxDepth"], m["auc"], m["accuracy"]))
    return spark.createDataFrame(out, "model string, rounds int, learning_rate double, "
                                      "max_depth int, test_auc double, test_accuracy double")


def cross_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five stratified folds of the visual training rows: rows, positives and AUC."""
    prepared = _visual_prepared(spark, source_dir)
    folds = mdl.cross_validate(mdl.LOGISTIC, prepared.rows)
    return spark.createDataFrame([(f["fold"], f["rows"], f["positives"], f["auc"]) for f in folds],
                                 "fold int, rows bigint, positives bigint, auc double")


SQL_NUMERIC = [c for c in PROFILE_FEATURES if c not in CATEGORICAL]


def train_churn_model_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three classifiers on the imputed, coded and scaled sql profile; best CV AUC saved."""
    profile = feature_jobs.features_sql(spark, source_dir)
    prepared = mdl.prepare_coded(profile, SQL_NUMERIC, CATEGORICAL)
    cands = [mdl.LOGISTIC, mdl.FOREST_DEEP, mdl.GRADIENT_BOOSTING_3]
    results = mdl.fit_with_folds(cands, prepared.rows)
    rows, fitted = [], {}
    for cand in cands:
        model, folds = results[cand.name]
        fitted[cand.name] = model
        train_m = mdl.evaluate(model, prepared.rows.filter(F.col("split") == "train"))
        test_m = mdl.evaluate(model, prepared.rows.filter(F.col("split") == "test"))
        mean, std = mdl.cv_summary(folds)
        rows.append([cand.name, train_m["accuracy"], test_m["accuracy"], mean, std])
    best = sorted(rows, key=lambda r: (-(r[3] if r[3] is not None else -1.0), r[0]))[0][0]
    mdl.save_bundle(spark, fitted[best], best, prepared, source_dir, "sql")
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "model string, train_accuracy double, test_accuracy double, "
                                 "cv_auc_mean double, cv_auc_std double, is_best boolean")


def best_params(candidate: mdl.Candidate, rows: DataFrame, parallelism: int = 4) -> dict:
    """The point of the candidate's grid with the highest mean AUC over the folds of the training rows."""
    grid = mdl.TUNING_GRIDS[candidate.family]
    if candidate.family == "boosted":
        return json.loads(boosting_search.search(rows.filter(F.col("split") == "train"), grid).first()["params"])

    def mean_auc(params: dict) -> float:
        return mdl.cv_summary(mdl.cross_validate(mdl.Candidate(candidate.name, candidate.family, params), rows))[0] or -1.0

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        means = list(pool.map(mean_auc, grid))
    return grid[means.index(max(means))]


def train_churn_model_tuned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five baselines on the core profile; the best is grid-searched on 5-fold AUC and refitted.

    Should the grid's best point be clearly worse in cross-validation than the
    baseline's own settings, these are kept.
    """
    profile = feature_jobs.features_core(spark, source_dir)
    prepared = mdl.prepare_onehot(profile, CORE_NUMERIC, CATEGORICAL)
    cands = [mdl.LOGISTIC, mdl.Candidate("random_forest", "forest", {"numTrees": 100, "maxDepth": 30}),
             mdl.GRADIENT_BOOSTING_3, mdl.BOOSTED_DEEP, mdl.BOOSTED_LIGHT]
    test = prepared.rows.filter(F.col("split") == "test")

    def row(cand: mdl.Candidate, stage: str, model, folds: list[dict]) -> tuple:
        return (cand.name, stage, mdl.evaluate(model, test)["auc"], *mdl.cv_summary(folds), json.dumps(cand.params, sort_keys=True))

    results = mdl.fit_with_folds(cands, prepared.rows)
    out = [row(c, "baseline", *results[c.name]) for c in cands]
    best, base = max(zip(cands, out, strict=True), key=lambda pair: pair[1][2] or -1.0)
    tuned = mdl.Candidate(best.name, best.family, best_params(best, prepared.rows))
    model, folds = mdl.fit_with_folds([tuned], prepared.rows)[tuned.name]
    if (mdl.cv_summary(folds)[0] or -1.0) < (base[3] or -1.0) - 0.01:
        tuned, (model, folds) = best, results[best.name]
    mdl.save_bundle(spark, model, tuned.name, prepared, source_dir, "core_tuned", {"params": tuned.params})
    out.append(row(tuned, "tuned", model, folds))
    return spark.createDataFrame(out, "model string, stage string, test_auc double, "
                                      "cv_auc_mean double, cv_auc_std double, params string")


def compare_feature_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visual and the sql profile judged by the same forest on the same held-out customers.

    The split depends only on a customer's id and label, so both profiles hold out the same.
    """
    labeled = labels_distinct(spark, source_dir).select("customer_id")
    sql_rows = feature_jobs.features_sql(spark, source_dir).join(labeled, "customer_id", "left_semi")
    out = []
    for name, prepared in (("visual", _visual_prepared(spark, source_dir)),
                           ("sql", mdl.prepare_coded(sql_rows, SQL_NUMERIC, CATEGORICAL))):
        test = prepared.rows.filter(F.col("split") == "test")
        m = mdl.evaluate(mdl.fit(mdl.FOREST, prepared.rows), test)
        out.append((name, len(prepared.spec.names), test.count(), m["accuracy"], m["auc"]))
    return spark.createDataFrame(out, "profile string, feature_count int, test_customers bigint, test_accuracy double, test_auc double")


def corrected_labels(profile: DataFrame, feedback: DataFrame) -> DataFrame:
    """The profile with the outcome reported last in place of the label, which moves to ``original``."""
    reported = feedback.filter(F.col("actual_churn").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("logged_at", "actual_churn"))["actual_churn"].alias("_reported"))
    return (profile.withColumnRenamed("is_churned", "original").join(reported, "customer_id", "left")
            .withColumn("is_churned", F.coalesce("_reported", "original")).drop("_reported"))


def retrain_with_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn model trained on the old labels and on those corrected by feedback; the latter is saved."""
    feedback = read_table(spark, source_dir, "feedback_log")
    profile = corrected_labels(feature_jobs.features_visual(spark, source_dir), feedback)
    prepared = mdl.prepare_onehot(profile, VISUAL_NUMERIC, CATEGORICAL)
    before = profile.select("customer_id", F.col("original").cast("double").alias("_original"))
    rows = mdl.compacted(prepared.rows.join(before, "customer_id"), len(prepared.spec.names))
    test = rows.filter(F.col("split") == "test")
    changes = rows.filter(~F.col("_original").eqNullSafe(F.col("label"))).count()
    out = []
    for name, changed, used in (("original", 0, rows.filter(F.col("_original").isNotNull()).withColumn("label", F.col("_original"))),
                                ("updated", changes, rows)):
        model = mdl.fit(mdl.LOGISTIC, used)
        m = mdl.evaluate(model, test)
        out.append((name, changed, used.filter(F.col("split") == "train").count(), test.count(), m["auc"], m["accuracy"]))
    mdl.save_bundle(spark, model, "logistic_regression", prepared, source_dir, "visual_retrained")
    rows.unpersist()
    return spark.createDataFrame(out, "labels string, label_changes bigint, training_customers bigint, test_customers bigint, "
                                      "test_auc double, test_accuracy double")


# ---------------------------------------------------------------------------
# Serving: alignment, scoring, attributions
# ---------------------------------------------------------------------------

def aligned(bundle: mdl.Bundle, rows: DataFrame, key: str) -> DataFrame:
    """Model inputs in model order: missing numbers 0, unseen levels all zeros."""
    return bundle.prepare(rows).select(key, *bundle.spec.columns())


def score_frame(bundle: mdl.Bundle, rows: DataFrame, key: str = "customer_id",
                threshold: float = 0.5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Churn probability, decision and confidence, with the aligned inputs kept."""
    x = bundle.prepare(rows).select(key, *keep, *bundle.spec.columns())
    assembled = VectorAssembler(inputCols=bundle.spec.internal, outputCol="features",
                                handleInvalid="keep").transform(x)
    out = bundle.model.transform(assembled).select(
        key, *keep, vector_to_array("probability")[1].alias("churn_probability"), *bundle.spec.internal)
    return out.select(key, *keep, "churn_probability",
                      (F.col("churn_probability") > threshold).alias("will_churn"),
                      F.greatest(F.col("churn_probability"), 1 - F.col("churn_probability")).alias("confidence"),
                      *bundle.spec.internal)


def attributions_for(spark: SparkSession, bundle: mdl.Bundle, x: DataFrame, key: str) -> DataFrame:
    """Long attributions for aligned inputs, by the bundle's model family."""
    cols, names = bundle.spec.internal, bundle.spec.names
    cls = bundle.meta["model_class"]
    if cls == "LogisticRegressionModel":
        return attr.linear_attributions(x, cols, names, bundle.model.coefficients.toArray().tolist(),
                                        float(bundle.model.intercept), bundle.meta["train_means"], key)
    leaves, base = attr.tree_paths(spark, f"{bundle.path}/model", cls == "GBTClassificationModel")
    return attr.tree_attributions(x, cols, names, leaves, base, key)


def score_customers(spark: SparkSession, source_dir: str, threshold: float = 0.5,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    bundle = ensure_bundle(spark, source_dir)
    profile = feature_jobs.features_visual(spark, source_dir, as_of)
    return score_frame(bundle, profile, threshold=threshold).select(
        "customer_id", "churn_probability", "will_churn", "confidence")


def factor_rows(spark: SparkSession, bundle: mdl.Bundle, x: DataFrame, key: str,
                top: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row top attributions as one array column, for batch or stream input."""
    cols, names = bundle.spec.internal, bundle.spec.names
    if bundle.meta["model_class"] == "LogisticRegressionModel":
        return attr.linear_top_factors(x, cols, names, bundle.model.coefficients.toArray().tolist(),
                                       bundle.meta["train_means"], top, key, keep)
    leaves, _ = attr.tree_paths(spark, f"{bundle.path}/model",
                                bundle.meta["model_class"] == "GBTClassificationModel")
    return attr.tree_top_factors(x, cols, names, leaves, top, key, keep)


def explain_frame(spark: SparkSession, bundle: mdl.Bundle, rows: DataFrame, key: str,
                  top: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score, attribute and summarise each row in one pass (no join; stream-safe)."""
    scored = score_frame(bundle, rows, key, keep=keep)
    carried = (*keep, "churn_probability", "will_churn", "confidence")
    factors = factor_rows(spark, bundle, scored, key, top, carried)
    p = F.col("churn_probability")
    return factors.select(key, *keep, "churn_probability", "will_churn", "confidence",
                          attr.risk_level(p).alias("risk_level"), "top_factors",
                          attr.summary_text(p, F.col("top_factors")).alias("summary"))


def explain_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Prediction, ten strongest attributions and a summary for every customer.

    The predictions are appended, with time and model version, to the
    prediction store under the shared folder.
    """
    bundle = ensure_bundle(spark, source_dir)
    profile = feature_jobs.features_visual(spark, source_dir, as_of)
    explained = explain_frame(spark, bundle, profile, "customer_id")
    explained = explained.checkpoint(eager=True)
    (explained.select(F.current_timestamp().alias("logged_at"), "customer_id", "churn_probability",
                      "will_churn", "confidence", "summary",
                      F.lit(bundle.meta["model_version"]).alias("model_version"))
     .write.parquet(new_run_dir(spark, "prediction_log", source_dir)))
    return explained


def _attribution_bundle(spark: SparkSession, source_dir: str, family: str) -> mdl.Bundle:
    return ensure_bundle(spark, source_dir, "visual_logistic" if family == "linear" else "visual_forest")


def linear_attributions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    bundle = _attribution_bundle(spark, source_dir, "linear")
    x = aligned(bundle, feature_jobs.features_visual(spark, source_dir, as_of), "customer_id")
    return attributions_for(spark, bundle, x, "customer_id")


def tree_attributions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    bundle = _attribution_bundle(spark, source_dir, "tree")
    x = aligned(bundle, feature_jobs.features_visual(spark, source_dir, as_of), "customer_id")
    return attributions_for(spark, bundle, x, "customer_id")


def top_factors(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n strongest attributions of every customer, ranked where the customer's row lies."""
    bundle = _attribution_bundle(spark, source_dir, "linear")
    x = aligned(bundle, feature_jobs.features_visual(spark, source_dir), "customer_id")
    return factor_rows(spark, bundle, x, "customer_id", n).select("customer_id", F.inline("top_factors")).select(
        "customer_id", "importance_rank", "feature", "impact", "shap_value", "feature_value")


def explanation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle = _attribution_bundle(spark, source_dir, "linear")
    profile = feature_jobs.features_visual(spark, source_dir)
    e = explain_frame(spark, bundle, profile, "customer_id")
    return e.select("customer_id", "churn_probability", "top_factors", "summary")


def global_attributions(spark: SparkSession, source_dir: str, sample: int | None = None,
                        seed: int = 42) -> DataFrame:
    """Mean |shap| per feature over all customers, or a seeded hash sample of them."""
    long = linear_attributions(spark, source_dir)
    if sample is not None:
        chosen = (long.select("customer_id").distinct()
                  .orderBy(F.xxhash64(F.lit(seed), "customer_id"), "customer_id").limit(sample))
        long = long.join(chosen, "customer_id", "left_semi")
    agg = long.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    # One row per model feature, so the ranking window is model-sized.
    return agg.select("feature", "mean_abs_shap", F.row_number().over(
        Window.orderBy(F.col("mean_abs_shap").desc(), "feature")).cast("int").alias("rank"))


def feature_importance(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    bundle = ensure_bundle(spark, source_dir, "visual_forest")
    imp = bundle.model.featureImportances.toArray().tolist()
    names = bundle.spec.names
    ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def model_info(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle = ensure_bundle(spark, source_dir)
    names = bundle.meta["feature_names"]
    return spark.createDataFrame([(bundle.meta["model_type"], bundle.meta["model_version"],
                                   len(names), names)],
                                 "model_type string, model_version string, feature_count int, "
                                 "feature_names array<string>")


def align_features(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle = ensure_bundle(spark, source_dir)
    req = requests_distinct(spark, source_dir)
    return align_long(req, bundle.spec.names, CATEGORICAL, "request_id")


def score_requests_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every request, score the valid ones, quarantine the rest with errors."""
    bundle = ensure_bundle(spark, source_dir)
    req = requests_distinct(spark, source_dir)
    checked = req.withColumn("errors", feature_errors(req))
    rejected = checked.filter(F.size("errors") > 0)
    rejected.write.parquet(new_run_dir(spark, "quarantine_requests", source_dir))
    scored = score_frame(bundle, checked.filter(F.size("errors") == 0), "request_id", keep=("customer_id", "errors"))
    p = F.col("churn_probability")
    return scored.select("request_id", "customer_id", p, "will_churn", "confidence", attr.risk_level(p).alias("risk_level"),
                          "errors").unionByName(rejected.select("request_id", "customer_id", "errors"), allowMissingColumns=True)


def score_customers_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer scored with the saved sql-profile model and the preparation saved with it."""
    bundle = ensure_bundle(spark, source_dir, "sql")
    scored = score_frame(bundle, feature_jobs.features_sql(spark, source_dir))
    return scored.select("customer_id", "churn_probability", "will_churn", "confidence")
