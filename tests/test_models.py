"""Model training, saved bundles, linear attributions and explanation text."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from churnlens.plans import blocks, forest, logistic, model_jobs
from churnlens.plans import models as mdl


def test_logistic_reaches_the_penalised_optimum_and_attributions_add_up(spark, sf0001):
    coefs = {r["feature"]: r["coefficient"] for r in model_jobs.train_logistic(spark, sf0001).collect()}
    bundle = mdl.latest_bundle(spark, sf0001, "visual_logistic")
    prepared = model_jobs._visual_prepared(spark, sf0001)
    train = prepared.rows.filter(F.col("split") == "train").select(
        vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r["x"] for r in train])
    y = np.array([r["label"] for r in train])
    w = np.array([coefs[n] for n in bundle.spec.names])
    b = coefs["intercept"]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) + w          # sum of log-losses + ||w||^2 / 2
    grad_b = np.sum(p - y)
    scale = np.abs(x).max(axis=0) + 1
    assert np.max(np.abs(grad_w) / scale) < 1e-3 and abs(grad_b) < 1e-3

    # Saved bundle scores as the coefficients say, and attributions add up to the log-odds.
    attrs = model_jobs.linear_attributions(spark, sf0001)
    total = attrs.groupBy("customer_id").agg(F.sum("shap_value").alias("s"), F.first("base_value").alias("b"))
    scored = model_jobs.score_frame(bundle, model_jobs.feature_jobs.features_visual(spark, sf0001))
    j = total.join(scored.select("customer_id", "churn_probability"), "customer_id").collect()
    assert len(j) > 0
    for r in j:
        prob = min(max(r["churn_probability"], 1e-15), 1 - 1e-15)
        assert r["b"] + r["s"] == pytest.approx(math.log(prob / (1 - prob)), rel=1e-5, abs=1e-6)


def test_bundle_reload_scores_identically(spark, sf0001):
    prepared = model_jobs._visual_prepared(spark, sf0001)
    model = mdl.fit(mdl.Candidate("random_forest", "forest", {"numTrees": 10, "maxDepth": 4}),
                    prepared.rows)
    path = mdl.save_bundle(spark, model, "random_forest", prepared, sf0001, "test_forest")
    model_jobs._check_reload(spark, path, model, prepared)
    meta = mdl.load_bundle(spark, path).meta
    assert meta["feature_names"] == prepared.spec.names
    assert len(set(meta["feature_names"])) == len(meta["feature_names"])


def test_tree_explanations_rank_attributions(spark, sf0001):
    prepared = model_jobs._visual_prepared(spark, sf0001)
    model = mdl.fit(mdl.Candidate("gradient_boosting", "boosted", {"maxIter": 5, "maxDepth": 3}),
                    prepared.rows)
    path = mdl.save_bundle(spark, model, "gradient_boosting", prepared, sf0001, "test_boosted")
    bundle = mdl.load_bundle(spark, path)
    profile = model_jobs.feature_jobs.features_visual(spark, sf0001)
    rows = model_jobs.explain_frame(spark, bundle, profile, "customer_id").collect()
    assert len(rows) == profile.count()
    for r in rows[:50]:
        factors = r["top_factors"]
        assert [f["importance_rank"] for f in factors] == list(range(1, len(factors) + 1))
        mags = [abs(f["shap_value"]) for f in factors]
        assert mags == sorted(mags, reverse=True)
        assert r["summary"].startswith("Customer has ")


def test_reloaded_sql_bundle_scores_raw_profile_rows(spark, sf0001):
    profile = model_jobs.feature_jobs.features_sql(spark, sf0001)
    prepared = mdl.prepare_coded(profile, model_jobs.SQL_NUMERIC, model_jobs.CATEGORICAL)
    model = mdl.fit(mdl.Candidate("random_forest", "forest", {"numTrees": 5, "maxDepth": 4}), prepared.rows)
    path = mdl.save_bundle(spark, model, "random_forest", prepared, sf0001, "test_sql")
    expected = {r["customer_id"]: r["score"] for r in mdl.scored_frame(model, prepared.rows).collect()}
    scored = model_jobs.score_frame(mdl.load_bundle(spark, path), profile).collect()
    assert {r["customer_id"]: r["churn_probability"] for r in scored} == pytest.approx(expected)


def test_factors_and_ranking_follow_the_attributions(spark, sf0001):
    model_jobs.ensure_bundle(spark, sf0001, "visual_logistic")
    of, means = {}, {}
    for r in model_jobs.linear_attributions(spark, sf0001).collect():
        of.setdefault(r["customer_id"], []).append(r)
        means.setdefault(r["feature"], []).append(abs(r["shap_value"]))
    top = {}
    for r in model_jobs.top_factors(spark, sf0001).collect():
        top.setdefault(r["customer_id"], {})[r["importance_rank"]] = r
    assert set(top) == set(of)
    for customer, rows in of.items():
        best = sorted(rows, key=lambda r: (-abs(r["shap_value"]), r["feature"]))[:10]
        got = [top[customer][i + 1] for i in range(10)]
        assert [g["feature"] for g in got] == [r["feature"] for r in best]
        assert [g["shap_value"] for g in got] == [r["shap_value"] for r in best]
        assert all((g["impact"] == "Increases churn risk") == (g["shap_value"] > 0) for g in got)
    ranked = model_jobs.global_attributions(spark, sf0001).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(means) + 1))
    assert [r["mean_abs_shap"] for r in ranked] == pytest.approx(sorted((sum(v) / len(v) for v in means.values()), reverse=True))
    assert all(r["mean_abs_shap"] == pytest.approx(sum(means[r["feature"]]) / len(means[r["feature"]])) for r in ranked)


def test_importance_comes_from_the_saved_forest(spark, sf0001, monkeypatch):
    prepared = model_jobs._visual_prepared(spark, sf0001)
    model = mdl.fit(mdl.Candidate("random_forest", "forest", {"numTrees": 8, "maxDepth": 4}), prepared.rows)
    bundle = mdl.load_bundle(spark, mdl.save_bundle(spark, model, "random_forest", prepared, sf0001, "test_importance"))
    monkeypatch.setattr(model_jobs, "ensure_bundle", lambda *_: bundle)
    rows = model_jobs.feature_importance(spark, sf0001).collect()
    given = dict(zip(prepared.spec.names, model.featureImportances.toArray(), strict=True))
    assert [r["rank"] for r in rows] == list(range(1, 21)) and all(r["importance"] == given[r["feature"]] for r in rows)
    assert [r["importance"] for r in rows] == sorted(given.values(), reverse=True)[:20]
    info = model_jobs.model_info(spark, sf0001).first()
    assert (info["model_type"], info["feature_names"], info["feature_count"]) == ("random_forest", prepared.spec.names, len(given))


def test_folds_and_settings_are_fitted_in_shared_passes(spark, sf0001, monkeypatch):
    """Several fits take no more passes than one, and every fold equals a fit of its own."""
    rows = model_jobs._visual_prepared(spark, sf0001).rows
    passes = []
    plain = logistic._sum
    monkeypatch.setattr(logistic, "_sum", lambda parts: passes.append(1) or plain(parts))
    folds = mdl.cross_validate(mdl.LOGISTIC, rows)
    assert len(passes) < 30
    assert [f["fold"] for f in folds] == [1, 2, 3, 4, 5]
    assert sum(f["rows"] for f in folds) == rows.filter("split = 'train'").count()
    alone = mdl.fit(mdl.LOGISTIC, rows.filter("split = 'test' OR fold <> 2"))
    held = mdl.scored_frame(alone, rows.filter("split = 'train' AND fold = 2"))
    assert folds[2]["auc"] == pytest.approx(mdl.ev.auc_of(held), abs=1e-9)


def test_a_pass_over_the_training_rows_runs_all_its_tasks_at_once(spark, monkeypatch):
    """Made-up rows, each of them worth a task."""
    monkeypatch.setattr(blocks, "VALUES_PER_TASK", 1)
    rows = spark.createDataFrame([(f"c{i}", float(i % 2), i % 5, Vectors.dense([i, 1.0])) for i in range(200)],
                                 ["customer_id", "label", "fold", "features"])
    packed = blocks.blocks_of(rows, 2, 6)
    assert packed.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert packed.map(lambda block: len(block[0])).sum() == 200


def test_boosted_trees_equal_those_of_spark(spark):
    """Few distinct values, so that both see the same thresholds; made-up rows."""
    draw = np.random.default_rng(3)
    x = draw.integers(0, 12, (600, 4)).astype(float)
    churned = draw.random(600) < 1 / (1 + np.exp(5 - x[:, 0] + x[:, 1] * (x[:, 2] > 5) / 2))
    rows = spark.createDataFrame([(f"c{i}", float(c), "train", i % 5, Vectors.dense(v)) for i, (v, c) in enumerate(zip(x, churned, strict=True))],
                                 ["customer_id", "label", "split", "fold", "features"]).persist()
    ours = mdl.fit(mdl.Candidate("b", "boosted", {"maxIter": 6, "maxDepth": 3, "stepSize": 0.3}), rows)
    theirs = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.3, seed=1).fit(rows)
    got, expected = ({r["customer_id"]: r["score"] for r in mdl.scored_frame(m, rows).collect()} for m in (ours, theirs))
    assert np.mean([abs(got[c] - expected[c]) for c in got]) < 0.01
    assert mdl.ev.auc_of(mdl.scored_frame(ours, rows)) == pytest.approx(mdl.ev.auc_of(mdl.scored_frame(theirs, rows)), abs=0.005)


@pytest.mark.parametrize(("most_values", "depth"), [(8_000_000, 30), (600, 4)])
def test_forests_judge_like_those_of_spark(spark, monkeypatch, most_values, depth):
    """Also where nodes are too large for a task, so that the first levels are split together; made-up rows."""
    monkeypatch.setattr(forest, "MOST_VALUES", most_values)
    draw = np.random.default_rng(4)
    x = draw.integers(0, 12, (900, 4)).astype(float)
    churned = draw.random(900) < 1 / (1 + np.exp(5 - x[:, 0] + x[:, 1] * (x[:, 2] > 5) / 2))
    rows = spark.createDataFrame([(f"c{i}", float(c), "train" if i % 3 else "test", i % 5, Vectors.dense(v)) for i, (v, c) in enumerate(zip(x, churned, strict=True))],
                                 ["customer_id", "label", "split", "fold", "features"]).persist()
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    model, folds = mdl.fit_with_folds([mdl.Candidate("f", "forest", {"numTrees": 40, "maxDepth": depth})], rows)["f"]
    theirs = RandomForestClassifier(numTrees=40, maxDepth=depth, seed=1).fit(train)
    assert model.getNumTrees == 40 and max(t.depth for t in model.trees) <= depth
    assert sum(t.numNodes for t in model.trees) == pytest.approx(sum(t.numNodes for t in theirs.trees), rel=0.1)
    ours = mdl.ev.auc_of(mdl.scored_frame(model, test))
    assert ours == pytest.approx(mdl.ev.auc_of(mdl.scored_frame(theirs, test)), abs=0.03)
    assert sum(f["rows"] for f in folds) == train.count() and mdl.cv_summary(folds)[0] == pytest.approx(ours, abs=0.06)


def test_a_tree_leaves_every_row_in_the_leaf_its_splits_lead_to():
    draw = np.random.default_rng(5)
    bins, churned = draw.integers(0, 32, (500, 9)).astype(np.uint8), draw.random(500) < 0.4
    weights = draw.poisson(1.0, 500).astype(np.uint8)
    nodes, at = forest.grow(bins, churned, weights, 1, 30, 1, np.random.default_rng(6))
    place = {int(i): j for j, i in enumerate(nodes[0])}
    for row, leaf in zip(bins, at, strict=True):
        node = 1
        while (feature := int(nodes[1, place[node]])) >= 0:
            node = 2 * node + int(row[feature] > nodes[2, place[node]])
        assert place[node] == leaf
    for j in np.flatnonzero(nodes[1] < 0):
        assert nodes[4, j] == weights[at == j].sum() and nodes[5, j] == weights[(at == j) & churned].sum()
