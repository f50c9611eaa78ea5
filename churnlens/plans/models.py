"""Churn classifiers: preparation, candidates, evaluation, tuning and bundles.

Training rows are prepared once (vocabulary, medians and scaler fitted on
the training split only), assembled into a feature vector, and written as a
reliable checkpoint so every fit and fold reads the same materialised rows
instead of recomputing the feature joins. The models of all folds are fitted in the same
passes.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators.prep import (FeatureSpec, fit_medians, fit_scaler, fit_vocabulary,
                                      impute, scale, stratified_folds, stratified_split)
from churnlens.plans import boosting, forest, logistic
from churnlens.plans.blocks import Task, blocks_of, held_out_scores
from churnlens.session import kind_dir, list_children, path_exists

MODEL_VERSION = "1.0.0"
SEED = 42


# ---------------------------------------------------------------------------
# Candidates
# ---------------------------------------------------------------------------

@dataclass
class Candidate:
    """A named kind of classifier with its settings: logistic, forest or boosted."""
    name: str
    family: str
    params: dict = field(default_factory=dict)


LOGISTIC = Candidate("logistic_regression", "logistic", {"C": 1.0})
FOREST = Candidate("random_forest", "forest", {"numTrees": 100, "maxDepth": 10})
FOREST_DEEP = Candidate("random_forest", "forest", {"numTrees": 100, "maxDepth": 30})
GRADIENT_BOOSTING = Candidate("gradient_boosting", "boosted", {"maxIter": 100, "stepSize": 0.1, "maxDepth": 4})
GRADIENT_BOOSTING_3 = Candidate("gradient_boosting", "boosted", {"maxIter": 100, "stepSize": 0.1, "maxDepth": 3})
BOOSTED_FAST = Candidate("boosted_fast", "boosted", {"maxIter": 100, "stepSize": 0.3, "maxDepth": 4})
BOOSTED_DEEP = Candidate("boosted_deep", "boosted", {"maxIter": 100, "stepSize": 0.3, "maxDepth": 6})
BOOSTED_LIGHT = Candidate("boosted_light", "boosted", {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5})

# Grids searched when tuning each family. An unlimited forest depth is
# Spark's cap of 30, so "none" and 30 are one point of the grid.
TUNING_GRIDS = {
    "forest": [{"numTrees": t, "maxDepth": d, "minInstancesPerNode": leaf}
               for t in (100, 200, 300) for d in (10, 20, 30) for leaf in (1, 2, 4)],
    "boosted": [{"maxIter": r, "maxDepth": d, "stepSize": s, "subsamplingRate": sub}
                for r in (100, 200) for d in (3, 4, 5) for s in (0.1, 0.2) for sub in (0.8, 1.0)],
    "logistic": [{"C": c} for c in (0.01, 0.1, 1.0, 10.0, 100.0)],
}


# ---------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------

@dataclass
class Prepared:
    """Assembled rows (customer_id, label, features, split, fold) and their spec."""
    rows: DataFrame
    spec: FeatureSpec
    medians: dict = field(default_factory=dict)
    scaler: dict = field(default_factory=dict)
    codes: dict = field(default_factory=dict)


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, then cache for the repeated fits."""
    return df.checkpoint(eager=True).persist()


def prepare_onehot(profile: DataFrame, numeric: list[str], categorical: list[str],
                   labeled_only: bool = True) -> Prepared:
    """Zero-filled numbers, one-hot categories (first level dropped), split and folds."""
    rows = profile.filter(F.col("is_churned").isNotNull()) if labeled_only else profile
    rows = rows.withColumn("is_churned", F.coalesce(F.col("is_churned"), F.lit(False)))
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in categorical})
    split = stratified_split(rows)
    split = _materialise(split)
    vocab = fit_vocabulary(split.filter(F.col("split") == "train"), categorical)
    spec = FeatureSpec(numeric, vocab)
    return Prepared(_assemble(split, spec), spec)


def prepare_coded(profile: DataFrame, numeric: list[str], categorical: list[str]) -> Prepared:
    """Median-imputed numbers, sorted-level codes, all standardised on training rows."""
    rows = profile.withColumn("is_churned", F.coalesce(F.col("is_churned"), F.lit(False)))
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in categorical})
    rows = rows.withColumns({c: F.col(c).cast("double") for c in numeric})
    split = _materialise(stratified_split(rows))
    train = split.filter(F.col("split") == "train")
    medians = fit_medians(train, numeric)
    vocab = fit_vocabulary(train, categorical)
    coded = impute_and_code(split, medians, vocab)
    inputs = numeric + [f"{c}_code" for c in categorical]
    scaler = fit_scaler(coded.filter(F.col("split") == "train"), inputs)
    scaled = scale(coded, scaler)
    spec = FeatureSpec(inputs, {})
    return Prepared(_assemble(scaled, spec), spec, medians, scaler, vocab)


def impute_and_code(rows: DataFrame, medians: dict, codes: dict) -> DataFrame:
    """Nulls replaced by the medians, categories by their codes (null as Unknown, unseen levels -1)."""
    numbers = rows.withColumns({c: F.col(c).cast("double") for c in medians})
    return impute(numbers, medians).withColumns({
        f"{c}_code": (F.array_position(F.array(*[F.lit(v) for v in levels]),
                                       F.coalesce(F.col(c), F.lit("Unknown"))) - 1).cast("double")
        for c, levels in codes.items()})


# Feature values one partition of the training rows holds (64 MB of doubles).
VALUES_PER_PARTITION = 8_000_000


def compacted(rows: DataFrame, width: int) -> DataFrame:
    """The rows cached in as few partitions as their size asks for.

    A fit runs hundreds of short passes over them, so on small data the
    number of tasks decides the time. The sort makes a fit repeatable.
    """
    partitions = max(1, -(-rows.count() * width // VALUES_PER_PARTITION))
    return rows.repartition(partitions, "customer_id").sortWithinPartitions("customer_id").persist()


def _assemble(split: DataFrame, spec: FeatureSpec) -> DataFrame:
    cols = spec.columns()
    base = split.select("customer_id", F.col("is_churned").cast("double").alias("label"), "split", *cols)
    assembled = VectorAssembler(inputCols=spec.internal, outputCol="features",
                                handleInvalid="keep").transform(base)
    assembled = assembled.select("customer_id", "label", "split", "features")
    train = stratified_folds(assembled.filter(F.col("split") == "train").withColumn(
        "is_churned", F.col("label") == 1.0)).drop("is_churned")
    test = assembled.filter(F.col("split") == "test").withColumn("fold", F.lit(-1))
    return compacted(train.unionByName(test).checkpoint(eager=True), len(spec.names))


# ---------------------------------------------------------------------------
# Fitting and evaluation
# ---------------------------------------------------------------------------

def churn_probability(model, rows: DataFrame) -> DataFrame:
    """Rows with ``score`` = the model's churn-class probability."""
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array("probability")[1])


def scored_frame(model, rows: DataFrame) -> DataFrame:
    return churn_probability(model, rows).select(
        "customer_id", (F.col("label") == 1.0).alias("actual"), "score")


def evaluate(model, rows: DataFrame) -> dict:
    """AUC and threshold metrics of the churn class on ``rows``."""
    scored = scored_frame(model, rows)
    m = ev.binary_metrics(scored).first().asDict()
    m["auc"] = ev.auc_of(scored)
    return m


def _fold_row(held: int, found: dict) -> dict:
    return {"fold": held + 1, "rows": found["positives"] + found["negatives"], "positives": found["positives"], "auc": found["auc"]}


def _fit_together(family: str, tasks: list[Task], train: DataFrame) -> list:
    """Per task the model, or where it holds out a fold, the row of that fold. All are fitted in the same passes."""
    spark, width = train.sparkSession, len(train.first()["features"])
    fits = sum(map(forest.n_trees, tasks)) if family == "forest" else len(tasks)
    blocks = blocks_of(train, width, fits).persist(StorageLevel.MEMORY_AND_DISK)
    if family == "logistic":
        weights = logistic.fit(blocks, tasks)
        scored = logistic.scores(blocks, tasks, weights)
        models = {i: logistic.to_model(spark, weights[i]) for i, t in enumerate(tasks) if t.held is None}
    elif family == "forest":
        edges = boosting.bin_edges(train, width)
        tops, state = forest.fit(blocks, tasks, edges, SEED)
        scored = forest.scores(tops, state)
        models = {i: forest.to_model(spark, tops, state, i, t.params, edges) for i, t in enumerate(tasks) if t.held is None}
    else:
        edges = boosting.bin_edges(train, width)
        trees, state = boosting.fit(blocks, tasks, edges, SEED)
        scored = boosting.scores(state, tasks)
        models = {i: boosting.to_model(spark, trees[i], t.params, edges) for i, t in enumerate(tasks) if t.held is None}
    folds = {}
    if len(models) < len(tasks):
        folds = {r["fit"]: r for r in ev.roc_auc_by(held_out_scores(spark, scored), "fit").collect()}
    if family != "logistic":
        state.unpersist()
    blocks.unpersist()
    none = {"positives": 0, "negatives": 0, "auc": None}
    return [models[i] if t.held is None else _fold_row(t.held, folds.get(i, none)) for i, t in enumerate(tasks)]


def fit_all(candidates: list[Candidate], rows: DataFrame, held: list[int | None]) -> list[list]:
    """Per candidate, for every fold in ``held``: its row when held out, or for None the model of all training rows."""
    train = rows.filter(F.col("split") == "train")
    out: list[list] = [[] for _ in candidates]
    for family in ("logistic", "boosted", "forest"):
        which = [i for i, c in enumerate(candidates) if c.family == family]
        if which:
            found = iter(_fit_together(family, [Task(candidates[i].params, h) for i in which for h in held], train))
            for i in which:
                out[i] = [next(found) for _ in held]
    return out


def cross_validate(candidate: Candidate, rows: DataFrame, k: int = 5) -> list[dict]:
    """Per fold: rows, positives and AUC of the candidate fitted on the other folds."""
    return fit_all([candidate], rows, list(range(k)))[0]


def fit_with_folds(candidates: list[Candidate], rows: DataFrame, k: int = 5) -> dict[str, tuple[object, list[dict]]]:
    """Per candidate name, the model of all training rows and the AUC rows of its folds."""
    found = fit_all(candidates, rows, [None, *range(k)])
    return {c.name: (f[0], f[1:]) for c, f in zip(candidates, found, strict=True)}


def cv_summary(folds: list[dict]) -> tuple[float | None, float | None]:
    aucs = [f["auc"] for f in folds if f["auc"] is not None]
    if not aucs:
        return None, None
    mean = sum(aucs) / len(aucs)
    return mean, (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5


def fit(candidate: Candidate, rows: DataFrame):
    return fit_all([candidate], rows, [None])[0][0]


# ---------------------------------------------------------------------------
# Bundles
# ---------------------------------------------------------------------------

def save_bundle(spark: SparkSession, model, name: str, prepared: Prepared, source_dir: str,
                profile: str, extra: dict | None = None) -> str:
    """Save the model with its feature spec and preprocessing under a new folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{kind_dir(spark, 'models', source_dir)}/{profile}/{stamp}-{uuid.uuid4().hex[:8]}"
    model.write().save(f"{path}/model")
    train = prepared.rows.filter(F.col("split") == "train")
    means = train.select(vector_to_array("features").alias("v")).select(
        *[F.avg(F.col("v")[i]).alias(str(i)) for i in range(len(prepared.spec.names))]).first()
    meta = {
        "model_type": name,
        "model_class": type(model).__name__,
        "model_version": MODEL_VERSION,
        "profile": profile,
        "spec": prepared.spec.to_json(),
        "feature_names": prepared.spec.names,
        "medians": prepared.medians,
        "scaler": {k: list(v) for k, v in prepared.scaler.items()},
        "codes": prepared.codes,
        "train_means": [means[str(i)] for i in range(len(prepared.spec.names))],
        **(extra or {}),
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")
    return path


@dataclass
class Bundle:
    path: str
    model: object
    meta: dict

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec.from_json(self.meta["spec"])

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply the saved medians, codes and scaler, where the model was trained with them."""
        if not self.meta["scaler"]:
            return rows
        coded = impute_and_code(rows, self.meta["medians"], self.meta["codes"])
        return scale(coded, {c: tuple(s) for c, s in self.meta["scaler"].items()})


_MODEL_CLASSES = {
    "LogisticRegressionModel": "pyspark.ml.classification.LogisticRegressionModel",
    "RandomForestClassificationModel": "pyspark.ml.classification.RandomForestClassificationModel",
    "GBTClassificationModel": "pyspark.ml.classification.GBTClassificationModel",
}


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    import importlib
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    module, cls = _MODEL_CLASSES[meta["model_class"]].rsplit(".", 1)
    model = getattr(importlib.import_module(module), cls).load(f"{path}/model")
    return Bundle(path, model, meta)


def latest_bundle(spark: SparkSession, source_dir: str, profile: str) -> Bundle | None:
    root = f"{kind_dir(spark, 'models', source_dir)}/{profile}"
    runs = [r for r in list_children(spark, root) if path_exists(spark, f"{root}/{r}/meta")]
    return load_bundle(spark, f"{root}/{runs[-1]}") if runs else None
