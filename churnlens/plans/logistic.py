"""L2 logistic regression by Newton's method.

Profile features depend on each other so closely that gradient methods need hundreds of
passes over the rows. Newton's method needs about ten to the exact optimum; the tasks
return only a gradient and a matrix as wide as the features.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import SparkSession

from churnlens.plans.blocks import Task, spark_model


def _sum(parts: RDD) -> list[np.ndarray]:
    return parts.treeReduce(lambda a, b: [x + y for x, y in zip(a, b, strict=True)])


def fit(blocks: RDD, tasks: list[Task], max_passes: int = 100, tol: float = 1e-9) -> list[np.ndarray]:
    """Per task the weights, intercept last, that minimise the sum of log-losses + ||w||^2 / (2C)."""
    n, total = _sum(blocks.map(lambda b: [len(b[0]), b[0].sum(0)]))
    mean = total / n
    spread = np.sqrt(_sum(blocks.map(lambda b: [((b[0] - mean)**2).sum(0)]))[0] / n)
    spread[spread <= 1e-12 * (1 + np.abs(mean))] = 1.0
    # In standard units the penalty differs by feature; the intercept has none.
    penalty = [np.append(1 / (t.params.get("C", 1.0) * spread**2), 0.0) for t in tasks]
    points = [np.zeros(len(mean) + 1) for _ in tasks]
    steps = [np.zeros(len(mean) + 1) for _ in tasks]
    losses, active = [np.inf] * len(tasks), list(range(len(tasks)))

    for _ in range(max_passes):
        tried = {k: points[k] + steps[k] for k in active}

        def derivatives(block: tuple, tried: dict = tried) -> list[np.ndarray]:
            x, churned, folds = block
            x = np.column_stack([(x - mean) / spread, np.ones(len(x))])
            out = []
            for k, v in tried.items():
                drawn = tasks[k].drawn(folds)
                u, y = x[drawn], churned[drawn]
                margin = u @ v
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                out += [np.logaddexp(0, np.where(y, -margin, margin)).sum(), u.T @ (p - y), (u * (p * (1 - p))[:, None]).T @ u]
            return out

        found, left = _sum(blocks.map(derivatives)), []
        for i, k in enumerate(active):
            v, (loss, gradient, curvature) = tried[k], found[3 * i:3 * i + 3]
            loss += (penalty[k] * v**2).sum() / 2
            if loss > losses[k] + 1e-9 * (1 + abs(loss)):  # too far
                steps[k] = steps[k] / 2
                left.append(k)
                continue
            gradient = gradient + penalty[k] * v
            step = -np.linalg.lstsq(curvature + np.diag(penalty[k]), gradient, rcond=None)[0]
            points[k], losses[k], steps[k] = v, loss, step
            if -gradient @ step > tol:
                left.append(k)
            else:
                points[k] = v + step
        active = left
        if not active:
            break
    return [np.append(v[:-1] / spread, v[-1] - (v[:-1] * mean / spread).sum()) for v in points]


def scores(blocks: RDD, tasks: list[Task], weights: list[np.ndarray]) -> RDD:
    """(task, churned, log-odds) of the rows each task holds out."""
    def score(block: tuple) -> list[tuple]:
        x, churned, folds = block
        held = [(k, ~t.drawn(folds)) for k, t in enumerate(tasks) if t.held is not None]
        return [(k, churned[h], x[h] @ weights[k][:-1] + weights[k][-1]) for k, h in held]
    return blocks.flatMap(score)


def to_model(spark: SparkSession, weights: np.ndarray) -> LogisticRegressionModel:
    p = len(weights) - 1
    data = spark.createDataFrame([(2, p, Vectors.dense(weights[-1:]), DenseMatrix(1, p, weights[:-1], True), False)],
                                 ["numClasses", "numFeatures", "interceptVector", "coefficientMatrix", "isMultinomial"])
    return spark_model(spark, LogisticRegressionModel, {}, {}, {"data": data.selectExpr(
        "int(numClasses) numClasses", "int(numFeatures) numFeatures", "interceptVector", "coefficientMatrix", "isMultinomial").coalesce(1)})
