"""Gradient-boosted trees, many ensembles at once.

The algorithm is that of Spark's ``GBTClassifier``: logistic loss, regression trees on at
most 32 bins of each feature, the first tree on the labels. Spark fits one ensemble at a
time with several jobs for every level of every tree; here a level of all ensembles is
one job. Tasks sum residuals by node and bin, the sums are shuffled by ensemble and node,
and only the chosen splits reach the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.blocks import Task, spark_model

BINS = 32
CHECKPOINT_ROUNDS = 25
# Tasks that add up the sums of a level. There are few sums, so starting more tasks costs more than it saves.
ADDING_TASKS = 4


def bin_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Per feature up to 31 thresholds between its quantile bins, the lowest value alone among them."""
    values = rows.select(vector_to_array("features").alias("v")).select(*[F.col("v")[i].alias(str(i)) for i in range(width)])
    shares = [0.0, *(np.arange(1, BINS - 1) / (BINS - 1)).tolist()]
    found = values.agg(*[F.percentile_approx(f"`{i}`", shares, 10_000).alias(str(i)) for i in range(width)]).first()
    return [np.unique(np.array(found[str(i)], float)) for i in range(width)]


class Tree:
    """A binary tree in arrays: the children of node i are 2i and 2i + 1, the root is 1."""

    def __init__(self, depth: int):
        size = 2 << depth
        self.feature = np.full(size, -1)
        self.cut = np.zeros(size, np.int64)
        self.gain, self.count, self.total = np.zeros(size), np.zeros(size), np.zeros(size)

    def split(self, node: int, best: tuple) -> None:
        self.feature[node], self.cut[node], self.gain[node], counts, totals = best
        self.count[node], self.total[node] = sum(counts), sum(totals)
        if self.feature[node] >= 0:
            self.count[2 * node:2 * node + 2], self.total[2 * node:2 * node + 2] = counts, totals

    def nodes(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node every row is in after some levels; ``bins`` has a line for each feature."""
        node, rows = np.ones(bins.shape[1], np.int64), np.arange(bins.shape[1])
        for _ in range(levels):
            feature = self.feature[node]
            node = np.where(feature < 0, node, 2 * node + (bins[feature, rows] > self.cut[node]))
        return node

    @property
    def value(self) -> np.ndarray:
        return self.total / np.maximum(self.count, 1)


def best_split(sums: np.ndarray, least: int) -> tuple:
    """(feature, cut, gain, counts, totals) from counts and residuals by feature and bin; feature -1 for a leaf."""
    count, total = sums.cumsum(2)
    all_n, all_sum = count[0, -1], total[0, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((count >= least) & (all_n - count >= least),
                        total**2 / count + (all_sum - total)**2 / (all_n - count) - all_sum**2 / all_n, 0.0) / max(all_n, 1)
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    n, s = count[feature, cut], total[feature, cut]
    if gain[feature, cut] <= 1e-12:
        return -1, 0, 0.0, (all_n, 0.0), (all_sum, 0.0)
    return int(feature), int(cut), float(gain[feature, cut]), (n, all_n - n), (s, all_sum - s)


def _residual(churned: np.ndarray, margin: np.ndarray, first: bool) -> np.ndarray:
    sign = np.where(churned, 1.0, -1.0)
    return sign if first else 4 * sign / (1 + np.exp(np.clip(2 * sign * margin, -700, 700)))


def fit(blocks: RDD, tasks: list[Task], edges: list[np.ndarray], seed: int = 42) -> tuple[list[list[Tree]], RDD]:
    """The trees of every task, and the rows as (bins, churned, folds, margins by task, block seed)."""
    rounds = [t.params.get("maxIter", 100) for t in tasks]
    depths = [t.params.get("maxDepth", 3) for t in tasks]
    rates = [t.params.get("stepSize", 0.1) for t in tasks]
    used = np.arange(BINS) <= np.array([len(e) for e in edges])[:, None]  # a yes-or-no feature has two bins, not 32

    def start(index: int, part) -> list[tuple]:
        return [(np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]).astype(np.uint8), churned, folds,
                 np.zeros((len(tasks), len(x))), (index, i)) for i, (x, churned, folds) in enumerate(part)]

    def keep(state: RDD) -> RDD:
        return state.persist(StorageLevel.MEMORY_AND_DISK)

    state, before = keep(blocks.mapPartitionsWithIndex(start)), None
    ensembles: list[list[Tree]] = [[] for _ in tasks]
    for turn in range(max(rounds)):
        grown = {k: Tree(depths[k]) for k in range(len(tasks)) if turn < rounds[k]}
        open_nodes = {k: [1] for k in grown}
        for level in range(max(depths[k] for k in grown)):
            wanted = {k: nodes for k, nodes in open_nodes.items() if nodes and level < depths[k]}
            if not wanted:
                break

            def sums(block: tuple, level: int = level, wanted: dict = wanted, grown: dict = grown, turn: int = turn) -> list[tuple]:
                bins, churned, folds, margins, place = block
                out = []
                for k, nodes in wanted.items():
                    drawn = tasks[k].drawn(folds)
                    share = tasks[k].params.get("subsamplingRate", 1.0)
                    if share < 1:
                        drawn &= np.random.default_rng([seed, turn, *place]).random(len(drawn)) < share
                    slot = np.full(2 << depths[k], -1)
                    slot[nodes] = np.arange(len(nodes))
                    at = slot[grown[k].nodes(bins, level)]
                    drawn = np.flatnonzero(drawn & (at >= 0))
                    cell, size = at[drawn] * BINS, len(nodes) * BINS
                    residual = _residual(churned[drawn], margins[k, drawn], turn == 0)
                    found = np.empty((2, len(bins), size))
                    for j, line in enumerate(bins[:, drawn]):
                        here = cell + line
                        found[0, j] = np.bincount(here, minlength=size)
                        found[1, j] = np.bincount(here, residual, size)
                    out += [((k, node), found[:, :, i * BINS:(i + 1) * BINS][:, used]) for i, node in enumerate(nodes)]
                return out

            def choose(item: tuple) -> tuple:
                full = np.zeros((2, *used.shape))
                full[:, used] = item[1]
                return item[0], best_split(full, tasks[item[0][0]].params.get("minInstancesPerNode", 1))

            found = state.flatMap(sums).reduceByKey(np.add, min(ADDING_TASKS, state.getNumPartitions())).map(choose).collect()
            open_nodes = {k: [] for k in grown}
            for (k, node), best in sorted(found, key=lambda f: f[0]):
                grown[k].split(node, best)
                if best[0] >= 0:
                    open_nodes[k] += [2 * node, 2 * node + 1]
            if before is not None:
                before.unpersist()
                before = None
        for k, tree in grown.items():
            ensembles[k].append(tree)

        def advance(block: tuple, grown: dict = grown, turn: int = turn) -> tuple:
            bins, churned, folds, margins, place = block
            margins = margins.copy()
            for k, tree in grown.items():
                margins[k] += (rates[k] if turn else 1.0) * tree.value[tree.nodes(bins, depths[k])]
            return bins, churned, folds, margins, place

        before, state = state, keep(state.map(advance))
        if turn % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            state.checkpoint()
    return ensembles, state


def scores(state: RDD, tasks: list[Task]) -> RDD:
    """(task, churned, margin) of the rows each task holds out."""
    def score(block: tuple) -> list[tuple]:
        _, churned, folds, margins, _ = block
        held = [(k, ~t.drawn(folds)) for k, t in enumerate(tasks) if t.held is not None]
        return [(k, churned[h], margins[k, h]) for k, h in held]
    return state.flatMap(score)


NODE = ("treeID int, nodeData struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,"
        "leftChild:int,rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>")


def to_model(spark: SparkSession, trees: list[Tree], params: dict, edges: list[np.ndarray]) -> GBTClassificationModel:
    """The ensemble as Spark's model; nodes are numbered in preorder, and their impurity is left 0."""
    rows = []
    for t, tree in enumerate(trees):
        value, ids, stack = tree.value, {}, [1]
        while stack:
            node = stack.pop()
            ids[node] = len(ids)
            if tree.feature[node] >= 0:
                stack += [2 * node + 1, 2 * node]
        for node, i in ids.items():
            f = int(tree.feature[node])
            n = float(tree.count[node])
            below = (ids[2 * node], ids[2 * node + 1], (f, [float(edges[f][tree.cut[node]])], -1)) if f >= 0 else (-1, -1, (-1, [], -1))
            rows.append((t, (i, float(value[node]), 0.0, [n, float(tree.total[node]), 0.0], int(n),
                             float(tree.gain[node]) if f >= 0 else -1.0, *below)))
    of_tree = {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "timestamp": 0, "sparkVersion": spark.version,
               "paramMap": {"maxDepth": params.get("maxDepth", 3)}, "defaultParamMap": {"impurity": "variance"}}
    about = [(t, json.dumps({**of_tree, "uid": f"dtr_{t}"}), params.get("stepSize", 0.1) if t else 1.0) for t in range(len(trees))]
    given = {"impurity": "variance"} | {k: params[k] for k in ("maxIter", "maxDepth", "stepSize", "subsamplingRate", "minInstancesPerNode") if k in params}
    return spark_model(spark, GBTClassificationModel, given, {"numFeatures": len(edges), "numTrees": len(trees)},
                       {"data": spark.createDataFrame(rows, NODE).coalesce(1), "treesMetadata": spark.createDataFrame(about, "_1 int, _2 string, _3 double").coalesce(1)})
