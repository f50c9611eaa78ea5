"""Random forests, the trees of many fits at once.

The algorithm is that of Spark's ``RandomForestClassifier``: Gini splits on at most 32 bins
of a few features drawn for each node, rows drawn with replacement, leaves merged where
both predict the same class. Spark gathers bins for every node in pass after pass, which
takes long for trees without a depth limit. Here only nodes too large for a task are split
that way. The rows of all others are shuffled by tree and node, and tasks finish the trees.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from churnlens.plans.blocks import MOST_VALUES, Task, spark_model
from churnlens.plans.boosting import BINS, NODE, Tree, best_split

MOST_LEVELS = 12


def n_trees(task: Task) -> int:
    return task.params.get("numTrees", 100)


def _weights(tree: int, drawn: np.ndarray, place: tuple, seed: int) -> np.ndarray:
    """How often the tree draws each row of a block; at least one is drawn."""
    weights = np.random.default_rng([seed, tree, *place, 1]).poisson(1.0, len(drawn)) * drawn
    return (weights if weights.any() else drawn * 1).astype(np.uint8)


def grow(bins: np.ndarray, churned: np.ndarray, weights: np.ndarray, root: int, depth: int, least: int,
         draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The nodes below ``root`` and the leaf every row falls into, rows of weight 0 included.

    A node's columns are its number, feature (-1 for a leaf), cut, gain, rows and churned
    rows. The children of node i are 2i and 2i + 1 and stand side by side.
    """
    width = bins.shape[1]
    taken = int(np.ceil(np.sqrt(width)))
    w = weights.astype(float)
    y = w * churned
    levels = [np.array([[root], [-1], [0], [0], [w.sum()], [y.sum()]], float)]
    starts, left, at = [0], [], np.zeros(len(bins), np.int64)
    for level in range(depth + 1):
        nodes = levels[-1]
        left.append(np.full(nodes.shape[1], -1))
        n, s = nodes[4:]
        open_nodes = np.flatnonzero((s > 0) & (s < n) & (n >= 2 * least)) if level < depth else []
        if not len(open_nodes):
            break
        slot = np.full(nodes.shape[1], -1)
        slot[open_nodes] = np.arange(len(open_nodes))
        here = np.flatnonzero(at >= starts[-1])
        here = here[slot[at[here] - starts[-1]] >= 0]
        node = slot[at[here] - starts[-1]]
        n, s = n[open_nodes], s[open_nodes]
        chosen = draw.random((len(open_nodes), width)).argpartition(taken - 1, 1)[:, :taken]
        best = np.zeros((5, len(open_nodes)))  # gain, feature, cut, rows and churned rows to the left
        every, size = np.arange(len(open_nodes)), len(open_nodes) * BINS
        for feature in chosen.T:
            cell = node * BINS + bins[here, feature[node]]
            count = np.bincount(cell, w[here], size).reshape(-1, BINS).cumsum(1)
            total = np.bincount(cell, y[here], size).reshape(-1, BINS).cumsum(1)
            rest = n[:, None] - count
            gain = np.where((count >= least) & (rest >= least),
                            total**2 / np.maximum(count, 1) + (s[:, None] - total)**2 / np.maximum(rest, 1), 0.0)
            cut = gain.argmax(1)
            found = np.stack([(gain[every, cut] - s**2 / n) / n, feature, cut, count[every, cut], total[every, cut]])
            best = np.where(found[0] > best[0], found, best)
        split = np.flatnonzero(best[0] > 1e-12)
        if not len(split):
            break
        gain, feature, cut, n_left, s_left = best[:, split]
        parents = open_nodes[split]
        nodes[1:4, parents] = feature, cut, gain
        below = np.zeros((6, 2 * len(split)))
        below[0, ::2], below[0, 1::2] = 2 * nodes[0, parents], 2 * nodes[0, parents] + 1
        below[1] = -1
        below[4, ::2], below[4, 1::2] = n_left, n[split] - n_left
        below[5, ::2], below[5, 1::2] = s_left, s[split] - s_left
        starts.append(starts[-1] + nodes.shape[1])
        left[-1][parents] = starts[-1] + 2 * np.arange(len(split))
        levels.append(below)
        # Rows of split nodes go on to a child.
        child = np.full(len(open_nodes), -1)
        child[split] = left[-1][parents]
        moved = child[node] >= 0
        here, node = here[moved], node[moved]
        at[here] = child[node] + (bins[here, best[1].astype(int)[node]] > best[2][node])
    return _merged(np.concatenate(levels, 1), np.concatenate(left), starts, at)


def _merged(nodes: np.ndarray, left: np.ndarray, starts: list[int], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree without splits whose two leaves predict the same class."""
    churn, children = nodes[5] * 2 > nodes[4], left.copy()
    bounds = [np.arange(a, b) for a, b in zip(starts, [*starts[1:], nodes.shape[1]], strict=True)]
    for level in reversed(bounds):
        inner = level[left[level] >= 0]
        a, b = left[inner], left[inner] + 1
        left[inner[(left[a] < 0) & (left[b] < 0) & (churn[a] == churn[b])]] = -1
    nodes[1, left < 0] = -1
    kept, leaf = np.ones(len(left), bool), np.arange(len(left))
    for level in bounds:
        inner = level[children[level] >= 0]
        for child in (children[inner], children[inner] + 1):
            # A dropped node's rows belong to its nearest ancestor that was kept.
            kept[child] = kept[inner] & (left[inner] >= 0)
            leaf[child] = np.where(kept[child], child, leaf[inner])
    place = np.cumsum(kept) - 1
    return nodes[:, kept], place[leaf[at]]


def _top_levels(state: RDD, tasks: list[Task], rows: int, width: int, seed: int) -> dict[tuple[int, int], Tree]:
    """Per fit and tree the splits of those nodes that hold more rows than a task should."""
    most, taken = MOST_VALUES // width, int(np.ceil(np.sqrt(width)))
    tops = {(k, t): Tree(0) for k, task in enumerate(tasks) for t in range(n_trees(task))}
    open_nodes = dict.fromkeys(tops, [1]) if rows > most else {}
    for level in range(MOST_LEVELS):
        open_nodes = {key: nodes for key, nodes in open_nodes.items() if nodes and level < tasks[key[0]].params.get("maxDepth", 10)}
        if not open_nodes:
            break

        def features(tree: int, node: int) -> np.ndarray:
            return np.random.default_rng([seed, tree, node]).permutation(width)[:taken]

        def sums(block: tuple, level: int = level, open_nodes: dict = open_nodes) -> Iterator[tuple]:
            bins, churned, folds, place = block
            for (k, t), nodes in open_nodes.items():
                weights = _weights(t, tasks[k].drawn(folds), place, seed)
                at = tops[k, t].nodes(bins.T, level)
                for node in nodes:
                    here = np.flatnonzero((at == node) & (weights > 0))
                    cell = (bins[here][:, features(t, node)] + np.arange(taken) * BINS).ravel()
                    w = np.repeat(weights[here].astype(float), taken)
                    found = [np.bincount(cell, v, taken * BINS) for v in (w, w * np.repeat(churned[here], taken))]
                    yield (k, t, node), np.array(found).reshape(2, taken, BINS)

        def choose(item: tuple) -> tuple:
            (k, t, node), found = item
            best = best_split(found, tasks[k].params.get("minInstancesPerNode", 1))
            return item[0], (int(features(t, node)[best[0]]) if best[0] >= 0 else -1, *best[1:])

        chosen = state.flatMap(sums).reduceByKey(np.add, state.getNumPartitions()).map(choose).collect()
        open_nodes = {key: [] for key in open_nodes}
        for key in open_nodes:
            wider = Tree(level + 1)
            for name, values in vars(tops[key]).items():
                getattr(wider, name)[:len(values)] = values
            tops[key] = wider
        for (k, t, node), best in sorted(chosen, key=lambda c: c[0]):
            tops[k, t].split(node, best)
            if best[0] >= 0:
                open_nodes[k, t] += [2 * node + i for i in (0, 1) if best[3][i] > most]
    return tops


def fit(blocks: RDD, tasks: list[Task], edges: list[np.ndarray], seed: int = 42) -> tuple[dict, RDD]:
    """The first splits of every tree, and per fit, tree and node what ``grow`` found below it.

    With the latter comes, by block, the churn share of the leaf of each row held out.
    """
    def start(index: int, part: Iterator[tuple]) -> Iterator[tuple]:
        for i, (x, churned, folds) in enumerate(part):
            yield np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], 1).astype(np.uint8), churned, folds, (index, i)

    state = blocks.mapPartitionsWithIndex(start).persist(StorageLevel.MEMORY_AND_DISK)
    rows, width = state.map(lambda b: len(b[1])).sum(), len(edges)
    tops = _top_levels(state, tasks, rows, width, seed)

    def deal(block: tuple) -> Iterator[tuple]:
        bins, churned, folds, place = block
        for (k, t), top in tops.items():
            drawn = tasks[k].drawn(folds)
            if drawn.any():
                weights = _weights(t, drawn, place, seed)
            else:
                weights = np.zeros(len(drawn), np.uint8)
            here = np.flatnonzero((weights > 0) | ~drawn)
            at = top.nodes(bins[here].T, len(top.feature).bit_length() - 2)
            for node in np.unique(at).tolist():
                rows = here[at == node]
                yield (k, t, node, place), (rows.astype(np.int32), bins[rows], churned[rows], weights[rows], drawn[rows])

    def finish(part: Iterator[tuple]) -> Iterator[tuple]:
        for (k, t, node), found in groupby(part, key=lambda item: item[0][:3]):
            places, dealt = zip(*((key[3], value) for key, value in found), strict=True)
            _, bins, churned, weights, drawn = (np.concatenate(v) for v in zip(*dealt, strict=True))
            p = tasks[k].params
            nodes, at = grow(bins, churned, weights, node, p.get("maxDepth", 10) - (node.bit_length() - 1),
                             p.get("minInstancesPerNode", 1), np.random.default_rng([seed, t, node]))
            share = (nodes[5] / np.maximum(nodes[4], 1))[at]
            ends = np.cumsum([len(d[0]) for d in dealt])[:-1]
            yield (k, t), nodes if tasks[k].held is None else None, [
                (place, d[0][~d[4]], d[2][~d[4]], s[~d[4]]) for place, d, s in zip(places, dealt, np.split(share, ends), strict=True) if not d[4].all()], (
                    (node, *nodes[4:, 0].tolist()) if node > 1 and nodes.shape[1] == 1 else None)

    cores = state.context.defaultParallelism
    parts = max(4 * cores, rows * width * len(tops) // (8 * MOST_VALUES))
    grown = (state.flatMap(deal).repartitionAndSortWithinPartitions(min(parts, len(tops)), lambda key: hash(key[:3]))
             .mapPartitions(finish).persist(StorageLevel.MEMORY_AND_DISK))
    grown.count()
    state.unpersist()
    return tops, grown


def _merged_shares(tops: dict, grown: RDD) -> dict[tuple[int, int, int], float]:
    """Churn shares of leaves right below the first splits, where these splits are merged away."""
    leaves: dict[tuple[int, int], dict[int, tuple[float, float]]] = {}
    for key, (node, n, s) in grown.filter(lambda g: g[3] is not None).map(lambda g: (g[0], g[3])).collect():
        leaves.setdefault(key, {})[node] = n, s
    out = {}
    for key, found in leaves.items():
        known = dict(found)
        for node in np.flatnonzero(tops[key].feature >= 0)[::-1].tolist():
            a, b = known.get(2 * node), known.get(2 * node + 1)
            if a and b and (2 * a[1] > a[0]) == (2 * b[1] > b[0]):
                known[node] = a[0] + b[0], a[1] + b[1]
        for node in found:
            top = node
            while top // 2 in known:
                top //= 2
            if top != node:
                out[*key, node] = known[top][1] / known[top][0]
    return out


def scores(tops: dict, grown: RDD) -> RDD:
    """(task, churned, mean churn share of the trees) of the rows each task holds out."""
    merged = _merged_shares(tops, grown)

    def of_blocks(item: tuple) -> Iterator[tuple]:
        (k, t), _, held, leaf = item
        share = merged.get((k, t, leaf[0])) if leaf else None
        for place, rows, churned, own in held:
            yield (k, place), (rows, churned, own if share is None else np.full(len(rows), share))

    def mean(item: tuple) -> tuple:
        rows, churned, share = (np.concatenate(v) for v in zip(*item[1], strict=True))
        times = np.bincount(rows)
        held = times > 0
        return item[0][0], np.bincount(rows, churned)[held] > 0, np.bincount(rows, share)[held] / times[held]
    return grown.flatMap(of_blocks).groupByKey().map(mean)


def to_model(spark: SparkSession, tops: dict, grown: RDD, k: int, params: dict, edges: list[np.ndarray]) -> RandomForestClassificationModel:
    """The forest of fit ``k`` as Spark's model."""
    first = {}
    for (fit_, t), top in tops.items():
        if fit_ == k:
            inner = np.flatnonzero(top.feature >= 0)
            first[t] = np.stack([inner, top.feature[inner], top.cut[inner], top.gain[inner], top.count[inner], top.total[inner]]).astype(float)

    def rows(item: tuple) -> Iterator[tuple]:
        t, parts = item
        nodes = np.concatenate([first[t], *parts], 1)
        nodes = nodes[:, nodes[0].argsort()]
        if first[t].shape[1]:
            level = np.frexp(nodes[0])[1]
            left = np.where(nodes[1] >= 0, np.searchsorted(nodes[0], 2 * nodes[0]), -1)
            nodes, _ = _merged(nodes, left, np.flatnonzero(np.diff(level, prepend=0)).tolist(), np.zeros(1, np.int64))
        left = np.searchsorted(nodes[0], 2 * nodes[0])
        for i, (below, (_, f, cut, gain, n, s)) in enumerate(zip(left.tolist(), nodes.T.tolist(), strict=True)):
            f = int(f)
            rest = (2 * gain, below, below + 1, (f, [float(edges[f][int(cut)])], -1)) if f >= 0 else (-1.0, -1, -1, (-1, [], -1))
            yield t, (i, float(2 * s > n), 2 * s / n * (1 - s / n), [n - s, s], int(n), *rest)

    nodes = grown.filter(lambda g: g[0][0] == k).map(lambda g: (g[0][1], g[1])).groupByKey().flatMap(rows)
    of_tree = {"class": "org.apache.spark.ml.classification.DecisionTreeClassificationModel", "timestamp": 0, "sparkVersion": spark.version,
               "paramMap": {"maxDepth": params.get("maxDepth", 10)}, "defaultParamMap": {"impurity": "gini"}}
    about = [(t, json.dumps({**of_tree, "uid": f"dtc_{t}"}), 1.0) for t in first]
    given = {"impurity": "gini", "featureSubsetStrategy": "sqrt"} | {
        name: params[name] for name in ("numTrees", "maxDepth", "minInstancesPerNode") if name in params}
    return spark_model(spark, RandomForestClassificationModel, given, {"numFeatures": len(edges), "numClasses": 2, "numTrees": len(first)},
                       {"data": spark.createDataFrame(nodes, NODE, verifySchema=False),
                        "treesMetadata": spark.createDataFrame(about, "_1 int, _2 string, _3 double").coalesce(1)})
