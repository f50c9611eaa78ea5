"""Properties of the operators that no single SQL statement pins down."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import global_ntile, running_totals
from churnlens.operators.features import rolling_avg_amount
from churnlens.operators.prep import stratified_folds, stratified_split


def _skewed_rows(spark, n=600, seed=7):
    """A hot key with a third of the rows, tied values and a few singletons (made up for the test)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"K{rng.randint(0, 40):03d}"
        rows.append((f"T{i:05d}", key, dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 20)),
                     None if i % 17 == 0 else float(rng.randint(-50, 500)), rng.randint(0, 6)))
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, "
                                       "transaction_date date, amount double, v int")


def test_running_totals_match_a_single_window(spark):
    df = _skewed_rows(spark)
    got = running_totals(df, ["customer_id", "transaction_date", "transaction_id"],
                         sums={"cum": F.col("v")}, partitions=5, total="n").select(
        "transaction_id", "_pos", "cum", "n")
    w = Window.orderBy("customer_id", "transaction_date", "transaction_id")
    want = df.select("transaction_id", (F.row_number().over(w) - 1).alias("_pos"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_ntile_matches_sql_ntile(spark):
    df = _skewed_rows(spark).select("transaction_id", "v")
    for tiles in (5, 7):
        got = global_ntile(df, [F.col("v").desc(), F.col("transaction_id")], tiles, "t", partitions=4)
        want = df.select("transaction_id", "v", F.ntile(tiles).over(
            Window.orderBy(F.col("v").desc(), "transaction_id")).alias("t"))
        assert sorted(got.select("transaction_id", "t").collect()) == \
            sorted(want.select("transaction_id", "t").collect())


def test_rolling_average_splits_a_hot_customer_into_blocks(spark):
    df = _skewed_rows(spark).withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    got = rolling_avg_amount(df, preceding=30, block_rows=40)
    w = (Window.partitionBy("customer_id").orderBy("transaction_date", "transaction_id")
               .rowsBetween(-30, 0))
    want = df.select("transaction_id", F.avg(F.col("amount").cast("double")).over(w).alias("r"))
    g = {r[0]: r[1] for r in got.select("transaction_id", "rolling_avg_amount").collect()}
    for tid, r in want.collect():
        assert (g[tid] is None and r is None) or math.isclose(g[tid], r, rel_tol=1e-9, abs_tol=1e-9)
    assert len(g) == df.count()


def test_stratified_split_is_exact_and_partition_independent(spark):
    rows = [(f"C{i:04d}", i % 4 == 0) for i in range(333)]
    df = spark.createDataFrame(rows, "customer_id string, is_churned boolean")
    a = stratified_split(df).select("customer_id", "split")
    b = stratified_split(df.repartition(7)).select("customer_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r[0], r[1]): r[2] for r in
              stratified_split(df).groupBy("is_churned", "split").count().collect()}
    for label in (True, False):
        n = sum(1 for _, c in rows if c == label)
        assert counts[(label, "test")] == math.ceil(0.2 * n)
    other = stratified_split(df, seed=7).select("customer_id", "split")
    assert sorted(other.collect()) != sorted(a.collect())


def test_folds_are_stratified_and_balanced(spark):
    rows = [(f"C{i:04d}", i % 3 == 0) for i in range(101)]
    df = spark.createDataFrame(rows, "customer_id string, is_churned boolean")
    folds = stratified_folds(df, 5).groupBy("is_churned", "fold").count().collect()
    for label in (True, False):
        sizes = [r["count"] for r in folds if r["is_churned"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def _brute_shapley(x, leaves, p):
    """Exact Shapley values of the path-dependent value function by enumeration."""
    def value(subset):
        total = 0.0
        for leaf in leaves:
            v = leaf.value
            for j, f in enumerate(leaf.features):
                if f in subset:
                    v *= float(leaf.lower[j] < x[f] <= leaf.upper[j])
                else:
                    v *= leaf.cover[j]
            total += v
        return total

    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi
