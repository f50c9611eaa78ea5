"""Exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.functions.quantiles import column_quantiles, exact_quantiles

QUANTILES = [0.0, 0.25, 0.5, 0.95, 1.0]


def test_groups_with_ties_even_sizes_and_nulls(spark):
    groups = {"tied": [2.0] * 7 + [5.0] * 3, "even": [4.0, 1.0, 3.0, 2.0], "one": [-1.5],
              None: [0.1 * i for i in range(101)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("empty", None)]
    out = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", QUANTILES, "q").collect()
    assert {r["g"] for r in out} == set(groups)
    for r in out:
        assert r["q"] == pytest.approx(np.quantile(groups[r["g"]], QUANTILES).tolist(), abs=1e-12)


def test_columns_and_a_column_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, None), (None, None), (9, None)], "a int, b double")
    assert column_quantiles(df, ["a", "b"], [0.5]) == {"a": [2.0], "b": None}
