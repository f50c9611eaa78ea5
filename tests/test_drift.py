"""Feature drift against a plain computation, and labels corrected by feedback; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from churnlens.operators.drift import feature_drift
from churnlens.plans.model_jobs import corrected_labels


def plain_psi(reference: list, current: list, text: bool) -> float:
    r, c = ([v if text else round(v, 6) for v in side if v is not None] for side in (reference, current))
    if not text:
        cuts = [sorted(r)[math.ceil(len(r) * k / 10) - 1] for k in range(1, 10)]
        r, c = ([sum(cut < v for cut in cuts) for v in side] for side in (r, c))
    r, c, n, m = Counter(r), Counter(c), len(r), len(c)
    shares = [(max(c[b] / m, 1e-4), max(r[b] / n, 1e-4)) for b in {*r, *c}]
    return sum((x - y) * math.log(x / y) for x, y in shares)


def test_drift_equals_a_plain_computation(spark):
    draw = random.Random(4)
    sides = []
    for n, shift in ((207, 0), (90, 2)):
        sides.append([(draw.gauss(shift, 3), draw.choice([0.0, 0.0, 1.0]), draw.choice(["a", "b", None] + ["c"] * shift),
                       None if i % 7 == 0 else float(i % 4)) for i in range(n)])
    schema = "spread double, flag double, plan string, few double"
    reference, current = (spark.createDataFrame(s, schema) for s in sides)
    found = {r.feature: r for r in feature_drift(reference, current, ["spread", "flag", "few"], ["plan"]).collect()}
    assert len(found) == 4
    for i, name in enumerate(["spread", "flag", "plan", "few"]):
        before, now = ([row[i] for row in side] for side in sides)
        nulls = sum(v is None for v in now)
        assert found[name].current_values == 90 - nulls and found[name].null_share == pytest.approx(nulls / 90)
        assert found[name].psi == pytest.approx(plain_psi(before, now, name == "plan"))


def test_the_last_reported_outcome_replaces_the_label(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    feedback = spark.createDataFrame([("a", at(1), True), ("a", at(2), False), ("a", at(3), None), ("b", at(1), False), ("b", at(1), True),
                                      ("x", at(1), True)], "customer_id string, logged_at timestamp, actual_churn boolean")
    profile = spark.createDataFrame([("a", True), ("b", None), ("c", True), ("d", None)], "customer_id string, is_churned boolean")
    found = {r.customer_id: (r.original, r.is_churned) for r in corrected_labels(profile, feedback).collect()}
    assert found == {"a": (True, False), "b": (None, True), "c": (True, True), "d": (None, None)}
