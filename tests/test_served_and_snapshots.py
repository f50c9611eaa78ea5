"""Outcomes matched to predictions, and monthly snapshots, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from churnlens.functions.asof import latest_before
from churnlens.operators.snapshots import monthly_feature_snapshots
from churnlens.plans import store_jobs
from churnlens.sources.schemas import STORE_TABLES
from churnlens.sources.tables import read_table


def test_latest_event_equals_a_replay(spark):
    """One key holds half of all rows; times tie within and between both sides."""
    draw = random.Random(5)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=draw.randint(0, 40))
    key = lambda: draw.choice(["hot", "hot", "hot", "a", "b", "c"])
    events = [(key(), at(), f"r{i:03d}", i) for i in range(300)] + [(None, at(), "none", -1)]
    rows = [(i, key(), at()) for i in range(300)] + [(300, None, at()), (301, "unseen", at())]
    found = latest_before(spark.createDataFrame(rows, "n int, key string, time timestamp").repartition(5),
                          spark.createDataFrame(events, "key string, time timestamp, id string, value int").repartition(3),
                          "key", "time", "id", ["value"]).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [e for e in events if e[0] is not None and e[0] == r.key and e[1] <= r.time]
        expected = max(earlier, key=lambda e: (e[1], e[2]))[3] if earlier else None
        assert (r.matched.value if r.matched else None) == expected


def snapshots(spark, payments, tickets=()):
    d = dt.date
    people = spark.createDataFrame([("a", d(2022, 1, 31)), ("b", d(2022, 5, 1)), ("c", d(2021, 1, 1))],
                                   "customer_id string, account_creation_date date")
    labels = spark.createDataFrame([("a", False, None), ("c", True, d(2022, 3, 30))], "customer_id string, is_churned boolean, churn_date date")
    paid = spark.createDataFrame([(f"t{i}", *p) for i, p in enumerate(payments)],
                                 "transaction_id string, customer_id string, transaction_date date, amount int, status string, created_at timestamp_ntz")
    asked = spark.createDataFrame(list(tickets), "customer_id string, created_date date, issue_category string")
    return {(r.snapshot_date, r.customer_id): r for r in monthly_feature_snapshots(people, paid, asked, labels, last=d(2022, 6, 1)).collect()}


def test_snapshots_hold_only_what_was_known(spark):
    d, t = dt.date, dt.datetime
    payments = [("a", d(2022, 2, 1), 10, "Completed", None),                      # on a snapshot day: known a month later
                ("a", d(2022, 1, 31), 5, "Failed", t(2022, 3, 1, 0, 0)),          # recorded late
                ("a", d(2021, 6, 1), None, "Completed", t(2021, 6, 1, 8, 0)),
                ("c", d(2022, 1, 2), -3, "Completed", t(2022, 1, 2, 8, 0))]
    tickets = [("a", d(2022, 2, 28), "Cancellation"), ("a", d(2022, 3, 1), "cancellation")]
    found = snapshots(spark, payments, tickets)
    assert sorted(found) == sorted([(d(2022, m, 1), "a") for m in range(2, 7)] + [(d(2022, 6, 1), "b")] + [(d(2022, m, 1), "c") for m in (2, 3)])
    a = [found[d(2022, m, 1), "a"] for m in range(2, 7)]
    assert [r.total_transactions for r in a] == [1, 2, 3, 3, 3] and [float(r.total_amount) for r in a] == [0, 10, 15, 15, 15]
    assert [r.failed_transactions for r in a] == [0, 0, 1, 1, 1] and [r.transactions_last_30_days for r in a] == [0, 1, 0, 0, 0]
    assert [r.days_since_last_transaction for r in a] == [245, 28, 59, 89, 120]
    assert [(r.total_tickets, r.cancellation_tickets) for r in a] == [(0, 0), (1, 1), (2, 1), (2, 1), (2, 1)]
    c = [found[d(2022, m, 1), "c"] for m in (2, 3)]
    assert [(r.transactions_last_30_days, r.churns_next_30_days) for r in c] == [(1, False), (0, True)]
    assert found[d(2022, 6, 1), "b"].churns_next_30_days is None and a[0].churns_next_30_days is False
    later = [("a", d(2022, 5, 1), 99, "Failed", None), ("a", d(2022, 2, 2), 99, "Failed", t(2022, 5, 1, 0, 0))]
    again = snapshots(spark, payments + later, tickets + [("a", d(2022, 5, 1), "Cancellation")])
    assert all(again[k] == r for k, r in found.items() if k[0] <= d(2022, 5, 1))


def test_erasing_keeps_rejected_rows_out_of_the_store(spark, sf0001):
    first = [tuple(r) for r in store_jobs.refresh_retention_store(spark, sf0001).collect()]
    current = store_jobs.published_store(spark, sf0001)
    store_jobs.delete_customers(spark, sf0001).collect()
    after = store_jobs.published_store(spark, sf0001)
    assert after != current
    for name in STORE_TABLES:
        assert read_table(spark, after, name).exceptAll(read_table(spark, current, name)).count() == 0
    people = read_table(spark, after, "customers")
    assert people.filter(F.col("account_status") == "Closed").count() == 0
    for name in STORE_TABLES[1:]:
        assert read_table(spark, after, name).join(people, "customer_id", "left_anti").count() == 0
    assert [tuple(r) for r in store_jobs.refresh_retention_store(spark, sf0001).collect()] == first
