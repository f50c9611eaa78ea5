"""Customer features as they were known at the start of every month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import as_date, flag

FIRST, LAST = dt.date(2022, 2, 1), dt.date(2023, 12, 1)


def next_month(time: Column) -> Column:
    """The first of the month that comes after a date or time."""
    return F.add_months(F.trunc(time, "MM"), 1)


def monthly_changes(transactions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per customer and month: what became known since the month before, and the payments of the last 30 days.

    A transaction is known from the month after both its date and the time it was
    recorded, so one recorded late never reaches back into an earlier month.
    """
    date = F.col("transaction_date")
    known = F.greatest(next_month(date), next_month(F.col("created_at")))  # a null time doesn't count
    event = lambda month, n, amount, failed, recent, last: F.struct(
        month.alias("snapshot_date"), n.alias("_n"), amount.alias("_amount"), failed.alias("_failed"),
        recent.alias("_recent"), last.alias("_last"))
    none = F.lit(0).cast("bigint")
    money = F.coalesce("amount", F.lit(0)).cast("decimal(20,2)")
    once = event(known, F.lit(1).cast("bigint"), money, flag(F.col("status") == "Failed").cast("bigint"), none, date)
    # The 30 days before a snapshot begin at most one month earlier than the month before it.
    near = [F.when((month >= known) & (F.datediff(month, date) <= 30),
                   event(month, none, F.lit(0).cast("decimal(20,2)"), none, F.lit(1).cast("bigint"), F.lit(None).cast("date")))
            for month in (next_month(date), F.add_months(next_month(date), 1))]
    paid = transactions.select("customer_id", F.inline(F.array_compact(F.array(once, *near)))).groupBy(
        "customer_id", "snapshot_date").agg(
        F.sum("_n").alias("_n"), F.sum("_amount").cast("decimal(20,2)").alias("_amount"), F.sum("_failed").alias("_failed"),
        F.sum("_recent").alias("_recent"), F.max("_last").alias("_last"))
    asked = tickets.groupBy("customer_id", next_month(F.col("created_date")).alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("_tickets"), F.sum(flag(F.col("issue_category") == "Cancellation")).alias("_cancel"))
    return paid.join(asked, ["customer_id", "snapshot_date"], "full")


def monthly_feature_snapshots(customers: DataFrame, transactions: DataFrame, tickets: DataFrame, labels: DataFrame,
                              first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """One row per month and customer of that time, with churn in the 30 days that follow.

    Every history is read once: changes per month, then running sums over a
    customer's months. ``tickets`` holds each ticket as it was first recorded.
    """
    s = F.col("snapshot_date")
    # What was known before the first snapshot counts there.
    changes = monthly_changes(transactions, tickets).filter(s <= as_date(last)).withColumn(
        "_recent", F.when(s >= as_date(first), F.col("_recent"))).withColumn("snapshot_date", F.greatest(s, as_date(first)))
    changes = changes.groupBy("customer_id", "snapshot_date").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_amount", "_failed", "_recent", "_tickets", "_cancel")], F.max("_last").alias("_last"))
    people = customers.select("customer_id", "account_creation_date").join(
        labels.select("customer_id", "is_churned", "churn_date"), "customer_id", "left")
    months = people.withColumn("snapshot_date", F.explode(F.sequence(as_date(first), as_date(last), F.expr("INTERVAL 1 MONTH"))))
    so_far = Window.partitionBy("customer_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    churn = F.col("churn_date")
    return months.join(changes, ["customer_id", "snapshot_date"], "left").select(
        "snapshot_date", "customer_id", F.datediff(s, "account_creation_date").alias("account_age_days"),
        total("_n").cast("bigint").alias("total_transactions"), total("_amount").cast("decimal(20,2)").alias("total_amount"),
        total("_failed").cast("bigint").alias("failed_transactions"),
        F.coalesce("_recent", F.lit(0)).cast("bigint").alias("transactions_last_30_days"),
        F.datediff(s, F.max("_last").over(so_far)).alias("days_since_last_transaction"),
        total("_tickets").cast("bigint").alias("total_tickets"), total("_cancel").cast("bigint").alias("cancellation_tickets"),
        F.when(~F.col("is_churned"), F.lit(False)).otherwise((churn >= s) & (F.datediff(churn, s) < 30)).alias("churns_next_30_days"),
        "account_creation_date", "churn_date").filter(
        (F.col("account_creation_date") < s) & (churn.isNull() | (churn >= s))).drop("account_creation_date", "churn_date")
