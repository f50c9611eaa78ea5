"""When customers leave: after failed payments, and over the months of their tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.asof import latest_before
from churnlens.functions.columns import DEFAULT_AS_OF, as_date, count_if, dec_sum, ratio


def payment_failure_impact(transactions: DataFrame, labels: DataFrame, days: int = 30) -> DataFrame:
    """Per failure reason: payments that failed and never came in, and customers who churned soon after.

    A failure is recovered by a completed payment of the same customer within
    ``days``. Only the next one matters, and it is found as the latest on a line
    of days that runs backwards.
    """
    day = F.col("transaction_date")
    back = (-F.unix_date(day)).alias("_back")
    payments = transactions.filter(F.col("transaction_type") == "Payment")
    failures = payments.filter(F.col("status") == "Failed").groupBy("failure_reason", "customer_id", "transaction_date", back).agg(
        F.count(F.lit(1)).alias("_n"), dec_sum(F.coalesce("amount", F.lit(0))).alias("_amount"))
    paid = payments.filter(F.col("status") == "Completed").select("customer_id", "transaction_date", back).distinct()
    churned = labels.filter(F.col("is_churned"))
    rows = latest_before(failures, paid, "customer_id", "_back", "transaction_date", ["transaction_date"], "_next").join(
        churned.select("customer_id", "churn_date"), "customer_id", "left")

    def soon(date):
        return F.coalesce((date >= day) & (F.datediff(date, day) <= days), F.lit(False))

    recovered, left = soon(F.col("_next.transaction_date")), soon(F.col("churn_date"))
    counts = rows.groupBy("failure_reason").agg(
        F.sum("_n").alias("failed_payments"), F.sum(F.when(recovered, F.col("_n")).otherwise(0)).alias("recovered_payments"),
        dec_sum(F.col("_amount")).alias("failed_amount"),
        dec_sum(F.when(recovered, F.lit(0)).otherwise(F.col("_amount"))).alias("lost_amount"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(left, F.col("customer_id"))).alias("churned_customers"))
    every = churned.agg(F.count_distinct("customer_id").alias("_all"))
    return counts.crossJoin(F.broadcast(every)).withColumn("churn_share", ratio(F.col("churned_customers"), F.col("_all"))).drop("_all")


def churn_survival(customers: DataFrame, labels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per plan and month of tenure, the share of customers expected to stay beyond it (Kaplan-Meier).

    Customers who are still there count as at risk up to their present month and
    no further. Past the first aggregate, every table has a row per plan and month.
    """
    churned = F.col("is_churned")
    end = F.when(churned, F.col("churn_date")).otherwise(as_date(as_of))
    month = F.greatest(F.floor(F.datediff(end, "account_creation_date") / 30), F.lit(0)).cast("int")
    left = customers.join(labels.select("customer_id", "is_churned", "churn_date"), "customer_id").filter(end.isNotNull()).groupBy(
        "subscription_type", month.alias("tenure_month")).agg(F.count(F.lit(1)).alias("_n"), count_if(churned).alias("_churned"))
    months = left.groupBy("subscription_type").agg(F.max("tenure_month").alias("_last")).select(
        "subscription_type", F.explode(F.sequence(F.lit(0), "_last")).alias("tenure_month"))
    of_plan = Window.partitionBy("subscription_type").orderBy("tenure_month")
    counted = months.join(left, ["subscription_type", "tenure_month"], "left").select(
        "subscription_type", "tenure_month",
        F.sum(F.coalesce("_n", F.lit(0))).over(of_plan.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce("_churned", F.lit(0)).cast("bigint").alias("churned"))
    return counted.withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(
        of_plan.rowsBetween(Window.unboundedPreceding, 0)))
