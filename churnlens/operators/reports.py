"""Segments, trends and the numbers behind the churn reports.

Inputs are resolved tables as in ``churnlens.operators.features``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import (DEFAULT_AS_OF, count_if, days_since, dec_sum,
                                         pearson, ratio)
from churnlens.functions.quantiles import column_quantiles
from churnlens.operators import features as feat

AsOf = dt.date | str


def dataset_summary(customers_raw: DataFrame, transactions_raw: DataFrame,
                    tickets_raw: DataFrame, labels_raw: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """One row: distinct entity counts, churners, churn rate, mean and max charges.

    Each table contributes a one-row aggregate with its own columns set and
    the others null; one aggregate over their union folds them into a row.
    """
    cols = {"customers": "bigint", "transactions": "bigint", "tickets": "bigint",
            "labels": "bigint", "churned": "bigint", "_charge_sum": "decimal(20,2)",
            "_charge_n": "bigint", "max_total_charges": "decimal(10,2)"}

    def part(df: DataFrame, **aggs) -> DataFrame:
        row = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
        return row.select(*[(F.col(c) if c in aggs else F.lit(None)).cast(t).alias(c)
                            for c, t in cols.items()])

    parts = [
        part(customers_raw, customers=F.count_distinct("customer_id")),
        part(transactions_raw, transactions=F.count_distinct("transaction_id")),
        part(tickets_raw, tickets=F.count_distinct("ticket_id")),
        part(labels_raw, labels=F.count_distinct("customer_id"),
             churned=F.count_distinct(F.when(F.col("is_churned"), F.col("customer_id")))),
        part(customers, _charge_sum=F.sum("monthly_charges"), _charge_n=F.count("monthly_charges"),
             max_total_charges=F.max("total_charges")),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    row = allp.agg(*[F.max(c).alias(c) for c in cols])
    return row.select("customers", "transactions", "tickets", "labels", "churned",
                      ratio(F.col("churned"), F.col("labels")).alias("churn_rate"),
                      F.try_divide(F.col("_charge_sum").cast("double"),
                                   F.col("_charge_n").cast("double")).alias("avg_monthly_charges"),
                      "max_total_charges")


SEGMENT_COLUMNS = ["customer_id", "recency_score", "frequency_score", "monetary_score",
                   "risk_score", "segment", "risk_level"]


def customer_segments(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                      as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Fixed-threshold R, F, M and risk scores mapped to seven segments and four levels."""
    tr = transactions.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("_freq"),
        F.sum(F.when((F.col("transaction_type") == "Payment") & (F.col("status") == "Completed"),
                     F.col("amount"))).alias("_money"),
        count_if(F.col("status") == "Failed").alias("_failed"))
    tk = tickets.groupBy("customer_id").agg(
        count_if(F.col("issue_category") == "Cancellation").alias("_cancel"),
        count_if(F.col("issue_category") == "Billing").alias("_billing"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("_sat"))
    j = (customers.select("customer_id").join(tr, "customer_id", "left")
                  .join(tk, "customer_id", "left"))
    days = F.coalesce(days_since(as_of, "_last"), F.lit(999))
    freq = F.coalesce("_freq", F.lit(0))
    money = F.coalesce("_money", F.lit(0))
    r = (F.when(days <= 30, 5).when(days <= 60, 4).when(days <= 90, 3)
          .when(days <= 180, 2).otherwise(1))
    f = (F.when(freq >= 20, 5).when(freq >= 15, 4).when(freq >= 10, 3)
          .when(freq >= 5, 2).otherwise(1))
    m = (F.when(money >= 2000, 5).when(money >= 1000, 4).when(money >= 500, 3)
          .when(money >= 100, 2).otherwise(1))
    risk = (F.when(F.coalesce("_cancel", F.lit(0)) > 0, 5)
             .when(F.coalesce("_billing", F.lit(0)) > 2, 4)
             .when(F.coalesce("_failed", F.lit(0)) > 3, 3)
             .when(F.coalesce("_sat", F.lit(0.0)) < 3, 2)
             .otherwise(1))
    scored = j.select("customer_id", r.cast("int").alias("recency_score"),
                      f.cast("int").alias("frequency_score"),
                      m.cast("int").alias("monetary_score"), risk.cast("int").alias("risk_score"))
    R, Fq, M, K = (F.col("recency_score"), F.col("frequency_score"),
                   F.col("monetary_score"), F.col("risk_score"))
    segment = (F.when((R >= 4) & (Fq >= 4) & (M >= 4), "VIP Champions")
                .when((R >= 3) & (Fq >= 3) & (M >= 3), "Loyal Customers")
                .when((R >= 4) & (Fq <= 2), "New Customers")
                .when((R <= 2) & (Fq >= 3) & (M >= 3), "At Risk")
                .when((R <= 2) & (Fq <= 2), "Lost Customers")
                .when((M >= 4) & (Fq <= 2), "Big Spenders")
                .otherwise("Regular Customers"))
    level = (F.when(K >= 4, "High Risk").when(K == 3, "Medium Risk").when(K == 2, "Low Risk")
              .otherwise("Very Low Risk"))
    return scored.select("*", segment.alias("segment"), level.alias("risk_level"))


def segment_churn(segments: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers, churners and churn rate per (segment, risk level)."""
    j = segments.join(labels.select("customer_id", "is_churned"), "customer_id", "left")
    return (j.groupBy("segment", "risk_level")
             .agg(F.count(F.lit(1)).alias("customers"),
                  count_if(F.col("is_churned")).alias("churned"))
             .withColumn("churn_rate", ratio(F.col("churned"), F.col("customers"))))


def seasonal_patterns(transactions: DataFrame) -> DataFrame:
    """Monthly payment activity with values one and twelve rows back.

    The lag window runs over one row per month, a table whose size is set
    by the calendar, not by the data, so a single ordered partition is fine.
    """
    pay = transactions.filter(F.col("transaction_type") == "Payment")
    monthly = pay.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("total_transactions"),
        dec_sum(F.col("amount")).alias("total_revenue"),
        F.try_divide(F.sum("amount").cast("double"), F.count("amount").cast("double"))
        .alias("avg_transaction_amount"),
        count_if(F.col("status") == "Failed").alias("failed_transactions"))
    w = Window.orderBy("month")
    return monthly.select(
        "month", "active_customers", "total_transactions", "total_revenue",
        "avg_transaction_amount", "failed_transactions",
        ratio(F.col("failed_transactions"), F.col("total_transactions")).alias("failure_rate"),
        F.lag("active_customers", 1).over(w).alias("active_customers_last_month"),
        F.lag("total_revenue", 1).over(w).alias("revenue_last_month"),
        F.lag("active_customers", 12).over(w).alias("active_customers_year_ago"),
        F.lag("total_revenue", 12).over(w).alias("revenue_year_ago"))


def cohort_retention(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Signup-month cohorts by whole months since signup, over completed transactions.

    Distinct (customer, activity month) pairs are formed first, so the
    count of active customers per cell is a plain count after the join.
    """
    cust = customers.select("customer_id",
                            F.trunc("account_creation_date", "month").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (transactions.filter(F.col("status") == "Completed")
              .select("customer_id", F.trunc("transaction_date", "month").alias("_m"))
              .distinct())
    j = active.join(cust, "customer_id")
    period = ((F.year("_m") - F.year("cohort_month")) * 12
              + F.month("_m") - F.month("cohort_month")).cast("int")
    cells = (j.select("cohort_month", period.alias("period_months"))
              .filter(F.col("period_months") >= 0)
              .groupBy("cohort_month", "period_months")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (cells.join(sizes, "cohort_month")
                 .select("cohort_month", "period_months", "cohort_size", "active_customers",
                         ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate")))


def _unpivot_long(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    return row.unpivot([], names, label, value)


CORRELATION_DRIVERS = ["failed_transactions", "avg_satisfaction_score",
                       "days_since_last_transaction", "cancellation_tickets",
                       "billing_tickets", "months_as_customer"]


def feature_correlations(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                         labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Pearson r of six churn drivers with the label, strongest first."""
    tr = transactions.groupBy("customer_id").agg(
        count_if(F.col("status") == "Failed").alias("_failed"),
        F.max("transaction_date").alias("_last"))
    tk = tickets.groupBy("customer_id").agg(
        F.avg(F.col("satisfaction_score").cast("double")).alias("_sat"),
        count_if(F.col("issue_category") == "Cancellation").alias("_cancel"),
        count_if(F.col("issue_category") == "Billing").alias("_billing"))
    j = (customers.select("customer_id", "account_creation_date")
                  .join(tr, "customer_id", "left").join(tk, "customer_id", "left")
                  .join(labels.select("customer_id", "is_churned"), "customer_id", "left"))
    per = j.select(
        F.coalesce("_failed", F.lit(0)).cast("double").alias("failed_transactions"),
        F.coalesce("_sat", F.lit(0.0)).alias("avg_satisfaction_score"),
        F.coalesce(days_since(as_of, "_last"), F.lit(999)).cast("double").alias("days_since_last_transaction"),
        F.coalesce("_cancel", F.lit(0)).cast("double").alias("cancellation_tickets"),
        F.coalesce("_billing", F.lit(0)).cast("double").alias("billing_tickets"),
        (days_since(as_of, "account_creation_date").cast("double") / 30.0).alias("months_as_customer"),
        F.when(F.col("is_churned"), 1.0).otherwise(0.0).alias("_label"))
    row = per.agg(*[pearson(c, "_label").alias(c) for c in CORRELATION_DRIVERS])
    long = _unpivot_long(row, CORRELATION_DRIVERS, "feature", "correlation")
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature"))
    return long.select("feature", "correlation", F.row_number().over(w).cast("int").alias("rank"))


MATRIX_FEATURES = ["monthly_charges", "total_amount", "failure_rate", "total_tickets",
                   "avg_satisfaction", "customer_value_score", "risk_score", "is_churned"]


def visual_scores(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                  labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer inputs of the correlation and quartile reports (visual rules)."""
    tr = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"),
        count_if(F.col("status") == "Failed").alias("_failed"),
        F.max("transaction_date").alias("_last"))
    tk = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("_sat"),
        count_if(F.col("issue_category") == "Cancellation").alias("_cancel"),
        count_if(F.col("issue_category") == "Billing").alias("_billing"))
    j = (customers.select("customer_id", "monthly_charges", "account_creation_date")
                  .join(tr, "customer_id", "left").join(tk, "customer_id", "left")
                  .join(labels.select("customer_id", "is_churned"), "customer_id", "left"))
    total_amount = F.coalesce(F.col("_sum").cast("double"), F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    fr = F.coalesce(ratio(F.col("_failed"), F.col("_n")), F.lit(0.0))
    sat = F.coalesce("_sat", F.lit(0.0))
    recency = F.coalesce(days_since(as_of, "_last"), F.lit(0)).cast("double")
    age_days = days_since(as_of, "account_creation_date").cast("double")
    cancel = F.coalesce("_cancel", F.lit(0)).cast("double")
    billing = F.coalesce("_billing", F.lit(0)).cast("double")
    return j.select(
        "customer_id",
        F.col("monthly_charges").cast("double").alias("monthly_charges"),
        total_amount.alias("total_amount"),
        fr.alias("failure_rate"),
        F.coalesce("_tickets", F.lit(0)).cast("double").alias("total_tickets"),
        sat.alias("avg_satisfaction"),
        feat.visual_value_score(total_amount, n, age_days, recency).alias("customer_value_score"),
        feat.visual_risk_score(fr, cancel, billing, sat).alias("risk_score"),
        F.when(F.col("is_churned").isNotNull(),
               F.when(F.col("is_churned"), 1.0).otherwise(0.0)).alias("is_churned"))


def correlation_matrix(scores: DataFrame, columns: list[str] = MATRIX_FEATURES) -> DataFrame:
    """All ordered pairs' Pearson r in one aggregate pass, returned long."""
    cells = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                               pearson(a, b).alias("correlation"))
                      for a in columns for b in columns])
    return scores.agg(cells.alias("_cells")).select(F.inline("_cells"))


def churn_rate_by(customers: DataFrame, labels: DataFrame,
                  dimensions: tuple[str, ...] = ("province", "subscription_type")) -> DataFrame:
    """Customers, churners and rate by each dimension's stored value (labeled only)."""
    j = customers.join(labels.select("customer_id", "is_churned"), "customer_id")
    stacked = j.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions])).alias("_d"), "is_churned").select("_d.*", "is_churned")
    return (stacked.groupBy("dimension", "value")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        count_if(F.col("is_churned")).alias("churned"))
                   .withColumn("churn_rate", ratio(F.col("churned"), F.col("customers"))))


QUARTILES = ["Low", "Medium", "High", "Very High"]


def churn_by_quantile(scores: DataFrame,
                      columns: tuple[str, ...] = ("customer_value_score", "risk_score")) -> DataFrame:
    """Churn rate per quartile of each score, with interpolated, right-closed edges.

    The five edges of each score are exact order statistics; they are the
    only thing joined back. A score without values has no edges.
    """
    long = scores.select("is_churned", F.explode(F.array(*[
        F.struct(F.lit(c).alias("score"), F.col(c).alias("v"), F.lit(i).alias("_i"))
        for i, c in enumerate(columns)])).alias("_s")).select("_s.*", "is_churned")
    found = column_quantiles(scores, list(columns), [0.0, 0.25, 0.5, 0.75, 1.0])
    edge_rows = scores.sparkSession.createDataFrame(
        [(i, found[c]) for i, c in enumerate(columns)], "_i int, e array<double>")
    j = long.join(F.broadcast(edge_rows), "_i")
    e = F.col("e")
    v = F.col("v")
    # Bin k holds (e[k-1], e[k]]; the first bin also holds the minimum.
    binned = (F.when(v <= e[1], 0).when(v <= e[2], 1).when(v <= e[3], 2).otherwise(3))
    labeled = j.select("score", binned.alias("_bin"), "is_churned")
    agg = labeled.groupBy("score", "_bin").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("is_churned").alias("labeled"),
        F.sum("is_churned").alias("_churned"))
    grid = edge_rows.select(
        F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_i") + 1).alias("score"),
        F.explode(F.sequence(F.lit(0), F.lit(3))).alias("_bin"))
    full = grid.join(agg, ["score", "_bin"], "left")
    return full.select(
        "score",
        F.element_at(F.array(*[F.lit(q) for q in QUARTILES]), F.col("_bin") + 1).alias("quartile"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("labeled", F.lit(0)).cast("bigint").alias("labeled"),
        F.try_divide(F.col("_churned"), F.col("labeled").cast("double")).alias("churn_rate"))


def profile_by_churn(customers: DataFrame, tickets: DataFrame, labels: DataFrame) -> DataFrame:
    tk = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_tickets"))
    j = (customers.select("customer_id", "monthly_charges")
                  .join(labels.select("customer_id", "is_churned"), "customer_id")
                  .join(tk, "customer_id", "left"))
    return j.groupBy("is_churned").agg(
        F.count(F.lit(1)).alias("customers"),
        F.try_divide(F.sum("monthly_charges").cast("double"),
                     F.count("monthly_charges").cast("double")).alias("avg_monthly_charges"),
        F.avg(F.coalesce("_tickets", F.lit(0)).cast("double")).alias("avg_total_tickets"))


def histogram(values: DataFrame, chart: str, bins: int) -> DataFrame:
    """Equal-width bins over each group's own [min, max]; the max goes to the last bin.

    ``values`` has columns ``group`` and ``v`` (nulls dropped here). The bin
    grid is generated from the per-group range, so empty bins appear.
    """
    v = values.filter(F.col("v").isNotNull()).select("group", F.col("v").cast("double").alias("v"))
    rng = v.groupBy("group").agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"))
    rng = rng.select(
        "group",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    j = v.join(F.broadcast(rng), "group")
    idx = F.least(F.floor((F.col("v") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    counts = j.groupBy("group", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("group", "_lo", "_hi",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["group", "bin"], "left")
                .select(F.lit(chart).alias("chart"), "group", F.col("bin").cast("int").alias("bin"),
                        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                        (F.col("_lo") + F.col("bin") * width).alias("bin_end"),
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def histograms(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
               labels: DataFrame) -> DataFrame:
    charges = (customers.join(labels.select("customer_id", "is_churned"), "customer_id")
               .select(F.when(F.col("is_churned"), "churned").otherwise("retained").alias("group"),
                       F.col("monthly_charges").alias("v")))
    amounts = (transactions.filter(F.col("status") == "Completed")
               .select(F.lit("all").alias("group"), F.col("amount").alias("v")))
    hours = tickets.select(F.lit("all").alias("group"), F.col("resolution_time_hours").alias("v"))
    return (histogram(charges, "monthly_charges", 30)
            .unionByName(histogram(amounts, "completed_amount", 50))
            .unionByName(histogram(hours, "resolution_hours", 30)))


def tickets_by_churn(tickets: DataFrame, labels: DataFrame) -> DataFrame:
    per = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    j = per.join(labels.select("customer_id", "is_churned"), "customer_id")
    return j.groupBy("is_churned", "ticket_count").agg(F.count(F.lit(1)).alias("customers"))


def monthly_transactions(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy(F.trunc("transaction_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 count_if(F.col("status") == "Failed").alias("failed"))
            .withColumn("failure_rate", ratio(F.col("failed"), F.col("transactions"))))


def value_shares(columns: list[tuple[str, DataFrame]], top: int = 10) -> DataFrame:
    """Top values per named column with count and share of non-null rows.

    ``columns`` pairs a name such as ``customers.province`` with a
    one-column frame of its values. Counting is a grouped aggregate; the
    ranking window runs per column name over distinct values only.
    """
    parts = [df.select(F.lit(name).alias("column_name"),
                       F.col(df.columns[0]).cast("string").alias("value"))
             for name, df in columns]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    counts = (allv.filter(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    per_col = Window.partitionBy("column_name")
    ranked = counts.select(
        "column_name", "value", "count",
        (F.col("count") / F.sum("count").over(per_col)).alias("share"),
        F.row_number().over(per_col.orderBy(F.col("count").desc(), F.col("value")))
        .cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= top)


def satisfaction_by_category(tickets: DataFrame) -> DataFrame:
    scored = tickets.filter(F.col("satisfaction_score").isNotNull())
    return scored.groupBy("issue_category").agg(
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
        F.count(F.lit(1)).alias("scored_tickets"))


def retention_targets(customers: DataFrame, tickets: DataFrame, predictions: DataFrame,
                      probability_over: float = 0.4, charges_over: float = 100.0,
                      tickets_over: int = 3) -> DataFrame:
    """Customers to contact: high logged probability, high charges or a heavy support month."""
    latest = predictions.groupBy("customer_id").agg(
        F.max_by("churn_probability", F.struct("logged_at", "request_id")).alias("churn_probability"))
    monthly = (tickets.groupBy("customer_id", F.trunc("created_date", "month").alias("_m"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("customer_id").agg(F.max("_n").alias("_max_month")))
    j = (customers.select("customer_id", "monthly_charges")
                  .join(latest, "customer_id", "left").join(monthly, "customer_id", "left"))
    out = j.select("customer_id", "churn_probability",
                   F.coalesce(F.col("churn_probability") > probability_over, F.lit(False)).alias("high_risk"),
                   F.coalesce(F.col("monthly_charges") > charges_over, F.lit(False)).alias("high_value"),
                   F.coalesce(F.col("_max_month") > tickets_over, F.lit(False)).alias("heavy_support"))
    return out.filter(F.col("high_risk") | F.col("high_value") | F.col("heavy_support"))

