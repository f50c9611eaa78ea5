"""Per-customer features.

Inputs are resolved tables: ``customers`` holds the latest row per
customer_id, ``transactions`` one row per transaction_id, ``tickets`` the
latest snapshot per ticket_id and ``labels`` one row per customer_id (see
``churnlens.sources.tables``). String matches are exact throughout.

Transaction and ticket aggregates are computed in one fused ``groupBy``
each (``transaction_rollup`` / ``ticket_rollup``); every profile selects the
columns it needs, and Catalyst drops the aggregates nobody reads. The
grouping is partially aggregated on the map side, so a customer holding a
large share of the rows does not overload a single reducer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import (DEFAULT_AS_OF, as_date, count_if, days_since,
                                         dec_sum, flag, ratio)
from churnlens.functions.ranking import global_ntile, running_totals

AsOf = dt.date | str

# The 28 inputs of the visual and sql profiles, in model order.
PROFILE_FEATURES = [
    "monthly_charges", "total_charges", "contract_length", "account_age_days",
    "days_since_last_login", "never_logged_in", "age",
    "total_transactions", "total_amount", "avg_amount", "std_amount",
    "failure_rate", "days_since_last_transaction", "failed_transactions",
    "total_tickets", "avg_satisfaction", "min_satisfaction",
    "avg_resolution_time", "billing_tickets", "technical_tickets", "cancellation_tickets",
    "customer_value_score", "risk_score",
    "subscription_type", "province", "payment_method", "paperless_billing", "auto_pay",
]

# The 36 inputs of the core profile, in model order.
CORE_FEATURES = [
    "monthly_charges", "total_charges", "contract_length", "account_age_days",
    "days_since_last_login", "never_logged_in", "age",
    "total_transactions", "total_amount", "avg_amount", "std_amount",
    "failure_rate", "days_since_last_transaction", "failed_transactions",
    "transactions_last_30d", "transactions_last_60d", "transactions_last_90d",
    "total_tickets", "avg_satisfaction", "min_satisfaction",
    "avg_resolution_time", "billing_tickets", "technical_tickets",
    "cancellation_tickets", "high_priority_tickets", "escalated_tickets",
    "customer_value_score", "engagement_score", "risk_score",
    "transaction_consistency", "support_dependency",
    "subscription_type", "province", "payment_method", "paperless_billing", "auto_pay",
]

CATEGORICAL = ["subscription_type", "province", "payment_method"]


def _mean(col: Column) -> Column:
    """Mean of the non-null values as a double (exact decimal sum first)."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


# ---------------------------------------------------------------------------
# Fused aggregates
# ---------------------------------------------------------------------------

def transaction_rollup(transactions: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every per-customer transaction aggregate the profiles use, in one pass."""
    d, a = F.col("transaction_date"), F.col("amount")
    ttype, status = F.col("transaction_type"), F.col("status")
    day0 = as_date(as_of)
    is_pay = ttype == "Payment"
    pay_amount = F.when(is_pay, a)
    return transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(a).cast("decimal(20,2)").alias("amount_sum"),
        _mean(a).alias("amount_mean"),
        F.stddev_samp(a.cast("double")).alias("amount_stddev"),
        F.count(a).alias("amount_count"),
        F.coalesce(dec_sum(pay_amount), F.lit(0).cast("decimal(20,2)")).alias("total_payments"),
        F.coalesce(dec_sum(F.when(ttype == "Refund", a)),
                   F.lit(0).cast("decimal(20,2)")).alias("total_refunds_signed"),
        F.coalesce(dec_sum(F.when(ttype == "Refund", F.abs(a))),
                   F.lit(0).cast("decimal(20,2)")).alias("total_refunds_abs"),
        F.coalesce(dec_sum(F.when(is_pay & (status == "Completed"), a)),
                   F.lit(0).cast("decimal(20,2)")).alias("successful_payments"),
        count_if(status == "Failed").alias("failed_transactions"),
        _mean(pay_amount).alias("avg_payment_amount"),
        F.stddev_samp(pay_amount.cast("double")).alias("payment_amount_stddev"),
        F.min(d).alias("first_transaction_date"),
        F.max(d).alias("last_transaction_date"),
        F.size(F.collect_set(F.trunc(d, "month"))).cast("bigint").alias("active_months"),
        count_if(d >= F.date_sub(day0, 30)).alias("transactions_last_30_days"),
        count_if(d >= F.date_sub(day0, 60)).alias("transactions_last_60_days"),
        count_if(d >= F.date_sub(day0, 90)).alias("transactions_last_90_days"),
        F.size(F.collect_set("payment_method")).cast("bigint").alias("unique_payment_methods"),
        _mean(F.when(is_pay & (d >= F.date_sub(day0, 30)), a)).alias("avg_payment_last_30_days"),
        _mean(F.when(is_pay & (d >= F.date_sub(day0, 60)) & (d < F.date_sub(day0, 30)), a))
        .alias("avg_payment_30_60_days_ago"),
        count_if(is_pay).alias("payment_count"),
        F.avg(F.when(is_pay, F.dayofmonth(d))).alias("avg_payment_day_of_month"),
        F.stddev_samp(F.when(is_pay, F.dayofmonth(d)).cast("double")).alias("payment_day_consistency"),
        F.size(F.collect_set(F.when(is_pay, F.col("payment_method")))).cast("bigint")
        .alias("payment_method_changes"),
        F.max(F.when(is_pay & (status == "Failed"), d)).alias("last_failed_payment_date"),
        count_if(is_pay & (status == "Failed") & (d >= F.date_sub(day0, 90)))
        .alias("failed_payments_last_90_days"),
    )


def ticket_rollup(tickets: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every per-customer support aggregate the profiles use, in one pass."""
    cat, pri, st = F.col("issue_category"), F.col("priority"), F.col("status")
    score, hours, d = F.col("satisfaction_score"), F.col("resolution_time_hours"), F.col("created_date")
    day0 = as_date(as_of)
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(st == "Open").alias("open_tickets"),
        count_if(st == "Resolved").alias("resolved_tickets"),
        count_if(cat == "Billing").alias("billing_tickets"),
        count_if(cat == "Technical").alias("technical_tickets"),
        count_if(cat == "Cancellation").alias("cancellation_tickets"),
        count_if(cat == "Account").alias("account_tickets"),
        count_if(cat == "General").alias("general_tickets"),
        count_if(pri == "High").alias("high_priority_tickets"),
        count_if(pri == "Critical").alias("critical_priority_tickets"),
        count_if(pri.isin("High", "Critical")).alias("high_or_critical_tickets"),
        F.avg(score.cast("double")).alias("avg_satisfaction_score"),
        F.min(score).alias("min_satisfaction_score"),
        count_if(score <= 2).alias("low_satisfaction_tickets"),
        F.avg(hours.cast("double")).alias("avg_resolution_time_hours"),
        F.max(hours).alias("max_resolution_time_hours"),
        count_if(F.col("escalated")).alias("escalated_tickets"),
        count_if(d >= F.date_sub(day0, 30)).alias("tickets_last_30_days"),
        count_if(d >= F.date_sub(day0, 60)).alias("tickets_last_60_days"),
        count_if(d >= F.date_sub(day0, 90)).alias("tickets_last_90_days"),
        F.size(F.collect_set("channel")).cast("bigint").alias("unique_channels_used"),
        F.min(d).alias("first_ticket_date"),
        F.max(d).alias("last_ticket_date"),
    ).withColumn("escalation_rate", ratio(F.col("escalated_tickets"), F.col("total_tickets")))


# ---------------------------------------------------------------------------
# Live summaries
# ---------------------------------------------------------------------------

def customer_summary(customers: DataFrame, labels: DataFrame,
                     as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Profile, tenure, login recency and label per customer (labels left-joined)."""
    lab = labels.select("customer_id", "is_churned", "churn_reason")
    return (customers.join(lab, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "province", "subscription_type",
                    "monthly_charges", "account_creation_date",
                    days_since(as_of, "account_creation_date").alias("days_as_customer"),
                    "last_login_date",
                    days_since(as_of, "last_login_date").alias("days_since_last_login"),
                    "is_churned", "churn_reason"))


def transaction_summary(transactions: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Count, payments, signed refunds, failures, mean, last date and 30-day count."""
    r = transaction_rollup(transactions, as_of)
    return r.select("customer_id", "total_transactions", "total_payments",
                    F.col("total_refunds_signed").alias("total_refunds"),
                    "failed_transactions",
                    F.col("amount_mean").alias("avg_transaction_amount"),
                    "last_transaction_date", "transactions_last_30_days")


def support_summary(tickets: DataFrame) -> DataFrame:
    """Ticket counts by status and category, mean score and hours, last date."""
    r = ticket_rollup(tickets)
    return r.select("customer_id", "total_tickets", "open_tickets", "billing_tickets",
                    "technical_tickets", "cancellation_tickets",
                    F.col("avg_satisfaction_score"),
                    F.col("avg_resolution_time_hours").alias("avg_resolution_time"),
                    "escalated_tickets", "last_ticket_date")


# ---------------------------------------------------------------------------
# Detailed metrics (the wide profile's parts)
# ---------------------------------------------------------------------------

TRANSACTION_METRICS = [
    "customer_id", "total_transactions", "successful_payments", "total_refunds",
    "failed_transactions", "failure_rate", "avg_payment_amount", "payment_amount_stddev",
    "first_transaction_date", "last_transaction_date", "active_months",
    "transactions_last_30_days", "transactions_last_60_days", "transactions_last_90_days",
    "unique_payment_methods", "avg_payment_last_30_days", "avg_payment_30_60_days_ago",
]


def transaction_metrics(transactions: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    r = transaction_rollup(transactions, as_of)
    return (r.withColumn("total_refunds", F.col("total_refunds_abs"))
             .withColumn("failure_rate", ratio(F.col("failed_transactions"),
                                               F.col("total_transactions")))
             .select(*TRANSACTION_METRICS))


SUPPORT_METRICS = [
    "customer_id", "total_support_tickets", "open_tickets", "resolved_tickets",
    "billing_tickets", "technical_tickets", "cancellation_tickets", "account_tickets",
    "high_priority_tickets", "critical_priority_tickets", "avg_satisfaction_score",
    "min_satisfaction_score", "low_satisfaction_tickets", "avg_resolution_time_hours",
    "max_resolution_time_hours", "escalated_tickets", "escalation_rate",
    "tickets_last_30_days", "tickets_last_60_days", "tickets_last_90_days",
    "unique_channels_used", "first_ticket_date", "last_ticket_date",
]


def support_metrics(tickets: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    r = ticket_rollup(tickets, as_of)
    return r.withColumnRenamed("total_tickets", "total_support_tickets").select(*SUPPORT_METRICS)


LIFECYCLE = [
    "customer_id", "days_as_customer", "months_as_customer", "days_since_last_login",
    "avg_monthly_spend", "months_of_charges_paid", "never_logged_in",
    "inactive_last_30_days", "inactive_last_60_days", "came_from_referral",
    "uses_paperless_billing", "uses_auto_pay", "age", "is_basic_subscriber",
    "is_premium_subscriber", "is_enterprise_subscriber",
]


def _lifecycle_columns(as_of: AsOf) -> list[Column]:
    day0 = as_date(as_of)
    login = F.col("last_login_date")
    days = days_since(as_of, "account_creation_date")
    months = days.cast("double") / 30.0
    plan = F.col("subscription_type")
    return [
        days.alias("days_as_customer"),
        months.alias("months_as_customer"),
        days_since(as_of, "last_login_date").alias("days_since_last_login"),
        F.when(months != 0, F.col("total_charges").cast("double") / months).alias("avg_monthly_spend"),
        ratio(F.col("total_charges"), F.col("monthly_charges")).alias("months_of_charges_paid"),
        flag(login.isNull()).alias("never_logged_in"),
        flag(login < F.date_sub(day0, 30)).alias("inactive_last_30_days"),
        flag(login < F.date_sub(day0, 60)).alias("inactive_last_60_days"),
        flag(F.col("referral_code").isNotNull()).alias("came_from_referral"),
        flag(F.col("paperless_billing")).alias("uses_paperless_billing"),
        flag(F.col("auto_pay")).alias("uses_auto_pay"),
        (F.year(day0) - F.year("date_of_birth")).alias("age"),
        flag(plan == "Basic").alias("is_basic_subscriber"),
        flag(plan == "Premium").alias("is_premium_subscriber"),
        flag(plan == "Enterprise").alias("is_enterprise_subscriber"),
    ]


def customer_lifecycle(customers: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return customers.select("customer_id", *_lifecycle_columns(as_of))


RFM = ["customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"]


def rfm_scores(transactions: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, monetary and their quintiles (5 best) over all customers.

    The quintiles are NTILE(5) over a total order (ties by customer_id),
    computed by ``global_ntile`` so no window runs in a single task.
    """
    r = transaction_rollup(transactions, as_of).select(
        "customer_id",
        days_since(as_of, "last_transaction_date").alias("recency_days"),
        F.col("total_transactions").alias("frequency"),
        F.col("successful_payments").alias("monetary"))
    r = global_ntile(r, [F.col("recency_days").desc(), F.col("customer_id")], 5, "r_score")
    r = global_ntile(r, [F.col("frequency"), F.col("customer_id")], 5, "f_score")
    r = global_ntile(r, [F.col("monetary"), F.col("customer_id")], 5, "m_score")
    return r.select(*RFM)


PAYMENT_PATTERNS = ["customer_id", "avg_payment_day_of_month", "payment_day_consistency",
                    "payment_method_changes", "last_failed_payment_date",
                    "failed_payments_last_90_days"]


def payment_patterns(transactions: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Payment-day habits for customers with at least one payment."""
    pay = transactions.filter(F.col("transaction_type") == "Payment")
    return transaction_rollup(pay, as_of).select(*PAYMENT_PATTERNS)


def customer_features_wide(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                           labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The 78-column profile: lifecycle, transaction, support, RFM and payment metrics.

    Missing counts and means become 0, recency 999, quintiles 1 and the
    payment day 15; dates and the label stay null.
    """
    cl = customers.select("customer_id", "first_name", "last_name", "province",
                          "subscription_type", "monthly_charges", "total_charges",
                          "contract_length", "payment_method", "paperless_billing", "auto_pay",
                          "account_creation_date", "last_login_date",
                          *_lifecycle_columns(as_of))
    tr = transaction_rollup(transactions, as_of)
    tm = tr.select(
        "customer_id", "total_transactions", "successful_payments",
        F.col("total_refunds_abs").alias("total_refunds"), "failed_transactions",
        ratio(F.col("failed_transactions"), F.col("total_transactions")).alias("transaction_failure_rate"),
        "avg_payment_amount", "payment_amount_stddev", "last_transaction_date",
        "first_transaction_date", "active_months", "transactions_last_30_days",
        "transactions_last_60_days", "transactions_last_90_days", "unique_payment_methods",
        "avg_payment_last_30_days", "avg_payment_30_60_days_ago",
        F.when(F.col("payment_count") > 0, F.col("avg_payment_day_of_month")).alias("avg_payment_day_of_month"),
        "payment_day_consistency", "payment_method_changes", "last_failed_payment_date",
        "failed_payments_last_90_days")
    sm = support_metrics(tickets, as_of)
    rfm = rfm_scores(transactions, as_of).select(
        "customer_id", F.col("recency_days").alias("days_since_last_transaction"),
        F.col("frequency").alias("transaction_frequency"),
        F.col("monetary").alias("monetary_value"), F.col("r_score").alias("recency_score"),
        F.col("f_score").alias("frequency_score"), F.col("m_score").alias("monetary_score"))
    lab = labels.select("customer_id", "is_churned")
    j = (cl.join(tm, "customer_id", "left").join(sm, "customer_id", "left")
           .join(rfm, "customer_id", "left").join(lab, "customer_id", "left"))

    def z(name: str, default=0, alias: str | None = None) -> Column:
        return F.coalesce(F.col(name), F.lit(default)).alias(alias or name)

    dec0 = F.lit(0).cast("decimal(20,2)")
    return j.select(
        "customer_id", "first_name", "last_name", "province", "subscription_type",
        "monthly_charges", "total_charges", "contract_length", "payment_method",
        "paperless_billing", "auto_pay", "account_creation_date", "last_login_date",
        *LIFECYCLE[1:],
        z("total_transactions"), F.coalesce("successful_payments", dec0).alias("successful_payments"),
        F.coalesce("total_refunds", dec0).alias("total_refunds"), z("failed_transactions"),
        z("transaction_failure_rate", 0.0), z("avg_payment_amount", 0.0),
        z("payment_amount_stddev", 0.0), "last_transaction_date", "first_transaction_date",
        z("active_months"), z("transactions_last_30_days"), z("transactions_last_60_days"),
        z("transactions_last_90_days"), z("unique_payment_methods"),
        z("avg_payment_last_30_days", 0.0), z("avg_payment_30_60_days_ago", 0.0),
        *[z(c, 0.0 if c in ("escalation_rate", "avg_satisfaction_score",
                            "avg_resolution_time_hours") else 0)
          for c in SUPPORT_METRICS[1:] if c not in ("first_ticket_date", "last_ticket_date")],
        "first_ticket_date", "last_ticket_date",
        z("days_since_last_transaction", 999), z("transaction_frequency"),
        F.coalesce("monetary_value", dec0).alias("monetary_value"),
        z("recency_score", 1), z("frequency_score", 1), z("monetary_score", 1),
        z("avg_payment_day_of_month", 15.0), z("payment_day_consistency", 0.0),
        z("payment_method_changes"), "last_failed_payment_date",
        z("failed_payments_last_90_days"),
        "is_churned")


# ---------------------------------------------------------------------------
# Model feature profiles
# ---------------------------------------------------------------------------

def _bool01(name: str) -> Column:
    return flag(F.col(name)).alias(name)


def features_sql(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                 labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The sql profile: 28 features with database-style defaults, missing label = false."""
    day0 = as_date(as_of)
    tr = transaction_rollup(transactions, as_of)
    tk = ticket_rollup(tickets, as_of)
    lab = labels.select("customer_id", "is_churned")
    j = (customers.join(tr, "customer_id", "left").join(tk, "customer_id", "left")
                  .join(lab, "customer_id", "left"))
    failure_rate = ratio(F.col("failed_transactions"), F.col("total_transactions"))
    return j.select(
        "customer_id",
        F.col("monthly_charges").cast("double").alias("monthly_charges"),
        F.col("total_charges").cast("double").alias("total_charges"),
        "contract_length",
        days_since(as_of, "account_creation_date").alias("account_age_days"),
        F.coalesce(days_since(as_of, "last_login_date"), F.lit(999)).alias("days_since_last_login"),
        flag(F.col("last_login_date").isNull()).alias("never_logged_in"),
        F.timestamp_diff("YEAR", F.col("date_of_birth"), day0).cast("int").alias("age"),
        F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"),
        F.coalesce(F.col("successful_payments").cast("double"), F.lit(0.0)).alias("total_amount"),
        F.coalesce("avg_payment_amount", F.lit(0.0)).alias("avg_amount"),
        F.coalesce("payment_amount_stddev", F.lit(0.0)).alias("std_amount"),
        F.coalesce(failure_rate, F.lit(0.0)).alias("failure_rate"),
        F.coalesce(days_since(as_of, "last_transaction_date"), F.lit(999)).alias("days_since_last_transaction"),
        F.coalesce("failed_transactions", F.lit(0)).alias("failed_transactions"),
        F.coalesce("total_tickets", F.lit(0)).alias("total_tickets"),
        F.coalesce("avg_satisfaction_score", F.lit(3.0)).alias("avg_satisfaction"),
        F.coalesce(F.col("min_satisfaction_score").cast("double"), F.lit(3.0)).alias("min_satisfaction"),
        F.coalesce("avg_resolution_time_hours", F.lit(24.0)).alias("avg_resolution_time"),
        F.coalesce("billing_tickets", F.lit(0)).alias("billing_tickets"),
        F.coalesce("technical_tickets", F.lit(0)).alias("technical_tickets"),
        F.coalesce("cancellation_tickets", F.lit(0)).alias("cancellation_tickets"),
        F.coalesce(F.col("total_charges").cast("double") * 0.1, F.lit(0.0)).alias("customer_value_score"),
        F.coalesce(failure_rate * 0.3 + F.coalesce("escalation_rate", F.lit(0.0)) * 0.7,
                   F.lit(0.1)).alias("risk_score"),
        "subscription_type", "province", "payment_method",
        _bool01("paperless_billing"), _bool01("auto_pay"),
        F.coalesce("is_churned", F.lit(False)).alias("is_churned"))


def _visual_base(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                 labels: DataFrame, as_of: AsOf) -> DataFrame:
    """Shared part of the visual and core profiles, after the zero fill."""
    day0 = as_date(as_of)
    tr = transaction_rollup(transactions, as_of)
    tk = ticket_rollup(tickets, as_of)
    lab = labels.select("customer_id", "is_churned")
    j = (customers.join(tr, "customer_id", "left").join(tk, "customer_id", "left")
                  .join(lab, "customer_id", "left"))

    def z(col: Column, name: str) -> Column:
        return F.coalesce(col.cast("double"), F.lit(0.0)).alias(name)

    return j.select(
        "customer_id",
        z(F.col("monthly_charges"), "monthly_charges"),
        z(F.col("total_charges"), "total_charges"),
        z(F.col("contract_length"), "contract_length"),
        z(days_since(as_of, "account_creation_date"), "account_age_days"),
        z(days_since(as_of, "last_login_date"), "days_since_last_login"),
        flag(F.col("last_login_date").isNull()).cast("double").alias("never_logged_in"),
        z(F.year(day0) - F.year("date_of_birth"), "age"),
        z(F.col("total_transactions"), "total_transactions"),
        z(F.col("amount_sum"), "total_amount"),
        z(F.col("amount_mean"), "avg_amount"),
        z(F.col("amount_stddev"), "std_amount"),
        z(ratio(F.col("failed_transactions"), F.col("total_transactions")), "failure_rate"),
        z(days_since(as_of, "last_transaction_date"), "days_since_last_transaction"),
        z(F.col("failed_transactions"), "failed_transactions"),
        z(F.col("transactions_last_30_days"), "transactions_last_30d"),
        z(F.col("transactions_last_60_days"), "transactions_last_60d"),
        z(F.col("transactions_last_90_days"), "transactions_last_90d"),
        z(F.col("total_tickets"), "total_tickets"),
        z(F.col("avg_satisfaction_score"), "avg_satisfaction"),
        z(F.col("min_satisfaction_score"), "min_satisfaction"),
        z(F.col("avg_resolution_time_hours"), "avg_resolution_time"),
        z(F.col("billing_tickets"), "billing_tickets"),
        z(F.col("technical_tickets"), "technical_tickets"),
        z(F.col("cancellation_tickets"), "cancellation_tickets"),
        z(F.col("high_or_critical_tickets"), "high_priority_tickets"),
        z(F.col("escalated_tickets"), "escalated_tickets"),
        F.coalesce("subscription_type", F.lit("Unknown")).alias("subscription_type"),
        F.coalesce("province", F.lit("Unknown")).alias("province"),
        F.coalesce("payment_method", F.lit("Unknown")).alias("payment_method"),
        flag(F.col("paperless_billing")).cast("double").alias("paperless_billing"),
        flag(F.col("auto_pay")).cast("double").alias("auto_pay"),
        "is_churned")


def visual_value_score(total_amount: Column, total_transactions: Column, account_age_days: Column,
                       days_since_last_transaction: Column) -> Column:
    return (total_amount * 0.4 + total_transactions * 0.3 + account_age_days * 0.2
            + F.when(days_since_last_transaction > 0,
                     (F.lit(365) - days_since_last_transaction) * 0.1).otherwise(F.lit(0.0)))


def visual_risk_score(failure_rate: Column, cancellation: Column, billing: Column,
                      avg_satisfaction: Column) -> Column:
    return (failure_rate * 0.3 + cancellation * 0.4 + billing * 0.2
            + F.when(avg_satisfaction > 0, (F.lit(5) - avg_satisfaction) * 0.1).otherwise(F.lit(0.0)))


def features_visual(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                    labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The visual profile the scoring service uses: 28 features after a zero fill."""
    b = _visual_base(customers, transactions, tickets, labels, as_of)
    c = F.col
    b = b.withColumn("customer_value_score", visual_value_score(
        c("total_amount"), c("total_transactions"), c("account_age_days"),
        c("days_since_last_transaction")))
    b = b.withColumn("risk_score", visual_risk_score(
        c("failure_rate"), c("cancellation_tickets"), c("billing_tickets"), c("avg_satisfaction")))
    return b.select("customer_id", *PROFILE_FEATURES, "is_churned")


def features_core(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                  labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The core profile: 36 features including five composite scores."""
    b = _visual_base(customers, transactions, tickets, labels, as_of)
    c = F.col
    b = b.select(
        "*",
        (c("total_amount") * 0.4 + c("total_transactions") * 0.3 + c("account_age_days") * 0.2
         + (F.lit(365) - c("days_since_last_transaction")) * 0.1).alias("customer_value_score"),
        ((F.lit(365) - c("days_since_last_login")) * 0.3 + c("transactions_last_30d") * 0.4
         + (F.lit(5) - c("avg_satisfaction")) * 0.3).alias("engagement_score"),
        (c("failure_rate") * 0.3 + c("cancellation_tickets") * 0.4 + c("billing_tickets") * 0.2
         + c("escalated_tickets") * 0.1).alias("risk_score"),
        (F.lit(1.0) / (F.lit(1.0) + c("std_amount"))).alias("transaction_consistency"),
        ratio(c("total_tickets"), c("account_age_days") + 1).alias("support_dependency"))
    return b.select("customer_id", *CORE_FEATURES, "is_churned")


def composite_scores(requests: DataFrame) -> DataFrame:
    """Value, risk, consistency and support-dependency scores from request fields.

    A score is null when any field it reads is null; a zero denominator
    gives null.
    """
    c = F.col
    reads_value = ["total_amount", "total_transactions", "account_age_days",
                   "days_since_last_transaction"]
    reads_risk = ["failure_rate", "cancellation_tickets", "billing_tickets", "avg_satisfaction"]

    def all_present(cols: list[str]) -> Column:
        cond = F.lit(True)
        for name in cols:
            cond = cond & c(name).isNotNull()
        return cond

    value = visual_value_score(c("total_amount"), c("total_transactions"),
                               c("account_age_days"), c("days_since_last_transaction"))
    risk = visual_risk_score(c("failure_rate"), c("cancellation_tickets"),
                             c("billing_tickets"), c("avg_satisfaction"))
    return requests.select(
        "request_id",
        F.when(all_present(reads_value), value).alias("value_score"),
        F.when(all_present(reads_risk), risk).alias("risk_score"),
        F.try_divide(F.lit(1.0), F.lit(1.0) + c("std_amount")).alias("consistency_score"),
        ratio(c("total_tickets"), c("account_age_days") + 1).alias("support_dependency"))


# ---------------------------------------------------------------------------
# Single-purpose features
# ---------------------------------------------------------------------------

def rolling_avg_amount(transactions: DataFrame, preceding: int = 30,
                       block_rows: int = 4096) -> DataFrame:
    """Mean amount of each transaction and the ``preceding`` before it, per customer.

    Rows are numbered in one global (customer_id, date, id) order by
    ``running_totals``; a customer's rows are consecutive there, so the
    frame of a row lies within its own block of ``block_rows`` positions or
    the tail of the previous block. That tail is copied into the next block
    and the frame is evaluated per (block, customer): no window ever holds
    more than ``block_rows + preceding`` rows, however many rows one
    customer has.
    """
    if block_rows <= preceding:
        raise ValueError("block_rows must exceed the frame length")
    base = transactions.select("transaction_id", "customer_id", "transaction_date", "amount")
    pos = running_totals(base, ["customer_id", "transaction_date", "transaction_id"],
                         position="_g")
    pos = pos.withColumn("_block", F.floor(F.col("_g") / block_rows).cast("bigint"))
    own = pos.withColumn("_halo", F.lit(False))
    tail = (pos.filter(F.col("_g") % block_rows >= block_rows - preceding)
               .withColumn("_block", F.col("_block") + 1)
               .withColumn("_halo", F.lit(True)))
    w = (Window.partitionBy("_block", "customer_id").orderBy("_g")
               .rowsBetween(-preceding, Window.currentRow))
    both = own.unionByName(tail)
    # avg of decimal(10,2) keeps extra digits; sum and count give the exact mean.
    out = both.withColumn(
        "rolling_avg_amount",
        F.try_divide(F.sum("amount").over(w).cast("double"), F.count("amount").over(w).cast("double")))
    return (out.filter(~F.col("_halo"))
               .select("transaction_id", "customer_id", "transaction_date", "amount",
                       "rolling_avg_amount"))


def value_tier(customers: DataFrame) -> DataFrame:
    m = F.col("monthly_charges")
    return customers.select(
        "customer_id", "monthly_charges",
        F.when(m > 100, "High Value").when(m > 50, "Medium Value")
         .otherwise("Standard Value").alias("value_tier"))


def net_charges(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed payments less completed refunds, against the stored total."""
    done = transactions.filter((F.col("status") == "Completed")
                               & F.col("transaction_type").isin("Payment", "Refund"))
    sums = done.groupBy("customer_id").agg(dec_sum(F.col("amount")).alias("_net"))
    j = customers.select("customer_id", "total_charges").join(sums, "customer_id", "left")
    net = F.coalesce("_net", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return j.select("customer_id", net.alias("net_charges"),
                    F.col("total_charges").alias("stored_total_charges"),
                    (net - F.col("total_charges")).cast("decimal(21,2)").alias("difference"))


def rule_propensity(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                    as_of: AsOf = DEFAULT_AS_OF, cap: float = 0.6) -> DataFrame:
    """Rule-based churn propensity from failures, tickets, satisfaction, tenure and plan."""
    tr = transactions.groupBy("customer_id").agg(count_if(F.col("status") == "Failed").alias("_failed"))
    tk = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        count_if(F.col("issue_category") == "Billing").alias("_billing"),
        count_if(F.col("issue_category") == "Cancellation").alias("_cancel"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("_sat"))
    j = (customers.select("customer_id", "account_creation_date", "subscription_type")
                  .join(tr, "customer_id", "left").join(tk, "customer_id", "left"))
    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    def d(text: str) -> Column:
        return F.lit(Decimal(text))

    # Exact decimal arithmetic: equal propensities compare equal, so ties
    # stay ties in curves and rank statistics.
    p = (d("0.1") + z("_failed") * d("0.05") + z("_tickets") * d("0.02") + z("_billing") * d("0.1")
         + z("_cancel") * d("0.3")
         + F.when(F.col("_sat").isNotNull() & (F.col("_sat") < 3), d("0.15")).otherwise(d("0")))
    tenure_months = days_since(as_of, "account_creation_date").cast("double") / 30.0
    p = p * F.when(tenure_months > 12, d("0.8")).otherwise(d("1"))
    p = p * F.when(F.col("subscription_type") == "Enterprise", d("0.7")).otherwise(d("1"))
    return j.select("customer_id", F.least(p, F.lit(Decimal(str(cap)))).cast("double").alias("propensity"))


def enrich_labels(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                  labels: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recompute reason, type, win-back, recency, value and lifetime for each label."""
    tr = transactions.groupBy("customer_id").agg(
        count_if(F.col("status") == "Failed").alias("_failed"),
        F.max("transaction_date").alias("last_transaction_date"))
    tk = tickets.groupBy("customer_id").agg(
        count_if(F.col("issue_category") == "Cancellation").alias("_cancel"),
        count_if(F.col("issue_category") == "Billing").alias("_billing"))
    cust = customers.select("customer_id", "total_charges", "account_creation_date")
    j = (labels.select("customer_id", "is_churned")
               .join(cust, "customer_id", "left").join(tr, "customer_id", "left")
               .join(tk, "customer_id", "left"))
    churned = F.col("is_churned")
    reason = (F.when(~churned | churned.isNull(), F.lit(None).cast("string"))
               .when(F.coalesce("_cancel", F.lit(0)) > 0, "Service Quality")
               .when(F.coalesce("_billing", F.lit(0)) > 0, "Price")
               .when(F.coalesce("_failed", F.lit(0)) > 2, "Payment Issues"))
    ctype = (F.when(churned, F.when(reason == "Payment Issues", "Involuntary").otherwise("Voluntary")))
    return j.select(
        "customer_id", "is_churned", reason.alias("churn_reason"), ctype.alias("churn_type"),
        (F.coalesce(churned, F.lit(False)) & (ctype == "Voluntary")).alias("win_back_eligible"),
        "last_transaction_date",
        days_since(as_of, "last_transaction_date").alias("days_since_last_transaction"),
        F.col("total_charges").alias("total_customer_value"),
        (days_since(as_of, "account_creation_date").cast("double") / 30.0).alias("customer_lifetime_months"),
        F.date_sub(as_date(as_of), 30).alias("prediction_date"))


def customer_activity(customers: DataFrame, transactions: DataFrame, tickets: DataFrame,
                      labels: DataFrame) -> DataFrame:
    """Counts and sums per customer, each child table aggregated before the join."""
    tr = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        dec_sum(F.col("amount")).alias("transaction_sum"),
        _mean(F.col("amount")).alias("transaction_avg"))
    tk = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    j = (customers.select("customer_id").join(tr, "customer_id", "left")
                  .join(tk, "customer_id", "left")
                  .join(labels.select("customer_id", "is_churned"), "customer_id", "left"))
    return j.select("customer_id", F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
                    "transaction_sum", "transaction_avg",
                    F.coalesce("ticket_count", F.lit(0)).alias("ticket_count"), "is_churned")
