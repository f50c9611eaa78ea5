"""Report jobs: segments, trends and churn breakdowns from the source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import DEFAULT_AS_OF
from churnlens.operators import churn_timing as timing, reports as rep
from churnlens.sources.tables import (customers_latest, distinct_by, labels_distinct,
                                      read_table, tickets_latest, transactions_distinct)


def _four(spark: SparkSession, source_dir: str):
    return (customers_latest(spark, source_dir), transactions_distinct(spark, source_dir),
            tickets_latest(spark, source_dir), labels_distinct(spark, source_dir))


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.dataset_summary(read_table(spark, source_dir, "customers"),
                               read_table(spark, source_dir, "account_transactions"),
                               read_table(spark, source_dir, "support_tickets"),
                               read_table(spark, source_dir, "churn_labels"),
                               customers_latest(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.customer_segments(customers_latest(spark, source_dir),
                                 transactions_distinct(spark, source_dir),
                                 tickets_latest(spark, source_dir), as_of)


def segment_churn(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which segments churn most: the flagship report."""
    segments = customer_segments(spark, source_dir, as_of)
    return rep.segment_churn(segments, labels_distinct(spark, source_dir))


def seasonal_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.seasonal_patterns(transactions_distinct(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.cohort_retention(customers_latest(spark, source_dir),
                                transactions_distinct(spark, source_dir))


def feature_correlations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.feature_correlations(*_four(spark, source_dir), as_of)


def correlation_matrix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.correlation_matrix(rep.visual_scores(*_four(spark, source_dir), as_of))


def churn_rate_by(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.churn_rate_by(customers_latest(spark, source_dir), labels_distinct(spark, source_dir))


def churn_by_quantile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.churn_by_quantile(rep.visual_scores(*_four(spark, source_dir), as_of))


def profile_by_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.profile_by_churn(customers_latest(spark, source_dir),
                                tickets_latest(spark, source_dir),
                                labels_distinct(spark, source_dir))


def histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.histograms(*_four(spark, source_dir))


def tickets_by_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.tickets_by_churn(tickets_latest(spark, source_dir), labels_distinct(spark, source_dir))


def monthly_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.monthly_transactions(transactions_distinct(spark, source_dir))


def value_shares(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    c, t, s, lab = _four(spark, source_dir)
    cols = [
        ("account_transactions.payment_method", t.select("payment_method")),
        ("account_transactions.status", t.select("status")),
        ("support_tickets.issue_category", s.select("issue_category")),
        ("support_tickets.priority", s.select("priority")),
        ("customers.province", c.select("province")),
        ("customers.subscription_type", c.select("subscription_type")),
        ("churn_labels.is_churned",
         lab.select(F.when(F.col("is_churned"), "true")
                     .when(~F.col("is_churned"), "false").alias("is_churned"))),
    ]
    return rep.value_shares(cols, top)


def satisfaction_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.satisfaction_by_category(tickets_latest(spark, source_dir))


def retention_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    predictions = distinct_by(read_table(spark, source_dir, "prediction_log"), "request_id")
    return rep.retention_targets(customers_latest(spark, source_dir),
                                 tickets_latest(spark, source_dir), predictions)


def payment_failure_impact(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """What each reason for failed payments costs, in money and in customers."""
    columns = ["transaction_id", "customer_id", "transaction_date", "transaction_type", "amount", "status", "failure_reason"]
    return timing.payment_failure_impact(transactions_distinct(spark, source_dir, columns),
                                         labels_distinct(spark, source_dir, ["customer_id", "is_churned", "churn_date"]), days)


def churn_survival(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long the customers of each plan stay."""
    return timing.churn_survival(customers_latest(spark, source_dir),
                                 labels_distinct(spark, source_dir, ["customer_id", "is_churned", "churn_date"]), as_of)
