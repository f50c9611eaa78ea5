"""Feature jobs: each reads the source folder and returns one feature table.

Every job takes ``(spark, source_dir)``; the reference date defaults to
2024-01-01 and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import DEFAULT_AS_OF
from churnlens.operators import drift, features as feat, snapshots
from churnlens.sources.tables import (customers_latest, labels_distinct, read_table, requests_distinct,
                                      tickets_latest, transactions_distinct)


def _four(spark: SparkSession, source_dir: str):
    return (customers_latest(spark, source_dir), transactions_distinct(spark, source_dir),
            tickets_latest(spark, source_dir), labels_distinct(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.customer_summary(customers_latest(spark, source_dir),
                                 labels_distinct(spark, source_dir), as_of)


def transaction_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.transaction_summary(transactions_distinct(spark, source_dir), as_of)


def support_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.support_summary(tickets_latest(spark, source_dir))


def transaction_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.transaction_metrics(transactions_distinct(spark, source_dir), as_of)


def support_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.support_metrics(tickets_latest(spark, source_dir), as_of)


def customer_lifecycle(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.customer_lifecycle(customers_latest(spark, source_dir), as_of)


def rfm_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.rfm_scores(transactions_distinct(spark, source_dir), as_of)


def payment_patterns(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.payment_patterns(transactions_distinct(spark, source_dir), as_of)


def customer_features_wide(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.customer_features_wide(*_four(spark, source_dir), as_of)


def features_sql(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.features_sql(*_four(spark, source_dir), as_of)


def features_visual(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.features_visual(*_four(spark, source_dir), as_of)


def features_core(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.features_core(*_four(spark, source_dir), as_of)


def composite_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.composite_scores(requests_distinct(spark, source_dir))


def rolling_avg_amount(spark: SparkSession, source_dir: str, preceding: int = 30) -> DataFrame:
    return feat.rolling_avg_amount(transactions_distinct(spark, source_dir), preceding)


def value_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.value_tier(customers_latest(spark, source_dir))


def net_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.net_charges(customers_latest(spark, source_dir),
                            transactions_distinct(spark, source_dir))


def rule_propensity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.rule_propensity(customers_latest(spark, source_dir),
                                transactions_distinct(spark, source_dir),
                                tickets_latest(spark, source_dir), as_of)


def enrich_labels(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feat.enrich_labels(*_four(spark, source_dir), as_of)


def customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.customer_activity(*_four(spark, source_dir))


def monthly_feature_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """A training history without leaks: every month's features hold only what was known then."""
    tickets = read_table(spark, source_dir, "support_tickets").select("ticket_id", "customer_id", "created_date", "issue_category", "updated_at")
    as_recorded = Window.partitionBy("ticket_id").orderBy(F.col("updated_at").asc_nulls_first())
    return snapshots.monthly_feature_snapshots(
        customers_latest(spark, source_dir),
        transactions_distinct(spark, source_dir, ["transaction_id", "customer_id", "transaction_date", "amount", "status", "created_at"]),
        tickets.withColumn("_n", F.row_number().over(as_recorded)).filter(F.col("_n") == 1),
        labels_distinct(spark, source_dir, ["customer_id", "is_churned", "churn_date"]))


def feature_drift(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which features of live scoring requests no longer look like the customers the model knows."""
    numbers = [c for c in feat.PROFILE_FEATURES if c not in feat.CATEGORICAL]
    return drift.feature_drift(features_visual(spark, source_dir, as_of), requests_distinct(spark, source_dir), numbers, feat.CATEGORICAL)
