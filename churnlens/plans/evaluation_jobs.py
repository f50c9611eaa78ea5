"""Evaluation jobs: the rule propensity scored against the churn labels.

The rule score is SQL-expressible, which gives every metric an exact
independent check; the same operators evaluate trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import DEFAULT_AS_OF
from churnlens.operators import evaluation as ev
from churnlens.operators.features import rule_propensity
from churnlens.sources.tables import (customers_latest, labels_distinct, tickets_latest,
                                      transactions_distinct)


def rule_scored(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers with a label: actual = is_churned, score = rule propensity."""
    p = rule_propensity(customers_latest(spark, source_dir), transactions_distinct(spark, source_dir),
                        tickets_latest(spark, source_dir), as_of)
    lab = labels_distinct(spark, source_dir).select("customer_id", F.col("is_churned").alias("actual"))
    return p.join(lab, "customer_id").select("customer_id", "actual",
                                             F.col("propensity").alias("score"))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.binary_metrics(rule_scored(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.confusion_matrix(rule_scored(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.classification_report(rule_scored(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_curve(rule_scored(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.pr_curve(rule_scored(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_auc(rule_scored(spark, source_dir))
