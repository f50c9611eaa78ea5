"""Monitoring jobs over the service logs: windows, alerts, clients and limits.

Logs are read with their declared schemas; repeated records are dropped by
request_id (prediction and request logs) or as identical rows (feedback).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import alerts, monitoring as mon, served, throttle
from churnlens.sources.tables import customers_latest, distinct_by, labels_distinct, read_table


def predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, source_dir, "prediction_log"), "request_id")


def feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feedback_log").dropDuplicates()


def requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, source_dir, "request_log"), "request_id")


def classify_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.classify_feedback(feedback(spark, source_dir))


def risk_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.risk_band(predictions(spark, source_dir))


def scoring_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.scoring_summary(predictions(spark, source_dir))


def latency_quantiles(spark: SparkSession, source_dir: str, seconds: int = 300) -> DataFrame:
    return mon.latency_quantiles(requests(spark, source_dir), seconds)


def feedback_accuracy(spark: SparkSession, source_dir: str, seconds: int = 3600) -> DataFrame:
    return mon.feedback_accuracy(feedback(spark, source_dir), seconds)


def resolve_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.resolve_clients(requests(spark, source_dir), read_table(spark, source_dir, "api_keys"))


def throttle_window(spark: SparkSession, source_dir: str, limit: int = 60,
                    seconds: int = 60) -> DataFrame:
    return throttle.throttle_window(resolve_clients(spark, source_dir), limit, seconds)


def throttle_bucket(spark: SparkSession, source_dir: str, capacity: float = 10,
                    rate: float = 1.0) -> DataFrame:
    return throttle.throttle_bucket(resolve_clients(spark, source_dir), capacity, rate)


def quota_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return throttle.quota_audit(resolve_clients(spark, source_dir))


def late_event_audit(spark: SparkSession, source_dir: str, delay_seconds: int = 600) -> DataFrame:
    logs = {name: read_table(spark, source_dir, name)
            for name in ("prediction_log", "feedback_log", "request_log")}
    return mon.late_event_audit(logs, delay_seconds)


def no_feedback_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.no_feedback_alert(feedback(spark, source_dir))


def error_rate_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.error_rate_alert(requests(spark, source_dir))


def unbalanced_predictions_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.unbalanced_predictions_alert(predictions(spark, source_dir))


def low_volume_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.low_volume_alert(predictions(spark, source_dir))


def model_drift_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.model_drift_alert(feedback(spark, source_dir))


def high_latency_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.high_latency_alert(requests(spark, source_dir))


def model_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.model_alerts(predictions(spark, source_dir), feedback(spark, source_dir),
                               requests(spark, source_dir))


def score_drift(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Logged probability distribution per model version, with its stability index."""
    return mon.score_drift(predictions(spark, source_dir), bins)


def evaluate_served_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How accurate each model version was, by the outcomes reported since."""
    return served.evaluate_served_predictions(predictions(spark, source_dir), feedback(spark, source_dir))


def revenue_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the monthly revenue that churn is expected to cost comes from."""
    return served.revenue_at_risk(customers_latest(spark, source_dir), predictions(spark, source_dir))


def campaign_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """From which churn probability on contacting customers pays most."""
    return served.campaign_value(predictions(spark, source_dir), labels_distinct(spark, source_dir))
