"""Every job by name: each takes (spark, source_dir) and returns a DataFrame.

Used by the command line (``python -m churnlens``) and the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans import (evaluation_jobs, feature_jobs, model_jobs, monitor_jobs,
                             prep_jobs, quality_jobs, report_jobs, store_jobs)
from churnlens.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "load_source_tables": store_jobs.load_source_tables,
    "export_tables_csv": store_jobs.export_tables_csv,
    "describe_tables": store_jobs.describe_tables,
    "delete_customers": store_jobs.delete_customers,
    "lookup_customers": store_jobs.lookup_customers,
    "refresh_retention_store": store_jobs.refresh_retention_store,
    "customer_summary": feature_jobs.customer_summary,
    "transaction_summary": feature_jobs.transaction_summary,
    "support_summary": feature_jobs.support_summary,
    "transaction_metrics": feature_jobs.transaction_metrics,
    "support_metrics": feature_jobs.support_metrics,
    "customer_lifecycle": feature_jobs.customer_lifecycle,
    "rfm_scores": feature_jobs.rfm_scores,
    "payment_patterns": feature_jobs.payment_patterns,
    "customer_features_wide": feature_jobs.customer_features_wide,
    "features_sql": feature_jobs.features_sql,
    "features_visual": feature_jobs.features_visual,
    "features_core": feature_jobs.features_core,
    "composite_scores": feature_jobs.composite_scores,
    "monthly_feature_snapshots": feature_jobs.monthly_feature_snapshots,
    "feature_drift": feature_jobs.feature_drift,
    "rolling_avg_amount": feature_jobs.rolling_avg_amount,
    "value_tier": feature_jobs.value_tier,
    "net_charges": feature_jobs.net_charges,
    "rule_propensity": feature_jobs.rule_propensity,
    "enrich_labels": feature_jobs.enrich_labels,
    "customer_activity": feature_jobs.customer_activity,
    "dataset_summary": report_jobs.dataset_summary,
    "customer_segments": report_jobs.customer_segments,
    "segment_churn": report_jobs.segment_churn,
    "seasonal_patterns": report_jobs.seasonal_patterns,
    "cohort_retention": report_jobs.cohort_retention,
    "feature_correlations": report_jobs.feature_correlations,
    "correlation_matrix": report_jobs.correlation_matrix,
    "churn_rate_by": report_jobs.churn_rate_by,
    "churn_by_quantile": report_jobs.churn_by_quantile,
    "profile_by_churn": report_jobs.profile_by_churn,
    "histograms": report_jobs.histograms,
    "tickets_by_churn": report_jobs.tickets_by_churn,
    "monthly_transactions": report_jobs.monthly_transactions,
    "value_shares": report_jobs.value_shares,
    "satisfaction_by_category": report_jobs.satisfaction_by_category,
    "retention_targets": report_jobs.retention_targets,
    "payment_failure_impact": report_jobs.payment_failure_impact,
    "churn_survival": report_jobs.churn_survival,
    "data_quality_report": quality_jobs.data_quality_report,
    "check_constraints": quality_jobs.check_constraints,
    "orphan_rows": quality_jobs.orphan_rows,
    "negative_values": quality_jobs.negative_values,
    "validate_features": quality_jobs.validate_features,
    "validate_requests": quality_jobs.validate_requests,
    "impute_median": prep_jobs.impute_median,
    "one_hot_encode": prep_jobs.one_hot_encode,
    "label_encode": prep_jobs.label_encode,
    "standardize": prep_jobs.standardize,
    "stratified_split": prep_jobs.stratified_split,
    "binary_metrics": evaluation_jobs.binary_metrics,
    "confusion_matrix": evaluation_jobs.confusion_matrix,
    "classification_report": evaluation_jobs.classification_report,
    "roc_curve": evaluation_jobs.roc_curve,
    "pr_curve": evaluation_jobs.pr_curve,
    "roc_auc": evaluation_jobs.roc_auc,
    "classify_feedback": monitor_jobs.classify_feedback,
    "risk_band": monitor_jobs.risk_band,
    "scoring_summary": monitor_jobs.scoring_summary,
    "latency_quantiles": monitor_jobs.latency_quantiles,
    "feedback_accuracy": monitor_jobs.feedback_accuracy,
    "resolve_clients": monitor_jobs.resolve_clients,
    "throttle_window": monitor_jobs.throttle_window,
    "throttle_bucket": monitor_jobs.throttle_bucket,
    "quota_audit": monitor_jobs.quota_audit,
    "late_event_audit": monitor_jobs.late_event_audit,
    "no_feedback_alert": monitor_jobs.no_feedback_alert,
    "error_rate_alert": monitor_jobs.error_rate_alert,
    "unbalanced_predictions_alert": monitor_jobs.unbalanced_predictions_alert,
    "low_volume_alert": monitor_jobs.low_volume_alert,
    "model_drift_alert": monitor_jobs.model_drift_alert,
    "high_latency_alert": monitor_jobs.high_latency_alert,
    "model_alerts": monitor_jobs.model_alerts,
    "score_drift": monitor_jobs.score_drift,
    "evaluate_served_predictions": monitor_jobs.evaluate_served_predictions,
    "revenue_at_risk": monitor_jobs.revenue_at_risk,
    "campaign_value": monitor_jobs.campaign_value,
    "train_churn_model_visual": model_jobs.train_churn_model_visual,
    "train_churn_model_sql": model_jobs.train_churn_model_sql,
    "train_churn_model_tuned": model_jobs.train_churn_model_tuned,
    "train_logistic": model_jobs.train_logistic,
    "train_forest": model_jobs.train_forest,
    "train_boosted": model_jobs.train_boosted,
    "cross_validate": model_jobs.cross_validate,
    "compare_feature_profiles": model_jobs.compare_feature_profiles,
    "retrain_with_feedback": model_jobs.retrain_with_feedback,
    "score_customers": model_jobs.score_customers,
    "score_customers_sql": model_jobs.score_customers_sql,
    "explain_customers": model_jobs.explain_customers,
    "linear_attributions": model_jobs.linear_attributions,
    "tree_attributions": model_jobs.tree_attributions,
    "top_factors": model_jobs.top_factors,
    "explanation_summary": model_jobs.explanation_summary,
    "global_attributions": model_jobs.global_attributions,
    "feature_importance": model_jobs.feature_importance,
    "model_info": model_jobs.model_info,
    "align_features": model_jobs.align_features,
    "score_requests_batch": model_jobs.score_requests_batch,
    "score_request_stream": stream_jobs.score_request_stream,
    "ingest_feedback_stream": stream_jobs.ingest_feedback_stream,
    "ingest_service_logs": stream_jobs.ingest_service_logs,
    "prediction_mix": stream_jobs.prediction_mix,
    "request_stats": stream_jobs.request_stats,
    "latency_quantiles_approx": stream_jobs.latency_quantiles_approx,
}

# Jobs that train models or run streams: slow on a laptop, and they write
# bundles, checkpoints and sinks under the shared folder.
HEAVY = {name for name, job in JOBS.items()
         if job.__module__.endswith(("model_jobs", "streaming.jobs"))}
