"""churnlens: customer-retention analytics on Spark.

Per-customer features, segments and reports, data-quality checks, churn
models trained with Spark ML, scoring with per-feature explanations, and
monitoring of the scoring service's logs, all as DataFrame jobs.
"""

from churnlens.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
