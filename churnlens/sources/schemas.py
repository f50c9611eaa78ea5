"""Declared schemas of the source tables and of the service logs.

Every read goes through one of these, so a job never depends on schema
inference and a malformed file fails loudly instead of drifting types.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """Build a flat schema from "name type, ..." without needing a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, typ = part.split(None, 1)
        typ = typ.strip()
        dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", typ)
        fields.append(StructField(name, DecimalType(int(dec[1]), int(dec[2])) if dec else _SIMPLE[typ]))
    return StructType(fields)


CUSTOMERS = _schema(
    "customer_id string, first_name string, last_name string, email string, phone string, "
    "date_of_birth date, province string, city string, postal_code string, "
    "account_creation_date date, subscription_type string, monthly_charges decimal(10,2), "
    "total_charges decimal(10,2), contract_length int, payment_method string, "
    "paperless_billing boolean, auto_pay boolean, referral_code string, last_login_date date, "
    "account_status string, created_at timestamp_ntz, updated_at timestamp_ntz")

TRANSACTIONS = _schema(
    "transaction_id string, customer_id string, transaction_date date, transaction_type string, "
    "amount decimal(10,2), currency string, payment_method string, status string, "
    "description string, merchant_category string, is_recurring boolean, failure_reason string, "
    "processing_fee decimal(10,2), created_at timestamp_ntz")

TICKETS = _schema(
    "ticket_id string, customer_id string, created_date date, issue_category string, "
    "priority string, status string, resolution_date date, satisfaction_score int, "
    "agent_id string, channel string, first_response_time_hours int, resolution_time_hours int, "
    "escalated boolean, description string, resolution_notes string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz")

LABELS = _schema(
    "customer_id string, churn_date date, is_churned boolean, churn_reason string, "
    "churn_type string, days_since_last_transaction int, last_transaction_date date, "
    "total_customer_value decimal(10,2), customer_lifetime_months double, "
    "win_back_eligible boolean, prediction_date date, actual_churn_date date, "
    "created_at timestamp_ntz, updated_at timestamp_ntz")

SCORE_REQUESTS = _schema(
    "request_id string, received_at timestamp, customer_id string, monthly_charges double, "
    "total_charges double, total_amount double, avg_amount double, std_amount double, "
    "failure_rate double, avg_satisfaction double, min_satisfaction double, "
    "avg_resolution_time double, customer_value_score double, risk_score double, "
    "contract_length int, account_age_days int, days_since_last_login int, "
    "never_logged_in int, age int, total_transactions int, days_since_last_transaction int, "
    "failed_transactions int, total_tickets int, billing_tickets int, technical_tickets int, "
    "cancellation_tickets int, paperless_billing int, auto_pay int, subscription_type string, "
    "province string, payment_method string")

PREDICTION_LOG = _schema(
    "logged_at timestamp, ingested_at timestamp, request_id string, customer_id string, "
    "churn_probability double, will_churn boolean, confidence double, summary string, "
    "model_version string")

FEEDBACK_LOG = _schema(
    "logged_at timestamp, ingested_at timestamp, customer_id string, predicted_churn boolean, "
    "actual_churn boolean, feedback_type string, confidence double, rating int, notes string")

REQUEST_LOG = _schema(
    "logged_at timestamp, ingested_at timestamp, request_id string, peer_ip string, "
    "forwarded_for string, real_ip string, api_key string, endpoint string, http_method string, "
    "duration_ms double, status_code int")

API_KEYS = _schema(
    "api_key string, tier string, is_blocked boolean, issued_at timestamp, label string")

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "account_transactions": TRANSACTIONS,
    "support_tickets": TICKETS,
    "churn_labels": LABELS,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "feedback_log": FEEDBACK_LOG,
    "request_log": REQUEST_LOG,
    "api_keys": API_KEYS,
}

# The four tables of the retention store, parents first.
STORE_TABLES = ["customers", "account_transactions", "support_tickets", "churn_labels"]
ALL_TABLES = list(SCHEMAS)

# Primary key of each store table.
KEYS = {
    "customers": "customer_id",
    "account_transactions": "transaction_id",
    "support_tickets": "ticket_id",
    "churn_labels": "customer_id",
}

# Columns the store declares NOT NULL.
NOT_NULL = {
    "customers": ["customer_id", "first_name", "last_name", "email", "province",
                  "account_creation_date", "subscription_type", "monthly_charges",
                  "payment_method"],
    "account_transactions": ["transaction_id", "customer_id", "transaction_date",
                             "transaction_type", "amount", "payment_method", "status"],
    "support_tickets": ["ticket_id", "customer_id", "created_date", "issue_category",
                        "priority", "status"],
    "churn_labels": ["customer_id", "is_churned", "prediction_date"],
}

# Longest string the store accepts per column.
MAX_LENGTH = {
    "customers": {"customer_id": 20, "first_name": 50, "last_name": 50, "email": 100,
                  "phone": 25, "province": 2, "city": 50, "postal_code": 7,
                  "subscription_type": 20, "payment_method": 20, "referral_code": 20,
                  "account_status": 20},
    "account_transactions": {"transaction_id": 30, "customer_id": 20, "transaction_type": 20,
                             "currency": 3, "payment_method": 20, "status": 20,
                             "merchant_category": 50, "failure_reason": 100},
    "support_tickets": {"ticket_id": 30, "customer_id": 20, "issue_category": 50,
                        "priority": 10, "status": 20, "agent_id": 20, "channel": 20},
    "churn_labels": {"customer_id": 20, "churn_reason": 100, "churn_type": 20},
}
