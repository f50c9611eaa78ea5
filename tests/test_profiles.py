"""The four customer profiles value by value, on three customers made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import features
from churnlens.sources.schemas import SCHEMAS

PROFILES = {name: getattr(features, name) for name in ("features_sql", "features_visual", "features_core", "customer_features_wide")}


def tables(spark):
    """A busy customer, one without any history and one whose fields are nearly all null."""
    day = lambda days: dt.date(2024, 1, 1) - dt.timedelta(days=days)
    rows = {
        "customers": [
            {"customer_id": "a", "first_name": "Ann", "last_name": "Lee", "province": "ON", "subscription_type": "Premium",
             "monthly_charges": Decimal(50), "total_charges": Decimal(600), "contract_length": 24, "payment_method": "PayPal",
             "paperless_billing": True, "auto_pay": False, "account_creation_date": day(365), "last_login_date": day(10),
             "date_of_birth": dt.date(1990, 1, 2), "referral_code": "X"},
            {"customer_id": "b", "province": "BC", "subscription_type": "Basic", "monthly_charges": Decimal(20), "total_charges": Decimal(40),
             "contract_length": 12, "payment_method": "Credit Card", "account_creation_date": day(99), "auto_pay": True,
             "date_of_birth": dt.date(2000, 1, 1)},
            {"customer_id": "c", "account_creation_date": day(0)}],
        "account_transactions": [
            {"transaction_type": kind, "status": status, "amount": Decimal(amount), "transaction_date": day(days), "payment_method": method}
            for kind, status, amount, days, method in [
                ("Payment", "Completed", 100, 20, "PayPal"), ("Payment", "Completed", 40, 50, "Credit Card"),
                ("Payment", "Failed", 30, 80, "PayPal"), ("Refund", "Completed", -20, 122, "PayPal")]],
        "support_tickets": [
            {"created_date": day(days), "issue_category": category, "priority": priority, "status": status, "satisfaction_score": score,
             "resolution_time_hours": hours, "first_response_time_hours": 1, "escalated": escalated, "channel": channel}
            for days, category, priority, status, score, hours, escalated, channel in [
                (5, "Billing", "High", "Open", None, None, True, "Phone"), (40, "Cancellation", "Low", "Resolved", 2, 10, False, "Chat"),
                (70, "Technical", "Critical", "Closed", 5, 20, False, "Chat"), (200, "Billing", "Medium", "Resolved", 4, 60, False, "Email")]],
        "churn_labels": [{"customer_id": "a", "is_churned": True}, {"customer_id": "b", "is_churned": False}]}
    for name, key in (("account_transactions", "transaction_id"), ("support_tickets", "ticket_id")):
        rows[name] = [{key: f"{i}", "customer_id": "a", **r} for i, r in enumerate(rows[name])]
    return [spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in some], SCHEMAS[name]) for name, some in rows.items()]

# For customers a, b and c, each value checked by hand against the rows above.
EXPECTED = {
    "features_sql": {
        "monthly_charges": (50, 20, None), "total_charges": (600, 40, None), "contract_length": (24, 12, None),
        "account_age_days": (365, 99, 0), "days_since_last_login": (10, 999, 999), "never_logged_in": (0, 1, 1), "age": (33, 24, None),
        "total_transactions": (4, 0, 0), "total_amount": (140, 0, 0), "avg_amount": (56.6666667, 0, 0), "std_amount": (37.859389, 0, 0),
        "failure_rate": (0.25, 0, 0), "days_since_last_transaction": (20, 999, 999), "failed_transactions": (1, 0, 0),
        "total_tickets": (4, 0, 0), "avg_satisfaction": (3.66666667, 3, 3), "min_satisfaction": (2, 3, 3),
        "avg_resolution_time": (30, 24, 24), "billing_tickets": (2, 0, 0), "technical_tickets": (1, 0, 0),
        "cancellation_tickets": (1, 0, 0), "customer_value_score": (60, 4, 0), "risk_score": (0.25, 0.1, 0.1),
        "subscription_type": ('Premium', 'Basic', None), "province": ('ON', 'BC', None),
        "payment_method": ('PayPal', 'Credit Card', None), "paperless_billing": (1, 0, 0), "auto_pay": (0, 1, 0),
        "is_churned": (True, False, False)},
    "features_visual": {
        "monthly_charges": (50, 20, 0), "total_charges": (600, 40, 0), "contract_length": (24, 12, 0), "account_age_days": (365, 99, 0),
        "days_since_last_login": (10, 0, 0), "never_logged_in": (0, 1, 1), "age": (34, 24, 0), "total_transactions": (4, 0, 0),
        "total_amount": (150, 0, 0), "avg_amount": (37.5, 0, 0), "std_amount": (49.244289, 0, 0), "failure_rate": (0.25, 0, 0),
        "days_since_last_transaction": (20, 0, 0), "failed_transactions": (1, 0, 0), "total_tickets": (4, 0, 0),
        "avg_satisfaction": (3.66666667, 0, 0), "min_satisfaction": (2, 0, 0), "avg_resolution_time": (30, 0, 0),
        "billing_tickets": (2, 0, 0), "technical_tickets": (1, 0, 0), "cancellation_tickets": (1, 0, 0),
        "customer_value_score": (168.7, 19.8, 0), "risk_score": (1.00833333, 0, 0), "subscription_type": ('Premium', 'Basic', 'Unknown'),
        "province": ('ON', 'BC', 'Unknown'), "payment_method": ('PayPal', 'Credit Card', 'Unknown'), "paperless_billing": (1, 0, 0),
        "auto_pay": (0, 1, 0), "is_churned": (True, False, None)},
    "features_core": {
        "monthly_charges": (50, 20, 0), "total_charges": (600, 40, 0), "contract_length": (24, 12, 0), "account_age_days": (365, 99, 0),
        "days_since_last_login": (10, 0, 0), "never_logged_in": (0, 1, 1), "age": (34, 24, 0), "total_transactions": (4, 0, 0),
        "total_amount": (150, 0, 0), "avg_amount": (37.5, 0, 0), "std_amount": (49.244289, 0, 0), "failure_rate": (0.25, 0, 0),
        "days_since_last_transaction": (20, 0, 0), "failed_transactions": (1, 0, 0), "transactions_last_30d": (1, 0, 0),
        "transactions_last_60d": (2, 0, 0), "transactions_last_90d": (3, 0, 0), "total_tickets": (4, 0, 0),
        "avg_satisfaction": (3.66666667, 0, 0), "min_satisfaction": (2, 0, 0), "avg_resolution_time": (30, 0, 0),
        "billing_tickets": (2, 0, 0), "technical_tickets": (1, 0, 0), "cancellation_tickets": (1, 0, 0),
        "high_priority_tickets": (2, 0, 0), "escalated_tickets": (1, 0, 0), "customer_value_score": (168.7, 56.3, 36.5),
        "engagement_score": (107.3, 111, 111), "risk_score": (0.975, 0, 0), "transaction_consistency": (0.0199027595, 1, 1),
        "support_dependency": (0.0109289617, 0, 0), "subscription_type": ('Premium', 'Basic', 'Unknown'),
        "province": ('ON', 'BC', 'Unknown'), "payment_method": ('PayPal', 'Credit Card', 'Unknown'), "paperless_billing": (1, 0, 0),
        "auto_pay": (0, 1, 0), "is_churned": (True, False, None)},
    "customer_features_wide": {
        "first_name": ('Ann', None, None), "last_name": ('Lee', None, None), "province": ('ON', 'BC', None),
        "subscription_type": ('Premium', 'Basic', None), "monthly_charges": (50, 20, None), "total_charges": (600, 40, None),
        "contract_length": (24, 12, None), "payment_method": ('PayPal', 'Credit Card', None), "paperless_billing": (True, None, None),
        "auto_pay": (False, True, None), "account_creation_date": ('2023-01-01', '2023-09-24', '2024-01-01'),
        "last_login_date": ('2023-12-22', None, None), "days_as_customer": (365, 99, 0), "months_as_customer": (12.1666667, 3.3, 0),
        "days_since_last_login": (10, None, None), "avg_monthly_spend": (49.3150685, 12.1212121, None),
        "months_of_charges_paid": (12, 2, None), "never_logged_in": (0, 1, 1), "inactive_last_30_days": (0, 0, 0),
        "inactive_last_60_days": (0, 0, 0), "came_from_referral": (1, 0, 0), "uses_paperless_billing": (1, 0, 0),
        "uses_auto_pay": (0, 1, 0), "age": (34, 24, None), "is_basic_subscriber": (0, 1, 0), "is_premium_subscriber": (1, 0, 0),
        "is_enterprise_subscriber": (0, 0, 0), "total_transactions": (4, 0, 0), "successful_payments": (140, 0, 0),
        "total_refunds": (20, 0, 0), "failed_transactions": (1, 0, 0), "transaction_failure_rate": (0.25, 0, 0),
        "avg_payment_amount": (56.6666667, 0, 0), "payment_amount_stddev": (37.859389, 0, 0),
        "last_transaction_date": ('2023-12-12', None, None), "first_transaction_date": ('2023-09-01', None, None),
        "active_months": (4, 0, 0), "transactions_last_30_days": (1, 0, 0), "transactions_last_60_days": (2, 0, 0),
        "transactions_last_90_days": (3, 0, 0), "unique_payment_methods": (2, 0, 0), "avg_payment_last_30_days": (100, 0, 0),
        "avg_payment_30_60_days_ago": (40, 0, 0), "total_support_tickets": (4, 0, 0), "open_tickets": (1, 0, 0),
        "resolved_tickets": (2, 0, 0), "billing_tickets": (2, 0, 0), "technical_tickets": (1, 0, 0), "cancellation_tickets": (1, 0, 0),
        "account_tickets": (0, 0, 0), "high_priority_tickets": (1, 0, 0), "critical_priority_tickets": (1, 0, 0),
        "avg_satisfaction_score": (3.66666667, 0, 0), "min_satisfaction_score": (2, 0, 0), "low_satisfaction_tickets": (1, 0, 0),
        "avg_resolution_time_hours": (30, 0, 0), "max_resolution_time_hours": (60, 0, 0), "escalated_tickets": (1, 0, 0),
        "escalation_rate": (0.25, 0, 0), "tickets_last_30_days": (1, 0, 0), "tickets_last_60_days": (2, 0, 0),
        "tickets_last_90_days": (3, 0, 0), "unique_channels_used": (3, 0, 0), "first_ticket_date": ('2023-06-15', None, None),
        "last_ticket_date": ('2023-12-27', None, None), "days_since_last_transaction": (20, 999, 999), "transaction_frequency": (4, 0, 0),
        "monetary_value": (140, 0, 0), "recency_score": (1, 1, 1), "frequency_score": (1, 1, 1), "monetary_score": (1, 1, 1),
        "avg_payment_day_of_month": (12.3333333, 15, 15), "payment_day_consistency": (0.577350269, 0, 0),
        "payment_method_changes": (2, 0, 0), "last_failed_payment_date": ('2023-10-13', None, None),
        "failed_payments_last_90_days": (1, 0, 0), "is_churned": (True, False, None)},
}


@pytest.mark.parametrize("name", PROFILES)
def test_every_value_of_a_profile(spark, name):
    found = {r.customer_id: r.asDict() for r in PROFILES[name](*tables(spark)).collect()}
    assert list(found["a"]) == ["customer_id", *EXPECTED[name]] and set(found) == {"a", "b", "c"}
    for column, values in EXPECTED[name].items():
        for customer, value in zip("abc", values, strict=True):
            got = found[customer][column]
            got = str(got) if isinstance(got, dt.date) else float(got) if isinstance(got, Decimal) else got
            assert got == (pytest.approx(value, rel=1e-8) if isinstance(value, float) else value), (column, customer)
