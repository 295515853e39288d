"""Range and domain checks of customer rows against the documented valid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Valid category values, compared exactly.
INCOME_LEVELS = ["Low", "Medium", "High"]
DEVICE_TYPES = ["Android", "iOS", "Web"]
PAYMENT_MODES = ["Credit Card", "UPI", "Debit Card", "Wallet"]


def _ok(cond):
    return F.coalesce(cond, F.lit(False))


def subscriber_checks() -> list:
    """(name, passes) pairs in reporting order; NULL fails its check."""
    c = F.col
    return [
        ("customer_id", _ok(F.length(c("customer_id")).between(1, 50))),
        ("age", _ok(c("age").between(18, 100))),
        ("income_level", _ok(c("income_level").isin(*INCOME_LEVELS))),
        ("number_of_subscriptions", _ok(c("number_of_subscriptions") >= 1)),
        ("tenure_months", _ok(c("tenure_months") >= 0)),
        ("monthly_total_spend", _ok(c("monthly_total_spend") >= 0)),
        ("avg_usage_hours_per_week", _ok(c("avg_usage_hours_per_week").between(0, 168))),
        ("app_switch_frequency", _ok(c("app_switch_frequency") >= 0)),
        ("customer_support_interactions", _ok(c("customer_support_interactions") >= 0)),
        ("satisfaction_score", _ok(c("satisfaction_score").between(1, 10))),
        ("device_type", _ok(c("device_type").isin(*DEVICE_TYPES))),
        ("payment_mode", _ok(c("payment_mode").isin(*PAYMENT_MODES))),
    ]


def validate_subscribers(customers: DataFrame) -> DataFrame:
    """Names of the failed checks per customer, in check order."""
    failed = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in subscriber_checks()]),
                      lambda x: x.isNotNull())
    return customers.select("customer_id", failed.alias("violations")).withColumn(
        "n_violations", F.size("violations").cast("int"))
