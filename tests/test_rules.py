"""Rule scoring, bands, offers, bounds, A/B buckets: hand-computed cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from churnlens.operators import scoring

CUSTOMER_DDL = ("customer_id string, age int, income_level string, number_of_subscriptions int, "
                "tenure_months int, monthly_total_spend decimal(10,2), avg_usage_hours_per_week decimal(5,2), "
                "app_switch_frequency int, customer_support_interactions int, satisfaction_score int, "
                "discount_used boolean, device_type string, payment_mode string")


def customer(cid, support, sat, spend, usage, tenure, switches=5):
    return (cid, 30, "Medium", 1, tenure, Decimal(str(spend)), Decimal(str(usage)), switches, support, sat,
            False, "Android", "UPI")


# support, satisfaction, spend, usage, tenure -> score, band, playbook action
CASES = [
    (3, 2, 79.5, 14.5, 8, "44.99", "Medium", "Feedback Loop & Nudge"),
    (1, 8, 120, 25, 20, "0.00", "Low", "Loyalty Reinforcement"),
    (8, 1, 50, 10, 12, "100.00", "High", "High Touch Intervention"),
    (4, 4, 50, 10, 12, "43.00", "Medium", "Feedback Loop & Nudge"),
    (0, 9, 50, 20, 24, "0.00", "Low", "Loyalty Reinforcement"),
    (5, 2, 120, 20, 24, "71.40", "High", "High Touch Intervention"),
    (0, 10, 50, 20, 24, "0.00", "Low", "Loyalty Reinforcement"),
]


def test_rule_cases(spark):
    rows = [customer(str(i), *c[:5]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, CUSTOMER_DDL)
    out = {r["customer_id"]: r for r in scoring.score_customers(df).collect()}
    for i, c in enumerate(CASES):
        r = out[str(i)]
        assert r["churn_probability"] == Decimal(c[5])
        assert r["risk_category"] == c[6]
        assert r["recommendation_type"] == c[7]
        assert r["will_cancel"] == (1 if c[6] in ("High", "Medium") else 0)
        assert r["model_version"] == "rule"


def test_playbook_covers_all_eight_actions(spark):
    # High/Medium, usage < 10, spend > 100 -> Plan Optimization, even with high support.
    rows = [
        customer("plan", 8, 1, 150, 5, 24),
        customer("touch", 8, 1, 50, 10, 12),
        customer("early", 6, 4, 100, 10, 2),
        customer("winback", 6, 4, 100, 10, 24),
        customer("feedback", 3, 2, 79.5, 14.5, 8),
        customer("premium", 5, 6, 200, 10, 24),
        customer("proactive", 5, 6, 100, 10, 24),
        customer("loyal", 0, 9, 50, 20, 24),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_DDL)
    got = {r["customer_id"]: r["recommendation_type"] for r in scoring.retention_playbook(df).collect()}
    assert got == {
        "plan": "Plan Optimization", "touch": "High Touch Intervention", "early": "Early-Stage Retainer",
        "winback": "Contract Win-back Offer", "feedback": "Feedback Loop & Nudge",
        "premium": "Premium Account Review", "proactive": "Proactive Engagement Plan",
        "loyal": "Loyalty Reinforcement"}


def test_rule_explanation_values(spark):
    df = spark.createDataFrame([customer("a", 3, 2, 79.5, 14.5, 8)], CUSTOMER_DDL)
    m = scoring.rule_explanation(df).collect()[0]["explainability_json"]
    assert m == {"Customer_Support_Interactions": 0.3, "Satisfaction_Score": 0.4,
                 "Avg_Usage_Hours_Per_Week": -0.29, "Monthly_Total_Spend": 0.16}


def test_ab_assignment_requires_distinct_versions(spark):
    df = spark.createDataFrame([customer("1", 1, 1, 1, 1, 1)], CUSTOMER_DDL)
    with pytest.raises(ValueError):
        scoring.assign_model_version(df, "v1", "v1", 20)


def test_what_if_skips_invalid_scenarios(spark):
    df = spark.createDataFrame([customer("w", 5, 2, 120, 20, 24)], CUSTOMER_DDL)
    scenarios = spark.createDataFrame(
        [(1, "happier", 10, 0, None, True), (2, "bad", 11, None, None, None), (3, "none", None, None, None, None)],
        "scenario_id int, scenario_name string, satisfaction_score int, customer_support_interactions int, "
        "monthly_total_spend decimal(10,2), discount_used boolean")
    got = {r["scenario_id"]: r for r in scoring.what_if(df, scenarios).collect()}
    assert set(got) == {1, 3}
    assert got[1]["baseline_probability"] == Decimal("71.40")
    assert got[1]["churn_probability"] == Decimal("0.00")
    assert got[1]["change"] == Decimal("-71.40")
    assert got[3]["change"] == Decimal("0.00")


def test_zero_is_missing_option(spark):
    df = spark.createDataFrame([customer("z", 0, 0, 50, 20, 24)], CUSTOMER_DDL)
    kept = scoring.score_customers(df).first()
    legacy = scoring.score_customers(df, zero_is_missing=True).first()
    assert kept["churn_probability"] == Decimal("15.00")
    # Zero support and satisfaction read as the defaults 3 and 3: +45 and -30 points.
    assert legacy["churn_probability"] == Decimal("30.00")


def test_histogram_and_spend_options(spark):
    from churnlens.operators import analytics

    df = spark.createDataFrame([(None, Decimal("50.50")), (Decimal("5.00"), Decimal("19.99"))],
                               "churn_probability decimal(5,2), monthly_total_spend decimal(10,2)")
    df = df.withColumn("will_cancel", F.lit(0))
    assert {r["risk_bucket"] for r in analytics.risk_histogram(df, scored_only=True).collect()} == {"0-10%"}
    buckets = {r["spend_bucket"] for r in analytics.churn_by_spend(df).collect()}
    assert buckets == {"Over $100", "Under $20"}
    assert {r["spend_bucket"] for r in analytics.churn_by_spend(df, contiguous=True).collect()} == {
        "$51 - $100", "Under $20"}


def test_playbook_rationale_has_five_parts(spark):
    df = spark.createDataFrame([customer("r", 8, 1, 150, 5, 24)], CUSTOMER_DDL)
    desc = scoring.retention_playbook(df).first()["recommendation_desc"]
    parts = desc.split("\n")
    assert [p.split(":")[0] for p in parts] == ["Reason", "Action", "Priority", "Expected impact", "Next step"]
    assert "5.00 hours" in parts[0] and "Pays 150.00" in parts[0]
    assert parts[2] == "Priority: Urgent"
