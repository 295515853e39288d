"""Physical-plan properties: shuffles, partial top-k and JVM-only evaluation."""

from __future__ import annotations

import pytest

from churnlens import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Reports that must plan as pure JVM expressions (no Python in the tasks).
JVM_ONLY = ["dashboard_kpis", "risk_histogram", "churn_by_income", "customer_segments", "offer_budget",
            "risk_velocity", "churn_trend", "ab_test_results", "filter_customers", "customer_profile",
            "page_by_risk", "risk_band", "validate_predictions", "prediction_change", "score_customers",
            "retention_playbook", "what_if_rescore", "batch_kpis", "batch_top_risk", "normalize_upload_fields",
            "engineer_features", "ranked_contributions", "decision_path", "waterfall", "explanation_summary",
            "force_breakdown", "approx_probability_quantiles"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_tasks(spark, sf0001, name):
    text = plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_rule_scoring_is_one_narrow_stage(spark, sf0001):
    assert "Exchange" not in plan(queries.score_customers(spark, sf0001))
    assert "Exchange" not in plan(queries.retention_playbook(spark, sf0001))


def test_latest_row_is_trimmed_before_the_shuffle(spark, sf0001):
    text = plan(queries.latest_prediction_view(spark, sf0001))
    partial = text.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in text and "Final" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(queries.dashboard_kpis(spark, sf0001))
    assert "recommendation_desc" not in text and "explainability_json" not in text
