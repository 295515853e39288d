"""Explanation reports on a known attribution vector."""

from __future__ import annotations

from decimal import Decimal

import pytest

from churnlens.operators import explain

VALUES = [-0.10, 0.08, 0.12, -0.05, 0.15, 0.03, -0.02, 0.10, 0.08, 0.06, 0.02, -0.01]


@pytest.fixture()
def expl(spark):
    names = explain.FEATURE_ORDER[:len(VALUES)]
    log = spark.createDataFrame(
        [(1, Decimal("91.00"), dict(zip(names, VALUES)), "v1"), (1, Decimal("91.00"), dict(zip(names, VALUES)), "v1"),
         (2, Decimal("10.00"), {"Age": 0.5}, "rule"), (3, Decimal("10.00"), {}, "v1")],
        "prediction_id bigint, churn_probability decimal(5,2), explainability_json map<string,double>, "
        "model_version string")
    return explain.explanations(log)


def test_only_model_explanations_once(expl):
    assert [r["prediction_id"] for r in expl.collect()] == [1]


def test_decision_path_and_waterfall(expl):
    path = sorted(explain.decision_path(expl, 0.45).collect(), key=lambda r: r["step"])
    assert len(path) == 12 and path[-1]["cumulative"] == pytest.approx(0.91)
    assert [r["direction"] for r in path[:2]] == ["down", "up"]
    water = sorted(explain.waterfall(expl, 0.45, 5).collect(), key=lambda r: r["step"])
    assert water[0]["type"] == "base" and len(water) == 6
    assert water[-1]["cumulative"] == pytest.approx(0.80)


def test_rankings(expl):
    ranked = sorted(explain.ranked_contributions(expl, 5).collect(), key=lambda r: r["rank"])
    names = explain.FEATURE_ORDER
    # Fifth and third features lead; ties at 0.10 keep feature order.
    assert [r["feature"] for r in ranked] == [names[4], names[2], names[0], names[7], names[1]]
    assert ranked[0]["strength"] == "weak" and ranked[0]["direction"] == "increases"
    summary = explain.explanation_summary(expl, 3).first()
    assert summary["top_features"] == [names[4], names[2], names[0]]
    assert summary["directions"] == ["increases", "increases", "decreases"]
    assert summary["predicted_class"] == 1 and summary["confidence"] == pytest.approx(0.91)


def test_force_breakdown(expl):
    row = explain.force_breakdown(expl, 0.45).first()
    assert row["total"] == pytest.approx(0.46) and row["output_value"] == pytest.approx(0.91)
    assert [p["value"] for p in row["positive"]][:2] == [0.15, 0.12]
    assert [p["value"] for p in row["negative"]][0] == -0.10
