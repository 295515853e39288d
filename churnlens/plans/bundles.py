"""Whole dashboards in one run: every panel from one shared input.

The latest-prediction view is computed once and its columns that panels need
are written to the shared folder; every panel then reads its own columns of
that copy.  Batch results are a stored table, which panels read directly.  Panels come back as one long table of (panel, row as JSON) so a
single action produces the whole dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators import analytics, batches
from churnlens.sources.storage import materialize, run_folder

# Columns of the latest-prediction view that the panels read.
PANEL_COLUMNS = [
    "customer_id", "tenure_months", "monthly_total_spend", "avg_usage_hours_per_week", "customer_support_interactions",
    "satisfaction_score", "income_level", "device_type", "payment_mode", "prediction_id", "churn_probability",
    "risk_category", "will_cancel", "recommendation_type"]


def _long(panel: str, df: DataFrame, key: str | None = None) -> DataFrame:
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(panel).alias("panel"), k.alias("job_id"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))


def dashboard_snapshot(view: DataFrame, log: DataFrame, customers: DataFrame, history: DataFrame,
                       current_month: str) -> DataFrame:
    """KPIs, distributions, breakdowns, segments, budget, velocity and trend in one table."""
    shared = materialize(view.select(*PANEL_COLUMNS), f"{run_folder(view.sparkSession, 'dashboard')}/view")
    segments = analytics.customer_segments(shared)
    panels = [
        ("dashboard_kpis", analytics.dashboard_kpis(shared)),
        ("risk_distribution", analytics.risk_distribution(shared)),
        ("risk_histogram", analytics.risk_histogram(shared)),
        ("churn_by_income", analytics.churn_by(shared, "income_level")),
        ("churn_by_device", analytics.churn_by(shared, "device_type")),
        ("churn_by_payment", analytics.churn_by(shared, "payment_mode")),
        ("churn_by_spend", analytics.churn_by_spend(shared)),
        ("churn_by_tenure", analytics.churn_by_tenure(shared)),
        ("churn_by_satisfaction", analytics.churn_by_satisfaction(shared)),
        ("spend_usage_matrix", analytics.spend_usage_matrix(shared)),
        ("customer_segments", segments),
        ("top_segment", analytics.top_segment(segments)),
        ("offer_budget", analytics.offer_budget(shared)),
        ("cohort_summary", analytics.cohort_summary(shared)),
        ("risk_velocity", analytics.risk_velocity(log, customers, history)),
        ("churn_trend", analytics.churn_trend(history, log, current_month)),
    ]
    out = None
    for name, df in panels:
        part = _long(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def bulk_insights_bundle(results: DataFrame) -> DataFrame:
    """Every batch insight panel and top list for every batch; each panel scans only its own columns."""
    panels = [
        ("batch_kpis", batches.batch_kpis(results)),
        ("batch_risk_distribution", batches.batch_risk_distribution(results)),
        ("batch_probability_buckets", batches.batch_probability_buckets(results)),
        ("batch_revenue_by_risk", batches.batch_revenue_by_risk(results)),
        ("batch_recommendation_counts", batches.batch_recommendation_counts(results)),
        ("batch_risk_crosstab", batches.batch_risk_crosstab(results, "device_type")),
        ("batch_tenure_crosstab", batches.batch_tenure_crosstab(results)),
        ("batch_satisfaction_profile", batches.batch_satisfaction_profile(results)),
        ("batch_engagement_by_risk", batches.batch_engagement_by_risk(results)),
        ("batch_top_risk", batches.batch_top_risk(results)),
        ("batch_top_spend", batches.batch_top_spend(results)),
        ("batch_low_engagement", batches.batch_low_engagement(results)),
    ]
    out = None
    for name, df in panels:
        part = _long(name, df, "job_id")
        out = part if out is None else out.unionByName(part)
    return out
