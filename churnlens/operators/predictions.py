"""Checks and derived values over the append-only prediction log.

Repeated exports copy whole rows, so every operator here first takes the
distinct rows of the columns it needs; with no map column in the projection
that is a hash aggregate keyed by ``prediction_id``, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import half_up
from churnlens.operators.ranking import previous_by_id


def _unique(log: DataFrame, *cols: str) -> DataFrame:
    return log.select("prediction_id", *cols).distinct()


def recompute_band(log: DataFrame) -> DataFrame:
    """Band and flag recomputed from the stored probability; ``changed`` vs stored band."""
    df = _unique(log, "churn_probability", "risk_category")
    band = rules.risk_band(F.col("churn_probability"))
    return df.select(
        "prediction_id", "churn_probability", band.alias("risk_category"),
        rules.churn_flag(band).alias("will_cancel"),
        (~band.eqNullSafe(F.col("risk_category"))).alias("changed"))


def validate_predictions(log: DataFrame) -> DataFrame:
    """Validity flags per stored prediction."""
    rows = log.select("prediction_id", "churn_probability", "risk_category", "will_cancel",
                      "recommendation_type",
                      F.coalesce(F.size("explainability_json") > 0, F.lit(False)).alias("_has")
                      ).distinct()
    p = F.col("churn_probability")
    prob_ok = F.coalesce(p.between(0, 100), F.lit(False))
    band_ok = F.coalesce(F.col("risk_category").isin("Low", "Medium", "High"), F.lit(False))
    computed = rules.risk_band(F.when(prob_ok, p))
    consistent = F.coalesce(band_ok & (F.col("risk_category") == computed), F.lit(False))
    flag_ok = F.coalesce(
        computed.isNotNull() & (F.col("will_cancel") == rules.churn_flag(computed)), F.lit(False))
    offer_ok = F.coalesce(F.col("recommendation_type").rlike(r"\S"), F.lit(False))
    return rows.select(
        "prediction_id", prob_ok.alias("probability_valid"), band_ok.alias("band_valid"),
        consistent.alias("band_consistent"), flag_ok.alias("flag_consistent"),
        offer_ok.alias("offer_present"), F.col("_has").alias("has_explanation"),
        (prob_ok & band_ok & consistent & flag_ok & offer_ok).alias("is_valid"))


def confidence_bounds(log: DataFrame) -> DataFrame:
    """Heuristic Wald band and fixed -/+5 band per stored probability."""
    df = _unique(log, "churn_probability").filter(F.col("churn_probability").isNotNull())
    wald = rules.wald_bounds(F.col("churn_probability") / 100)
    fixed = rules.fixed_bounds(F.col("churn_probability"))
    return df.select(
        "prediction_id", "churn_probability",
        wald["lower"].alias("wald_lower"), wald["upper"].alias("wald_upper"),
        fixed["lower"].alias("fixed_lower"), fixed["upper"].alias("fixed_upper"))


def prediction_change(log: DataFrame, threshold: int = 5) -> DataFrame:
    """Change of each prediction from the same customer's previous one (by id)."""
    df = _unique(log, "customer_id", "churn_probability", "risk_category")
    prev = previous_by_id(df, "customer_id", "prediction_id", ["churn_probability", "risk_category"])
    has_prev = F.col("previous_prediction_id").isNotNull()
    change = F.when(has_prev, F.coalesce(F.col("churn_probability"), F.lit(0))
                    - F.coalesce(F.col("previous_churn_probability"), F.lit(0))).otherwise(F.lit(0))
    change = half_up(change, 2, 6)
    trend = (F.when(~has_prev, "new").when(change > threshold, "increasing")
             .when(change < -threshold, "decreasing").otherwise("stable"))
    moved = has_prev & ~F.col("risk_category").eqNullSafe(F.col("previous_risk_category"))
    return prev.select(
        "prediction_id", "customer_id", "previous_prediction_id",
        change.alias("probability_change"), trend.alias("trend"), moved.alias("category_changed"))
