"""Rule scoring of customers, what-if rescoring and A/B model assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.hashing import ab_bucket
from churnlens.functions.numeric import half_up
from churnlens.operators.joins import join_small


def _c(name):
    return F.col(name)


# Defaults that replace a stored zero when zeros are read as missing values.
ZERO_DEFAULTS = {"age": 35, "number_of_subscriptions": 1, "tenure_months": 12, "monthly_total_spend": 75,
                 "avg_usage_hours_per_week": 15, "app_switch_frequency": 5,
                 "customer_support_interactions": 3, "satisfaction_score": 3}


def zeros_as_missing(customers: DataFrame) -> DataFrame:
    """Replace stored zeros by the input defaults (the optional legacy reading).

    By default zeros are kept: 0 support tickets is a real value.  Some
    stored customer tables used 0 for "unknown"; this reads them that way.
    """
    return customers.withColumns({
        c: F.when(F.col(c) == 0, F.lit(v).cast(customers.schema[c].dataType)).otherwise(F.col(c))
        for c, v in ZERO_DEFAULTS.items() if c in customers.columns})


def with_rule_score(df: DataFrame, out: str = "churn_probability") -> DataFrame:
    p = rules.rule_score(_c("customer_support_interactions"), _c("satisfaction_score"),
                         _c("monthly_total_spend"), _c("avg_usage_hours_per_week"))
    return df.withColumn(out, p)


def with_band(df: DataFrame, prob: str = "churn_probability") -> DataFrame:
    band = rules.risk_band(_c(prob))
    return df.withColumn("risk_category", band).withColumn("will_cancel", rules.churn_flag(band))


def playbook(df: DataFrame) -> "F.Column":
    return rules.playbook_type(_c("risk_category"), _c("avg_usage_hours_per_week"),
                               _c("monthly_total_spend"), _c("customer_support_interactions"),
                               _c("satisfaction_score"), _c("tenure_months"))


def playbook_desc(kind) -> "F.Column":
    return rules.playbook_description(kind, _c("risk_category"), _c("avg_usage_hours_per_week"),
                                      _c("monthly_total_spend"), _c("customer_support_interactions"),
                                      _c("satisfaction_score"), _c("tenure_months"),
                                      _c("app_switch_frequency"))


def rule_risk_score(customers: DataFrame) -> DataFrame:
    return with_rule_score(customers, "risk_score").select("customer_id", "risk_score")


def basic_offer(customers: DataFrame) -> DataFrame:
    df = with_rule_score(customers, "risk_score").withColumn(
        "risk_category", rules.risk_band(_c("risk_score")))
    offer = rules.basic_offer(_c("risk_category"))
    return df.select("customer_id", "risk_score", "risk_category",
                     offer["recommendation_type"].alias("recommendation_type"),
                     offer["priority"].alias("priority"))


def retention_playbook(customers: DataFrame) -> DataFrame:
    df = with_band(with_rule_score(customers))
    df = df.withColumn("recommendation_type", playbook(df))
    return df.select("customer_id", "churn_probability", "risk_category", "recommendation_type",
                     rules.playbook_priority(_c("risk_category")).alias("priority"),
                     playbook_desc(_c("recommendation_type")).alias("recommendation_desc"))


def rule_explanation(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", rules.rule_explanation(
        _c("customer_support_interactions"), _c("satisfaction_score"),
        _c("monthly_total_spend"), _c("avg_usage_hours_per_week")).alias("explainability_json"))


def score_customers(customers: DataFrame, with_description: bool = False,
                    zero_is_missing: bool = False) -> DataFrame:
    """Rule score, fixed bounds, band, flag, playbook action and explanation; writes nothing."""
    if zero_is_missing:
        customers = zeros_as_missing(customers)
    df = with_band(with_rule_score(customers))
    df = df.withColumn("recommendation_type", playbook(df))
    bounds = rules.fixed_bounds(_c("churn_probability"))
    cols = [
        "customer_id", "churn_probability",
        bounds["lower"].alias("probability_confidence_lower"),
        bounds["upper"].alias("probability_confidence_upper"),
        "risk_category", "will_cancel", "recommendation_type",
        rules.rule_explanation(_c("customer_support_interactions"), _c("satisfaction_score"),
                               _c("monthly_total_spend"), _c("avg_usage_hours_per_week"))
        .alias("explainability_json"),
        F.lit("rule").alias("model_version"),
    ]
    if with_description:
        cols.append(playbook_desc(_c("recommendation_type")).alias("recommendation_desc"))
    return df.select(*cols)


def assign_model_version(customers: DataFrame, champion: str, challenger: str,
                         percent: int = 20) -> DataFrame:
    """Deterministic champion/challenger split by a bucket of the id."""
    if champion == challenger:
        raise ValueError("champion and challenger versions must differ")
    bucket = ab_bucket(_c("customer_id"))
    return customers.select(
        "customer_id", bucket.alias("bucket"),
        F.when(bucket < percent, F.lit(challenger)).otherwise(F.lit(champion)).alias("model_version"))


# Accepted ranges of what-if overrides.
WHATIF_RANGES = {"satisfaction_score": (1, 10), "customer_support_interactions": (0, 15)}


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for column, (lo, hi) in WHATIF_RANGES.items():
        ok = ok & (F.col(column).isNull() | F.col(column).between(lo, hi))
    ok = ok & (F.col("monthly_total_spend").isNull() | (F.col("monthly_total_spend") >= 0))
    return scenarios.filter(ok)


def what_if(customers: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Rescore every customer under every valid scenario; NULL overrides keep stored values.

    The scenario table is a small parameter table; its size is checked before
    it is broadcast beside the customers.
    """
    sc = valid_scenarios(scenarios).select(
        "scenario_id",
        F.col("satisfaction_score").alias("_o_sat"),
        F.col("customer_support_interactions").alias("_o_sup"),
        F.col("monthly_total_spend").alias("_o_spend"),
        F.col("discount_used").alias("_o_disc"))
    base = with_rule_score(customers, "baseline_probability")
    paired = join_small(base, sc, F.lit(True), "inner", max_rows=10_000)
    over = paired.select(
        "customer_id", "scenario_id", "baseline_probability", "tenure_months",
        "avg_usage_hours_per_week", "app_switch_frequency",
        F.coalesce("_o_sat", "satisfaction_score").alias("satisfaction_score"),
        F.coalesce("_o_sup", "customer_support_interactions").alias("customer_support_interactions"),
        F.coalesce("_o_spend", "monthly_total_spend").alias("monthly_total_spend"),
        F.coalesce("_o_disc", "discount_used").alias("discount_used"))
    scored = with_band(with_rule_score(over))
    scored = scored.withColumn("recommendation_type", playbook(scored))
    return scored.select(
        "customer_id", "scenario_id", "baseline_probability", "churn_probability",
        half_up(_c("churn_probability") - _c("baseline_probability"), 2, 6).alias("change"),
        "risk_category", "will_cancel", "recommendation_type")
