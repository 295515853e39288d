"""Dashboard analytics over the latest-prediction view and the logs.

Every panel is one grouped aggregate with partial (map-side) aggregation, so a
hot group costs no more shuffle than a cold one.  Shares of "all view rows"
divide by a total taken in the same pass over the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import dec, exact_mean, exact_sum, rounded_mean, share
from churnlens.functions.time import utc_month
from churnlens.operators.joins import join_small




def _with_share(grouped: DataFrame, count_col: str, out: str = "percentage",
                scale: int = 2, precision: int = 5) -> DataFrame:
    """Add ``100 * count / sum(count)`` across the (few) grouped rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(out, share(F.col(count_col), total, scale, precision))


def _churn_triple():
    total = F.count(F.lit(1)).alias("total_customers")
    churn = F.count_if(F.col("will_cancel") == 1).alias("churn_customers")
    return [total, churn]


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_rate", share(F.col("churn_customers"), F.col("total_customers")))


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """Headline KPIs in one pass over the view."""
    return view.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("will_cancel") == 1).alias("predicted_churn_customers"),
        F.count_if(F.col("risk_category") == "High").alias("high_risk_customers"),
        rounded_mean(F.col("churn_probability"), 2, 5).alias("average_churn_risk"),
        rounded_mean(F.col("satisfaction_score"), 2, 6).alias("average_satisfaction"),
        rounded_mean(F.col("monthly_total_spend"), 2, 12).alias("average_monthly_spend"),
        rounded_mean(F.col("tenure_months"), 1, 6).alias("average_tenure_months"),
        F.coalesce(F.sum(F.when(F.col("will_cancel") == 1, F.col("monthly_total_spend"))),
                   F.lit(0)).cast("decimal(20,2)").alias("monthly_revenue_at_risk"),
    )


def risk_distribution(view: DataFrame) -> DataFrame:
    """Customers and share per stored band present (NULL band for unscored)."""
    grouped = view.groupBy("risk_category").agg(F.count(F.lit(1)).alias("customer_count"))
    return _with_share(grouped, "customer_count")


def histogram_bin(prob) -> "F.Column":
    """Left-closed ten-point bin number 1-10; NULL and 100 land in bin 10."""
    b = F.floor(prob / 10) + 1
    # least/greatest skip NULLs, so the NULL case is handled first.
    return F.when(prob.isNull(), F.lit(10)).otherwise(
        F.least(F.greatest(b, F.lit(1)), F.lit(10))).cast("int")


def risk_histogram(view: DataFrame, scored_only: bool = False) -> DataFrame:
    """Customers and share per left-closed probability bin; empty bins omitted.

    Unscored customers land in the last bin unless ``scored_only`` drops them.
    """
    if scored_only:
        view = view.filter(F.col("churn_probability").isNotNull())
    b = histogram_bin(F.col("churn_probability"))
    grouped = (view.groupBy(b.alias("bin_order"))
               .agg(F.count(F.lit(1)).alias("customer_count")))
    label = F.format_string("%d-%d%%", (F.col("bin_order") - 1) * 10, F.col("bin_order") * 10)
    return (_with_share(grouped, "customer_count")
            .select(label.alias("risk_bucket"), "bin_order", "customer_count", "percentage"))


def churn_by(view: DataFrame, column: str) -> DataFrame:
    """Churn triple per exact stored value of ``column``."""
    return _rate(view.groupBy(column).agg(*_churn_triple()))


def spend_bucket(spend, contiguous: bool = False) -> "F.Column":
    """Four spend buckets, first match.

    As published, 50.01-50.99 falls through to the last bucket;
    ``contiguous`` puts everything above 50 up to 100 in the third.
    """
    third = (spend > 50) & (spend <= 100) if contiguous else spend.between(51, 100)
    return (F.when(spend < 20, "Under $20")
            .when(spend.between(20, 50), "$20 - $50")
            .when(third, "$51 - $100")
            .otherwise("Over $100"))


def tenure_bucket(tenure) -> "F.Column":
    """Four tenure buckets, first match."""
    return (F.when(tenure <= 3, "0-3 Months (New)")
            .when(tenure.between(4, 6), "4-6 Months")
            .when(tenure.between(7, 12), "7-12 Months")
            .otherwise("12+ Months (Loyal)"))


def churn_by_spend(view: DataFrame, contiguous: bool = False) -> DataFrame:
    return _rate(view.groupBy(spend_bucket(F.col("monthly_total_spend"), contiguous).alias("spend_bucket"))
                 .agg(*_churn_triple()))


def churn_by_tenure(view: DataFrame) -> DataFrame:
    return _rate(view.groupBy(tenure_bucket(F.col("tenure_months")).alias("tenure_bucket"))
                 .agg(*_churn_triple()))


def churn_by_satisfaction(view: DataFrame) -> DataFrame:
    grouped = view.groupBy("satisfaction_score").agg(
        *_churn_triple(),
        rounded_mean(F.col("customer_support_interactions"), 2, 6).alias("avg_support_interactions"))
    return _rate(grouped).select("satisfaction_score", "total_customers", "churn_customers",
                                 "churn_rate", "avg_support_interactions")


def spend_usage_matrix(view: DataFrame, spend_at=60, usage_at=15) -> DataFrame:
    spend = F.when(F.col("monthly_total_spend") >= spend_at, "High Spender").otherwise("Value Spender")
    usage = F.when(F.col("avg_usage_hours_per_week") >= usage_at, "High Usage").otherwise("Low Usage")
    return _rate(view.groupBy(spend.alias("spend_segment"), usage.alias("usage_segment"))
                 .agg(*_churn_triple()))


def segment(prob, tenure, spend, satisfaction) -> "F.Column":
    """Five first-match customer segments; a NULL probability fails the first two."""
    return (F.when(prob >= 70, "High Risk")
            .when((tenure > 12) & (prob < 30), "Loyal")
            .when((spend >= 80) & (satisfaction >= 4), "Premium")
            .when(spend < 30, "Budget")
            .otherwise("Standard"))


def customer_segments(view: DataFrame) -> DataFrame:
    seg = segment(F.col("churn_probability"), F.col("tenure_months"),
                  F.col("monthly_total_spend"), F.col("satisfaction_score"))
    grouped = view.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        rounded_mean(F.col("churn_probability"), 2, 5).alias("average_churn_risk"))
    return _with_share(grouped, "customer_count").select(
        "segment", "customer_count", "percentage", "average_churn_risk")


def top_segment(segments: DataFrame) -> DataFrame:
    """Largest segment; the riskier wins a tie (NULL risk lowest), then the name."""
    return (segments.orderBy(F.col("customer_count").desc(),
                             F.col("average_churn_risk").desc_nulls_last(),
                             F.col("segment").asc())
            .limit(1))


def offer_budget(view: DataFrame, rate: str = "0.20",
                 discounted_types=("Offer Discount",)) -> DataFrame:
    """Per stored offer: reach, mean probability, spend affected and discount cost."""
    cost = F.when(F.col("recommendation_type").isin(*discounted_types),
                  dec(rate) * F.col("monthly_total_spend")).otherwise(dec(0))
    return view.groupBy("recommendation_type").agg(
        F.count(F.lit(1)).alias("eligible_customers"),
        rounded_mean(F.col("churn_probability"), 2, 5).alias("average_churn_probability"),
        exact_sum(F.col("monthly_total_spend")).cast("decimal(20,2)").alias("monthly_value_affected"),
        F.round(F.sum(cost), 2).cast("decimal(20,2)").alias("estimated_monthly_discount_cost"),
    )


def cohort_summary(view: DataFrame, by: str = "device_type") -> DataFrame:
    """Band counts, mean probability (missing as 0) and High share per cohort."""
    grouped = view.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("risk_category") == "High").alias("high_risk_count"),
        F.count_if(F.col("risk_category") == "Medium").alias("medium_risk_count"),
        F.count_if(F.col("risk_category") == "Low").alias("low_risk_count"),
        rounded_mean(F.coalesce(F.col("churn_probability"), F.lit(0)), 2, 5)
        .alias("average_probability"),
    )
    return grouped.withColumn("high_risk_percentage",
                              share(F.col("high_risk_count"), F.col("total_count"), 1, 4))


def cohort_benchmark(customers: DataFrame, by: str = "income_level") -> DataFrame:
    """Each customer's satisfaction, usage, spend and support minus the cohort mean.

    Cohort means come from a grouped aggregate (one row per cohort), joined
    back by broadcast when the cohort count is proven small.
    """
    measures = {"satisfaction": "satisfaction_score", "usage": "avg_usage_hours_per_week",
                "spend": "monthly_total_spend", "support": "customer_support_interactions"}
    means = customers.groupBy(by).agg(
        *[exact_mean(F.col(c)).alias(f"_mean_{k}") for k, c in measures.items()])
    # NULL cohort values never equal-join, so join on a null-safe key.
    joined = join_small(customers.withColumn("_k", F.coalesce(F.col(by), F.lit("\u0000null"))),
                        means.withColumn("_k", F.coalesce(F.col(by), F.lit("\u0000null"))).drop(by),
                        "_k", "left")
    out = joined.select("customer_id", by, *[
        (F.col(c).cast("decimal(18,4)") - F.col(f"_mean_{k}")).cast("double").alias(f"{k}_gap")
        for k, c in measures.items()])
    return out.select(
        "*",
        (F.col("satisfaction_gap") >= 0).alias("satisfaction_better"),
        (F.col("usage_gap") >= 0).alias("usage_better"),
        (F.col("spend_gap") >= 0).alias("spend_better"),
        (F.col("support_gap") <= 0).alias("support_better"),
    )


VELOCITY_CLASSES = [
    "Significant Deceleration", "Moderate Deceleration", "Stable",
    "Moderate Acceleration", "Significant Acceleration",
]


def velocity_class(delta) -> "F.Column":
    return (F.when(delta <= -10, VELOCITY_CLASSES[0])
            .when(delta <= -2, VELOCITY_CLASSES[1])
            .when(delta < 2, VELOCITY_CLASSES[2])
            .when(delta < 10, VELOCITY_CLASSES[3])
            .otherwise(VELOCITY_CLASSES[4]))


def latest_history(history: DataFrame) -> DataFrame:
    """Each customer's newest audited score (latest time, then highest id)."""
    w = Window.partitionBy("customer_id").orderBy(F.col("evaluated_at").desc(),
                                                  F.col("history_id").desc())
    return (history.select("customer_id", "risk_score", "evaluated_at", "history_id")
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("customer_id", F.col("risk_score").alias("previous_score")))


def risk_velocity(log: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each log row by its move from the customer's newest audited score.

    The log is de-duplicated, then pre-aggregated to (customer, probability)
    pairs so a hot customer shrinks to at most a few thousand rows before it
    meets the per-customer tables.
    """
    pairs = (log.select("prediction_id", "customer_id", "churn_probability").distinct()
             .groupBy("customer_id", "churn_probability").agg(F.count(F.lit(1)).alias("_n")))
    scored = (pairs.join(customers.select("customer_id", "monthly_total_spend"), "customer_id")
              .join(latest_history(history), "customer_id", "left"))
    delta = F.when(F.col("previous_score").isNull(), F.lit(0).cast("decimal(6,2)")).otherwise(
        F.coalesce(F.col("churn_probability"), F.lit(0)) - F.col("previous_score"))
    scored = scored.withColumn("_delta", delta).withColumn("category", velocity_class(F.col("_delta")))
    grouped = scored.groupBy("category").agg(
        F.sum("_n").alias("customer_count"),
        F.sum(F.col("monthly_total_spend") * F.col("_n")).alias("_spend"),
        F.sum(F.col("_delta").cast("decimal(18,4)") * F.col("_n")).alias("_dsum"),
    )
    spark = log.sparkSession
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(VELOCITY_CLASSES)],
                                    "category string, _order int")
    out = classes.join(F.broadcast(grouped), "category", "left")
    # Half up in whole hundredths: a quotient would be rounded once before.
    avg = F.expr("cast(sign(_dsum) as int) * ((2 * cast(abs(_dsum) * 100 as bigint) + customer_count)"
                 " div (2 * customer_count)) * 0.01bd")
    return out.select(
        "category",
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(20,2)").alias("total_spend"),
        F.coalesce(avg, F.lit(0)).cast("decimal(6,2)").alias("average_change"),
    )


def churn_trend(history: DataFrame, log: DataFrame, current_month: str) -> DataFrame:
    """History per earlier month, plus one row for the current log."""
    month = utc_month(F.col("evaluated_at"))
    past = (history.withColumn("period", month).filter(F.col("period") < current_month)
            .groupBy("period").agg(
                F.count(F.lit(1)).alias("total_customers"),
                F.sum("prediction_result").cast("bigint").alias("churn_count"),
                rounded_mean(F.col("risk_score"), 2, 5).alias("average_risk")))
    current = (log.select("prediction_id", "will_cancel", "churn_probability").distinct()
               .agg(F.count(F.lit(1)).alias("total_customers"),
                    F.coalesce(F.sum("will_cancel"), F.lit(0)).cast("bigint").alias("churn_count"),
                    rounded_mean(F.col("churn_probability"), 2, 5).alias("average_risk"))
               .withColumn("period", F.lit(current_month)))
    both = past.unionByName(current)
    label = F.date_format(F.to_date(F.concat(F.col("period"), F.lit("-01"))), "MMM yyyy")
    return both.select(
        "period", label.alias("period_label"), "total_customers", "churn_count", "average_risk",
        share(F.col("churn_count"), F.col("total_customers")).alias("churn_rate"))


def ab_test_results(log: DataFrame, versions) -> DataFrame:
    """Per listed model version over every logged prediction (no significance test)."""
    rows = (log.filter(F.col("model_version").isin(*versions))
            .select("prediction_id", "model_version", "churn_probability", "will_cancel",
                    "risk_category").distinct())
    grouped = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("prediction_count"),
        rounded_mean(F.col("churn_probability"), 2, 5).alias("average_churn_probability"),
        F.count_if(F.col("will_cancel") == 1).alias("predicted_churn_count"),
        F.count_if(F.col("risk_category") == "High").alias("high_count"),
        F.count_if(F.col("risk_category") == "Medium").alias("medium_count"),
        F.count_if(F.col("risk_category") == "Low").alias("low_count"),
    )
    return grouped.select(
        "model_version", "prediction_count", "average_churn_probability", "predicted_churn_count",
        share(F.col("predicted_churn_count"), F.col("prediction_count")).alias("predicted_churn_rate"),
        "high_count", "medium_count", "low_count")

