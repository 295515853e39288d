"""Insight panels over scored upload batches, every batch in one pass.

Each panel groups by ``job_id`` (plus its own key), so any number of batches
is served by one aggregate.  Top-k lists use ``row_number() <= k`` per job,
which Spark plans as a ``WindowGroupLimit`` that trims every partition to k
rows per job before the shuffle, so the oversized batch costs no more than
the others.  Zero-filled panels join the grouped counts to the job list times
a fixed label list (three bands or ten bins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import rounded_mean, share

BANDS = ["Low", "Medium", "High"]


def _labels(df: DataFrame, labels: list, name: str, order: str | None = None) -> DataFrame:
    """Every job crossed with a fixed, short label list."""
    arr = F.array(*[F.struct(F.lit(v).alias(name), F.lit(i + 1).alias(order or "_o"))
                    for i, v in enumerate(labels)])
    jobs = df.select("job_id").distinct()
    return jobs.select("job_id", F.inline(arr))


def batch_kpis(batch: DataFrame) -> DataFrame:
    return batch.groupBy("job_id").agg(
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


def batch_risk_distribution(batch: DataFrame) -> DataFrame:
    """Exactly three band rows per job; other band values count only in the total."""
    counts = batch.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("risk_category") == b).alias(f"_{b}") for b in BANDS])
    arr = F.array(*[F.struct(F.lit(b).alias("risk_category"), F.col(f"_{b}").alias("customer_count"))
                    for b in BANDS])
    return counts.select("job_id", "_total", F.inline(arr)).select(
        "job_id", "risk_category", "customer_count",
        share(F.col("customer_count"), F.col("_total")).alias("percentage"))


def batch_probability_buckets(batch: DataFrame) -> DataFrame:
    """Ten right-closed bins per job, zero-filled; [0,10] is the first."""
    p = F.col("churn_probability")
    b = F.when(p.between(0, 100), F.greatest(F.ceil(p / 10) - 1, F.lit(0)) + 1)
    counts = batch.groupBy("job_id").agg(
        *[F.count_if(b == i).alias(f"_{i}") for i in range(1, 11)])
    arr = F.array(*[F.struct(F.lit(f"{(i - 1) * 10}-{i * 10}%").alias("bucket"),
                             F.lit(i).alias("bin_order"), F.col(f"_{i}").alias("count"))
                    for i in range(1, 11)])
    return counts.select("job_id", F.inline(arr))


def batch_revenue_by_risk(batch: DataFrame) -> DataFrame:
    sums = batch.groupBy("job_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("risk_category") == b, F.col("monthly_total_spend"))),
                     F.lit(0)).cast("decimal(20,2)").alias(f"_{b}") for b in BANDS])
    arr = F.array(*[F.struct(F.lit(b).alias("risk_category"), F.col(f"_{b}").alias("revenue"))
                    for b in BANDS])
    return sums.select("job_id", F.inline(arr))


def batch_recommendation_counts(batch: DataFrame) -> DataFrame:
    counts = batch.groupBy("job_id", "recommendation_type").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("job_id").orderBy(F.col("count").desc(), F.col("recommendation_type").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def batch_risk_crosstab(batch: DataFrame, dim: str = "device_type") -> DataFrame:
    """Band counts by ``dim``; churn rate here is the High share."""
    grouped = batch.groupBy("job_id", dim).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("risk_category") == "Low").alias("low_risk"),
        F.count_if(F.col("risk_category") == "Medium").alias("medium_risk"),
        F.count_if(F.col("risk_category") == "High").alias("high_risk"))
    return grouped.withColumn("churn_rate", share(F.col("high_risk"), F.col("total_customers")))


def batch_tenure_bucket(tenure) -> "F.Column":
    return (F.when(tenure < 6, "< 6m").when(tenure <= 12, "6-12m")
            .when(tenure <= 24, "12-24m").otherwise("24m+"))


def batch_tenure_crosstab(batch: DataFrame) -> DataFrame:
    return batch.groupBy("job_id", batch_tenure_bucket(F.col("tenure_months")).alias("tenure_bucket")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("risk_category") == "Low").alias("low_risk"),
        F.count_if(F.col("risk_category") == "Medium").alias("medium_risk"),
        F.count_if(F.col("risk_category") == "High").alias("high_risk"))


def batch_satisfaction_profile(batch: DataFrame) -> DataFrame:
    return batch.groupBy("job_id", "satisfaction_score").agg(
        F.count(F.lit(1)).alias("total_customers"),
        rounded_mean(F.col("churn_probability"), 2, 5).alias("avg_churn_probability"),
        rounded_mean(F.col("customer_support_interactions"), 2, 6).alias("avg_support_interactions"))


def batch_engagement_by_risk(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("risk_category").isin(*BANDS))
            .groupBy("job_id", "risk_category").agg(
                rounded_mean(F.col("avg_usage_hours_per_week"), 2, 6).alias("avg_usage_hours"),
                rounded_mean(F.col("customer_support_interactions"), 2, 6).alias("avg_support_interactions"),
                rounded_mean(F.col("app_switch_frequency"), 2, 6).alias("avg_app_switches")))


TOP_COLUMNS = ["job_id", "rank", "result_id", "customer_id", "churn_probability", "risk_category",
               "monthly_total_spend", "avg_usage_hours_per_week"]


def _top(batch: DataFrame, order, k: int) -> DataFrame:
    w = Window.partitionBy("job_id").orderBy(*order)
    return (batch.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(*TOP_COLUMNS))


def batch_top_risk(batch: DataFrame, k: int = 10) -> DataFrame:
    return _top(batch, [F.col("churn_probability").desc(), F.col("result_id").asc()], k)


def batch_top_spend(batch: DataFrame, k: int = 10) -> DataFrame:
    """Highest spenders; no band filter, although shown as revenue at risk."""
    return _top(batch, [F.col("monthly_total_spend").desc(), F.col("result_id").asc()], k)


def batch_low_engagement(batch: DataFrame, k: int = 10, usage_below=12) -> DataFrame:
    rows = batch.filter((F.col("risk_category") == "High") & (F.col("avg_usage_hours_per_week") < usage_below))
    return _top(rows, [F.col("churn_probability").desc(), F.col("result_id").asc()], k)


def batch_results_page(batch: DataFrame, page: int = 1, limit: int = 15) -> DataFrame:
    """One page of every batch in result order, with the batch total on each row."""
    first, last = (page - 1) * limit + 1, page * limit
    totals = batch.groupBy("job_id").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("job_id").orderBy(F.col("result_id").asc())
    rows = (batch.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= last).filter(F.col("position") >= first))
    return rows.join(totals, "job_id").select(
        "job_id", "position", "result_id", "customer_id", "churn_probability", "risk_category",
        "recommendation_type", "total")
