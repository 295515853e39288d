"""Approximate summaries of the prediction log for very large inputs.

``percentile_approx`` keeps a bounded sketch per group and
``approx_count_distinct`` a HyperLogLog++ sketch, both merged map-side, so
memory does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.time import utc_month

QUANTILES = [0.10, 0.25, 0.50, 0.75, 0.90]


def probability_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles and quartiles of churn probability per model version (NULL is a group)."""
    rows = log.select("prediction_id", "model_version", "churn_probability").distinct()
    q = F.percentile_approx("churn_probability", QUANTILES, accuracy)
    agg = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("model_version", "n", *[F.col("_q")[i].cast("decimal(5,2)").alias(n)
                                             for i, n in enumerate(names)])


def scored_customers_by_month(log: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Predictions (exact) and distinct scored customers (approximate) per UTC month."""
    rows = log.select("prediction_id", "customer_id", "predicted_at").distinct()
    return (rows.groupBy(utc_month(F.col("predicted_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers")))
