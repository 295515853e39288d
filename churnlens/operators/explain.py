"""Reports over stored per-feature attributions (SHAP-style explanations).

An explanation is a logged prediction with a non-empty attribution map from
a model (``model_version`` neither NULL nor ``rule``).  Per-explanation
reports (rankings, force breakdown, decision path, waterfall, summary) sort
the map's entries inside the row with higher-order array functions, so they
need no shuffle beyond de-duplicating repeated log rows.  Whole-table
reports (importance, distribution, interactions) are grouped aggregates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import with_one_row
from churnlens.operators.stats import exact_medians

# Model feature order of the published churn model's attributions.
FEATURE_ORDER = [
    "Income_Level", "Satisfaction_Score", "Discount_Used", "Age", "Number_of_Subscriptions",
    "Tenure_Months", "Monthly_Total_Spend", "Avg_Usage_Hours_Per_Week", "App_Switch_Frequency",
    "Customer_Support_Interactions", "Spend_Per_Subscription", "Usage_Per_Subscription",
    "Interactions_Per_Tenure_Month", "Engagement_Score", "Risk_Indicator", "Device_Type_Web",
    "Device_Type_iOS", "Payment_Mode_Debit Card", "Payment_Mode_UPI", "Payment_Mode_Wallet",
]


def _entries(attributions: str) -> Column:
    """Map entries as ``array<struct<feature, value, ord>>``; ``ord`` is the place in model feature order."""
    order = F.array(*[F.lit(f) for f in FEATURE_ORDER])
    return F.transform(F.map_entries(attributions), lambda e: F.struct(
        e["key"].alias("feature"), e["value"].alias("value"),
        F.when(F.array_position(order, e["key"]) > 0, F.array_position(order, e["key"]))
        .otherwise(F.lit(len(FEATURE_ORDER) + 1)).cast("int").alias("ord")))


def explanations(log: DataFrame) -> DataFrame:
    """Distinct explained predictions: ``prediction_id, churn_probability, entries``.

    ``entries`` is ``array<struct<feature, value, ord>>`` where ``ord`` is the
    position in model feature order (unknown keys after all known ones).
    """
    rows = (log.filter(F.col("model_version").isNotNull() & (F.col("model_version") != "rule")
                       & (F.size("explainability_json") > 0))
            .select("prediction_id", "churn_probability", "explainability_json")
            # Rows equal in prediction_id are whole-row copies: keep one per id.
            .dropDuplicates(["prediction_id"]))
    return rows.select("prediction_id", "churn_probability", _entries("explainability_json").alias("entries"))


def _by_feature_order(x: Column, y: Column) -> Column:
    return (F.when(x["ord"] < y["ord"], -1).when(x["ord"] > y["ord"], 1)
            .when(x["feature"] < y["feature"], -1).when(x["feature"] > y["feature"], 1)
            .otherwise(0))


def _by_magnitude(x: Column, y: Column) -> Column:
    ax, ay = F.abs(x["value"]), F.abs(y["value"])
    return (F.when(ax.isNull() & ay.isNotNull(), 1).when(ax.isNotNull() & ay.isNull(), -1)
            .when(ax > ay, -1).when(ax < ay, 1).otherwise(_by_feature_order(x, y)))


def by_magnitude(entries: Column) -> Column:
    """Entries by absolute value descending, ties by model feature order."""
    return F.array_sort(entries, _by_magnitude)


def in_feature_order(entries: Column) -> Column:
    return F.array_sort(entries, _by_feature_order)


def strength(value: Column) -> Column:
    a = F.abs(value)
    return (F.when(a < 0.1, "minimal").when(a < 0.5, "weak").when(a < 1, "moderate")
            .when(a < 2, "strong").otherwise("very strong"))


def direction(value: Column) -> Column:
    return F.when(value > 0, "increases").when(value < 0, "decreases").otherwise("neutral")


def ranked_contributions(expl: DataFrame, top_n: int = 5) -> DataFrame:
    top = F.slice(by_magnitude(F.col("entries")), 1, top_n)
    return expl.select("prediction_id", F.posexplode(top).alias("pos", "e")).select(
        "prediction_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.feature").alias("feature"),
        F.col("e.value").alias("value"), direction(F.col("e.value")).alias("direction"),
        strength(F.col("e.value")).alias("strength"))


def contributions_with_inputs(view: DataFrame) -> DataFrame:
    """Every attribution of customers whose latest score is a model's, beside the stored value it came from.

    Derived and one-hot features have no stored value of their own and show ``N/A``.
    """
    named = view.filter((F.col("model_version") != "rule") & (F.size("explainability_json") > 0))
    known = F.filter(_entries("explainability_json"), lambda e: e["value"].isNotNull() & ~F.isnan(e["value"]))
    inputs = F.create_map(*[x for f in FEATURE_ORDER[:10] for x in (F.lit(f), F.col(f.lower()).cast("string"))])
    rows = named.select("customer_id", inputs.alias("inputs"), F.posexplode(by_magnitude(known)).alias("pos", "e"))
    return rows.select(
        "customer_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.feature").alias("feature"),
        F.col("e.value").alias("attribution"),
        F.coalesce(F.try_element_at("inputs", F.col("e.feature")), F.lit("N/A")).alias("original_value"))


def attribution_pairs(expl: DataFrame) -> DataFrame:
    """One row per explanation and feature: ``prediction_id, feature, value``."""
    return expl.select("prediction_id", F.inline("entries")).select("prediction_id", "feature", "value")


def global_importance(expl: DataFrame, top_n: int = 10) -> DataFrame:
    """Mean absolute attribution per feature; top ``top_n`` with all-feature statistics."""
    imp = attribution_pairs(expl).groupBy("feature").agg(F.avg(F.abs("value")).alias("importance"))
    stats = imp.agg(F.min("importance").alias("all_min"), F.max("importance").alias("all_max"),
                    F.avg("importance").alias("all_mean"), F.median("importance").alias("all_median"))
    top = imp.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top_n)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return with_one_row(top, stats).select(
        F.row_number().over(w).cast("int").alias("rank"), "feature", "importance",
        "all_min", "all_max", "all_mean", "all_median")


def shap_summary(expl: DataFrame) -> DataFrame:
    """Count, mean, population deviation, extremes and exact median per feature."""
    pairs = attribution_pairs(expl)
    moments = pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    med = exact_medians(pairs, "feature", "value").select("feature", "median")
    return moments.join(med, "feature", "left").select(
        "feature", "count", "mean", "std", "min", "max", "median")


def interaction_label(corr: Column) -> Column:
    a = F.abs(corr)
    return (F.when(a > 0.7, "Strong interaction").when(a > 0.4, "Moderate interaction")
            .when(a > 0.2, "Weak interaction").otherwise("No significant interaction"))


def shap_interaction(expl: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of features' attributions.

    Over the explanations holding both features of a pair.  Each partition
    reduces its rows to Gram matrices of ``[x, m, x*x]`` (``x`` the values with
    0 where absent, ``m`` the presence mask) with NumPy; the per-partition
    matrices are summed by a grouped aggregate; the K x K statistics give
    every pair's count, sums and cross products.  No per-explanation pairs are
    materialised, and the work per row is independent of the data size.
    """
    spark = expl.sparkSession
    keys = [r[0] for r in attribution_pairs(expl).select("feature").distinct().collect()]
    known = [f for f in FEATURE_ORDER if f in keys]
    features = known + sorted(k for k in keys if k not in FEATURE_ORDER)
    k = len(features)
    if k < 2:
        return spark.createDataFrame(
            [], "feature1 string, feature2 string, correlation double, interpretation string")
    as_map = F.map_from_entries(F.transform("entries", lambda e: F.struct(e["feature"], e["value"])))
    wide = expl.select(F.array(*[F.try_element_at(as_map, F.lit(f)) for f in features]).alias("v"))

    def gram(batches):
        g = np.zeros((3 * k, 3 * k))
        for batch in batches:
            # Absent values become NaN.
            vals = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, k)
            m = ~np.isnan(vals)
            x = np.where(m, vals, 0.0)
            v = np.hstack([x, m.astype(np.float64), x * x])
            g += v.T @ v
        yield pa.record_batch([pa.array([g.ravel()], pa.list_(pa.float64()))], ["g"])

    parts = wide.mapInArrow(gram, "g array<double>")
    sums = (parts.select(F.posexplode("g").alias("i", "g")).groupBy("i").agg(F.sum("g").alias("g"))
            .orderBy("i").collect())
    g = np.array([r["g"] for r in sums]).reshape(3 * k, 3 * k)
    X, M, XX = slice(0, k), slice(k, 2 * k), slice(2 * k, 3 * k)
    n = g[M, M]
    sxy = g[X, X]
    sx_b = g[X, M]
    sxx_b = g[XX, M]
    rows = []
    for i in range(k):
        for j in range(i + 1, k):
            nn = n[i, j]
            r = None
            if nn >= 2:
                cov = nn * sxy[i, j] - sx_b[i, j] * sx_b[j, i]
                vi = nn * sxx_b[i, j] - sx_b[i, j] ** 2
                vj = nn * sxx_b[j, i] - sx_b[j, i] ** 2
                if vi > 1e-12 * max(1.0, nn * sxx_b[i, j]) and vj > 1e-12 * max(1.0, nn * sxx_b[j, i]):
                    r = float(cov / np.sqrt(vi * vj))
            rows.append((features[i], features[j], r))
    out = spark.createDataFrame(rows, "feature1 string, feature2 string, _r double")
    return out.select(
        "feature1", "feature2", F.coalesce("_r", F.lit(0.0)).alias("correlation"),
        F.when(F.col("_r").isNull(), "Insufficient data").otherwise(interaction_label(F.col("_r")))
        .alias("interpretation"))


def _fv(arr: Column) -> Column:
    return F.transform(arr, lambda e: F.struct(e["feature"].alias("feature"), e["value"].alias("value")))


def force_breakdown(expl: DataFrame, base: float = 0.0) -> DataFrame:
    def desc_value(x, y):
        return (F.when(x["value"] > y["value"], -1).when(x["value"] < y["value"], 1)
                .when(x["feature"] < y["feature"], -1).when(x["feature"] > y["feature"], 1).otherwise(0))

    def asc_value(x, y):
        return (F.when(x["value"] < y["value"], -1).when(x["value"] > y["value"], 1)
                .when(x["feature"] < y["feature"], -1).when(x["feature"] > y["feature"], 1).otherwise(0))

    e = F.col("entries")
    pos = F.array_sort(F.filter(e, lambda x: x["value"] > 0), desc_value)
    neg = F.array_sort(F.filter(e, lambda x: x["value"] < 0), asc_value)
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["value"], F.lit(0.0)))
    return expl.select(
        "prediction_id", F.lit(float(base)).alias("base_value"), _fv(pos).alias("positive"),
        _fv(neg).alias("negative"), total.alias("total"), (F.lit(float(base)) + total).alias("output_value"))


def _running(values: Column, base: float) -> Column:
    return F.transform(values, lambda v, i: F.aggregate(
        F.slice(values, 1, i + 1), F.lit(float(base)), lambda acc, x: acc + x))


def decision_path(expl: DataFrame, base: float = 0.0) -> DataFrame:
    ordered = in_feature_order(F.col("entries"))
    df = expl.select("prediction_id", ordered.alias("_e"))
    df = df.withColumn("_c", _running(F.transform("_e", lambda x: x["value"]), base))
    z = F.arrays_zip(F.col("_e").alias("e"), F.col("_c").alias("c"))
    out = df.select("prediction_id", F.posexplode(z).alias("pos", "z"))
    v = F.col("z.e.value")
    return out.select(
        "prediction_id", (F.col("pos") + 1).cast("int").alias("step"), F.col("z.e.feature").alias("feature"),
        v.alias("value"), F.col("z.c").alias("cumulative"),
        F.when(v > 0, "up").when(v < 0, "down").otherwise("neutral").alias("direction"))


def waterfall(expl: DataFrame, base: float = 0.0, top_n: int = 10) -> DataFrame:
    top = F.slice(by_magnitude(F.col("entries")), 1, top_n)
    df = expl.select("prediction_id", top.alias("_e"))
    df = df.withColumn("_c", _running(F.transform("_e", lambda x: x["value"]), base))
    z = F.arrays_zip(F.col("_e").alias("e"), F.col("_c").alias("c"))
    steps = df.select("prediction_id", F.posexplode(z).alias("pos", "z")).select(
        "prediction_id", (F.col("pos") + 1).cast("int").alias("step"), F.col("z.e.feature").alias("feature"),
        F.col("z.e.value").alias("value"), F.col("z.c").alias("cumulative"),
        F.when(F.col("z.e.value") > 0, "positive").otherwise("negative").alias("type"))
    base_rows = expl.select("prediction_id", F.lit(0).alias("step"), F.lit("base").alias("feature"),
                            F.lit(float(base)).alias("value"), F.lit(float(base)).alias("cumulative"),
                            F.lit("base").alias("type"))
    return base_rows.unionByName(steps)


def explanation_summary(expl: DataFrame, top_n: int = 3, threshold: float = 0.5) -> DataFrame:
    top = F.slice(by_magnitude(F.col("entries")), 1, top_n)
    df = expl.select("prediction_id", "churn_probability", top.alias("_e"))
    names = F.transform("_e", lambda x: x["feature"])
    dirs = F.transform("_e", lambda x: F.when(x["value"] > 0, "increases").otherwise("decreases"))
    p = (F.col("churn_probability") / 100).cast("double")
    phrases = F.transform(F.arrays_zip(names.alias("f"), dirs.alias("d")),
                          lambda z: F.concat(z["f"], F.lit(" "), z["d"], F.lit(" the risk")))
    cls = F.when(p >= threshold, 1).otherwise(0)
    sentence = F.concat(
        F.lit("Predicted "), F.when(cls == 1, F.lit("to churn")).otherwise(F.lit("to stay")),
        F.lit(" with "), F.format_string("%.0f", F.greatest(p, 1 - p) * 100), F.lit("% confidence. "),
        F.when(F.size(phrases) > 0, F.concat(F.lit("Main drivers: "), F.array_join(phrases, "; "), F.lit(".")))
        .otherwise(F.lit("No feature attributions.")))
    return df.select(
        "prediction_id", names.alias("top_features"), dirs.alias("directions"),
        cls.cast("int").alias("predicted_class"), F.greatest(p, 1 - p).alias("confidence"),
        sentence.alias("summary"))
