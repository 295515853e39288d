"""Model evaluation registry: newest evaluation, champion choice, importances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import with_one_row

LEAKAGE_AUC = 0.999


def latest_model_metrics(metrics: DataFrame) -> DataFrame:
    """The newest evaluation (latest time, then highest id), confusion matrix decoded."""
    newest = metrics.orderBy(F.col("evaluated_at").desc(), F.col("metric_id").desc()).limit(1)
    cm = F.col("confusion_matrix")
    return newest.select(
        "metric_id", "model_version", "accuracy", "precision", "recall", "f1_score", "roc_auc",
        cm["tp"].alias("tp"), cm["fp"].alias("fp"), cm["tn"].alias("tn"), cm["fn"].alias("fn"),
        "feature_importance", "evaluated_at")


def backtest_versions(log: DataFrame, outcomes: DataFrame, label: str) -> DataFrame:
    """How well each model version's logged scores told what the customers did.

    A customer counts once per version, with its newest prediction there, if the
    labelled rows agree on its outcome.  Precision and recall take 50 as the
    threshold.  The area under the curve is exact, ties counting half: scores have
    two decimals, so at most 10,001 of them per version are put in order.
    """
    known = (outcomes.filter("customer_id is not null").groupBy("customer_id")
             .agg(F.min(label).alias("outcome"), F.max(label).alias("other")).filter("outcome = other").drop("other"))
    newest = log.groupBy("model_version", "customer_id").agg(F.max_by("churn_probability", "prediction_id").alias("p"))
    counts = newest.join(known, "customer_id").groupBy("model_version", "p").agg(
        F.count_if(F.col("outcome") == 1).alias("pos"), F.count_if(F.col("outcome") != 1).alias("neg"))
    below = F.sum("neg").over(Window.partitionBy("model_version").orderBy("p")) - F.col("neg")
    high = F.col("p") >= 50

    def total(column: str, condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    found = counts.withColumn("wins", F.col("pos") * (below + F.col("neg") / 2)).groupBy("model_version").agg(
        total("pos", high).alias("tp"), total("neg", high).alias("fp"), total("neg", ~high).alias("tn"),
        total("pos", ~high).alias("fn"), F.sum("wins").alias("wins"))
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))

    def share(part, whole) -> Column:
        return F.when(whole == 0, 0.0).otherwise(part / whole)

    return found.select(
        "model_version", (tp + fp + tn + fn).alias("customers"), "tp", "fp", "tn", "fn",
        share(tp, tp + fp).alias("precision"), share(tp, tp + fn).alias("recall"),
        F.when((tp + fn > 0) & (fp + tn > 0), F.col("wins") / ((tp + fn) * (fp + tn))).alias("roc_auc"))


def select_best_model(metrics: DataFrame, leakage_auc: float = LEAKAGE_AUC) -> DataFrame:
    """Best AUC, then F1, recall, version and id among rows not suspected of leakage.

    When every row is suspected, the best AUC then F1 overall wins.
    """
    suspected = F.col("roc_auc") >= leakage_auc
    flagged = metrics.withColumn("leakage_suspected", suspected)
    any_clean = flagged.agg(F.count_if(~F.col("leakage_suspected")).alias("_clean"))
    pool = with_one_row(flagged, any_clean).filter((F.col("_clean") == 0) | ~F.col("leakage_suspected"))
    best = pool.orderBy(F.col("roc_auc").desc(), F.col("f1_score").desc(), F.col("recall").desc(),
                        F.col("model_version").asc(), F.col("metric_id").desc()).limit(1)
    return best.select("metric_id", "model_version", "roc_auc", "f1_score", "recall",
                       "leakage_suspected", (F.col("_clean") > 0).alias("qualified"))


def model_feature_importance(metrics: DataFrame, top: int = 15) -> DataFrame:
    """Top ``top`` entries of each evaluation's importance map."""
    entries = metrics.select("metric_id", "model_version", F.explode("feature_importance").alias("feature", "importance"))
    w = Window.partitionBy("metric_id").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (entries.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("metric_id", "model_version", F.col("rank").cast("int"), "feature", "importance"))
