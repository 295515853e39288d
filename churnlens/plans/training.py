"""Train, compare, select and publish churn models; score customers with them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.hashing import ab_bucket
from churnlens.functions.numeric import half_up
from churnlens.operators import shap, training, uploads
from churnlens.operators.features import CATEGORICAL, FeaturePrep
from churnlens.operators.joins import with_one_row
from churnlens.sources.model_store import ModelStore
from churnlens.sources.tables import CUSTOMER_COLUMNS

LABEL = training.LABEL

# Display names of model features, as used in stored attribution maps.
DISPLAY_NAMES = {
    "income_level": "Income_Level", "satisfaction_score": "Satisfaction_Score",
    "discount_used": "Discount_Used", "age": "Age", "number_of_subscriptions": "Number_of_Subscriptions",
    "tenure_months": "Tenure_Months", "monthly_total_spend": "Monthly_Total_Spend",
    "avg_usage_hours_per_week": "Avg_Usage_Hours_Per_Week", "app_switch_frequency": "App_Switch_Frequency",
    "customer_support_interactions": "Customer_Support_Interactions",
    "spend_per_subscription": "Spend_Per_Subscription", "usage_per_subscription": "Usage_Per_Subscription",
    "interactions_per_tenure_month": "Interactions_Per_Tenure_Month", "engagement_score": "Engagement_Score",
    "risk_indicator": "Risk_Indicator",
}
_PREFIX = {"device_type": "Device_Type_", "payment_mode": "Payment_Mode_"}

# Candidate models of a comparison run: (kind, boosting preset).
CANDIDATES = [("logistic", ""), ("random_forest", ""), ("boosted_trees", "gradient_boosting"),
              ("boosted_trees", "xgb_like"), ("boosted_trees", "comparison")]


def display_names(prep: FeaturePrep) -> list[str]:
    out = []
    for name in prep.feature_names:
        for c in CATEGORICAL:
            if name.startswith(c + "_"):
                out.append(_PREFIX[c] + name[len(c) + 1:])
                break
        else:
            out.append(DISPLAY_NAMES[name])
    return out


def attributions(spark: SparkSession, fitted: training.FittedModel, scored: DataFrame,
                 train: DataFrame) -> DataFrame:
    """Add ``base_value``, ``shap`` and ``margin`` (log-odds, or probability for forests)."""
    n = len(fitted.prep.feature_names)
    arr = scored.withColumn("features", vector_to_array("features"))
    if fitted.kind == "logistic":
        prepared_train = fitted.prep.transform(train, keep=[])
        means = shap.feature_means(prepared_train, n)
        m = fitted.model
        return shap.linear_shap(arr, list(m.coefficients), float(m.intercept), means)
    leaves, base = shap.tree_leaves(spark, fitted.model, fitted.kind)
    out = shap.tree_shap(arr.withColumn("_raw", vector_to_array("rawPrediction")).drop("rawPrediction"),
                         leaves, base, n)
    margin = F.col("probability") if fitted.kind == "random_forest" else 2.0 * F.col("_raw")[1]
    return out.withColumn("margin", margin).drop("_raw")


def train_version(spark: SparkSession, rows: DataFrame, kind: str, preset: str, store: ModelStore,
                  version: str) -> tuple[training.FittedModel, DataFrame]:
    """Fit on the train split of ``rows``, save under ``version``, score every row."""
    fitted, scored = training.train_and_score(rows, kind, preset or "gradient_boosting")
    store.save(version, kind, fitted.prep, fitted.model)
    return fitted, scored


def scored_by_version(spark: SparkSession, rows: DataFrame, store: ModelStore, version: str, keep: list[str],
                      train: DataFrame | None = None) -> DataFrame:
    """``keep`` columns (all inputs among them) with the saved version's probability, score, band, flag and action.

    ``train``, the labelled rows, adds ``explainability_json``, the attributions by display name.
    """
    kind, prep, model = store.load(version)
    fitted = training.FittedModel(kind, prep, model)
    scored, extra = fitted.score(rows, keep=keep), []
    if train is not None:
        names = F.array(*[F.lit(n) for n in display_names(prep)])
        scored = attributions(spark, fitted, scored, train).withColumn(
            "explainability_json", F.map_from_arrays(names, F.col("shap")))
        extra = ["explainability_json"]
    c = F.col
    scored = scored.select(*keep, "probability", *extra).withColumn(
        "churn_probability", half_up((c("probability") * 100).cast("decimal(30,12)"), 2, 5))
    scored = scored.withColumn("risk_category", rules.risk_band(c("churn_probability")))
    return scored.withColumns({
        "will_cancel": rules.churn_flag(c("risk_category")),
        "recommendation_type": rules.playbook_type(
            c("risk_category"), c("avg_usage_hours_per_week"), c("monthly_total_spend"),
            c("customer_support_interactions"), c("satisfaction_score"), c("tenure_months")),
        "model_version": F.lit(version)})


def _scored_arms(spark: SparkSession, customers: DataFrame, store: ModelStore, champion: str,
                 challenger: str, percent: int, train: DataFrame) -> DataFrame:
    """Customers with the probability, band, flag, action and attributions of their A/B arm's saved model."""
    if champion == challenger:
        raise ValueError("champion and challenger versions must differ")
    tested = ab_bucket(F.col("customer_id")) < percent
    arms = [scored_by_version(spark, customers.filter(rows), store, version, CUSTOMER_COLUMNS, train)
            for version, rows in ((champion, ~tested), (challenger, tested))]
    return arms[0].unionByName(arms[1])


def score_with_models(spark: SparkSession, customers: DataFrame, store: ModelStore, champion: str,
                      challenger: str, percent: int, train: DataFrame) -> DataFrame:
    """Score every customer with its A/B arm's saved model, adding bounds, band, action, attributions."""
    scored = _scored_arms(spark, customers, store, champion, challenger, percent, train)
    bounds = rules.wald_bounds(F.col("probability"))
    return scored.select("customer_id", "model_version", "churn_probability",
                         bounds["lower"].alias("probability_confidence_lower"),
                         bounds["upper"].alias("probability_confidence_upper"), "risk_category", "will_cancel",
                         "recommendation_type", "explainability_json")


def log_rows(scored: DataFrame, run_ts) -> DataFrame:
    """Model scores as rows of the prediction log, still without ids."""
    c = F.col
    description = rules.playbook_description(
        c("recommendation_type"), c("risk_category"), c("avg_usage_hours_per_week"), c("monthly_total_spend"),
        c("customer_support_interactions"), c("satisfaction_score"), c("tenure_months"), c("app_switch_frequency"))
    return scored.select(
        "customer_id", "churn_probability", "risk_category", "will_cancel", "recommendation_type",
        description.alias("recommendation_desc"), "explainability_json",
        F.lit(run_ts).cast("timestamp").alias("predicted_at"), "model_version")


def model_predictions(spark: SparkSession, customers: DataFrame, store: ModelStore, champion: str,
                      challenger: str, percent: int, train: DataFrame, run_ts) -> DataFrame:
    """Rows of the prediction log, without ids, by each customer's A/B arm."""
    return log_rows(_scored_arms(spark, customers, store, champion, challenger, percent, train), run_ts)


def upload_scores(spark: SparkSession, store: ModelStore, version: str) -> Callable[[DataFrame], DataFrame]:
    """A scorer of uploaded records with a saved version, for ``score_upload_batches``."""
    def score(lines: DataFrame) -> DataFrame:
        rows = uploads.normalize_upload_fields(lines)
        scored = scored_by_version(spark, rows, store, version, rows.columns)
        c, bounds = F.col, rules.wald_bounds(F.col("probability"))
        return scored.withColumns({
            "probability_confidence_lower": bounds["lower"], "probability_confidence_upper": bounds["upper"],
            "recommendation_desc": rules.playbook_description(
                c("recommendation_type"), c("risk_category"), c("avg_usage_hours_per_week"), c("monthly_total_spend"),
                c("customer_support_interactions"), c("satisfaction_score"), c("tenure_months"), c("app_switch_frequency")),
        }).select(*uploads.SCORED_UPLOAD_COLUMNS, "recommendation_desc")
    return score


def register_champion(spark: SparkSession, rows: DataFrame, registry: DataFrame, out_dir: str, version: str,
                      evaluated_at) -> DataFrame:
    """Fit the champion on the train split, save it and write the registry with its test scores added."""
    split = training.split_training(rows).checkpoint(eager=True)
    fitted = training.fit_model(split.filter("split = 'train'").drop("split"), "logistic")
    ModelStore(spark, f"{out_dir}/models").save(version, fitted.kind, fitted.prep, fitted.model)
    found = training.evaluate(fitted.score(split.filter("split = 'test'"), keep=[LABEL]))
    newest = registry.agg(F.coalesce(F.max("metric_id"), F.lit(0)).alias("newest"))
    record = with_one_row(_metrics(spark, version, fitted, [found[c] for c in (
        "accuracy", "precision", "recall", "f1", "auc", "tp", "fp", "tn", "fn")], evaluated_at), newest)
    record = record.withColumn("metric_id", F.col("newest") + 1)
    registry.unionByName(record.select(*registry.columns)).write.parquet(f"{out_dir}/model_metrics")
    return spark.read.parquet(f"{out_dir}/model_metrics")


def compare_models(spark: SparkSession, rows: DataFrame, candidates=CANDIDATES,
                   folds: int = 5) -> tuple[DataFrame, dict[str, training.FittedModel]]:
    """Fit every candidate on the train split; test, train and cross-validated scores; flags.

    Returns the comparison and the fitted models by name.
    """
    split = training.split_training(rows).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train").drop("split")
    ready, parts = training.prepare_training(train), training.prepare_folds(train, folds)
    fitted_on = training.fit_together([ready, *parts.prepared], list(candidates))

    def candidate(kind, preset):
        def run():
            fitted = fitted_on(ready, kind, preset)
            scored = training.stored_scores(fitted, split, ["split", LABEL])
            test = training.evaluate(scored.filter(F.col("split") == "test"))
            fit = training.evaluate(scored.filter(F.col("split") == "train"))
            return fitted, (training.model_name(kind, preset), kind, preset, float(fit["accuracy"]),
                            float(test["accuracy"]), float(test["precision"]), float(test["recall"]),
                            float(test["f1"]), float(test["auc"] or 0.0),
                            int(test["tp"]), int(test["fp"]), int(test["tn"]), int(test["fn"]))
        return run

    # Whole fits and folds share one pool, so that the longest fits of both start first.
    tasks = [candidate(k, p) for k, p in candidates] + training.fold_tasks(parts, list(candidates), fitted_on)
    costs = [training.fit_cost(k, p) for k, p in candidates]
    results = training.run_parallel(tasks, costs=costs + [c for c in costs for _ in range(folds)])
    whole, held_out = results[:len(candidates)], results[len(candidates):]
    table = spark.createDataFrame([row for _, row in whole], (
        "model string, kind string, preset string, train_accuracy double, test_accuracy double, "
        "test_precision double, test_recall double, test_f1 double, test_auc double, "
        "tp bigint, fp bigint, tn bigint, fn bigint"))
    scores = training.fold_summary(spark, held_out, list(candidates))
    return (training.overfit_flags(table.join(scores, "model", "left")),
            {row[0]: fitted for fitted, row in whole})


def _metrics(spark: SparkSession, version: str, fitted: training.FittedModel, scores: list, evaluated_at) -> DataFrame:
    """One row with the columns of ``model_metrics``; its id is the evaluation time in microseconds."""
    importance = dict(zip(display_names(fitted.prep), training.fitted_importance(fitted)))
    metrics = spark.createDataFrame([(version, *scores, importance)],
        "model_version string, accuracy double, precision double, recall double, f1_score double, "
        "roc_auc double, tp bigint, fp bigint, tn bigint, fn bigint, feature_importance map<string,double>")
    when = F.lit(evaluated_at).cast("timestamp")
    return metrics.select(
        F.unix_micros(when).alias("metric_id"), "model_version",
        *[F.round(c, 4).cast("decimal(5,4)").alias(c)
          for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")],
        F.struct("tp", "fp", "tn", "fn").alias("confusion_matrix"), "feature_importance",
        when.alias("evaluated_at"))


def publish(spark: SparkSession, results: DataFrame, models: dict[str, training.FittedModel], out_dir: str,
            version: str, evaluated_at) -> DataFrame:
    """Write the comparison (CSV and JSON), save the champion and append its metrics record.

    The record has the columns of the ``model_metrics`` table.  Its id is the
    evaluation time in microseconds, so ids grow with time.
    """
    best = training.choose_model(results).collect()[0]
    flagged = results.withColumn("selected", F.col("model") == best["model"])
    flagged.drop("fold_auc", "fold_f1").coalesce(1).write.option("header", "true").csv(f"{out_dir}/comparison_csv")
    flagged.coalesce(1).write.json(f"{out_dir}/comparison_json")
    champion = models[best["model"]]
    ModelStore(spark, f"{out_dir}/models").save(version, champion.kind, champion.prep, champion.model)
    record = _metrics(spark, version, champion, [best[c] for c in (
        "test_accuracy", "test_precision", "test_recall", "test_f1", "test_auc", "tp", "fp", "tn", "fn")], evaluated_at)
    record.write.mode("append").parquet(f"{out_dir}/model_metrics")
    return spark.read.json(f"{out_dir}/comparison_json")


def prepare_feature_splits(spark: SparkSession, rows: DataFrame, out_dir: str, test: float = 0.2) -> DataFrame:
    """Stratified split, preparation fitted on train only, both splits written with the label."""
    split = training.split_training(rows, test).checkpoint(eager=True)
    prep = FeaturePrep.fit(split.filter(F.col("split") == "train").drop("split"))
    out = prep.transform(split, keep=["split", "customer_id", LABEL])
    out.write.partitionBy("split").parquet(f"{out_dir}/features")
    spark.createDataFrame([(prep.to_json(),)], "prep string").coalesce(1).write.json(f"{out_dir}/prep")
    back = spark.read.parquet(f"{out_dir}/features")
    return back.select("split", "customer_id", "features", "feature_names", LABEL)
