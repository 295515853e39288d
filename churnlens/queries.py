"""Named reports: one ``(spark, data_dir)`` callable per report.

Each function reads the churn tables stored as ``<data_dir>/<table>.parquet``,
runs the operators and returns the result DataFrame without collecting it.
Reports that write (seeding, rescoring, uploads, interventions, training) put
their output below the session's shared ``spark.checkpoint.dir`` and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import analytics, batches, directory, evaluation, explain, features, predictions
from churnlens.operators import approx, interventions, registry, scoring, splits, uploads, validation
from churnlens.operators import view as view_ops
from churnlens.sources import csv_io
from churnlens.sources.storage import run_folder
from churnlens.sources.tables import read_table


def _view(spark: SparkSession, data_dir: str, whole_rows: bool = False) -> DataFrame:
    return view_ops.latest_prediction(read_table(spark, data_dir, "subscribers"),
                                      read_table(spark, data_dir, "churn_predictions"), whole_rows)


# --- the latest-prediction view and its panels ---------------------------------

def latest_prediction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with its highest-id prediction (NULLs when never scored)."""
    return _view(spark, data_dir, whole_rows=True)


def latest_prediction_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with its newest prediction by time, ties by highest id."""
    return view_ops.latest_prediction_by_time(read_table(spark, data_dir, "subscribers"),
                                              read_table(spark, data_dir, "churn_predictions"))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs: customers at risk, mean risk and revenue at risk."""
    return analytics.dashboard_kpis(_view(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their share per stored risk band, unscored customers as their own row."""
    return analytics.risk_distribution(_view(spark, data_dir))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share in ten left-closed probability bins; unscored customers fall in the top bin."""
    return analytics.risk_histogram(_view(spark, data_dir))


def churn_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count and rate per stored income level (exact values, unscored in totals)."""
    return analytics.churn_by(_view(spark, data_dir), "income_level")


def churn_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count and rate per stored device type (exact values, unscored in totals)."""
    return analytics.churn_by(_view(spark, data_dir), "device_type")


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count and rate per stored payment mode (exact values, unscored in totals)."""
    return analytics.churn_by(_view(spark, data_dir), "payment_mode")


def churn_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count and rate in four monthly-spend buckets (the published bucket edges)."""
    return analytics.churn_by_spend(_view(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count and rate in four tenure buckets."""
    return analytics.churn_by_tenure(_view(spark, data_dir))


def churn_by_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count, rate and mean support contacts per satisfaction score."""
    return analytics.churn_by_satisfaction(_view(spark, data_dir))


def spend_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn count and rate in the spend-level by usage-level grid."""
    return analytics.spend_usage_matrix(_view(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and mean risk of five first-match customer segments."""
    return analytics.customer_segments(_view(spark, data_dir))


def top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest segment, the riskier one winning a tie."""
    return analytics.top_segment(analytics.customer_segments(_view(spark, data_dir)))


def offer_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recommended offer: reach, mean probability, spend affected and 20% discount cost."""
    return analytics.offer_budget(_view(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts, mean probability (missing as 0) and High share per device cohort."""
    return analytics.cohort_summary(_view(spark, data_dir), "device_type")


def cohort_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's satisfaction, usage, spend and support against the income-cohort mean."""
    return analytics.cohort_benchmark(read_table(spark, data_dir, "subscribers"), "income_level")


def risk_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of logged scores from each customer's newest audited score, in five classes."""
    return analytics.risk_velocity(read_table(spark, data_dir, "churn_predictions"),
                                   read_table(spark, data_dir, "subscribers"),
                                   read_table(spark, data_dir, "prediction_history"))


def churn_trend(spark: SparkSession, data_dir: str, current_month: str = "2026-07") -> DataFrame:
    """Monthly churn trend: audited months before the current one plus the current log."""
    return analytics.churn_trend(read_table(spark, data_dir, "prediction_history"),
                                 read_table(spark, data_dir, "churn_predictions"), current_month)


def ab_test_results(spark: SparkSession, data_dir: str,
                    versions=("v1.3.0", "v2.0.0-lr", "rule")) -> DataFrame:
    """Volume, mean probability, churn rate and band counts per model version in the log."""
    return analytics.ab_test_results(read_table(spark, data_dir, "churn_predictions"), list(versions))


# --- customer directory ----------------------------------------------------------

def filter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory search: id text 'cust-1', two incomes, two devices, two bands, flagged."""
    return directory.filter_customers(
        _view(spark, data_dir), search="cust-1", incomes=["Low", " medium "],
        devices=["IOS", "web"], payments=[], risks=["High", "medium"], will_cancel=1)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest score with -/+5 bounds; never-scored customers scored on the fly."""
    return directory.customer_profile(_view(spark, data_dir, whole_rows=True))


def page_by_id(spark: SparkSession, data_dir: str, page: int = 2, limit: int = 20) -> DataFrame:
    """One directory page in numeric id order with the total count."""
    return directory.page_by_id(read_table(spark, data_dir, "subscribers"),
                                read_table(spark, data_dir, "churn_predictions"), page, limit)


def page_by_risk(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 20) -> DataFrame:
    """One directory page by band, then probability, then id, with the total count."""
    return directory.page_by_risk(_view(spark, data_dir), page, limit, read_table(spark, data_dir, "subscribers"))


def customer_case_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score, audited scores and offers of every customer for whom an offer was requested."""
    return directory.customer_case_file(*(read_table(spark, data_dir, name) for name in (
        "intervention_requests", "subscribers", "churn_predictions", "prediction_history", "retention_interventions")))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audited score with its recency rank within the customer."""
    return directory.customer_history(read_table(spark, data_dir, "prediction_history"))


def escalation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-band customers, riskiest first, numbered, with display probability and action."""
    return directory.escalation_report(_view(spark, data_dir, whole_rows=True))


# --- prediction log checks -------------------------------------------------------

def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band and flag recomputed from every stored probability, with a changed marker."""
    return predictions.recompute_band(read_table(spark, data_dir, "churn_predictions"))


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity checks of every stored prediction (probability, band, flag, offer, explanation)."""
    return predictions.validate_predictions(read_table(spark, data_dir, "churn_predictions"))


def confidence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic Wald band and fixed -/+5 band of every stored probability."""
    return predictions.confidence_bounds(read_table(spark, data_dir, "churn_predictions"))


def prediction_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every prediction from the customer's previous one: new, up, down or stable."""
    return predictions.prediction_change(read_table(spark, data_dir, "churn_predictions"))


# --- rule scoring of customers ---------------------------------------------------

def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback rule-based risk score of every customer."""
    return scoring.rule_risk_score(read_table(spark, data_dir, "subscribers"))


def basic_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way offer and priority from each customer's rule-score band."""
    return scoring.basic_offer(read_table(spark, data_dir, "subscribers"))


def retention_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-way retention action with a five-part rationale for every customer."""
    return scoring.retention_playbook(read_table(spark, data_dir, "subscribers"))


def rule_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-factor explanation that accompanies every rule score."""
    return scoring.rule_explanation(read_table(spark, data_dir, "subscribers"))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule scoring of every customer: probability, bounds, band, flag, action, explanation."""
    return scoring.score_customers(read_table(spark, data_dir, "subscribers"))


def validate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and domain violations of every customer row."""
    return validation.validate_subscribers(read_table(spark, data_dir, "subscribers"))


def assign_model_version(spark: SparkSession, data_dir: str, champion: str = "v1.3.0",
                         challenger: str = "v2.0.0-lr", percent: int = 20) -> DataFrame:
    """Deterministic champion/challenger assignment of every customer by id bucket."""
    return scoring.assign_model_version(read_table(spark, data_dir, "subscribers"),
                                        champion, challenger, percent)


def what_if_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer rescored under every valid what-if scenario; nothing written."""
    return scoring.what_if(read_table(spark, data_dir, "subscribers"),
                           read_table(spark, data_dir, "whatif_scenarios"))


# --- scored upload batches -------------------------------------------------------

def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bulk_results")


def batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of every scored upload batch."""
    return batches.batch_kpis(_batch(spark, data_dir))


def batch_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of the three bands in every batch, zero-filled."""
    return batches.batch_risk_distribution(_batch(spark, data_dir))


def batch_probability_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten right-closed probability bins per batch, zero-filled."""
    return batches.batch_probability_buckets(_batch(spark, data_dir))


def batch_revenue_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per band in every batch, zero-filled."""
    return batches.batch_revenue_by_risk(_batch(spark, data_dir))


def batch_recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per recommended action in every batch, ranked."""
    return batches.batch_recommendation_counts(_batch(spark, data_dir))


def batch_risk_crosstab(spark: SparkSession, data_dir: str, dim: str = "device_type") -> DataFrame:
    """Band counts by a dimension (device by default) in every batch; churn is the High share."""
    return batches.batch_risk_crosstab(_batch(spark, data_dir), dim)


def batch_tenure_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts by tenure bucket in every batch."""
    return batches.batch_tenure_crosstab(_batch(spark, data_dir))


def batch_satisfaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean probability and mean support per satisfaction score in every batch."""
    return batches.batch_satisfaction_profile(_batch(spark, data_dir))


def batch_engagement_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage, support and app switches per band present in every batch."""
    return batches.batch_engagement_by_risk(_batch(spark, data_dir))


def batch_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-probability rows of every batch."""
    return batches.batch_top_risk(_batch(spark, data_dir))


def batch_top_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending rows of every batch (no band filter)."""
    return batches.batch_top_spend(_batch(spark, data_dir))


def batch_low_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest High-band, low-usage rows of every batch."""
    return batches.batch_low_engagement(_batch(spark, data_dir))


def batch_results_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of every batch's rows with the batch total."""
    return batches.batch_results_page(_batch(spark, data_dir))


# --- uploads ---------------------------------------------------------------------

def normalize_upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw uploaded records turned into typed customer rows (aliases, lenient parsing, defaults)."""
    return uploads.normalize_upload_fields(read_table(spark, data_dir, "upload_lines"))


def score_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploads into per-job results (plus display CSVs and a ledger)."""
    from churnlens.plans.uploads import score_upload_batches as run, scored_columns

    out = run(spark, read_table(spark, data_dir, "upload_lines"),
              read_table(spark, data_dir, "upload_jobs"),
              read_table(spark, data_dir, "bulk_results"), run_folder(spark, "score_upload_batches"))
    return scored_columns(out.results)


def upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received, scored and failed per upload job, newest first."""
    return uploads.upload_ledger(read_table(spark, data_dir, "upload_jobs"),
                                 read_table(spark, data_dir, "upload_lines"),
                                 read_table(spark, data_dir, "bulk_results"))


def preview_scored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's display CSV, read it back and keep the first 15 rows per job."""
    folder = run_folder(spark, "preview_scored_csv")
    csv_io.write_scored_csv(_batch(spark, data_dir), folder)
    return csv_io.preview_scored_csv(spark, folder).select(
        "job_id", "position", "customer_id", "age", "tenure_months", "monthly_total_spend",
        "avg_usage_hours_per_week", "customer_support_interactions", "satisfaction_score",
        "churn_probability", "probability_confidence_lower", "probability_confidence_upper",
        "will_cancel", "risk_category", "recommendation_type", "recommendation_desc")


# --- the labelled training extract -----------------------------------------------

LABEL = "will_cancel_next_3_months"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five derived ratio and product features of every labelled row."""
    return features.engineer_features(_train(spark, data_dir)).select("customer_id", *features.DERIVED)


def clip_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and spend floored at zero for training."""
    return features.clip_negatives(_train(spark, data_dir)).select(
        "customer_id", "avg_usage_hours_per_week", "monthly_total_spend")


def encode_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income as an ordinal; missing satisfaction and discount filled."""
    return features.encode_ordinals(_train(spark, data_dir)).select("customer_id", *features.ORDINAL)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and derived features filled with their exact training medians."""
    base = features.engineer_features(_train(spark, data_dir))
    medians = features.fit_medians(base, features.SCALED)
    return features.fill_medians(base, medians).select("customer_id", *features.SCALED)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and payment filled with their most frequent training value."""
    df = _train(spark, data_dir)
    return features.fill_modes(df, features.fit_modes(df, features.CATEGORICAL)).select(
        "customer_id", *features.CATEGORICAL)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve filled numeric features scaled with training mean and population deviation."""
    base = features.engineer_features(_train(spark, data_dir))
    filled = features.fill_medians(base, features.fit_medians(base, features.SCALED))
    scaling = features.fit_scaling(filled, features.SCALED)
    return filled.withColumns(features.scale_columns(scaling)).select("customer_id", *features.SCALED)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and payment one-hot encoded over sorted training levels, first dropped."""
    from pyspark.sql import functions as F

    df = _train(spark, data_dir)
    filled = features.fill_modes(df, features.fit_modes(df, features.CATEGORICAL))
    levels = features.fit_levels(filled, features.CATEGORICAL)
    return filled.select(
        "customer_id",
        F.array(*[F.lit(v) for v in levels["device_type"]]).cast("array<string>").alias("device_levels"),
        features.one_hot_column("device_type", levels["device_type"]).alias("device_vector"),
        F.array(*[F.lit(v) for v in levels["payment_mode"]]).cast("array<string>").alias("payment_levels"),
        features.one_hot_column("payment_mode", levels["payment_mode"]).alias("payment_vector"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full prepared feature vector and names of every labelled row."""
    df = _train(spark, data_dir)
    prep = features.FeaturePrep.fit(df)
    return prep.transform(df, keep=["customer_id", LABEL]).select(
        "customer_id", "features", "feature_names", LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 80/20 train/test split per label class."""
    return splits.stratified_split(_train(spark, data_dir), LABEL, 0.2, 42).select(
        "customer_id", LABEL, "split")


def leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose names or correlations suggest label leakage."""
    return evaluation.leakage_scan(_train(spark, data_dir), LABEL)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, missing values per column and class balance of the labelled extract."""
    return evaluation.dataset_profile(_train(spark, data_dir), LABEL)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids occurring more than once in the labelled extract."""
    return evaluation.duplicate_keys(_train(spark, data_dir), "customer_id")


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _train(spark, data_dir)
    return df.withColumn("score", evaluation.rule_stand_in_score(df))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and scores of the rule score used as a classifier at 0.5."""
    return evaluation.classification_metrics(_rule_scored(spark, data_dir), "score", LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the rule score used as a classifier."""
    return evaluation.classification_report(_rule_scored(spark, data_dir), "score", LABEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct rule score and the area under the curve."""
    return evaluation.roc_curve(_rule_scored(spark, data_dir), "score", LABEL)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the raw numeric features for very large inputs."""
    return evaluation.approx_medians(_train(spark, data_dir), features.RAW_NUMERIC)


# --- stored explanations ---------------------------------------------------------

def _explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.explanations(read_table(spark, data_dir, "churn_predictions"))


def ranked_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each explanation's five strongest attributions with direction and strength."""
    return explain.ranked_contributions(_explanations(spark, data_dir), 5)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten features by mean absolute attribution with all-feature statistics."""
    return explain.global_importance(_explanations(spark, data_dir), 10)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of every feature's attributions (mean, spread, extremes, exact median)."""
    return explain.shap_summary(_explanations(spark, data_dir))


def shap_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of features' attributions with an interaction label."""
    return explain.shap_interaction(_explanations(spark, data_dir))


def explain_customers_with_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of every customer's latest model score beside the stored input values, strongest first."""
    return explain.contributions_with_inputs(_view(spark, data_dir, whole_rows=True))


def force_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each explanation's pushes up and down, strongest first, and its output value."""
    return explain.force_breakdown(_explanations(spark, data_dir), 0.0)


def decision_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each explanation traced from the base through every feature in model order."""
    return explain.decision_path(_explanations(spark, data_dir), 0.0)


def waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each explanation's base plus its ten largest attributions as a running total."""
    return explain.waterfall(_explanations(spark, data_dir), 0.0, 10)


def explanation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each explanation's three main drivers, predicted class, confidence and a sentence."""
    return explain.explanation_summary(_explanations(spark, data_dir), 3)


# --- model registry and approximate log summaries --------------------------------

def latest_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest model evaluation with its decoded confusion matrix."""
    return registry.latest_model_metrics(read_table(spark, data_dir, "model_metrics"))


def backtest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores of every model version against what the customers really did."""
    return registry.backtest_versions(read_table(spark, data_dir, "churn_predictions"), _train(spark, data_dir), LABEL)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion evaluation among those not suspected of leakage."""
    return registry.select_best_model(read_table(spark, data_dir, "model_metrics"))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most important features of every evaluated model."""
    return registry.model_feature_importance(read_table(spark, data_dir, "model_metrics"), 15)


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of probability per model version."""
    return approx.probability_quantiles(read_table(spark, data_dir, "churn_predictions"))


def approx_scored_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and approximate distinct customers scored per UTC month."""
    return approx.scored_customers_by_month(read_table(spark, data_dir, "churn_predictions"))


# --- retention interventions -----------------------------------------------------

def record_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted offer requests; write the new snapshot and the rejects."""
    folder = run_folder(spark, "record_interventions")
    reviewed = interventions.review_requests(read_table(spark, data_dir, "intervention_requests"),
                                             read_table(spark, data_dir, "subscribers"))
    reviewed.filter("reason IS NOT NULL").write.parquet(f"{folder}/rejected")
    table = interventions.record_interventions(read_table(spark, data_dir, "retention_interventions"),
                                               reviewed.filter("reason IS NULL"))
    table.write.parquet(f"{folder}/retention_interventions")
    return spark.read.parquet(f"{folder}/retention_interventions")


def apply_intervention_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid patches into a new snapshot; write the rejected patches with reasons."""
    folder = run_folder(spark, "apply_intervention_patches")
    existing = read_table(spark, data_dir, "retention_interventions")
    reviewed = interventions.review_patches(existing, read_table(spark, data_dir, "intervention_patches"))
    reviewed.filter("reason IS NOT NULL").write.parquet(f"{folder}/rejected")
    interventions.apply_patches(existing, reviewed).write.parquet(f"{folder}/retention_interventions")
    return spark.read.parquet(f"{folder}/retention_interventions")


def list_interventions(spark: SparkSession, data_dir: str, customer_id: str | None = None,
                       status: str | None = "planned", limit: int = 50) -> DataFrame:
    """Interventions filtered by customer and status, newest first, up to a limit (at most 200)."""
    return interventions.list_interventions(read_table(spark, data_dir, "retention_interventions"),
                                            customer_id, status, limit)


# --- jobs that write customer scores ---------------------------------------------

RUN_TIME = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)


def export_customer_report(spark: SparkSession, data_dir: str, risk: str | None = None,
                           offer: str | None = None) -> DataFrame:
    """Write the scored-customer report CSV (probability descending) and read it back."""
    from pyspark.sql import functions as F

    folder = run_folder(spark, "export_customer_report")
    rows = directory.report_rows(_view(spark, data_dir, whole_rows=True), risk, offer)
    csv_io.write_report_csv(rows, folder, [F.col("churn_probability").desc(), F.col("customer_id").asc()])
    return csv_io.read_report_csv(spark, folder)


# --- model training, comparison and model scoring --------------------------------


def register_champion(spark: SparkSession, data_dir: str, version: str = "v2027.02.01",
                      run_ts: dt.datetime = dt.datetime(2027, 2, 1, 2, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Retrain the champion and return the evaluation registry with its record added."""
    from churnlens.plans.training import register_champion as run

    return run(spark, _train(spark, data_dir), read_table(spark, data_dir, "model_metrics"),
               run_folder(spark, "register_champion"), version, run_ts)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer attributions and base value under a linear and a boosted-tree model."""
    from pyspark.sql import functions as F

    from churnlens.operators import training as tr
    from churnlens.plans.training import attributions, display_names

    rows = _train(spark, data_dir)
    split = tr.split_training(rows).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train").drop("split")
    customers = read_table(spark, data_dir, "subscribers")
    out = []
    for kind, preset in (("logistic", ""), ("boosted_trees", "gradient_boosting")):
        fitted = tr.fit_model(train, kind, preset or "gradient_boosting")
        scored = fitted.score(customers, keep=["customer_id"])
        explained = attributions(spark, fitted, scored, train)
        names = F.array(*[F.lit(n) for n in display_names(fitted.prep)])
        out.append(explained.select("customer_id", F.lit(tr.model_name(kind, preset)).alias("model"),
                                    names.alias("feature_names"), "shap", "base_value", "margin"))
    return out[0].unionByName(out[1])


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of the candidate models on the train split."""
    from pyspark.sql import functions as F

    from churnlens.operators import training as tr
    from churnlens.plans.training import CANDIDATES

    split = tr.split_training(_train(spark, data_dir)).checkpoint(eager=True)
    return tr.cross_validate(split.filter(F.col("split") == "train").drop("split"), CANDIDATES, 5)


def overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test scores per candidate with the overfitting and leakage flags."""
    from churnlens.plans.training import compare_models

    results, _ = compare_models(spark, _train(spark, data_dir), folds=0)
    return results.drop("fold_auc", "fold_f1", "cv_auc", "cv_f1")


def train_compare_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage scan, split, five candidates, evaluation, CV, flags, champion, published artefacts."""
    from churnlens.plans.training import compare_models, publish

    rows = _train(spark, data_dir)
    folder = run_folder(spark, "train_compare_select_model")
    evaluation.leakage_scan(rows, LABEL).write.parquet(f"{folder}/leakage_scan")
    results, models = compare_models(spark, rows)
    return publish(spark, results, models, folder, "champion", RUN_TIME)


def prepare_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified split written as prepared feature matrices, statistics fitted on train only."""
    from churnlens.plans.training import prepare_feature_splits as run

    return run(spark, _train(spark, data_dir), run_folder(spark, "prepare_feature_splits"))


# --- streaming -------------------------------------------------------------------

def _table_path(data_dir: str, name: str) -> str:
    from churnlens.sources.tables import table_path

    return table_path(data_dir, name)


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score upload records as a file stream into per-job results (restart safe)."""
    from churnlens.streaming import jobs

    work = run_folder(spark, "stream_score_uploads")
    jobs.score_arriving_uploads(spark, _table_path(data_dir, "upload_lines"), f"{work}/results",
                                f"{work}/checkpoint")
    return jobs.scored_uploads(spark, f"{work}/results")


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each customer's latest prediction current as log rows stream in."""
    from churnlens.streaming import jobs

    work = run_folder(spark, "stream_latest_predictions")
    jobs.keep_latest_predictions(spark, _table_path(data_dir, "churn_predictions"), f"{work}/checkpoint")
    return jobs.current_view(spark, read_table(spark, data_dir, "subscribers"), f"{work}/checkpoint")


def stream_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs refreshed after every streamed batch of log rows."""
    from churnlens.streaming import jobs

    work = run_folder(spark, "stream_dashboard_kpis")
    jobs.keep_dashboard_kpis(spark, _table_path(data_dir, "churn_predictions"),
                             read_table(spark, data_dir, "subscribers"), work)
    return jobs.latest_kpis(spark, work)


def stream_daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per UTC day and stored band as the log streams in; late rows kept."""
    from churnlens.streaming import jobs

    work = run_folder(spark, "stream_daily_band_counts")
    jobs.count_daily_bands(spark, _table_path(data_dir, "churn_predictions"), f"{work}/counts",
                           f"{work}/checkpoint")
    return jobs.daily_band_counts(spark, f"{work}/counts")


# --- whole dashboards in one run -------------------------------------------------

def dashboard_snapshot(spark: SparkSession, data_dir: str, current_month: str = "2026-07") -> DataFrame:
    """Every analytics panel from one shared latest-prediction view, as (panel, row JSON)."""
    from churnlens.plans.bundles import dashboard_snapshot as run

    return run(_view(spark, data_dir), read_table(spark, data_dir, "churn_predictions"),
               read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "prediction_history"),
               current_month)


def bulk_insights_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch insight panel and top list for every batch, as (panel, job, row JSON)."""
    from churnlens.plans.bundles import bulk_insights_bundle as run

    return run(_batch(spark, data_dir))
