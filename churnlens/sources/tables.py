"""Typed access to the churn tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column list of the customer directory, in stored order.
CUSTOMER_COLUMNS = [
    "customer_id", "age", "income_level", "number_of_subscriptions", "tenure_months",
    "monthly_total_spend", "avg_usage_hours_per_week", "app_switch_frequency",
    "customer_support_interactions", "satisfaction_score", "discount_used",
    "device_type", "payment_mode",
]

SUBSCRIBERS_DDL = (
    "customer_id STRING, age INT, income_level STRING, number_of_subscriptions INT, "
    "tenure_months INT, monthly_total_spend DECIMAL(10,2), avg_usage_hours_per_week DECIMAL(5,2), "
    "app_switch_frequency INT, customer_support_interactions INT, satisfaction_score INT, "
    "discount_used BOOLEAN, device_type STRING, payment_mode STRING, created_at TIMESTAMP"
)

PREDICTIONS_DDL = (
    "prediction_id BIGINT, customer_id STRING, churn_probability DECIMAL(5,2), "
    "risk_category STRING, will_cancel INT, explainability_json MAP<STRING,DOUBLE>, "
    "recommendation_type STRING, recommendation_desc STRING, predicted_at TIMESTAMP, "
    "model_version STRING"
)

HISTORY_DDL = (
    "history_id BIGINT, customer_id STRING, risk_score DECIMAL(5,2), risk_category STRING, "
    "prediction_result INT, evaluated_at TIMESTAMP"
)

UPLOAD_LINES_DDL = "job_id STRING, line_no INT, fields MAP<STRING,STRING>, received_at TIMESTAMP"

INTERVENTIONS_DDL = (
    "intervention_id BIGINT, customer_id STRING, prediction_id BIGINT, offer_type STRING, "
    "status STRING, notes STRING, created_by STRING, created_at TIMESTAMP, "
    "updated_at TIMESTAMP, outcome_at TIMESTAMP"
)

# Columns of the prediction log, in stored order.
PREDICTION_COLUMNS = [
    "prediction_id", "customer_id", "churn_probability", "risk_category", "will_cancel",
    "explainability_json", "recommendation_type", "recommendation_desc", "predicted_at",
    "model_version",
]

TABLES = [
    "subscribers", "training_rows", "churn_predictions", "prediction_history",
    "upload_jobs", "upload_lines", "bulk_results", "retention_interventions",
    "intervention_requests", "intervention_patches", "model_metrics", "whatif_scenarios",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the churn data set."""
    return spark.read.parquet(table_path(data_dir, name))
