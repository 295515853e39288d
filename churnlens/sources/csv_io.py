"""Display CSV files: scored batches and customer reports.

Descriptions hold line breaks and quotes, so files are written with quotes
doubled (RFC 4180), every field that needs it quoted, and no white-space
trimming; reading them back needs ``multiLine``.  A multi-line file cannot
be split, so each job's file is read by one task; files of different jobs
are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "nullValue": "",
    "emptyValue": '""',
}
# Quoted empty cells are read as this mark first; as plain empty text they would count as null.
_EMPTY = "\x00"

# Display headers of a scored batch file, with the column each holds.
SCORED_CSV_HEADERS = [
    ("Customer ID", "customer_id"), ("Age", "age"), ("Tenure (Months)", "tenure_months"),
    ("Monthly Spend ($)", "monthly_total_spend"), ("Weekly Usage (Hrs)", "avg_usage_hours_per_week"),
    ("Support Tickets", "customer_support_interactions"), ("Satisfaction (1-5)", "satisfaction_score"),
    ("Churn Probability", "churn_probability"), ("Confidence Lower", "probability_confidence_lower"),
    ("Confidence Upper", "probability_confidence_upper"), ("Will Cancel", "will_cancel"),
    ("Risk Category", "risk_category"), ("Recommended Offer", "recommendation_type"),
    ("Action Description", "recommendation_desc"),
]

# Display headers of a customer report file.
REPORT_CSV_HEADERS = [
    ("Customer ID", "customer_id"), ("Age", "age"), ("Tenure (Months)", "tenure_months"),
    ("Monthly Spend ($)", "monthly_total_spend"), ("Weekly Usage (Hrs)", "avg_usage_hours_per_week"),
    ("Support Tickets", "customer_support_interactions"), ("Satisfaction (1-5)", "satisfaction_score"),
    ("Churn Probability", "churn_probability"), ("Risk Category", "risk_category"),
    ("Recommended Offer", "recommendation_type"), ("Action Description", "recommendation_desc"),
]

_PERCENT = {"churn_probability", "probability_confidence_lower", "probability_confidence_upper"}

_TYPES = {
    "customer_id": "string", "age": "int", "tenure_months": "int",
    "monthly_total_spend": "decimal(10,2)", "avg_usage_hours_per_week": "decimal(5,2)",
    "customer_support_interactions": "int", "satisfaction_score": "int",
    "churn_probability": "decimal(5,2)", "probability_confidence_lower": "decimal(5,2)",
    "probability_confidence_upper": "decimal(5,2)", "will_cancel": "int",
    "risk_category": "string", "recommendation_type": "string", "recommendation_desc": "string",
}


def _display(df: DataFrame, headers) -> list:
    cols = []
    for header, column in headers:
        c = F.col(column).cast("string")
        if column in _PERCENT:
            c = F.concat(c, F.lit("%"))
        cols.append(c.alias(header))
    return cols


def write_scored_csv(batch: DataFrame, path: str, order: str = "result_id") -> None:
    """One display CSV per job below ``path/job_id=<id>/``, rows in ``order``.

    Each job is routed to one writer task, which sorts its rows, so every job
    gets one file in row order.
    """
    out = (batch.repartition("job_id").sortWithinPartitions("job_id", order)
           .select("job_id", *_display(batch, SCORED_CSV_HEADERS)))
    out.write.mode("errorifexists").partitionBy("job_id").options(**_CSV_OPTIONS).csv(path)


def read_scored_csv(spark: SparkSession, path: str, headers=SCORED_CSV_HEADERS, by_job: bool = True) -> DataFrame:
    """Read display CSVs back into typed rows, keeping each file's row order.

    ``file_order`` numbers rows in file order within each job.
    """
    schema = ", ".join(f"`{h}` STRING" for h, _ in headers)
    if by_job:
        schema += ", job_id STRING"
    raw = (spark.read.schema(schema).options(**_CSV_OPTIONS).option("emptyValue", _EMPTY).option("multiLine", "true")
           .csv(path))
    raw = raw.withColumn("_seq", F.monotonically_increasing_id())
    cols = []
    for header, column in headers:
        c = F.when(F.col(f"`{header}`") == _EMPTY, "").otherwise(F.col(f"`{header}`"))
        if column in _PERCENT:
            c = F.regexp_replace(c, "%$", "")
        cols.append(c.cast(_TYPES[column]).alias(column))
    select = [c for c in raw.columns if c == "job_id"] + ["_seq"]
    typed = raw.select(*select, *cols)
    if "job_id" in raw.columns:
        w = Window.partitionBy("job_id").orderBy("_seq")
        typed = typed.withColumn("file_order", F.row_number().over(w))
    return typed.drop("_seq")


def preview_scored_csv(spark: SparkSession, path: str, n: int = 15) -> DataFrame:
    """First ``n`` records of every job's display file, typed again."""
    rows = read_scored_csv(spark, path)
    return (rows.filter(F.col("file_order") <= n)
            .withColumnRenamed("file_order", "position"))


def write_report_csv(rows: DataFrame, path: str, order) -> None:
    """A customer report with display headers, rows in ``order`` across part files."""
    rows.orderBy(*order).select(*_display(rows, REPORT_CSV_HEADERS)).write.mode(
        "errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_scored_csv(spark, path, REPORT_CSV_HEADERS, by_job=False)
