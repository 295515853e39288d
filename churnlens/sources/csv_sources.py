"""CSV sources: the labelled training extract and raw uploaded files.

Uploaded files are read with every cell as text, so lenient typing happens
in ``operators.uploads`` with the same rules for files and for stored
records.  Each file becomes (job_id, line_no, fields) records, the layout of
the stored upload table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns of the labelled extract, in file order, with their types.
TRAINING_COLUMNS = [
    ("customer_id", "string"), ("age", "double"), ("income_level", "string"),
    ("number_of_subscriptions", "double"), ("tenure_months", "double"), ("monthly_total_spend", "double"),
    ("avg_usage_hours_per_week", "double"), ("app_switch_frequency", "double"),
    ("customer_support_interactions", "double"), ("satisfaction_score", "double"),
    ("discount_used", "double"), ("device_type", "string"), ("payment_mode", "string"),
    ("will_cancel_next_3_months", "int"),
]


def snake_case(header: str) -> str:
    """``Number_of_Subscriptions`` -> ``number_of_subscriptions``; strips a byte-order mark."""
    return re.sub(r"[^0-9a-zA-Z]+", "_", header.lstrip("\ufeff").strip()).strip("_").lower()


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled extract with snake_case names and numeric columns as doubles."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    renamed = raw.toDF(*[snake_case(c) for c in raw.columns])
    missing = [c for c, _ in TRAINING_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"training file lacks columns {missing}")
    return renamed.select(*[F.col(c).try_cast(t).alias(c) for c, t in TRAINING_COLUMNS])


def read_upload_csv(spark: SparkSession, path: str, job_id: str) -> DataFrame:
    """One uploaded CSV file as (job_id, line_no, fields, received_at) records.

    Every cell stays text.  A leading byte-order mark leaves the first header,
    wholly blank lines are skipped, and a file without a header or without
    any record is rejected.  The file is read as one unit (``multiLine``), so
    line numbers follow the file order.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    headers = [h.lstrip("\ufeff") for h in raw.columns]
    if not headers or all(h.startswith("_c") for h in raw.columns) and not raw.columns:
        raise ValueError("upload has no header row")
    cells = raw.toDF(*[f"_h{i}" for i in range(len(headers))])
    fields = F.map_from_arrays(F.array(*[F.lit(h) for h in headers]),
                               F.array(*[F.col(f"_h{i}") for i in range(len(headers))]))
    ordered = cells.withColumn("_seq", F.monotonically_increasing_id())
    # One uploaded file is one multi-line split, read by one task: numbering it is bounded by the file.
    w = Window.orderBy("_seq")
    records = ordered.select(F.lit(job_id).alias("job_id"), F.row_number().over(w).alias("line_no"),
                             fields.alias("fields"), F.current_timestamp().alias("received_at"))
    if records.limit(1).count() == 0:
        raise ValueError("upload has no records")
    return records
