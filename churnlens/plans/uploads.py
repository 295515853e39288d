"""Bulk scoring of uploaded files, job by job, into per-job result sets.

Uploads are scored with the rules or a saved model into their own results table,
partitioned by ``job_id``; the customer table and prediction log are never
touched.  Each job also gets a display CSV and a ledger row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import uploads
from churnlens.session import short_methods
from churnlens.sources import csv_io


@dataclass
class UploadRun:
    results_path: str
    csv_path: str
    ledger_path: str
    results: DataFrame
    ledger: DataFrame


def score_upload_batches(spark: SparkSession, lines: DataFrame, jobs: DataFrame,
                         results: DataFrame, out_dir: str,
                         score: Callable[[DataFrame], DataFrame] | None = None) -> UploadRun:
    """Score every record, write results by job, a display CSV per job and the ledger.

    ``results`` is the earlier results table, used only by the ledger for jobs
    whose raw lines are gone.  A job whose lines are all blank yields no rows
    and is reported FAILED.  A failed write raises.  ``score`` turns lines into
    scored rows; by default the rule scorer does.
    """
    scored = score(lines) if score else uploads.score_uploads(lines, with_description=True)
    results_path = f"{out_dir}/results"
    with short_methods(spark):
        uploads.gathered_by_job(scored).write.mode("errorifexists").partitionBy("job_id").parquet(results_path)
    # With the schema given, folder names stay text: job 007 is not 7.
    written = spark.read.schema(scored.schema).parquet(results_path)
    csv_path = f"{out_dir}/display_csv"
    csv_io.write_scored_csv(written, csv_path, order="line_no")
    counts = written.groupBy("job_id").agg(F.count(F.lit(1)).alias("written"))
    has_lines = lines.select("job_id").distinct().withColumn("received", F.lit(True))
    done = F.when(F.col("received"), F.coalesce("written", F.lit(0))).otherwise(F.col("successful_records"))
    ledger = (uploads.upload_ledger(jobs, lines, results).join(counts, "job_id", "left").join(has_lines, "job_id", "left")
              .withColumns({"processed_records": F.col("total_records"), "successful_records": done,
                            "failed_records": F.col("total_records") - done}).drop("written", "received"))
    ledger_path = f"{out_dir}/ledger"
    ledger.write.mode("errorifexists").parquet(ledger_path)
    return UploadRun(results_path, csv_path, ledger_path, written,
                     spark.read.parquet(ledger_path))


def scored_columns(df: DataFrame) -> DataFrame:
    """The scored upload columns in their documented order."""
    return df.select(*[F.col(c) for c in uploads.SCORED_UPLOAD_COLUMNS])
