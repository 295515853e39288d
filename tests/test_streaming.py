"""Streaming jobs: a stop and restart neither loses nor duplicates rows."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from churnlens.operators import analytics, uploads, view
from churnlens.streaming import jobs
from tests.compare import diff, spark_rows


def _stage(spark, df, parts, keys):
    """Split rows into ``parts`` parquet files, each in its own folder, to move in one by one."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    folders = []
    for i in range(parts):
        path = f"{root}/part{i}"
        with_part.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _feed(spark, folders, inbox):
    """Copy staged files into the stream's inbox folder (as new arrivals)."""
    for path in folders:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(inbox)


def test_latest_predictions_survive_restart(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/churn_predictions.parquet")
    subs = spark.read.parquet(f"{sf0001}/subscribers.parquet")
    staged = _stage(spark, log.unionByName(log.limit(20)), 4, ["prediction_id"])
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{work}/inbox"
    _feed(spark, staged[:2], inbox)
    jobs.keep_latest_predictions(spark, inbox, f"{work}/ckpt", files_per_batch=1)
    _feed(spark, staged[2:], inbox)
    jobs.keep_latest_predictions(spark, inbox, f"{work}/ckpt", files_per_batch=1)
    jobs.keep_latest_predictions(spark, inbox, f"{work}/ckpt", files_per_batch=1)  # nothing new
    got = jobs.current_view(spark, subs, f"{work}/ckpt")
    want = view.latest_prediction(subs, log)
    cols = [c for c in want.columns if c != "explainability_json"]
    a, b = diff(spark_rows(got, cols), spark_rows(want, cols))
    assert not a and not b


def test_daily_band_counts_and_kpis(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/churn_predictions.parquet")
    subs = spark.read.parquet(f"{sf0001}/subscribers.parquet")
    staged = _stage(spark, log.unionByName(log.limit(30)), 3, ["prediction_id"])
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{work}/inbox"
    _feed(spark, staged[:1], inbox)
    jobs.count_daily_bands(spark, inbox, f"{work}/counts", f"{work}/ckpt")
    jobs.keep_dashboard_kpis(spark, inbox, subs, f"{work}/kpi")
    _feed(spark, staged[1:], inbox)
    jobs.count_daily_bands(spark, inbox, f"{work}/counts", f"{work}/ckpt")
    jobs.keep_dashboard_kpis(spark, inbox, subs, f"{work}/kpi")
    got = jobs.daily_band_counts(spark, f"{work}/counts")
    d = log.select("prediction_id", "predicted_at", "risk_category", "will_cancel").distinct()
    want = d.groupBy(F.to_date("predicted_at").alias("day"), "risk_category").agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("will_cancel") == 1).alias("flagged"))
    cols = ["day", "risk_category", "predictions", "flagged"]
    a, b = diff(spark_rows(got, cols), spark_rows(want, cols))
    assert not a and not b
    kpi = jobs.latest_kpis(spark, f"{work}/kpi").collect()
    assert kpi == analytics.dashboard_kpis(view.latest_prediction(subs, log)).collect()


def test_stream_uploads_equal_batch(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/upload_lines.parquet")
    staged = _stage(spark, lines, 3, ["job_id", "line_no"])
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{work}/inbox"
    _feed(spark, staged[:2], inbox)
    jobs.score_arriving_uploads(spark, inbox, f"{work}/out", f"{work}/ckpt")
    _feed(spark, staged[2:] + staged[:1], inbox)     # the first file is delivered again
    jobs.score_arriving_uploads(spark, inbox, f"{work}/out", f"{work}/ckpt")
    got = jobs.scored_uploads(spark, f"{work}/out")
    want = uploads.score_uploads(lines)
    cols = uploads.SCORED_UPLOAD_COLUMNS
    a, b = diff(spark_rows(got, cols), spark_rows(want, cols))
    assert not a and not b


def test_tasks_of_a_stream_read_bounded_files(spark, sf0001):
    """A stream reads little per task, and leaves the session's own setting as it was."""
    name, seen = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(name)
    jobs.keep_latest_predictions(
        spark, f"{sf0001}/churn_predictions.parquet", f"{tempfile.mkdtemp(prefix='bounded-')}/checkpoint",
        on_batch=lambda changed, _: seen.append(changed.sparkSession.conf.get(name)))
    assert seen == [str(jobs.TASK_BYTES)] and spark.conf.get(name) == before


def test_uploads_are_written_in_one_file_per_job(spark, tmp_path):
    from churnlens.plans.uploads import score_upload_batches
    from churnlens.sources.tables import UPLOAD_LINES_DDL

    when = datetime.datetime(2027, 1, 1)
    lines = spark.createDataFrame([(f"J{j}", n, {"Age": "30"}, when) for j in range(6) for n in range(40)], UPLOAD_LINES_DDL)
    lines.coalesce(1).write.parquet(str(tmp_path / "lines"))
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")  # small partitions stay apart, as those of large uploads do
    try:
        jobs.score_arriving_uploads(spark, str(tmp_path / "lines"), str(tmp_path / "stream"), str(tmp_path / "checkpoint"))
        ledger = spark.createDataFrame([], "job_id string, submitted_at timestamp")
        score_upload_batches(spark, lines, ledger, ledger.select("job_id"), str(tmp_path / "batch"))
    finally:
        spark.conf.unset(merged)
    for written in ("stream", "batch/results"):
        assert len(list((tmp_path / written).rglob("*.parquet"))) == 6
    assert jobs.scored_uploads(spark, str(tmp_path / "stream")).count() == 240


def test_large_logs_are_taken_in_several_batches(spark, sf0001, tmp_path, monkeypatch):
    log = spark.read.parquet(f"{sf0001}/churn_predictions.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "log"))
    monkeypatch.setattr(jobs, "LOG_BYTES_PER_BATCH", 1)
    seen = []
    jobs.keep_latest_predictions(spark, str(tmp_path / "log"), str(tmp_path / "checkpoint"),
                                 on_batch=lambda changed, batch: seen.append(batch))
    assert seen == [0, 1, 2]
    newest = {r["customer_id"]: r["id"] for r in log.groupBy("customer_id").agg(F.max("prediction_id").alias("id")).collect()}
    kept = jobs.current_predictions(spark, str(tmp_path / "checkpoint"))
    assert {r["customer_id"]: r["prediction_id"] for r in kept.collect()} == newest
