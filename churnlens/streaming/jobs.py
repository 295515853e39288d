"""Streaming jobs: score arriving uploads, keep latest predictions and KPIs, count bands per day.

Sources are file streams (Parquet) with progress checkpointed in a shared
folder; ``trigger(availableNow=True)`` processes what has arrived and stops,
and a later start with the same checkpoint resumes after the last committed
batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.time import utc_day
from churnlens.operators import analytics, uploads
from churnlens.operators.view import VIEW_COLUMNS, VIEW_PREDICTION_COLUMNS
from churnlens.session import short_methods
from churnlens.sources.tables import PREDICTIONS_DDL, UPLOAD_LINES_DDL
from churnlens.streaming.sinks import read_batches, write_batch


# New files that one micro-batch takes at most.
FILES_PER_BATCH = 1000

# Bytes of new log files that one micro-batch takes, if no number of files is asked for; a larger file comes alone.
# Tasks that keep the latest rows sort a batch's rows, so their memory follows the batch and not the whole log.
LOG_BYTES_PER_BATCH = 256 << 20


def file_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder, or one file of a folder)."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", LOG_BYTES_PER_BATCH)
    reader = spark.readStream.schema(schema).option(*limit)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single table file: a one-file glob keeps the stream from treating it as a folder.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


# Keeps state on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Bytes of files that one task of a stream reads; rows are sorted with their texts and explanations, many times as large.
TASK_BYTES = 16 << 20


def _run(spark: SparkSession, query_builder, checkpoint: str):
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE,
                "spark.sql.files.maxPartitionBytes": str(TASK_BYTES)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


# --- uploads -----------------------------------------------------------------------

def score_arriving_uploads(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int = FILES_PER_BATCH) -> None:
    """Score every newly arrived upload file once, results partitioned by job.

    Nothing but progress is kept between batches: a record delivered twice
    yields two identical typed rows, which ``scored_uploads`` collapses.
    """
    lines = file_stream(spark, source, UPLOAD_LINES_DDL, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with short_methods(batch.sparkSession):
            write_batch(uploads.gathered_by_job(uploads.score_uploads(batch)), out, batch_id, ["job_id"])

    _run(spark, lines.writeStream.foreachBatch(handle), checkpoint)


def scored_uploads(spark: SparkSession, out: str) -> DataFrame:
    # Folder names stay text: job 007 is not 7.
    fields = [T.StructField("job_id", T.StringType()) if f.name == "job_id" else f for f in read_batches(spark, out).schema]
    rows = spark.read.schema(T.StructType(fields)).parquet(out).drop("batch")
    return rows.select(*uploads.SCORED_UPLOAD_COLUMNS).distinct()


# --- latest prediction per customer ------------------------------------------------

def keep_latest_predictions(spark: SparkSession, source: str, checkpoint: str, files_per_batch: int | None = None,
                            on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Keep each customer's highest-id prediction in the stream's own state store.

    A late row with a lower id or a repeated row changes nothing.
    ``on_batch(changed, batch_id)`` sees the new latest rows of the customers that a batch held.
    """
    log = file_stream(spark, source, PREDICTIONS_DDL, files_per_batch)
    latest = log.groupBy("customer_id").agg(F.max_by(F.struct(*VIEW_PREDICTION_COLUMNS), "prediction_id").alias("latest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only a batch that is read to the end commits its state; kept, so that it is computed once.
        changed = batch.select("customer_id", "latest.*").persist()
        changed.write.format("noop").mode("overwrite").save()
        if on_batch is not None:
            on_batch(changed, batch_id)
        changed.unpersist()

    _run(spark, latest.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def current_predictions(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """One row per customer, its highest-id prediction, as the state stood after the last (or a given) batch."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint)
    # The state of max_by: the row kept, then the id that it is kept for.
    kept = state.schema["value"].dataType.names[0]
    return state.select("key.customer_id", F.col("value")[kept].alias("latest")).select("customer_id", "latest.*")


def current_view(spark: SparkSession, subscribers: DataFrame, checkpoint: str) -> DataFrame:
    return subscribers.join(current_predictions(spark, checkpoint), "customer_id", "left").select(*VIEW_COLUMNS)


def keep_dashboard_kpis(spark: SparkSession, source: str, subscribers: DataFrame, work: str,
                        files_per_batch: int | None = None) -> None:
    """Keep the latest predictions and write a fresh KPI row after each batch."""
    checkpoint = f"{work}/checkpoint"

    def refresh(changed: DataFrame, batch_id: int) -> None:
        latest = changed
        if batch_id > 0:
            # While a batch runs, only the state before it can be read.
            before = current_predictions(changed.sparkSession, checkpoint, batch_id - 1)
            latest = before.join(changed, "customer_id", "left_anti").unionByName(changed)
        view = subscribers.join(latest, "customer_id", "left").select(*VIEW_COLUMNS)
        write_batch(analytics.dashboard_kpis(view), f"{work}/kpis", batch_id)

    keep_latest_predictions(spark, source, checkpoint, files_per_batch, refresh)


def latest_kpis(spark: SparkSession, work: str) -> DataFrame:
    rows = read_batches(spark, f"{work}/kpis")
    newest = rows.agg(F.max("batch").alias("batch"))
    return rows.join(newest, "batch").drop("batch")


# --- predictions per day and band ---------------------------------------------------

def count_daily_bands(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Distinct predictions and flagged ones per UTC day and stored band.

    Repeats are removed by the streaming de-duplication state (keyed by
    prediction id, kept in the checkpointed state store); there is no
    watermark, so a back-dated row still counts in its own day.  Each batch
    emits the cells it changed with their new totals.
    """
    log = file_stream(spark, source, PREDICTIONS_DDL, files_per_batch)
    counts = (log.select("prediction_id", "predicted_at", "risk_category", "will_cancel")
              .dropDuplicates(["prediction_id"])
              .groupBy(utc_day(F.col("predicted_at")).alias("day"), "risk_category")
              .agg(F.count(F.lit(1)).alias("predictions"),
                   F.count_if(F.col("will_cancel") == 1).alias("flagged")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    _run(spark, counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def daily_band_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts: each cell's value from the last batch that changed it."""
    rows = read_batches(spark, out)
    w = Window.partitionBy("day", "risk_category").orderBy(F.col("batch").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("day", "risk_category", "predictions", "flagged"))


# --- uploaded CSV files arriving in a folder ---------------------------------------

def score_arriving_csv(spark: SparkSession, folder: str, headers: list[str], out: str, checkpoint: str) -> None:
    """Score each new CSV file in ``folder`` once, as its own batch named by file.

    All files in the folder share one header layout (``headers``); every cell
    is read as text.  One file per micro-batch keeps a file's records
    together, so line numbers follow the file order.
    """
    schema = ", ".join(f"`{h}` STRING" for h in headers)
    files = (spark.readStream.schema(schema).option("header", "true").option("maxFilesPerTrigger", 1)
             .option("multiLine", "true").option("escape", '"').csv(folder)
             .withColumn("_file", F.col("_metadata.file_name")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("_file").orderBy("_seq")
        fields = F.map_from_arrays(F.array(*[F.lit(h) for h in headers]),
                                   F.array(*[F.col(f"`{h}`") for h in headers]))
        records = (batch.withColumn("_seq", F.monotonically_increasing_id())
                   .select(F.col("_file").alias("job_id"), F.row_number().over(w).alias("line_no"),
                           fields.alias("fields"), F.current_timestamp().alias("received_at")))
        with short_methods(batch.sparkSession):
            write_batch(uploads.score_uploads(records), out, batch_id, ["job_id"])

    _run(spark, files.writeStream.foreachBatch(handle), checkpoint)
