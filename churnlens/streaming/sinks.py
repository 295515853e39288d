"""Micro-batch sinks that are idempotent per batch id.

Each micro-batch is written once to ``<root>/batch=<id>``.  Spark's commit
protocol only exposes a batch's files (and its ``_SUCCESS`` marker) once the
write has committed; a batch that is replayed after a restart finds its
marker and is skipped, and one that was left half written is replaced, so the
sink neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id):012d}"


def committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch unless that batch already committed."""
    spark = df.sparkSession
    path = batch_path(root, batch_id)
    if not committed(spark, path):
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All committed batches under ``root`` (``batch`` appears as a column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)
