"""Exact stratified train/test split that does not depend on partitioning.

Each row gets a seeded hash of its values; within each label class the rows
with the smallest hashes, ``round(test * class_rows)`` of them (half up), are
the test set.  Ranks come from ``global_position`` over (label, hash), so the
two classes are sorted by the whole cluster, not by two tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import join_small
from churnlens.operators.ranking import global_position


def row_hash(columns: list[str], seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def stratified_split(df: DataFrame, label: str, test: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' or 'test' with exact per-class test counts."""
    cols = df.columns
    keyed = df.withColumn("_h1", row_hash(cols, seed)).withColumn("_h2", row_hash(cols, seed + 1))
    counts = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    quota = F.floor(F.col("_n") * F.lit(test) + F.lit(0.5))
    offsets = counts.select(label, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                            quota.alias("_k"))
    ranked = global_position(keyed, [F.col(label).asc_nulls_first(), F.col("_h1").asc(), F.col("_h2").asc()],
                             "_pos")
    joined = join_small(ranked.withColumn("_lk", F.coalesce(F.col(label).cast("string"), F.lit("\u0000"))),
                        offsets.withColumn("_lk", F.coalesce(F.col(label).cast("string"), F.lit("\u0000")))
                        .drop(label), "_lk")
    split = F.when(F.col("_pos") - F.col("_start") <= F.col("_k"), "test").otherwise("train")
    return joined.withColumn(out, split).select(*cols, out)


def fold_column(df: DataFrame, label: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Stratified fold number 0..k-1: rank within class by seeded hash, modulo k."""
    cols = df.columns
    keyed = df.withColumn("_h1", row_hash(cols, seed)).withColumn("_h2", row_hash(cols, seed + 1))
    counts = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = global_position(keyed, [F.col(label).asc(), F.col("_h1").asc(), F.col("_h2").asc()], "_pos")
    joined = join_small(ranked, offsets, label)
    return joined.withColumn(out, F.pmod(F.col("_pos") - F.col("_start") - 1, F.lit(k)).cast("int")).select(
        *cols, out)
