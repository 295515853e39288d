"""Exact order statistics and running totals that scale past one task.

``exact_medians`` counts equal values first, sorts the distinct ones across the
cluster and finds the middle from running counts, so no task ever holds a whole
column or all rows of a frequent value.  ``running_totals_desc`` sums counts
over all rows at or above each key without a single global window: rows are
split into key ranges of about equal size, whose totals (a small table) give the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import join_small


def exact_medians(pairs: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, n, median)``: median of non-NULL, non-NaN values per group.

    An even count takes the mean of the two middle values.
    """
    valid = pairs.select(group, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Equal values shrink to one row before anything is sorted, however frequent they are.
    values = valid.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ordered = (values.repartitionByRange(group, "_v").withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    parts = ordered.groupBy(group, "_pid").agg(F.sum("_n").alias("_part"))
    by_group = Window.partitionBy(group)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col(group).alias("_g"), F.col("_pid").alias("_p"), F.sum("_part").over(by_group).alias("n"),
                           F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_start"))
    upto = F.sum("_n").over(Window.partitionBy("_pid", group).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranked = (join_small(ordered.withColumn("_upto", upto), offsets,
                         F.col(group).eqNullSafe(F.col("_g")) & (F.col("_pid") == F.col("_p")))
              .withColumn("_upto", F.col("_start") + F.col("_upto")))
    middle = [F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1]
    holds = [(F.col("_upto") >= m) & (F.col("_upto") - F.col("_n") < m) for m in middle]
    return ranked.filter(holds[0] | holds[1]).groupBy(group).agg(
        F.first("n").alias("n"), F.avg("_v").alias("median"))


def running_totals_desc(df: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows whose ``key`` is >= this row's key.

    ``df`` holds one row per distinct ``key``; a NULL key comes after all others.
    """
    b = df.repartitionByRange(F.col(key).desc()).withColumn("_b", F.spark_partition_id()).checkpoint(eager=True)
    totals = b.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    above = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}")
                                    for c in sums])
    inner = Window.partitionBy("_b").orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = b.select("*", *[F.sum(c).over(inner).alias(f"_w_{c}") for c in sums])
    out = join_small(within, offsets, "_b")
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"cum_{c}")
                                     for c in sums])
