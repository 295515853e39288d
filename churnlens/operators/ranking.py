"""Orderings that stay parallel when one key holds a large share of the rows.

A window partitioned by customer sorts each customer's rows in one task, so a
customer holding a third of the log would run in one task.  The helpers here
cut each customer's rows into ordered buckets (contiguous ranges of the sort
key), rank inside each (customer, bucket) in parallel, and add per-bucket
offsets computed from small bucket-count tables.

``global_position`` numbers a whole sorted table: range partitioning spreads
the sort, each partition numbers its own rows, and a table of per-partition
counts (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.storage import materialize

# Width of a time bucket in microseconds (one hour).
TIME_BUCKET_MICROS = 3_600_000_000
# Width of an id bucket (ids grow with write order).
ID_BUCKET_WIDTH = 1 << 16


def _time_bucket(ts: Column, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def rank_newest_first(df: DataFrame, key: str, ts: str, tie: str, out: str,
                      width: int = TIME_BUCKET_MICROS) -> DataFrame:
    """``out`` = 1-based rank within ``key`` by ``ts`` descending, then ``tie`` descending.

    Equivalent to ``row_number() over (partition by key order by ts desc, tie desc)``
    but split into hour buckets: rank = rows of the key in newer buckets + rank
    inside the bucket.
    """
    b = df.withColumn("_bucket", _time_bucket(F.col(ts), width))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket",
                            F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).desc(), F.col(tie).desc())
    ranked = b.withColumn("_inner", F.row_number().over(inner))
    return (ranked.join(offsets, [key, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_inner")).cast("int"))
            .drop("_bucket", "_inner", "_offset"))


def previous_by_id(df: DataFrame, key: str, id_col: str, carry: list[str],
                   width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Attach the previous row of the same ``key`` in ``id_col`` order.

    Adds ``previous_<id_col>`` and ``previous_<c>`` for each carried column;
    NULL for a key's first row.  Rows are bucketed by id range: ``lag`` works
    inside each (key, bucket), and the first row of a bucket takes the last row
    of the key's nearest earlier bucket from a small per-bucket table.
    """
    b = df.withColumn("_bucket", F.floor(F.col(id_col) / F.lit(width)).cast("long"))
    inner = Window.partitionBy(key, "_bucket").orderBy(id_col)
    lagged = b.select("*", *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in [id_col] + carry])
    last_w = Window.partitionBy(key, "_bucket").orderBy(F.col(id_col).desc())
    last = (b.withColumn("_r", F.row_number().over(last_w)).filter("_r = 1")
            .select(key, "_bucket", *[F.col(c).alias(f"_last_{c}") for c in [id_col] + carry]))
    prev_w = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", *[F.lag(f"_last_{c}").over(prev_w).alias(f"_pb_{c}")
                                            for c in [id_col] + carry])
    joined = lagged.join(carried, [key, "_bucket"], "left")
    first_in_bucket = F.col(f"_lag_{id_col}").isNull()
    outs = [F.when(first_in_bucket, F.col(f"_pb_{c}")).otherwise(F.col(f"_lag_{c}"))
            .alias(f"previous_{c}") for c in [id_col] + carry]
    return joined.select(*df.columns, *outs)


def global_position(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Number every row 1..n in ``order`` (which must be a total order).

    Range partitioning spreads the sort; inside each sorted partition
    ``monotonically_increasing_id`` counts rows in order; the result is
    checkpointed to the shared checkpoint folder so the counts and the rows
    come from the same partitioning; a one-row-per-partition table of counts
    gives each partition its offset.  The number of partitions follows the size
    of the data, and positions are bigint.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    stored = tagged.checkpoint(eager=True)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (stored.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_mid", "_local", "_offset"))


def stored_positions(df: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """Number every row as ``global_position`` does and keep the result in ``folder``.

    Files hold consecutive positions, so a filter on ``position`` reads only the
    part of the table that it asks for.
    """
    return materialize(global_position(df, order), folder)


def top_positions(df: DataFrame, order: list[Column], first: int, last: int,
                  out: str = "position") -> DataFrame:
    """Rows at 1-based places ``first..last`` of a total order, numbered.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window then
    runs over at most ``last`` rows.
    """
    head = df.orderBy(*order).limit(last)
    w = Window.orderBy(*order)
    return head.withColumn(out, F.row_number().over(w)).filter(F.col(out) >= first)
