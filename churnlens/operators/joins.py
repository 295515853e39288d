"""Join helpers that only broadcast what has been measured to be small."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be shipped to every executor.
BROADCAST_MAX_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    The size check is an action on ``small`` (usually an aggregate, so cheap).
    Beyond the bound the plain join is left to adaptive execution, which
    splits skewed partitions of a sort-merge join.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def customer_filter(ids: DataFrame | None, max_rows: int = BROADCAST_MAX_ROWS) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps the rows of chosen customers (all rows if ``ids`` is None).

    Applied to a table before customers are ranked or joined, it leaves only the
    chosen ones to shuffle.  ``ids`` has a ``customer_id`` column; its size is checked once.
    """
    if ids is None:
        return lambda table: table
    keys = ids.select("customer_id").distinct()
    if keys.limit(max_rows + 1).count() <= max_rows:
        keys = F.broadcast(keys)
    return lambda table: table.join(keys, "customer_id", "left_semi")


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (such as grand totals) to every row."""
    return df.join(F.broadcast(one_row), F.lit(True), "inner")
