"""Exact decimal means, shares and half-up rounding.

Spark's ``round`` on decimals rounds half up, but ``avg`` of an integer column
returns a double, and ``avg`` of a decimal rounds once at scale + 4 before any
later rounding.  These helpers keep sums exact and divide once, so a mean that
is exactly on a half rounds up and one just below does not.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sum precision: 18 digits with 4 decimals per value, divided by a count of up
# to 12 digits, leaves 14 decimal places in the quotient.
_SUM_TYPE = "decimal(18,4)"
_COUNT_TYPE = "decimal(12,0)"


def dec(value: str | int) -> Column:
    """A decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def exact_sum(col: Column) -> Column:
    """Sum as a wide decimal."""
    return F.sum(col.cast(_SUM_TYPE))


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values as an exact decimal quotient; NULL when none."""
    return F.try_divide(exact_sum(col), F.count(col).cast(_COUNT_TYPE))


def rounded_mean(col: Column, scale: int = 2, precision: int = 5) -> Column:
    """Exact mean rounded half up and typed ``decimal(precision, scale)``."""
    return F.round(exact_mean(col), scale).cast(f"decimal({precision},{scale})")


def share(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0."""
    ratio = F.try_divide(dec(100) * part.cast("decimal(20,0)"), whole.cast("decimal(20,0)"))
    return F.round(ratio, scale).cast(f"decimal({precision},{scale})")


def half_up(col: Column, scale: int, precision: int) -> Column:
    """Round a decimal half up and give it a fixed type."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def clamp(col: Column, low, high) -> Column:
    """Clamp to ``[low, high]`` keeping NULL as NULL.

    ``least``/``greatest`` skip NULLs, so a bare clamp would turn NULL into a
    bound; the ``when`` keeps it NULL.
    """
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(low)), F.lit(high)))


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation that is NULL instead of failing on a constant side."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def missing(col: Column) -> Column:
    """True for NULL or NaN (NaN only exists in floating columns)."""
    return col.isNull() | F.isnan(col)
