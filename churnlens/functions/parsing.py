"""Lenient parsing of raw CSV cell text into typed values.

Numbers parse after trimming white space.  Text that is not a plain decimal
number (``abc``, ``N/A``, ``1,200``, ``nan``, ``inf``) or does not fit the
target type yields NULL, so the caller can substitute a default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Lower-cased texts that mean true.
TRUE_TEXTS = ["true", "yes", "1", "t", "y"]

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def trim_ws(text: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _number_text(text: Column) -> Column:
    t = trim_ws(text)
    return F.when(F.regexp_like(t, F.lit(NUMBER_PATTERN)), t)


def parse_int(text: Column) -> Column:
    """Integer truncated toward zero, or NULL when unparseable or out of range."""
    d = _number_text(text).try_cast("double")
    fits = d.isNotNull() & (d > _INT_MIN - 1) & (d < _INT_MAX + 1)
    return F.when(fits, d.cast("int"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal rounded half up to ``scale``, or NULL when it does not fit."""
    d = _number_text(text).try_cast("decimal(38,18)")
    r = F.round(d, scale)
    limit = 10 ** (precision - scale)
    return F.when(r.isNotNull() & (F.abs(r) < limit), r.cast(f"decimal({precision},{scale})"))


def parse_bool(text: Column) -> Column:
    """True for the texts in ``TRUE_TEXTS`` after trimming and lower-casing."""
    return F.coalesce(F.lower(trim_ws(text)).isin(*TRUE_TEXTS), F.lit(False))


def blank(text: Column) -> Column:
    """NULL or only white space."""
    return text.isNull() | (trim_ws(text) == "")
