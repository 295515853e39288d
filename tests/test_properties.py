"""Property checks against plain-Python computations on random inputs."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

money = st.decimals(min_value=Decimal("-500"), max_value=Decimal("30000"), places=2, allow_nan=False)
hours = st.decimals(min_value=Decimal("-50"), max_value=Decimal("999.99"), places=2, allow_nan=False)
counts = st.integers(min_value=-5, max_value=60)
rows = st.lists(st.tuples(st.one_of(st.none(), counts), st.one_of(st.none(), counts),
                          st.one_of(st.none(), money), st.one_of(st.none(), hours)), min_size=1, max_size=40)


def python_rule(support, sat, spend, usage):
    z = lambda v: Decimal(0) if v is None else Decimal(v)
    raw = Decimal(30) + 15 * z(support) - 10 * z(sat) + Decimal("0.02") * z(spend) - Decimal("0.8") * z(usage)
    return min(max(raw, Decimal(0)), Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def python_bucket(cid):
    text = cid.strip()
    body = text[1:] if text[:1] in "+-" else text
    if body.isdigit() and body.isascii() and text == "".join(cid.split()):
        return int(text) % 100
    return int(hashlib.md5(cid.encode("utf-8")).hexdigest(), 16) % 100


ids = st.one_of(st.integers(min_value=-10**30, max_value=10**30).map(str),
                st.text(alphabet="abcXYZ-_09 é", min_size=1, max_size=12))


NUMBER_TEXT = st.one_of(
    st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=14, allow_nan=False).map(str),
    st.integers(min_value=-10**11, max_value=10**11).map(str),
    st.sampled_from(["abc", "N/A", "1,200", "nan", "inf", "", "  ", "\t7.5 ", "1e3", ".5", "5.", "+3", "-0.005"]),
)


def python_decimal(text, places=2, limit=10**8):
    import re

    t = text.strip(" \t")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return v if abs(v) < limit else None


@settings(max_examples=15, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_decimal_cells_parse_like_python(spark, data):
    from churnlens.functions.parsing import parse_decimal

    df = spark.createDataFrame([(d,) for d in data], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"), 10, 2)).collect()]
    assert got == [python_decimal(d) for d in data]
