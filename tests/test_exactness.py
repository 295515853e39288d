"""Values that rounding, text handling or frequent keys could spoil; all rows are made up."""

from __future__ import annotations

import datetime as dt

from churnlens.operators.analytics import risk_velocity
from churnlens.operators.stats import exact_medians
from churnlens.operators.uploads import clean_keys
from churnlens.sources.csv_io import read_scored_csv, write_scored_csv, SCORED_CSV_HEADERS


def test_medians_with_one_dominant_value(spark):
    rows = [("a", 2.0)] * 500 + [("a", float(i)) for i in range(3, 400)] + [("b", 1.0), ("b", 4.0), ("b", None)]
    got = {r["g"]: (r["n"], r["median"]) for r in exact_medians(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert got == {"a": (897, 2.0), "b": (2, 2.5)}


def test_header_with_and_without_byte_order_mark(spark):
    lines = spark.sql("select map('﻿customer_id', 'x', 'customer_id', 'y', '﻿age', '4') as fields")
    assert clean_keys(lines).first()["fields"] == {"customer_id": "y", "age": "4"}


def test_display_csv_keeps_empty_text_null_and_job_names(spark, tmp_path):
    columns = [c for _, c in SCORED_CSV_HEADERS]
    row = {c: None for c in columns} | {"customer_id": "", "risk_category": None, "recommendation_desc": 'a "b"\nc'}
    ddl = ", ".join(f"{c} string" for c in columns) + ", job_id string, result_id bigint"
    batch = spark.createDataFrame([tuple(row[c] for c in columns) + ("007", 1)], ddl)
    write_scored_csv(batch, f"{tmp_path}/out")
    back = read_scored_csv(spark, f"{tmp_path}/out").first()
    assert (back["job_id"], back["customer_id"], back["risk_category"]) == ("007", "", None)
    assert back["recommendation_desc"] == 'a "b"\nc'


def test_mean_change_is_rounded_once(spark):
    """100.00 over 20,001 rows is 0.00499..., which rounds to 0.00."""
    log = spark.range(20_001).selectExpr("id as prediction_id", "'c' || id as customer_id",
                                         "cast(if(id < 10000, 50.01, 50) as decimal(5,2)) as churn_probability")
    customers = log.selectExpr("customer_id", "cast(1 as decimal(10,2)) as monthly_total_spend")
    history = log.selectExpr("customer_id", "cast(50 as decimal(5,2)) as risk_score", "prediction_id as history_id").crossJoin(
        spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "evaluated_at timestamp"))
    means = [r[3] for r in risk_velocity(log, customers, history).collect() if r["customer_count"] == 20_001]
    assert [float(m) for m in means] == [0.0]
