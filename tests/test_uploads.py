"""Upload normalisation: aliases, lenient parsing, defaults, blank and repeated records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrameWriter

from churnlens.operators import uploads
from churnlens.plans.uploads import score_upload_batches
from churnlens.sources.tables import UPLOAD_LINES_DDL

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def line(job, no, fields):
    return (job, no, fields, T0)


def test_aliases_parsing_and_defaults(spark):
    # Made-up upload records for the test, one per header layout.
    rows = [
        line("j1", 1, {"customer_id": " 77\t", "age": "41", "monthly_total_spend": "109.5",
                       "discount_used": "yes", "satisfaction_score": "3.9", "avg_usage_hours_per_week": "abc"}),
        line("j1", 2, {"customer_id": "", "age": "nan", "monthly_total_spend": "1,200", "tenure_months": "-2.7",
                       "device_type": " Web", "discount_used": "2"}),
        line("j2", 1, {"\ufeffCustomer ID": "A-1", "Monthly Spend ($)": "2.675", "Support Tickets": "4",
                       "Satisfaction (1-5)": "5", "Weekly Usage (Hrs)": "1e1", "Discount Used": "Y",
                       "Notes": "anything"}),
        line("j3", 1, {"Customer_ID": "T-9", "Number_of_Subscriptions": "3", "App_Switch_Frequency": "99999999999"}),
        line("j3", 2, {"Customer_ID": "  ", "Age": "   "}),           # entirely blank: dropped
        line("j3", 3, {"Customer_ID": "T-9", "Number_of_Subscriptions": "3",
                       "App_Switch_Frequency": "99999999999"}),
    ]
    rows.append(rows[0])  # a record delivered twice
    df = spark.createDataFrame(rows, UPLOAD_LINES_DDL)
    got = {(r["job_id"], r["line_no"]): r for r in uploads.normalize_upload_fields(df).collect()}
    assert set(got) == {("j1", 1), ("j1", 2), ("j2", 1), ("j3", 1), ("j3", 3)}
    a = got[("j1", 1)]
    assert a["customer_id"] == "77" and a["age"] == 41 and a["monthly_total_spend"] == Decimal("109.50")
    assert a["discount_used"] is True and a["satisfaction_score"] == 3
    assert a["avg_usage_hours_per_week"] == Decimal("15.00")       # unparseable -> default
    b = got[("j1", 2)]
    assert b["customer_id"] == "UNKNOWN" and b["age"] == 35 and b["monthly_total_spend"] == Decimal("75.00")
    assert b["tenure_months"] == -2 and b["device_type"] == " Web" and b["discount_used"] is False
    assert b["payment_mode"] == "UPI" and b["income_level"] == "Medium"
    c = got[("j2", 1)]
    assert c["customer_id"] == "A-1" and c["monthly_total_spend"] == Decimal("2.68")
    assert c["customer_support_interactions"] == 4 and c["avg_usage_hours_per_week"] == Decimal("10.00")
    assert c["discount_used"] is True and c["app_switch_frequency"] == 5
    d = got[("j3", 1)]
    assert d["number_of_subscriptions"] == 3 and d["app_switch_frequency"] == 5   # does not fit an int


def test_scores_and_ledger(spark):
    rows = [line("ok", 1, {"customer_support_interactions": "3", "satisfaction_score": "2",
                           "monthly_total_spend": "79.5", "avg_usage_hours_per_week": "14.5",
                           "tenure_months": "8"}),
            line("empty", 1, {"age": " "})]
    df = spark.createDataFrame(rows, UPLOAD_LINES_DDL)
    scored = uploads.score_uploads(df).collect()
    assert len(scored) == 1
    r = scored[0]
    assert r["churn_probability"] == Decimal("44.99") and r["risk_category"] == "Medium"
    assert r["probability_confidence_lower"] == Decimal("39.99") and r["model_version"] == "rule"
    jobs = spark.createDataFrame([("ok", T0), ("empty", T0 + dt.timedelta(days=1)), ("old", T0)],
                                 "job_id string, submitted_at timestamp")
    results = spark.createDataFrame([("old",), ("old",)], "job_id string")
    ledger = {r["job_id"]: r for r in uploads.upload_ledger(jobs, df, results).collect()}
    assert ledger["empty"]["outcome"] == "FAILED" and ledger["empty"]["position"] == 1
    assert ledger["ok"]["total_records"] == 1 and ledger["ok"]["outcome"] == "COMPLETED"
    assert ledger["old"]["total_records"] == 2 and ledger["old"]["successful_records"] == 2


def test_only_marked_header_keys_are_rewritten(spark):
    """A byte-order mark is dropped from a key; records without one keep their map as it is."""
    lines = spark.createDataFrame([("j", 1, {"\ufeffage": "30", "Age": "31"}), ("j", 2, {"age": "40"}), ("j", 3, None)],
                                  "job_id string, line_no int, fields map<string,string>")
    cleaned = uploads.clean_keys(lines)
    assert [r["fields"] for r in cleaned.orderBy("line_no").collect()] == [{"age": "30", "Age": "31"}, {"age": "40"}, None]
    assert "ELSE fields" in cleaned._jdf.queryExecution().analyzed().toString()


def test_uploads_are_scored_by_compiled_methods(spark, tmp_path, monkeypatch):
    limit, seen, write = "spark.sql.codegen.hugeMethodLimit", {}, DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        seen[path.rsplit("/", 1)[-1]] = spark.conf.get(limit, None)
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(limit, None)
    lines = spark.createDataFrame([line("j1", 1, {"Age": "30"})], UPLOAD_LINES_DDL)
    jobs = spark.createDataFrame([("j1", T0)], "job_id string, submitted_at timestamp")
    run = score_upload_batches(spark, lines, jobs, jobs.select("job_id").limit(0), str(tmp_path))
    # HotSpot leaves methods of more than 8000 bytes interpreted.
    assert int(seen["results"]) <= 8000 and spark.conf.get(limit, None) == before
    assert [r["age"] for r in run.results.collect()] == [30]
