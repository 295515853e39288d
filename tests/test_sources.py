"""CSV sources and the CSV arrival stream."""

from __future__ import annotations

import os
import tempfile

import pytest

from churnlens.sources import csv_sources
from churnlens.streaming import jobs


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_upload_csv_bom_blank_lines_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="upload-")
    # Made-up upload file for the test.
    path = _write(folder, "u1.csv", "\ufeffcustomer_id,age,Notes\n1, 41,\"two\nlines\"\n\n2,abc,x\n")
    rows = csv_sources.read_upload_csv(spark, path, "job-1").orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2]
    assert rows[0]["fields"]["customer_id"] == "1" and rows[0]["fields"]["age"] == " 41"
    assert rows[0]["fields"]["Notes"] == "two\nlines"
    empty = _write(folder, "u2.csv", "customer_id,age\n")
    with pytest.raises(ValueError):
        csv_sources.read_upload_csv(spark, empty, "job-2")


def test_training_csv_title_case(spark):
    folder = tempfile.mkdtemp(prefix="train-")
    header = ",".join(["Customer_ID", "Age", "Income_Level", "Number_of_Subscriptions", "Tenure_Months",
                       "Monthly_Total_Spend", "Avg_Usage_Hours_Per_Week", "App_Switch_Frequency",
                       "Customer_Support_Interactions", "Satisfaction_Score", "Discount_Used", "Device_Type",
                       "Payment_Mode", "Will_Cancel_Next_3_Months"])
    path = _write(folder, "t.csv", header + "\n7,34,Medium,2,8,79.5,14.5,15,3,2,0,Android,UPI,1\n")
    row = csv_sources.read_training_csv(spark, path).first()
    assert row["customer_id"] == "7" and row["monthly_total_spend"] == 79.5
    assert row["will_cancel_next_3_months"] == 1


def test_csv_arrival_stream_scores_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="csvstream-")
    inbox = os.path.join(work, "inbox")
    headers = ["customer_id", "customer_support_interactions", "satisfaction_score", "monthly_total_spend",
               "avg_usage_hours_per_week", "tenure_months"]
    _write(inbox, "a.csv", ",".join(headers) + "\nx1,3,2,79.5,14.5,8\nx2,1,8,120,25,20\n")
    jobs.score_arriving_csv(spark, inbox, headers, f"{work}/out", f"{work}/ckpt")
    _write(inbox, "b.csv", ",".join(headers) + "\ny1,8,1,50,10,12\n")
    jobs.score_arriving_csv(spark, inbox, headers, f"{work}/out", f"{work}/ckpt")
    got = {(r["job_id"], r["line_no"]): str(r["churn_probability"]) for r in jobs.scored_uploads(spark, f"{work}/out").collect()}
    assert got == {("a.csv", 1): "44.99", ("a.csv", 2): "0.00", ("b.csv", 1): "100.00"}
