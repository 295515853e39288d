"""Intervention merges, append-only rescoring and idempotent backfill."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from churnlens.operators import interventions, view
from churnlens.sources.tables import INTERVENTIONS_DDL, SUBSCRIBERS_DDL

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
PATCH_DDL = ("patch_id bigint, intervention_id bigint, set_fields array<string>, offer_type string, "
             "status string, notes string, outcome_at timestamp, patched_at timestamp")
REQUEST_DDL = ("request_id bigint, customer_id string, prediction_id bigint, offer_type string, status string, "
               "notes string, created_by string, requested_at timestamp")


def test_patches_named_fields_only(spark):
    existing = spark.createDataFrame([
        (1, "c1", None, "Offer Discount", "planned", "keep me", "ops", T0, T0, None),
        (2, "c2", None, "Plan Optimization", "sent", None, "ops", T0, T0, None)], INTERVENTIONS_DDL)
    later = T0 + dt.timedelta(days=1)
    patches = spark.createDataFrame([
        (10, 1, ["status"], None, "sent", "ignored text", None, T0 + dt.timedelta(hours=1)),
        (11, 1, ["notes", "status"], "x", "accepted", None, None, later),          # notes set to NULL
        (12, 1, ["status"], None, "Sent", None, None, later + dt.timedelta(hours=1)),  # off-list: rejected
        (13, 99, ["status"], None, "sent", None, None, later),                    # unknown intervention
        (14, 2, ["offer_type"], "", None, None, None, later),                     # empty offer: rejected
        (15, 2, ["outcome_at"], None, None, None, later, later),
    ], PATCH_DDL)
    reviewed = interventions.review_patches(existing, patches)
    rejected = {r["patch_id"]: r["reason"] for r in reviewed.filter("reason IS NOT NULL").collect()}
    assert set(rejected) == {12, 13, 14}
    out = {r["intervention_id"]: r for r in interventions.apply_patches(existing, reviewed).collect()}
    assert out[1]["status"] == "accepted" and out[1]["notes"] is None
    naive = later.replace(tzinfo=None)    # Spark returns session-time (UTC) datetimes without a zone
    assert out[1]["offer_type"] == "Offer Discount" and out[1]["updated_at"] == naive
    assert out[2]["offer_type"] == "Plan Optimization" and out[2]["outcome_at"] == naive


def test_record_requests(spark):
    customers = spark.createDataFrame([("c1", 30, "Low", 1, 1, Decimal("1"), Decimal("1"), 1, 1, 1, False,
                                        "iOS", "UPI", T0)], SUBSCRIBERS_DDL)
    existing = spark.createDataFrame([(7, "c1", None, "A", "planned", None, "ops", T0, T0, None)],
                                     INTERVENTIONS_DDL)
    requests = spark.createDataFrame([
        (1, "c1", 5, "Offer Discount", None, "n", "me", T0), (1, "c1", 5, "Offer Discount", None, "n", "me", T0),
        (2, "ghost", None, "Offer Discount", None, None, "me", T0), (3, "c1", None, "x" * 51, None, None, "me", T0),
        (4, "c1", None, "Call", "sent", None, "me", T0)], REQUEST_DDL)
    reviewed = interventions.review_requests(requests, customers)
    table = interventions.record_interventions(existing, reviewed.filter("reason IS NULL")).collect()
    new = sorted([r for r in table if r["request_id"] is not None], key=lambda r: r["request_id"])
    assert [(r["request_id"], r["intervention_id"], r["status"]) for r in new] == [(1, 8, "planned"), (4, 9, "sent")]
    assert len(table) == 3
