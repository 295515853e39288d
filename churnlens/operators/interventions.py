"""Retention interventions: record new offers, merge partial patches, list.

Patches are merged with one grouped aggregate per intervention: for every
field the value of the latest valid patch that names it (``max_by`` over
(patched_at, patch_id)), so an intervention patched a million times costs a
partial aggregate, not a sort of its patches in one task.  An explicit NULL
in a named field is a value; an unnamed field keeps the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.rules import INTERVENTION_STATUSES
from churnlens.operators.joins import with_one_row
from churnlens.operators.ranking import global_position, top_positions

INTERVENTION_COLUMNS = ["intervention_id", "customer_id", "prediction_id", "offer_type", "status", "notes",
                        "created_by", "created_at", "updated_at", "outcome_at"]
PATCHABLE = ["offer_type", "status", "notes", "outcome_at"]
MAX_OFFER_LENGTH = 50


def _offer_ok(offer) -> F.Column:
    return offer.isNotNull() & (F.length(offer) >= 1) & (F.length(offer) <= MAX_OFFER_LENGTH)


def review_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct requests with ``reason`` NULL when accepted, else why rejected."""
    reqs = requests.distinct()
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    r = reqs.join(known, "customer_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown customer")
              .when(F.col("status").isNotNull() & ~F.col("status").isin(*INTERVENTION_STATUSES), "invalid status")
              .when(~_offer_ok(F.col("offer_type")), "offer_type must have 1-50 characters"))
    return r.withColumn("reason", reason).drop("_known")


def record_interventions(existing: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The new intervention table: existing rows unchanged plus accepted requests.

    New ids continue above the largest existing id, in request-id order.
    """
    accepted = reviewed.filter(F.col("reason").isNull())
    top = existing.agg(F.coalesce(F.max("intervention_id"), F.lit(0)).alias("_max"))
    numbered = global_position(accepted, [F.col("request_id").asc()], "_n")
    new = with_one_row(numbered, top).select(
        (F.col("_max") + F.col("_n")).cast("bigint").alias("intervention_id"), "request_id", "customer_id",
        "prediction_id", "offer_type", F.coalesce("status", F.lit("planned")).alias("status"), "notes",
        "created_by", F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("outcome_at"))
    old = existing.select("intervention_id", F.lit(None).cast("bigint").alias("request_id"),
                          *INTERVENTION_COLUMNS[1:])
    return old.unionByName(new)


# An offer in one of these states still runs.
OPEN_STATUSES = ("planned", "sent", "accepted")


def review_campaign(view: DataFrame, existing: DataFrame) -> DataFrame:
    """High-risk customers without an open offer, with ``reason`` NULL if their recommendation can be offered."""
    busy = existing.filter(F.col("status").isin(*OPEN_STATUSES)).select("customer_id").distinct()
    offer = F.col("recommendation_type")
    usable = F.coalesce(offer.rlike(r"\S") & _offer_ok(offer), F.lit(False))
    return (view.filter("risk_category = 'High'").join(busy, "customer_id", "left_anti")
            .select("customer_id", "prediction_id", offer.alias("offer_type"),
                    F.when(~usable, "recommendation must have 1-50 characters").alias("reason")))


def planned_offers(reviewed: DataFrame, existing: DataFrame, run_ts) -> DataFrame:
    """New planned interventions for usable recommendations, numbered above all existing ones."""
    top = existing.agg(F.coalesce(F.max("intervention_id"), F.lit(0)).alias("_max"))
    numbered = global_position(reviewed.filter("reason is null"), [F.col("customer_id").asc()], "_n")
    now, empty = F.lit(run_ts).cast("timestamp"), F.lit(None).cast("string")
    return with_one_row(numbered, top).select(
        (F.col("_max") + F.col("_n")).cast("bigint").alias("intervention_id"), "customer_id", "prediction_id", "offer_type",
        F.lit("planned").alias("status"), empty.alias("notes"), empty.alias("created_by"), now.alias("created_at"),
        now.alias("updated_at"), F.lit(None).cast("timestamp").alias("outcome_at"))


def review_patches(existing: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches with ``reason`` NULL when valid, else why the whole patch is rejected."""
    known = existing.select("intervention_id").withColumn("_known", F.lit(True))
    p = patches.join(known, "intervention_id", "left")
    names = F.col("set_fields")
    sets_status = F.array_contains(names, "status")
    sets_offer = F.array_contains(names, "offer_type")
    reason = (F.when(F.col("_known").isNull(), "unknown intervention")
              .when(sets_status & F.col("status").isNull(), "status cannot be set to NULL")
              .when(sets_status & ~F.col("status").isin(*INTERVENTION_STATUSES), "invalid status")
              .when(sets_offer & ~_offer_ok(F.col("offer_type")), "offer_type must have 1-50 characters"))
    return p.withColumn("reason", reason).drop("_known")


def apply_patches(existing: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Current state after applying every valid patch in (patched_at, patch_id) order."""
    valid = reviewed.filter(F.col("reason").isNull())
    order = F.struct("patched_at", "patch_id")
    aggs = [F.max(order).alias("_last")]
    for f in PATCHABLE:
        named = F.array_contains("set_fields", f)
        aggs.append(F.max(F.when(named, order)).alias(f"_set_{f}"))
        aggs.append(F.max_by(F.col(f), F.when(named, order)).alias(f"_val_{f}"))
    merged = valid.groupBy("intervention_id").agg(*aggs)
    j = existing.join(merged, "intervention_id", "left")
    cols = []
    for c in INTERVENTION_COLUMNS:
        if c in PATCHABLE:
            cols.append(F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_val_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_last.patched_at"), F.col("updated_at")).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def list_interventions(df: DataFrame, customer_id: str | None = None, status: str | None = None,
                       limit: int = 50, max_limit: int = 200) -> DataFrame:
    """Interventions matching the given filters, newest first, numbered, at most ``limit``."""
    rows = df
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == customer_id)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    n = max(1, min(int(limit), max_limit))
    return top_positions(rows, [F.col("created_at").desc(), F.col("intervention_id").desc()], 1, n).select(
        "position", "intervention_id", "customer_id", "offer_type", "status", "created_at")
