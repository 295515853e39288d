"""Customer directory: filters, pages, profiles, history and escalation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.operators.joins import customer_filter, with_one_row
from churnlens.operators.ranking import global_position, rank_newest_first, stored_positions, top_positions
from churnlens.operators.view import latest_prediction
from churnlens.sources.storage import run_folder

MAX_PAGE = 100
# Pages that end beyond this place come from stored positions instead of a top-k.
TOP_ROWS = 2_000


def filter_customers(view: DataFrame, search: str | None = None, incomes=(), devices=(),
                     payments=(), risks=(), will_cancel: int | None = None) -> DataFrame:
    """AND of an id substring and case-insensitive IN lists; empty filters are skipped.

    In the search text ``%`` matches any run and ``_`` any one character, as in
    SQL ``LIKE``.  List values are trimmed and lower-cased; column values are
    only lower-cased, so a padded stored value does not match.
    """
    cond = F.lit(True)
    if search is not None and search.strip():
        cond = cond & F.lower(F.col("customer_id")).like(f"%{search.strip().lower()}%")
    for column, values in (("income_level", incomes), ("device_type", devices),
                           ("payment_mode", payments), ("risk_category", risks)):
        wanted = [v.strip().lower() for v in values or ()]
        if wanted:
            cond = cond & F.lower(F.col(column)).isin(*wanted)
    if will_cancel is not None:
        cond = cond & (F.col("will_cancel") == will_cancel)
    return view.filter(F.coalesce(cond, F.lit(False))).select(
        "customer_id", "income_level", "device_type", "payment_mode",
        "churn_probability", "risk_category", "will_cancel")


def customer_profile(view: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest score per customer with -/+5 bounds; unscored customers are scored now.

    ``keep`` names further columns of the view to return.

    Nothing is written: the on-the-fly rule score only appears in the result.
    """
    unscored = F.col("prediction_id").isNull()
    df = (view.withColumn("_rp", rules.rule_score(
            F.col("customer_support_interactions"), F.col("satisfaction_score"),
            F.col("monthly_total_spend"), F.col("avg_usage_hours_per_week")))
          .withColumn("_rb", rules.risk_band(F.col("_rp"))))
    df = df.withColumn("_rk", rules.playbook_type(
        F.col("_rb"), F.col("avg_usage_hours_per_week"), F.col("monthly_total_spend"),
        F.col("customer_support_interactions"), F.col("satisfaction_score"), F.col("tenure_months")))
    explanation = rules.rule_explanation(
        F.col("customer_support_interactions"), F.col("satisfaction_score"),
        F.col("monthly_total_spend"), F.col("avg_usage_hours_per_week"))

    def pick(fresh, stored):
        return F.when(unscored, fresh).otherwise(F.col(stored)).alias(stored)

    out = df.select(
        "customer_id", *keep,
        pick(F.col("_rp"), "churn_probability"),
        pick(F.col("_rb"), "risk_category"),
        pick(rules.churn_flag(F.col("_rb")), "will_cancel"),
        pick(F.col("_rk"), "recommendation_type"),
        pick(explanation, "explainability_json"),
        unscored.alias("scored_now"))
    bounds = rules.fixed_bounds(F.col("churn_probability"))
    return out.select(
        "customer_id", "churn_probability",
        bounds["lower"].alias("probability_confidence_lower"),
        bounds["upper"].alias("probability_confidence_upper"),
        "risk_category", "will_cancel", "recommendation_type", "explainability_json", "scored_now", *keep)


def customer_case_file(ids: DataFrame, customers: DataFrame, log: DataFrame, history: DataFrame,
                       interventions: DataFrame) -> DataFrame:
    """Everything that a profile page shows about chosen customers, one row per item.

    ``ids`` has a ``customer_id`` column; repeated and null ids count once or not at all.
    Items are ``profile`` (the current score, made up on the spot if there is none),
    ``score`` (each audited score) and ``offer`` (each retention offer); an id that
    is no customer's gives a single ``unknown``.  All tables are filtered by the ids before anything is ranked.
    """
    ids = ids.select("customer_id").filter("customer_id is not null").distinct()
    chosen = customer_filter(ids)
    known = chosen(customers)
    profile = customer_profile(latest_prediction(known, chosen(log)), ("prediction_id", "predicted_at"))

    def item(rows: DataFrame, name: str, item_id=None, at=None, probability=None, band=None, detail=None, status=None):
        values = {"item_id": (item_id, "bigint"), "item_at": (at, "timestamp"), "churn_probability": (probability, "decimal(5,2)"),
                  "risk_category": (band, "string"), "detail": (detail, "string"), "status": (status, "string")}
        return rows.select("customer_id", F.lit(name).alias("item"), *[
            (F.col(c) if c else F.lit(None)).cast(kind).alias(n) for n, (c, kind) in values.items()])

    is_customer = known.select("customer_id")
    scores = chosen(history).join(is_customer, "customer_id", "left_semi")
    offers = chosen(interventions).join(is_customer, "customer_id", "left_semi")
    return (item(profile, "profile", "prediction_id", "predicted_at", "churn_probability", "risk_category", "recommendation_type")
            .union(item(scores, "score", "history_id", "evaluated_at", "risk_score", "risk_category"))
            .union(item(offers, "offer", "intervention_id", "created_at", detail="offer_type", status="status"))
            .union(item(ids.join(is_customer, "customer_id", "left_anti"), "unknown")))


def numeric_id(customer_id) -> "F.Column":
    """The id read as an integer; ids that are not all digits count as 0."""
    digits = customer_id.rlike("^[0-9]+$")
    return F.when(digits, customer_id.try_cast("decimal(38,0)")).otherwise(F.lit(0)).cast("decimal(38,0)")


def _page(rows: DataFrame, order, page: int, limit: int) -> DataFrame:
    """The rows of one page, numbered over the whole table."""
    limit = max(1, min(int(limit), MAX_PAGE))
    page = max(1, int(page))
    first, last = (page - 1) * limit + 1, page * limit
    if last <= TOP_ROWS:
        return top_positions(rows, order, first, last)
    stored = stored_positions(rows, order, run_folder(rows.sparkSession, "pages"))
    return stored.filter(F.col("position").between(first, last))


def _with_total(page: DataFrame, customers: DataFrame) -> DataFrame:
    total = customers.agg(F.count(F.lit(1)).alias("total"))
    return with_one_row(page, total).select(
        F.col("position").cast("int").alias("position"), "customer_id", "churn_probability", "risk_category", "total")


def page_by_id(customers: DataFrame, log: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One directory page in numeric id order, ties by id text.

    Only ids are put in order; the log is read for the page's customers alone.
    """
    order = [numeric_id(F.col("customer_id")).asc(), F.col("customer_id").asc()]
    rows = _page(customers.select("customer_id"), order, page, limit)
    chosen = customer_filter(rows)
    view = latest_prediction(chosen(customers), chosen(log))
    return _with_total(rows.join(view.select("customer_id", "churn_probability", "risk_category"), "customer_id"), customers)


def band_rank(band) -> "F.Column":
    return F.when(band == "High", 0).when(band == "Medium", 1).when(band == "Low", 2).otherwise(3)


def page_by_risk(view: DataFrame, page: int = 1, limit: int = 20, customers: DataFrame | None = None) -> DataFrame:
    """One directory page: High, Medium, Low, others; probability descending; id.

    ``customers``, if given, is counted for the total instead of the view, which has as many rows.
    """
    order = [band_rank(F.col("risk_category")).asc(), F.col("churn_probability").desc_nulls_last(),
             F.col("customer_id").asc()]
    rows = _page(view.select("customer_id", "churn_probability", "risk_category"), order, page, limit)
    return _with_total(rows, view if customers is None else customers)


def customer_history(history: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every audited score with its recency rank within the customer, newest first; only of ``ids`` if given."""
    return rank_newest_first(customer_filter(ids)(history), "customer_id", "evaluated_at", "history_id", "recency").select(
        "history_id", "customer_id", "risk_score", "risk_category", "prediction_result",
        "evaluated_at", "recency")


def escalation_report(view: DataFrame) -> DataFrame:
    """High-band customers, riskiest first, numbered, with a display probability."""
    high = view.filter(F.col("risk_category") == "High").select(
        "customer_id", "age", "tenure_months", "monthly_total_spend", "avg_usage_hours_per_week",
        "customer_support_interactions", "satisfaction_score",
        F.concat(F.round(F.col("churn_probability"), 1).cast("decimal(5,1)").cast("string"), F.lit("%"))
        .alias("churn_probability_text"),
        "churn_probability", "risk_category", "recommendation_type", "recommendation_desc")
    ranked = global_position(high, [F.col("churn_probability").desc(), F.col("customer_id").asc()])
    ranked = ranked.withColumn("position", F.col("position").cast("int"))
    return ranked.select(
        "position", "customer_id", "age", "tenure_months", "monthly_total_spend",
        "avg_usage_hours_per_week", "customer_support_interactions", "satisfaction_score",
        "churn_probability_text", "risk_category", "recommendation_type", "recommendation_desc")


def report_rows(view: DataFrame, risk: str | None = None, offer: str | None = None) -> DataFrame:
    """Scored customers for export, optional exact band and offer filters."""
    rows = view.filter(F.col("churn_probability").isNotNull())
    if risk is not None:
        rows = rows.filter(F.col("risk_category") == risk)
    if offer is not None:
        rows = rows.filter(F.col("recommendation_type") == offer)
    return rows.select(
        "customer_id", "age", "tenure_months", "monthly_total_spend", "avg_usage_hours_per_week",
        "customer_support_interactions", "satisfaction_score", "churn_probability",
        "risk_category", "recommendation_type", "recommendation_desc")
