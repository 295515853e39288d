"""Uploaded CSV records: header aliases, lenient typing, rule scoring, ledger.

Raw records arrive as ``map<header, cell text>`` per line.  Every field is
resolved with Column expressions (``try_element_at`` over the alias list), so
normalising and scoring an upload needs no Python on the executors.
Repeated deliveries of a record are whole-row copies and collapse on
(job_id, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.parsing import blank, parse_bool
from churnlens.operators.ranking import global_position
from churnlens.sources.tables import CUSTOMER_COLUMNS

# Header aliases per field, in lookup order: snake_case, Title_Case, display header.
ALIASES = {
    "customer_id": ["customer_id", "Customer ID", "Customer_ID"],
    "age": ["age", "Age"],
    "income_level": ["income_level", "Income_Level", "Income Level"],
    "number_of_subscriptions": ["number_of_subscriptions", "Number_of_Subscriptions",
                                "Number of Subscriptions"],
    "tenure_months": ["tenure_months", "Tenure_Months", "Tenure (Months)"],
    "monthly_total_spend": ["monthly_total_spend", "Monthly_Total_Spend", "Monthly Spend ($)"],
    "avg_usage_hours_per_week": ["avg_usage_hours_per_week", "Avg_Usage_Hours_Per_Week",
                                 "Weekly Usage (Hrs)"],
    "app_switch_frequency": ["app_switch_frequency", "App_Switch_Frequency"],
    "customer_support_interactions": ["customer_support_interactions",
                                      "Customer_Support_Interactions", "Support Tickets"],
    "satisfaction_score": ["satisfaction_score", "Satisfaction_Score", "Satisfaction (1-5)"],
    "discount_used": ["discount_used", "Discount_Used", "Discount Used"],
    "device_type": ["device_type", "Device_Type", "Device Type"],
    "payment_mode": ["payment_mode", "Payment_Mode", "Payment Mode"],
}

# Defaults for missing or unparseable fields.
DEFAULTS = {
    "age": 35, "income_level": "Medium", "number_of_subscriptions": 1, "tenure_months": 12,
    "monthly_total_spend": "75.00", "avg_usage_hours_per_week": "15.00",
    "app_switch_frequency": 5, "customer_support_interactions": 3, "satisfaction_score": 3,
    "discount_used": False, "device_type": "Mobile", "payment_mode": "UPI",
}

_INT_FIELDS = ["age", "number_of_subscriptions", "tenure_months", "app_switch_frequency",
               "customer_support_interactions", "satisfaction_score"]
_TEXT_FIELDS = ["income_level", "device_type", "payment_mode"]
_DECIMAL_FIELDS = {"monthly_total_spend": (10, 2), "avg_usage_hours_per_week": (5, 2)}


def _cell(fields, field: str):
    """First alias whose cell is present and not the empty string."""
    cells = [F.try_element_at(fields, F.lit(a)) for a in ALIASES[field]]
    return F.coalesce(*[F.when(c != "", c) for c in cells])


def typed_rows(recs: DataFrame, keep: list[str]) -> DataFrame:
    """Typed subscriber columns from a ``fields`` map, computed in stages.

    Each stage names its intermediate columns, so every alias lookup and
    trim is evaluated once per record rather than once per use.
    """
    from decimal import Decimal

    from churnlens.functions.parsing import NUMBER_PATTERN, trim_ws

    numeric = _INT_FIELDS + list(_DECIMAL_FIELDS)
    cells = recs.select(*keep, *[_cell(F.col("fields"), f).alias(f"_raw_{f}") for f in ALIASES])
    trimmed = cells.select(*keep, *[F.col(f"_raw_{f}") for f in ALIASES if f not in numeric],
                           *[trim_ws(F.col(f"_raw_{f}")).alias(f"_t_{f}") for f in numeric])
    gated = trimmed.select(
        *keep, *[F.col(f"_raw_{f}") for f in ALIASES if f not in numeric],
        *[F.when(F.regexp_like(F.col(f"_t_{f}"), F.lit(NUMBER_PATTERN)), F.col(f"_t_{f}")).alias(f"_n_{f}")
          for f in numeric])
    parsed = gated.select(
        *keep, *[F.col(f"_raw_{f}") for f in ALIASES if f not in numeric],
        *[F.col(f"_n_{f}").try_cast("double").alias(f"_d_{f}") for f in _INT_FIELDS],
        *[F.round(F.col(f"_n_{f}").try_cast("decimal(38,18)"), s).alias(f"_d_{f}")
          for f, (_, s) in _DECIMAL_FIELDS.items()])
    out = []
    cid = F.regexp_replace(F.coalesce(F.col("_raw_customer_id"), F.lit("")), r"^[ \t]+|[ \t]+$", "")
    out.append(F.when(cid == "", F.lit("UNKNOWN")).otherwise(cid).alias("customer_id"))
    for f in _INT_FIELDS:
        d = F.col(f"_d_{f}")
        fits = (d > -2147483649) & (d < 2147483648)
        out.append(F.coalesce(F.when(fits, d.cast("int")), F.lit(DEFAULTS[f])).cast("int").alias(f))
    for f, (p, s) in _DECIMAL_FIELDS.items():
        d = F.col(f"_d_{f}")
        ok = F.abs(d) < 10 ** (p - s)
        out.append(F.coalesce(F.when(ok, d.cast(f"decimal({p},{s})")),
                              F.lit(Decimal(DEFAULTS[f])).cast(f"decimal({p},{s})")).alias(f))
    for f in _TEXT_FIELDS:
        out.append(F.coalesce(F.col(f"_raw_{f}"), F.lit(DEFAULTS[f])).alias(f))
    disc = F.col("_raw_discount_used")
    out.append(F.when(disc.isNull(), F.lit(DEFAULTS["discount_used"])).otherwise(parse_bool(disc))
               .alias("discount_used"))
    typed = parsed.select(*keep, *out)
    return typed.select(*keep, *CUSTOMER_COLUMNS)


def clean_keys(lines: DataFrame) -> DataFrame:
    """Drop a byte-order mark from the start of header keys; a key that exists without it wins."""
    plain = F.map_filter("fields", lambda k, v: ~(k.startswith("\ufeff") & F.map_contains_key(
        "fields", F.regexp_replace(k, r"^\uFEFF", ""))))
    cleaned = F.transform_keys(plain, lambda k, v: F.regexp_replace(k, r"^\uFEFF", ""))
    # Few records have such a key, and building a map anew takes long.
    marked = F.exists(F.map_keys("fields"), lambda k: k.startswith("\ufeff"))
    return lines.withColumn("fields", F.when(marked, cleaned).otherwise(F.col("fields")))


def non_blank(lines: DataFrame) -> DataFrame:
    """Records with at least one cell that is not blank."""
    return lines.filter(~F.forall(F.map_values("fields"), blank))


def normalize_upload_fields(lines: DataFrame) -> DataFrame:
    """One typed subscriber row per (job_id, line_no) that is not entirely blank.

    Records are de-duplicated by (job_id, line_no) first (a repeated delivery
    is a whole-row copy); the shuffle that does it also spreads the parsing
    work evenly, even when one job dominates the upload.
    """
    recs = non_blank(clean_keys(lines)).dropDuplicates(["job_id", "line_no"])
    return typed_rows(recs, ["job_id", "line_no"])


SCORED_UPLOAD_COLUMNS = [
    "job_id", "line_no", *CUSTOMER_COLUMNS, "churn_probability", "probability_confidence_lower",
    "probability_confidence_upper", "risk_category", "will_cancel", "recommendation_type",
    "model_version",
]


def score_records(rows: DataFrame, with_description: bool = False) -> DataFrame:
    """Rule-score typed upload rows: probability, fixed bounds, band, flag, playbook action."""
    c = F.col
    df = rows.withColumn("churn_probability", rules.rule_score(
        c("customer_support_interactions"), c("satisfaction_score"),
        c("monthly_total_spend"), c("avg_usage_hours_per_week")))
    band = rules.risk_band(c("churn_probability"))
    df = df.withColumn("risk_category", band).withColumn("will_cancel", rules.churn_flag(c("risk_category")))
    bounds = rules.fixed_bounds(c("churn_probability"))
    kind = rules.playbook_type(c("risk_category"), c("avg_usage_hours_per_week"), c("monthly_total_spend"),
                               c("customer_support_interactions"), c("satisfaction_score"),
                               c("tenure_months"))
    df = (df.withColumn("probability_confidence_lower", bounds["lower"])
          .withColumn("probability_confidence_upper", bounds["upper"])
          .withColumn("recommendation_type", kind)
          .withColumn("model_version", F.lit("rule")))
    cols = list(SCORED_UPLOAD_COLUMNS)
    if with_description:
        df = df.withColumn("recommendation_desc", rules.playbook_description(
            c("recommendation_type"), c("risk_category"), c("avg_usage_hours_per_week"),
            c("monthly_total_spend"), c("customer_support_interactions"), c("satisfaction_score"),
            c("tenure_months"), c("app_switch_frequency")))
        cols.append("recommendation_desc")
    return df.select(*cols)


def score_uploads(lines: DataFrame, with_description: bool = False) -> DataFrame:
    """Normalise and rule-score every uploaded record, job by job."""
    return score_records(normalize_upload_fields(lines), with_description)


# Records of one job that a task writes at most.
FILE_LINES = 100_000


def gathered_by_job(scored: DataFrame) -> DataFrame:
    """Bring each job's rows together, so that writing by job does not make a file per job in every task."""
    return scored.repartition("job_id", F.floor(F.col("line_no") / FILE_LINES))


def upload_ledger(jobs: DataFrame, lines: DataFrame, results: DataFrame) -> DataFrame:
    """Records received, scored and failed per upload job, newest job first."""
    from_lines = (non_blank(clean_keys(lines)).select("job_id", "line_no").distinct()
                  .groupBy("job_id").agg(F.count(F.lit(1)).alias("_lines")))
    from_results = results.groupBy("job_id").agg(F.count(F.lit(1)).alias("_results"))
    has_lines = lines.select("job_id").distinct().withColumn("_has_lines", F.lit(True))
    j = (jobs.select("job_id", "submitted_at")
         .join(has_lines, "job_id", "left")
         .join(from_lines, "job_id", "left")
         .join(from_results, "job_id", "left"))
    total = F.when(F.col("_has_lines"), F.coalesce("_lines", F.lit(0))).otherwise(
        F.coalesce("_results", F.lit(0))).cast("bigint")
    ledger = j.select(
        "job_id", "submitted_at", total.alias("total_records"),
        total.alias("successful_records"), F.lit(0).cast("bigint").alias("failed_records"),
        F.when(total == 0, "FAILED").otherwise("COMPLETED").alias("outcome"))
    return global_position(ledger, [F.col("submitted_at").desc(), F.col("job_id").asc()]).select(
        "job_id", "submitted_at", "total_records", "successful_records", "failed_records",
        "outcome", F.col("position").cast("int").alias("position"))
