"""Data audits and classifier evaluation as aggregates.

Confusion counts, per-class reports and ROC points are grouped counts; the
area under the curve is the Mann-Whitney sum over distinct scores (ties
count one half), which equals the trapezoid rule and needs no ordered pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import rules
from churnlens.functions.numeric import missing, safe_corr
from churnlens.operators.joins import with_one_row
from churnlens.operators.stats import running_totals_desc

# Name fragments that mark a column as the target or an identifier.
LEAKY_NAME_PARTS = ["cancel", "churn", "target", "prediction", "customer_id", "cust_id", "uuid"]


def rule_stand_in_score(df: DataFrame) -> F.Column:
    """Rule score / 100 on floating inputs, NULL or NaN as 0, clamped, exact."""
    raw = rules.rule_score_exact(F.col("customer_support_interactions"), F.col("satisfaction_score"),
                                 F.col("monthly_total_spend"), F.col("avg_usage_hours_per_week"),
                                 floating=True)
    return (raw / 100).cast("double")


def _div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion(scored: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    pred = F.col(score) >= threshold
    truth = F.col(label) == 1
    return scored.agg(
        F.count_if(pred & truth).alias("tp"), F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"), F.count_if(~pred & truth).alias("fn"))


def classification_metrics(scored: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    c = confusion(scored, score, label, threshold)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision, recall = _div(tp, tp + fp), _div(tp, tp + fn)
    f1 = _div(2 * precision * recall, precision + recall)
    return c.select("tp", "fp", "tn", "fn", _div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def classification_report(scored: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    c = confusion(scored, score, label, threshold)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))

    def cls(correct, predicted, actual):
        p, r = _div(correct, predicted), _div(correct, actual)
        return p, r, _div(2 * p * r, p + r)

    p1, r1, f1 = cls(tp, tp + fp, tp + fn)
    p0, r0, f0 = cls(tn, tn + fn, tn + fp)
    s1, s0 = (tp + fn), (tn + fp)
    n = s0 + s1
    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _div(p0 * s0 + p1 * s1, n), _div(r0 * s0 + r1 * s1, n),
            _div(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(F.inline(rows))


def roc_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """TPR and FPR at every distinct score (score >= threshold), and the AUC."""
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_totals_desc(per, "threshold", ["pos", "neg"])
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # Mann-Whitney: each negative scores against positives strictly above it, plus half the ties.
    wins = cum.agg(F.sum(F.col("neg").cast("double") *
                         ((F.col("cum_pos") - F.col("pos")).cast("double") + F.col("pos") / 2.0))
                   .alias("_w"))
    auc = with_one_row(totals, wins).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N")))
        .alias("auc"), "P", "N")
    return with_one_row(cum, auc).select(
        F.col("threshold").cast("double").alias("threshold"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        "auc")


def leakage_scan(df: DataFrame, label: str, threshold: float = 0.95) -> DataFrame:
    """Name and correlation checks for every column but the label."""
    fields = [f for f in df.schema.fields if f.name != label]
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    y = F.col(label).cast("double")
    aggs = []
    for c in numeric:
        ok = ~missing(F.col(c).cast("double"))
        aggs.append(F.abs(safe_corr(F.when(ok, F.col(c).cast("double")), F.when(ok, y))).alias(c))
    corr = df.agg(*aggs) if aggs else None
    stack = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               (F.col(f.name) if f.name in numeric else F.lit(None).cast("double"))
                               .alias("correlation")) for f in fields])
    base = (corr if corr is not None else df.sparkSession.range(1)).select(F.inline(stack))
    name = F.lower(F.col("column_name"))
    name_flag = F.lit(False)
    for part in LEAKY_NAME_PARTS:
        name_flag = name_flag | name.contains(part)
    corr_flag = F.coalesce(F.col("correlation") > threshold, F.lit(False))
    return base.select("column_name", name_flag.alias("name_flag"), "correlation",
                       corr_flag.alias("corr_flag"), (name_flag | corr_flag).alias("leaky"))


def dataset_profile(df: DataFrame, label: str) -> DataFrame:
    """Row count, missing values per column (NULL or NaN) and class balance."""
    aggs = []
    for f in df.schema.fields:
        cond = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(f.name)
        aggs.append(F.count_if(cond).alias(f.name))
    agg = df.agg(*aggs, F.count(F.lit(1)).alias("_rows"),
                 F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    stack = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("null_count"))
                      for f in df.schema.fields])
    return agg.select(F.inline(stack), F.col("_rows").alias("row_count"),
                      F.col("_pos").alias("positive_count"), F.col("_neg").alias("negative_count"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row, with row and distinct-row counts (NULL keys skipped)."""
    # Equal rows shrink to one with its count, so that a key's rows are moved once.
    rows = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.groupBy(key).agg(F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")).filter(
        "occurrences > 1")


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median (a value present in the column) and exact count per column."""
    aggs = []
    for c in columns:
        v = F.when(~missing(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n_{c}"), F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}")]
    row = df.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"),
                               F.col(f"m_{c}").alias("median")) for c in columns])
    return row.select(F.inline(stack))
