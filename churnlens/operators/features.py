"""Churn-model feature preparation, fitted with SQL aggregates.

``FeaturePrep.fit`` computes every statistic on the cluster (exact medians
by a distributed sort, modes and levels by grouped counts, means and
population deviations in one aggregate) and keeps only those numbers; its
``transform`` is a single projection of Column expressions, so applying the
fitted preparation to any number of rows is one narrow stage.

Feature order: income, satisfaction and discount (ordinal, unscaled); the
seven raw numeric inputs and the five derived features (median-filled, then
standardised); one-hot device levels, then payment levels (first level
dropped).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import missing
from churnlens.operators.stats import exact_medians

RAW_NUMERIC = ["age", "number_of_subscriptions", "tenure_months", "monthly_total_spend",
               "avg_usage_hours_per_week", "app_switch_frequency", "customer_support_interactions"]
DERIVED = ["spend_per_subscription", "usage_per_subscription", "interactions_per_tenure_month",
           "engagement_score", "risk_indicator"]
SCALED = RAW_NUMERIC + DERIVED
ORDINAL = ["income_level", "satisfaction_score", "discount_used"]
CATEGORICAL = ["device_type", "payment_mode"]

# Ordinal codes of income; anything else is the middle code.
INCOME_CODES = {"Low": 1.0, "Medium": 2.0, "High": 3.0}

EPS = 0.00001


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def derived_columns() -> dict:
    """The five ratio and product features; NULL in gives NULL, NaN gives NaN."""
    spend, usage, subs = _d("monthly_total_spend"), _d("avg_usage_hours_per_week"), _d("number_of_subscriptions")
    support, tenure, sat = _d("customer_support_interactions"), _d("tenure_months"), _d("satisfaction_score")
    return {
        "spend_per_subscription": F.try_divide(spend, subs + F.lit(EPS)),
        "usage_per_subscription": F.try_divide(usage, subs + F.lit(EPS)),
        "interactions_per_tenure_month": F.try_divide(support, tenure + F.lit(EPS)),
        "engagement_score": usage * sat,
        "risk_indicator": support * (F.lit(10.0) - sat),
    }


def engineer_features(df: DataFrame) -> DataFrame:
    return df.withColumns(derived_columns())


def clip_negatives(df: DataFrame, columns=("avg_usage_hours_per_week", "monthly_total_spend")) -> DataFrame:
    """Floor columns at 0; NULL and NaN pass through."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(_d(c)) for c in columns})


def ordinal_columns() -> dict:
    inc = F.col("income_level")
    income = F.lit(2.0)
    for name, code in reversed(list(INCOME_CODES.items())):
        income = F.when(inc == name, F.lit(code)).otherwise(income)
    return {
        "income_level": income,
        "satisfaction_score": F.when(missing(_d("satisfaction_score")), F.lit(3.0)).otherwise(_d("satisfaction_score")),
        "discount_used": F.when(missing(_d("discount_used")), F.lit(0.0)).otherwise(_d("discount_used")),
    }


def encode_ordinals(df: DataFrame) -> DataFrame:
    return df.withColumns(ordinal_columns())


def fit_medians(df: DataFrame, columns: list[str]) -> dict:
    """Exact median of each column over non-NULL, non-NaN values."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _d(c).alias("value")) for c in columns])).alias("p")
    ).select("p.*")
    rows = exact_medians(pairs, "column_name", "value").collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def fill_medians(df: DataFrame, medians: dict) -> DataFrame:
    return df.withColumns({
        c: F.when(missing(_d(c)), F.lit(m)).otherwise(_d(c)) for c, m in medians.items()})


# Most values a one-hot column may have; Spark keeps up to 1,000 ranked rows a partition before it shuffles them.
MOST_LEVELS = 999


def category_counts(df: DataFrame, columns: list[str]) -> dict:
    """``{column: {value: rows}}`` of the non-NULL values, in one grouped count.

    Holds each column's most frequent values, at most one more than ``MOST_LEVELS``,
    so that a column of free text does not fill the driver.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("p")).select("p.*").filter(F.col("value").isNotNull())
    out = {c: {} for c in columns}
    ranked = Window.partitionBy("column_name").orderBy(F.desc("n"), "value")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    for r in counts.withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= MOST_LEVELS + 1).collect():
        out[r["column_name"]][r["value"]] = r["n"]
    return out


def _utf8(v: str) -> bytes:
    return v.encode("utf-8")


def modes_from_counts(counts: dict) -> dict:
    """Most frequent value per column; ties go to the smallest value (code-point order)."""
    return {c: (min(vals.items(), key=lambda kv: (-kv[1], _utf8(kv[0])))[0] if vals else None)
            for c, vals in counts.items()}


def levels_from_counts(counts: dict) -> dict:
    """Sorted distinct values (code-point order) per column, first dropped.

    Raises ``ValueError`` for a column with more than ``MOST_LEVELS`` values, which is no category.
    """
    if wide := [c for c, vals in counts.items() if len(vals) > MOST_LEVELS]:
        raise ValueError(f"more than {MOST_LEVELS} different values: {', '.join(wide)}")
    return {c: sorted(vals, key=_utf8)[1:] for c, vals in counts.items()}


def fit_modes(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-NULL value per column; ties go to the smallest value."""
    return modes_from_counts(category_counts(df, columns))


def fill_modes(df: DataFrame, modes: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items()})


def fit_levels(df: DataFrame, columns: list[str]) -> dict:
    """Sorted distinct values (code-point order) of each column, first dropped."""
    return levels_from_counts(category_counts(df, columns))


def one_hot_column(column: str, kept: list[str]) -> Column:
    return F.array(*[F.when(F.col(column) == lv, F.lit(1.0)).otherwise(F.lit(0.0)) for lv in kept]) \
        if kept else F.array().cast("array<double>")


def fit_scaling(df: DataFrame, columns: list[str]) -> dict:
    """Mean and population deviation of each (already filled) column."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def scale_columns(scaling: dict) -> dict:
    out = {}
    for c, (mean, std) in scaling.items():
        centred = F.col(c) - F.lit(mean)
        out[c] = centred / F.lit(std) if std else centred
    return out


@dataclass
class FeaturePrep:
    """Fitted statistics of the churn feature preparation."""

    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)
    scaling: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame) -> "FeaturePrep":
        base = engineer_features(train)
        medians = fit_medians(base, SCALED)
        filled = fill_medians(base, medians)
        scaling = fit_scaling(filled, SCALED)
        # Filling with the mode adds no new value, so one count gives modes and levels.
        counts = category_counts(train, CATEGORICAL)
        return cls(medians, modes_from_counts(counts), levels_from_counts(counts), scaling)

    @property
    def feature_names(self) -> list[str]:
        names = list(ORDINAL) + list(SCALED)
        for c in CATEGORICAL:
            names += [f"{c}_{lv}" for lv in self.levels[c]]
        return names

    def prepared(self, df: DataFrame) -> DataFrame:
        """Named feature columns (doubles) plus the one-hot arrays."""
        step = engineer_features(df)
        step = step.withColumns(ordinal_columns())
        step = fill_medians(step, self.medians)
        step = step.withColumns(scale_columns(self.scaling))
        step = fill_modes(step, self.modes)
        return step.withColumns({f"{c}_vector": one_hot_column(c, self.levels[c]) for c in CATEGORICAL})

    def features_column(self) -> Column:
        return F.concat(F.array(*[F.col(c).cast("double") for c in ORDINAL + SCALED]),
                        *[F.col(f"{c}_vector") for c in CATEGORICAL])

    def transform(self, df: DataFrame, keep: list[str] = ()) -> DataFrame:
        """``features`` array and ``feature_names`` for every row, plus ``keep`` columns as they were."""
        # Preparation replaces input columns by filled and scaled ones.
        step = self.prepared(df.withColumn("_kept", F.struct(*keep)) if keep else df)
        names = F.array(*[F.lit(n) for n in self.feature_names])
        return step.select(*["_kept.*"] * bool(keep), self.features_column().alias("features"), names.alias("feature_names"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "FeaturePrep":
        d = json.loads(text)
        d["scaling"] = {k: tuple(v) for k, v in d["scaling"].items()}
        return cls(**d)
