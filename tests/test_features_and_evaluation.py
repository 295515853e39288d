"""Feature preparation on a five-row frame, exact splits, and evaluation formulas."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation, explain, features, splits

TRAIN_DDL = ("customer_id string, age double, income_level string, number_of_subscriptions double, "
             "tenure_months double, monthly_total_spend double, avg_usage_hours_per_week double, "
             "app_switch_frequency double, customer_support_interactions double, satisfaction_score double, "
             "discount_used double, device_type string, payment_mode string, will_cancel_next_3_months int")

FIVE = [
    ("1", 34.0, "Medium", 2.0, 8.0, 79.5, 14.5, 15.0, 3.0, 2.0, 0.0, "Android", "UPI", 1),
    ("2", 45.0, "Low", 1.0, 2.0, 35.0, 8.2, 5.0, 5.0, 1.0, 1.0, "Web", "Wallet", 1),
    ("3", 22.0, "High", 4.0, 15.0, 120.0, 20.0, 25.0, 1.0, 4.0, 0.0, "iOS", "Credit Card", 0),
    ("4", 58.0, "Medium", 3.0, 24.0, 55.0, 5.5, 2.0, 0.0, 5.0, 0.0, "Android", "Debit Card", 0),
    ("5", 29.0, "Low", 2.0, 5.0, 45.0, 10.1, 10.0, 2.0, 3.0, 1.0, "iOS", "Wallet", 0),
]


def test_fitted_statistics(spark):
    df = spark.createDataFrame(FIVE, TRAIN_DDL)
    prep = features.FeaturePrep.fit(df)
    assert prep.medians["age"] == 34.0
    assert prep.scaling["age"][0] == pytest.approx(37.6)
    assert prep.modes == {"device_type": "Android", "payment_mode": "Wallet"}
    # Levels Android, Web, iOS and Credit Card, Debit Card, UPI, Wallet, first of each dropped.
    assert len(prep.feature_names) == 15 + 2 + 3
    row = prep.transform(df, keep=["customer_id"]).filter("customer_id = '1'").first()
    assert len(row["features"]) == len(row["feature_names"])


def test_feature_vector_with_clean_categories(spark):
    rows = FIVE + [("6", 40.0, "High", 1.0, 3.0, 60.0, 12.0, 4.0, 2.0, 6.0, 0.0, "Android", "UPI", 0)]
    # Four payment levels and three devices give 15 + 2 + 3 = 20 features.
    rows[0] = rows[0][:12] + ("UPI", 1)
    df = spark.createDataFrame(rows, TRAIN_DDL)
    prep = features.FeaturePrep.fit(df)
    assert len(prep.feature_names) == 20
    assert prep.feature_names[15:] == ["device_type_Web", "device_type_iOS", "payment_mode_Debit Card",
                                       "payment_mode_UPI", "payment_mode_Wallet"]


def test_defaults_and_derived_values(spark):
    df = spark.createDataFrame([("n", None, None, 1.0, 0.0, 10.0, 10.0, 1.0, 4.0, 3.0, None, "Desktop", "UPI", 0),
                                ("m", 30.0, "Odd", 1.0, 1.0, 10.0, 10.0, 1.0, 4.0, None, float("nan"), "iOS", "UPI", 1)],
                               TRAIN_DDL)
    enc = {r["customer_id"]: r for r in features.encode_ordinals(df).collect()}
    assert enc["n"]["income_level"] == 2.0 and enc["n"]["discount_used"] == 0.0
    assert enc["m"]["satisfaction_score"] == 3.0 and enc["m"]["discount_used"] == 0.0
    eng = {r["customer_id"]: r for r in features.engineer_features(df).collect()}
    assert eng["n"]["engagement_score"] == 30.0 and eng["n"]["risk_indicator"] == 28.0
    assert eng["n"]["interactions_per_tenure_month"] == pytest.approx(400000.0)
    assert eng["m"]["engagement_score"] is None
    prep = features.FeaturePrep.fit(df)
    out = prep.transform(df, keep=["customer_id"]).collect()
    assert all(all(v == v for v in r["features"]) for r in out)   # no NULL or NaN remains


def test_stratified_split_is_exact_and_stable(spark):
    rnd = random.Random(1)
    rows = [(str(i), float(rnd.randint(18, 80)), "Low", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, "iOS", "UPI",
             1 if rnd.random() < 0.2 else 0) for i in range(997)]
    df = spark.createDataFrame(rows, TRAIN_DDL)
    a = splits.stratified_split(df, "will_cancel_next_3_months", 0.2, 42)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("will_cancel_next_3_months", "split").count().collect()}
    pos = sum(1 for r in rows if r[-1] == 1)
    neg = len(rows) - pos
    assert counts[(1, "test")] == int(0.2 * pos + 0.5) and counts[(0, "test")] == int(0.2 * neg + 0.5)
    b = splits.stratified_split(df.repartition(7), "will_cancel_next_3_months", 0.2, 42)
    pick = lambda d: sorted(r[0] for r in d.filter(F.col("split") == "test").select("customer_id").collect())
    assert pick(a) == pick(b)


def test_metrics_formulas(spark):
    rows = [(0.9, 1)] * 825 + [(0.7, 0)] * 362 + [(0.1, 0)] * 1898 + [(0.2, 1)] * 105
    df = spark.createDataFrame(rows, "score double, y int")
    m = evaluation.classification_metrics(df, "score", "y").first()
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (825, 362, 1898, 105)
    assert round(m["accuracy"], 4) == 0.8536 and round(m["precision"], 4) == 0.6950
    assert round(m["recall"], 4) == 0.8871 and round(m["f1"], 4) == 0.7794
    report = {r["label"]: r for r in evaluation.classification_report(df, "score", "y").collect()}
    assert report["1"]["support"] == 930 and report["weighted avg"]["support"] == 3190


def test_roc_auc_matches_pair_count(spark):
    rnd = random.Random(9)
    rows = [(round(rnd.random(), 2), 1 if rnd.random() < 0.3 else 0) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, y int")
    roc = evaluation.roc_curve(df, "score", "y").collect()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert roc[0]["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    point = {r["threshold"]: r for r in roc}
    t = sorted(point)[len(point) // 2]
    assert point[t]["tpr"] == pytest.approx(sum(1 for p in pos if p >= t) / len(pos))


def test_free_text_has_a_mode_but_no_levels(spark):
    """The most frequent value is found among thousands; as levels they are refused, not collected."""
    rows = [(f"t{i}", "ab"[i % 2]) for i in range(3000)] + [("é", "a"), ("é", "a"), (None, None)]
    df = spark.createDataFrame(rows, "note string, kind string")
    assert features.fit_modes(df, ["note", "kind"]) == {"note": "é", "kind": "a"}
    assert features.fit_levels(df, ["kind"]) == {"kind": ["b"]}
    with pytest.raises(ValueError, match="note"):
        features.fit_levels(df, ["note", "kind"])


def test_interactions_skip_absent_values(spark):
    """Correlation of each pair over the explanations that hold both features."""
    rng = np.random.default_rng(3)
    rows = [{f: float(v) for f, v in zip("abc", rng.normal(size=3)) if (i + ord(f)) % 5} for i in range(400)]
    entries = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "prediction_id long, m map<string,double>").selectExpr(
        "prediction_id", "transform(map_entries(m), e -> named_struct('feature', e.key, 'value', e.value)) as entries")
    got = {(r[0], r[1]): r[2] for r in explain.shap_interaction(entries).collect()}
    for a, b in ("ab", "ac", "bc"):
        both = np.array([(r[a], r[b]) for r in rows if a in r and b in r])
        assert got[a, b] == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-9)


def test_bundles_hold_the_rows_of_every_panel(spark, sf0001):
    import json

    from churnlens import queries

    for bundle, panels in ((queries.dashboard_snapshot, ("dashboard_kpis", "churn_by_payment", "offer_budget", "top_segment")),
                           (queries.bulk_insights_bundle, ("batch_kpis", "batch_top_spend", "batch_low_engagement"))):
        rows = bundle(spark, sf0001).collect()
        for panel in panels:
            got = sorted(json.dumps(json.loads(r["row"]), sort_keys=True) for r in rows if r["panel"] == panel)
            alone = getattr(queries, panel)(spark, sf0001)
            assert len(got) == alone.count() > 0 and set(json.loads(got[0])) == set(alone.columns)
