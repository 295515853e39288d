"""Latest-prediction view cases and the skew-safe ranking helpers against plain windows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.operators import analytics, directory, view
from churnlens.operators.ranking import global_position, previous_by_id, rank_newest_first
from churnlens.operators.stats import exact_medians, running_totals_desc
from churnlens.sources.tables import PREDICTIONS_DDL, SUBSCRIBERS_DDL

T0 = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def subscriber(cid):
    return (cid, 30, "Medium", 1, 12, Decimal("50.00"), Decimal("10.00"), 3, 1, 5, False, "Android", "UPI", T0)


def prediction(pid, cid, p, band, at):
    return (pid, cid, Decimal(p), band, 1 if band in ("High", "Medium") else 0, None, "x", "y", at, "rule")


def test_latest_by_id_and_by_time(spark):
    subs = spark.createDataFrame([subscriber("c1"), subscriber("c2"), subscriber("never")], SUBSCRIBERS_DDL)
    later = T0 + dt.timedelta(hours=1)
    log = spark.createDataFrame([
        prediction(1, "c1", "15.50", "Low", T0), prediction(2, "c1", "85.00", "High", T0),
        prediction(3, "c1", "45.00", "Medium", later),
        prediction(10, "c2", "20.00", "Low", later), prediction(11, "c2", "75.00", "High", T0),
        prediction(11, "c2", "75.00", "High", T0),  # an exact repeated export
        prediction(12, "ghost", "99.00", "High", T0),
    ], PREDICTIONS_DDL)
    by_id = {r["customer_id"]: r for r in view.latest_prediction(subs, log).collect()}
    by_time = {r["customer_id"]: r for r in view.latest_prediction_by_time(subs, log).collect()}
    assert len(by_id) == 3 and len(by_time) == 3
    assert by_id["c1"]["churn_probability"] == Decimal("45.00")
    assert by_time["c1"]["churn_probability"] == Decimal("45.00")
    assert by_id["c2"]["prediction_id"] == 11          # back-dated but higher id wins
    assert by_time["c2"]["prediction_id"] == 10        # newest time wins
    assert by_id["never"]["prediction_id"] is None and by_id["never"]["risk_category"] is None


def test_latest_rows_are_chosen_before_texts_are_sorted(spark):
    """Ranking reads ids and times only; ids that are null, repeated or late give the same rows as one window."""
    later = T0 + dt.timedelta(hours=1)
    rows = [prediction(pid, f"c{c}", "15.50", "Low", at) for c in range(4) for pid, at in (
        (10 * c + 1, later), (10 * c + 2, T0), (10 * c + 2, T0), (None, T0))]
    log = spark.createDataFrame([*rows, prediction(None, "unnumbered", "20.00", "Low", T0)], PREDICTIONS_DDL)
    for latest in (view.latest_by_id, view.latest_by_time):
        whole = latest(log, whole_rows=True)
        assert sorted(map(str, whole.collect())) == sorted(map(str, latest(log).collect()))
        ranked = whole._jdf.queryExecution().optimizedPlan().toString().split("Window [")[-1]
        assert "Project [" in ranked and "recommendation_desc" not in ranked.split("Project [")[1].split("\n")[0]


def test_unscored_counted_in_totals_and_last_bin(spark):
    subs = spark.createDataFrame([subscriber("a"), subscriber("b")], SUBSCRIBERS_DDL)
    log = spark.createDataFrame([prediction(1, "a", "10.00", "Low", T0)], PREDICTIONS_DDL)
    v = view.latest_prediction(subs, log)
    bins = {r["risk_bucket"]: r["customer_count"] for r in analytics.risk_histogram(v).collect()}
    assert bins == {"10-20%": 1, "90-100%": 1}
    kpi = analytics.dashboard_kpis(v).first()
    assert kpi["total_customers"] == 2 and kpi["average_churn_risk"] == Decimal("10.00")


def test_risk_page_order(spark):
    subs = spark.createDataFrame([subscriber(c) for c in ("990001", "990002", "990003", "990004")],
                                 SUBSCRIBERS_DDL)
    log = spark.createDataFrame([
        prediction(1, "990001", "12.00", "Low", T0), prediction(2, "990002", "80.00", "High", T0),
        prediction(3, "990003", "60.00", "Medium", T0), prediction(4, "990004", "90.00", "High", T0)],
        PREDICTIONS_DDL)
    page = directory.page_by_risk(view.latest_prediction(subs, log), 1, 20).orderBy("position").collect()
    assert [r["customer_id"] for r in page] == ["990004", "990002", "990003", "990001"]
    assert all(r["total"] == 4 for r in page)


def _random_log(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot customer holds about a third of the rows.
        cid = "hot" if rnd.random() < 0.34 else f"c{rnd.randint(1, 60)}"
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 30))
        rows.append((i * 3 + rnd.randint(0, 2), cid, Decimal(rnd.randint(0, 10000)) / 100, at))
    return spark.createDataFrame(rows, "id bigint, cid string, p decimal(5,2), at timestamp").dropDuplicates(["id"])


def test_rank_newest_first_matches_window(spark):
    df = _random_log(spark)
    got = rank_newest_first(df, "cid", "at", "id", "r", width=3_600_000_000 * 24)
    w = Window.partitionBy("cid").orderBy(F.col("at").desc(), F.col("id").desc())
    want = df.withColumn("r", F.row_number().over(w))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_previous_by_id_matches_lag(spark):
    df = _random_log(spark)
    got = previous_by_id(df, "cid", "id", ["p"], width=97)
    w = Window.partitionBy("cid").orderBy("id")
    want = df.select("id", F.lag("id").over(w).alias("previous_id"), F.lag("p").over(w).alias("previous_p"))
    assert sorted(got.select("id", "previous_id", "previous_p").collect()) == sorted(want.collect())


def test_global_position_matches_row_number(spark):
    df = _random_log(spark)
    order = [F.col("p").desc(), F.col("id").asc()]
    got = global_position(df, order, "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


def test_exact_medians_match_numpy(spark):
    rnd = random.Random(3)
    pairs = [("a", float(rnd.randint(0, 50))) for _ in range(101)] + [("b", float(x)) for x in (4, 1, 3, 2)]
    pairs += [("b", None), ("b", float("nan")), ("c", None)]
    got = {r["g"]: (r["n"], r["median"]) for r in exact_medians(
        spark.createDataFrame(pairs, "g string, v double"), "g", "v").collect()}
    assert got["a"] == (101, float(np.median([v for g, v in pairs if g == "a"])))
    assert got["b"] == (4, 2.5)
    assert "c" not in got


def test_running_totals_desc(spark):
    rows = [(0.05, 1, 0), (0.5, 2, 3), (0.51, 0, 1), (0.99, 4, 0), (0.0, 0, 5), (-3.0, 1, 1), (700.0, 2, 0)]
    df = spark.createDataFrame(rows, "s double, pos long, neg long")
    got = {r["s"]: (r["cum_pos"], r["cum_neg"]) for r in
           running_totals_desc(df, "s", ["pos", "neg"]).collect()}
    for s, _, _ in rows:
        want = (sum(p for t, p, _ in rows if t >= s), sum(n for t, _, n in rows if t >= s))
        assert got[s] == want
