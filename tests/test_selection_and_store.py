"""Selected customers, deep pages and runs that die while they are written."""

from __future__ import annotations

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from churnlens.operators import directory, view
from churnlens.sources.tables import read_table

T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark, folder):
    return [read_table(spark, folder, name) for name in (
        "subscribers", "churn_predictions", "prediction_history", "retention_interventions")]


def test_case_files_do_not_depend_on_who_else_is_chosen(spark, sf0001):
    subscribers, log, history, offers = _tables(spark, sf0001)
    ids = [r[0] for r in subscribers.select("customer_id").orderBy("customer_id").limit(8).collect()] + ["nobody"]
    def case(chosen):
        rows = spark.createDataFrame([(i,) for i in [*chosen, None, chosen[0]]], "customer_id string")
        return set(directory.customer_case_file(rows, subscribers, log, history, offers).collect())
    whole = case(ids)
    assert {r["customer_id"] for r in whole} == set(ids)
    assert case(ids[2:4]) == {r for r in whole if r["customer_id"] in ids[2:4]}
    assert [r["item"] for r in case(["nobody"])] == ["unknown"]


def test_ids_are_filtered_before_ranking(spark, sf0001):
    subscribers, log, history, _ = _tables(spark, sf0001)
    ids = subscribers.select("customer_id").limit(3)
    for rows in (directory.customer_history(history, ids), directory.page_by_id(subscribers, log, 1, 3)):
        with redirect_stdout(io.StringIO()) as text:
            rows.explain("simple")
        # In a printed plan a step stands above what it reads.
        assert "LeftSemi" in text.getvalue().split("Window", 1)[1]


def test_deep_pages_continue_shallow_ones(spark, sf0001, monkeypatch):
    subscribers, log, _, _ = _tables(spark, sf0001)
    whole = view.latest_prediction(subscribers, log)
    pages = lambda: [[tuple(r) for r in page.orderBy("position").collect()] for page in (
        directory.page_by_id(subscribers, log, 3, 7), directory.page_by_risk(whole, 4, 5, subscribers),
        directory.page_by_id(subscribers, log, 10_000, 7))]
    shallow = pages()
    monkeypatch.setattr(directory, "TOP_ROWS", 0)
    assert pages() == shallow and len(shallow[0]) == 7 and not shallow[2]
