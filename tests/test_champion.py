"""The saved champion scores customers and uploads; its record joins the registry."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens import queries
from churnlens.operators import registry, splits, view
from churnlens.operators.explain import FEATURE_ORDER
from churnlens.operators.training import SEED
from churnlens.sources.tables import read_table

LABEL = "will_cancel_next_3_months"


def _band(p):
    return "High" if p >= 70 else "Medium" if p >= 30 else "Low"


def test_registry_gains_the_retrained_champion(spark, sf001):
    old = read_table(spark, sf001, "model_metrics")
    new = queries.register_champion(spark, sf001)
    assert new.columns == old.columns and new.dtypes == old.dtypes
    added = new.join(old, "metric_id", "left_anti").collect()
    assert len(added) == 1 and new.count() == old.count() + 1
    record, c = added[0], added[0]["confusion_matrix"]
    split = splits.stratified_split(read_table(spark, sf001, "training_rows"), LABEL, 0.2, SEED)
    sizes = {r[0]: r[1] for r in split.filter("split = 'test'").groupBy(LABEL).count().collect()}
    assert (c["tp"] + c["fn"], c["fp"] + c["tn"]) == (sizes[1], sizes[0])
    assert float(record["accuracy"]) == pytest.approx((c["tp"] + c["tn"]) / sum(sizes.values()), abs=6e-5)
    assert record["roc_auc"] >= 0.8 and min(record["feature_importance"].values()) >= 0
    assert registry.model_feature_importance(new).filter("model_version = 'v2027.02.01'").count() == 15
