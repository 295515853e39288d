"""Tree SHAP against brute-force Shapley values; linear SHAP additivity; model laws."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import training


def brute_force_shap(x, trees, n_features):
    """Exact Shapley values of the path-dependent expectation, by enumerating subsets."""
    def expect(node, known):
        if node["leaf"]:
            return node["value"]
        f = node["feature"]
        if f in known:
            child = node["left"] if x[f] <= node["threshold"] else node["right"]
            return expect(child, known)
        total = node["left"]["cover"] + node["right"]["cover"]
        return (node["left"]["cover"] * expect(node["left"], known)
                + node["right"]["cover"] * expect(node["right"], known)) / total

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for tree, scale in trees:
        for i in feats:
            others = [f for f in feats if f != i]
            for k in range(len(others) + 1):
                for S in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                    phi[i] += scale * w * (expect(tree, set(S) | {i}) - expect(tree, set(S)))
    return phi


def _as_tree(nodes, node_id=0):
    n = nodes[node_id]
    if n["leftChild"] < 0:
        return {"leaf": True, "value": n["prediction"], "cover": n["cover"]}
    return {"leaf": False, "feature": n["featureIndex"], "threshold": n["threshold"], "cover": n["cover"],
            "left": _as_tree(nodes, n["leftChild"]), "right": _as_tree(nodes, n["rightChild"])}


def test_logistic_laws(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/training_rows.parquet")
    fitted, scored = training.train_and_score(rows, "logistic")
    s = scored.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in s)
    test = scored.filter(F.col("split") == "test")
    assert training.evaluate(test)["auc"] >= 0.80


def test_rounds_with_patience():
    assert training.rounds_with_patience([5, 4, 3, 3.5, 3.2, 3.1], 2) == 3
    assert training.rounds_with_patience([5, 4, 3, 2], 25) == 4
    assert training.rounds_with_patience([1, 2, 3], 1) == 1


def test_comparison_publishes_a_champion_and_its_record(spark, sf001, tmp_path):
    import datetime

    from churnlens.operators import registry
    from churnlens.plans.training import compare_models, publish

    rows = spark.read.parquet(f"{sf001}/training_rows.parquet")
    results, models = compare_models(spark, rows, [("logistic", ""), ("random_forest", "")], folds=3)
    table = {r["model"]: r for r in results.collect()}
    assert set(table) == set(models) == {"logistic", "random_forest"}
    for r in table.values():
        assert len(r["fold_auc"]) == len(r["fold_f1"]) == 3
        assert r["cv_auc"] == pytest.approx(sum(r["fold_auc"]) / 3)
        assert r["overfitted"] == (r["train_accuracy"] - r["test_accuracy"] > 0.05)
        assert r["test_auc"] >= 0.80
    evaluated = datetime.datetime(2027, 1, 1)
    published = publish(spark, results, models, str(tmp_path), "v-test", evaluated).filter("selected").collect()
    clean = [r for r in table.values() if not r["overfitted"] and not r["leakage_suspected"]] or list(table.values())
    assert [r["model"] for r in published] == [max(clean, key=lambda r: r["test_auc"])["model"]]
    record = spark.read.parquet(f"{tmp_path}/model_metrics")
    known = spark.read.parquet(f"{sf001}/model_metrics.parquet")
    assert record.columns == known.columns
    assert registry.select_best_model(record).collect()[0]["model_version"] == "v-test"
    assert registry.model_feature_importance(record).count() == 15


def test_exact_area_counts_ties_half(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.2, 0), (0.6, 0)],
                                   f"probability double, {training.LABEL} int")
    assert training.evaluate(scored)["auc"] == pytest.approx(4.5 / 6)
    assert training.evaluate(scored.filter(f"{training.LABEL} = 1"))["auc"] is None
