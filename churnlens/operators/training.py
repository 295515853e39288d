"""Classifier training, scoring and comparison on the prepared churn features.

Training rows are split (stratified, exact), the feature preparation is
fitted on the training split only and applied to every row, and MLlib fits
class-balanced models with per-row weights ``n / (2 * class_count)``.
Scores are the positive-class probability.  Only fitted statistics and model
parameters ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.boosting import fit_boosted
from churnlens.operators.evaluation import classification_metrics
from churnlens.operators.features import FeaturePrep
from churnlens.operators.forest import fit_forest
from churnlens.operators.joins import join_small, with_one_row
from churnlens.operators.splits import fold_column, stratified_split

LABEL = "will_cancel_next_3_months"
SEED = 42


@dataclass(frozen=True)
class BoostPreset:
    rounds: int
    rate: float
    depth: int
    patience: int | None = None


# Boosting presets: rounds, learning rate, depth, and early-stopping patience.
BOOST_PRESETS = {
    "gradient_boosting": BoostPreset(100, 0.05, 4),
    "xgb_like": BoostPreset(100, 0.05, 5),
    "comparison": BoostPreset(200, 0.05, 6),
    "core": BoostPreset(200, 0.08, 6, patience=25),
    "versioned": BoostPreset(500, 0.05, 6),
}


def with_class_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Per-row weight ``n / (2 * class_count)`` from the rows' own class counts."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    w = with_one_row(counts, total).select(label, (F.col("_n") / (2.0 * F.col("_c"))).alias(out))
    return join_small(train, w, label)


def prepare(df: DataFrame, prep: FeaturePrep, keep: list[str]) -> DataFrame:
    """Feature vector column ``features`` plus ``keep`` columns."""
    t = prep.transform(df, keep=keep)
    return t.withColumn("features", array_to_vector("features")).drop("feature_names")


def logistic_estimator(n_train: int) -> LogisticRegression:
    """L2 logistic regression; regParam 1/n matches a unit inverse penalty on summed loss.

    The convergence tolerance 1e-4 is the usual default of L-BFGS logistic solvers.
    """
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                              maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                              standardization=False, family="binomial", tol=1e-4)


def boosted_estimator(preset: str) -> GBTClassifier:
    """Boosted trees under a preset (rounds, learning rate, depth)."""
    p = BOOST_PRESETS[preset]
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=p.rounds,
                         stepSize=p.rate, maxDepth=p.depth, seed=SEED)


def rounds_with_patience(losses: list[float], patience: int) -> int:
    """Number of rounds to keep: the best round seen before ``patience`` rounds pass without gain."""
    best, best_round = float("inf"), 0
    for r, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_round = loss, r
        elif r - best_round >= patience:
            break
    return max(best_round, 1)


def fit_with_patience(data: DataFrame, preset: str, validation_col: str):
    """Boosting with early stopping after ``patience`` rounds without validation gain.

    MLlib's own early stopping halts at the first round without gain, so the
    preset is fitted in full on the non-validation rows, the validation loss
    is read for every round, and the model is refitted with the kept number
    of rounds (boosting is deterministic for a fixed seed).
    """
    p = BOOST_PRESETS[preset]
    fit_rows = data.filter(~F.col(validation_col)).drop(validation_col)
    held = data.filter(F.col(validation_col)).drop(validation_col)
    full = boosted_estimator(preset).fit(fit_rows)
    keep = rounds_with_patience(list(full.evaluateEachIteration(held)), p.patience)
    if keep >= p.rounds:
        return full
    return boosted_estimator(preset).setMaxIter(keep).fit(fit_rows)


def estimator(kind: str, n_train: int, preset: str = "gradient_boosting"):
    if kind == "logistic":
        return logistic_estimator(n_train)
    if kind == "boosted_trees":
        return boosted_estimator(preset)
    raise ValueError(f"unknown model kind {kind}")


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


@dataclass
class FittedModel:
    kind: str
    prep: FeaturePrep
    model: object

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``probability`` (positive class, 0-1) and ``features``."""
        prepared = prepare(df, self.prep, keep)
        out = self.model.transform(prepared)
        return out.select(*keep, "features", positive_probability(out).alias("probability"),
                          "rawPrediction")


@dataclass
class PreparedRows:
    """Training rows under the preparation fitted on them, stored so that several models can share them."""

    prep: FeaturePrep
    data: DataFrame
    count: int


def prepare_training(train: DataFrame, label: str = LABEL) -> PreparedRows:
    """Fit the preparation on ``train`` and store label, class weight and features of its rows."""
    prep = FeaturePrep.fit(train)
    data = prepare(with_class_weights(train, label), prep,
                   [F.col(label).cast("double").alias("label"), "weight"]).checkpoint(eager=True)
    return PreparedRows(prep, data, data.count())


def fit_prepared(rows: PreparedRows, kind: str, preset: str = "gradient_boosting") -> FittedModel:
    """Fit one classifier on prepared rows."""
    if kind == "boosted_trees" and BOOST_PRESETS[preset].patience is not None:
        # Early stopping watches a stratified tenth of the training rows themselves.
        held = (stratified_split(rows.data, "label", 0.1, SEED + 1, "_holdout")
                .withColumn("_validation", F.col("_holdout") == "test").drop("_holdout"))
        return FittedModel(kind, rows.prep, fit_with_patience(held, preset, "_validation"))
    if kind == "random_forest":
        return FittedModel(kind, rows.prep, fit_forest(rows.data, rows.count, trees=100, seed=SEED))
    return FittedModel(kind, rows.prep, estimator(kind, rows.count, preset).fit(rows.data))


def fit_model(train: DataFrame, kind: str, preset: str = "gradient_boosting",
              label: str = LABEL) -> FittedModel:
    """Fit preparation and classifier on ``train`` rows."""
    return fit_prepared(prepare_training(train, label), kind, preset)


def split_training(df: DataFrame, test: float = 0.2, seed: int = SEED, label: str = LABEL) -> DataFrame:
    return stratified_split(df, label, test, seed)


def train_and_score(df: DataFrame, kind: str, preset: str = "gradient_boosting",
                    label: str = LABEL) -> tuple[FittedModel, DataFrame]:
    """Split, fit on the train split, score every row with split and prediction."""
    split = split_training(df, label=label).checkpoint(eager=True)
    fitted = fit_model(split.filter(F.col("split") == "train").drop("split"), kind, preset, label)
    scored = fitted.score(split, keep=["customer_id", "split", label])
    out = scored.select("customer_id", "split", "probability",
                        (F.col("probability") >= 0.5).cast("int").alias("prediction"), label)
    return fitted, out


def stored_scores(fitted: FittedModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``probability``, computed once however often they are read."""
    return fitted.score(df, keep).select(*keep, "probability").checkpoint(eager=True)


def evaluate(scored: DataFrame, label: str = LABEL) -> dict:
    """Accuracy, precision, recall, F1 and AUC of a scored set (probability column).

    The AUC is exact, ties counting half, and None if a class is missing.
    """
    m = classification_metrics(scored, "probability", label).collect()[0].asDict()
    both = m["tp"] + m["fn"] > 0 and m["tn"] + m["fp"] > 0
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label, numBins=0)
    m["auc"] = area.evaluate(scored.select("probability", label)) if both else None
    return m


def fit_cost(kind: str, preset: str) -> float:
    """Rough relative cost of a fit, used to start the longest fits first."""
    if kind == "boosted_trees":
        p = BOOST_PRESETS[preset or "gradient_boosting"]
        return p.rounds * (p.depth + 2)
    return 400.0 if kind == "random_forest" else 50.0


def run_parallel(tasks, parallelism: int = 8, costs=None) -> list:
    """Run independent fits concurrently; Spark schedules their jobs side by side.

    Small fits are bound by per-job latency rather than CPU, so several of
    them in flight keep the cluster busy (as MLlib's ``CrossValidator`` does
    with its ``parallelism`` parameter).  With ``costs`` the longest fits are
    submitted first; results keep the order of ``tasks``.
    """
    order = sorted(range(len(tasks)), key=lambda i: -(costs[i] if costs else 0))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {i: pool.submit(tasks[i]) for i in order}
        return [futures[i].result() for i in range(len(tasks))]


@dataclass
class Folds:
    """Rows with their ``fold`` number, and for each fold the prepared rows of all others."""

    rows: DataFrame
    prepared: list[PreparedRows]


def prepare_folds(train: DataFrame, k: int = 5, label: str = LABEL, parallelism: int = 8) -> Folds:
    """Stratified folds; the preparation is fitted once per fold, on its training rows only, and shared by the models."""
    if k < 2:
        return Folds(train, [])
    folds = fold_column(train, label, k, SEED).checkpoint(eager=True)

    def ready(f):
        return lambda: prepare_training(folds.filter(F.col("fold") != f).drop("fold"), label)

    return Folds(folds, run_parallel([ready(f) for f in range(k)], parallelism))


def fit_together(sets: list[PreparedRows], kinds: list[tuple[str, str]]) -> Callable[[PreparedRows, str, str], FittedModel]:
    """``fit_prepared`` for a comparison of ``kinds``, whose boosted trees are grown for all ``sets`` at once."""
    presets = [preset for kind, preset in kinds if kind == "boosted_trees" and BOOST_PRESETS[preset].patience is None]
    grown = fit_boosted(sets, [BOOST_PRESETS[p] for p in presets]) if presets and sets else []
    found = {(id(rows), preset): FittedModel("joint_boosted_trees", rows.prep, model)
             for rows, models in zip(sets, grown) for preset, model in zip(presets, models)}
    return lambda rows, kind, preset: found.get((id(rows), preset)) or fit_prepared(rows, kind, preset or "gradient_boosting")


def fold_tasks(folds: Folds, kinds: list[tuple[str, str]], fit: Callable[[PreparedRows, str, str], FittedModel],
               label: str = LABEL) -> list:
    """One function per model and fold, models outermost, each returning AUC and F1 on the held-out fold."""
    def task(kind, preset, f):
        def run():
            fitted = fit(folds.prepared[f], kind, preset)
            m = evaluate(stored_scores(fitted, folds.rows.filter(F.col("fold") == f), [label]), label)
            return m["auc"], m["f1"]
        return run

    return [task(kind, preset, f) for kind, preset in kinds for f in range(len(folds.prepared))]


def fold_summary(spark: SparkSession, scores: list, kinds: list[tuple[str, str]]) -> DataFrame:
    """Mean and per-fold AUC and F1 of each model, from the results of ``fold_tasks`` in their order."""
    k, rows = len(scores) // max(len(kinds), 1), []
    for i, (kind, preset) in enumerate(kinds if k else []):
        part = scores[i * k:(i + 1) * k]
        aucs = [float(a) if a is not None else 0.0 for a, _ in part]
        f1s = [float(b) for _, b in part]
        rows.append((model_name(kind, preset), sum(aucs) / k, sum(f1s) / k, aucs, f1s))
    return spark.createDataFrame(
        rows, "model string, cv_auc double, cv_f1 double, fold_auc array<double>, fold_f1 array<double>")


def cross_validate(train: DataFrame, kinds: list[tuple[str, str]], k: int = 5,
                   label: str = LABEL, parallelism: int = 8) -> DataFrame:
    """Mean AUC and F1 over ``k`` stratified folds; preparation fitted inside each fold."""
    costs = [fit_cost(kind, preset) for kind, preset in kinds for _ in range(k)]
    folds = prepare_folds(train, k, label, parallelism)
    scores = run_parallel(fold_tasks(folds, kinds, fit_together(folds.prepared, kinds), label), parallelism, costs)
    return fold_summary(train.sparkSession, scores, kinds)


def model_name(kind: str, preset: str) -> str:
    return preset if kind == "boosted_trees" else kind


def overfit_flags(results: DataFrame, gap_limit: float = 0.05, leakage_auc: float = 0.999) -> DataFrame:
    """Train-minus-test accuracy gap, overfitting above ``gap_limit``, leakage at AUC >= ``leakage_auc``."""
    gap = F.col("train_accuracy") - F.col("test_accuracy")
    return results.withColumns({
        "accuracy_gap": gap,
        "overfitted": gap > gap_limit,
        "leakage_suspected": F.col("test_auc") >= leakage_auc,
    })


def choose_model(results: DataFrame) -> DataFrame:
    """Best test AUC, then F1, then recall (5 dp, then name) among unflagged models.

    If every model is flagged, the best AUC then F1 overall.
    """
    clean = results.filter(~F.col("overfitted") & ~F.col("leakage_suspected"))
    pool = clean if clean.limit(1).count() else results
    r = lambda c: F.round(F.col(c), 5)
    return pool.orderBy(r("test_auc").desc(), r("test_f1").desc(), r("test_recall").desc(),
                        F.col("model").asc()).limit(1)


def fitted_importance(fitted: FittedModel) -> list[float]:
    """Importance of each feature of a fitted model: tree importances, or |coefficient| for a linear one."""
    if fitted.kind == "logistic":
        return [abs(float(c)) for c in fitted.model.coefficients]
    return [float(v) for v in fitted.model.featureImportances.toArray()]
