"""The latest-prediction view: every customer joined to its newest score.

The log is append-only and may hold many rows per customer (one demo account
holds a tenth of it), so "latest per customer" is a top-1 window.  Spark plans
``row_number() = 1`` as a ``WindowGroupLimit`` that keeps one row per customer
and partition *before* the shuffle, so a hot customer sends at most one row
per input partition across the network.  Exact repeated log rows share a
``prediction_id`` and collapse in the same step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.tables import CUSTOMER_COLUMNS, PREDICTION_COLUMNS

VIEW_PREDICTION_COLUMNS = [c for c in PREDICTION_COLUMNS if c != "customer_id"]
VIEW_COLUMNS = CUSTOMER_COLUMNS + ["created_at"] + VIEW_PREDICTION_COLUMNS


def _latest(log: DataFrame, newest: list[str], whole_rows: bool = False) -> DataFrame:
    """One log row per customer, the highest in the columns ``newest``.

    Ranking sorts the rows that a task reads.  With ``whole_rows`` only ids and
    times are ranked and the chosen rows then fetched by a join, so that texts
    and explanations are never sorted before the shuffle; that pays if they are needed.
    """
    w = Window.partitionBy("customer_id").orderBy(*[F.col(c).desc() for c in newest])
    if whole_rows:
        chosen = _latest(log.select("customer_id", *newest), newest).toDF("_id", *[f"_{c}" for c in newest])
        same = F.col("customer_id") == F.col("_id")
        for c in newest:
            same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        log = log.join(chosen, same).select(*log.columns)
        # Only copies of one row are left.
        w = Window.partitionBy("customer_id", *newest).orderBy(F.lit(1))
    return (log.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def latest_by_id(log: DataFrame, whole_rows: bool = False) -> DataFrame:
    """One log row per customer: the highest ``prediction_id``."""
    return _latest(log, ["prediction_id"], whole_rows)


def latest_by_time(log: DataFrame, whole_rows: bool = False) -> DataFrame:
    """One log row per customer: newest ``predicted_at``, then highest id."""
    return _latest(log, ["predicted_at", "prediction_id"], whole_rows)


def _join_view(subscribers: DataFrame, latest: DataFrame) -> DataFrame:
    # Both sides hold one row per customer; log rows of unknown ids drop out here.
    return subscribers.join(latest, "customer_id", "left").select(*VIEW_COLUMNS)


def latest_prediction(subscribers: DataFrame, log: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Every subscriber with its highest-id prediction, or NULL prediction fields.

    Set ``whole_rows`` if the texts or explanations of the predictions are needed.
    """
    return _join_view(subscribers, latest_by_id(log.select(*PREDICTION_COLUMNS), whole_rows))


def latest_prediction_by_time(subscribers: DataFrame, log: DataFrame) -> DataFrame:
    """Every subscriber with its newest prediction by time, ties by highest id."""
    return _join_view(subscribers, latest_by_time(log.select(*PREDICTION_COLUMNS), whole_rows=True))


def unique_predictions(log: DataFrame, *columns: str) -> DataFrame:
    """Distinct log rows over ``columns`` (which must include ``prediction_id``).

    Repeated exports copy whole rows, so rows equal in ``prediction_id`` are
    equal everywhere and a distinct over a projection is a safe de-duplication.
    """
    return log.select(*columns).distinct()
