"""Random forests whose trees are too large for one process.

Trees without a depth limit grow with the rows, so no machine should have to
hold all of them.  MLlib chooses the upper splits of every tree on all rows,
until a leaf holds a few thousand of them.  The rows of each such leaf then
meet in one group, which finishes its part of the tree.  These subtrees stay
in a table; to score rows, each row meets the subtree of its leaf in each tree.

The upper trees are regression trees on the 0/1 label: its variance is half
its Gini impurity, so both choose the same splits, but MLlib merges sibling
leaves of a classification tree that predict the same class.
"""

from __future__ import annotations

import json
import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.storage import materialize, run_folder

# The functions below run in Python workers; shipping this module's code with
# each task means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 30  # MLlib's own limit
BINS = 32       # values of a feature that a split can tell apart, as MLlib's default
GROUP_ROWS = 8192
LEAST_ROWS = 100  # in a leaf of the upper trees, so that no bootstrap sample misses all of them

SUBTREE = "tree int, leaf int, feature binary, bin binary, child binary, totals binary, gains array<double>"
_ONE = 2 ** 40  # leaf shares are summed as whole multiples of 1/_ONE, so that their order does not matter


def cut_points(rows: DataFrame, n_features: int) -> list[list[float]]:
    """Up to ``BINS`` - 1 values of each feature at which it may be split, the smallest one included."""
    shares = F.array(*[F.lit(k / (BINS - 1)) for k in range(BINS - 1)])
    values = vector_to_array("features")
    found = rows.agg(*[F.percentile_approx(values[i], shares, 10000).alias(f"f{i}") for i in range(n_features)])
    return [sorted(set(cuts or [])) for cuts in found.collect()[0]]


def binned(cuts: list[list[float]]) -> Column:
    """The row's features as one byte each: how many cut points lie below the value."""
    @F.pandas_udf("binary")
    def pack(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()) if len(features) else np.empty((0, len(cuts)))
        places = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
        return pd.Series([row.tobytes() for row in places])
    return pack(vector_to_array("features"))


def unpacked(bins: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bins), dtype=np.uint8).reshape(len(bins), -1)


def draws(seed: int) -> Column:
    """How often a bootstrap sample takes a row: a Poisson number with mean 1."""
    below = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(9)]
    return F.aggregate(F.transform(F.array(*[F.lit(b) for b in below]), lambda b: (F.col("_u") > b).cast("int")),
                       F.lit(0), lambda a, b: a + b)


def grow(bins: np.ndarray, counts: np.ndarray, class_weights: np.ndarray, max_depth: int, rng) -> tuple:
    """One tree over binned rows, a level at a time: (feature, bin, left child, class totals, gains).

    ``counts`` holds each row's draws in the column of its class.  Rows up to ``bin`` go to the left child, the
    others to the node after it.  A leaf's feature is -1.
    """
    n_features = bins.shape[1]
    tried = max(1, math.ceil(math.sqrt(n_features)))
    gains = np.zeros(n_features)
    levels, first = [], 0
    node, width = np.zeros(len(bins), dtype=np.int64), 1
    for depth in range(max_depth + 1):
        totals = np.stack([np.bincount(node, counts[:, c], width) for c in (0, 1)], axis=1) * class_weights
        weight = totals.sum(axis=1)
        feature, cut, child = np.full(width, -1, np.int16), np.zeros(width, np.uint8), np.full(width, -1, np.int32)
        levels.append((feature, cut, child, totals))
        mixed = np.flatnonzero((totals > 0).all(axis=1)) if depth < max_depth else []
        if len(mixed) == 0:
            break
        # Only rows of nodes that hold both classes go on.
        place = np.full(width, -1, np.int64)
        place[mixed] = np.arange(len(mixed))
        place = place[node]
        keep = place >= 0
        bins, counts, place = bins[keep], counts[keep], place[keep]
        totals, rows = totals[mixed], np.arange(len(bins))
        before = (totals ** 2).sum(axis=1) / weight[mixed]
        best, best_feature, best_bin = before * (1 + 1e-12), np.full(len(mixed), -1), np.zeros(len(mixed), np.int64)
        picks = np.argsort(rng.random((len(mixed), n_features)), axis=1)[:, :tried]
        for j in range(tried):
            code = place * BINS + bins[rows, picks[place, j]]
            left = np.stack([np.bincount(code, counts[:, c], len(mixed) * BINS).reshape(-1, BINS).cumsum(axis=1)
                             for c in (0, 1)], axis=2) * class_weights
            right = totals[:, None, :] - left
            # Counts are whole, so an empty side differs from zero by rounding only.
            sides = np.stack([left.sum(axis=2), right.sum(axis=2)])
            valid = (sides > class_weights.min() / 2).all(axis=0)
            score = np.where(valid, (left ** 2).sum(axis=2) / np.where(valid, sides[0], 1)
                             + (right ** 2).sum(axis=2) / np.where(valid, sides[1], 1), 0.0)
            at = score.argmax(axis=1)
            score = score[np.arange(len(mixed)), at]
            better = score > best
            best[better], best_feature[better], best_bin[better] = score[better], picks[better, j], at[better]
        split = best_feature >= 0
        if not split.any():
            break
        np.add.at(gains, best_feature[split], (best - before)[split])
        first += width
        width = 2 * int(split.sum())
        start = np.full(len(mixed), -1, np.int64)
        start[split] = np.arange(0, width, 2)
        feature[mixed], cut[mixed] = best_feature, best_bin
        child[mixed[split]] = first + start[split]
        keep = split[place]
        bins, counts, place = bins[keep], counts[keep], place[keep]
        node = start[place] + (bins[np.arange(len(bins)), best_feature[place]] > best_bin[place])
    return (*[np.concatenate(parts) for parts in zip(*levels)], gains)


def follow(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray) -> np.ndarray:
    """The leaf of a grown tree that each binned row reaches."""
    node = np.zeros(len(bins), dtype=np.int64)
    moving = np.flatnonzero(feature[node] >= 0)
    while len(moving):
        at = node[moving]
        node[moving] = child[at] + (bins[moving, feature[at]] > cut[at])
        moving = moving[feature[node[moving]] >= 0]
    return node


@dataclass
class Forest:
    """A fitted forest: upper trees, the cut points of the features, and the table of subtrees."""

    top: RandomForestRegressionModel
    cuts: list[list[float]]
    subtrees: DataFrame

    def _places(self, rows: DataFrame, *columns) -> DataFrame:
        """One row per input row and tree, with the leaf of the upper tree that it reaches."""
        found = self.top.transform(rows.withColumn("bins", binned(self.cuts)))
        return found.select("bins", *columns, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")) \
            .withColumn("leaf", F.col("leaf").cast("int"))

    def transform(self, prepared: DataFrame) -> DataFrame:
        """Add ``probability`` and ``rawPrediction``, a vector with the mean leaf share of each class."""
        rows = prepared.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)

        def share(places: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
            if len(places) == 0 or len(subtree) == 0:
                return pd.DataFrame({"_row": [], "share": []}).astype("int64")
            s = subtree.iloc[0]
            leaf = follow(unpacked(places["bins"]), np.frombuffer(s["feature"], np.int16),
                          np.frombuffer(s["bin"], np.uint8), np.frombuffer(s["child"], np.int32))
            totals = np.frombuffer(s["totals"], np.float64).reshape(-1, 2)[leaf]
            shares = totals[:, 1] / totals.sum(axis=1)
            return pd.DataFrame({"_row": places["_row"], "share": np.rint(shares * _ONE).astype(np.int64)})

        key = ["tree", "leaf"]
        shares = (self._places(rows.select("_row", "features"), "_row").groupBy(*key)
                  .cogroup(self.subtrees.drop("gains").groupBy(*key)).applyInPandas(share, "_row long, share long"))
        means = shares.groupBy("_row").agg((F.sum("share") / F.count("share") / _ONE).alias("_p"))
        p = F.coalesce("_p", F.lit(0.5))
        both = array_to_vector(F.array(1 - p, p))
        # Stored, as every later look at the scores would walk all trees again.
        return rows.join(means, "_row", "left").withColumns({"probability": both, "rawPrediction": both}) \
            .drop("_row", "_p").checkpoint(eager=True)

    def _upper_nodes(self) -> DataFrame:
        """Nodes of the upper trees, numbered in preorder; ``stats`` holds the weight of each class."""
        folder = run_folder(self.subtrees.sparkSession, "forest_nodes")
        self.top.save(folder)
        node = F.col("nodeData")
        stats, split = node["impurityStats"], node["split"]
        return self.subtrees.sparkSession.read.parquet(f"{folder}/data").select(
            F.col("treeID").alias("tree"), node["id"].cast("long").alias("id"),
            F.array(stats[0] - stats[1], stats[1]).alias("stats"), node["gain"].alias("gain"),
            node["leftChild"].cast("long").alias("leftChild"), node["rightChild"].cast("long").alias("rightChild"),
            split["featureIndex"].alias("featureIndex"),
            F.try_element_at(split["leftCategoriesOrThreshold"], F.lit(1)).alias("threshold"))

    def nodes(self) -> DataFrame:
        """Every node of every tree: treeID, id (root 0), stats, leftChild, rightChild, featureIndex, threshold."""
        upper = self._upper_nodes().drop("gain")
        cuts = self.cuts

        def listed(tables):
            for table in tables:
                for s in table.itertuples():
                    feature, child = np.frombuffer(s.feature, np.int16), np.frombuffer(s.child, np.int32).astype(np.int64)
                    # The subtree's root takes the place of the upper tree's leaf; the others get numbers of their own.
                    ids = (s.id + 1) * 2 ** 32 + np.arange(len(feature))
                    ids[0] = s.id
                    inner = child >= 0
                    yield pd.DataFrame({
                        "tree": s.tree, "id": ids, "stats": list(np.frombuffer(s.totals, np.float64).reshape(-1, 2)),
                        "leftChild": np.where(inner, ids[child], -1), "rightChild": np.where(inner, ids[child] + 1, -1),
                        "featureIndex": feature.astype(np.int32),
                        "threshold": [cuts[f][b] if f >= 0 else 0.0 for f, b in zip(feature, np.frombuffer(s.bin, np.uint8))]})

        place = F.row_number().over(Window.partitionBy("tree").orderBy("id")) - 1
        leaves = upper.filter("leftChild < 0").select("tree", "id", place.alias("leaf"))
        lower = self.subtrees.drop("gains").join(leaves, ["tree", "leaf"]).mapInPandas(listed, upper.schema)
        return upper.filter("leftChild >= 0").unionByName(lower).withColumnRenamed("tree", "treeID")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the impurity that a tree removes, averaged over the trees."""
        upper = self._upper_nodes().filter("leftChild >= 0").select(
            "tree", F.col("featureIndex").alias("feature"),
            (2 * F.col("gain") * (F.col("stats")[0] + F.col("stats")[1])).alias("gain"))
        lower = self.subtrees.select("tree", F.posexplode("gains").alias("feature", "gain"))
        found = np.zeros((self.top.getNumTrees, len(self.cuts)))
        for r in upper.unionByName(lower).groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).collect():
            found[r["tree"], r["feature"]] = r["gain"]
        found = found / np.maximum(found.sum(axis=1, keepdims=True), 1e-300)
        return DenseVector(found.sum(axis=0) / max(found.sum(), 1e-300))

    def save(self, path: str) -> None:
        self.top.save(f"{path}/top")
        self.subtrees.write.parquet(f"{path}/subtrees")
        self.subtrees.sparkSession.createDataFrame([(json.dumps(self.cuts),)], "cuts string").coalesce(1) \
            .write.json(f"{path}/cuts")

    @classmethod
    def load(cls, path: str) -> "Forest":
        spark = SparkSession.active()
        cuts = json.loads(spark.read.json(f"{path}/cuts").collect()[0]["cuts"])
        return cls(RandomForestRegressionModel.load(f"{path}/top"), cuts, spark.read.parquet(f"{path}/subtrees"))


def fit_forest(data: DataFrame, count: int, trees: int = 100, seed: int = 42, group_rows: int = GROUP_ROWS) -> Forest:
    """Fit a forest to stored rows of ``features``, ``label`` (0 or 1) and the ``weight`` of the label's class.

    Each node tries the square root of the features.
    """
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(count, 1) / group_rows))))
    top = RandomForestRegressor(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees,
                                featureSubsetStrategy="sqrt", maxDepth=depth, minInstancesPerNode=min(LEAST_ROWS, max(count, 1)),
                                seed=seed, leafCol="leaves").fit(data)
    weights = {r["label"]: r["weight"] for r in data.groupBy("label").agg(F.max("weight").alias("weight")).collect()}
    class_weights = np.array([weights.get(0.0, 1.0), weights.get(1.0, 1.0)])
    forest = Forest(top, cut_points(data, top.numFeatures), None)
    sample = (forest._places(data, F.col("label").cast("int").alias("label")).withColumn("_u", F.rand(seed))
              .withColumn("draws", draws(seed)).filter("draws > 0").drop("_u"))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        tree, leaf = int(rows["tree"].iloc[0]), int(rows["leaf"].iloc[0])
        counts = np.zeros((len(rows), 2))
        counts[np.arange(len(rows)), rows["label"]] = rows["draws"]
        feature, cut, child, totals, gains = grow(unpacked(rows["bins"]), counts, class_weights, MAX_DEPTH - depth,
                                                  np.random.default_rng([seed, tree, leaf]))
        return pd.DataFrame({"tree": [tree], "leaf": [leaf], "feature": [feature.tobytes()], "bin": [cut.tobytes()],
                             "child": [child.tobytes()], "totals": [totals.tobytes()], "gains": [gains]})

    forest.subtrees = materialize(sample.groupBy("tree", "leaf").applyInPandas(finish, SUBTREE),
                                  run_folder(data.sparkSession, "forest"))
    return forest
