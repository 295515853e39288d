"""Gradient-boosted trees for several training sets and settings at once.

Boosting has to look at all rows once for every level of every tree, and such
a look at a few hundred thousand rows takes less time than starting a Spark job.
Models that are compared therefore grow side by side: one job adds up what all
of them need for their next level.  Rows stay on the executors; the driver gets
sums per node, feature and bin, and chooses the splits.

The method is that of MLlib's ``GBTClassifier``: logistic loss on labels of -1
and 1, each tree a regression tree on the gradient, leaves hold its mean, and
the first tree counts fully.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.forest import BINS, binned, cut_points, follow, unpacked

# The functions below run in Python workers; shipping this module's code with
# each task means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 200_000  # rows that a task looks at together
REPLAY_ROUNDS = 25    # rounds after which margins are computed from all trees again, so that lineage stays short


@dataclass
class Tree:
    """Nodes by number, the root first; rows up to ``cut`` go to ``child``, the others to the node after it."""

    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def margins(self, bins: np.ndarray) -> np.ndarray:
        return self.value[follow(bins, self.feature, self.cut, self.child)]


class GrowingTree:
    """A tree that gets its next level from the sums of its open nodes.

    Sums have the shape (node, feature, bin, 2): gradient and weight.  They are whole numbers, so
    that neither their order nor taking a node's sums from its parent's changes them.
    """

    def __init__(self, depth: int, scale: float):
        size = 2 ** (depth + 1) - 1
        self.depth, self.scale, self.level, self.size = depth, scale, 0, 1
        self.tree = Tree(np.full(size, -1, np.int16), np.zeros(size, np.uint8), np.full(size, -1, np.int32),
                         np.zeros(size), np.zeros(size), np.zeros(size))
        self.asked = np.array([0])  # nodes whose rows are to be added up
        self.parents = None         # sums of their parents, of which the siblings get the rest

    @property
    def done(self) -> bool:
        return len(self.asked) == 0

    def places(self) -> np.ndarray:
        """Per node its place among the asked ones, or -1."""
        found = np.full(len(self.tree.feature), -1, np.int64)
        found[self.asked] = np.arange(len(self.asked))
        return found

    def extend(self, sums: np.ndarray) -> None:
        t, nodes = self.tree, self.asked
        if self.parents is None:
            total = sums[0, 0].sum(axis=0)
            t.value[0], t.cover[0] = total[0] / total[1], total[1] / self.scale
        else:
            # A node's left child has an odd number.
            siblings = np.where(nodes % 2 == 1, nodes + 1, nodes - 1)
            nodes, sums = np.concatenate([nodes, siblings]), np.concatenate([sums, self.parents - sums])
        left = sums.cumsum(axis=2)
        total = left[:, :1, -1:]
        right = total - left
        valid = (left[..., 1] > 0) & (right[..., 1] > 0)
        score = np.where(valid, left[..., 0] ** 2 / np.where(valid, left[..., 1], 1)
                         + right[..., 0] ** 2 / np.where(valid, right[..., 1], 1), 0.0).reshape(len(nodes), -1)
        before = total[:, 0, 0, 0] ** 2 / total[:, 0, 0, 1]
        best = score.argmax(axis=1)
        at = np.arange(len(nodes))
        split = score[at, best] > before * (1 + 1e-12)
        feature, cut = np.divmod(best, BINS)
        asked, parents = [], []
        self.level += 1
        for i in np.flatnonzero(split):
            node, child = nodes[i], self.size
            self.size += 2
            t.feature[node], t.cut[node], t.child[node] = feature[i], cut[i], child
            t.gain[node] = (score[i, best[i]] - before[i]) / self.scale
            sides = [s[i, feature[i], cut[i]] for s in (left, right)]
            for k, side in enumerate(sides):
                t.value[child + k], t.cover[child + k] = side[0] / side[1], side[1] / self.scale
            asked.append(child + int(sides[1][1] < sides[0][1]))
            parents.append(sums[i])
        if self.level == self.depth:
            asked = []
        self.asked, self.parents = np.array(asked, np.int64), np.stack(parents) if asked else None

    def finished(self) -> Tree:
        return Tree(*[part[:self.size] for part in vars(self.tree).values()])


@dataclass
class BoostedTrees:
    """A fitted model: its trees with their weights, over features cut into bins."""

    trees: list[Tree]
    weights: list[float]
    cuts: list[list[float]]

    def transform(self, prepared: DataFrame) -> DataFrame:
        """Add ``rawPrediction`` (half the log-odds, once negated) and ``probability``."""
        trees, weights = self.trees, self.weights

        @F.pandas_udf("double")
        def margin(bins: pd.Series) -> pd.Series:
            places, out = unpacked(bins) if len(bins) else None, np.zeros(len(bins))
            for tree, weight in zip(trees, weights) if len(bins) else ():
                out += weight * tree.margins(places)
            return pd.Series(out)

        found = prepared.withColumn("_margin", margin(binned(self.cuts)))
        m = F.col("_margin")
        p = 1 / (1 + F.exp(-2 * m))
        return found.withColumns({"rawPrediction": array_to_vector(F.array(-m, m)),
                                  "probability": array_to_vector(F.array(1 - p, p))}).drop("_margin")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what the splits of all trees gain."""
        found = np.zeros(len(self.cuts))
        for t in self.trees:
            inner = t.feature >= 0
            np.add.at(found, t.feature[inner], t.gain[inner])
        return DenseVector(found / max(found.sum(), 1e-300))

    def nodes(self) -> pd.DataFrame:
        """Every node of every tree: treeID, id (root 0), prediction, cover, children, featureIndex, threshold."""
        return pd.concat([pd.DataFrame({
            "treeID": k, "id": np.arange(len(t.feature)), "prediction": t.value, "cover": t.cover, "leftChild": t.child,
            "rightChild": np.where(t.child >= 0, t.child + 1, -1), "featureIndex": t.feature,
            "threshold": [self.cuts[f][b] if f >= 0 else 0.0 for f, b in zip(t.feature, t.cut)]})
            for k, t in enumerate(self.trees)], ignore_index=True)

    def save(self, path: str) -> None:
        rows = [(k, w, json.dumps({name: part.tolist() for name, part in asdict(t).items()}), json.dumps(self.cuts))
                for k, (t, w) in enumerate(zip(self.trees, self.weights))]
        SparkSession.active().createDataFrame(rows, "id int, weight double, tree string, cuts string").coalesce(1) \
            .write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        rows = SparkSession.active().read.parquet(path).orderBy("id").collect()
        types = {"feature": np.int16, "cut": np.uint8, "child": np.int32}
        trees = [Tree(**{name: np.array(part, types.get(name, np.float64)) for name, part in json.loads(r["tree"]).items()})
                 for r in rows]
        return cls(trees, [r["weight"] for r in rows], json.loads(rows[0]["cuts"]))


@dataclass
class Block:
    """Binned rows of one training set, with their margin under each setting's trees so far."""

    data: int
    bins: np.ndarray
    label: np.ndarray  # -1 or 1
    weight: np.ndarray
    margins: np.ndarray


def blocks(rows: DataFrame, settings: int) -> RDD:
    """Rows of ``data``, ``bins``, ``label`` and ``weight`` as one block per training set and ``BLOCK_ROWS``."""
    def gather(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(data, parts):
            part = pd.concat(parts)
            return pd.DataFrame({"data": [data], "bins": [b"".join(part["bins"])], "label": [part["label"].to_numpy().tobytes()],
                                 "weight": [part["weight"].to_numpy().tobytes()]})

        waiting: dict[int, list] = {}
        for table in tables:
            for data, part in table.groupby("data"):
                parts = waiting.setdefault(data, [])
                parts.append(part)
                if sum(map(len, parts)) >= BLOCK_ROWS:
                    yield packed(data, waiting.pop(data))
        for data, parts in waiting.items():
            yield packed(data, parts)

    def block(row) -> Block:
        label, weight = np.frombuffer(row["label"]), np.frombuffer(row["weight"])
        return Block(row["data"], np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1), 2 * label - 1, weight,
                     np.zeros((settings, len(label))))

    return rows.mapInPandas(gather, "data int, bins binary, label binary, weight binary").rdd.map(block)


def added_up(block: Block, setting: int, growing: GrowingTree, first: bool) -> np.ndarray:
    """Sums of gradient and weight in the asked nodes of a tree, per feature and bin."""
    tree, places = growing.tree, growing.places()
    place = places[follow(block.bins, tree.feature, tree.cut, tree.child)] if growing.level else np.zeros(len(block.label), np.int64)
    rows = np.flatnonzero(place >= 0)
    y, bins, start = block.label[rows], block.bins[rows], place[rows] * BINS
    pull = y if first else 4 * y / (1 + np.exp(2 * y * block.margins[setting][rows]))
    parts = [np.rint(part * growing.scale) for part in (block.weight[rows] * pull, block.weight[rows])]
    out = np.empty((len(growing.asked), bins.shape[1], BINS, 2))
    for f in range(bins.shape[1]):
        code = start + bins[:, f]
        for k, part in enumerate(parts):
            out[:, f, :, k] = np.bincount(code, part, len(growing.asked) * BINS).reshape(-1, BINS)
    return out


def next_sums(state: RDD, growing: dict[tuple[int, int], GrowingTree], first: bool) -> dict[tuple[int, int], np.ndarray]:
    """What every growing tree needs for its next level, by training set and setting."""
    # The tasks need no sums of former levels.
    asked = {}
    for key, g in growing.items():
        asked[key] = light = object.__new__(GrowingTree)
        vars(light).update(vars(g), parents=None)

    def run(part: Iterator[Block]) -> Iterator[dict]:
        found: dict = {}
        for block in part:
            for (data, setting), tree in asked.items():
                if data == block.data:
                    sums = added_up(block, setting, tree, first)
                    found[data, setting] = found[data, setting] + sums if (data, setting) in found else sums
        yield found

    total: dict = {}
    for found in state.mapPartitions(run).collect():
        for key, sums in found.items():
            total[key] = total[key] + sums if key in total else sums
    return total


def with_trees(state: RDD, trees: dict[tuple[int, int], list[tuple[float, Tree]]]) -> RDD:
    """Add weighted trees to the margins of their training set's rows."""
    def moved(block: Block) -> Block:
        margins = block.margins.copy()
        for (data, setting), added in trees.items():
            for weight, tree in added if data == block.data else ():
                margins[setting] += weight * tree.margins(block.bins)
        return Block(block.data, block.bins, block.label, block.weight, margins)

    return state.map(moved)


def fit_boosted(sets: list, settings: list) -> list[list[BoostedTrees]]:
    """One model per training set (``PreparedRows``) and setting (``BoostPreset``), all grown side by side."""
    spark = sets[0].data.sparkSession
    cuts = [cut_points(s.data, len(s.prep.feature_names)) for s in sets]
    rows = None
    for k, s in enumerate(sets):
        part = s.data.select(F.lit(k).alias("data"), binned(cuts[k]).alias("bins"), "label", F.col("weight").cast("double"))
        rows = part if rows is None else rows.unionByName(part)
    base = blocks(rows.repartition(spark.sparkContext.defaultParallelism), len(settings)).persist(StorageLevel.MEMORY_AND_DISK)
    # Weights add up to the number of rows and a gradient is at most 4, so sums stay below 2 ** 53.
    scale = [2.0 ** (50 - math.ceil(math.log2(max(s.count, 2)))) for s in sets]
    trees = {(d, p): [] for d in range(len(sets)) for p in range(len(settings))}
    state = base
    for turn in range(max(s.rounds for s in settings)):
        growing = {(d, p): GrowingTree(settings[p].depth, scale[d]) for d, p in trees if turn < settings[p].rounds}
        old = None
        if turn:
            replay = turn % REPLAY_ROUNDS == 0
            new = {key: found if replay else found[-1:] for key, found in trees.items() if key in growing}
            old, state = state, with_trees(base if replay else state, new).persist(StorageLevel.MEMORY_AND_DISK)
        while open_trees := {key: g for key, g in growing.items() if not g.done}:
            for key, sums in next_sums(state, open_trees, turn == 0).items():
                growing[key].extend(sums)
            if old is not None and old is not base:
                old.unpersist()
            old = None
        for (d, p), g in growing.items():
            trees[d, p].append((settings[p].rate if turn else 1.0, g.finished()))
    for stored in (state, base):
        stored.unpersist()
    return [[BoostedTrees([t for _, t in trees[d, p]], [w for w, _ in trees[d, p]], cuts[d])
             for p in range(len(settings))] for d in range(len(sets))]
