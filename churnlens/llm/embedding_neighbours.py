"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere; it holds the vectors whose inner product
with it exceeds a threshold, a spherical cap.  Directions come from a random
product code: the rotated space is cut into blocks with a few random codewords
each, and every combination of codewords is a direction.  A vector finds all
its filters by list decoding, pruning combinations block by block, without
looking at the many directions.  Close vectors share filters with high
probability.  A larger table has narrower caps, which part more close vectors,
so the code is applied under as many independent rotations as the wanted recall
takes.

Groups of near copies are not expanded into all pairs of every filter.  Each
filter first links its members to its first one only; verified links form
groups.  Filters then join whole groups, and a pair of groups is dropped if the
angle between their heads says that no member can be close enough.  What is left
is compared exactly, in blocks, each pair of vectors once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.sources.storage import materialize, run_folder

BLOCKS = 3
# Least share of the pairs at exactly the given cosine that meet in a filter; closer pairs meet more often.
RECALL = 0.95
# Random pairs on which the share under one rotation is measured.
PAIRS = 500
# Filters that a vector falls into on average, under each rotation.
FILTERS_PER_VECTOR = 24
# A vector in a thin region lowers its threshold until it has this many.
LEAST_FILTERS = 16
# Vectors compared with as many others at once; larger groups are cut into blocks of about this size.
BLOCK_ROWS = 1_024
# Random planes of a sketch: the share that parts two vectors tells their angle.
PLANES = 128
# A pair is compared unless its sketches differ by this many standard deviations more than its angle lets expect.
DEVIATIONS = 6
# Rings of a group, by angle to its head, up to the angle that links.
RINGS = 8


class CapCode:
    """A random product code of ``words ** BLOCKS`` unit directions, its threshold and its rotations."""

    def __init__(self, size: int, vectors: int, cosine: float):
        rng = np.random.default_rng(17)
        self.size = size
        self.blocks = min(BLOCKS, size)
        # As many directions as vectors, so that a filter holds about as many at every size of table.
        self.words = max(4, math.ceil((64 * max(vectors, 64)) ** (1 / self.blocks)))
        self.rotations = [np.linalg.qr(rng.normal(size=(size, size)))[0]]
        self.planes = np.random.default_rng(23).normal(size=(size, PLANES))
        self.cuts = np.linspace(0, size, self.blocks + 1).astype(int)
        self.code = []
        for a, b in zip(self.cuts[:-1], self.cuts[1:]):
            words = rng.normal(size=(self.words, b - a))
            self.code.append(words / np.linalg.norm(words, axis=1, keepdims=True) / math.sqrt(self.blocks))
        # The share of caps that a random vector exceeds falls with the threshold; found on random vectors.
        probes = rng.normal(size=(64, size))
        probes /= np.linalg.norm(probes, axis=1, keepdims=True)
        low, high = 0.0, 1.0
        for _ in range(14):
            self.threshold = (low + high) / 2
            if np.mean([len(self.above(self.threshold, s)) for s in zip(*self.scores(probes))]) > FILTERS_PER_VECTOR:
                low = self.threshold
            else:
                high = self.threshold
        # Under a random rotation all pairs of one cosine are alike, and rotations miss a pair independently.
        if size > 1:
            left, right = random_pairs(rng, PAIRS, size, cosine)
            met = sum(len(np.intersect1d(a, b)) > 0 for a, b in zip(self.caps(left), self.caps(right)))
            missed = 1 - (met + 0.5) / (PAIRS + 1)
            for _ in range(1, math.ceil(math.log(1 - RECALL) / math.log(missed))):
                self.rotations.append(np.linalg.qr(rng.normal(size=(size, size)))[0])

    def caps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The filters of each vector under all rotations."""
        found = [[self.filters(s) + turn * self.words ** self.blocks for s in zip(*self.scores(vectors, turn))]
                 for turn in range(len(self.rotations))]
        return [np.concatenate(f) for f in zip(*found)]

    def scores(self, vectors: np.ndarray, turn: int = 0) -> list[np.ndarray]:
        turned = vectors @ self.rotations[turn]
        return [turned[:, a:b] @ words.T for a, b, words in zip(self.cuts[:-1], self.cuts[1:], self.code)]

    def filters(self, scores) -> np.ndarray:
        """The directions whose caps hold a vector, given its block scores under one rotation."""
        threshold = self.threshold
        found = self.above(threshold, scores)
        while len(found) < LEAST_FILTERS and threshold > -1:
            threshold -= 0.02
            found = self.above(threshold, scores)
        return found

    def above(self, threshold: float, scores) -> np.ndarray:
        """All directions whose inner product exceeds a threshold."""
        rest = np.cumsum([0.0, *[s.max() for s in scores[:0:-1]]])[::-1]
        sums, codes = np.zeros(1), np.zeros(1, np.int64)
        for score, most in zip(scores, rest):
            sums = sums[:, None] + score
            keep = np.nonzero(sums >= threshold - most)
            codes, sums = codes[keep[0]] * self.words + keep[1], sums[keep]
        return codes


def random_pairs(rng, pairs: int, size: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at the given cosine to it."""
    left, other = rng.normal(size=(2, pairs, size))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (left * other).sum(1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return left, cosine * left + math.sqrt(1 - cosine * cosine) * other


def _matrix(column: pa.ListArray) -> np.ndarray:
    """A column of lists of one length, without nulls, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _decoded(code: CapCode):
    """Unit vector, sketch and filters of each vector."""
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            unit = _matrix(batch.column(1))
            # Scaled first, so that squares of very large or small components stay finite.
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            sketch = np.packbits(unit @ code.planes > 0, axis=1).view(np.int64)
            bounds = np.arange(len(unit) + 1, dtype=np.int32) * unit.shape[1]
            yield pa.record_batch([
                batch.column(0), batch.column(2), pa.ListArray.from_arrays(pa.array(bounds), pa.array(unit.ravel())),
                pa.array(sketch[:, 0]), pa.array(sketch[:, 1]), pa.array(code.caps(unit), pa.list_(pa.int64()))],
                ["vec_id", "copies", "unit", "sketch_1", "sketch_2", "filters"])
    return run


def _angle(a: str, b: str) -> Column:
    """Angle between two unit vectors."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot)))


def _maybe_within(angle: Column, left: str = "", right: str = "_2") -> Column:
    """Whether sketches allow two vectors to be within an angle."""
    apart = sum(F.bit_count(F.col(f"sketch_{i}{left}").bitwiseXOR(F.col(f"sketch_{i}{right}"))) for i in (1, 2))
    share = F.least(angle / math.pi, F.lit(1.0))
    return (share >= 0.5) | (apart <= PLANES * share + DEVIATIONS * F.sqrt(PLANES * share * (1 - share)))


def _compared(cosine: float):
    """Links of each vector within its cell: between both sides, or all pairs if there is one side."""
    def links(side, copies, unit):
        cut = int(np.searchsorted(side, 1))
        close = unit[:cut] @ (unit[cut:] if cut < len(side) else unit).T >= cosine
        if cut == len(side):
            np.fill_diagonal(close, False)
            return close @ copies
        return np.append(close @ copies[cut:], copies[:cut] @ close)

    def run(batches):
        held = None
        for batch in _with_end(batches):
            rows = held if batch is None else batch if held is None else pa.Table.from_batches(
                [held, batch]).combine_chunks().to_batches()[0]
            if rows is None or not len(rows):
                continue
            cell = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            # The last cell may go on in the next batch.
            whole = starts if batch is None else starts[:-1]
            ends = np.append(starts[1:], len(cell))
            held = None if batch is None else rows[starts[-1]:]
            if not len(whole):
                continue
            side, copies, unit = rows.column(1).to_numpy(), rows.column(3).to_numpy(), _matrix(rows.column(4))
            found = np.concatenate([links(side[a:b], copies[a:b], unit[a:b]) for a, b in zip(whole, ends)])
            some = np.flatnonzero(found)
            yield pa.record_batch([rows.column(0).take(pa.array(some)), rows.column(2).take(pa.array(some)),
                                   pa.array(found[some], pa.int64())], ["cell", "vec_id", "n_links"])
    return run


def _with_end(batches):
    yield from batches
    yield None


def _star_groups(points: DataFrame, limit: float, folder: str) -> DataFrame:
    """(node, root) of vectors that links to the first member of a filter connect."""
    entries = points.select("vec_id", "sketch_1", "sketch_2", F.explode("filters").alias("filter"))
    first = F.first(F.struct("vec_id", "sketch_1", "sketch_2")).over(Window.partitionBy("filter").orderBy("vec_id"))
    stars = (entries.withColumn("head", first)
             .select("vec_id", "sketch_1", "sketch_2", F.col("head.vec_id").alias("head"),
                     F.col("head.sketch_1").alias("sketch_1_2"), F.col("head.sketch_2").alias("sketch_2_2"))
             .filter((F.col("vec_id") != F.col("head")) & _maybe_within(F.lit(limit))).select("vec_id", "head").distinct())
    units = points.select("vec_id", "unit")
    links = (stars.join(units, "vec_id").join(units.toDF("head", "head_unit"), "head")
             .filter(_angle("unit", "head_unit") <= limit).select("vec_id", "head"))
    return connected_components(links, f"{folder}/stars")


def _linked(points: DataFrame, cosine: float, folder: str) -> tuple[DataFrame, DataFrame]:
    """Counted links (vec_id, n_links) and groups (vec_id, root) of vectors of one length."""
    # A hair less than the angle, so that rounding never links what the cosine does not.
    limit = math.acos(cosine)
    width = limit * (1 - 1e-6) / RINGS
    groups = _star_groups(points, limit * (1 - 1e-9), folder)
    placed = points.select("vec_id", "copies", "unit").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").withColumn("root", F.coalesce("root", "vec_id"))
    heads = groups.select("root").distinct().join(points.select(F.col("vec_id").alias("root"), F.col("unit").alias("head")), "root")
    members = materialize(
        placed.join(heads, "root", "left")
        .withColumn("angle", F.when(F.col("vec_id") == F.col("root"), 0.0).otherwise(_angle("unit", "head")))
        .select("vec_id", "root", "angle", F.floor(F.col("angle") / width).alias("ring"), "copies"), f"{folder}/members")

    # Groups that share a filter and whose heads are near enough for some members to link.
    reach = members.groupBy("root").agg(F.max("angle").alias("reach"))
    heads = points.select(F.col("vec_id").alias("root"), "unit", "sketch_1", "sketch_2").join(reach, "root")
    entries = materialize(
        points.select("vec_id", F.explode("filters").alias("filter")).join(members.select("vec_id", "root"), "vec_id")
        .select("filter", "root").distinct().join(heads.drop("unit"), "root"), f"{folder}/entries")
    names = ["filter", *[f"{c}_2" for c in entries.columns if c != "filter"]]
    room = F.col("reach") + F.col("reach_2") + limit + 1e-6
    near = (entries.join(entries.select("filter", *[c for c in entries.columns if c != "filter"]).toDF(*names), "filter")
            .filter((F.col("root") < F.col("root_2")) & _maybe_within(room)).select("root", "root_2").distinct())
    both = heads.select("root", "unit", "reach")
    near = (near.join(both, "root").join(both.toDF("root_2", "unit_2", "reach_2"), "root_2")
            .filter(_angle("unit", "unit_2") <= room).select("root", "root_2"))

    # Blocks of members, and the pairs of blocks whose vectors have to be compared.
    rings = materialize(members.groupBy("root", "ring").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")),
                        f"{folder}/rings")
    slots = F.ceil(F.col("n") / BLOCK_ROWS)
    blocks = rings.select("root", "ring", "n", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)).alias("slot"))
    others = blocks.toDF(*[f"{c}_2" for c in blocks.columns])
    # Two members link for certain if their angles to the head add up to the limit, and never if these differ by more.
    certain = F.col("ring") + F.col("ring_2") + 2 <= RINGS
    open_pair = ~certain & (F.abs(F.col("ring") - F.col("ring_2")) <= RINGS + 1)
    within = (blocks.join(others, F.col("root") == F.col("root_2"))
              .filter(open_pair & (F.struct("ring", "slot") <= F.struct("ring_2", "slot_2"))
                      & ((F.col("n") > 1) | (F.col("ring") != F.col("ring_2")))))
    across = near.join(blocks, "root").join(others, "root_2")
    keys = ["root", "ring", "slot", "root_2", "ring_2", "slot_2"]
    cells = materialize(within.select(*keys).union(across.select(*keys))
                        .withColumn("cell", F.monotonically_increasing_id()), f"{folder}/cells")
    sides = F.array(F.struct(F.lit(0).alias("side"), "root", "ring", "slot"),
                    F.struct(F.lit(1).alias("side"), F.col("root_2").alias("root"), F.col("ring_2").alias("ring"),
                             F.col("slot_2").alias("slot")))
    same = (F.col("root") == F.col("root_2")) & (F.col("ring") == F.col("ring_2")) & (F.col("slot") == F.col("slot_2"))
    parts = cells.select("cell", F.inline(F.when(same, F.slice(sides, 1, 1)).otherwise(sides)))
    slotted = (members.join(rings.select("root", "ring", slots.alias("slots")), ["root", "ring"])
               .withColumn("slot", F.pmod(F.xxhash64("vec_id"), "slots")))
    rows = (parts.join(slotted, ["root", "ring", "slot"]).join(points.select("vec_id", "unit"), "vec_id")
            .select("cell", "side", "vec_id", "copies", "unit"))
    found = materialize(rows.repartition("cell").sortWithinPartitions("cell", "side")
                        .mapInArrow(_compared(cosine), "cell long, vec_id long, n_links long"), f"{folder}/found")

    sure = (rings.select("root", "ring").join(rings.select("root", F.col("ring").alias("ring_2"), "copies"), "root")
            .filter(certain).groupBy("root", "ring").agg(F.sum("copies").alias("sure")))
    own = F.when(2 * F.col("ring") + 2 <= RINGS, F.col("copies")).otherwise(0)
    counts = (members.join(sure, ["root", "ring"], "left")
              .select("vec_id", (F.coalesce("sure", F.lit(0)) - own).alias("n_links"))
              .union(found.select("vec_id", "n_links")).groupBy("vec_id").agg(F.sum("n_links").alias("n_links")))
    bridges = (cells.filter("root <> root_2").join(found.select("cell").distinct(), "cell", "left_semi")
               .select("root", "root_2").distinct())
    joined = connected_components(bridges, f"{folder}/bridges").toDF("root", "over")
    return counts, members.join(joined, "root", "left").select("vec_id", F.coalesce("over", "root").alias("root"))


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``cosine`` (above 0).

    Returns one row per row of ``vec_id`` and ``embedding``: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` that links reach) and ``kept`` (it is that one).  Vectors that
    are null, empty, zero or hold a null or non-finite component link with
    nothing, and neither do vectors of different lengths.  Equal vectors are
    compared once and always link.  No pair below ``cosine`` is linked; a pair
    above it is missed only if neither the vectors nor other members of their
    groups share a filter, which happens to at most about 1 - RECALL of the
    pairs at any size of table.  A group as wide as the limit itself is still
    compared pair by pair, in blocks spread over the cluster.
    """
    folder = run_folder(embeddings.sparkSession, "near_vectors")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    good = rows.filter("usable").select("vec_id", "embedding")
    distinct = materialize(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                           .select("vec_id", "embedding", "copies"), f"{folder}/distinct")
    counts = groups = None
    for length, vectors in distinct.groupBy(F.size("embedding")).count().orderBy("count").collect():
        points = materialize(distinct.filter(F.size("embedding") == length).mapInArrow(
            _decoded(CapCode(length, vectors, cosine)), "vec_id long, copies long, unit array<double>, sketch_1 long, "
            "sketch_2 long, filters array<long>"), f"{folder}/points-{length}")
        linked, grouped = _linked(points, cosine, f"{folder}/{length}")
        counts, groups = (linked, grouped) if counts is None else (counts.union(linked), groups.union(grouped))
    if counts is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    classes = distinct.join(counts, "vec_id").join(groups, "vec_id")
    smallest = classes.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    classes = classes.join(smallest, "root").select(
        "embedding", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = good.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
