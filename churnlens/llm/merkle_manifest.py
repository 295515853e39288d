"""A Merkle manifest of a data set, with a witness for every document.

Each source's documents, in order of id, are the leaves of a tree in which every
three neighbours become one node; the sources' roots are the leaves of one more tree.  A
document's witness lists what stands beside its path to the root.  With it,
anybody who holds the root can check one document without the others.

Trees only grow by appending.  A subtree that waits for siblings keeps partial
witnesses of its leaves, which every completed run of siblings extends by one
step.  Leaves are cut into aligned blocks that tasks process side by side; a block's root is
appended to the tree above like any other leaf, and the witness that it
gets there is the rest of its leaves' witnesses.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import join_small
from churnlens.operators.ranking import global_position
from churnlens.sources.storage import materialize, run_folder

WIDTH = 3
# Levels of a block, which so holds up to 2,187 leaves.
HEIGHT = 7
SPAN = WIDTH ** HEIGHT
WITNESS = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def document_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's doc_id, source, lang, n_chars and text, each with its length in bytes.

    A null is a single ``-``.  ``replaced`` gives other values for some of the columns.
    """
    def field(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, ("doc_id", "source", "lang", "n_chars", "text"))), 256)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class GrowingTree:
    """An append-only tree; open subtrees keep the partial witnesses of their leaves."""

    def __init__(self):
        # Per level, the completed subtrees that wait for siblings: (digest, witnesses of their leaves).
        self.open: list[list] = []

    def append(self, digest: str, witness: list | None = None) -> None:
        """Add a leaf.  ``witness`` is extended as its siblings arrive; None if it is not wanted."""
        level = 0
        self._place(level, (digest, [] if witness is None else [witness]))
        while len(self.open[level]) == WIDTH:
            self._complete(level)
            level += 1

    def _place(self, level: int, node: tuple[str, list]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [digest for digest, _ in run]
        for i, (_, leaves) in enumerate(run):
            step = "".join(nodes[:i]), "".join(nodes[i + 1:])
            for witness in leaves:
                witness.append(step)
        self._place(level + 1, (_digest(nodes), [w for _, leaves in run for w in leaves]))

    def root(self, height: int | None = None) -> str:
        """Close all open subtrees, up to ``height`` if more leaves follow elsewhere, and return the root."""
        level = 0
        while level != height and (height is not None or len(self.open[level]) != 1 or any(self.open[level + 1:])):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _grown(table: pa.Table, witnesses: bool):
    """Tree of a block's leaves, its height if it is part of a larger tree, and witnesses by row."""
    order = np.argsort(table["place"].to_numpy(), kind="stable")
    digests, tree, found = table["digest"].to_pylist(), GrowingTree(), [[] if witnesses else None for _ in order]
    for i in order.tolist():
        tree.append(digests[i], found[i])
    return tree, HEIGHT if table["size"][0].as_py() > SPAN else None, found


def _block_root(table: pa.Table) -> pa.Table:
    tree, height, _ = _grown(table, False)
    size = -(-table["size"][0].as_py() // SPAN)
    return pa.table({"tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // SPAN]),
                     "size": pa.array([size], pa.int64()), "digest": [tree.root(height)]})


def _witnessed(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Leaves of one block with their whole witnesses; ``above`` holds that of the block."""
    tree, height, found = _grown(leaves, True)
    tree.root(height)
    rest = [(s["before"], s["after"]) for s in above["witness"][0].as_py()]
    steps = [step for witness in found for step in witness + rest]
    bounds = np.cumsum([0, *(len(w) + len(rest) for w in found)]).astype(np.int32)
    flat = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], fields=list(_STEP))
    leaves = leaves.append_column("witness", pa.ListArray.from_arrays(pa.array(bounds), flat))
    for name in ("subroot", "root"):
        leaves = leaves.append_column(name, pa.array([above[name][0].as_py()] * len(leaves), pa.string()))
    return leaves


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / SPAN).alias("block")


def _climb(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Roots of all trees; ``leaves`` (tree, place, size of the tree, digest) and the block roots above them, by round."""
    rounds, roots = [leaves], None
    while True:
        blocks = materialize(
            rounds[-1].select("tree", "place", "size", "digest").groupBy("tree", _block())
            .applyInArrow(_block_root, "tree long, place long, size long, digest string"), f"{folder}/round-{len(rounds)}")
        done = blocks.filter("size = 1").select("tree", "digest", F.lit(len(rounds)).alias("rounds"))
        roots = done if roots is None else roots.union(done)
        rest = blocks.filter("size > 1")
        if rest.isEmpty():
            return rounds, roots
        rounds.append(rest)


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add whole witnesses to the leaves; ``above`` has each tree's (tree, rounds, witness, subroot, root)."""
    found = None
    for number in range(len(rounds), 0, -1):
        upper = above.filter(F.col("rounds") == number).select(
            "tree", F.lit(0).cast("long").alias("block"), "witness", "subroot", "root")
        if found is not None:
            upper = upper.union(found.select("tree", F.col("place").alias("block"), "witness", "subroot", "root"))
        level = rounds[number - 1]
        kinds = ", ".join(f"`{name}` {kind}" for name, kind in level.dtypes)
        found = level.groupBy("tree", _block()).cogroup(upper.groupBy("tree", "block")).applyInArrow(
            _witnessed, f"{kinds}, witness {WITNESS}, subroot string, root string")
    return found


def manifest(digests: DataFrame) -> DataFrame:
    """Build the manifest of documents given by ``doc_id``, ``source`` and ``digest``.

    Returns all rows and columns, with ``witness`` (per level, the nodes before
    and after the path), ``subroot`` (of the source) and ``root``.  Sources are in the
    order of their UTF-8 bytes, null first, and form a source of their own each;
    null ids come first in a source, and rows that repeat an id are ordered by
    their digests.  A source may be of any size.  Texts are not needed: to add
    documents, append their digests to those of an earlier manifest.  Columns named
    tree, place, size, position, witness, subroot or root are not allowed.
    """
    folder = run_folder(digests.sparkSession, "merkle_manifest")
    stored = materialize(digests, f"{folder}/digests")
    if stored.isEmpty():
        return stored.selectExpr("*", f"cast(null as {WITNESS}) witness", "'' subroot", "'' root")
    placed = global_position(stored, [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("digest")])
    sources = materialize(placed.groupBy(F.col("source").alias("s")).agg(
        F.min("position").alias("tree"), F.count("*").alias("size")), f"{folder}/sources")
    leaves = (join_small(placed, sources, F.expr("source <=> s"))
              .withColumn("place", F.col("position") - F.col("tree")).drop("s", "position"))
    leaves = materialize(leaves, f"{folder}/leaves")
    rounds, subroots = _climb(leaves, f"{folder}/sources-up")

    # The tree over the sources, whose leaves are the subroots in the order of their first documents.
    top = global_position(subroots.select(F.col("tree").alias("start"), "digest", F.col("rounds").alias("height")),
                          [F.asc("start")])
    top = materialize(top.select(F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"),
                                 F.lit(sources.count()).cast("long").alias("size"), "digest", "start", "height"), f"{folder}/top")
    top_rounds, root = _climb(top, f"{folder}/top-up")
    above = _descend(top_rounds, root.select("tree", "rounds", F.expr(f"cast(array() as {WITNESS})").alias("witness"),
                                             F.col("digest").alias("subroot"), F.col("digest").alias("root")))
    above = materialize(above.select(F.col("start").alias("tree"), F.col("height").alias("rounds"), "witness",
                                     F.col("digest").alias("subroot"), "root"), f"{folder}/above")
    return _descend(rounds, above).drop("tree", "place", "size")


def folded(digest: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a document's digest and witness lead to."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(witness: str | Column = "witness") -> Column:
    """SHA-256 of all nodes of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
