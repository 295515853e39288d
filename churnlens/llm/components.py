"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.storage import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Return (node, root) for every node of ``links``, whose first two columns are node ids.

    Two nodes have the same root exactly if a path of links joins them; which
    node of a component becomes the root is not defined.  Rows with a null end
    and self-links are ignored, repeated links count once.

    Every round points each node at the neighbour (or itself) with the lowest
    hash and merges nodes with their targets, so long chains shrink by a
    constant share per round and a hub's links are reduced before the shuffle.  Rounds are written below ``folder``; nothing is collected.
    """
    a, b = links.columns[:2]
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct()
    edges = materialize(edges, f"{folder}/links-0")
    roots, turn = None, 0

    def rank(node: str):
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("to"))

    while not edges.isEmpty():
        turn += 1
        ways = edges.union(edges.select("b", "a"))
        target = materialize(
            ways.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
            .select("node", F.least("best", rank("node"))["to"].alias("to")), f"{folder}/targets-{turn}")
        if roots is None:
            roots = target.select("node", F.col("to").alias("root"))
        else:
            moved = target.withColumnRenamed("node", "root")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = materialize(roots, f"{folder}/roots-{turn}")
        ends = (edges.join(target.toDF("a", "a_to"), "a").join(target.toDF("b", "b_to"), "b")
                .filter("a_to <> b_to")
                .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
        edges = materialize(ends, f"{folder}/links-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
