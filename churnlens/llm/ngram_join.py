"""Similarity join of documents on word shingles, filtered under several token orders.

A document's set holds the hashes of its distinct five-word shingles.  If two
sets overlap enough, then under *every* global order of shingles their
prefixes (a set's first ``n - ceil(t n) + 1`` shingles) share an entry.  Each
further order therefore only removes candidates, never a real link:

1. one pass hashes all texts, gives equal sets one id and counts shingles that
   recur among neighbouring documents; the most frequent ones go last in every
   order, so that widely shared passages rarely enter a prefix;
2. the first order runs over all documents, with prefixes so long that linked
   sets share over a tenth of their shingles there, and keeps the sets that do;
3. the other orders run over those sets only; a pair stays a candidate if it
   meets under all of them, and is then verified on the whole sets.

Groups of near copies are not expanded into pairs.  Every posting is first
compared with its most central set only; sets that this already connects need
no further comparison.  What is left, pairs whose sets are still in different
components, is then compared as well, so no link between components is lost.
There, a pair starts only from a set that could share enough of its shingles:
pages that merely have a template in common never start one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.worker import slices
from churnlens.llm.words import mix, shingle_sets
from churnlens.sources.storage import materialize, run_folder

# About how many of the most frequent shingles are shipped to every task (9 bytes each).
FREQUENT_SHINGLES = 1 << 18
# Shingles looked at together when counting recurring ones.
COUNTED_TOGETHER = 2_000_000
ORDERS = (1, 2, 3)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profiles(batches):
    """Per document: size and id of its shingle set, and now and then the shingles that recurred."""
    def recurring(sets):
        found, n = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        more = n > 1
        return [{"shingle": int(s), "sets": int(c)} for s, c in zip(found[more].view(np.int64), n[more])]

    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int64())]))
    pending, held = {}, 0
    for batch in batches:
        sizes, ids, recurred = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            ids.append(_set_id(shingles))
            if len(shingles) and ids[-1] not in pending:
                pending[ids[-1]] = shingles
                held += len(shingles)
            recurred.append(None)
            if held > COUNTED_TOGETHER:
                recurred[-1] = recurring(pending)
                pending, held = {}, 0
        if pending:
            recurred[-1] = recurring(pending)
            pending, held = {}, 0
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                               pa.array(recurred, kind)], ["doc_id", "n_shingles", "set_id", "recurred"])


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order and the frequency class of each.

    How many shingles have a count near each power of two tells where to cut, so
    that nothing is sorted and no task gathers more than is kept.  Of the last
    level, as large a share is kept as there is room for.
    """
    level, place = F.floor(8 * F.log2("sets")), F.pmod(F.xxhash64("shingle"), F.lit(1 << 20))
    room, wanted = FREQUENT_SHINGLES, F.lit(True)
    for value, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        if n > room:
            wanted = (level > value) | ((level == value) & (place < (room << 20) // n))
            break
        room -= n
    top = counts.filter(wanted).toPandas()
    known = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], np.log2(top["sets"].to_numpy(np.float64)).astype(np.uint8)[order]


def _classes(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Frequency class of each shingle; 0 for all that are not among the frequent ones."""
    known, classes = frequent
    if not len(known):
        return np.zeros(len(shingles), np.uint8)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, classes[at], 0).astype(np.uint8)


def _first(shingles, classes, order: int, percent: int, extra: int = 0) -> np.ndarray:
    """Positions of the set's prefix: rare classes first, then by the order's own hash."""
    n = len(shingles)
    return np.lexsort((mix(shingles, order), classes))[:n - (percent * n + 99) // 100 + 1 + extra]


def _first_order(frequent, percent):
    """Prefix entries of every distinct set under the first order.

    Prefixes are longer by a tenth of the set, so that linked sets must share
    more than a tenth.  Frequent shingles become one row without a shingle that
    says how many there are: others certainly hold them too.
    """
    def run(batches):
        seen = set()
        for batch in batches:
            parts, keys, sizes = [np.empty(0, np.uint64)], [], []
            common, times = [], []
            for shingles in shingle_sets(batch.column(0)):
                key = _set_id(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                classes = _classes(shingles, frequent)
                at = _first(shingles, classes, ORDERS[0], percent, len(shingles) // 10)
                rare = at[classes[at] == 0]
                parts.append(shingles[rare])
                keys.append(key)
                sizes.append(len(rare))
                if len(rare) < len(at):
                    common.append(key)
                    times.append(len(at) - len(rare))
            rows, n = np.concatenate(parts).view(np.int64), len(common)
            ids = np.append(np.repeat(np.array(keys, np.int64), np.array(sizes, np.int64)), np.array(common, np.int64))
            yield pa.record_batch([
                pa.array(np.append(rows, np.zeros(n, np.int64)), mask=np.arange(len(ids)) >= len(rows)),
                pa.array(ids), pa.array(np.append(np.ones(len(rows), np.int64), np.array(times, np.int64)))],
                ["shingle", "set_id", "times"])
    return run


def _whole_sets(batches):
    for batch in batches:
        sets = list(shingle_sets(batch.column(1)))
        bounds = np.cumsum([0, *map(len, sets)])
        for a, b in slices(np.diff(bounds).tolist(), COUNTED_TOGETHER):
            values = np.concatenate(sets[a:b]).view(np.int64)
            yield pa.record_batch([batch.column(0)[a:b], pa.ListArray.from_arrays(
                pa.array(bounds[a:b + 1] - bounds[a], pa.int32()), pa.array(values))], ["set_id", "shingles"])


def _all_orders(frequent, percent):
    """Prefix entries of every set under all orders, with what bounds the overlap behind them."""
    names = ["shingle", "set_id", "size", "rare", "below", "orders", "frequent"]

    def run(batches):
        for batch in batches:
            rows = [[] for _ in names]
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = values.values.to_numpy().view(np.uint64)
                classes = _classes(shingles, frequent)
                orders = np.zeros(len(shingles), np.int32)
                for bit, order in enumerate(ORDERS):
                    orders[_first(shingles, classes, order, percent)] |= 1 << bit
                at = np.flatnonzero(orders)
                below = np.searchsorted(np.sort(classes), classes[at])
                rare = int((classes == 0).sum())
                for column, value in zip(rows, (shingles[at].view(np.int64), np.full(len(at), key),
                                                np.full(len(at), len(shingles)), np.full(len(at), rare),
                                                below, orders[at], classes[at] > 0)):
                    column.append(value)
            if rows[0]:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in rows], names)
    return run


def _needed(a: str, b: str, percent: int):
    """Least number of shared shingles of two linked sets of the given sizes."""
    return F.ceil(F.lit(percent) * (F.col(a) + F.col(b)) / F.lit(100 + percent))


def _meeting(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that meet under every order at entries which leave room for enough overlap."""
    room = F.least(F.col("size") - F.col("below"), F.col("size_2") - F.col("below_2"))
    return (pairs.filter((F.col("set_id") != F.col("set_id_2")) & (room >= _needed("size", "size_2", percent)))
            .groupBy(F.least("set_id", "set_id_2").alias("a"), F.greatest("set_id", "set_id_2").alias("b"))
            .agg(F.bit_or(F.col("orders").bitwiseAND(F.col("orders_2"))).alias("orders"))
            .filter(F.col("orders") == (1 << len(ORDERS)) - 1).select("a", "b"))


def _apart(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries of one posting whose sets are in different groups.

    The smaller of two linked sets shares at least ``needed(size, size)`` shingles,
    so its entry leaves room for as many; only such entries start a pair.  Two
    sets of a posting's largest group are never paired.
    """
    sizes = placed.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"),
                                            F.count("*").alias("groups")).filter("groups > 1").drop("groups"))
    torn = placed.join(largest, "shingle").withColumn("inside", F.col("root") == F.col("largest")).drop("largest")
    starts = torn.filter(F.col("size") - F.col("below") >= _needed("size", "size", percent))
    others = torn.select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("set_id", "size", "below", "orders", "root", "inside")])
    pairs = [starts.filter("not inside").join(others, "shingle"),
             starts.filter("inside").join(others.filter("not inside_2"), "shingle")]
    return pairs[0].union(pairs[1]).filter("size <= size_2 and root <> root_2")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    both = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", (F.size("left") + F.size("right")).alias("sizes"),
                    F.size(F.array_intersect("left", "right")).alias("shared")))
    return both.filter(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def similar_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest ``doc_id`` that a chain of links
    reaches.  Null, empty and blank texts have an empty set and link with
    nothing, not even with each other.  Equal sets always link.  Sets are told
    apart by 64-bit hashes.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ngram_join")
    texts = documents.select("doc_id", "text")
    profiles = materialize(texts.mapInArrow(
        _profiles, "doc_id long, n_shingles long, set_id long, recurred array<struct<shingle:long,sets:long>>"),
        f"{folder}/profiles")
    frequent = _most_frequent(materialize(
        profiles.select(F.inline("recurred")).groupBy("shingle").agg(F.sum("sets").alias("sets")), f"{folder}/recurring"))

    sharing = Window.partitionBy("shingle").orderBy("set_id")
    entries = texts.select("text").mapInArrow(_first_order(frequent, percent), "shingle long, set_id long, times long")
    rare = (entries.filter("shingle is not null")
            .withColumns({"before": F.lag("set_id").over(sharing), "after": F.lead("set_id").over(sharing)})
            .filter("before is not null or after is not null"))
    met = materialize(entries.filter("shingle is null").select("set_id", "times")
                      .union(rare.select("set_id", "times")).groupBy("set_id").agg(F.sum("times").alias("times")),
                      f"{folder}/met")
    owners = (profiles.filter("n_shingles > 0").groupBy("set_id")
              .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))
    # The smallest set that can link with one of size n has t n shingles.
    shared = 1 + F.floor(F.ceil(F.col("size") * percent / 100) / 10)
    alive = met.join(owners, "set_id").filter(F.col("times") >= shared)
    sets = materialize(texts.join(alive.select("doc_id", "set_id"), "doc_id").select("set_id", "text")
                       .mapInArrow(_whole_sets, "set_id long, shingles array<long>"), f"{folder}/sets")

    posted = sets.mapInArrow(_all_orders(frequent, percent), "shingle long, set_id long, size long, rare long, "
                             "below long, orders int, frequent boolean")
    centre = F.struct("rare", "set_id", "size", "below", "orders")
    ranked = Window.partitionBy("shingle").orderBy("rare", "set_id")
    few = (posted.filter("not frequent")
           .withColumns({"centre": F.first(centre).over(ranked), "after": F.lead("set_id").over(ranked)})
           .filter("after is not null or centre.set_id <> set_id").drop("after"))
    many = posted.filter("frequent")
    # At most FREQUENT_SHINGLES rows.
    centres = F.broadcast(many.groupBy("shingle").agg(F.min(centre).alias("centre")))
    postings = materialize(few.unionByName(many.join(centres, "shingle")), f"{folder}/postings")

    stars = _meeting(postings.select("*", *[F.col(f"centre.{c}").alias(f"{c}_2")
                                            for c in ("set_id", "size", "below", "orders")]), percent)
    links = materialize(_verified(stars, sets, percent), f"{folder}/links")
    groups = connected_components(links, f"{folder}/groups")

    placed = (postings.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")).drop("centre"))
    more = materialize(_verified(_meeting(_apart(placed, percent), percent), sets, percent), f"{folder}/more_links")
    if not more.isEmpty():
        groups = connected_components(links.union(more), f"{folder}/all_groups")

    roots = owners.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = roots.join(smallest, "root").select("set_id", "component_id")
    empty = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return (profiles.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(empty, "component_id").alias("component_id")))


def representatives(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest ``doc_id``; columns stay.

    Rows that repeat the kept id all stay, and so do documents without an id unless
    all of them resemble one with an id.
    """
    kept = similar_documents(documents, percent).filter("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, F.expr("doc_id <=> _kept"), "left_semi")
