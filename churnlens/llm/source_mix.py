"""Mixing sources to target weights by Pareto order sampling.

A document expects ``copies`` of itself in the mix, more for longer documents.
Its whole copies are certain; the remaining fraction is an inclusion
probability p.  Documents are ranked by ``u / (1 - u) / (p / (1 - p))`` with a
random but reproducible u, and taken in that order until the words that their
source still lacks are filled.  This draws a sample of fixed size whose
inclusion probabilities stay close to the wanted, unequal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.quality_rules import WORD
from churnlens.operators.joins import join_small
from churnlens.sources.storage import materialize, run_folder

WEIGHTS = (3, 1, 2)
# No document is taken more often, and so no source beyond this multiple of its size.
MOST_COPIES = 2
# Steps of the ranking variable for which sums are kept per source.
STEPS = 1 << 14


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = 1.5) -> DataFrame:
    """Add ``target`` to (source, source_size): its part of ``share`` times all words.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at MOST_COPIES times its source's size and the excess goes to the
    others by weight: all targets are ``min(cap, level * weight)`` with one
    common level, found by taking sources in the order in which they fill up.
    The tables have one row per source, so plain windows serve.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    table = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
             .withColumn("cap", F.col("source_size") * MOST_COPIES))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * share
    # The level if all sources before this one are full; the true one is the highest that does not fill it.
    levels = table.withColumn("level", (wanted - F.coalesce(full, F.lit(0))) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
        .alias("target"))


def _uniform(seed: int) -> Column:
    """A reproducible number between 0 and 1, both excluded, for each document id."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / float(1 << 52)


def mixed_documents(documents: DataFrame, weights=WEIGHTS, share: float = 1.5, seed: int = 1) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``copies`` and ``taken`` = copies * size.  Null and blank
    texts have size 0 and are not taken; documents with null source form a
    source of their own.  The same ids and texts give the same mix.  Each
    source's taken words miss its target by less than one document.
    """
    folder = run_folder(documents.sparkSession, "source_mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(documents.select("doc_id", "source", size.alias("size")), f"{folder}/sizes")

    # Length classes by powers of two; expected copies are proportional to 4 + class, at most MOST_COPIES.
    pull = F.when(F.col("size") > 0, 4 + F.floor(F.log2("size"))).otherwise(0)
    sized = sized.withColumn("pull", pull)
    classes = sized.groupBy("source", "pull").agg(F.sum("size").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    down = Window.partitionBy("source").orderBy(F.desc("pull"))
    over = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * MOST_COPIES
    rest = F.sum(F.col("words") * F.col("pull")).over(down.rowsBetween(0, Window.unboundedFollowing))
    rates = (classes.join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s"))
             .withColumn("rate", (F.col("target") - over) / F.nullif(rest, F.lit(0)))
             .filter(F.col("rate") * F.col("pull") <= MOST_COPIES + 1e-9)
             .groupBy("s").agg(F.max_by("rate", "pull").alias("rate"), F.first("source_size").alias("source_size"),
                               F.first("target").alias("target")))
    sources = materialize(targets.withColumnRenamed("source", "s").join(
        rates.select(F.col("s").alias("r"), "rate"), F.expr("s <=> r"), "left").drop("r"), f"{folder}/sources")

    expected = F.least(F.lit(float(MOST_COPIES)), F.coalesce(F.col("rate") * F.col("pull"), F.lit(float(MOST_COPIES))))
    u = _uniform(seed)
    p = F.col("expected") - F.col("whole")
    odds = u / (1 - u) * (1 - p) / p
    ranked = (join_small(sized, sources, F.expr("source <=> s"))
              .withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(0.0))
              .withColumn("whole", F.floor("expected"))
              .withColumn("order", F.when(p > 0, odds / (1 + odds)))
              .withColumn("step", F.floor(F.col("order") * STEPS)))
    # Words per source and step, then the step in which the target is reached.
    steps = ranked.groupBy("s", "target", "step").agg(
        F.sum(F.col("whole") * F.col("size")).alias("sure"),
        F.sum(F.when(F.col("step").isNotNull(), F.col("size")).otherwise(0)).alias("words"))
    by_source = Window.partitionBy("s")
    before = F.coalesce(F.sum("words").over(by_source.orderBy(F.col("step").asc_nulls_first())
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = materialize(
        steps.withColumn("lacking", F.col("target") - F.sum("sure").over(by_source)).withColumn("before", before)
        .filter((F.col("before") <= F.col("lacking")) & (F.col("before") + F.col("words") > F.col("lacking")))
        .groupBy("s").agg(F.min("step").alias("cut"), F.min_by(F.col("lacking") - F.col("before"), "step").alias("left")),
        f"{folder}/cuts")
    joined = join_small(ranked, cuts.withColumnRenamed("s", "c"), F.expr("source <=> c"), "left")
    # Only documents of the cut step are put in order one by one.
    edge = joined.filter("step = cut")
    running = F.sum("size").over(Window.partitionBy("c").orderBy("order", "doc_id"))
    edge = edge.withColumn("more", (running - F.col("size") / 2 <= F.col("left")).cast("int"))
    clear = joined.filter("step is null or cut is null or step <> cut").withColumn(
        "more", F.coalesce((F.col("step") < F.coalesce("cut", F.lit(STEPS + 1))).cast("int"), F.lit(0)))
    copies = (F.col("whole") + F.col("more")).cast("long")
    return clear.unionByName(edge).select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                                          (copies * F.col("size")).alias("taken"))


def repeated_documents(documents: DataFrame, weights=WEIGHTS, share: float = 1.5, seed: int = 1) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged.

    Rows that share an id, or have none, are taken equally often.
    """
    copies = mixed_documents(documents, weights, share, seed).filter("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    rows = documents.join(copies, F.expr("doc_id <=> _id"))
    return (rows.select(*[documents[c] for c in documents.columns],
                        F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy"))
