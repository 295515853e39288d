"""Drawing documents that resemble a target collection.

Words are hashed into buckets.  A bucket's gain is the log ratio of its shares
in the target and in the corpus, and a document's weight the mean gain of its
words.  A reproducible Gumbel number is added to each weight, so that the highest
scores are a sample drawn without replacement in proportion to the weights'
exponentials.

The lowest score drawn is found by counting: every job over the stored scores
counts the documents at or above several thresholds between the bounds known so
far.  Documents tied at that score are told apart by id in the same way.  Only the drawn
rows are then sorted, across the cluster, for their ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import IS_LETTER, text_chunks, word_places
from churnlens.operators.ranking import global_position
from churnlens.sources.storage import materialize, run_folder

BUCKETS = 10_000
# Longer words are hashed one by one.
LONG_WORD = 48
# Thresholds that one job tries.
THRESHOLDS = 15


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket (crc32 of the lower-case word) of all words of texts laid end to end, and each text's offset."""
    begin, end = word_places(data, bounds, IS_LETTER)
    data, sizes = _LOWER[data], end - begin
    crc = np.full(len(begin), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1), kind="stable")
    longer = np.searchsorted(-sizes[order], -np.arange(LONG_WORD + 1), "left")
    starts, found = begin[order], crc
    for i in range(LONG_WORD):
        # Words are in order of falling length, so those with another byte come first.
        n = longer[i]
        if not n:
            break
        part = found[:n]
        found[:n] = _CRC[(part ^ data[starts[:n] + i]) & 255] ^ part >> np.uint32(8)
    crc = np.empty_like(found)
    crc[order] = ~found
    for i in np.flatnonzero(sizes > LONG_WORD):
        crc[i] = zlib.crc32(data[begin[i]:end[i]])
    return (crc % BUCKETS).astype(np.int64), np.searchsorted(begin, bounds)


def _counted(batches):
    """Words per bucket of all texts of a task."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for data, bounds, _ in text_chunks(batch.column(0)):
            total += np.bincount(word_buckets(data, bounds)[0], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Words per bucket over all rows of ``text``; BUCKETS numbers reach the driver."""
    rows = texts.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((float(b + 1) * s) / (float(a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _gumbel(seed: int, doc_id) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _cut(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least integer ``c`` with at most ``wanted`` rows whose value is above it, found by counting jobs."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    # Invariant: at most ``wanted`` rows are above ``high``; more are above ``low - 1``.
    low -= 1
    while high - low > 1:
        tried = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)} - {low, high})
        above = rows.agg(*[F.count(F.when(value > t, 1)) for t in tried]).first()
        for t, n in zip(tried, above):
            if n <= wanted:
                high = min(high, t)
            else:
                low = max(low, t)
    return high


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Returns every row's ``doc_id``, ``n_features`` (words),
    ``weight``, ``score`` and ``rank``: 1, 2, 3... from the highest score down, equal
    scores by smaller ``doc_id``, null for rows not drawn.  Null and empty texts have no
    words and weight 0.  Rows that repeat an id are drawn one by one; a null id
    counts as an empty one and comes last among equal scores.
    """
    folder = run_folder(documents.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    def run(batches):
        for batch in batches:
            sizes, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for data, bounds, _ in text_chunks(batch.column(1)):
                buckets, cuts = word_buckets(data, bounds)
                sums, n = np.append(0, np.cumsum(gains[buckets])), np.diff(cuts)
                sizes.append(n)
                weights.append((sums[cuts[1:]] - sums[cuts[:-1]]) // np.maximum(n, 1))
            weight = np.concatenate(weights)
            luck = np.array([_gumbel(seed, d) for d in batch.column(0).to_pylist()], np.int64)
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(sizes)), pa.array(weight), pa.array(weight + luck)],
                                  ["doc_id", "n_features", "weight", "score"])

    scored = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_features long, weight long, score long"), f"{folder}/scored")
    fit = F.col("n_features") >= least_words
    wanted = scored.filter(fit).count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)
    cut = _cut(scored.filter(fit), F.col("score"), wanted)
    tied = scored.filter(fit & (F.col("score") == cut) & F.col("doc_id").isNotNull())
    left = wanted - scored.filter(fit & (F.col("score") > cut)).count()
    # Among equal scores the smallest ids go first; negated, they are the highest.
    last = -_cut(tied, -F.col("doc_id"), left) if 0 < left < tied.count() else None
    reached = F.lit(left > 0) & (F.lit(True) if last is None else F.coalesce(F.col("doc_id") <= last, F.lit(False)))
    drawn = fit & ((F.col("score") > cut) | ((F.col("score") == cut) & reached))
    ranked = global_position(scored.filter(drawn), [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"),
                                                    F.asc("n_features")], "rank")
    # The last id itself, and rows that repeat it, may exceed the wanted number.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*scored.columns, "rank").union(scored.filter(~drawn).select("*", unranked))
