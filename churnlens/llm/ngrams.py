"""Presence of hashed character n-grams, one row of flags per text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.words import text_chunks

# Flags per text; n-grams of all lengths are hashed into them.
BUCKETS = 1 << 15
LENGTHS = (1, 2, 3, 4)
# Flags outweigh the bytes of a short text; this bounds the texts whose flags are held at once to 512.
LEAST_BYTES = 1 << 10

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def presence(texts: pa.Array):
    """Yield matrices (texts x BUCKETS, uint8) that say which n-grams of UTF-8 bytes each text holds.

    A-Z count as a-z; n-grams do not reach from one text into the next.  A null
    or empty text has no flag set.
    """
    for data, bounds, _ in text_chunks(texts, LEAST_BYTES):
        flags = np.zeros((len(bounds) - 1, BUCKETS), np.uint8)
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(sizes), dtype=np.int64) * BUCKETS, sizes)
        left = np.repeat(bounds[1:], sizes) - np.arange(len(data))
        data = _LOWER[data]
        code = np.zeros(len(data), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            code = code[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(1)
            if n in LENGTHS:
                mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
                inside = left[:len(code)] >= n
                flags.reshape(-1)[(row[:len(code)] + mixed)[inside]] = 1
        yield flags


def sampled_texts(documents: DataFrame, each: int, most: int, group: str | None = None,
                  labels: DataFrame | None = None) -> DataFrame:
    """Distinct texts with the lowest hashes: ``each`` per value of ``group``, ``most`` in all.

    Returns the group (if one is named) and ``text``; null and empty texts and
    null groups are left out.  ``group`` is a column of ``documents``, or of ``labels``,
    which joins by ``doc_id``.  The cut is found on hashes alone, so only chosen
    texts, at most ``most``, are moved.  The same rows always give the same sample.
    """
    kind = (F.col(group) if group else F.lit(0)).alias("kind")
    filled = documents.filter("length(text) > 0")
    hash_of = F.xxhash64("text").alias("hash")
    if labels is None:
        texts, keys = filled.select(kind, hash_of, "text"), ["kind", "hash"]
        hashes = texts.select(*keys)
    else:
        texts, keys = filled.select(hash_of, "text"), ["hash"]
        hashes = filled.select("doc_id", hash_of).join(labels.select("doc_id", kind), "doc_id").select("kind", "hash")
    place = F.row_number().over(Window.partitionBy("kind").orderBy("hash"))
    chosen = (hashes.filter("kind is not null").distinct().withColumn("place", place).filter(F.col("place") <= each)
              .orderBy("place", "kind").limit(most).drop("place"))
    found = (texts.join(F.broadcast(chosen), keys).groupBy("kind", "hash")
             .agg(F.first("text").alias("text")).orderBy("hash", "kind"))
    return found.select(F.col("kind").alias(group), "text") if group else found.select("text")


def packed(batches):
    """Turn the last column, a text, into its packed presence flags; for samples that go to the driver."""
    for batch in batches:
        rows = [row.tobytes() for flags in presence(batch.column(batch.num_columns - 1))
                for row in np.packbits(flags, axis=1)]
        yield pa.record_batch([*batch.columns[:-1], pa.array(rows, pa.binary())], [*batch.schema.names[:-1], "flags"])


def unpacked(rows) -> np.ndarray:
    """The presence matrix of packed rows."""
    return np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), BUCKETS // 8), axis=1)
