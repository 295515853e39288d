"""Toxicity of documents by sparse logistic regression.

Features are a text's distinct words, pairs of neighbouring words and pairs with
one word between them, hashed.  FTRL-proximal learning gives every feature a
learning rate of its own, so that rare telling words learn fast, and its L1 penalty
leaves most weights at exactly zero: what is left is small enough to send to every
task and does not let thousands of harmless words in a long text add up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.ngrams import sampled_texts
from churnlens.llm.words import IS_LETTER, mix, text_chunks, word_hashes
from churnlens.sources.storage import materialize, run_folder

BUCKETS = 1 << 22
# Distinct labelled texts learned from, per class: those with the lowest hashes.
TEXTS_PER_CLASS = 4_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
# One text in so many is not learned from but sets the scale of the scores, which the L1 penalty shrinks.
SCALED_BY = 5
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    """Bias and the weights that are not zero, with their buckets."""
    bias: float
    buckets: np.ndarray
    weights: np.ndarray


def _features(data: np.ndarray, bounds: np.ndarray, powers):
    """Bucket and text number of every word, word pair and pair around one word."""
    words, cuts = word_hashes(data, bounds, powers, IS_LETTER)
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    buckets, owners = [words], [text]
    for gap in (1, 2):
        pairs = mix(words[:-gap] * np.uint64(0x9E3779B97F4A7C15) + words[gap:], gap)
        inside = text[:-gap] == text[gap:]
        buckets.append(pairs[inside])
        owners.append(text[:-gap][inside])
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(owners)


def _hashed(batches):
    """Replace each text by its distinct buckets."""
    for batch in batches:
        rows = []
        for data, bounds, powers in text_chunks(batch.column(1)):
            buckets, owners = _features(data, bounds, powers)
            found = np.unique(owners * BUCKETS + buckets)
            rows += np.split((found % BUCKETS).astype(np.int32), np.searchsorted(found, np.arange(1, len(bounds) - 1) * BUCKETS))
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "buckets"])


def _scale(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and bias that turn sums of weights into probabilities; a faint penalty keeps them finite."""
    x, found = np.stack([sums, np.ones(len(sums))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -35, 35)))
        slope = x.T @ (p - toxic) + 0.01 * (found - [1.0, 0.0])
        found = found - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope), -1, 1)
    return max(float(found[0]), 0.0), float(found[1])


def fit(rows: list[np.ndarray], toxic: np.ndarray, buckets: np.ndarray) -> ToxicityModel:
    """FTRL-proximal learning, one text at a time; the last coordinate is the bias, free of penalties.

    ``rows`` holds the places of each text's buckets among ``buckets``.
    """
    size = len(buckets)
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(11)

    def weights(at):
        found = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        found[np.abs(z[at]) <= L1] = 0
        found[-1] = -z[at[-1]] * ALPHA / (BETA + np.sqrt(n[at[-1]]))
        return found

    for _ in range(EPOCHS):
        for i in order.permutation(np.flatnonzero(np.arange(len(rows)) % SCALED_BY)):
            at = np.append(rows[i], size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(np.arange(size + 1))
    slope, bias = _scale(np.array([w[r].sum() for r in rows[::SCALED_BY]]), toxic[::SCALED_BY])
    some = np.flatnonzero(w[:-1])
    return ToxicityModel(bias, buckets[some], (slope * w[some]).astype(np.float32))


def _learned(batches):
    """The weights of one model for all rows of a task; the bias has bucket -1."""
    rows = [(toxic, row.values.to_numpy()) for batch in batches for toxic, row in zip(batch.column(0).to_pylist(), batch.column(1))]
    # Texts may arrive in any order; the model must not depend on it.
    rows.sort(key=lambda r: (r[1].tobytes(), r[0]))
    found, counts = np.unique(np.concatenate([np.empty(0, np.int32), *(r for _, r in rows)]), return_counts=True)
    # A text moves a weight's sum by at most 1 per epoch, so rarer buckets cannot overcome the L1 penalty.
    common = found[counts * EPOCHS > L1]
    places = np.full(BUCKETS, -1, np.int32)
    places[common] = np.arange(len(common))
    kept = [(place := places[row])[place >= 0] for _, row in rows]
    model = fit(kept, np.array([toxic for toxic, _ in rows], float), common)
    yield pa.record_batch([pa.array(np.append(model.buckets, -1), pa.int32()),
                           pa.array(np.append(model.weights, model.bias), pa.float64())], ["bucket", "weight"])


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the texts of ``documents`` whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    It learns from at most TEXTS_PER_CLASS distinct texts per class, in one task, so
    that only weights reach the driver.  Without rows of both classes the model
    only knows their share.
    """
    sample = materialize(
        sampled_texts(documents, TEXTS_PER_CLASS, 2 * TEXTS_PER_CLASS, "toxic", labels.filter("toxic in (0, 1)"))
        .select(F.col("toxic").cast("int"), "text").mapInArrow(_hashed, "toxic int, buckets array<int>"),
        run_folder(documents.sparkSession, "toxicity"))
    found = dict(map(tuple, sample.coalesce(1).mapInArrow(_learned, "bucket int, weight double").collect()))
    bias = found.pop(-1, 0.0)
    return ToxicityModel(bias, np.array(list(found), np.int32), np.array(list(found.values()), np.float32))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from TOXIC_FROM on.

    Returns ``doc_id``, ``score`` and ``predicted``.  Null and empty texts get the
    score of a text without telling words.  Other columns are never read;
    repeated rows stay repeated.
    """
    def run(batches):
        table = np.zeros(BUCKETS, np.float32)
        table[model.buckets] = model.weights
        for batch in batches:
            sums = [np.empty(0)]
            for data, bounds, powers in text_chunks(batch.column(1)):
                buckets, owners = _features(data, bounds, powers)
                some = np.flatnonzero(table[buckets])
                found = np.unique(owners[some] * BUCKETS + buckets[some])
                sums.append(np.bincount(found // BUCKETS, table[found % BUCKETS], len(bounds) - 1))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.bias, -35, 35)))
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
