"""A text quality classifier learned without labels.

Several simple labellers vote good, bad or nothing on each document.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeller is and how probable a good document is given its votes.
Every kind of junk should alarm two labellers or more: what one alone rejects
while all others approve of it counts as that labeller's error.
These probabilities train a linear scorer on hashed character n-grams, which
then also judges documents on which no labeller votes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.ngrams import BUCKETS, packed, presence, sampled_texts, unpacked
from churnlens.llm.quality_rules import WORD

# (bad if, good if) over cheap counts of a text; neither means no vote.
LABELLERS = {
    "symbols": ("100 * symbols > 25 * words", "100 * symbols <= 2 * words"),
    "runs": ("100 * runs > 25 * words", "100 * runs <= 2 * words"),
    "plain": ("100 * plain < 80 * words", "100 * plain > 93 * words"),
    "capitals": ("100 * capitals > 40 * chars", "100 * capitals < 10 * chars"),
    "repeats": ("100 * repeats > 25 * words", "100 * repeats < 5 * words"),
    "echoes": ("100 * echoes > 25 * words", "100 * echoes < 10 * words"),
    "length": ("words < 5", "false"),
}
COUNTS = {
    "words": WORD, "symbols": "[#*$%&|<>]", "runs": "[!#*$%&|]{2,}", "capitals": "[A-Z]",
    "repeats": r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]+)(?=[\x20\x09-\x0D]\1(?![^\x20\x09-\x0D]))",
    "echoes": r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]+)(?=[\x20\x09-\x0D][^\x20\x09-\x0D]+[\x20\x09-\x0D]\1(?![^\x20\x09-\x0D]))",
    "plain": r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])",
}
# Documents that the scorer learns from; 4 KB each on the driver.
TRAINING_TEXTS = 4_000
EPOCHS, RATE, DECAY = 8, 0.5, 1e-4


def votes(documents: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``, add ``votes``: one of -1, 0, 1 per labeller."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "text", F.char_length(text).alias("chars"),
                            *[F.regexp_count(text, F.lit(p)).alias(name) for name, p in COUNTS.items()])
    each = [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for bad, good in LABELLERS.values()]
    return rows.select("doc_id", "text", F.array(*each).alias("votes"))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100):
    """Probability of a good document per vote pattern, and each labeller's vote shares by class.

    ``patterns`` holds distinct vote rows, ``counts`` how many documents cast them.
    The estimate starts from the belief that a single bad vote makes a document bad.
    """
    good = np.where((patterns < 0).any(1), 0.05, 0.95)
    seen = patterns[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        shares = (np.einsum("cp,plv->clv", weight, seen) + 1) / (weight.sum(1)[:, None, None] + 3)
        logs = np.log(prior)[:, None] + np.einsum("clv,plv->cp", np.log(shares), seen)
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good, shares


def _fit(flags: list[bytes], wanted: np.ndarray) -> np.ndarray:
    """Weights (last: bias) of a logistic scorer over presence rows of unit length."""
    weights, order = np.zeros(BUCKETS + 1, np.float32), np.random.default_rng(3)
    balance = np.where(wanted > 0.5, 0.5 / max(wanted.mean(), 0.02), 0.5 / max(1 - wanted.mean(), 0.02))
    for epoch in range(EPOCHS):
        for at in np.array_split(order.permutation(len(flags)), max(1, len(flags) // 32)):
            x = _unit(unpacked([flags[i] for i in at]))
            error = (1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) - wanted[at]) * balance[at]
            step = RATE * 32 / (1 + epoch) / len(at)
            weights[:-1] -= step * (error @ x + DECAY * weights[:-1])
            weights[-1] -= step * error.sum() / 32
    return weights


def _unit(flags: np.ndarray) -> np.ndarray:
    x = flags.astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(1), 1))[:, None]


def score_quality(documents: DataFrame) -> DataFrame:
    """Score every whole text from 0 (junk) to 1 (good prose).

    Returns ``doc_id``, ``quality``, ``vote_quality`` (from the labellers
    alone) and ``kept`` (good is likelier by the odds of both taken together: a
    short text gives the scorer little to go by).  Null and empty texts score 0
    and are not kept.  Vote patterns are counted over all documents; the
    scorer learns from the TRAINING_TEXTS distinct texts with the lowest hashes.
    """
    voted = votes(documents)
    # At most three to the number of labellers.
    counts = voted.groupBy("votes").count().orderBy("votes").toPandas()
    if counts.empty:
        return voted.select("doc_id", F.lit(0.0).alias("quality"), F.lit(0.0).alias("vote_quality"),
                            F.lit(False).alias("kept"))
    patterns = np.array(counts["votes"].tolist())
    good, _ = estimate_accuracies(patterns, counts["count"].to_numpy(float))
    known = {tuple(p): float(g) for p, g in zip(patterns.tolist(), good)}
    chosen = sampled_texts(documents, TRAINING_TEXTS, TRAINING_TEXTS).select(F.lit(0).alias("doc_id"), "text")
    sample = (votes(chosen).select("votes", "text").mapInArrow(packed, "votes array<int>, flags binary").toPandas())
    weights = _fit(sample["flags"].tolist(), np.array([known[tuple(v)] for v in sample["votes"]])) if len(sample) else \
        np.zeros(BUCKETS + 1, np.float32)

    def run(batches):
        for batch in batches:
            scores = np.concatenate([np.empty(0)] + [
                np.where(f.any(1), 1 / (1 + np.exp(-(_unit(f) @ weights[:-1] + weights[-1]))), 0)
                for f in presence(batch.column(2))])
            voted = np.array([known.get(tuple(v), 0.5) for v in batch.column(1).to_pylist()], float)
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(voted),
                                   pa.array(scores * voted >= (1 - scores) * (1 - voted))], ["doc_id", "quality", "vote_quality", "kept"])

    return voted.select("doc_id", "votes", "text").mapInArrow(
        run, "doc_id long, quality double, vote_quality double, kept boolean")
