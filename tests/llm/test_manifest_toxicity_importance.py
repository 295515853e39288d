"""Dataset manifest, toxicity and importance resampling against plain Python versions.

All texts, insults included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import importance, merkle_manifest, toxicity


def _h(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes: list[str]):
    """Root of a list of nodes, and the nodes beside each one's path."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for k in range(len(run)):
                for leaf in members[i + k]:
                    paths[leaf] += run[:k] + run[k + 1:]
        members = [sum(members[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [_h(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 7])
def test_manifest_matches_plain_trees(spark, monkeypatch, height):
    """One source of every small size, one without a name; blocks of three leaves need several rounds."""
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    monkeypatch.setattr(merkle_manifest, "SPAN", 3 ** height)
    rows, number = [], 0
    for size, source in enumerate([None, "", "b", "é", "a", "Z", "zz", "c", "d", "e"], 1):
        for _ in range(size if size < 10 else 40):
            number += 7
            rows.append((number % 1009, source, None if number % 5 == 0 else "en", 3, f"text\n{number}" if number % 4 else None, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, block string")
    got = (merkle_manifest.manifest(docs.select("doc_id", "source", "block", merkle_manifest.document_digest().alias("digest")))
           .withColumn("back", merkle_manifest.folded("digest"))
           .withColumn("forged", merkle_manifest.folded(F.sha2(F.lit("other"), 256)))
           .withColumn("beside", merkle_manifest.siblings_digest()).collect())
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        digest = _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])
        groups.setdefault(r[1], []).append((r[0], digest))
    trees = {source: _plain_tree([d for _, d in leaves]) for source, leaves in groups.items()}
    root, tops = _plain_tree([subroot for subroot, _ in trees.values()])
    wanted = {(source, doc_id): (digest, subroot, root, _h(path + top))
              for (source, (subroot, paths)), top in zip(trees.items(), tops)
              for (doc_id, digest), path in zip(groups[source], paths)}
    assert {(r["source"], r["doc_id"]): (r["digest"], r["subroot"], r["root"], r["beside"]) for r in got} == wanted
    assert all(r["back"] == root != r["forged"] and r["block"] == "x" for r in got)


def test_manifest_of_odd_rows(spark):
    rows = [(None, "a", "1"), (None, "a", "1"), (5, "a", "3"), (5, "a", "2"), (1, None, "4")]
    got = merkle_manifest.manifest(spark.createDataFrame(rows, "doc_id long, source string, digest string"))
    first = _h([_h("112"), _h("3")])
    assert {r["root"] for r in got.collect()} == {_h(["4", first])} and got.count() == 5
    assert merkle_manifest.manifest(got.select("doc_id", "source", "digest").limit(0)).count() == 0


def test_toxic_words_are_learned(spark):
    """Insults stand anywhere in long texts; one word is harmless alone and telling in a pair."""
    rng, rows = random.Random(8), []
    for i in range(900):
        words = [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnrst") for _ in range(rng.randint(5, 300))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(["Grobbel,", "snurk!", "you fool"]))
        elif i % 4 == 1:
            words.insert(rng.randint(0, len(words)), "fool")
        rows.append((i, " ".join(words), int(toxic), i))
    odd = [(1000, None, None, 0), (1001, "", 1, 0), (1002, " \n", None, 0), (1003, "na " * 200_000, None, 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, score long")
    model = toxicity.learn_toxicity(docs, docs.filter("doc_id % 3 <> 1"))
    assert len(model.weights) < 500
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [(got[i]["predicted"], y) for i, _, y, _ in rows if i % 3 == 1]
    assert np.mean([p == y for p, y in held_out]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got.values())
    assert got[1000]["score"] == got[1001]["score"] == got[1002]["score"] < 0.5
    untaught = toxicity.learn_toxicity(docs, docs.limit(0))
    assert toxicity.score_toxicity(docs, untaught).filter("score between 0 and 1").count() == len(got)


def _plain_sample(rows, target, percent):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]

    found = [(i, buckets(text)) for i, text in rows]
    s, t = Counter(b for _, bs in found for b in bs), Counter(b for text in target for b in buckets(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scored = []
    for i, bs in found:
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in scored}


@pytest.mark.parametrize("percent", [0, 10, 37, 100])
def test_resampling_matches_plain_python(spark, percent):
    rng = random.Random(percent)
    rows = [(i, " ".join(rng.choices(["Haus", "cat", "dog-eared", "été", "x" * 60, "日本"], k=rng.randint(0, 60)))) for i in range(700)]
    rows += [(-5, None), (-6, ""), (9_999, "Y" * 100_000)]
    target = ["cat dog", "été cat", None]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert {tuple(r) for r in got.collect()} == _plain_sample(rows, target, percent)


def test_tied_scores_are_drawn_by_id(spark, monkeypatch):
    """Every document gets the same luck and words, some rows repeat an id or have none."""
    monkeypatch.setattr(importance, "_gumbel", lambda seed, doc_id: 0)
    ids = [*range(100), 7, 7, 9, None]
    docs = spark.createDataFrame([(i, "w " * 30) for i in ids], "doc_id long, text string")
    for percent in (9, 10, 99, 100):
        got = [r for r in importance.resample(docs, docs, percent).collect() if r["rank"]]
        n = percent * len(ids) // 100
        assert sorted(r["rank"] for r in got) == list(range(1, n + 1))
        assert [r["doc_id"] for r in sorted(got, key=lambda r: r["rank"])] == [*sorted(i for i in ids if i is not None), None][:n]
    assert importance.resample(docs.limit(0), docs).count() == 0
