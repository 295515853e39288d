"""Vector groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.llm import embedding_neighbours


def _all_pairs(vectors: np.ndarray, cosine: float = 0.9):
    """Number of links and smallest reachable id of each vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= cosine
    root, before = np.arange(len(unit)), None
    while before is None or (before != root).any():
        before, root = root, np.where(close, root, len(root)).min(1)
    return close.sum(1) - 1, root


@pytest.mark.parametrize("block_rows", [1_024, 7])
def test_groups_of_every_width(spark, monkeypatch, block_rows):
    """An arc whose ends are far apart, tight and wide groups, two groups that barely touch, and loners."""
    monkeypatch.setattr(embedding_neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    turn = np.radians(np.arange(0, 170, 4))
    arc = np.zeros((len(turn), 24))
    arc[:, 0], arc[:, 1] = np.cos(turn), np.sin(turn)
    groups = [c + spread * rng.normal(size=(n, 24)) for c, spread, n in zip(
        rng.normal(size=(4, 24)), (0.02, 0.15, 0.25, 0.35), (60, 40, 50, 40))]
    one, other = embedding_neighbours.random_pairs(rng, 1, 24, 0.88)
    groups += [v + 0.03 * rng.normal(size=(12, 24)) for v in (one, other)]
    vectors = np.concatenate([arc, *groups, rng.normal(size=(30, 24))]).astype(np.float32)
    vectors = vectors[rng.permutation(len(vectors))]
    n_links, root = _all_pairs(vectors.astype(float))
    got = {r["vec_id"]: r for r in embedding_neighbours.near_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= n_links).all() and found.sum() >= 0.97 * n_links.sum()
    assert np.mean([got[i]["component_id"] == r for i, r in enumerate(root)]) > 0.97
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_lone_pairs_near_the_threshold_count_their_link(spark):
    """Two vectors that link only with each other each have one link, also if their cosine is barely enough."""
    left, right = embedding_neighbours.random_pairs(np.random.default_rng(11), 100, 24, 0.905)
    vectors = np.stack([left, right], 1).reshape(-1, 24)
    n_links, root = _all_pairs(vectors)
    got = {r["vec_id"]: r for r in embedding_neighbours.near_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    # A pair is found if its second vector is in the component of the first one.
    joined = np.repeat([got[i]["component_id"] == root[i] for i in range(1, len(vectors), 2)], 2)
    assert joined.mean() >= 0.9
    assert (found[joined] == n_links[joined]).all()
