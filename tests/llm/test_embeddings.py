"""Operators on embeddings, compared with numpy over all pairs or with an eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.embedding_dedup import near_duplicates
from marquee.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, label int, point string"
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]


def _clustered() -> np.ndarray:
    """Random vectors, a large group of near copies, pairs of near copies, equal vectors and a chain."""
    rng = np.random.default_rng(5)
    alone = rng.normal(size=(150, 16))
    group = rng.normal(size=16) + 0.04 * rng.normal(size=(250, 16))
    pairs = alone[:50] + 0.03 * rng.normal(size=(50, 16))
    angle = np.arange(30)[:, None] * 0.15
    chain = np.cos(angle) * np.eye(16)[0] + np.sin(angle) * np.eye(16)[1]
    return np.vstack([alone, group, pairs, alone[:20], 3 * alone[20:30], chain])


@pytest.mark.parametrize("shard_rows", [30, 4096])
def test_near_duplicates_agree_with_all_pairs(spark, shard_rows):
    """Small shards make clusters that overlap and clusters dealt into several blocks."""
    vectors = _clustered()
    labels = np.arange(len(vectors)) % 7 // 6  # one vector in seven has another label
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(ODD)] + [(2000, vectors[0].tolist(), None, None)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), shard_rows=shard_rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.where(linked, component, len(vectors)).min(axis=1)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    want = linked.sum(axis=1) - 1
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    wrong = sum(got[i].component_id != c for i, c in enumerate(component))
    assert wrong <= 3 and all(r.kept == (r.component_id == i) for i, r in got.items())
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    assert got[0].recall >= 0.95


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, "")], SCHEMA)
    assert [tuple(r) for r in near_duplicates(none).collect()] == [(1, 0, 1, True, 1.0)]
    assert near_duplicates(none.limit(0)).count() == 0 and whiten(none).count() == 0


def test_whitening_agrees_with_eigenvectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) @ np.diag([9, 7, 5, 3, 2, 1, 0.5, 0.2])
    vectors[5] = vectors[4]
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)] + [(1000 + i, v, 0, "") for i, v in enumerate(ODD) if v != [0.0] * 16]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), most=6).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    apart = 300 * x - x.sum(axis=0)
    variance, axes = np.linalg.eigh((apart / 300).T @ (apart / 300) / 300)
    variance, axes = variance[::-1], axes[:, ::-1]
    white = apart / 300 @ axes[:, :6] / np.sqrt(variance[:6])
    found = got.whitened.to_numpy().reshape(300, 6)
    assert np.allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-9)
    assert np.allclose(got.explained[:6], variance[:6] / variance.sum()) and (got.identity_error < 1e-9).all()
    assert (got.deviation.to_numpy().reshape(300, 6) == (apart**2).sum(axis=1)[:, None]).all() and (got.n == 300).all()


def test_whitening_leaves_out_what_does_not_vary(spark):
    """The second entry is twice the first and the last never changes, so two components are left."""
    rows = [(i, [i % 5.0, 2 * (i % 5.0), i % 3.0, 1.0], 0, "") for i in range(60)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got.component) == {1, 2} and len(got) == 120 and got.identity_error.max() < 1e-9
    assert got.groupby("component").whitened.var(ddof=0).round(9).tolist() == [1, 1]
