"""Clustering and whitening of embeddings against plain Python and numpy.  All vectors are made up for the test."""

from __future__ import annotations

from hashlib import sha256
from math import floor

import numpy as np
import pytest

from campaignlens.llm.centroids import cluster_vectors
from campaignlens.llm.whitening import leading_eigenpairs, whiten_vectors

VECTORS = "vec_id long, embedding array<float>, x string, cluster string"


def table(spark, vectors, parts=3):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "a", "b")
                                  for i, v in vectors], VECTORS).repartition(parts)


def plain_clusters(rows, k, rounds):
    """Lloyd's rounds in Python integers over (id, integers)."""
    start = sorted(rows, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [x for _, x in start]

    def nearest(x):
        return min((sum((a - b)**2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, x in rows:
            groups[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return [(i, *nearest(x)[::-1], sha256(",".join(map(str, centroids[nearest(x)[1]])).encode()).hexdigest())
            for i, x in rows]


@pytest.mark.parametrize("size, rounds", [(1, 10), (1, 0), (3e5, 3)])
def test_clusters_equal_plain_integer_rounds(spark, size, rounds):
    draw = np.random.default_rng(2)
    # A coarse grid makes ties between centroids common; some vectors and one id repeat.
    vectors = [(i, (draw.integers(-2, 3, 4) * size / 2).tolist()) for i in range(80)]
    vectors += [(80 + i, vectors[0][1]) for i in range(40)] + [vectors[5]]
    odd = [(200, None), (201, [1.0] * 3), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan")] * 4), (204, [])]
    found = cluster_vectors(table(spark, vectors + odd), clusters=5, rounds=rounds, width=4).collect()
    expected = plain_clusters([(i, [floor(1024 * float(np.float32(c))) for c in v]) for i, v in vectors], 5, rounds)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in found) == sorted(expected)
    for row in found:
        assert row["cluster_inertia"] == sum(e[2] for e in expected if e[1] == row["cluster"])
        assert row["inertia"] == sum(e[2] for e in expected)


def test_few_or_no_vectors_to_cluster(spark):
    found = cluster_vectors(table(spark, [(1, [0.5] * 64), (2, None)])).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"], r["inertia"]) for r in found] == [(1, 0, 0, 0)]
    assert cluster_vectors(table(spark, [])).count() == 0
    far = cluster_vectors(table(spark, [(1, [3e38] * 64), (2, [-3e38] * 64)]), clusters=1, rounds=0).collect()
    assert sorted((r["distance"] for r in far), key=str) == [0, None] and far[0]["inertia"] is None


def test_eigenpairs():
    draw = np.random.default_rng(4)
    basis = np.linalg.qr(draw.standard_normal((30, 30)))[0]
    for values in (np.arange(30.0), [5, 5, 5, *[1.0] * 27], [3, 3 - 1e-9, 2, *[0.0] * 27], [0.0] * 30, [1e-9] * 30):
        matrix = (basis * values) @ basis.T
        found, axes = leading_eigenpairs((matrix + matrix.T) / 2, 4)
        assert found == pytest.approx(sorted(values, reverse=True)[:4], abs=1e-13 * 30)
        assert axes.T @ axes == pytest.approx(np.eye(4), abs=1e-12)
        assert matrix @ axes == pytest.approx(axes * found, abs=1e-12)
    assert leading_eigenpairs(np.array([[2.0]]), 4)[0] == pytest.approx([2])
    assert leading_eigenpairs(np.diag([1.0, 3.0, 2.0]), 2)[0] == pytest.approx([3, 2])


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(6)
    data = (draw.standard_normal((300, 7)) * [9, 5, 3, 2, 1, 1, 0.5] + 3).astype(np.float32)
    rows = [*enumerate(data.tolist()), *((300 + i, data[0].tolist()) for i in range(200))]  # copies count once
    odd = [(900, None), (901, [1.0]), (902, [None] * 7), (903, [float("inf")] * 7)]
    found = whiten_vectors(table(spark, rows + odd)).toPandas()
    x = np.floor(256 * data.astype(float)).astype(int)
    x = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * 500 and set(found["n"]) == {len(x)}
    for k in range(4):
        part = found[found["component"] == k + 1].set_index("vec_id").sort_index()
        own = np.floor(256 * np.array([v for _, v in rows]))
        expected = (own - x.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(expected[0] * part["whitened"][0])
        assert part["whitened"].to_numpy() == pytest.approx(sign * expected, abs=1e-9)
        assert part["explained"].iloc[0] == pytest.approx(values[k] / values.sum())
        assert part["deviation"].tolist() == [sum((len(x) * int(a) - int(s))**2 for a, s in zip(v, x.sum(axis=0)))
                                              for v in own]
    assert found["identity_error"].max() < 1e-9


def test_nothing_to_whiten(spark):
    assert whiten_vectors(table(spark, [])).count() == 0
    found = whiten_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in found] == [(0, None, 0, 0)] * 4
    flat = whiten_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0])])).where("vec_id = 1").collect()
    assert [r["whitened"] and abs(r["whitened"]) for r in flat] == pytest.approx([1.0, None])
