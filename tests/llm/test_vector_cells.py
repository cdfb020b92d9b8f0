"""Near-duplicate embeddings against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from campaignlens.llm.vector_join import near_vectors


def unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = unit(draw.standard_normal((1500, 64)))
    sideways = unit(draw.standard_normal((1500, 64)))
    cosines = draw.uniform(0.88, 0.999, (1500, 1))  # many links barely reach the threshold, some pairs barely miss it
    sideways = unit(sideways - (sideways * base).sum(axis=1, keepdims=True) * base)
    crowd = unit(base[:1] + 0.04 * draw.standard_normal((600, 64)))
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * sideways, crowd, np.repeat(base[1:2], 300, axis=0)])
    vectors = vectors[draw.permutation(len(vectors))]
    close = unit(vectors) @ unit(vectors).T >= 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors(rows, chunk_rows=200).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    expected = close.sum(axis=1) - 1
    assert (links <= expected).all()
    assert links.sum() >= 0.999 * expected.sum()
    assert (links == expected).mean() >= 0.98
    exact = {r["vec_id"]: r["n_links"] for r in near_vectors(rows.where("vec_id < 400"), chunk_rows=90, reach=100.0).collect()}
    assert [exact[i] for i in range(400)] == (close[:400, :400].sum(axis=1) - 1).tolist()


def test_repeated_rows_and_ids(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = spark.createDataFrame([(5, one), (5, one), (5, two), (7, two), (None, one), (9, None)], "vec_id long, embedding array<double>")
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in near_vectors(rows).collect())
    assert found == [(0, 0, 0), (5, 1, 5), (5, 1, 5), (5, 1, 5), (7, 1, 5), (9, 0, 9)]
    assert near_vectors(rows.limit(0)).count() == 0


def test_pairs_far_on_both_sides_of_a_border_link(spark):
    draw = np.random.default_rng(9)
    one, two = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
    crowds = [unit(side + 0.01 * draw.standard_normal((200, 64))) for side in (one, two)]
    middle, across = (one + two) / np.sqrt(2), (one - two) / np.sqrt(2)
    pair = [np.sqrt(1 - 0.217**2) * middle + side * across for side in (0.217, -0.217)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.vstack([*crowds, pair]))],
                                 "vec_id long, embedding array<double>")
    for chunk_rows in (50, 1000):
        found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows, chunk_rows=chunk_rows).collect()}
        assert [found[i] for i in (0, 199, 200, 399, 400, 401)] == [(199, 0)] * 2 + [(199, 200)] * 2 + [(1, 400)] * 2
