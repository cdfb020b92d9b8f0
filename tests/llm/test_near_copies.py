"""Near-duplicate groups against brute force where many edited copies crowd under the same keys.  All texts are made up."""

from __future__ import annotations

import numpy as np

from campaignlens.llm.shingle_join import least_difference, near_duplicates, parity_sketch


def test_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(8)
    for _ in range(300):
        pool = draw.integers(0, 2**63, 900).astype(np.uint64)
        a, b = (np.unique(draw.choice(pool, draw.integers(1, 900))) for _ in range(2))
        bound = least_difference(parity_sketch(a), parity_sketch(b))
        assert bound <= len(np.setxor1d(a, b))
        assert least_difference(parity_sketch(a), parity_sketch(a)) == 0
    apart = [np.unique(draw.integers(0, 2**63, 800).astype(np.uint64)) for _ in range(2)]
    assert least_difference(*map(parity_sketch, apart)) > 400


def test_large_group_of_edited_copies(spark):
    draw = np.random.default_rng(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(400):  # one to eight changed words: some copies are similar to each other, many only to a third one
        words = list(base)
        for at in draw.integers(0, 120, draw.integers(1, 9)):
            words[at] = f"x{draw.integers(0, 10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    low = list(range(len(texts)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                low[y] = x
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rounds in (0, 4):
        found = {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, hub_rounds=rounds).collect()}
        assert found == {i: root(i) for i in range(len(texts))}
    assert 1 < len({root(i) for i in range(len(texts))}) < 400
