"""Near duplicates where ids repeat.  All texts are made up for the test."""

from __future__ import annotations

from campaignlens.llm import shingle_join


def test_texts_of_a_repeated_id_keep_their_links(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[2]), *((7 + k, f"{t} end") for k, t in enumerate(texts))]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(5, 5)] * 3 + [(7, 5), (8, 5), (9, 5)]
