"""The pipeline's near-duplicate stage on rows with repeated ids.  All texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_each_group_stays_whatever_the_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, long, 1), (2, long + " more", 2), (2, "a text of its own under a repeated id", 3),
            (3, "said twice under one id", 4), (3, "said twice under one id", 4), (4, None, 5), (None, "no id at all here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(r["key"] for r in kept.collect())
    assert found in ([1, 3, 4, 5, 6], [2, 3, 4, 5, 6])
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0
