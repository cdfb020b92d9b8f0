"""The stages of the corpus pipeline on small hand-made rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_boilerplate_goes_and_one_of_each_copied_text_stays(spark):
    copied = "\n".join(f"line {i} of a text with many copies" for i in range(5))
    article = "\n".join(f"line {i} of an article with many versions" for i in range(9))
    texts = [*[copied] * 12, *[f"{article}\nversion {i}" for i in range(12)],
             *[f"first own line {i}\nAccept cookies\nsecond own line {i}" for i in range(12)]]
    rows = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.drop_boilerplate(spark, rows, "")
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert all(found[i] == copied for i in range(12))
    assert sum(article in found[i] for i in range(12, 24)) == 1
    assert all(found[24 + i] == f"first own line {i}\nsecond own line {i}" for i in range(12))
    left = [r["text"] for r in corpus_pipeline.keep_one_of_each(spark, cleaned, "").collect()]
    assert left.count(copied) == 1 and sum(article in text for text in left) == 1
