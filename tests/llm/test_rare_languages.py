"""Quality rules for languages with few or no labelled documents.  All texts are made up for the tests."""

from __future__ import annotations

import random

from campaignlens.llm import quality_rules

COMMON = {"en": "the of and to a in is it", "de": "der die und das ist ein zu mit", "it": "il di che la un per non si"}


def test_rare_languages_are_not_judged_by_others(spark):
    draw = random.Random(2)

    def prose(lang):
        return " ".join(draw.choice(COMMON[lang].split()) if draw.random() < 0.6
                        else "".join(draw.choices("abcdeilnorst", k=5)) for _ in range(200))

    langs = [*["en"] * 30, "de", "de", "de", "it", None]
    texts = [prose(lang or "it") for lang in langs] + [" ".join(f"%%{i}##" for i in range(120))]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, [*langs, "de"])),
                                 "doc_id long, text string, lang string")
    references = quality_rules.fit_references(rows, rows.where("doc_id < 31").select("doc_id"))
    assert [ref.lang for ref in references] == ["de", "en"]
    found = {r["doc_id"]: r for r in quality_rules.measure_quality(rows, references).collect()}
    assert [found[i]["kept"] for i in range(30, 36)] == [True, True, True, True, True, False]
    assert found[32]["nearest_lang"] == "de"


def test_references_count_all_good_documents(spark):
    rows = spark.createDataFrame([(i, f"the word{i}\t", "en") for i in range(1100)] + [(1100, None, "en"), (1101, "the end", "en")],
                                 "doc_id long, text string, lang string")
    (found,) = quality_rules.fit_references(rows, rows.where("doc_id <= 1100").select("doc_id"))
    assert found.n_words == 2200 and found.words[0] == ("the", 0.5)
    assert found.n_chars == sum(len(f"the word{i}\t") for i in range(1100))
    assert found.classes[list(quality_rules.CHAR_CLASSES).index("space")] == 2200 / found.n_chars
