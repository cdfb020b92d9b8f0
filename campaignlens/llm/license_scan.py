"""Licence scan: which licence families do the paragraphs of a text name?

The features of a paragraph are the word pairs it has in common with known
notices, so one without any is ordinary text by construction.  A logistic
regression over these pairs names the family, and one of the family's notices
must cover enough of the paragraph to confirm it.  A paragraph that speaks of a
licence without a sure, confirmed family is ``unknown``.  Pairs of a confirmed
family are then set aside and the rest is judged again, so that a paragraph can
name several.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.text import let, row_key, unused_names
from campaignlens.session import materialize

PROSE, UNKNOWN = "prose", "unknown"
#: Usual notices and openings of the full text of each family; those of UNKNOWN are general licence wording.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "GNU Affero General Public License Version 3", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This project is released under the Apache License 2.0.",
                   "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Licensed under the BSD License.", "BSD 3-Clause License", "BSD 2-Clause License",
            "Use of this source code is governed by a BSD-style license.", "SPDX-License-Identifier: BSD",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "GNU General Public License Version 3", "SPDX-License-Identifier: GPL"],
    "isc": ["Licensed under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "GNU Lesser General Public License Version 3", "SPDX-License-Identifier: LGPL"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL",
            "This Source Code Form is subject to the terms of the Mozilla Public License",
            "Mozilla Public License Version 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Released under the Unlicense.", "SPDX-License-Identifier: Unlicense"],
    UNKNOWN: ["This software is licensed under the terms of the following license agreement.",
              "See the LICENSE file for license terms.", "Distributed under the license.", "SPDX-License-Identifier:",
              "This license applies to the software.", "Use is subject to license terms."],
}
#: The Creative Commons licences differ in what follows "Attribution" or "BY".
for _family, _name in {"cc-by": "Attribution", "cc-by-nc": "Attribution-NonCommercial", "cc-by-sa": "Attribution-ShareAlike",
                       "cc-by-nd": "Attribution-NoDerivatives", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                       "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items():
    _short = _family.upper().replace("CC-", "CC ")
    NOTICES[_family] = [f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
                        f"Licensed under a Creative Commons {_name} 4.0 International License.",
                        f"Licensed under {_short} 4.0.", f"SPDX-License-Identifier: {_family}-4.0"]
#: Pairs of these words alone say nothing about a licence.
COMMON_WORDS = "0 00 0000 a all and any are as by can for in into is it of or the this to under use with without you".split()


@dataclass(frozen=True)
class LicenseModel:
    """The features, the regression over them and its classes.

    ``least`` is the lowest probability at which a paragraph counts as speaking of a licence, ``sure`` the lowest share
    of it at which the likeliest family is believed, and ``least_cover`` the part of a notice that confirms it.
    """

    features: CountVectorizerModel
    regression: LogisticRegressionModel
    classes: list[str]
    least: float
    sure: float
    least_cover: float


def word_pairs(paragraph: Column) -> Column:
    """Neighbouring words of a normalised paragraph, each pair once."""
    return let(F.filter(F.split(paragraph, " "), lambda w: w != ""), lambda words: F.when(
        F.size(words) > 1, F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat(
            F.get(words, i), F.lit(" "), F.get(words, i + 1))))).otherwise(F.array().cast("array<string>")))


def paragraphs(text: Column) -> Column:
    """Lower-case paragraphs of letters and digits, everything else being a space; blank lines part them.

    0 stands for every digit, so that a notice fits all versions of its licence.
    """
    return F.transform(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), r"\n ?(?:\n ?)+"),
                       lambda paragraph: F.translate(paragraph, "\n123456789", " 000000000"))


def notice_pairs(spark: SparkSession) -> list[tuple[str, list[str]]]:
    """Family and telling word pairs of every notice."""
    notices = spark.createDataFrame([(k, t) for k, texts in NOTICES.items() for t in texts], "family string, text string")
    rows = notices.select("family", word_pairs(F.get(paragraphs(F.col("text")), F.lit(0))).alias("pairs")).collect()
    return [(r["family"], [p for p in r["pairs"] if not set(p.split()) <= set(COMMON_WORDS)]) for r in rows]


def notice_variants(notices: list[tuple[str, list[str]]]) -> list[tuple[str, list[str], float, bool]]:
    """Every notice whole and with one pair left out: family, pairs, weight and whether it is held out.

    A variant that a notice of another family covers says nothing about the family and is left out.
    """
    found = []
    for family, pairs in notices:
        others = [set(p) for name, p in notices if name not in (family, UNKNOWN)]
        thinned = [pairs[:i] + pairs[i + 1:] for i in range(len(pairs))]
        telling = [v for v in thinned if v and (family == UNKNOWN or not any(set(v) <= other for other in others))]
        found += [(family, v, 200.0 / (1 + len(telling)), i % 4 == 3) for i, v in enumerate([pairs, *telling])]
    return found


def fit_licenses(documents: DataFrame, max_docs: int = 1000, least_cover: float = 0.6) -> LicenseModel:
    """Learn from the notices, whole and in part, against paragraphs of a bounded sample of documents.

    The sample holds the ``max_docs`` texts with the smallest id hash; of its
    paragraphs, those with a word pair that speaks of licences or rights are
    left out.  Parts of notices and paragraphs that the regression did not see
    set the probabilities that count.
    """
    spark = documents.sparkSession
    notices = notice_pairs(spark)
    vocabulary = sorted({pair for _, pairs in notices for pair in pairs})
    chosen = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = documents.join(F.broadcast(chosen), "doc_id", "left_semi")
    prose = (sample.select(F.explode(paragraphs(F.col("text"))).alias("line"))
             .select(word_pairs(F.col("line")).alias("pairs"), F.xxhash64("line").alias("h"))
             .select("h", F.filter("pairs", lambda p: p.isin(vocabulary)).alias("pairs"))
             .where(~F.exists("pairs", lambda p: p.rlike("licen|rights|granted|permitted|creative commons|^cc by"))))
    classes = [PROSE, *sorted(NOTICES)]
    known = spark.createDataFrame([(float(classes.index(family)), *rest) for family, *rest in notice_variants(notices)],
                                  "label double, pairs array<string>, weight double, held boolean")
    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    features.setBinary(True)
    # Notices are rare in the sample of prose, so each counts as much as many lines.
    rows = features.transform(known.unionByName(prose.selectExpr(
        "0.0 as label", "pairs", "1.0 as weight", "h % 5 = 0 as held")))
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, elasticNetParam=0.5, maxIter=60,
                                    family="multinomial", probabilityCol="chance").fit(rows.where("not held"))
    judged = regression.transform(rows.where("held")).select("label", "pairs", *likeliest(classes)).withColumn(
        "notices", F.try_element_at(notice_table(notices), F.col("family")))
    misnamed = (F.col("label") > 0) & (F.get(F.array(*map(F.lit, classes)), F.col("label").cast("int")) != F.col("family"))
    wrong = judged.agg(F.max(F.when(F.col("label") == 0, F.col("licence"))), F.max(F.when(
        misnamed & covers_notice("pairs", least_cover), F.col("share")))).first()
    least, sure = (min(0.9, max(lowest, highest or 0.0)) for lowest, highest in zip((0.5, 0.4), wrong))
    return LicenseModel(features, regression, classes, least, sure, least_cover)


def notice_table(notices: list[tuple[str, list[str]]]) -> Column:
    """A constant map from each family to the pairs of its notices; one table keeps plans small."""
    by_family: dict[str, list[list[str]]] = {}
    for family, pairs in notices:
        by_family.setdefault(family, []).append(pairs)
    return F.create_map(*[part for family, lists in by_family.items() if family != UNKNOWN for part in (
        F.lit(family), F.array(*[F.array(*map(F.lit, pairs)) for pairs in lists]))])


def covers_notice(pairs: str, least_cover: float) -> Column:
    """Whether the column of pairs covers enough of one of ``notices``."""
    return F.coalesce(F.exists("notices", lambda notice: F.size(F.array_intersect(pairs, notice))
                               >= least_cover * F.size(notice)), F.lit(False))


def likeliest(classes: list[str]) -> list[Column]:
    """From ``chance``: ``licence``, the probability of any licence, the likeliest ``family`` and its ``share`` of that."""
    chance = vector_to_array("chance")
    families = F.slice(chance, 2, len(classes) - 1)
    licence = F.aggregate(families, F.lit(0.0), lambda total, one: total + one)
    return [licence.alias("licence"), F.coalesce(F.array_max(families) / F.nullif(licence, F.lit(0.0)), F.lit(0.0)).alias("share"),
            F.get(F.array(*map(F.lit, classes[1:])), F.array_position(families, F.array_max(families)).cast("int") - 1).alias("family")]


def name_families(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Judge every row of ``doc``, ``at``, ``whole`` (its word pairs) and ``pairs`` (those not set aside yet).

    Adds ``family``, which is NULL for ordinary text, and takes the pairs of a confirmed family out of ``pairs``.
    """
    known = notice_table(notice_pairs(paragraphs.sparkSession))
    scored = model.regression.transform(model.features.transform(paragraphs))
    judged = scored.select("doc", "at", "whole", "pairs", *likeliest(model.classes)).where(F.col("licence") >= model.least)
    confirmed = (F.col("share") >= model.sure) & covers_notice("whole", model.least_cover)
    return judged.withColumn("notices", F.try_element_at(known, F.col("family"))).select(
        "doc", "at", "whole", F.when(confirmed, F.array_except("pairs", F.flatten("notices"))).otherwise(
            F.array().cast("array<string>")).alias("pairs"),
        F.when(confirmed, F.col("family")).otherwise(F.lit(UNKNOWN)).alias("family"))


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``licenses`` (sorted families) and ``n_notices`` (paragraphs that are notices) to every row.

    NULL, empty and licence-free texts get an empty list and 0.  Very long texts
    are read whole.  Repeated rows get the same answer, and input columns of the
    two names are replaced.  An empty table gives an empty result.
    """
    vocabulary = model.features.vocabulary
    kept = [c for c in documents.columns if c.lower() not in ("licenses", "n_notices")]
    (doc,) = unused_names(documents.columns, "doc")
    key = row_key(F.col("doc_id"), F.col("text"))
    lines = F.transform(paragraphs(F.col("text")), lambda line: F.filter(word_pairs(line), lambda p: p.isin(vocabulary)))
    suspects = documents.select(key.alias("doc"), F.posexplode(F.filter(lines, lambda p: F.size(p) > 0)).alias("at", "pairs"))
    named = materialize(name_families(suspects.distinct().withColumn("whole", F.col("pairs")), model), "licences")
    every = named
    # Each turn sets the pairs of one family aside, so there are at most as many turns as a paragraph names families.
    while not (rest := named.where("size(pairs) > 0")).isEmpty():
        named = materialize(name_families(rest, model).where(F.col("family") != UNKNOWN), "licences")
        every = every.union(named)
    found = every.groupBy("doc").agg(F.array_sort(F.collect_set("family")).alias("found"), F.countDistinct("at").alias("n"))
    return documents.select(*kept, key.alias(doc)).join(found.toDF(doc, "licenses", "n_notices"), doc, "left").select(
        *kept, F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
