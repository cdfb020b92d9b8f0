"""The regression names the licence family and a notice confirms it.  All texts are made up for the tests."""

from __future__ import annotations

from dataclasses import replace

import pytest

from campaignlens.llm.license_scan import fit_licenses, scan_licenses

GPL_HEADER = ("/* This program is free software: you can redistribute it and/or modify\n it under the terms of the GNU General "
              "Public License as published by\n the Free Software Foundation, either version 3 of the License, or\n later. */")
EXPECTED = [
    (GPL_HEADER, ["gpl"]), (GPL_HEADER.replace("General", "Lesser General"), ["lgpl"]),
    ("Licensed under a Creative Commons Attribution 3.0 License.", ["cc-by"]), ("licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
    ("(c) 2020 Foo. All rights reserved. Released under the MIT License.", ["all-rights-reserved", "mit"]),
    ("Licensed under the MIT license or the Apache License, Version 2.0.", ["apache-2.0", "mit"]),
    ("This software is licensed under the terms of the Frobnicate license agreement.", ["unknown"]),
    ("Version 3 of the song was free of charge.", []), (None, []), ("", []), ("word " * 100_000 + "\n\nBSD 2-Clause License", ["bsd"]),
]


@pytest.fixture(scope="module")
def model(spark):
    prose = [(i, f"the weather was fine on day {i} and we went home\n\nversion {i} of the song") for i in range(60)]
    return fit_licenses(spark.createDataFrame(prose, "doc_id long, text string"))


def named(spark, model):
    rows = spark.createDataFrame([(i, t, "extra") for i, (t, _) in enumerate(EXPECTED)], "doc_id long, text string, doc string")
    return {r["doc_id"]: r["licenses"] for r in scan_licenses(rows, model).collect()}


def test_families(spark, model):
    assert named(spark, model) == {i: families for i, (_, families) in enumerate(EXPECTED)}


def test_result_follows_the_regression(spark, model):
    classes = [{"gpl": "mit", "mit": "gpl"}.get(name, name) for name in model.classes]
    found = named(spark, replace(model, classes=classes))
    assert found[0] == ["unknown"]  # named mit, which no notice confirms
    assert found[3] == ["cc-by-nc-sa"]


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(empty, model).count() == 0
    assert scan_licenses(empty, fit_licenses(empty)).count() == 0
