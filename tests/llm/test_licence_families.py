"""Licence families beyond one-line notices.  The texts around the notices are made up for the test."""

from __future__ import annotations

from campaignlens.llm import license_scan

GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
CASES = [
    (GPL_HEADER, ["gpl"]), (GPL_HEADER.replace("General", "Lesser General"), ["lgpl"]),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", ["bsd"]),
    ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
    ("// SPDX-License-Identifier: MPL-2.0", ["mpl"]), ("SPDX-License-Identifier: Zlib", ["unknown"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["cc-by-sa"]),
    ("Licensed under CC BY 4.0.\nReleased under the MIT License.", ["cc-by", "mit"]),
    ("This software is licensed under the terms of the Foo License.", ["unknown"]),
    ("We can use the software for any purpose in the office.", []),
]


def test_families(spark):
    prose = [f"the weather was fine on day {i} and we went home\nversion {i} of the song" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate([text for text, _ in CASES] + prose)), "doc_id long, text string")
    model = license_scan.fit_licenses(rows)
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(rows, model).collect()}
    assert [found[i] for i in range(len(CASES))] == [families for _, families in CASES]
    assert not any(found[i] for i in range(len(CASES), len(found)))
