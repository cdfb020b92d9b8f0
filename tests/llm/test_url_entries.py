"""URL list entries for single pages.  Hosts and lists are made up for the test."""

from __future__ import annotations

from datetime import date

from campaignlens.llm import url_lists


def test_a_page_entry_blocks_only_its_page(spark):
    day = date(2025, 1, 1)
    entries = spark.createDataFrame(
        [("spam", "a.example.org/en/5462", day, True), ("spam", "b.example.org/en", day, True),
         ("ads", "a.example.org/en/x/", day, True), ("ads", "http://a.example.org/en/5462?q=1", day, True)],
        "list string, pattern string, changed_on date, listed boolean")
    urls = {"http://a.example.org/en/5462?ref=x": ["ads", "spam"], "http://a.example.org/en/5463": [],
            "http://a.example.org/en/": [], "http://a.example.org/en/x/1": ["ads"], "http://b.example.org/en": ["spam"],
            "http://b.example.org/": [], "http://b.example.org/en/1": [], "http://www.b.example.org/de": []}
    captures = spark.createDataFrame([(url, day) for url in urls], "url string, fetched_on date")
    found = {r["url"]: r["blocked_by"] for r in url_lists.apply_url_lists(captures, entries).collect()}
    assert found == urls
