"""Whole articles from awkward pages.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from campaignlens.llm.page_text import Page, extract_main_text

BODY = "<p>" + "Plain words of the article. " * 20 + "</p>"
TEXT = " ".join(("Plain words of the article. " * 20).split())


def read(html: str) -> list[str]:
    return Page(html).main_text(None).split("\n\n")


def test_heading_lead_and_last_part_around_the_longest_container_stay():
    page = ("<body><div class=top><a href=/>Home</a> <a href=/b>Blog</a></div><div class='post'><h1>Title</h1>"
            f"<p>Lead.</p><div class='entry'>{BODY}</div><p>Last part.</p></div><div>Some Company Ltd</div></body>")
    assert read(page) == ["Title", "Lead.", TEXT, "Last part."]


def test_linked_teasers_around_the_article_stay_out():
    teasers = "<div class=list>" + "<h3><a href=/x>Another story</a></h3>" * 5 + "</div>"
    assert read(f"<body><div class='wrap'><div class='entry'>{BODY}</div>{teasers}</div></body>") == [TEXT]


@pytest.mark.parametrize("html", ["<div>" * 40_000 + "end", "<b>" * 40_000 + "end", "<i><div>" + "<b>" * 40_000 + "end" + "</i>" * 40_000,
                                  "<ul><li>a" * 20_000, "<table>" + "<tr><td>a" * 40_000])
def test_deep_pages_are_read_in_linear_time(html):
    start = time.perf_counter()
    assert Page(html).main_text(None)
    assert time.perf_counter() - start < 10  # seconds; time quadratic in the depth takes minutes


def test_pages_of_a_host_share_a_path_and_odd_rows_have_a_text(spark):
    rows = [(i, "http://a.example.org/x", f"<div class='post'><h2>Title {i}</h2><div class='entry{i}'>{BODY}</div></div>", i)
            for i in range(4)]
    rows += [(4, None, "<p>Alone</p>", 0), (4, None, "<p>Alone</p>", 0), (None, "x", "&nbsp;", 0), (6, "", "a " * 200_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = sorted((-1 if r["page_id"] is None else r["page_id"], r["main_text"], r["host"]) for r in extract_main_text(pages).collect())
    assert found == [(-1, "", 0), *((i, f"Title {i}\n\n{TEXT}", i) for i in range(4)), (4, "Alone", 0), (4, "Alone", 0),
                     (6, ("a " * 200_000).strip(), 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
