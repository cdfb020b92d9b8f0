"""Pages whose article lies in oddly named wrappers or in none.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from campaignlens.llm.page_text import Page

ARTICLE = "A long sentence of the article that goes on for a while. " * 5


@pytest.mark.parametrize("name", ["content has-sidebar", "site no-sidebar", "layout-with-menu", "widget"])
def test_a_wrapper_keeps_its_article(name):
    page = Page(f"<body><div class='{name}'><p>{ARTICLE}</p><div class='sidebar'>more</div></div></body>")
    assert page.main_text(None) == ARTICLE.strip()


def test_long_comments_stay_out():
    page = Page(f"<body><div><p>{ARTICLE}</p></div><div class='comments'><p>{'I agree with this. ' * 60}</p></div></body>")
    assert page.main_text(None) == ARTICLE.strip()


def test_paragraphs_without_any_container():
    page = Page(f"<p>{ARTICLE}</p><p>{ARTICLE}</p><div>short note</div>")
    assert page.main_text(None).startswith(f"{ARTICLE.strip()}\n\n{ARTICLE.strip()}")
    assert page.main_text("") == page.main_text(None)


def test_a_long_advert_beside_a_short_article_goes():
    page = Page(f"<body><div class='ad'>{ARTICLE}</div><article><p>Short news.</p></article></body>")
    assert page.main_text(None) == "Short news."
