"""Main text of invented web pages."""

import pytest

from barsmith.llm.main_text import extract_main_text, main_text

FURNITURE = '<nav><a href="/">Home</a></nav><div class="ad">Buy now</div>'


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var a='<p>';</script></head><body>{body}</body></html>"


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("<p>", ""), ("plain words", "plain words"),
    (page(f"{FURNITURE}<article><h1>Title</h1><p><b>One<br><p>two &amp; th<i>re</i>e\n four</p></article><footer>(c)</footer>"),
     "Title One two & three four"),
    (page("<header>Site</header><main><header><h1>Kept</h1></header><p>Body text</p></main><aside>Side</aside>"),
     "Kept Body text"),
    (page("<article><p>Text</p><form>Name <input></form><section class='comments'><p>Nice!</p></section></article>"), "Text"),
    (page("<div class='sidebar'>x</div><div><p>A long enough paragraph of text.</p><p>And another one.</p></div>"),
     "A long enough paragraph of text. And another one."),
    (page("<article>" + "<div>" * 5000 + "deep" + "</article>"), "deep"),
])
def test_main_text(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize("html, expected", [
    ("<html><head><title>T</title><body><p>Text</p></body></html>", "Text"),
    ("<html><head><title>T</title><p>Text</p></html>", "Text"),
    (page("<article><p class='notice'>Note<p>First part.<p>Second part.</article>"), "First part. Second part."),
    (page("<article><ul><li class='share'>Share</ul><p>All of the text</p></article>"), "All of the text"),
])
def test_furniture_without_end_tag_ends_like_other_elements(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize("wrapper", ["<div class='content-sidebar-wrap'>", "<div class='has-sidebar'>", "<form id='page'>",
                                     "<div class='has-comments'>"])
def test_marked_wrappers_keep_the_article(wrapper):
    article = "<article><div class='entry-header'><h1>Headline</h1></div><p>The text of the article.</p></article>"
    end = "</form>" if "form" in wrapper else "</div>"
    assert main_text(page(f"{wrapper}{article}<div class='sidebar'>Side</div>{end}")) == "Headline The text of the article."
    if "comments" not in wrapper:
        assert main_text(page(f"{wrapper}<p>The text of the page.</p>{end}")) == "The text of the page."


@pytest.mark.parametrize("name, kept", [("market-share", True), ("ad-hoc wide", True), ("related-work", True), ("entry-header", True),
                                        ("ad", False), ("ad-slot", False), ("wide related_posts", False), ("share-buttons", False)])
def test_names_of_topics_are_no_furniture(name, kept):
    html = page(f"<article><p>The text of the article, which is long.</p><div class='{name}'>More</div></article>")
    assert main_text(html) == "The text of the article, which is long." + " More" * kept


def test_every_row_is_returned(spark):
    rows = [(1, "u", page("<p>a</p>")), (1, "u", page("<p>a</p>")), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("none", "id")
    got = extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, "a"), (1, "a")]
    assert extract_main_text(pages.limit(0)).count() == 0
