from itertools import product

import numpy as np
import pytest

from ratewise.llm import main_text

PAGE = """<html><head><title>T</title><style>p {{}}</style></head><body><nav><ul><li><a href="/">Home</a></li>
<li><a href="/n">News</a></li></ul></nav><div class="cookie-notice"><p>We use cookies to make this site work.</p></div>
{article}<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/x">Other story</a></li></ul></aside>
<div class="comments"><h3>Comments</h3><p>Great read, thank you very much for it!</p></div><form><p>Sign up</p></form>
<footer><p>All rights reserved.</p></footer><script>var x = "<p>no</p>";</script></body></html>"""
BODY = """<h1>A &amp; B</h1><p>The first  paragraph is long enough to
look like text &#8212; with a <b>bold</b> word and a <a href="/">link</a> in it.</p>
<p>The second one says a few more things about the same subject, in plain words.<p>A third, without its end tag."""
TEXT = """A & B
The first paragraph is long enough to look like text — with a bold word and a link in it.
The second one says a few more things about the same subject, in plain words.
A third, without its end tag."""


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit_model(spark)


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>',
                                    "<div id='main'><div class='post'>{}</div></div>"])
def test_article_without_its_surroundings(spark, model, around):
    pages = spark.createDataFrame([(1, PAGE.format(article=around.format(BODY)))], "page_id long, html string")
    assert main_text.extract_main_text(pages, model).first()["text"] == TEXT


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="qzzv">{}</div>'])
def test_surroundings_under_names_never_seen(spark, model, around):
    page = PAGE
    for usual, other in (("<nav>", '<div class="topbar">'), ("</nav>", "</div>"), ("<aside", "<div"), ("</aside", "</div"),
                         ("cookie-notice", "strip"), ("sidebar", "rail"), ("comments", "feedback")):
        page = page.replace(usual, other)
    pages = spark.createDataFrame([(1, page.format(article=around.format(BODY)))], "page_id long, html string")
    assert main_text.extract_main_text(pages, model).first()["text"] == TEXT


@pytest.mark.parametrize("tag", ["p", "div"])
def test_article_part_whose_name_sounds_like_surroundings(spark, model, tag):
    part = f'</p><{tag} class="share-price notice">Shares rose by four percent on that day.</{tag}>'
    page = PAGE.format(article=f"<article>{BODY}{part}</article>")
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert main_text.extract_main_text(pages, model).first()["text"] == f"{TEXT}\nShares rose by four percent on that day."


def test_decoding_finds_the_best_of_all_choices():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(2, 9))
        parents, scores = [-1] + [int(rng.integers(0, k)) for k in range(1, n)], rng.normal(size=n)
        allowed = [kept for kept in product([True, False], repeat=n)
                   if kept[0] and all(kept[parents[k]] or not kept[k] for k in range(1, n))]
        assert tuple(main_text.decode(parents, scores)) == max(allowed, key=lambda kept: scores[list(kept)].sum())


def test_nothing_is_kept_inside_what_goes():
    #        0 (page), 1 menu with 2 a good item, 3 content with 4 an advert that holds 5 a paragraph
    parents, scores = [-1, 0, 1, 0, 3, 4], [0.0, -5.0, 2.0, 1.0, -3.0, 1.0]
    assert main_text.decode(parents, np.array(scores)) == [True, False, False, True, False, False]


def test_odd_pages(spark, model):
    deep = "<div>" * 3_000 + "text" + "</div>" * 3_000
    pages = spark.createDataFrame(
        [(1, None, "t"), (1, "", "t"), (None, "<", None), (2, deep, "t"), (3, "no markup at all", "t"), (4, "<p>cut <b", "t"),
         (5, "<article><p>" + "many words " * 50_000 + "</p></article>", "t"), (6, "<![CDATA[ x ]]><!-- <p>hidden</p> -->", "t")],
        "page_id long, html string, text string")
    rows = main_text.extract_main_text(pages, model).collect()
    assert len(rows) == 8 and all(r["text"] is not None for r in rows)
    assert {r["text"] for r in rows if r["page_id"] == 1} == {""}
    assert next(len(r["text"]) for r in rows if r["page_id"] == 5) == 549_999
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0
