"""Labelled page layouts that the main-text model learns from.

Pages carry no labels, so the model learns from layouts made by rule: an article in one of
the usual containers, surrounded by menus, notices, adverts, comments and the like, some of
them inside the article's own container. The words are placeholders; only structure and names
count. Names are often invented, and article parts may bear a word that otherwise names
surroundings, so that the model trusts a name no more than it deserves.
"""

from __future__ import annotations

import random

#: Usual names of page parts; any other name is as good as invented.
NAMES = {
    "article": "article article-body content entry entry-content main main-content post post-content story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination pager toolbar main-menu nav-menu",
    "header": "header masthead banner page-header site-header",
    "footer": "footer copyright page-footer site-footer legal",
    "sidebar": "sidebar aside widget related related-posts side-widget",
    "notice": "cookie cookies cookie-notice cookie-banner consent gdpr alert notice notification popup modal",
    "advert": "ad ads advert advertisement ad-banner promo promotion sponsor sponsored",
    "form": "form login newsletter signup subscribe search newsletter-signup search-form",
    "comments": "comment comments comment-list discussion disqus replies reply respond user-comments",
    "share": "share sharing social social-share share-buttons"}
CONTAINERS = ["<article{n}>{}</article>", "<main{n}>{}</main>", "<main><article{n}>{}</article></main>",
              "<div{n}>{}</div>", "<div{n}><div{n}>{}</div></div>", "<section{n}>{}</section>",
              "<div{n}><article{n}>{}</article></div>"]
SURROUNDING = [
    ("menu", "<nav{n}>{links}</nav>"), ("menu", "<div{n}>{links}</div>"), ("menu", "<ul{n}>{linked}</ul>"),
    ("menu", "<div{n}>{inline}</div>"), ("header", "<header{n}><h2>{short}</h2>{links}</header>"),
    ("header", "<div{n}>{short}</div>"), ("footer", "<footer{n}>{short}</footer>"),
    ("footer", "<footer{n}><p>{short}</p>{links}</footer>"), ("footer", "<div{n}><p>{short}</p>{links}</div>"),
    ("sidebar", "<aside{n}><h3>{short}</h3><p>{long}</p></aside>"), ("sidebar", "<div{n}><h3>{short}</h3>{links}</div>"),
    ("notice", "<div{n}><p>{long}</p></div>"), ("notice", "<div{n}>{short}</div>"), ("advert", "<div{n}>{short}</div>"),
    ("advert", "<div{n}><p>{long}</p></div>"), ("advert", "<div{n}>{long}</div>"), ("advert", "<p{n}>{short}</p>"),
    ("form", "<form{n}><p>{short}</p><label>{short}</label></form>"), ("form", "<div{n}><form>{short}</form></div>"),
    ("comments", "<section{n}><h3>{short}</h3><div{n}><p>{long}</p></div><div{n}><p>{short}</p></div></section>"),
    ("comments", "<div{n}><h3>{short}</h3><p>{long}</p><p>{short}</p></div>"),
    ("comments", "<div{n}><ul><li><p>{long}</p></li><li>{long}</li></ul></div>"), ("share", "<div{n}>{inline}</div>")]
IN_ARTICLE = ["<p{n}>{short}</p>", "<p{n}>{long}</p>", "<p>{long}</p>", "<p>{long}</p>", "<h2{n}>{short}</h2>",
              "<ul{n}>{items}</ul>", "<blockquote{n}><p>{long}</p></blockquote>", "<pre{n}>{short}</pre>",
              "<table{n}><tr><td>{short}</td><td>{short}</td></tr></table>", '<p><a href="/">{short}</a> {long}</p>',
              "<div{n}><p>{long}</p></div>", "<div{n}>{short}</div>", "<p>{long} <span{n}>{short}</span> {short}</p>",
              "<section{n}><h2>{short}</h2><p>{long}</p><p>{long}</p></section>"]
HEADINGS = ["<h1{n}>{short}</h1>", "<h1>{short}</h1>", "<header{n}><h1>{short}</h1><p>{short}</p></header>", "<p>{long}</p>"]
MARK = "x"  # words of an article; the words around it are MARK_AROUND
MARK_AROUND = "o"


def _invented(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))


def _attribute(name: str, rng: random.Random) -> str:
    return f' {rng.choice(["class", "class", "class", "id"])}="{name}"'


def _named(kind: str, known: float, rng: random.Random) -> str:
    """An attribute with a usual name of the kind, as often as ``known`` says, or an invented one."""
    return _attribute(rng.choice(NAMES[kind].split()) if rng.random() < known else _invented(rng), rng)


def _part_name(rng: random.Random) -> str:
    """The attribute of an article's part: mostly none or invented, at times with misleading words."""
    at = rng.random()
    if at < 0.6:
        return ""
    misleading = [rng.choice(NAMES[rng.choice(list(NAMES))].split()) for _ in range(rng.randint(1, 2))] if at > 0.8 else []
    words = [_invented(rng), *misleading]
    rng.shuffle(words)
    return _attribute(rng.choice(" -").join(words), rng)


def _filled(pattern: str, word: str, name, rng: random.Random) -> str:
    def some(least: int, most: int) -> str:
        return " ".join([word * rng.randint(1, 9) for _ in range(rng.randint(least, most))])

    while "{n}" in pattern:
        pattern = pattern.replace("{n}", name(), 1)
    while "{long}" in pattern:
        pattern = pattern.replace("{long}", some(10, 150), 1)
    while "{short}" in pattern:
        pattern = pattern.replace("{short}", some(1, 12), 1)
    linked = [f'<a href="/">{some(1, 3)}</a>' for _ in range(rng.randint(2, 9))]
    items = "".join(f"<li>{some(1, 12)}</li>" for _ in range(rng.randint(2, 8)))
    listed = "".join(f"<li>{link}</li>" for link in linked)
    for slot, text in (("{items}", items), ("{linked}", listed), ("{links}", f"<ul>{listed}</ul>"),
                       ("{inline}", " ".join(linked))):
        pattern = pattern.replace(slot, text)
    return pattern


def labelled_pages(count: int, seed: int = 11) -> list[str]:
    """Pages whose article words consist of MARK and all other words of MARK_AROUND."""
    rng = random.Random(seed)

    def surrounding(known: float) -> str:
        kind, pattern = rng.choice(SURROUNDING)
        return _filled(pattern, MARK_AROUND, lambda: _named(kind, known, rng), rng)

    pages = []
    for _ in range(count):
        inside = rng.choices(HEADINGS, k=1) + rng.choices(IN_ARTICLE, k=rng.randint(1, 12))
        article = [_filled(part, MARK, lambda: _part_name(rng), rng) for part in inside]
        if rng.random() < 0.4:  # within an article, only its name tells an advert from a paragraph
            article.insert(rng.randint(1, len(article)), surrounding(known=1.0))
        around = [surrounding(known=0.5) for _ in range(rng.randint(1, 8))]
        container = rng.choice(CONTAINERS)
        while "{n}" in container:
            container = container.replace("{n}", rng.choice(["", _named("article", 0.6, rng)]), 1)
        around.insert(rng.randint(0, len(around)), container.replace("{}", "".join(article)))
        page = "".join(around)
        if rng.random() < 0.3:
            page = f"<div{_attribute(_invented(rng), rng)}>{page}</div>"
        pages.append(f"<html><body>{page}</body></html>")
    return pages
