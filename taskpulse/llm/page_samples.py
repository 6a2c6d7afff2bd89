"""Labelled pages for training the extractor: common layouts, put together at random from the kinds of markup sites use.

The pages and their words are made up for training.  An attribute
``data-label`` says whether an element and what lies in it is main text
(``main``) or not (``other``).
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Markup that holds the main text.
MAIN = ("article", "main", "div.content", "div#content", "div.post", "div.post-content", "div.entry-content", "div.article-body", "div.article",
        "section.story", "div.text", "div.page-content", "div.main", "div#main", "td.content", "section", "div", "div.body-text", "div.prose")

#: Markup that does not, by kind.
OTHER = {
    "menu": ("nav", "ul.menu", "div.nav", "div.navbar", "div#menu", "div.menu", "ul.nav", "div.navigation", "div.breadcrumb", "ol.breadcrumbs",
             "div.pagination", "div.pager", "div.toc", "div.topbar", "div.links"),
    "header": ("header", "div.header", "div#header", "div.masthead", "div.site-header", "div.logo", "div.top"),
    "footer": ("footer", "div.footer", "div#footer", "div.site-footer", "div.copyright", "div.legal", "div.bottom", "div.imprint"),
    "sidebar": ("aside", "div.sidebar", "div#sidebar", "div.widget", "div.right-column", "div.related", "div.recommended", "section.more", "div.popular",
                "div.trending", "div.author-box", "div.tags"),
    "notice": ("div.cookie", "div.cookie-banner", "div.notice", "div.alert", "div.consent", "div.gdpr", "div.popup", "div.modal", "div.newsletter",
               "div.subscribe", "div.paywall", "p.notice", "div.warning", "div.message", "section.notice", "div.disclaimer", "div.overlay"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "div.banner", "p.ad", "aside.ad", "div.sponsor",
               "section.promotion", "div.adsbox"),
    "form": ("form", "div.login", "div.search", "form.search", "div.contact-form", "form.signup", "fieldset", "div.form"),
    "comments": ("section.comments", "div#comments", "div.comments", "ol.commentlist", "div.comment", "div.reader-comments", "div.replies", "div.discussion",
                 "div.comment-list", "section.responses", "ul.comments", "div.feedback"),
    "share": ("div.share", "div.social", "ul.share-buttons", "div.follow", "div.social-links"),
}

#: One comment, and what holds its text.
COMMENT = ("li", "li.comment", "div.comment", "article.comment", "article.reply", "li.response", "div.reader-comment", "article")
COMMENT_TEXT = ("article", "div", "article.user-comment", "div.comment-text", "section", "div.message", "article.reply", "div.text")


def _element(markup: str, inner: str, label: str | None = None) -> str:
    tag, mark, name = markup.partition("#") if "#" in markup else markup.partition(".")
    named = f' {"id" if mark == "#" else "class"}="{name}"' if mark else ""
    return f"<{tag}{named}" + (f' data-label="{label}"' if label else "") + f">{inner}</{tag}>"


def labelled_pages(count: int = 600, seed: int = 3) -> Iterator[str]:
    rng = random.Random(seed)
    words = lambda least, most: " ".join("lorem" if rng.random() < 0.9 else "ipsum," for _ in range(rng.randint(least, most))) + rng.choice((".", "", "."))
    link = lambda: f'<a href="/x">{words(1, 4)}</a>'

    def prose(longest: int) -> str:
        kinds = [lambda: f"<p>{words(1, longest)}</p>"] * 8 + [
            lambda: f"<h2>{words(1, 9)}</h2>", lambda: f"<ul>{''.join(f'<li>{words(2, 20)}</li>' for _ in range(3))}</ul>",
            lambda: f"<blockquote><p>{words(5, 40)}</p></blockquote>", lambda: f"<p>{words(5, longest)} {link()} {words(1, 30)}</p>",
            lambda: f"<div>{words(5, longest)}</div>", lambda: f"<pre>{words(5, 40)}</pre>", lambda: f"<h3>{words(1, 9)}</h3>",
            lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", lambda: f"<figure><figcaption>{words(3, 15)}</figcaption></figure>",
            lambda: f"<section><h2>{words(1, 6)}</h2><p>{words(5, longest)}</p></section>"]
        return "".join(rng.choice(kinds)() for _ in range(rng.randint(1, 9)))

    def comment() -> str:
        writer = rng.choice(("", f"<b>{words(1, 2)}</b>", f"<footer><b>{words(1, 2)}</b> {link()}</footer>", f"<header>{words(1, 3)}</header>"))
        inner = f"<p>{words(2, 60)}</p>" * rng.randint(1, 2)
        return _element(rng.choice(COMMENT), writer + inner if rng.random() < 0.4 else _element(rng.choice(COMMENT_TEXT), writer + inner))

    def aside(kind: str) -> str:
        markup = OTHER[kind][0] if rng.random() < 0.4 else rng.choice(OTHER[kind])
        if kind in ("menu", "share"):
            inner = "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 8)))
            inner = inner if markup[:2] in ("ul", "ol") else f"<ul>{inner}</ul>" if rng.random() < 0.7 else "".join(link() for _ in range(5))
        elif kind == "form":
            inner = f"<label>{words(1, 4)}</label><input><p>{words(1, 12)}</p>"
        elif kind == "comments":
            inner = "".join(rng.choice((f"<p>{words(2, 60)}</p>", f"<li>{words(2, 50)}</li>", comment(), comment())) for _ in range(rng.randint(1, 5)))
            inner = (f"<h3>{words(1, 3)}</h3>" if rng.random() < 0.5 else "") + inner
        elif kind == "header":
            inner = rng.choice((f"<h1>{words(1, 4)}</h1>", f"<h1>{link()}</h1><p>{words(1, 8)}</p>", words(1, 6), f"<div>{link()}</div><p>{words(1, 8)}</p>"))
        else:
            inner = rng.choice((words(2, 25), f"<p>{words(2, 30)}</p>", f"<h3>{words(1, 4)}</h3><p>{words(3, 30)}</p>", f"<h4>{words(1, 3)}</h4><ul><li>{link()}</li><li>{link()}</li></ul>",
                                f"<div>{words(2, 20)} {link()}</div>"))
        return _element(markup, inner, "other")

    for _ in range(count):
        some = lambda kinds, most: "".join(aside(rng.choice(kinds)) for _ in range(rng.randint(0, most)))
        title = f"<h1>{words(1, 12)}</h1>"
        if rng.random() < 0.1:
            title = f"<header>{title}<p>{words(2, 8)}</p></header>"
        text = title + prose(rng.choice((10, 60, 150)))
        if rng.random() < 0.5:
            text += some(("notice", "advert", "comments", "share", "sidebar", "form"), 2) + prose(60) * rng.randint(0, 1)
        bare = rng.random() < 0.15
        text = (words(1, 60) * rng.randint(0, 1) + text) if bare else _element(rng.choice(MAIN[:8] if rng.random() < 0.5 else MAIN), text, "main")
        if not bare and rng.random() < 0.3:
            text = _element(rng.choice(("div.container", "div.wrapper", "div#page", "div.row")), text + some(("sidebar", "comments", "advert"), 2))
        before = some(("menu", "header", "notice", "advert", "form"), 4)
        yield f"<html><body{' data-label=\"main\"' * bare}>{before}{text}{some(('sidebar', 'comments', 'footer', 'advert', 'share', 'notice', 'form'), 4)}{aside('footer')}</body></html>"
