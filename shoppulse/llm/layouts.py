"""Training pages for main-text extraction.

No table says which elements of a page hold its article, so the classifier
learns from pages that this module lays out: an article among menus, notices,
adverts and the like, under the element and class names common on the web.
Some elements get meaningless names, so that structure has to count as well.
The text is filler; only its lengths and punctuation matter.
"""

from __future__ import annotations

import random

ARTICLES = ["article", "article", "main", "div class=content", "div id=content", "div class=post",
            "section class=story", "div class=entry-content", "div class=article-body", "div itemprop=articleBody"]
WRAPPERS = ["div class=wrapper", "div class=container", "div id=page", "div class=row", "main", "section", "div"]
MENUS = ["nav", "nav", "div class=menu", "ul class=nav", "div class=navbar", "div id=navigation",
         "div class=breadcrumbs", "div role=navigation", "ul class=pagination"]
HEADERS = ["header", "header", "div class=header", "div id=masthead", "div class=top-bar", "div role=banner"]
FOOTERS = ["footer", "footer", "div class=footer", "div id=footer", "div class=copyright", "div role=contentinfo"]
SIDEBARS = ["aside", "aside", "div class=sidebar", "div id=sidebar", "div class=widget", "section class=related",
            "div class=recommended", "div role=complementary"]
NOTICES = ["div class=notice", "div class=cookie-notice", "div id=cookie-banner", "div class=consent",
           "div class=alert", "div role=dialog", "div class=popup", "div class=gdpr", "section class=disclaimer"]
ADVERTS = ["div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=promo",
           "div class=sponsored", "div id=ad-top", "aside class=banner"]
FORMS = ["form", "form", "div class=newsletter", "div class=search", "div class=login", "div class=subscribe",
         "form class=signup"]
COMMENTS = ["section class=comments", "div id=comments", "ol class=comment-list", "div class=reader-comments",
            "section id=discussion", "div class=responses", "div class=comment"]
SHARES = ["div class=share", "ul class=social", "div class=tags"]


def _text(draw: random.Random, words: int) -> str:
    marks = ["", "", "", "", "", "", ",", "", "."]
    return " ".join("x" * draw.randint(2, 9) + draw.choice(marks) for _ in range(max(words, 1))) + "."


def _element(draw: random.Random, names: list[str], inner: str, known: float = 0.8) -> str:
    name = draw.choice(names)
    tag = name.split()[0]
    if draw.random() > known and tag in ("div", "section", "ul"):
        name = f"{tag} class={''.join(draw.choices('bcdfghjklm', k=6))}"
    return f"<{name}>{inner}</{tag}>"


def _links(draw: random.Random, most: int) -> str:
    return "<ul>" + "".join(f"<li><a href=x>{_text(draw, draw.randint(1, 4))[:-1]}</a></li>"
                            for _ in range(draw.randint(2, most))) + "</ul>"


def _paragraphs(draw: random.Random, most: int, words: int) -> str:
    return "".join(f"<p>{_text(draw, int(draw.lognormvariate(0, 0.9) * words))}</p>"
                   for _ in range(draw.randint(1, most)))


def _clutter(draw: random.Random, kind: str) -> str:
    short = _text(draw, draw.randint(3, 25))
    if kind == "menu":
        return _element(draw, MENUS, _links(draw, 9))
    if kind == "header":
        title = draw.choice(["<h1>{}</h1>", "<p>{}</p>", "{}", "<div class=logo>{}</div>"]).format(_text(draw, 3))
        return _element(draw, HEADERS, title + draw.choice(["", _links(draw, 6), f"<p>{short}</p>"]))
    if kind == "footer":
        return _element(draw, FOOTERS, draw.choice(["", _links(draw, 6)]) + draw.choice([short, f"<p>{short}</p>"]))
    if kind == "sidebar":
        return _element(draw, SIDEBARS, f"<h3>{_text(draw, 2)}</h3>" + draw.choice(
            [_links(draw, 8), f"<p>{short}</p>", _paragraphs(draw, 3, 20), short]))
    if kind == "notice":
        return _element(draw, NOTICES, draw.choice([short, f"<p>{short}</p>"]) + draw.choice(
            ["", "<button>x</button>"]), 0.95)
    if kind == "advert":
        return _element(draw, ADVERTS, draw.choice([short, f"<p>{short}</p>", f"<a href=x>{short}</a>"]), 0.95)
    if kind == "form":
        return _element(draw, FORMS, f"<label>{_text(draw, 3)}</label><input><button>x</button>"
                        + draw.choice(["", f"<p>{short}</p>"]))
    if kind == "comments":
        posts = "".join(draw.choice(["<div class=comment>{}</div>", "<li>{}</li>", "{}"]).format(
            draw.choice(["", f"<h4>{_text(draw, 2)}</h4>"]) + _paragraphs(draw, 2, 25))
            for _ in range(draw.randint(1, 6)))
        return _element(draw, COMMENTS, draw.choice(["", "<h2>x</h2>"]) + posts, 1.0)
    return _element(draw, SHARES, _links(draw, 4), 0.9)


def training_page(draw: random.Random) -> str:
    """A page in which every block of main text starts with the mark ``@``."""
    title = f"<h1>@{_text(draw, draw.randint(2, 12))}</h1>" if draw.random() < 0.85 else ""
    parts = []
    for _ in range(max(1, int(draw.lognormvariate(1.2, 0.9)))):
        text = "@" + _text(draw, int(draw.lognormvariate(draw.choice([1.3, 3.3, 3.3]), 1.0)))
        parts.append(draw.choice(
            [f"<p>{text}</p>"] * 12 + [f"<h2>{text[:40]}</h2>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
             f"<ul><li>{text}</li><li>@{_text(draw, 6)}</li></ul>", f"<pre>{text}</pre>",
             f"<figure><figcaption>{text}</figcaption></figure>", f"<p><a href=x>{text[:30]}</a>{text}</p>",
             f"<table><tr><td>{text}</td><td>@{_text(draw, 3)}</td></tr></table>"]))
    for kind in ("advert", "share", "comments", "form", "notice", "sidebar"):
        if draw.random() < 0.12:
            parts.insert(draw.randint(1, len(parts)), _clutter(draw, kind))
    body = title + "".join(parts)
    if draw.random() < 0.9:  # the others lie among the clutter itself
        body = _element(draw, ARTICLES, body, 0.9)
    before = [_clutter(draw, k) for k in ("header", "menu", "notice", "advert", "form", "sidebar")
              if draw.random() < 0.45]
    after = [_clutter(draw, k) for k in ("sidebar", "comments", "advert", "form", "menu", "notice", "footer")
             if draw.random() < 0.45]
    if draw.random() < 0.4:
        body = _element(draw, WRAPPERS, body + "".join(after[:2]))
        after = after[2:]
    page = "".join(before) + body + "".join(after)
    return f"<html><body>{_element(draw, WRAPPERS, page) if draw.random() < 0.3 else page}</body></html>"
