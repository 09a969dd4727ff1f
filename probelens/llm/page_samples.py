"""Made-up web pages with known main text, to learn from.

No labelled pages come with the data, so the layouts below stand for how sites
mark up articles and what surrounds them. Only the structure matters; the words
are random letters.
"""

from __future__ import annotations

import random

#: Names that sites give to parts with the main text, and to other parts.
MAIN_NAMES = ("content", "main", "article", "post", "entry", "story", "body", "text", "page", "blog")
OTHER_NAMES = {
    "nav": ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toc", "tabs"),
    "header": ("header", "masthead", "topbar", "banner", "logo", "branding"),
    "footer": ("footer", "bottom", "copyright", "legal", "imprint", "colophon"),
    "aside": ("sidebar", "side", "widget", "related", "recommended", "popular", "trending", "tags"),
    "notice": ("cookie", "consent", "notice", "gdpr", "alert", "popup", "modal", "paywall", "overlay"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion"),
    "form": ("form", "newsletter", "subscribe", "signup", "login", "search", "contact"),
    "comments": ("comments", "comment", "discussion", "replies", "reply", "responses", "disqus"),
    "share": ("share", "social", "follow", "buttons", "tools", "pagination", "pager", "author"),
}
SEMANTIC = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


def _words(r: random.Random, least: int, most: int) -> str:
    words = ["".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9)))
             for _ in range(r.randint(least, most))]
    return " ".join(words).capitalize() + r.choice((".", ".", ".", "", "!"))


def _attributes(r: random.Random, names: tuple[str, ...], chance: float) -> str:
    if r.random() > chance:
        return ""
    name = r.choice(names) + r.choice(("", "", "-box", "-wrap", "_1", "-area", " clearfix", " col"))
    return f' {r.choice(("class", "id", "class"))}="{name}"'


def _other(r: random.Random, kind: str) -> str:
    semantic = kind in SEMANTIC and r.random() < 0.6
    tag = SEMANTIC[kind] if semantic else r.choice(("div", "section", "div"))
    attributes = _attributes(r, OTHER_NAMES[kind], 0.6 if semantic else 1.0)
    links = "".join(f'<li><a href="/{i}">{_words(r, 1, 3)}</a></li>' for i in range(r.randint(2, 9)))
    if kind in ("nav", "aside", "share") or kind in ("header", "footer") and r.random() < 0.4:
        inside = f"<ul>{links}</ul>"
        if kind == "aside" and r.random() < 0.6:
            inside = f"<h3>{_words(r, 1, 4)}</h3>" + r.choice((inside, f"<p>{_words(r, 5, 40)}</p>"))
    elif kind == "comments":
        inside = f"<h3>{_words(r, 1, 3)}</h3>" + "".join(
            f'<div{_attributes(r, OTHER_NAMES[kind], 0.7)}><p>{_words(r, 3, 60)}</p></div>'
            for _ in range(r.randint(1, 6)))
    elif kind == "form":
        inside = f"<label>{_words(r, 1, 5)}</label><input><button>{_words(r, 1, 2)}</button>"
    else:
        text = r.choice(("", "© ") if kind == "footer" else ("",)) + _words(r, 2, 40)
        inside = r.choice((text, f"<p>{text}</p>", f"<p>{text}</p>", f"<h1>{text}</h1>" if kind == "header" else text))
    return f"<{tag}{attributes}>{inside}</{tag}>"


def _main(r: random.Random) -> str:
    """The article's own blocks; ``data-main`` marks what is to be kept."""
    blocks = [f"<h1 data-main>{_words(r, 2, 30)}</h1>"] if r.random() < 0.9 else []
    short = r.random() < 0.35  # many pages say little
    for _ in range(r.choice((1, 1, 2)) if short else r.choice((1, 2, 4, 8, 16))):
        words = _words(r, *r.choice(((1, 6), (4, 15)) if short else ((1, 6), (8, 40), (40, 150), (40, 150))))
        kind = r.random()
        if kind < 0.08:
            blocks.append(f"<h2 data-main>{_words(r, 1, 8)}</h2>")
        elif kind < 0.14:
            blocks.append("<ul data-main>" + "".join(
                f"<li data-main>{_words(r, 2, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.18:
            blocks.append(f"<blockquote data-main>{words}</blockquote>")
        elif kind < 0.21:
            blocks.append("<table data-main><tr data-main>" + "".join(
                f"<td data-main>{_words(r, 1, 3)}</td>" for _ in range(3)) + "</tr></table>")
        else:
            if r.random() < 0.2:
                words += f' <a href="/x">{_words(r, 1, 4)}</a>'
            blocks.append(f"<p data-main>{words}</p>")
        if r.random() < 0.06:
            blocks.append(_other(r, r.choice(("advert", "share", "aside", "form"))))
    inside = "".join(blocks)
    semantic = r.random() < 0.6
    tag = r.choice(("article", "main")) if semantic else r.choice(("div", "section"))
    inside = f"<{tag} data-main{_attributes(r, MAIN_NAMES, 0.4 if semantic else 0.85)}>{inside}</{tag}>"
    return inside


def sample_pages(count: int, seed: int = 5) -> list[str]:
    """Pages in which every element with main text has the attribute ``data-main``."""
    r = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_other(r, k) for k in ("notice", "header", "nav", "advert", "form", "aside") if r.random() < 0.45]
        after = [_other(r, k) for k in ("share", "comments", "aside", "advert", "form", "notice", "footer")
                 if r.random() < 0.45]
        r.shuffle(before)
        page = "".join((*before, _main(r), *after))
        for _ in range(r.choice((0, 0, 1, 2))):
            page = f"<div data-main{_attributes(r, ('wrapper', 'container', 'site', 'layout', 'row'), 0.7)}>{page}</div>"
        pages.append(f"<html data-main><body data-main>{page}</body></html>")
    return pages
