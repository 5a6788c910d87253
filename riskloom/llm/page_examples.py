"""Labelled pages to train main-text extraction on.

Pages are drawn from a grammar of common layouts: an article in one of the usual
containers, surrounded and interrupted by menus, adverts, notices, forms and comments.
Words are random syllables, so only markup and the shape of a text can be learned.
"""

from __future__ import annotations

import random

ARTICLE = [
    "article", "main", "div class=content", "div class=post-content", "div class=entry-content",
    "div id=article-body", "section class=story", "div class=article-text", "article class=post",
]
WRAPPERS = ["", "", "div class=page", "div id=wrapper", "div class=container", "main"]
MENUS = ["nav", "ul class=menu", "div class=navigation", "div class=breadcrumb", "nav class=main-menu"]
HEADERS = ["header", "div class=site-header", "div id=header", "div class=masthead"]
FOOTERS = ["footer", "div class=footer", "div id=footer", "footer class=site-footer"]
ASIDES = [
    "aside", "div class=sidebar", "aside class=widget", "div class=related", "div class=share-buttons",
    "div class=social", "div class=tags", "div class=author-bio",
]
ADVERTS = [
    "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=banner",
    "div class=sponsored", "div id=ad-top", "div class=promo",
]
NOTICES = [
    "div class=cookie-notice", "div id=cookie-banner", "div class=newsletter", "div class=popup",
    "div class=notice", "div class=consent", "div class=subscribe",
]
FORMS = ["form", "form class=search", "form class=login", "div class=search-form"]
COMMENTS = [
    "div class=comments", "section id=comments", "div class=comment-list", "div id=disqus-thread comment",
    "section class=reader-comments", "ol class=comment-list",
]
SYLLABLES = "an ber co da el fi go hu in jo ka le mo ne or pa qui ra su te un vo".split()


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.html: list[str] = []
        self.labels: list[bool] = []

    def sentence(self, most: int) -> str:
        words = [
            "".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4)))
            for _ in range(self.random.randint(1, most))
        ]
        return " ".join(words).capitalize() + self.random.choice([".", ".", ".", "", "!", "?"])

    def block(self, tag: str, text: str, main: bool) -> None:
        self.html.append(f"<{tag}>{text}</{tag.split()[0]}>")
        self.labels.append(main)

    def around(self, element: str, write) -> None:
        tag, _, attribute = element.partition(" ")
        name, _, value = attribute.partition("=")
        self.html.append(f'<{tag} {name}="{value}">' if name else f"<{tag}>")
        write()
        self.html.append(f"</{tag}>")

    def links(self) -> None:
        for _ in range(self.random.randint(1, 7)):
            self.block("li", f'<a href="/">{self.sentence(3)}</a>', False)

    def chatter(self) -> None:
        """Text of any length that is not part of the article."""
        if self.random.random() < 0.4:
            self.html.append(self.sentence(15))
            self.labels.append(False)
        for _ in range(self.random.randint(0, 3)):
            tag = self.random.choice(["p", "p", "div", "h3", "li"])
            self.block(tag, " ".join(self.sentence(25) for _ in range(self.random.randint(1, 3))), False)

    def footer(self) -> None:
        self.html.append(f"&copy; {self.sentence(4)} &middot; {self.sentence(5)}")
        self.labels.append(False)

    def article(self) -> None:
        self.block(self.random.choice(["h1", "h1", "h2"]), self.sentence(12), True)
        for _ in range(self.random.randint(0, 14)):
            kind = self.random.random()
            if kind < 0.05:
                self.around(self.random.choice(ADVERTS + ASIDES + NOTICES), self.chatter)
            elif kind < 0.15:
                self.block(self.random.choice(["h2", "h3", "li", "blockquote", "pre"]), self.sentence(12), True)
            else:
                text = " ".join(self.sentence(30) for _ in range(self.random.choice([1, 1, 2, 6, 20])))
                self.block("p", text, True)

    def page(self) -> None:
        before = [(MENUS, self.links), (HEADERS, self.chatter), (ADVERTS, self.chatter), (NOTICES, self.chatter)]
        after = [
            (ASIDES, self.chatter), (ASIDES, self.links), (COMMENTS, self.chatter), (FORMS, self.chatter),
            (ADVERTS, self.chatter), (FOOTERS, self.footer), (FOOTERS, self.links),
        ]
        for kinds, write in before:
            if self.random.random() < 0.6:
                self.around(self.random.choice(kinds), write)
        self.around(self.random.choice(ARTICLE), self.article)
        for kinds, write in after:
            if self.random.random() < 0.5:
                self.around(self.random.choice(kinds), write)


def labelled_pages(count: int, seed: int = 7) -> list[tuple[str, list[bool]]]:
    """Pages with, for each leaf block, whether it belongs to the main text."""
    pages = []
    for number in range(count):
        writer = _Writer(seed * 100_003 + number)
        wrapper = writer.random.choice(WRAPPERS)
        writer.around(wrapper, writer.page) if wrapper else writer.page()
        pages.append((f"<html><body>{''.join(writer.html)}</body></html>", writer.labels))
    return pages
