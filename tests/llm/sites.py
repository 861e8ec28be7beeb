"""Synthetic websites in several layouts, with the expected article text for each page."""

import random

LAYOUTS = ["semantic", "named", "cryptic", "nameless", "untitled", "nested", "table"]

_PAGE_SECTIONS = "page header menu notice columns content body advert sidebar comments comment footer"


class SyntheticSite:
    """Generate article pages with boilerplate: menus, notices, ads, teasers and reader comments."""

    def __init__(self, layout: str, seed: int):
        self.layout = layout
        self._chance = random.Random(seed)
        self._names = {section: self._words(1) for section in _PAGE_SECTIONS.split()}
        self._menu = "".join(f'<li><a href="/">{self._words(2)}</a>' for _ in range(6))
        self._motto, self._notice, self._legal = (self._words(n) for n in (5, 40, 25))
        self._adverts = [self._words(15) for _ in range(3)]

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and expected article text."""
        blocks = [
            self._words(6),
            *(self._prose() for _ in range(self._chance.randint(1, 8))),
        ]
        return f"<html><body>{getattr(self, f'_{self.layout}')(*blocks)}", "\n".join(
            blocks
        )

    def _semantic(self, title, lead, *paragraphs):
        return (
            f"<header><h1>{self._motto}</h1><nav><ul>{self._menu}</ul></nav></header>"
            f"{self._maybe_notice()}<main><article><header><h1>{title}</h1></header>"
            f"<p>{lead}</p>{self._advert()}<section>{self._each('p', paragraphs)}</section></article>"
            f"<section>{self._comments()}</section></main><aside>{self._teasers()}</aside>"
            f"<footer>{self._legal}</footer>"
        )

    def _named(self, title, lead, *paragraphs):
        body = self._box(
            "body", f"<p>{lead}{self._advert()}<ul>{self._each('li', paragraphs)}</ul>"
        )
        return self._frame(self._box("content", f"<h1>{title}</h1>{body}"))

    _cryptic = _nameless = _named

    def _untitled(self, title, *paragraphs):
        return self._frame(
            self._box("content", f"<h2>{title}</h2>{self._each('div', paragraphs)}")
        )

    def _nested(self, title, *paragraphs):
        article = f"<h1>{title}</h1>{self._each('p', paragraphs)}"
        content = self._box(
            "content", article + self._box("comments", self._comments())
        )
        return (
            self._box("menu", self._menu) + content + self._box("footer", self._legal)
        )

    def _table(self, title, *paragraphs):
        return (
            f"<table><tr><td colspan=3>{self._motto}<tr><td><ul>{self._menu}</ul>"
            f"<td><h1>{title}</h1><font>{'<br><br>'.join(paragraphs)}</font><td>{self._teasers()}"
            f"<tr><td>{self._comments()}<tr><td>{self._legal}</table>"
        )

    def _frame(self, content):
        boilerplate = self._box("sidebar", self._teasers()), self._box(
            "comments", self._comments()
        )
        sections = [
            self._box(
                "header", self._motto + self._box("menu", f"<ul>{self._menu}</ul>")
            ),
            self._maybe_notice(),
            self._box("columns", content.join(boilerplate)),
            self._box("footer", f"<p>{self._legal}"),
        ]
        return self._box("page", "".join(sections))

    def _box(self, section, content):
        css_class = {"named": section, "nameless": ""}.get(
            self.layout, self._names[section]
        )
        return f'<div class="{css_class}">{content}</div>'

    def _maybe_notice(self):
        return self._box("notice", f"<p>{self._notice}") * self._chance.randrange(2)

    def _advert(self):
        return self._box(
            "advert", self._chance.choice(self._adverts)
        ) * self._chance.randrange(2)

    def _teasers(self):
        return "".join(
            f"<h3><a href=/>{self._words(4)}</a></h3><p>{self._words(20)}" for _ in "ab"
        )

    def _comments(self):
        count = self._chance.randrange(8)
        posts = (f"<b>{self._words(2)}</b><p>{self._prose()}" for _ in range(count))
        return "<h3>Readers say</h3>" + "".join(
            self._box("comment", post) for post in posts
        )

    def _each(self, tag, texts):
        return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

    def _prose(self):
        return self._words(self._chance.randint(8, 70))

    def _words(self, count):
        return " ".join(
            "".join(self._chance.choices("bdgklmrstaeiou", k=5)) for _ in range(count)
        )
