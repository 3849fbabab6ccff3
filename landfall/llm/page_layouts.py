"""Labelled training pages: invented texts in the layouts that web pages commonly have.

Which text is the article is known by construction. Containers are named as sites
name them, or neutrally, so a model must also learn from shape and links.
"""

from __future__ import annotations

import random

MAIN = ("article", "main", "div article", "div content", "div post", "div entry-content", "div story", "div post-body", "section content", "div article-body", "div text", "div main-content")
CLUTTER = {
    "links": ("nav", "div menu", "div nav", "ul menu", "div navbar", "div breadcrumb", "div related", "div tags", "div share", "div social", "aside related", "div pagination"),
    "header": ("header", "div header", "div masthead", "div top", "div banner"),
    "footer": ("footer", "div footer", "div copyright", "div bottom"),
    "aside": ("aside", "div sidebar", "aside widget", "div widget", "div promo", "div author-bio"),
    "notice": ("div cookie", "div notice", "div consent", "div alert", "div popup", "div newsletter", "div subscribe"),
    "advert": ("div ad", "div ads", "div advert", "div advertisement", "div sponsored", "aside ad"),
    "comments": ("div comments", "section comments", "div comment", "ol comments", "div disqus", "div replies"),
    "form": ("form", "div search", "form login", "form subscribe"),
}


class Layouts:
    """Writes random pages and keeps the blocks that belong to their articles."""

    def __init__(self, seed: int = 3) -> None:
        self.random = random.Random(seed)
        self.main: set[str] = set()

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.random.choices("abcdefghijklmnopqrstuvwxyz", k=self.random.randint(1, 11))) for _ in range(self.random.randint(low, high)))

    def text(self, sentences: int) -> str:
        return " ".join(self.words(3, 16).capitalize() + "." for _ in range(sentences))

    def named(self, names: tuple, inner: str) -> str:
        tag, _, name = self.random.choice(names).partition(" ")
        if self.random.random() < 0.2:
            tag, name = "div", self.random.choice(["", "box", "row", "c1", "wrap"])
        kind = self.random.choice(["class", "class", "id"])
        return f'<{tag} {kind}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def clutter(self, kind: str) -> str:
        r = self.random
        if kind == "links":
            inner = "<ul>" + "".join(f'<li><a href="#">{self.words(1, 3)}</a></li>' for _ in range(r.randint(3, 9))) + "</ul>"
        elif kind == "comments":
            inner = "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.text(r.randint(1, 4))}</p></div>" for _ in range(r.randint(1, 5)))
        elif kind == "form":
            inner = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "aside":
            inner = f"<h3>{self.words(1, 4)}</h3><p>{self.text(r.randint(1, 2))}</p>" + (self.clutter("links") if r.random() < 0.4 else "")
        else:
            inner = self.text(r.randint(1, 2)) if r.random() < 0.6 else f'<p>{self.text(1)} <a href="#">{self.words(1, 3)}</a></p>'
        return self.named(CLUTTER[kind], inner)

    def article(self) -> str:
        r, parts = self.random, []
        for k in range(r.randint(1, 12)):
            block = self.words(2, 9) if k == 0 else self.text(r.choice([1, 1, 2, 4, 8]))
            if r.random() < 0.15:
                block = block.split(" ")[0] + "."
            self.main.add(block)
            tag = "h1" if k == 0 else r.choice(["p"] * 9 + ["h2", "li", "blockquote"])
            parts.append(f"<ul><li>{block}</li></ul>" if tag == "li" else f"<{tag}>{block}</{tag}>")
        for kind in r.sample(["links", "advert", "comments", "notice", "aside", "form"], r.choice([0, 0, 1, 2])):
            parts.insert(len(parts) if kind == "comments" else r.randint(1, len(parts)), self.clutter(kind))
        return self.named(MAIN, "".join(parts))

    def page(self) -> str:
        r = self.random
        before = [self.clutter(k) for k in ("header", "links", "notice", "advert", "form") if r.random() < 0.5]
        after = [self.clutter(k) for k in ("comments", "aside", "links", "advert", "footer") if r.random() < 0.5]
        middle = "".join([*before, self.article(), *after])
        return f"<html><head><title>{self.words(2, 5)}</title></head><body>{f'<div class=wrap>{middle}</div>' if r.random() < 0.3 else middle}</body></html>"
