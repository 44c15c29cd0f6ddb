"""Labelled web pages to learn from: common layouts filled with made-up text.

Each page is a list of (html, is_main) parts in order. Sites name their parts in
a limited number of ways; the layouts combine the common ones, with text of
random words, so that what is learned does not hang on a language.
"""

from __future__ import annotations

import random

# Names that sites give to the container of an article, and to everything around it.
MAIN_NAMES = "content article post entry story main body text page-content article-body entry-content post-content prose".split()
AROUND = {
    "nav": "nav navbar menu navigation breadcrumb breadcrumbs topbar pagination pager toc".split(),
    "header": "header masthead site-header banner top branding logo".split(),
    "footer": "footer site-footer bottom copyright legal colophon credits".split(),
    "aside": "sidebar side widget aside related recommended trending popular tags categories rail".split(),
    "ad": "ad ads advert advertisement sponsored promo promotion banner-ad adsense sponsor".split(),
    "notice": "notice cookie cookie-banner consent gdpr alert announcement popup modal overlay warning paywall".split(),
    "form": "form newsletter subscribe signup login search contact poll".split(),
    "comments": "comments comment comment-list replies respond discussion disqus reader-comments reply".split(),
    "share": "share social sharing social-links follow".split(),
}
TAGS = {
    "nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div", "section"],
    "ad": ["div", "aside", "section", "p"], "notice": ["div", "section", "aside", "p"], "form": ["form", "div"], "comments": ["section", "div", "ol"], "share": ["div", "ul"],
}


class _Page:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.parts: list[tuple[str, bool]] = []

    def word(self) -> str:
        return "".join(self.rng.choice("bcdfglmnprstv") + self.rng.choice("aeiou") for _ in range(self.rng.randint(1, 4)))

    def words(self, low: int, high: int) -> str:
        text = " ".join(self.word() for _ in range(self.rng.randint(low, high)))
        return text[:1].upper() + text[1:]

    def prose(self) -> str:
        count = self.rng.choice([1, 1, 2, 4, 8])
        return " ".join(self.words(2, 18) + self.rng.choice([".", ".", ".", "!", "?", ""]) for _ in range(count))

    def put(self, html: str, main: bool = False) -> None:
        self.parts.append((html, main))

    def named(self, kind: str) -> tuple[str, str]:
        """Start and end tag of a container; a telling tag may go without a name."""
        tag = self.rng.choice(TAGS[kind])
        name = self.rng.choice(AROUND[kind])
        plain = tag == kind and self.rng.random() < 0.5
        attribute = "" if plain else f' {self.rng.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{attribute}>", f"</{tag}>"

    def around(self, kind: str) -> None:
        start, end = self.named(kind)
        self.put(start)
        rng = self.rng
        if kind in ("nav", "share") or kind in ("aside", "footer", "header") and rng.random() < 0.4:
            if kind == "aside":
                self.put(f"<h3>{self.words(1, 3)}</h3>")
            for _ in range(rng.randint(2, 7)):
                self.put(f'<li><a href="#">{self.words(1, 4)}</a></li>')
        elif kind == "form":
            for _ in range(rng.randint(1, 3)):
                self.put(f"<label>{self.words(1, 4)}</label><input>")
            if rng.random() < 0.4:
                self.put(f"<p>{self.prose()}</p>")
            self.put(f"<button>{self.words(1, 2)}</button>")
        elif kind == "comments":
            if rng.random() < 0.6:
                self.put(f"<h3>{self.words(1, 3)}</h3>")
            for _ in range(rng.randint(1, 6)):
                tag = rng.choice(["li", "div", "article", "p"])
                self.put(f'<{tag} class="{rng.choice(["comment", "reply", "item", ""])}">')
                self.put(f"<p>{self.prose()}</p>" if tag != "p" else self.prose())
                self.put(f"</{tag}>")
        else:
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                text = ("&copy; " if kind == "footer" and rng.random() < 0.6 else "") + self.prose()
                self.put(f"<p>{text}</p>" if rng.random() < 0.5 else text)
        self.put(end)

    def article(self) -> None:
        rng = self.rng
        style = rng.choice(["article", "article", "article", "main", "div", "div", "both", "bare"])
        name = f' class="{rng.choice(MAIN_NAMES)}"'
        opened = {"article": ["article"], "main": ["main"], "div": ["div" + name], "both": ["main", "article" + name], "bare": []}[style]
        for tag in opened:
            self.put(f"<{tag}>")
        title = f"<h1>{self.words(2, 12)}</h1>"
        if style != "bare" and rng.random() < 0.2:
            self.put("<header>")
            self.put(title, True)
            self.put(f"<p>{self.words(2, 6)}</p>", True)
            self.put("</header>")
        elif rng.random() < 0.9:
            self.put(title, True)
        # Many sites wrap the paragraphs once more, or write text into plain containers.
        inner = rng.choice(["", "", "div", "section", "div" + f' class="{rng.choice(MAIN_NAMES)}"']) if style != "bare" else ""
        if inner:
            self.put(f"<{inner}>")
        tag = rng.choice(["p"] * 6 + ["div", "section"] * (style != "bare"))
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            kind = rng.random()
            if kind < 0.72:
                self.put(f"<{tag}>{self.prose()}</{tag}>", True)
            elif kind < 0.8:
                self.put(f"<h2>{self.words(1, 6)}</h2>", True)
            elif kind < 0.86:
                for _ in range(rng.randint(2, 4)):
                    self.put(f"<li>{self.prose()}</li>", True)
            elif kind < 0.9:
                self.put(f"<blockquote>{self.prose()}</blockquote>", True)
            elif kind < 0.93:
                self.put(f"<table><tr><td>{self.words(1, 3)}</td></tr></table>", True)
            elif kind < 0.95:
                self.put(f'<p><a href="#">{self.words(2, 8)}</a></p>', True)
            elif style != "bare":
                self.around(rng.choice(["ad", "aside", "form", "notice", "share"]))
        if inner:
            self.put(f"</{inner.split()[0]}>")
        if style != "bare" and rng.random() < 0.25:
            self.around("comments")
        for tag in reversed(opened):
            self.put(f"</{tag.split()[0]}>")


def labelled_pages(count: int, seed: int = 7) -> list[list[tuple[str, bool]]]:
    """Pages as parts of markup, each marked whether its text belongs to the article."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        page = _Page(rng)
        for kind, chance in (("notice", 0.2), ("header", 0.5), ("nav", 0.7), ("ad", 0.4), ("aside", 0.2)):
            if rng.random() < chance:
                page.around(kind)
        page.article()
        for kind, chance in (("share", 0.2), ("ad", 0.2), ("comments", 0.35), ("aside", 0.4), ("form", 0.3), ("nav", 0.1), ("footer", 0.8), ("notice", 0.1)):
            if rng.random() < chance:
                page.around(kind)
        pages.append(page.parts)
    return pages
