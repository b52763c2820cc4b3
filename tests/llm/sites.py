"""Generate synthetic HTML pages with known article text and typical site boilerplate."""

from __future__ import annotations

import random

from tests.llm.corpus import random_text

# Markup styles for page regions: semantic tags, descriptive classes, generated classes, or none.
STYLES = ("tags", "classes", "opaque", "bare")
_TAGS = {
    "header": "header",
    "menu": "nav",
    "post": "article",
    "sidebar": "aside",
    "related": "aside",
    "footer": "footer",
}


class Site:
    """A randomly generated page, with its markup in ``html`` and its article text in ``text``."""

    def __init__(self, seed: int, style: str) -> None:
        self.draw = random.Random(seed)
        self.style = style
        self.kept = []
        article = self._story()
        comments = self._maybe(self._comments())
        if self.draw.random() < 0.3:
            article, comments = article + comments, ""
        main_column = self._wrapped(self._region("post", article) + comments)
        columns = self.draw.sample([main_column, self._maybe(self._sidebar())], 2)
        parts = [self._header(), self._wrapped("".join(columns)), self._footer()]
        notice = f"<p>{self._sentence(25)}</p><button>Accept</button>"
        parts.insert(
            self.draw.randrange(4), self._maybe(self._region("notice", notice))
        )
        self.html = f"<html><head><title>{self.kept[0]} | Site</title></head><body>{''.join(parts)}"
        self.text = " ".join(self.kept)

    def _words(self, max_words: int) -> str:
        return random_text(
            self.draw.randrange(10**6), self.draw.randint(1 + max_words // 4, max_words)
        )

    def _sentence(self, max_words: int) -> str:
        return f"{self._words(max_words)}."

    def _maybe(self, markup: str, probability: float = 0.7) -> str:
        return markup if self.draw.random() < probability else ""

    def _wrapped(self, markup: str) -> str:
        return self.draw.choice([markup, f"<div>{markup}</div>"])

    def _region(self, name: str, markup: str, tag: str = "div") -> str:
        if self.style == "tags" and name in _TAGS:
            return f"<{_TAGS[name]}>{markup}</{_TAGS[name]}>"
        css_class = {"opaque": f"x{sum(name.encode())}", "bare": ""}.get(
            self.style, name
        )
        return f'<{tag} class="{css_class}">{markup}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/a">{self._words(max_words)}</a>'
            for _ in range(self.draw.randint(3, 8))
        ]
        return self.draw.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _content(self, tag: str, text: str) -> str:
        self.kept.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _story(self) -> str:
        parts = [self._content(self.draw.choice(["h1", "h1", "h2"]), self._words(9))]
        for index in range(self.draw.randint(1, 6)):
            if index:
                parts.append(self._between_paragraphs())
            parts.append(
                self._content("p", self._sentence(self.draw.choice([12, 60, 90])))
            )
        related = self._region("related", f"<h3>{self._words(3)}</h3>{self._links(8)}")
        return "".join(parts) + self._maybe(related, 0.3)

    def _between_paragraphs(self) -> str:
        match self.draw.randrange(10):
            case 0:
                return self._content("h3", self._words(5))
            case 1:
                return f"<ul>{''.join(self._content('li', self._words(6)) for _ in range(3))}</ul>"
            case 2:
                return (
                    f"<blockquote>{self._content('p', self._sentence(20))}</blockquote>"
                )
            case 3:
                rows = (
                    "".join(self._content("td", self._words(2)) for _ in "ab")
                    for _ in "abc"
                )
                return f"<table><tr>{'<tr>'.join(rows)}</table>"
            case 4:
                return self._region("ad", f'<a href="/buy">{self._sentence(10)}</a>')
            case 5:
                return self._region("share", self._links(1))
            case 6:
                return f"<form><p>{self._sentence(12)}</p><input><button>Join</button></form>"
        return ""

    def _header(self) -> str:
        site_name = self.draw.choice(
            ["<div>Site</div>", '<h1><a href="/">Site</a></h1>']
        )
        tagline = self._maybe(f"<p>{self._sentence(8)}</p>")
        return self._region(
            "header", site_name + tagline + self._region("menu", self._links(2))
        )

    def _sidebar(self) -> str:
        teasers = "".join(
            f'<div><h4><a href="/t">{self._words(6)}</a></h4><p>{self._sentence(20)}</p></div>'
            for _ in range(self.draw.randrange(4))
        )
        about = self._maybe(f"<h3>{self._words(2)}</h3><p>{self._sentence(50)}</p>")
        return self._region("sidebar", about + teasers + self._links(4))

    def _comments(self) -> str:
        outer_tag, inner_tag = self.draw.choice(
            [("div", "div"), ("ol", "li"), ("section", "article")]
        )
        author_template = self.draw.choice(
            ["<div>{}</div>", "<p><b>{}</b> says:</p>", "<span>{}</span>"]
        )
        reply_link = self._maybe('<a href="#reply">Reply</a>', 0.5)
        comments = (
            f"{author_template.format(self._words(2))}<p>{self._sentence(70)}</p>{reply_link}"
            for _ in range(self.draw.randint(1, 8))
        )
        thread = "".join(
            self._region("comment", comment, inner_tag) for comment in comments
        )
        return self._region(
            "comments", f"<h3>{self._words(2)}</h3><{outer_tag}>{thread}</{outer_tag}>"
        )

    def _footer(self) -> str:
        return self._region(
            "footer", f"{self._links(2)}<p>&copy; Site. {self._sentence(20)}</p>"
        )
