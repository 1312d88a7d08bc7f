"""Synthetic web pages in varied layouts, each paired with its ground-truth article text."""

from __future__ import annotations

import random

from tests.llm.corpora import generate_text

# How a site labels its sections: semantic tags, descriptive class names, or not at all.
HINTS = ("tags", "names", "none")
_TAGS = dict(
    menu="nav", header="header", footer="footer", sidebar="aside", post="article"
)


class _PageBuilder:
    def __init__(self, seed: int, hints: str):
        self._chance = random.Random(seed)
        self._hints = hints
        self._meaningless = {}
        self.article: list[str] = []

    def html(self) -> str:
        rng = self._chance
        post = self._post()
        comments = self._maybe(self._comments())
        columns = [
            self._part("main", post + comments),
            self._maybe(self._sidebar(), 0.7),
        ]
        rng.shuffle(columns)
        notice = self._part(
            "cookie-notice", f"<p>{self._text(15, 40)}</p><button>OK</button>"
        )
        header = self._part(
            "header", f"<div>{self._text(1, 3)}</div>{self._links('menu')}"
        )
        footer_text = f"<p>{self._text(8, 50)}</p>"
        footer = self._part("footer", footer_text + self._maybe(self._links("menu")))
        parts = [header, self._part("row", "".join(columns)), footer]
        parts.insert(rng.choice([0, 1, 3]), self._maybe(notice))
        return f"<html><head><title>{self._text(3, 6)}</title></head><body>{''.join(parts)}"

    def _post(self) -> str:
        rng = self._chance
        title = self._content(rng.choice(["h1", "h1", "h2"]), 3, 9, end="")
        paragraph_tag = rng.choice(["p", "p", "div"])
        sections = [
            self._section(paragraph_tag) for _ in range(rng.choice([1, 1, 2, 3]))
        ]
        if rng.random() < 0.4:
            sections = [self._part("section", section) for section in sections]
        body = self._maybe(self._part("advert", self._text(8, 25))).join(sections)
        body = self._part("text", body) if rng.random() < 0.5 else body
        return self._part("post", title + body + self._maybe(self._links("share"), 0.3))

    def _section(self, paragraph_tag: str) -> str:
        rng, blocks = self._chance, []
        if len(self.article) > 1:
            blocks.append(self._content("h3", 2, 6, end=""))
        for _ in range(rng.randint(1, 5)):
            blocks.append(
                self._content(paragraph_tag, *rng.choice([(3, 12), (20, 90), (20, 90)]))
            )
            if (draw := rng.random()) < 0.1:
                blocks.append(
                    f"<ul>{''.join(self._content('li', 2, 12) for _ in range(3))}</ul>"
                )
            elif draw < 0.15:
                blocks.append(f"<blockquote>{self._content('p', 10, 30)}</blockquote>")
            elif draw < 0.2:
                cells = "".join(self._content("td", 1, 3, end="") for _ in range(4))
                blocks.append(f"<table><tr>{cells}</tr></table>")
        return "".join(blocks)

    def _content(self, tag: str, min_words: int, max_words: int, end: str = ".") -> str:
        self.article.append(text := self._text(min_words, max_words, end))
        words = text.split(" ")
        if len(words) > 10 and self._chance.random() < 0.4:
            words[4] = f'<a href="/more">{words[4]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._part(
                "author", f'<a href="/user">{self._text(1, 2, "")}</a> 3 May'
            )
            return self._part("comment", f"{author}<p>{self._text(5, 90)}</p>")

        thread = "".join(render_comment() for _ in range(self._chance.randint(1, 8)))
        form = "<form><label>Your name</label><textarea>Write here</textarea></form>"
        return self._part(
            "comments", f"<h3>{self._text(1, 2, '')}</h3>{thread}{self._maybe(form)}"
        )

    def _sidebar(self) -> str:
        about = self._maybe(f"<p>{self._text(15, 60)}</p>")
        return self._part(
            "sidebar", f"<h3>{self._text(1, 3, '')}</h3>{about}{self._links('list')}"
        )

    def _links(self, role: str) -> str:
        items = [f'<li><a href="/">{self._text(1, 5, "")}</a></li>' for _ in range(5)]
        return self._part(role, f"<ul>{''.join(items)}</ul>")

    def _part(self, role: str, inner_html: str) -> str:
        if self._hints == "tags" and role in _TAGS:
            return f"<{_TAGS[role]}>{inner_html}</{_TAGS[role]}>"
        if self._hints == "none":
            role = self._meaningless.setdefault(role, f"x{len(self._meaningless)}")
        return f'<div class="{role}">{inner_html}</div>'

    def _text(self, min_words: int, max_words: int, end: str = ".") -> str:
        return (
            generate_text(
                self._chance.random(), self._chance.randint(min_words, max_words)
            )
            + end
        )

    def _maybe(self, markup: str, probability: float = 0.5) -> str:
        return markup if self._chance.random() < probability else ""


def generate_page(seed: int, hints: str) -> tuple[str, str]:
    """Return a generated page's HTML and its article text, one block per line."""
    builder = _PageBuilder(seed, hints)
    return builder.html(), "\n".join(builder.article)
