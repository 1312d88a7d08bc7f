"""Parse HTML into a tree of block elements with text runs as leaves, tolerating invalid markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from tallyhouse.llm.pages.roles import role_of, get_caption_role

TEXT_TAG = "#text"

# HTML tags grouped by their function in the page layout.
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
GROUP_TAGS = frozenset("blockquote dl figure hgroup ol ul".split())
_CONTAINER_TAGS = frozenset(
    "article aside button center details dialog div fieldset footer form header label legend main"
    " menu nav section table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Raw text and embedded elements contain no prose. Only embedded ones can nest within themselves.
_RAW_TEXT_TAGS = "iframe noframes noscript script select style textarea title".split()
_EMBEDDED_TAGS = "audio canvas object svg template video".split()
# Start tag -> (open tags it implicitly closes, tags that limit the scope of that closing).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
      | <(/?)([A-Za-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<({slash}){tag}(?![^\s/>])([^>]*)>?", re.IGNORECASE)
    for tags, slash in ((_RAW_TEXT_TAGS, "/"), (_EMBEDDED_TAGS, "/?"))
    for tag in tags
}
_SELF_CLOSING_RE = re.compile(r"""(?<![^\s"'])/\Z""")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Truncate long numeric character references: Python refuses to parse integers with thousands of
# digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """An element or text run. `names` contains its class, id and roles, joined and lowercased.

    A text run inherits the names of the inline element that fully wraps it, if any.
    `chars` and `link_chars` count non-whitespace characters in the node and its descendants.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. Node 0 is the root, and parents precede children.

    Character references are decoded, and whitespace within a text run is collapsed. A single <br>
    counts as whitespace, while two in a row end the run.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_RE.search(html, position):
        builder.add_text(html[position : match.start()])
        position, (is_end_tag, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in _SKIPPED_TAG_PATTERNS:
            position = (
                position
                if _SELF_CLOSING_RE.search(attributes)
                else _find_element_end(tag, html, position)
            )
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


def _find_element_end(tag: str, html: str, start: int) -> int:
    """Return the end offset of the skipped element whose content begins at `start`."""
    depth = 1
    for match in _SKIPPED_TAG_PATTERNS[tag].finditer(html, start):
        is_end_tag, attributes = match.groups()
        depth += -1 if is_end_tag else not _SELF_CLOSING_RE.search(attributes)
        if not depth:
            return match.end()
    return len(html)


@dataclass(slots=True)
class _InlineElement:
    """An inline element that stays open until its start and end tags are balanced."""

    tag: str = ""
    names: str = ""
    depth: int = 0

    def count(self, tag: str, delta: int) -> None:
        if self.depth and tag == self.tag:
            self.depth += delta


class _TreeBuilder:
    def __init__(self):
        self._nodes, self._path = [Node(-1, "body")], [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._in_link = False
        self._first_in_link: int | None = None
        self._start_run()

    def add_text(self, text: str) -> None:
        if not text or self._hidden.depth:
            return
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
        self._run.append(text)
        if text.isspace():
            return
        self._is_blank = self._after_break = False
        if not self._wrapper.depth:
            self._wrapper.names = ""
        if self._in_link:
            self._link_chars += len("".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        names, is_hidden = _read_attributes(attributes) if attributes else ("", False)
        # Treat a custom element as a block if its tag name maps to a role.
        if is_custom_block := "-" in tag and role_of(tag, tag):
            names = f"{tag} {names}"
        if tag in _BLOCK_TAGS or is_custom_block:
            self._end_run()
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if self._depth(tags_to_close) > self._depth(scope_tags):
                self._close_from(self._depth(tags_to_close))
            self._close_from(self._depth(["p"]))
            self._depths[tag].append(len(self._path))
            self._nodes.append(
                Node(self._path[-1], tag, f"{names} hidden" if is_hidden else names)
            )
            self._path.append(len(self._nodes) - 1)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open_inline(tag, names, is_hidden)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._first_in_link = (
                len(self._nodes) + (not self._is_blank) if self._in_link else None
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or self._depths.get(tag):
            self._end_run()
            self._close_from(self._depth([tag]))
            self._in_link = False
        elif tag == "a":
            self._close_link()
        self._hidden.count(tag, -1)
        self._wrapper.count(tag, -1)

    def finish(self) -> list[Node]:
        self._end_run()
        for node in reversed(self._nodes[1:]):
            self._nodes[node.parent].chars += node.chars
            self._nodes[node.parent].link_chars += node.link_chars
        return self._nodes

    def _open_inline(self, tag: str, names: str, is_hidden: bool) -> None:
        self._hidden.count(tag, 1)
        self._wrapper.count(tag, 1)
        if is_hidden and not self._hidden.depth:
            self._hidden = _InlineElement(tag, names, depth=1)
        elif names and self._is_blank and not self._wrapper.depth:
            self._wrapper = _InlineElement(tag, names, depth=1)

    def _close_link(self) -> None:
        """Close the current link and count every node inside it as link text.

        An explicitly closed link can span many blocks; an unclosed one ends with the next block.
        """
        if self._first_in_link is not None:
            for node in self._nodes[self._first_in_link :]:
                node.link_chars = node.chars
        self._in_link, self._first_in_link = False, None

    def _depth(self, tags) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._path):
            self._depths[self._nodes[self._path.pop()].tag].pop()

    def _end_run(self) -> None:
        if words := "".join(self._run).split():
            text, names = " ".join(words), self._wrapper.names
            chars = len(text) - len(words) + 1
            self._nodes.append(
                Node(self._path[-1], TEXT_TAG, names, text, chars, self._link_chars)
            )
        self._start_run()

    def _start_run(self) -> None:
        self._run: list[str] = []
        self._link_chars, self._is_blank, self._after_break = 0, True, False
        self._hidden, self._wrapper = _InlineElement(), _InlineElement()


def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Parse an attribute string and return the element's `names` and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    explicit = map(values.get, ("class", "id", "role", "itemprop"))
    inferred = (
        get_caption_role(values.get("aria-label", "")),
        "data-ad-slot" in values and "advert",
    )
    names = _CAMEL_CASE_BOUNDARY_RE.sub(
        "-", " ".join(filter(None, [*explicit, *inferred]))
    ).lower()
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
