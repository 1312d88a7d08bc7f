"""Features for classifying page nodes as article content or boilerplate.

Markup features assign roles from tags and class names. Layout features work without those hints:
the *core* is the container with the most prose of its own, favouring the one the headline
introduces, and the *story* is the element that starts with that headline and contains the core.
User comments are detected by their byline (a name or date), and notices by their buttons.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

from tallyhouse.llm.pages.blocks import GROUP_TAGS, PARAGRAPH_TAGS, TEXT_TAG, Node
from tallyhouse.llm.pages.roles import (
    CONTENT_ROLES,
    BOILERPLATE_ROLES,
    SEMANTIC_TAGS,
    is_plain_container,
    role_of,
    get_caption_role,
    strip_heading_anchor,
)

_SENTENCE_ENDS = tuple(".!?。！？")
_FAVOUR = 4
_BYLINE_ROLE = "signed"
_BYLINE_CHARS = 60
_FEW_TEXTS = 6

# Each feature's contribution to the content log-odds before training.
PRIOR_WEIGHTS = {
    **{f"role:{role}": -8.0 for role in BOILERPLATE_ROLES},
    f"role:{_BYLINE_ROLE}": -5.0,
    "role:article": 1.0,
    "role:main": 1.0,
    "in_furniture": -2.0,
    "article": 8.0,
    "in_article": 0.2,
    "story": 6.0,
    "core": 6.0,
    "like_core": 4.0,
    "in_core": 0.2,
    "above_core": -1.0,
    "outside:container": -2.0,
    "outside:paragraph": -0.5,
    "outside:text": -1.0,
    "headline": 9.0,
    "inset": -5.0,
    "links:container": -4.0,
    "links:paragraph": -1.0,
    "links:text": -1.0,
    "short_text": -0.3,
    "long_text": 0.5,
    "sentence": 0.3,
}


def get_node_kind(node: Node) -> str:
    return (
        "text"
        if node.tag == TEXT_TAG
        else "paragraph" if node.tag in PARAGRAPH_TAGS else "container"
    )


def is_link_list(node: Node) -> bool:
    return node.link_chars > 0.6 * node.chars


def strip_markup_hints(nodes: list[Node]) -> list[Node]:
    """Return the nodes with semantic tags replaced by divs and names by opaque placeholders."""
    style_ids = {}

    def strip_hints(node: Node) -> Node:
        placeholder = f"x{style_ids.setdefault(_style_key(node), len(style_ids))}"
        return replace(
            node,
            names=placeholder,
            tag="div" if node.tag in SEMANTIC_TAGS else node.tag,
        )

    return [
        strip_hints(node) if node.names or node.tag in SEMANTIC_TAGS else node
        for node in nodes
    ]


class Layout:
    """Assigns node roles and locates a page's headline, core, story and article element."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self._texts = [idx for idx, node in enumerate(nodes) if node.text]
        self._text_counts = self.totals([bool(node.text) for node in nodes])
        self.roles = self._marked_roles()
        self._mark_captioned()
        self.in_furniture = self.below(
            [role in BOILERPLATE_ROLES for role in self.roles]
        )
        self._headlines = self._headings("h1") or self._headings("h2")
        if "comment" not in self.roles:
            self._mark_signed()
        self.core = self._find_core()
        self.above_core = list(self.ancestors(self.core))
        articles_by_role = [
            idx for idx in [self.core, *self.above_core] if self.roles[idx] == "article"
        ]
        articles_by_tag = [
            idx for idx in articles_by_role if nodes[idx].tag == "article"
        ]
        self.article = (articles_by_tag or articles_by_role[-1:] or [None])[0]
        self.headline, self.story = self._find_story()

    def ancestors(self, idx: int) -> Iterator[int]:
        while (idx := self.nodes[idx].parent) >= 0:
            yield idx

    def below(self, root_mask: list[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is set in `root_mask`."""
        in_subtree = list(root_mask)
        for idx, node in enumerate(self.nodes[1:], start=1):
            in_subtree[idx] |= in_subtree[node.parent]
        return in_subtree

    def totals(self, values: list[int]) -> list[int]:
        """Return the sum of `values` over each node's subtree."""
        sums = list(map(int, values))
        for idx in range(len(sums) - 1, 0, -1):
            sums[self.nodes[idx].parent] += sums[idx]
        return sums

    def features(self) -> list[list[str]]:
        """Return each node's active features as keys of `PRIOR_WEIGHTS`."""
        nodes = self.nodes
        indices = range(len(self.nodes))
        is_core = [
            idx == self.core or self._is_like_core(nodes[idx]) for idx in indices
        ]
        in_core = self.below(is_core)
        core_ancestors = set(self.above_core)
        in_article = self.below([idx in (self.article, self.story) for idx in indices])
        insets = self._find_insets(in_core)
        node_features = []
        for idx, node in enumerate(nodes):
            kind = get_node_kind(node)
            indicators = {
                f"role:{self.roles[idx]}": self.roles[idx],
                "in_furniture": self.in_furniture[idx],
                "article": idx == self.article,
                "in_article": in_article[idx],
                "story": idx == self.story and idx not in (self.article, self.core),
                "core": idx == self.core,
                "like_core": is_core[idx] and idx != self.core,
                "in_core": in_core[idx],
                "above_core": idx in core_ancestors,
                f"outside:{kind}": not (
                    in_core[idx] or in_article[idx] or idx in core_ancestors
                ),
                "headline": idx == self.headline,
                "inset": idx in insets
                and not is_core[idx]
                and idx not in core_ancestors,
                f"links:{kind}": is_link_list(node)
                and idx != self.core
                and idx not in core_ancestors,
                "short_text": node.text and node.chars < 25,
                "long_text": node.text and node.chars > 150,
                "sentence": node.text.endswith(_SENTENCE_ENDS),
            }
            node_features.append(
                [feature for feature, is_active in indicators.items() if is_active]
            )
        return node_features

    def _marked_roles(self) -> list[str | None]:
        nodes = self.nodes
        roles = [self._named_role(idx) for idx in range(len(nodes))]
        headline_counts = self.totals([node.tag in ("h1", "main") for node in nodes])
        heading_counts = self.totals([node.tag in ("h1", "h2") for node in nodes])
        landmark_counts = self.totals(
            [n.tag == "h1" or role in CONTENT_ROLES for n, role in zip(nodes, roles)]
        )
        in_article = self.below([role == "article" for role in roles])
        paragraph_counts = self.totals(
            [n.tag == "p" and inside for n, inside in zip(nodes, in_article)]
        )
        if "article" not in roles:
            in_article = self.below([node.tag == "main" for node in nodes])
        # Clear boilerplate roles from the article's own header and from article or page wrappers.
        for idx, (node, role) in enumerate(zip(nodes, roles)):
            wraps_article = (
                0 < paragraph_counts[0] == paragraph_counts[idx]
                or in_article[idx]
                and headline_counts[idx]
            )
            if role == "header":
                roles[idx] = None if in_article[idx] and heading_counts[idx] else role
            elif (
                role in BOILERPLATE_ROLES
                and wraps_article
                and is_plain_container(node.tag, node.names)
            ):
                roles[idx] = None
            elif role in BOILERPLATE_ROLES and 2 * _count_non_link_chars(
                node
            ) > _count_non_link_chars(nodes[0]):
                may_wrap = node.tag == "form" or (
                    role == "sidebar" and node.tag == "div"
                )
                wraps_page = may_wrap and 0 < landmark_counts[0] == landmark_counts[idx]
                roles[idx] = None if headline_counts[idx] or wraps_page else role
        return roles

    def _named_role(self, idx: int) -> str | None:
        """Return a node's role from its tag and names, ignoring the anchor of a leading heading."""
        node = self.nodes[idx]
        role = role_of(node.tag, node.names)
        if role in BOILERPLATE_ROLES and node.names and self._text_counts[idx]:
            first_text = self.nodes[self._texts[self._first_text(idx)]]
            if self._is_heading(first_text) and first_text.chars <= 2 * len(node.names):
                return role_of(
                    node.tag, strip_heading_anchor(node.names, first_text.text)
                )
        return role

    def _mark_captioned(self) -> None:
        """Assign roles to containers after the last headline based on their leading heading."""
        nodes = self.nodes
        for text_pos in reversed(range(len(self._texts))):
            text_node = nodes[self._texts[text_pos]]
            heading = nodes[text_node.parent]
            if heading.tag == "h1":
                break
            if (role := get_caption_role(text_node.text)) == "advert":
                self.roles[self._texts[text_pos]] = role
            elif (
                role
                and self._is_heading(text_node)
                and 0 < text_pos == self._first_text(heading.parent)
            ):
                self.roles[heading.parent] = self.roles[heading.parent] or role

    def _headings(self, tag: str) -> list[int]:
        candidates = (
            idx for idx, node in enumerate(self.nodes) if node.tag == tag and node.chars
        )
        return [idx for idx in candidates if not self.in_furniture[idx]]

    def _first_text(self, idx: int) -> int:
        """Return the position in `_texts` of the first text node in or after node `idx`."""
        return bisect_left(self._texts, idx)

    def _is_heading(self, text_node: Node) -> bool:
        return bool(re.fullmatch(r"h\d", self.nodes[text_node.parent].tag))

    def _mark_signed(self) -> None:
        """Assign the byline role to likely comments and comment threads after the last headline."""
        nodes = self.nodes
        last_headline = self._headlines[-1:] or [len(self.nodes)]
        min_text_pos = self._first_text(last_headline[0]) + 2
        comment_chars = Counter()
        for idx in range(len(nodes) - 1, 0, -1):
            node, text_pos = nodes[idx], self._first_text(idx)
            if (
                node.tag not in ("div", "li", "ol", "section", "ul")
                or text_pos < min_text_pos
            ):
                continue
            is_thread = comment_chars[idx] > 0.6 * node.chars
            if is_thread or self._is_signed(text_pos, self._text_counts[idx]):
                self.roles[idx] = self.roles[idx] or _BYLINE_ROLE
                comment_chars[node.parent] += node.chars
        self.in_furniture = self.below(
            [r in BOILERPLATE_ROLES or r == _BYLINE_ROLE for r in self.roles]
        )

    def _is_signed(self, text_pos: int, text_count: int) -> bool:
        if not 2 <= text_count <= _FEW_TEXTS:
            return False
        first_text, *rest = (
            self.nodes[idx] for idx in self._texts[text_pos : text_pos + text_count]
        )
        is_heading = self._is_heading(first_text)
        is_short_line = (
            first_text.chars < _BYLINE_CHARS
            and not first_text.text.endswith(_SENTENCE_ENDS)
        )
        has_name_or_date = first_text.link_chars or re.search(r"\d|:$", first_text.text)
        has_prose = any(node.text.endswith(_SENTENCE_ENDS) for node in rest)
        has_distinct_style = _style_key(self.nodes[first_text.parent]) != _style_key(
            self.nodes[rest[0].parent]
        )
        return bool(
            is_short_line
            and has_name_or_date
            and has_prose
            and has_distinct_style
            and not is_heading
        )

    def _find_core(self) -> int:
        nodes, prose_chars = self.nodes, Counter()
        containers = list(range(len(nodes)))
        headlines = set(self._headlines)
        in_heading = self.below([idx in headlines for idx in containers])
        headline_containers, after_headline = set(), False
        for idx, node in enumerate(nodes):
            is_paragraph_div = (
                node.tag == "div" and not node.names and self._text_counts[idx] == 1
            )
            if (
                is_paragraph_div
                or node.tag == TEXT_TAG
                or node.tag in PARAGRAPH_TAGS
                or node.tag in GROUP_TAGS
            ):
                containers[idx] = containers[node.parent]
            if idx in headlines:
                headline_containers.add(containers[idx])
                after_headline = True
            if node.text and _count_non_link_chars(node) and not self.in_furniture[idx]:
                prose_chars[containers[idx]] += _count_non_link_chars(node)
                if after_headline and not in_heading[idx]:
                    headline_containers.add(containers[idx])
                    after_headline = False
        in_content = self.below([role in CONTENT_ROLES for role in self.roles])
        scores = {
            idx: n * _FAVOUR ** ((idx in headline_containers) + in_content[idx])
            for idx, n in prose_chars.items()
        }
        return max(scores, key=scores.get, default=0)

    def _find_story(self) -> tuple[int | None, int | None]:
        """Return the core's headline and the element that starts with it and contains the core."""
        headline_by_text_pos = {self._first_text(idx): idx for idx in self._headlines}
        core_start = self._first_text(self.core)
        for idx in [self.core, *self.above_core][:-1]:
            if (text_pos := self._first_text(idx)) in headline_by_text_pos:
                # A heading followed by a navigation menu is the site name, not the headline.
                following = [
                    self.nodes[text_idx]
                    for text_idx in self._texts[text_pos + 1 : core_start][:2]
                ]
                if not any(map(is_link_list, following)):
                    return headline_by_text_pos[text_pos], idx
        in_core = self.below([idx == self.core for idx in range(len(self.nodes))])
        candidates = [
            idx for idx in self._headings("h1") if idx < self.core or in_core[idx]
        ]
        return (candidates or [None])[-1], None

    def _find_insets(self, in_core: list[bool]) -> set[int]:
        """Find small divs with controls, and named bare-text divs styled unlike the core's text."""
        nodes, chars_by_style = self.nodes, Counter()
        for idx in self._texts:
            chars_by_style[_style_key(nodes[nodes[idx].parent])] += (
                nodes[idx].chars * in_core[idx]
            )
        body_style = max(chars_by_style, key=chars_by_style.get, default=None)
        control_counts = self.totals([node.tag in ("button", "form") for node in nodes])
        text_parents = {nodes[idx].parent for idx in self._texts}
        insets = set()
        for idx, (node, text_count) in enumerate(zip(nodes, self._text_counts)):
            is_callout = (
                idx in text_parents
                and text_count == 1
                and node.names
                and _style_key(node) != body_style
            )
            if node.tag == "div" and (
                is_callout or control_counts[idx] and text_count <= _FEW_TEXTS
            ):
                insets.add(idx)
        return insets

    def _is_like_core(self, node: Node) -> bool:
        core = self.nodes[self.core]
        return bool(core.names) and (node.parent, _style_key(node)) == (
            core.parent,
            _style_key(core),
        )


def _style_key(node: Node) -> tuple[str, str]:
    return node.tag, node.names


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars
