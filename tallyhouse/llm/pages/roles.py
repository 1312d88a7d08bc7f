"""Infer an HTML element's role in the page from its tag, class and id."""

from __future__ import annotations

import re
from functools import lru_cache

# Maps each role to its semantic tags and the keywords that commonly mark it in a class name or id.
# A * is a wildcard for zero or more letters.
BOILERPLATE_ROLES = {
    "hidden": ("", r"(?<!-)hidden(?!-)|visually-hidden|sr-only"),
    "comment": (
        "",
        "comment(?:s|list|box|form)?|discussion|disqus|repl(?:y|ies)|respon(?:d|ses)",
    ),
    "advert": ("", "ads?|adbox|adsbygoogle|adslot|advert*|promo*|sponsor*"),
    "notice": (
        "dialog",
        "alert*|consent|cookie*|dialog|gdpr|modal|notices?|paywall|popup",
    ),
    "form": ("button fieldset form label", "login|newsletter|search|signup|subscri*"),
    "menu": ("menu nav", "*crumbs?|*menu*|*nav|navbar|navigation|pager|pagination"),
    "sidebar": (
        "aside",
        "aside|complementary|popular|rail|side|sidebar*|trending|widgets?",
    ),
    "extras": (
        "",
        "byline|meta|recommended|related|share|sharing|social|tags|teasers?|toolbar",
    ),
    "footer": ("footer", "colophon|contentinfo|copyright|foot|*footer|legal"),
    "header": ("header", "banner|head|*header|logo|masthead|topbar"),
}
CONTENT_ROLES = {
    "article": ("article", "article*|entry|post|story"),
    "main": ("main", "*content|main"),
}
_ROLES = {
    role: (
        tags.split(),
        re.compile(f"(?<![a-z0-9])(?:{words.replace('*', '[a-z]*')})(?![a-z])"),
    )
    for role, (tags, words) in (BOILERPLATE_ROLES | CONTENT_ROLES).items()
}
SEMANTIC_TAGS = frozenset(tag for tags, _ in _ROLES.values() for tag in tags)
# Class names that describe a page's state or topic rather than the element's role.
_MODIFIER_RE = re.compile(
    r"(?<![a-z])(?:(?:category|has|no|tag|with)[-_]\S+|[a-z]+[-_](?:open|closed|(?:en|dis)abled)\b)"
)
# Words that accompany a role keyword in headings such as "Related posts" or "Leave a reply".
_GENERIC_WORDS = frozenset(
    "a add also and by join leave links media more most now on our page posts reader stories the"
    " this to up us user your".split()
)
# Captions that identify a container's role when its markup doesn't.
_CAPTION_RE = re.compile(
    r"(?P<comment>(?:(?:reader|user) )?comments(?: \(\d+\))?|\d+ (?:comments?|replies|responses)"
    r"|leave a (?:comment|reply))"
    r"|(?P<extras>related (?:articles|posts|stories)|share this)"
    r"|(?P<advert>advertisement|sponsored(?: content)?)",
    re.IGNORECASE,
)
# Boilerplate keywords that site builders also use on containers that wrap the article body.
_WIDGET_OR_PAYWALL_RE = re.compile("widgets?|paywall")
_LETTERS_RE = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=4096)
def role_of(tag: str, names: str) -> str | None:
    """Return the first role matching the tag or class/id names; boilerplate takes precedence."""
    names = _MODIFIER_RE.sub("", names)
    matches = (
        role
        for role, (tags, regex) in _ROLES.items()
        if tag in tags or regex.search(names)
    )
    return next(matches, None)


def get_caption_role(text: str) -> str | None:
    match = _CAPTION_RE.fullmatch(text.removesuffix(":"))
    return match and match.lastgroup


def is_plain_container(tag: str, names: str) -> bool:
    """Return whether the element has no boilerplate role, ignoring widget and paywall keywords."""
    return role_of(tag, _WIDGET_OR_PAYWALL_RE.sub("", names)) not in BOILERPLATE_ROLES


def strip_heading_anchor(names: str, heading: str) -> str:
    """Remove class/id names that are just the slug of a topical heading, e.g. "social-effects"."""
    words = _LETTERS_RE.findall(heading.lower())
    if all(word in _GENERIC_WORDS or role_of("", word) for word in words):
        return names
    slug = "".join(words)
    return " ".join(
        name for name in names.split() if "".join(_LETTERS_RE.findall(name)) != slug
    )
