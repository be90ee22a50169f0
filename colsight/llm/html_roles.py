"""Classify HTML elements as content or boilerplate by tag, class, id and ARIA role."""

import re
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


def word_set(text: str) -> frozenset[str]:
    """Return the set of whitespace-separated words in `text`."""
    return frozenset(text.split())


# HTML elements grouped by purpose.
CONTAINERS = word_set(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td"
)
SUBHEADINGS = word_set("h2 h3 h4 h5 h6")
HEADINGS = SUBHEADINGS | {"h1"}
_BOILERPLATE_TAGS = word_set(
    "aside audio button canvas dialog footer header label menu nav object search select svg "
    "template video"
)
# ARIA roles that indicate boilerplate.
_BOILERPLATE_ROLES = word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search "
    "toolbar"
)
# Keywords in a class or id that indicate boilerplate.
_BOILERPLATE_WORDS = word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "respond responses share sidebar signup social sponsor sponsored subscribe toolbar widget"
)
# Compound boilerplate keywords, such as `topnav` and `cookiebar`.
_BOILERPLATE_COMPOUND = re.compile(
    r"(?:main|page|side|site|sub|top)(?:bar|footer|menu|nav)|(?:main|site|top)header"
    r"|(?:ad|comment|cookie|footer|menu|nav|share)(?:area|banner|bar|box|form|links|notice|slot)"
)
# Keywords that mark a header as part of the article, as in `post-header`.
_ARTICLE_WORDS = word_set("article entry post story")
# An element named with only these words, such as `content-sidebar-wrap`, may wrap the whole page.
_LAYOUT_WORDS = word_set(
    "ads and container content enabled fixed footer header layout left main menu nav page right "
    "sidebar site sticky with wrap wrapper"
)
# Class names that describe a state or a topic, such as `has-sidebar` and `comments-open`.
_MODIFIER = re.compile(
    r"\A(?:has|is|no|with|category|tag)-|-(?:open|closed|collapsed|expanded)\Z"
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Role(IntEnum):
    """The purpose of an element, inferred from the tags and names along its path.

    `FURNITURE` is boilerplate. A `WRAPPER` is treated as boilerplate unless it contains an article
    or main element, since some sites wrap the whole page in a form.
    """

    FURNITURE = 0
    WRAPPER = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4

    def within(self, parent_role: "Role") -> "Role":
        """Return the effective role when an element with this role is nested in `parent_role`."""
        if self == Role.UNMARKED or parent_role == Role.FURNITURE:
            return parent_role
        return self if self < Role.UNMARKED else max(parent_role, self)


class ElementAnnotation(NamedTuple):
    """The name that an element adds to its tag path, and the element's own role.

    `certain` is true for roles based on tags, ARIA roles or visibility. A class or id is only a
    heuristic, since authors choose them freely. For a boilerplate header, `heads` is the minimum
    role the surrounding text must have for the header to count as belonging to it.
    """

    name: str
    role: Role
    certain: bool
    heads: Role | None = None


@lru_cache(maxsize=16)
def link_target(attributes: str) -> str:
    """Extract the `href` from a link's raw attribute string."""
    return _parse_attributes(attributes).get("href", "")


@lru_cache(maxsize=1024)
def marking(tag: str, attributes: str) -> ElementAnnotation:
    """Classify a start tag from its name and raw attribute string."""
    values = _parse_attributes(attributes)
    if tag in HEADINGS:
        # A heading's id is just a slug of its text, as in `related-work`.
        values.pop("id", None)
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    name = " ".join(names) if tag in CONTAINERS else ""
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    if tag in ("html", "body"):
        return ElementAnnotation(name, Role.UNMARKED, True)
    if tag == "main" or values.get("role") == "main":
        return ElementAnnotation(name, Role.MAIN, True)
    if values.get("role") in _BOILERPLATE_ROLES or is_hidden:
        return ElementAnnotation(name, Role.FURNITURE, True)

    base_names = " ".join(part for part in names if not _MODIFIER.search(part))
    words = {word.lower() for word in _NAME_WORD.findall(base_names)}
    boilerplate_hints = {
        word
        for word in words
        if word in _BOILERPLATE_WORDS or _BOILERPLATE_COMPOUND.fullmatch(word)
    }
    boilerplate_hints |= {tag} & _BOILERPLATE_TAGS
    header_min_role = None
    if boilerplate_hints == {"header"}:
        header_min_role = Role.UNMARKED if words & _ARTICLE_WORDS else Role.MAIN
    if tag in _BOILERPLATE_TAGS:
        return ElementAnnotation(name, Role.FURNITURE, True, header_min_role)
    if boilerplate_hints and not (header_min_role and tag in HEADINGS):
        is_layout = tag in CONTAINERS and len(words) > 1 and words <= _LAYOUT_WORDS
        return ElementAnnotation(
            name, Role.WRAPPER if is_layout else Role.FURNITURE, False, header_min_role
        )
    if tag == "article" or values.get("itemprop") == "articleBody":
        return ElementAnnotation(name, Role.ARTICLE, False)
    # While a modal is open, the rest of the page may be hidden from screen readers.
    if tag == "form" or values.get("aria-hidden") == "true":
        return ElementAnnotation(
            name, Role.WRAPPER if tag in CONTAINERS else Role.FURNITURE, False
        )
    return ElementAnnotation(name, Role.UNMARKED, False)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
