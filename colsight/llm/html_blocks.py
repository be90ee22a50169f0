"""Split possibly malformed HTML into text blocks with their root-to-leaf tag paths."""

import html
import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from typing import NamedTuple

from colsight.llm.html_roles import (
    CONTAINERS,
    HEADINGS,
    SUBHEADINGS,
    Role,
    link_target,
    marking,
    word_set,
)

# HTML elements grouped by how they split text.
_FLOW_TAGS = word_set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "ol p pre summary table tbody tfoot th thead tr ul"
)
_VOID_TAGS = word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = word_set(
    "iframe noembed noframes noscript script style textarea title"
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open `p`.
_IMPLICITLY_CLOSED_BY = {
    "li": word_set("li"),
    "dd": word_set("dd dt"),
    "dt": word_set("dd dt"),
    "td": word_set("td th"),
    "th": word_set("td th"),
    "tr": word_set("td th tr"),
    "main": word_set("aside header li nav ul"),
}
# Boilerplate with a headline and this many characters of its own may be a misclassified article.
_MIN_ARTICLE_LENGTH = 200

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios)(?: \(\d+\))?:?|\d+ (?:comment|responses?|repl(?:y|ies))",
    re.IGNORECASE,
)
# A count or a "leave a reply" prompt distinguishes a comment section from an article section.
_COUNT_OR_INVITATION = re.compile(r"\d|leave", re.IGNORECASE)
_HOME_PAGE = re.compile(r"(?:(?:https?:)?//[^/]*)?/?(?:index\.\w+)?")


class Element(NamedTuple):
    """An open element, where `path` is the id of its tag path.

    `container`, `article` and `fence` are the ids of the nearest enclosing layout element, article
    element and boilerplate region, including the element itself; 0 means none.
    """

    tag: str
    path: int
    container: int
    article: int
    fence: int
    role: Role


class Block(NamedTuple):
    """The text between two block-level tags, and the number of its characters inside links."""

    text: str
    linked: int
    element: Element


@dataclass(slots=True)
class _BoilerplateRegion:
    """A boilerplate region within `parent`, with statistics on the text it excluded."""

    parent: Element
    certain: bool
    heads: Role | None = None
    characters: int = 0
    has_headline: bool = False


class Page:
    """A parsed page: its `blocks` in document order and the parent element of each container.

    `kinds` holds the path id of each container that is a section or has a name, and 0 otherwise.
    `whole` holds the containers that span the whole page: the root, `html` and `body`.

    A tag path is the chain of block-level tags from the root, with the class and id of each
    container. Inline tags are omitted, so a sentence is kept or dropped as a unit. Parsing takes
    linear time and uses no recursion, even for deeply nested or malformed markup.
    """

    def __init__(self, markup: str):
        self._read(markup, overruled=frozenset())
        if misclassified := self._misnamed_fences():
            self._read(markup, overruled=misclassified)

    def _read(self, markup: str, overruled: Set[int]) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("", 0, 0, 0, 0, Role.UNMARKED)]
        self.parents: list[Element] = self._stack[:]
        self.kinds, self.whole = [0], {0}
        self._characters: Counter[int] = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._fences: dict[int, _BoilerplateRegion] = {}
        self._overruled = overruled
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._position = 0
        # Container ids follow opening order, so an open container with a higher id has no text yet.
        self._last_filled = 0
        # Attributes of the currently open link, if any.
        self._link = ""
        while match := _MARKUP.search(markup, self._position):
            if match.start() > self._position:
                self._text(markup[self._position : match.start()])
            self._position = match.end()
            closing, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                self._position = (
                    _RAW_TEXT_END_PATTERNS[tag].search(markup, self._position).start()
                )
        self._text(markup[self._position :])
        self._end_block()

    def _misnamed_fences(self) -> set[int]:
        """Return the ids of boilerplate regions that exclude an article on heuristics alone.

        A region counts as an article if it has a headline and more text than all the page's blocks,
        and the content extracted so far has no headline.
        """
        candidates = [
            key for key, r in self._fences.items() if r.has_headline and not r.certain
        ]
        elements = (block.element for block in self.blocks)
        if not candidates or any(
            e.tag == "h1" and e.role > Role.UNMARKED for e in elements
        ):
            return set()
        region_id = max(
            candidates, key=lambda candidate: self._fences[candidate].characters
        )
        content_length = sum(len(block.text) - block.linked for block in self.blocks)
        if self._fences[region_id].characters < max(
            content_length, _MIN_ARTICLE_LENGTH
        ):
            return set()
        misclassified = set()
        while region_id and not self._fences[region_id].certain:
            misclassified.add(region_id)
            region_id = self._fences[region_id].parent.fence
        return misclassified

    def _text(self, text: str) -> None:
        if self._stack[-1].role < Role.UNMARKED:
            if not self._link:
                self._fences[self._stack[-1].fence].characters += len(text.strip())
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        if self._link and not self._links_to_itself():
            self._linked += len(text.strip())

    def _links_to_itself(self) -> bool:
        """Return whether the open link is a heading's permalink.

        Headings link to their own anchor and headlines to their article, whereas logos link to the
        home page.
        """
        tag = self._stack[-1].tag
        if tag not in HEADINGS:
            return False
        target = link_target(self._link)
        return (
            target.startswith("#") or tag == "h1" and not _HOME_PAGE.fullmatch(target)
        )

    def _open(self, tag: str, attributes: str) -> None:
        is_block = tag in CONTAINERS or tag in _FLOW_TAGS
        if is_block:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._stack[-1].tag)
        elif tag == "br":
            self._text(" ")
        elif tag == "a":
            self._link = attributes if "href" in attributes.lower() else ""
        if tag not in _VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            self._enter(tag, attributes, is_block)

    def _enter(self, tag: str, attributes: str, is_block: bool) -> None:
        name, own_role, is_certain, header_min_role = marking(tag, attributes)
        _, path, container, article, region_id, role = parent = self._stack[-1]
        # Per the HTML standard, an article nested after another article's text is a comment on it.
        if tag == "article" and 0 < article <= self._last_filled:
            own_role = Role.FURNITURE
        # In code blocks, class names such as `comment` are only for syntax highlighting.
        if (
            self._position in self._overruled
            or self._open_tags["pre"]
            and not is_certain
        ):
            own_role = Role.ARTICLE if tag == "article" else Role.UNMARKED
        if is_block:
            path = self._paths.setdefault((path, tag, name), len(self._paths) + 1)
        elif own_role != Role.FURNITURE and not self._open_tags[tag]:
            return
        if tag in CONTAINERS:
            container = len(self.parents)
            article = container if tag == "article" else article
            self.parents.append(parent)
            self.kinds.append(path if name or tag == "section" else 0)
            if tag in ("html", "body"):
                self.whole.add(container)
        if tag in HEADINGS and role < Role.UNMARKED:
            self._fences[region_id].has_headline |= tag == "h1"
            role = self._role_of_heading(tag, parent)
        is_nested_header = (
            header_min_role and role < Role.UNMARKED and self._fences[region_id].heads
        )
        if own_role < Role.UNMARKED and not is_nested_header:
            region_id = self._position
            self._fences[region_id] = _BoilerplateRegion(
                parent, is_certain, header_min_role
            )
        self._stack.append(
            Element(tag, path, container, article, region_id, own_role.within(role))
        )
        self._open_tags[tag] += 1

    def _role_of_heading(self, tag: str, parent: Element) -> Role:
        """Resolve the role of a heading inside a boilerplate region.

        Headings in an article's own headers, and a headline that starts it, count as content.
        """
        region = self._fences[parent.fence]
        outer = region.parent
        starts_article = (
            tag == "h1" and outer.article == parent.article > self._last_filled
        )
        in_article_header = region.heads and outer.role >= region.heads
        return outer.role if starts_article or in_article_header else parent.role

    def _close(self, tag: str) -> None:
        if tag in CONTAINERS or tag in _FLOW_TAGS:
            self._end_block()
            self._link = ""
        elif tag == "a":
            self._link = ""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = next(
                item for item in reversed(self._stack) if item.role >= Role.UNMARKED
            )
            if self._opens_comments(element, text):
                self._fence_off(element.container)
            else:
                self.blocks.append(Block(text, min(self._linked, len(text)), element))
                self._last_filled = max(self._last_filled, element.container)
                self._characters[element.container] += len(text)
        self._parts, self._linked = [], 0

    def _opens_comments(self, element: Element, text: str) -> bool:
        """Return whether a block starts a comment section, in its own container or after text."""
        if element.tag not in SUBHEADINGS or not _COMMENTS_HEADING.fullmatch(text):
            return False
        if element.container > self._last_filled:
            return bool(self.blocks)
        follows_text = (
            element.container
            and self._characters[element.container] >= _MIN_ARTICLE_LENGTH
        )
        return bool(follows_text and _COUNT_OR_INVITATION.search(text))

    def _fence_off(self, container: int) -> None:
        """Mark the rest of an open container as boilerplate."""
        depth = len(self._stack) - 1
        while self._stack[depth].container >= container:
            self._stack[depth] = self._stack[depth]._replace(
                fence=-container, role=Role.FURNITURE
            )
            depth -= 1
        self._fences[-container] = _BoilerplateRegion(self._stack[depth], certain=True)
