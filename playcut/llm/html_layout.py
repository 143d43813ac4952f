"""Parse possibly malformed HTML into text blocks and a tree of their containers."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout role.
_SECTION_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_GROUP_TAGS = frozenset("blockquote details dl figure ol table ul".split())
_LINE_TAGS = frozenset(
    "address caption dd dt fieldset figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary th tr".split()
)
_BLOCK_TAGS = _SECTION_TAGS | _GROUP_TAGS | _LINE_TAGS
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "p": _BLOCK_TAGS,
}

# Tags and class/id/role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond responses share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes such as `has-sidebar` or `tag-cookies` describe the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

ROOT_PATH = "body"
MAX_PATH_DEPTH = 8
# Fraction of a section's score propagated to its parent, which favors the most specific container.
# Sections inside an article propagate their full score, so the headline is kept even if the body is deeply nested.
INHERITED_SHARE = 0.5
ARTICLE_BONUS = 3.0
CONTENT_BONUS = 1.5
INSIDE_FURNITURE = 0.1
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMBER = re.compile(r"[0-9]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Container:
    """An HTML element that contains text blocks.

    Attributes:
        parent: Index of the parent container.
        path: Tags and first classes of its ancestors and itself. Digits are stripped from class names so that pages
            with the same template share paths.
        is_furniture: Whether its markup or link density marks it as boilerplate, such as a menu or an ad.
        bonus: Score multiplier derived from its markup.
        passes_on: Fraction of its score propagated to its parent.
        chars: Length of the text directly inside it.
        link_chars: How many of those characters are link text.
        n_links: Number of links directly inside it.
    """

    parent: int
    path: str
    is_furniture: bool = False
    bonus: float = 1.0
    passes_on: float = 1.0
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0


class _OpenElement(NamedTuple):
    tag: str
    container: int
    block_depth: int


class Layout:
    """A parsed page.

    Attributes:
        containers: All containers, starting with the root, with parents before their children.
        blocks: `(container index, decoded text)` for each block, in document order, with whitespace collapsed.
    """

    def __init__(self, html: str) -> None:
        self.containers = [Container(parent=0, path=ROOT_PATH)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        for text, is_end_tag, tag, attributes in _tokenize(
            _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        ):
            if text:
                self._add_text(unescape(text))
            if is_end_tag:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()
        self._mark_menus()

    def best_path(self, excluded_paths: Collection[str] = ()) -> str:
        """Return the path of the container with the highest weighted non-link text length. Ties go to the first."""
        is_excluded = self._dropped(excluded_paths)
        text_scores = [
            container.chars - container.link_chars for container in self.containers
        ]
        for index, container in self.innermost_first():
            text_scores[index] = 0 if is_excluded[index] else text_scores[index]
            text_scores[container.parent] += container.passes_on * text_scores[index]
        weights = [1.0] * len(text_scores)
        for index, container in enumerate(self.containers):
            weights[index] = (
                INSIDE_FURNITURE if is_excluded[index] else weights[container.parent]
            )
        scores = [
            text_scores[index] * weights[index] * container.bonus
            for index, container in enumerate(self.containers)
        ]
        return self.containers[scores.index(max(scores))].path

    def text_under(self, path: str, excluded_paths: Collection[str] = ()) -> str:
        """Return the text of all containers at `path`, skipping nested boilerplate and excluded paths."""
        is_excluded = self._dropped(excluded_paths)
        is_included = [False] * len(self.containers)
        for index, container in enumerate(self.containers):
            is_included[index] = (
                container.path == path or is_included[container.parent]
            ) and not is_excluded[index]
        return " ".join(text for index, text in self.blocks if is_included[index])

    def innermost_first(self) -> list[tuple[int, Container]]:
        """Return `(index, container)` for all non-root containers, with children before their parents."""
        return list(enumerate(self.containers))[:0:-1]

    def _dropped(self, excluded_paths: Collection[str]) -> list[bool]:
        return [
            container.is_furniture or container.path in excluded_paths
            for container in self.containers
        ]

    def _add_text(self, text: str) -> None:
        _, index, block_depth = self._open[-1]
        if index == self._open[block_depth].container:
            self._pending.append(text)
            if self._depths["a"]:
                self.containers[index].link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                index = self._open[self._open[-1].block_depth].container
                self.blocks.append((index, text))
                self.containers[index].chars += len(text)
            self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "a":
            self._end(tag)
            self.containers[self._open[-1].container].n_links += 1
        if (
            tag in _NON_NESTING_TAGS
            or tag not in _BLOCK_TAGS
            and _is_self_closing(attributes)
        ):
            return
        _, index, block_depth = self._open[-1]
        if container := self._container_for(tag, attributes, index):
            index = len(self.containers)
            self.containers.append(container)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, index, len(self._open) if tag in _BLOCK_TAGS else block_depth
            )
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if (depths := self._depths[tag]) and (
            tag in _BLOCK_TAGS or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _container_for(
        self, tag: str, attributes: str, parent: int
    ) -> Container | None:
        """Build a container for a section, group or boilerplate element. Return None for any other element."""
        if not (
            attributes
            or tag in _SECTION_TAGS
            or tag in _GROUP_TAGS
            or tag in _BOILERPLATE_TAGS
        ):
            return None
        name, words, is_hidden = _parse_attributes(tag, attributes)
        in_article = (
            self._depths["article"]
            or self._depths["main"]
            or words & _CONTENT_WORDS - {"main"}
        )
        is_page_header = (tag == "header" or "header" in words) and not in_article
        has_boilerplate_name = tag != "main" and not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or has_boilerplate_name
            or is_hidden
        )
        if not (is_boilerplate or tag in _SECTION_TAGS or tag in _GROUP_TAGS):
            return None
        segments = [
            *self.containers[parent].path.split(" ")[1 - MAX_PATH_DEPTH :],
            f"{tag}.{name}" if name else tag,
        ]
        bonus = (
            ARTICLE_BONUS
            if tag == "article"
            else CONTENT_BONUS if {tag, *words} & _CONTENT_WORDS else 1.0
        )
        is_standalone = (
            tag == "article" or tag in _SECTION_TAGS and not self._depths["article"]
        )
        return Container(
            parent,
            " ".join(segments),
            is_boilerplate,
            bonus,
            INHERITED_SHARE if is_standalone else 1.0,
        )

    def _mark_menus(self) -> None:
        """Mark containers with several links and little other text as boilerplate, regardless of tag or class."""
        n_links = [container.n_links for container in self.containers]
        prose_scores = [
            MENU_LINK_SHARE * c.chars - c.link_chars - c.n_links
            for c in self.containers
        ]
        for index, container in self.innermost_first():
            container.is_furniture |= (
                n_links[index] >= MENU_LINKS and prose_scores[index] <= 0
            )
            if not container.is_furniture:
                n_links[container.parent] += n_links[index]
                prose_scores[container.parent] += prose_scores[index]


def _tokenize(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield `(preceding text, closing slash, tag, attributes)` for each markup token. Any field may be empty."""
    position = 0
    while markup := _MARKUP.search(html, position):
        text = html[position : markup.start()]
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not is_end_tag
            and not _is_self_closing(attributes)
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
        yield text, is_end_tag, tag, attributes
    yield html[position:], "", "", ""


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _parse_attributes(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's first class, id or role with digits stripped, its keywords, and whether it is hidden.

    If the element is clearly marked as content, names with unknown words, such as `ad-supported`, are ignored.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name
        for attribute in ("class", "id", "role")
        for name in values.get(attribute, "").split()
    ]
    word_sets = [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]
    if tag == "article" or any(
        parts and parts <= _CONTENT_WORDS for parts in word_sets
    ):
        word_sets = [
            parts for parts in word_sets if parts - _CONTENT_WORDS <= _BOILERPLATE_WORDS
        ]
    words = {
        word
        for parts in word_sets
        if _MODIFIER_WORDS.isdisjoint(parts)
        for word in parts
    }
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _NUMBER.sub("", names[0]) if names else "", words, is_hidden
