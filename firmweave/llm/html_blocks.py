"""Parse HTML, including malformed markup, into text blocks with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADINGS, HEADINGS)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same path of tags and classes from the root."""

    parent: TagPath | None
    tag: str
    has_name: bool = False
    named_as_furniture: bool = False
    elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the tag paths (parents before children) and text blocks (in document order, whitespace collapsed)."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath(None, "body", elements=1)]
        self.blocks: list[Block] = []
        # Stack of open elements and their paths. The path is None if the element's text is skipped.
        self._open: list[tuple[str, TagPath | None]] = [("", self.paths[0])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        path = self._open[-1][1]
        if (
            tag in _SKIPPED_TAGS
            or _is_hidden(attributes)
            or tag not in _BLOCK_TAGS
            and _has_boilerplate_name(tag, attributes)
        ):
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            self._push(tag, path and self._step(path, tag, attributes))
        elif self._open_tags[tag]:
            self._push(tag, path)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _step(self, parent: TagPath, tag: str, attributes: dict[str, str]) -> TagPath:
        is_boilerplate = _has_boilerplate_name(tag, attributes)
        if attributes.get("itemprop") == "articleBody":
            tag = "article"
        elif attributes.get("role") in ("main", "article"):
            tag = attributes["role"]
        elif attributes.get("class", attributes.get("id")) in ("header", "site-header"):
            tag = "header"
        # Containers without a class may be unrelated, so each gets its own path.
        key = (
            tag,
            is_boilerplate,
            attributes.get("class")
            or (len(self.paths) if tag in ("div", "td") else ""),
        )
        if key not in parent.children:
            parent.children[key] = TagPath(
                parent, tag, "class" in attributes or "id" in attributes, is_boilerplate
            )
            self.paths.append(parent.children[key])
        parent.children[key].elements += 1
        return parent.children[key]

    def _push(self, tag: str, path: TagPath | None) -> None:
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                path = next(path for _, path in reversed(self._open) if path)
                # Link-only items get a child `a` path so they don't share a path with content items.
                if (
                    path.tag not in HEADINGS
                    and path.tag != "p"
                    and self._link_chars >= len(text)
                ):
                    path = self._step(path, "a", {})
                self.blocks.append(Block(path, text, min(self._link_chars, len(text))))
            self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE.search(
        attributes["style"]
    )
    return (
        bool(hidden_by_style)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore a heading's id, which is usually a slug of its text.
    attr_names = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    if not (
        attr_text := " ".join(
            attributes[name] for name in attr_names if name in attributes
        )
    ):
        return False
    return any(
        word.lower() in _BOILERPLATE_WORDS
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
    )
