"""Parse possibly malformed HTML into a tree of block-level elements and their text blocks."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text flow.
_PARAGRAPH_TAGS = _name_set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl li dt dd figure figcaption"
)
_CONTAINER_TAGS = _name_set(
    "address article aside caption center details dialog div fieldset footer form header hgroup "
    "legend main menu nav search section summary table tbody td tfoot th thead tr"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Tags, and keywords in a class, id or ARIA role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav search")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget"
)
# Names like "has-sidebar" or "tag-social" describe the page or topic, not the element itself.
_QUALIFIERS = _name_set("category has no tag with")
_ARTICLE_WORDS = _name_set("article entry post story")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_MAX_CACHED_LENGTH = 500


class Role(IntEnum):
    """The semantic role of an element, inferred from its own markup."""

    CONTAINER, PARAGRAPH, ARTICLE, FURNITURE = range(4)


@dataclass(slots=True)
class Element:
    """A node in a site's layout. `key` is a hash of its path, so it is stable across pages."""

    key: int
    parent: int
    role: Role
    in_article: bool
    children: dict[str, list[int]] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """Contiguous text directly inside an element, with the number of characters inside links."""

    element: int
    text: str
    linked: int


class Outline:
    """A parsed page: `elements` with parents first, and text `blocks` in document order.

    Siblings with the same label are distinguished by position, except inside an article, where
    their count varies across pages and they are merged into one element.
    """

    def __init__(self, html: str, site: int = 0):
        self.elements = [Element(site, -1, Role.CONTAINER, False)]
        self.blocks: list[Block] = []
        # Stack of open (tag, element index) pairs. The index is None for hidden content.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._depths: dict[str, int] = {}
        self._pending: list[str] = []
        self._in_link, self._linked = False, 0
        self._read(_OVERLONG_REFERENCE.sub("&#65533", html))

    def _read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
        self._add_text(html[pos:])
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and self._open[-1][1] is not None:
            self._pending.append(unescape(text))
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        element = self._open[-1][1]
        if self._pending and element is not None:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(Block(element, text, min(self._linked, len(text))))
            self._pending, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._end_block()
            self._add_text(" " * (tag == "br"))
            return
        if tag in ("html", "head", "body"):
            return
        self._in_link |= tag == "a"
        classify = (
            _classify_tag
            if len(attributes) > _MAX_CACHED_LENGTH
            else _classify_tag_cached
        )
        label, role = classify(tag, attributes)
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif role is not None or attributes.endswith("/"):
            # Only track an inline tag if its end tag could be mistaken for a hidden element's.
            if self._depths.get(tag) and not attributes.endswith("/"):
                self._push(tag, None)
            return
        if role is None or self._open[-1][1] is None:
            self._push(tag, None)
        else:
            self._end_block()
            self._push(tag, self._child(self._open[-1][1], label, role))

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._depths.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _push(self, tag: str, element: int | None) -> None:
        self._open.append((tag, element))
        self._depths[tag] = self._depths.get(tag, 0) + 1

    def _close(self) -> str:
        self._end_block()
        tag, _ = self._open.pop()
        self._depths[tag] -= 1
        return tag

    def _child(self, parent_index: int, label: str, role: Role) -> int:
        parent = self.elements[parent_index]
        siblings = parent.children.setdefault(label, [])
        if not (siblings and parent.in_article):
            # An article's header contains its title; any other header is site boilerplate.
            words = set(label.split())
            has_article_context = (
                parent.in_article or self._depths.get("main") or words & _ARTICLE_WORDS
            )
            if "header" in words and not has_article_context:
                role = Role.FURNITURE
            key = xxh64_intdigest(f"{parent.key} {len(siblings)} {label}".encode()) >> 1
            siblings.append(len(self.elements))
            in_article = parent.in_article or role is Role.ARTICLE
            self.elements.append(Element(key, parent_index, role, in_article))
        return siblings[-1]


def _classify_tag(tag: str, attributes: str) -> tuple[str, Role | None]:
    """Return a start tag's label (without digits) and role, which is None if hidden or ignored."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return tag, None
    label_text = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    words = [word.lower() for word in _LABEL_WORD.findall(label_text)]
    unqualified_words = {
        word for prev, word in zip(["", *words], words) if prev not in _QUALIFIERS
    }
    if (
        tag in _BOILERPLATE_TAGS
        or unqualified_words & _BOILERPLATE_WORDS
        and tag != "main"
    ):
        role = Role.FURNITURE
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        role = Role.ARTICLE
    else:
        role = Role.PARAGRAPH if tag in _PARAGRAPH_TAGS else Role.CONTAINER
    return " ".join([tag, *words]), role


_classify_tag_cached = lru_cache(maxsize=4096)(_classify_tag)
