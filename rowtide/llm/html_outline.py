"""Parse an HTML page into text blocks and the hashed subtrees that contain them.

Like a browser, the parser tolerates unclosed paragraphs and list items, unmatched end tags, and
truncated pages. It uses an explicit stack and runs in linear time at any nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# HTML tags, grouped by how they are parsed.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate markers: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu nav navbar navigation newsletter notice popup promo related share sidebar sponsor sponsored
    subscribe""".split()
)
# A class such as "has-sidebar" describes layout state and does not mark the element as a sidebar.
_STATE_WORDS = frozenset("has is no with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?![^\s/>]) .*? (?:</(?P=raw)(?![^\s/>])[^>]*+>? | \Z)
            | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects very long integer strings, and such values are not valid code points anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element and the range of text blocks it contains."""

    name: str
    first_block: int
    end_block: int = 0
    # Number of elements marked as boilerplate among this element and its ancestors.
    chrome_depth: int = 0
    # 2 inside an article, 1 elsewhere inside the main element, else 0.
    article_rank: int = 0
    is_hidden: bool = False
    # Hash of the tag name plus the element's text and child block hashes in document order.
    digest: int = 0


@dataclass
class Outline:
    """A page's text blocks, the parent element of each, and the block elements that contain text."""

    blocks: list[str] = field(default_factory=list)
    parents: list[Element] = field(default_factory=list)
    subtrees: list[Element] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse an HTML page into an outline. The last subtree is the whole page."""
    parser, position = _OutlineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, slash, name, attributes = markup.groups()
        if slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


class _OutlineParser:
    def __init__(self):
        self._outline = Outline()
        self._open = [Element("", 0)]
        self._open_blocks = self._open.copy()
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []

    def text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._pending.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def start_tag(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if name in _BREAK_TAGS and not self._open[-1].is_hidden:
            self._end_block()
        is_self_closing = not is_block and attributes[-2:] in ("/", " /", '"/')
        if (
            is_self_closing
            or name in _BREAK_TAGS
            or name in _VOID_TAGS
            or name in ("html", "head")
        ):
            return
        if is_block:
            while (
                open_tag := self._open_blocks[-1].name
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(name, ()):
                self.end_tag(open_tag)
            self._end_block()
        parent = self._open[-1]
        is_boilerplate, article_rank, is_hidden = _classify_element(
            name, attributes, parent.article_rank > 0
        )
        element = Element(
            name,
            len(self._outline.blocks),
            chrome_depth=parent.chrome_depth + is_boilerplate,
            article_rank=max(parent.article_rank, article_rank),
            is_hidden=parent.is_hidden
            or is_hidden
            or (is_boilerplate and not is_block),
        )
        self._open.append(element)
        self._n_open[name] += 1
        if is_block:
            self._open_blocks.append(element)

    def end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS and self._n_open[name]:
            self._end_block()
            while self._close().name != name:
                pass
        elif self._n_open[name]:
            # An inline end tag does not close a nested block element unless that block is hidden.
            while (
                self._open[-1].is_hidden or self._open[-1].name not in _BLOCK_TAGS
            ) and self._close().name != name:
                pass

    def finish(self) -> Outline:
        self._end_block()
        while self._open:
            self._close()
        return self._outline

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            parent = self._open_blocks[-1]
            parent.digest = xxhash.xxh3_64_intdigest(text, parent.digest)
            self._outline.blocks.append(text)
            self._outline.parents.append(parent)
        self._pending.clear()

    def _close(self) -> Element:
        element = self._open.pop()
        self._n_open[element.name] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
            element.end_block = len(self._outline.blocks)
            if element.end_block > element.first_block:
                element.digest = (
                    xxhash.xxh3_64_intdigest(element.name, element.digest) >> 1
                )
                self._outline.subtrees.append(element)
                for parent in self._open_blocks[-1:]:
                    parent.digest = xxhash.xxh3_64_intdigest(
                        element.digest.to_bytes(8), parent.digest
                    )
        return element


def _classify_element(
    name: str, attributes: str, in_article: bool
) -> tuple[bool, int, bool]:
    """Return ``(is_boilerplate, article_rank, is_hidden)`` for an element. Non-prose elements count as hidden."""
    attr_values = (
        {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    role = attr_values.get("role")
    article_rank = (
        2
        if "article" in (name, role) or attr_values.get("itemprop") == "articlebody"
        else int("main" in (name, role))
    )
    boilerplate_markers = {name} & _BOILERPLATE_TAGS
    if name not in ("body", "main") and ("class" in attr_values or "id" in attr_values):
        for (
            token
        ) in f"{attr_values.get('class', '')} {attr_values.get('id', '')}".replace(
            "_", "-"
        ).split():
            words = token.split("-")
            if _STATE_WORDS.isdisjoint(words):
                boilerplate_markers |= {words[0], words[-1]} & _BOILERPLATE_KEYWORDS
    # A header inside an article contains its title, so it is not boilerplate.
    if in_article:
        boilerplate_markers.discard("header")
    is_hidden = (
        name in _NON_PROSE_TAGS
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
    )
    return (
        bool(boilerplate_markers) or role in _BOILERPLATE_ROLES,
        article_rank,
        is_hidden,
    )
