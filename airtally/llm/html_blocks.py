"""Parse HTML into blocks of visible text and track their enclosing elements. Accepts any input, even if malformed."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block of text.
_BLOCK_LEVEL = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Elements that have no content and no end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither parsed as markup nor displayed.
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Controls and embedded media, whose text is not part of the page content.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds the lowercased words of its ``class``, ``id`` and ``itemprop`` attributes."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    role: str = ""
    names: frozenset[str] = frozenset()
    is_link: bool = False
    is_mute: bool = False
    # The nearest block-level ancestor.
    container: "Element | None" = field(default=None, repr=False)


@dataclass
class Block:
    """Whitespace-normalized text with its link density (fraction of text in links) and block-level element."""

    text: str
    link_density: float
    element: Element


class Page:
    """A parsed page. ``blocks`` are in document order, and ``elements`` lists parents before their children."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._texts, self._linked = [], []
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in _RAW_END:
                end = _RAW_END[tag].search(html, position)
                position = (
                    position
                    if attributes.endswith("/")
                    else end.end() if end else len(html)
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_LEVEL:
            self._end_block()
            while self._box().tag == "p" or self._box().tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._box().tag)
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID or (
            attribute_text.endswith("/") and tag not in _BLOCK_LEVEL and tag != "a"
        ):
            return
        parent = self._open
        element = Element(
            tag,
            parent,
            is_link=parent.is_link,
            is_mute=parent.is_mute or tag in _NON_CONTENT_TAGS,
        )
        element.container = self._box()
        if attribute_text:
            _read_attributes(element, attribute_text)
        self.elements.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._open.tag in _BLOCK_LEVEL:
                self._end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _box(self) -> Element:
        return self._open if self._open.tag in _BLOCK_LEVEL else self._open.container

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open.is_mute:
            self._texts.append(_decode_entities(raw_text))
            if self._open.is_link:
                self._linked.append(self._texts[-1])

    def _end_block(self) -> None:
        if self._texts:
            if words := "".join(self._texts).split():
                text = " ".join(words)
                link_text = "".join("".join(self._linked).split())
                self.blocks.append(
                    Block(
                        text, len(link_text) / (len(text) - len(words) + 1), self._box()
                    )
                )
            self._texts, self._linked = [], []


def _read_attributes(element: Element, attribute_text: str) -> None:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "itemprop"))
    element.names = frozenset(map(str.lower, _NAME_PART.findall(names)))
    element.role = attributes.get("role", "").lower()
    element.is_link |= element.tag == "a" and "href" in attributes
    element.is_mute |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
    element.is_mute |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


def _decode_entities(raw_text: str) -> str:
    # Python rejects integer strings with thousands of digits. Truncating to nine is safe: no code point is that large.
    return unescape(
        re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", raw_text)
        if "&#" in raw_text
        else raw_text
    )
