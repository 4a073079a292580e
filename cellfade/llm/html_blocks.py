"""Parse a web page into visible text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their effect on text layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_NON_BREAKING_TAGS = _INLINE_TAGS | _IGNORED_TAGS | _VOID_TAGS - {"hr"}
# Some end tags are optional. Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(eq=False)
class Element:
    """A DOM element. ``names`` contains the lowercase tokens of its class, id, role and itemprop attributes."""

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False

    def __post_init__(self) -> None:
        # This element if it is block-level, otherwise its nearest block-level ancestor.
        self.box = self.parent.box if self.tag in _NON_BREAKING_TAGS else self


@dataclass
class Block:
    """A text block with its enclosing block-level element (``box``) and character counts per element (``holds``)."""

    text: str
    box: Element
    holds: Counter


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse HTML into blocks (document order) and elements (parents first). Decode entities and collapse whitespace."""
    parser = _BlockParser()
    # Treat marked sections (e.g. conditional comments) as comments, as browsers do. HTMLParser can fail on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("#page")]
        self._current = self.elements[0]
        self._n_open = Counter()
        self._follows_break = False
        self._parts: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _NON_BREAKING_TAGS:
            while (
                self._current.box.tag == "p"
                or self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                if self._current.is_hidden and not self._current.box.is_hidden:
                    break
                self.handle_endtag(self._current.box.tag)
            if not self._current.is_hidden:
                self.end_block()
        if tag == "br" and not self._current.is_hidden:
            self._break_line()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        raw_names = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
        names = frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(raw_names)))
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        is_link = tag == "a" and "href" in attributes
        parent = self._current
        self._current = Element(
            tag, parent, names, parent.is_hidden or is_hidden, parent.is_link or is_link
        )
        self.elements.append(self._current)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            # As in browsers, a misplaced inline end tag such as </b> does not close a block.
            if (
                tag in _INLINE_TAGS
                and tag != "a"
                and self._current.box is self._current
            ):
                return
            closed, self._current = self._current, self._current.parent
            self._n_open[closed.tag] -= 1
            if closed.box is closed and not closed.is_hidden:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._parts.append((data, self._current))
            self._follows_break &= data.isspace()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and start a new block on consecutive breaks."""
        if self._follows_break:
            self.end_block()
        self.handle_data(" ")
        self._follows_break = True

    def end_block(self) -> None:
        if text := " ".join("".join(data for data, _ in self._parts).split()):
            char_counts = Counter()
            for data, element in self._parts:
                char_counts[element] += len(data.strip())
            self.blocks.append(Block(text, self._parts[-1][1].box, char_counts))
        self._parts = []
