"""Parse an HTML page into text blocks, each linked to its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element spanning the page's blocks in the index range ``[first, end)``."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    first: int = 0
    end: int = 0
    in_link: bool = False
    unread: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, inside block element ``owner`` and possibly wrapped by an ``inner`` element."""

    text: str
    link_share: float
    owner: Element
    inner: Element


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks, parser.elements


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        self.blocks, self.elements = [], [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (open_tag := self._open_blocks[-1].tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_through(open_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self._break_line()
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        element = Element(tag, names, parent, parent.depth + 1, len(self.blocks))
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.unread = (
            parent.unread
            or tag in _IGNORED_TAGS
            or (_is_hidden(attributes) and tag not in ("html", "body"))
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p":
                self._end_block()
        elif tag in _BLOCK_TAGS or self._open[-1].unread:
            self._close_through(tag)
        else:
            # An inline end tag does not close a block element that was opened inside it.
            while (
                self._open[-1] is not self._open_blocks[-1]
                and self._close_last() != tag
            ):
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Discard a tag or comment truncated at the end of the input so it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.reset()
        super().close()
        self._close_through("")

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as a space and a second consecutive one as a block boundary."""
        for data, element in reversed(self._pieces):
            if element is None:
                return self._end_block()
            if data.strip():
                break
        self._pieces.append((" ", None))

    def _close_through(self, tag: str) -> None:
        while self._close_last() != tag:
            pass

    def _close_last(self) -> str:
        element = self._open[-1]
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        self._open.pop().end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            visible = [
                (size, element)
                for data, element in fragments
                if (size := len(data.strip()))
            ]
            link_density = sum(
                size for size, element in visible if element.in_link
            ) / sum(size for size, _ in visible)
            owner = self._open_blocks[-1]
            inner = visible[0][1]
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    owner,
                    inner if inner is visible[-1][1] else owner,
                )
            )
