"""A lenient HTML parser that extracts a page's elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their parsing and rendering behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_TAG_START = re.compile("<[A-Za-z/!?]")
# Long character references are truncated: eight digits already exceed the maximum code point,
# and Python rejects integer strings with thousands of digits.
_LONG_CHARREF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, with the indices of its ``parent`` and nearest ``block`` element."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int


@dataclass(slots=True)
class TextRun:
    """Text directly inside ``element``. Runs with the same ``line`` render as one block."""

    text: str
    element: int
    line: int
    is_link: bool


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements and text runs in document order.

    The first element is the root, and parents precede their children. Missing end tags are
    inferred, unmatched end tags are ignored and character references are decoded.
    """
    parser = _TreeBuilder()
    # As in a browser, marked sections are comments, and an unterminated tag or comment ends the page.
    parser.feed(_LONG_CHARREF.sub(r"&#\1", html).replace("<![", "<!_["))
    if not _TAG_START.match(parser.rawdata):
        parser.close()
    return parser.elements, parser.runs


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", {}, 0, 0)]
        self.runs: list[TextRun] = []
        self._open = [0]
        self._n_open: Counter[str] = Counter()
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        self._line += tag in BLOCK_TAGS
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            index, parent = len(self.elements), self._open[-1]
            block = index if tag in BLOCK_TAGS else self.elements[parent].block
            self.elements.append(Element(tag, dict(attrs), parent, block))
            self._open.append(index)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in BLOCK_TAGS
        while self._n_open[tag]:
            closed_tag = self.elements[self._open.pop()].tag
            self._n_open[closed_tag] -= 1
            self._line += closed_tag in BLOCK_TAGS
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self.runs.append(
            TextRun(data, self._open[-1], self._line, self._n_open["a"] > 0)
        )

    def _close_implied(self, tag: str) -> None:
        current = self.elements[self._open[-1]]
        if current.tag == "head" and tag not in _HEAD_TAGS:
            self.handle_endtag("head")
        if tag in BLOCK_TAGS and self.elements[current.block].tag == "p":
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._n_open[candidate] for candidate in tags_to_close):
            for index in reversed(self._open):
                open_tag = self.elements[index].tag
                if open_tag in tags_to_close:
                    self.handle_endtag(open_tag)
                if open_tag in tags_to_close or open_tag in scope_tags:
                    break
