"""Visible text of web pages, laid out the way a browser would: blocks, lists and aligned table columns.

Tags build a tree of open elements. Elements that HTML closes without an end
tag are closed here too, and hidden ones keep nothing. An element hands its
text to its parent when it closes, so no page is ever walked recursively.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from html import unescape
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from repotrend.llm.arrow_text import map_texts, strings

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.IGNORECASE)
WHITE = re.compile(r"[ \t\n\r\f]+")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object datalist audio video canvas svg".split())
#: Elements that may stand in a head; anything else ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Elements with an empty line around them, and those that only begin and end a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hr html "
    "legend li main menu nav option section summary tbody td tfoot th thead tr".split()
)
TABLE_PARTS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
#: Only tags of the table's own parts close these.
CELLS = frozenset("table caption td th".split())
#: A start tag closes these open elements, up to the nearest of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"} | CELLS), "dt": ({"dt", "dd"}, {"dl"} | CELLS), "dd": ({"dt", "dd"}, {"dl"} | CELLS),
    "option": ({"option"}, {"select", "datalist"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
} | {part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
P_BARRIERS = frozenset("table td th li button caption object".split())
#: Columns and rows that one cell may span.
MOST_ACROSS, MOST_DOWN = 1000, 65534
#: Spaces that columns and indents may take for each character of a page, so that no page outgrows memory.
PADDING = 16


class _Padding:
    """The spaces that a page may still spend on columns and indents."""

    def __init__(self, left: int):
        self.left = left

    def spend(self, spaces: int) -> bool:
        enough = spaces <= self.left
        self.left -= spaces * enough
        return enough


class _Laid(str):
    """Text whose lines stay as they are."""


class _Cell(_Laid):
    """The text of a table cell, and how many columns and rows it spans."""

    across = down = 1


class _Row(list):
    """The cells of a table row."""


class _Element:
    __slots__ = ("tag", "parts", "seen", "shown", "pre", "number", "given")

    def __init__(self, tag: str, parts: list, seen: bool, shown: bool, pre: bool):
        self.tag, self.parts, self.seen, self.shown, self.pre = tag, parts, seen, shown, pre
        self.number, self.given = 0, {}

    def laid(self, padding: _Padding) -> str:
        return (_preformatted if self.pre else _lines)(self.parts, padding)


def _lines(parts: list, padding: _Padding) -> str:
    """Lay out text pieces between breaks; a number asks for at least that many line ends, "" is a ``br``."""
    out: list[str] = []
    run: list[str] = []
    ends = 0

    def close() -> None:
        nonlocal ends
        text = WHITE.sub(" ", "".join(run)).strip(" ")
        run.clear()
        if text:
            put(text)

    def put(text: str) -> None:
        nonlocal ends
        if out:
            out.append("\n" * (max(ends, 1) - out[-1].endswith("\n")))
        out.append(text)
        ends = 0

    for part in _with_columns(parts, padding):
        if isinstance(part, int):
            close()
            ends = max(ends, part)
        elif isinstance(part, _Laid):
            close()
            if part:
                put(part)
        elif part == "":
            close()
            ends = min(ends + 1, 2)
        elif isinstance(part, str):
            run.append(part)
    close()
    return "".join(out)


def _preformatted(parts: list, padding: _Padding) -> str:
    """All text as it stands; blocks begin and end a line, and "" is a ``br``."""
    out: list[str] = []
    ends = had = 0
    for part in _with_columns(parts, padding):
        if isinstance(part, int):
            ends = max(ends, part)
            continue
        if part == "":
            part = "" if isinstance(part, _Laid) else "\n"
        if out and ends > had:
            out.append("\n" * (ends - had))
            had = ends
        out.append(part)
        ends, text = 0, part.rstrip("\n")
        had = len(part) - len(text) + (0 if text else had)
    return "".join(out)


def _places(rows: list[_Row]) -> list[list[int]]:
    """The column in which each cell of each row begins; cells of earlier rows may reach down and take columns."""
    taken: dict[int, tuple[int, int]] = {}  # column to the next one behind the cell, and the row where the cell ends
    skips: dict[int, tuple[int, int]] = {}  # the same over several cells
    places = []
    for at, row in enumerate(rows):
        column, found = 0, []
        for cell in row:
            first, until = column, len(rows)
            while (hit := skips.get(column, (0, 0)))[1] > at or (hit := taken.get(column, (0, 0)))[1] > at:
                column, until = hit[0], min(until, hit[1])
            if column > first:
                skips[first] = column, until
            found.append(column)
            if cell.down > 1:
                taken[column] = column + cell.across, at + cell.down
            column += cell.across
        places.append(found)
    return places


def _with_columns(parts: list, padding: _Padding) -> list:
    """``parts`` with every row as laid text, its cells in columns that all rows share.

    A column is as wide as its widest cell. Only if a page's padding runs out
    do the widest cells reach into the next column.
    """
    rows = [part for part in parts if isinstance(part, _Row)]
    if not rows:
        return parts
    places = _places(rows)
    columns = sorted({column for row in places for column in row})
    cells = [[cell.split("\n") for cell in row] for row in rows]
    spans, begins = [], []
    for row, lines, found in zip(rows, cells, places, strict=True):
        begins.append([bisect_left(columns, column) for column in found])
        for cell, text, first, column in zip(row, lines, begins[-1], found, strict=True):
            end = bisect_left(columns, column + cell.across)
            if end < len(columns):
                spans.append((end - first, first, end, max(map(len, text))))
    widths = [0] * len(columns)
    for number, first, end, width in sorted(spans):
        widths[end - 1] += max(width - sum(widths[first:end]) - 2 * (number - 1), 0)
    limit = max(widths, default=0)
    ends = [(max(map(len, lines)), found[-1]) for lines, found in zip(cells, begins, strict=True) if lines]
    while True:
        offsets = [0, *accumulate(min(width, limit) + 2 for width in widths[:-1])]
        if padding.spend(sum(height * offsets[last] for height, last in ends)):
            break
        if not limit:
            offsets = [0] * len(columns)
            break
        limit //= 2

    def laid(lines: list[list[str]], found: list[int]) -> _Laid:
        out = []
        for line in zip_longest(*lines, fillvalue=""):
            pieces, length = [], 0
            for text, column in zip(line, found, strict=True):
                if text:
                    gap = max(offsets[column] - length, 2 if length else 0)
                    pieces += " " * gap, text
                    length += gap + len(text)
            out.append("".join(pieces).rstrip())
        return _Laid("\n".join(out))

    made = map(laid, cells, begins)
    return [next(made) if isinstance(part, _Row) else part for part in parts]


def _table(parts: list, padding: _Padding) -> str:
    """Rows one below the other; text outside rows comes first."""
    rows = [part for part in parts if isinstance(part, _Row)]
    others = [part for part in parts if not isinstance(part, _Row)]
    return "\n".join(filter(None, [_lines(others, padding), _lines(rows, padding)]))


class _Page:
    """The open elements of a page while its tags are read."""

    def __init__(self, size: int) -> None:
        self.open = [_Element("", [], True, True, False)]
        self.padding = _Padding(PADDING * size)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and tag != "option":
            self._close_until({"p"}, P_BARRIERS)
        if tag in IMPLIED_ENDS:
            self._close_until(*IMPLIED_ENDS[tag])
        if tag == "body" or self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._close_until({"head"}, frozenset())
        top = self.open[-1]
        if tag == "br":
            top.parts.append("")
        elif tag == "hr":
            top.parts.append(2)
        if tag in EMPTY:
            return
        if tag in BLOCKS:
            top.parts.append(self._gap(tag, top))
        own = tag in ("li", "td", "th", "tr", "table", "pre")
        seen, shown = _sight(tag, attributes, top.shown)
        element = _Element(tag, [] if own or not seen else top.parts, top.seen and seen, shown, top.pre or tag == "pre")
        if attributes and tag in ("ol", "li", "td", "th"):
            element.given = _numbers(attributes)
            element.number = element.given.get("start", 1) - 1
        self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "p" and not any(element.tag == "p" for element in self.open):
            self.open[-1].parts.append(2)
        self._close_until({tag}, {"table"} if tag in TABLE_PARTS else CELLS)

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and WHITE.sub("", text):
            self._close()
        top = self.open[-1]
        if not top.seen or not top.shown:
            return
        if top.pre:
            text = text.replace("\r\n", "\n").replace("\r", "\n")
            if top.tag == "pre" and not top.parts:
                text = text.removeprefix("\n")
        text = unescape(text).replace("\0", "")
        if text:
            top.parts.append(text if top.pre else text.replace("\xa0", " "))

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close()
        return _lines(self.open[0].parts, self.padding)

    def _close_until(self, tags: set[str], barriers: frozenset | set) -> None:
        """Close the nearest open element of ``tags`` and all inside it, unless a barrier is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                while len(self.open) > at:
                    self._close()
                if len(tags) > 1:
                    self._close_until(tags, barriers)
                return
            if self.open[at].tag in barriers:
                return

    def _close(self) -> None:
        element = self.open.pop()
        parent, tag = self.open[-1], element.tag
        if not element.seen:
            return
        if tag == "li":
            parent.number = element.given.get("value", parent.number + 1)
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            text = element.laid(self.padding).removesuffix("\n")
            if element.shown:
                indented = self.padding.spend(text.count("\n") * len(mark))
                text = mark + text.replace("\n", "\n" + " " * len(mark) * indented)
            parent.parts.append(_Laid(text))
        elif tag in ("td", "th"):
            cell = _Cell(element.laid(self.padding).removesuffix("\n"))
            cell.across = min(max(element.given.get("colspan", 1), 1), MOST_ACROSS)
            cell.down = min(max(element.given.get("rowspan", 1), 0) or MOST_DOWN, MOST_DOWN)
            parent.parts.append(cell)
        elif tag == "tr":
            outside = [part for part in element.parts if not isinstance(part, _Cell)]
            if any(isinstance(part, _Row) or isinstance(part, str) and part.strip() for part in outside):
                parent.parts += [*outside, 1]
            parent.parts.append(_Row(part for part in element.parts if isinstance(part, _Cell)))
        elif tag == "table":
            parent.parts.append(_Laid(_table(element.parts, self.padding)))
        elif tag == "pre":
            parent.parts.append(_Laid(element.laid(self.padding)))
        if tag in BLOCKS:
            parent.parts.append(self._gap(tag, parent))

    @staticmethod
    def _gap(tag: str, parent: _Element) -> int:
        return 2 if tag in SPACED and parent.tag not in ("li", "dd") else 1


def _sight(tag: str, attributes: str, shown: bool) -> tuple[bool, bool]:
    """Whether an element is laid out at all, and whether its text shows; parts of an invisible element may show again."""
    if tag in UNSEEN:
        return False, shown
    if not attributes or not re.search("hidden|none|visibility", attributes, re.IGNORECASE):
        return True, shown
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or name.lower() == "style" and UNSEEN_STYLE.search(value):
            return False, shown
        if name.lower() == "style" and (given := VISIBILITY.search(value)):
            shown = given[1].lower() == "visible"
    return True, shown


def _numbers(attributes: str) -> dict[str, int]:
    """The attributes whose values are whole numbers; the first one of a name counts."""
    found: dict[str, int] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        if number := re.match(r"[\"'\s]*([+-]?[0-9]{1,9})(?![0-9])", value):
            found.setdefault(name.lower(), int(number[1]))
    return found


def visible_text(html: str) -> str:
    """The text that a reader of the page sees."""
    page, at = _Page(len(html)), 0
    while token := TOKEN.search(html, at):
        if token.start() > at:
            page.text(html[at : token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag and token[1]:
            page.end(tag)
        elif tag:
            page.start(tag, token[3])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b", re.IGNORECASE).search(html, at)
                stop = end.start() if end else len(html)
                if stop > at:
                    page.text(html[at:stop])
                at = stop
    if at < len(html):
        page.text(html[at:])
    return page.finish()


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` and the visible ``text`` of every page's ``html``.

    Null and empty pages give an empty text; unclosed tags, comments and
    quotes are closed at the end; every row gives one row.
    """

    def begin() -> Callable[[pa.Array], dict]:
        return lambda pages: {"text": list(map(visible_text, strings(pages)))}

    return map_texts(pages, "text string", begin, column="html", keep=keep)
