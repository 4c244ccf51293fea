"""Visible text of web pages, laid out as a browser would.

Start and end tags build the element tree, with the end tags that HTML lets authors leave out. Each
element that is a block of its own gathers lines and hands them to the block around it when it closes, so
depth costs no recursion. Blocks keep their spacing, lists their markers and indents, and table cells
line up in columns. Everything visible is kept, navigation and the text of drawings included; scripts, styles and
hidden elements are not.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "datalist", "title", "object", "audio", "video", "iframe"}
#: Parts of a drawing that are described or defined, not drawn.
UNDRAWN = {"desc", "defs", "metadata", "symbol", "clippath", "mask", "marker", "pattern"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "fieldset", "hr"}
CELLS = {"td", "th"}
ROW_PARTS = {"tr", "thead", "tbody", "tfoot"}
BLOCKS = SPACED | CELLS | ROW_PARTS | {
    "html", "body", "div", "section", "article", "aside", "header", "footer", "nav", "main", "address", "form", "details", "summary",
    "li", "dt", "dd", "caption", "figcaption", "option", "center", "menu", "legend"}
#: A start tag closes an open element of these, unless one of the limits stands between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    "thead": ({"tr", "caption"}, {"table"}), "tbody": ({"tr", "thead", "tbody", "caption"}, {"table"}), "tfoot": ({"tr", "tbody"}, {"table"}),
    "body": ({"head"}, set())}
BLOCK_LIMITS = {"td", "th", "table", "div", "li", "blockquote"}
HEAD_ONLY = {"title", "meta", "link", "base", "style", "script", "noscript", "template", "head", "html"}
DISPLAY, VISIBILITY = (re.compile(rf"(?:^|[;\s]){name}\s*:\s*([\w-]+)", re.I) for name in ("display", "visibility"))
GAPS = re.compile(r"[ \t\n\r\f]+")
#: Columns are padded to their widest cell, but no wider than this.
COLUMN_WIDTH = 60
#: Cells keep their place below a cell of several rows in so many columns, and nested items and quotes are indented so deep.
ALIGNED_COLUMNS, DEEPEST = 100, 40


@dataclass
class Element:
    """An open element; blocks have lines of their own, others write to the block around them.

    Nothing inside a ``gone`` element shows, while parts of a ``veiled`` one can be made visible again.
    """

    tag: str
    gone: bool = False
    veiled: bool = False
    block: "Element | None" = None
    lines: deque[str] = field(default_factory=deque)
    inline: list[str] = field(default_factory=list)
    rows: deque[list[tuple[deque[str], int, int]]] = field(default_factory=deque)
    span: tuple[int, int] = (1, 1)
    items: int = 0
    number: int = 0
    indents: int = 0

    def end_line(self) -> None:
        text, self.inline = "".join(self.inline), []
        lines = text.split("\n") if self.tag == "pre" else [GAPS.sub(" ", part).strip(" ") for part in text.split("\0")]
        if any(lines):
            self.lines.extend(lines)


def joined(first: deque, then: deque) -> deque:
    """Both in order. The shorter one moves, so text in deeply nested elements is not copied at every level."""
    if len(first) < len(then):
        then.extendleft(reversed(first))
        return then
    first.extend(then)
    return first


def whole_number(value: str | None, default: int, most: int = 10 ** 9) -> int:
    value = (value or "").strip()[:10]
    return min(int(value), most) if value.isascii() and value.isdigit() else default


def table_lines(rows: deque[list[tuple[deque[str], int, int]]]) -> deque[str]:
    """Rows of cells, each with its lines and the columns and rows it spans, as text with aligned columns."""
    if len(rows) == 1 and len(rows[0]) == 1:
        return rows[0][0][0]
    table: list[list[list[str]]] = []
    taken: dict[int, int] = {}  # the first row in which a column is free again
    for y, row in enumerate(rows):
        table.append(cells := [])
        for lines, across, down in row:
            while taken.get(len(cells), 0) > y:
                cells.append([])
            for x in range(len(cells), min(len(cells) + across, ALIGNED_COLUMNS) if down > 1 else 0):
                taken[x] = y + down
            cells.extend([list(lines), *[[] for _ in range(across - 1)]])
    widths: list[int] = []
    for row in table:
        for at, cell in enumerate(row[:-1]):
            widths.extend([0] * (at + 1 - len(widths)))
            widths[at] = max([widths[at], *(min(len(line), COLUMN_WIDTH) for line in cell)])
    out: deque[str] = deque()
    for row in table:
        for line in range(max(map(len, row), default=0)):
            cells = [cell[line] if line < len(cell) else "" for cell in row]
            out.append("  ".join([*(c.ljust(widths[at]) for at, c in enumerate(cells[:-1])), cells[-1]]).rstrip())
    return out


class PageText(HTMLParser):
    """Renders one page; ``text`` closes all that is open and returns the result.

    The places of open elements are known by tag, so a tag costs the same however much is open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html")
        root.block = root
        self.open = [root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)  # HTML has no marked sections; browsers read them as comments
        return end + 1 if end >= 0 else -1

    def _innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, 0 for none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _end_implied(self, tag: str) -> None:
        """Close what a start tag closes without an end tag."""
        if len(self.open) > 1 and self.open[1].tag == "head" and tag not in HEAD_ONLY:
            self._close_through(1)
        ends, limits = IMPLIED_END.get(tag, (set(), BLOCK_LIMITS))
        if tag in BLOCKS and tag not in CELLS:
            ends = ends | {"p"}
        while (at := self._innermost(ends)) > self._innermost(limits):
            self._close_through(at)
            if tag not in ("tbody", "tfoot"):
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        drawn = bool(self.places["svg"])
        if not drawn:
            self._end_implied(tag)
        around, given = self.open[-1], dict(attrs)
        style = given.get("style") or ""
        display, visibility = DISPLAY.findall(style), VISIBILITY.findall(style)
        gone = around.gone or tag in UNSEEN or drawn and tag in UNDRAWN or (display[-1].lower() == "none" if display else "hidden" in given)
        veiled = visibility[-1].lower() in ("hidden", "collapse") if visibility else around.veiled
        seen = not gone and not veiled
        if tag == "br" and seen:
            around.block.inline.append("\n" if around.block.tag == "pre" else "\0")
        elif tag == "img" and seen and given.get("alt"):
            around.block.inline.append(given["alt"])
        if tag in VOID:
            return
        element = Element(tag, gone, veiled, around.block)
        if seen and (tag in BLOCKS or drawn and tag == "text"):
            around.block.end_line()
            element.block = element
            element.indents = around.block.indents + (tag in ("li", "dd", "blockquote"))
            element.span = max(1, whole_number(given.get("colspan"), 1, 100)), max(1, whole_number(given.get("rowspan"), 1, 65_534))
            if tag == "ol":
                element.items = whole_number(given.get("start"), 1) - 1
            elif tag == "li":
                element.number = around.block.items = whole_number(given.get("value"), around.block.items + 1)
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        at = self._innermost([tag])
        # A stray end tag inside a cell closes nothing outside it.
        if at and (tag == "table" or tag in ROW_PARTS or at >= self._innermost(CELLS | {"table"})):
            self._close_through(at)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].gone and not self.open[-1].veiled:
            self.open[-1].block.inline.append(data.replace("\0", ""))

    def _close_through(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.block is element:
                element.end_line()
                self._hand_over(element, self.open[-1].block)

    def _hand_over(self, done: Element, around: Element) -> None:
        lines = done.lines
        if done.tag in ROW_PARTS:
            around.rows, around.lines = joined(around.rows, done.rows), joined(around.lines, lines)
            return
        if done.rows:
            lines = joined(lines, table_lines(done.rows))
        if done.tag in CELLS:
            around.rows = around.rows or deque([[]])
            around.rows[-1].append((lines, *done.span))
        elif lines:
            if done.indents <= DEEPEST and done.tag in ("li", "dd", "blockquote"):
                first = "    " if done.tag != "li" else f"{done.number}. " if around.tag == "ol" else "- "
                rest = " " * len(first)
                lines = deque((rest if n else first) + line if line else line for n, line in enumerate(lines))
            if done.tag in SPACED and around.tag not in ("li", *CELLS):
                if around.lines and around.lines[-1]:
                    lines.appendleft("")
                if lines[-1]:
                    lines.append("")
            around.lines = joined(around.lines, lines)

    def text(self) -> str:
        self.close()
        self._close_through(1)
        root = self.open[0]
        root.end_line()
        return re.sub(r"\n{3,}", "\n\n", "\n".join([*root.lines, *table_lines(root.rows)])).strip("\n")


def page_text(html: str | None) -> str:
    """The visible text of one page."""
    page = PageText()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """One row per page: id and text.

    NULL and empty pages have an empty text; rows that repeat an id are rendered each; an empty table gives no rows.
    """
    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(h) for h in batch], dtype="object")

    return pages.select(page_id, rendered(F.col(html)).alias("text"))


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages", ["page_id", "html"]))
