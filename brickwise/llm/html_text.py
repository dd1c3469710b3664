"""Render HTML pages as plain text, laid out as a reader would see them.

Start and end tags build the tree of open elements, with the end tags that HTML
lets authors leave out. Hidden elements are part of the tree, but nothing in them
shows. Blocks
stand on lines of their own, paragraphs are set apart by an empty line, list
items carry their marker and depth, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.session import ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?")
_LINE_START = re.compile(r"(?<=\n)(?=[^\n])")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"audio", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "style", "svg", "template", "title", "video"}
#: Elements whose content is text up to their own end tag.
RAW = {"iframe", "noscript", "script", "style", "textarea", "title"}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "hgroup", "html", "legend", "li", "main", "menu", "nav", "optgroup", "option", "section", "summary",
}
_ROWS, _CELLS = {"tbody", "thead", "tfoot"}, {"td", "th"}
#: A start tag in the first set ends an open element of the second, unless one of the third lies between.
IMPLIED_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    (_CELLS, _CELLS, {"table"}),
    ({"tr"}, {"tr", *_CELLS}, {"table"}),
    (_ROWS, {*_ROWS, "tr", *_CELLS}, {"table"}),
    (BLOCKS - {"option", "optgroup", "body", "html"}, {"p"}, {"table", "td", "th", "li", "div", "button", "body"}),
]
#: What may stand in a head; any other element or text ends it.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: No tag inside these ends an element around them.
SCOPES = {"object", "svg", "template"}
#: The widest cell that HTML knows, in columns.
MOST_COLUMNS = 1000
_TEXT, _TYPED, _AS_IS, _LINE, _BREAK, _GAP = range(6)


@dataclass
class Element:
    """An open element. Only those that lay out their own content hold pieces or rows.

    ``items`` counts the items of a list so far, and a cell's columns beyond its first.
    """

    tag: str
    pieces: list | None = None
    rows: list = field(default_factory=list)
    items: int = 0
    hidden: bool = False


def layout(pieces: list[tuple[int, str]]) -> str:
    """Join pieces of text: white space collapses, breaks end lines, gaps leave one line empty.

    Typed text keeps its white space. A break where no line has begun is a gap.
    """
    lines: list[str] = []
    running: list[str] = []
    typed = gap = False

    def put(text: str) -> None:
        nonlocal gap
        if gap and lines:
            lines.append("")
        gap = False
        lines.append(text)

    for kind, text in [*pieces, (_LINE, "")]:
        if kind in (_TEXT, _TYPED):
            running.append(text)
            typed = kind == _TYPED
            continue
        line = "".join(running)
        line = line.strip("\n") if typed else " ".join(line.split())
        running.clear()
        if line:
            put(line)
        if kind == _AS_IS:
            put(text)
        gap |= kind == _GAP or (kind == _BREAK and not line)
    return "\n".join(lines)


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns of equal width; a cell of several lines takes as many lines of its row."""
    widths: list[int] = []
    split = [[cell.split("\n") for cell in row] for row in rows]
    for row in split:
        widths.extend([0] * (len(row) - len(widths)))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *map(len, cell))
    lines = []
    for row in split:
        for i in range(max(map(len, row), default=0)):
            line = "  ".join((cell[i] if i < len(cell) else "").ljust(w) for cell, w in zip(row, widths))
            lines.append(line.rstrip())
    return "\n".join(lines)


class Renderer:
    """Takes the markup of one page in order and gives its text."""

    def __init__(self) -> None:
        self.open = [Element("", [])]
        self.holders = [self.open[0]]
        self.counts: dict[str, int] = {}
        self.unseen = 0

    def text(self, raw: str) -> None:
        if self.open[-1].tag == "head" and raw.strip():
            self._close()
        if raw and not self.unseen:
            self.holders[-1].pieces.append((_TYPED if self.counts.get("pre") else _TEXT, html.unescape(raw)))

    def start(self, tag: str, hidden: bool = False, number: int | None = None) -> None:
        """Open an element. ``number`` is the first item's of an ordered list, and the columns of a cell."""
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._close()
        for starts, ends, bounds in IMPLIED_ENDS:
            if tag in starts and any(self.counts.get(e) for e in ends):
                self._end_implied(ends, bounds)
        if not hidden:
            self._break(tag)
        if tag == "br" and not self.unseen:
            self.holders[-1].pieces.append((_BREAK, ""))
        if tag in VOID:
            return
        self.unseen += hidden
        element = Element(tag, [] if tag in {"li", "table", *_CELLS} and not self.unseen else None, hidden=hidden)
        if number is not None:
            element.items = number - 1
        self.open.append(element)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if element.pieces is not None:
            self.holders.append(element)
        if tag == "tr" and not self.unseen:
            self._nearest({"table"}).rows.append([])

    def end(self, tag: str) -> None:
        if self.counts.get(tag):
            around = next(e.tag for e in reversed(self.open) if e.tag == tag or e.tag in SCOPES)
            while around == tag and self._close() != tag:
                pass

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close()
        return layout(self.open[0].pieces)

    def _end_implied(self, ends: set[str], bounds: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in ends:
                while len(self.open) > depth:
                    self._close()
            elif tag in bounds or tag in SCOPES:
                return

    def _nearest(self, tags: set[str]) -> Element:
        return next((e for e in reversed(self.open) if e.tag in tags), self.open[0])

    def _break(self, tag: str) -> None:
        if tag in BLOCKS and not self.unseen:
            nested = tag in {"ul", "ol"} and self.counts.get("li")
            self.holders[-1].pieces.append((_GAP if tag in SPACED and not nested else _LINE, ""))

    def _close(self) -> str:
        element = self.open.pop()
        tag = element.tag
        self.counts[tag] -= 1
        if element.pieces is not None:
            self.holders.pop()
            text = layout(element.pieces)
            if tag in _CELLS:
                table = self._nearest({"table"})
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].extend([text] + [""] * min(element.items, MOST_COLUMNS - 1))
                if table.tag != "table":
                    table.pieces.append((_AS_IS, text))
            elif tag == "table":
                grid = _aligned([row for row in element.rows if any(row)])
                self.holders[-1].pieces.extend((_AS_IS, part) for part in (text, grid) if part)
            else:
                around = self._nearest({"ul", "ol", "menu"})
                around.items += 1
                mark = f"{around.items}. " if around.tag == "ol" else "- "
                if text:
                    self.holders[-1].pieces.append((_AS_IS, mark + _LINE_START.sub(" " * len(mark), text)))
        if not element.hidden:
            self._break(tag)
        self.unseen -= element.hidden
        return tag


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in HIDDEN:
        return True
    low = attributes.lower()
    if "hidden" not in low and "none" not in low and "collapse" not in low:
        return False
    values = {name: (value or "").strip("\"'") for name, value in _ATTRIBUTE.findall(low)}
    return "hidden" in values or bool(_UNSEEN_STYLE.search(values.get("style", "")))


def _number(tag: str, attributes: str) -> int | None:
    name = "start" if tag == "ol" else "colspan" if tag in _CELLS else None
    if name is None or name not in attributes.lower():
        return None
    value = dict(_ATTRIBUTE.findall(attributes.lower())).get(name, "").strip("\"' ")
    return int(value) if re.fullmatch(r"[0-9]{1,9}", value) and (tag == "ol" or int(value)) else None


def page_text(page: str | None) -> str:
    """All visible text of one page; empty for a null page."""
    page = page or ""
    renderer = Renderer()
    at = 0
    # No tag ends beyond the last ">". Looking for one there from every "<" would take quadratic time.
    last = page.rfind(">") + 1
    late = page.find("<!--", last)
    if late >= 0:
        page = page[:late]
    while found := _MARKUP.search(page, at, last):
        renderer.text(page[at : found.start()])
        at = found.end()
        if page.startswith("<!--", found.start()) and not page.endswith("-->", found.start(), at):
            return renderer.finish()
        closing, tag, attributes = (found[i] if found[2] is not None else found[i + 3] for i in (1, 2, 3))
        if tag is None:
            continue
        tag = tag.lower()
        if not closing and tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(page, at)
            if not _is_hidden(tag, attributes):
                renderer.text(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif closing:
            renderer.end(tag)
        elif tag != "svg" or not attributes.endswith("/"):
            renderer.start(tag, tag not in VOID and _is_hidden(tag, attributes), _number(tag, attributes))
    renderer.text(page[at:])
    return renderer.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, text) with the visible text of every whole page of ``pages`` (page_id, html).

    Null and empty pages have empty texts, as have pages that show nothing.
    Broken markup is read as far as it makes sense, and text outside any element
    counts. Style sheets are not applied; style attributes are. Repeated rows
    give repeated results, an empty table an empty one. Other columns are not
    looked at.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(run, "page_id long, text string")
