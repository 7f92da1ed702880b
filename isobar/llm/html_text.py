"""Render HTML pages as the text a reader sees, with its layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import slices
from isobar.sources.tables import read_table

# Element names of the HTML standard, by role.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript iframe object embed svg math datalist dialog noembed noframes param title".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table ul".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure menu dir".split())
HEAD_ONLY = frozenset("base link meta script style template title noscript".split())
CLOSES_P = BLOCK - {"body", "html", "li", "dd", "dt", "legend", "option", "optgroup"}
SCOPE = frozenset("html table td th caption template object button".split())
# What a start tag ends, and the elements beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{name: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}) for name in ("thead", "tbody", "tfoot")},
}

DEEPEST = 32
"""Lists and tables inside this many others are set as plain blocks, so that indents can't outgrow the text."""
WIDEST = 1000
"""A line of a cell that is wider than this does not move the next column."""

_START = re.compile(r"<(?=[!?]|/?[a-zA-Z])")
# A quote opens a value only after "="; elsewhere, or without its partner, it is an ordinary character.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?([a-zA-Z][^\s/>]*)"
    r"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+)*+)>",
    re.S,
)
# Once a tag is open to the end of the page, quotes no longer count: tags end at the next ">".
_PLAIN_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")
_INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
_BLANK = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Element:
    """A node of the page: its name, attributes, and child elements and texts in order."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    has_cells: bool = False
    """Whether rows or cells lie below it that belong to the table around it."""


class _Open:
    """The open elements, with the places of each name, so that looking one up does not depend on the depth."""

    def __init__(self, root: Element) -> None:
        self.path, self.places = [root], {}

    def add(self, element: Element) -> None:
        self.places.setdefault(element.name, []).append(len(self.path))
        self.path.append(element)

    def pop(self) -> None:
        self.places[self.path.pop().name].pop()

    def last(self, names: frozenset | set) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=0)

    def close(self, names: frozenset | set, stop: frozenset | set) -> None:
        """End the nearest of ``names``, and those directly around it, unless one of ``stop`` lies between."""
        outer = self.last(names)
        if not outer or outer < self.last(stop):
            return
        while outer > 1 and self.path[outer - 1].name in names and self.path[outer].name not in stop:
            outer -= 1
        while len(self.path) > outer:
            self.pop()

    def append(self, element: Element) -> None:
        """Put ``element`` into the innermost open one."""
        self.path[-1].children.append(element)
        if element.name in ("tr", "td", "th"):
            for around in reversed(self.path):
                if around.has_cells or around.name == "table":
                    break
                around.has_cells = True


def parse(html: str) -> Element:
    """The element tree, with the tags that authors may leave out.

    A paragraph ends where a block begins, a list item, cell, row or option where the next
    one does. Rows and cells outside of a table are taken as they are. End tags without a
    start are ignored, and what is open at the end is closed there.
    """
    root = Element("html")
    open_, token, at, size = _Open(root), _TOKEN, 0, len(html)
    while at < size:
        start = _START.search(html, at)
        found = start and token.match(html, start.start())
        if start and not found:
            token = _PLAIN_TOKEN
            found = token.match(html, start.start())
        text = html[at : found.start() if found else size]
        if text:
            if open_.path[-1].name == "head" and not text.isspace():
                open_.pop()
            open_.path[-1].children.append(unescape(text))
        if not found:
            break
        at = found.end()
        if found[1] is None:
            continue
        name = found[1].lower()
        if html[found.start() + 1] == "/":
            if name == "br":
                open_.append(Element("br"))
            elif name not in ("body", "html"):
                open_.close({name}, SCOPE - {name} if name not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {name})
            continue
        attributes = {k.lower(): unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(found[2])} if found[2].strip(" /\n\t") else {}
        if name in ("html", "body"):
            if open_.path[-1].name == "head":
                open_.pop()
            if name == "body" and len(open_.path) == 1:
                body = Element(name, attributes)
                open_.append(body)
                open_.add(body)
            continue
        if open_.path[-1].name == "head" and name not in HEAD_ONLY:
            open_.pop()
        if name in CLOSES_P:
            open_.close({"p"}, SCOPE)
        if name in ENDS:
            open_.close(*ENDS[name])
        element = Element(name, attributes)
        open_.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(html, at)
            stop = end.start() if end else size
            element.children.append(unescape(html[at:stop]) if name in ("title", "textarea") else html[at:stop])
            at = html.find(">", stop) + 1 or size if end else size
        elif name not in VOID:
            open_.add(element)
    return root


def visible(element: Element) -> bool:
    """Whether the element is drawn: not by its kind, ``hidden``, ``display: none`` or an invisible ``style``, nor a hidden input."""
    a = element.attributes
    if element.name in HIDDEN and not (element.name == "dialog" and "open" in a):
        return False
    return not a or not ("hidden" in a or _INVISIBLE.search(a.get("style", "")) or a.get("type", "").lower() == "hidden")


def width(text: str) -> int:
    """Columns that ``text`` takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Page:
    """Lines of text under construction, with pending space between words and blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.now: list[str] = []
        self.space, self.gap = False, False

    def text(self, text: str, exact: bool) -> None:
        if exact:
            first, *rest = text.split("\n")
            self.now.append(first)
            for line in rest:
                self.end()
                self.now.append(line)
            return
        words = _BLANK.sub(" ", text)
        if words.strip(" "):
            if (words[0] == " " or self.space) and any(self.now):
                self.now.append(" ")
            self.now.append(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def end(self, always: bool = True) -> None:
        line = "".join(self.now).rstrip(" ")
        if line or always and self.lines:
            if self.gap and self.lines and line:
                self.lines.append("")
            if line:
                self.gap = False
            self.lines.append(line)
        self.now, self.space = [], False

    def block(self, spaced: bool) -> None:
        self.end(always=False)
        self.gap |= spaced

    def take(self, lines: list[str], first: str, rest: str) -> None:
        self.block(False)
        for k, line in enumerate(lines):
            self.now.append((first if not k else rest) + line if line else "")
            self.end()


def _table(element: Element, around: int) -> list[str]:
    """The rows of a table, cells side by side in columns as wide as their widest line.

    Rows and cells count through elements that wrap them. All else that is visible in the
    table or a row comes before them, as browsers place it.
    """
    rows, lines, loose = [], [], Element("div")
    # Each level holds the elements still to come and the row that takes their cells.
    levels: list[list] = [[iter(element.children), None]]
    while levels:
        child = next(levels[-1][0], None)
        if child is None:
            levels.pop()
        elif isinstance(child, str):
            loose.children.append(child)
        elif not visible(child) or child.name in ("colgroup", "col"):
            continue
        elif child.name == "caption":
            lines.extend(render(child, around))
        elif child.name in ("td", "th"):
            if levels[-1][1] is None:
                levels[-1][1] = []
                rows.append(levels[-1][1])
            span = child.attributes.get("colspan", "1")
            levels[-1][1] += [render(child, around), *[[]] * (min(int(span), 1000) - 1 if span.isdecimal() and int(span) else 0)]
        elif child.name == "tr":
            rows.append([])
            levels.append([iter(child.children), rows[-1]])
        elif child.name in ("thead", "tbody", "tfoot") or child.name != "table" and child.has_cells:
            levels.append([iter(child.children), levels[-1][1]])
        else:
            loose.children.append(child)
    lines[:0] = render(loose, around)
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max([widths[k], *(w for w in map(width, cell) if w <= WIDEST)])
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in row]
            lines.append("  ".join(p + " " * (w - width(p)) for p, w in zip(parts, widths)).rstrip())
    return lines


def render(element: Element, around: int = 0) -> list[str]:
    """The lines of all visible text below ``element``, which lies in ``around`` lists and tables."""
    page = _Page()
    todo: list = [(element, False, 0)]
    while todo:
        node, exact, step = todo.pop()
        if isinstance(node, str):
            page.text(node, exact)
            continue
        if step:
            page.block(node.name in SPACED)
            continue
        if node is not element:
            if not visible(node):
                continue
            if node.name == "br":
                page.end()
                continue
            if node.name == "hr":
                page.take(["-" * 3], "", "")
                continue
            if node.name == "img":
                page.text(node.attributes.get("alt", ""), False)
                continue
            if node.name == "input":
                page.text(node.attributes.get("value", ""), False)
                continue
            if node.name == "table" and around < DEEPEST:
                page.block(True)
                page.take(_table(node, around + 1), "", "")
                page.gap = True
                continue
            if node.name in ("ul", "ol", "menu", "dir") and around < DEEPEST:
                page.block(True)
                number = int(node.attributes["start"]) if re.fullmatch(r"-?\d{1,9}", node.attributes.get("start", "")) else 1
                for child in node.children:
                    if isinstance(child, str):
                        page.text(child, False)
                    elif visible(child):
                        mark = ("" if child.name != "li" else f"{number}. " if node.name == "ol" else "- ")
                        number += child.name == "li"
                        page.take(render(child, around + 1), mark, " " * len(mark))
                page.block(True)
                continue
            if node.name in BLOCK or around == DEEPEST and node.name in ("tr", "td", "th", "caption"):
                page.block(node.name in SPACED)
                todo.append((node, exact, 1))
        exact = exact or node.name in ("pre", "textarea")
        todo.extend((child, exact, 0) for child in reversed(node.children))
    page.end(always=False)
    while page.lines and not page.lines[-1]:
        page.lines.pop()
    return page.lines


def page_text(html: str) -> str:
    """All visible text of a page.

    Blocks start new lines, paragraphs, headings, lists and tables stand apart by an empty
    line, list items carry a mark, and table cells are aligned in columns.
    """
    return "\n".join(render(parse(html)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html", 4 << 20):
        texts = [None if h is None else page_text(h) for h in batch["html"].to_pylist()]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page: ``page_id``, ``url``, ``text``; null without HTML."""
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render all pages as text."""
    return extract_text(read_table(spark, tables_dir, "pages"))
