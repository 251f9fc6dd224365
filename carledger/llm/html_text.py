"""Visible text of web pages, laid out the way a reader sees it.

Tags open and close elements as in a browser, which closes paragraphs, list
items and table cells whose end tags are left out. Hidden elements are
skipped, and of drawings only the texts are shown. Blocks start on lines of
their own, lists keep their marks and depth, and the cells of a table are
aligned in columns.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from carledger.session import ship_package

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[!?/][^>]*+>)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
BLANKS = re.compile(r"[ \t\n\r\f]+")
#: A last slash that belongs to an unquoted value and doesn't close a drawn element.
UNCLOSED = re.compile(r"""=\s*[^\s"']*/\Z""")
REMOVED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown.
UNSEEN = frozenset("head title script style template noscript iframe datalist object audio video canvas".split())
#: Elements of a drawing that aren't shown where they stand.
UNDRAWN = frozenset("defs symbol clippath mask pattern marker desc metadata".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Blocks set off by an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
#: Further blocks, which only start on a new line.
PLAIN = frozenset("address article aside body caption center dd details dialog div dt figcaption footer form header hgroup "
                  "html legend li main menu nav option search section summary hr".split())
BLOCKS = SPACED | PLAIN
#: What a start tag closes first, and the elements that this doesn't reach past.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}), "body": ({"head"}, set()),
    **{k: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for k in ("thead", "tbody", "tfoot")},
}
WIDEST_COLUMN = 60


class Writer:
    """Lines of text, with pending breaks and the marks of list items."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.spaced, self.mark, self.indent = False, "", 0

    def text(self, data: str) -> None:
        data = BLANKS.sub(" ", data)
        if not self.line or self.line[-1].endswith((" ", "\n")):
            data = data.lstrip(" ")
        if data:
            self.line.append(data)

    def end_line(self, spaced: bool = False) -> None:
        content = "".join(self.line).strip(" \n")
        if content:
            lead = " " * (self.indent - len(self.mark)) + self.mark
            self.add([lead + content.replace("\n", "\n" + " " * len(lead))])
            self.mark = ""
        self.line = []
        self.spaced |= spaced

    def add(self, lines: list[str]) -> None:
        if self.spaced and self.lines:
            self.lines.append("")
        self.spaced = False
        self.lines += lines

    def finish(self) -> str:
        self.end_line()
        return "\n".join(self.lines).replace("\xa0", " ")


class Table:
    """The cells of a table, each with a writer of its own."""

    def __init__(self, around: Writer):
        self.around, self.rows, self.held = around, [], {}

    def row(self) -> None:
        self.rows.append({})
        for column, left in list(self.held.items()):
            self.held[column] = left - 1
            if left <= 1:
                del self.held[column]

    def cell(self, attributes: dict[str, str]) -> Writer:
        if not self.rows:
            self.row()
        row, column, (wide, high) = self.rows[-1], 0, (_span(attributes, n) for n in ("colspan", "rowspan"))
        while column in row or column in self.held:
            column += 1
        row[column] = writer = Writer()
        for extra in range(column, column + wide):
            if extra > column:
                row[extra] = None
            if high > 1:
                self.held[extra] = high
        return writer

    def lines(self) -> list[str]:
        """Columns padded to their widest line, but for those with lines too long to align."""
        rows = [{c: w.finish().split("\n") for c, w in row.items() if w} for row in self.rows]
        widths: dict[int, int] = {}
        for row in rows:
            for column, lines in row.items():
                widths[column] = max(widths.get(column, 0), *map(len, lines))
        widths = {c: w if w <= WIDEST_COLUMN else 0 for c, w in sorted(widths.items()) if w}
        laid = []
        for row in rows:
            for parts in zip_longest(*(row.get(c, [""]) for c in widths), fillvalue=""):
                laid.append("  ".join(p.ljust(w) for p, w in zip(parts, widths.values())).rstrip())
        return [line for line in laid if line]


def _span(attributes: dict[str, str], name: str) -> int:
    value = attributes.get(name, "")
    return min(max(int(value), 1), 100) if value.isascii() and value.isdigit() and len(value) < 6 else 1


class Page:
    """Builds the path of open elements and writes what is visible."""

    def __init__(self):
        self.open: list[str] = []
        #: Where each tag is open, so that a deep path is never walked.
        self.places: dict[str, list[int]] = {}
        self.hidden_from: int | None = None
        #: Elements that set the visibility of their texts, by place, and whether they show them.
        self.veils: list[tuple[int, bool]] = []
        self.lists: list[int | None] = []
        self.tables: list[Table] = []
        self.outer = self.out = Writer()
        self.literal = self.drawings = 0

    def drawn(self) -> str:
        """The innermost of a drawing, a text in it and a page part in it; empty outside drawings."""
        return max(("svg", "text", "foreignobject"), key=lambda t: self.innermost({t})) if self.drawings else ""

    def innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def text(self, data: str) -> None:
        if self.hidden_from is not None or not data or self.veils and not self.veils[-1][1] or self.drawn() == "svg":
            return
        data = unescape(data) if "&" in data else data
        if self.literal:
            self.out.line.append(data.replace("\r\n", "\n"))
        elif not (self.open and self.open[-1] in ("table", "tr", "tbody", "thead", "tfoot") and not data.strip()):
            self.out.text(data)

    def start(self, tag: str, source: str) -> None:
        drawn = self.drawn()
        if (tag == "svg" or drawn in ("svg", "text")) and source.endswith("/") and not UNCLOSED.search(source):
            return
        if tag in BLOCKS and tag != "option":
            self.close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in IMPLIED:
            self.close(*IMPLIED[tag])
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(source)} if source.strip(" /") else {}
        style = attributes.get("style", "")
        seen = self.hidden_from is None
        if seen and (tag in UNSEEN or drawn and tag in UNDRAWN or "hidden" in attributes or REMOVED.search(style)
                     or tag == "dialog" and "open" not in attributes):
            seen = False
            if tag not in VOID:
                self.hidden_from = len(self.open)
        if tag not in VOID:
            if seen and (shown := VISIBILITY.search(style)):
                self.veils.append((len(self.open), shown[1].lower() == "visible"))
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(tag)
        if not seen:
            return
        if tag == "svg":
            self.drawings += 1
        elif tag == "text" and drawn:
            self.out.text(" ")
        elif tag == "br":
            self.out.line.append("\n")
        elif tag in BLOCKS:
            self.out.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
            self.out.indent += 2 if tag == "ul" else 3
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            self.out.mark = "- " if not self.lists or self.lists[-1] is None else f"{self.lists[-1]}. "
        elif tag == "pre":
            self.literal += 1
        elif tag == "table":
            self.tables.append(Table(self.out))
        elif tag == "tr" and self.tables:
            self.tables[-1].row()
        elif tag in ("td", "th") and self.tables:
            self.out = self.tables[-1].cell(attributes)

    def end(self, tag: str) -> None:
        self.close({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def close(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost open element of ``tags``, with all inside it, unless a barrier comes first."""
        at = self.innermost(tags)
        if at >= 0 and at >= self.innermost(barriers):
            while len(self.open) > at:
                self.leave()

    def leave(self) -> None:
        """Close the innermost open element."""
        tag = self.open.pop()
        self.places[tag].pop()
        if self.veils and self.veils[-1][0] == len(self.open):
            self.veils.pop()
        if self.hidden_from is not None:
            if len(self.open) == self.hidden_from:
                self.hidden_from = None
            return
        if tag == "svg":
            self.drawings -= 1
        elif tag == "text" and self.drawings:
            self.out.text(" ")
        elif tag in BLOCKS:
            self.out.end_line(tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag in ("ul", "ol"):
            self.lists.pop()
            self.out.indent -= 2 if tag == "ul" else 3
        elif tag == "li":
            self.out.mark = ""
        elif tag == "pre":
            self.literal -= 1
        elif tag in ("td", "th") and self.tables:
            self.out = self.tables[-1].around
        elif tag == "table":
            table = self.tables.pop()
            self.out = table.around
            if lines := table.lines():
                self.out.add(lines)
            self.out.spaced = True


def render(html: str) -> str:
    """The visible text of one page; text outside any element counts too."""
    page, at = Page(), 0
    while tag := TAG.search(html, at):
        page.text(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if name in RAW and page.open[-1:] == [name]:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            stop = close.start() if close else len(html)
            page.text(html[at:stop])
            at = stop
    page.text(html[at:])
    while page.open:
        page.leave()
    return page.outer.finish()


def render_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, row for row.

    A page whose ``html`` is null has a null text; one that shows nothing has
    an empty text.
    """
    ship_package(pages.sparkSession)

    def run(batches):
        for batch in batches:
            texts = [None if h.as_py() is None else render(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
