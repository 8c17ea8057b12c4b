"""The visible text of web pages, laid out as a reader sees it.

Pages are read as a tree of open elements: a start tag closes what it cannot stand in
(a paragraph before a block, a list item before the next one, a cell before a row), an
end tag closes what was left open inside. Elements that browsers do not show give no
text. Blocks start new lines, paragraphs and headings are set apart by a blank line,
list items get a mark and an indent, and the cells of a table line up in columns, also
beside cells that span several columns or rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.words import pieces

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style template head title noscript iframe object canvas audio video datalist".split())
UNSEEN |= set("defs desc metadata symbol annotation annotation-xml".split())  # in drawings and formulas
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
OWN_LINE = {"option", "text"}  # entries of a choice and labels of a drawing
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = APART | set("html body div section article aside header footer nav main address li dt dd tr caption form fieldset details summary figcaption".split())
CELLS = {"td", "th"}
ROWS = {"thead", "tbody", "tfoot"}
#: A start tag of the key closes the open elements named, up to the nearest of the second set.
CLOSES = {
    "option": ({"option"}, {"select", "datalist"}), "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": ({"tr"}, {"table"}),
    **{g: ({"caption"} | ROWS, {"table"}) for g in ROWS},
}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")


def whole_number(value: str | None, default: int, least: int, most: int) -> int:
    """An attribute's number within bounds, or the default where it has none."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", value or "")
    return min(most, max(least, int(found[1]))) if found else default


class Layout(HTMLParser):
    """Builds the text while reading.

    ``open`` holds (tag, hidden, whether its parent is invisible); ``texts`` the parts of
    the page and of open cells, ``spans`` the columns and rows of these cells. ``taken``
    tells for each open table up to which row a cell from above fills a column. What is in
    a hidden element stays hidden, but an invisible one can hold visible elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        self.inside: dict[str, int] = {}
        self.texts: list[list[str]] = [[]]
        self.spans: list[tuple[int, int]] = []
        self.tables: list[list[list[str]]] = []
        self.taken: list[dict[int, int]] = []
        self.lists: list[int | None] = []
        self.hidden = 0
        self.invisible = False

    def add(self, part: str) -> None:
        if not self.hidden and not (self.invisible and part.strip("\0\n")):
            self.texts[-1].append(part)

    def line(self, tag: str) -> None:
        """End the line before or after a block; \\0 stands for a blank line."""
        self.add("\0" if tag in APART and not (tag in ("ul", "ol") and len(self.lists) > 1) else "\n")

    def end_head(self) -> None:
        """Pages may leave out </head>: the first thing that can't stand in it ends it."""
        if self.open and self.open[-1][0] == "head":
            self.shut({"head"}, set())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCK and self.inside.get("p"):
            self.shut({"p"}, {"td", "th", "table"})
        if tag in CLOSES:
            self.shut(*CLOSES[tag])
        if tag == "br":
            self.add("\n")
            return
        values = dict(attrs)
        if tag in ("ul", "ol"):
            self.lists.append(whole_number(values.get("start"), 1, -(10**9), 10**9) - 1 if tag == "ol" else None)
        if tag in BLOCK:
            self.line(tag)
        elif tag in OWN_LINE:
            self.add("\n")
        if tag in VOID:
            return
        hidden = tag in UNSEEN or "hidden" in values or bool(HIDDEN_STYLE.search(values.get("style") or ""))
        self.open.append((tag, hidden, self.invisible))
        if shown := VISIBILITY.findall(values.get("style") or ""):
            self.invisible = shown[-1].lower() != "visible"
        self.inside[tag] = self.inside.get(tag, 0) + 1
        self.hidden += hidden
        if tag == "li":
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] = whole_number(values.get("value"), self.lists[-1] + 1, -(10**9), 10**9)
                mark = f"{self.lists[-1]}. "
            self.add("\1" * (2 * max(0, len(self.lists) - 1)) + mark)
        elif tag == "table":
            self.tables.append([])
            self.taken.append({})
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            self.texts.append([])
            self.spans.append((whole_number(values.get("colspan"), 1, 1, 1000), whole_number(values.get("rowspan"), 1, 1, 65534)))

    def handle_endtag(self, tag: str) -> None:
        part = tag in CELLS | ROWS | {"tr"}
        self.shut({tag}, {"table"} if part else set() if tag == "table" else CELLS | {"table"})

    def shut(self, tags: set[str], stop: set[str]) -> None:
        """Close the nearest open element of ``tags`` with all inside it, unless one of ``stop`` comes first."""
        if not any(self.inside.get(t) for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.leave(*self.open.pop())
                return
            if self.open[i][0] in stop:
                return

    def place(self, text: str, columns: int, rows: int) -> None:
        """Put a cell in the table's last row, after the columns that cells from above fill."""
        row, taken, at = self.tables[-1][-1], self.taken[-1], len(self.tables[-1]) - 1
        while taken.get(len(row), -1) >= at:
            row.append("")
        if rows > 1:
            taken.update((len(row) + i, at + rows - 1) for i in range(columns))
        row += [text, *[""] * (columns - 1)]

    def leave(self, tag: str, hidden: bool, invisible: bool) -> None:
        self.inside[tag] -= 1
        if tag in CELLS and self.tables and len(self.texts) > 1:
            text = " ".join(laid_out(self.texts.pop()).split())
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.place(text, *self.spans.pop())
        elif tag == "table":
            self.taken.pop()
            rows = [r for r in self.tables.pop() if any(r)]
            widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
            for row in rows:
                self.add("\n" + "  ".join(c.ljust(w) for c, w in zip(row, widths) if w).rstrip().replace(" ", "\1"))
        if tag in BLOCK:
            self.line(tag)
        elif tag in OWN_LINE:
            self.add("\n")
        if tag in ("ul", "ol"):
            self.lists.pop()
        self.hidden -= hidden
        self.invisible = invisible

    def handle_data(self, data: str) -> None:
        if SPACES.sub("", data):
            self.end_head()
        if not self.hidden:
            data = data.replace("\0", "").replace("\1", "")
            self.add(data.replace(" ", "\1").replace("\t", "\1" * 4) if self.inside.get("pre") else SPACES.sub(" ", data))


def laid_out(parts: list[str]) -> str:
    """Join the parts: single spaces and line ends, at most one blank line, kept spaces (\\1) as they are."""
    text = re.sub(r" *([\n\0]) *", r"\1", re.sub(" +", " ", "".join(parts)))
    text = re.sub(r"[\n\0]*\0[\n\0]*", "\n\n", re.sub(r"\n+", "\n", text))
    return text.strip("\n ").replace("\1", " ")


def page_text(html: str | None) -> str:
    """The page's visible text; empty for null. Elements left open at the end are closed there."""
    layout = Layout()
    layout.feed(html or "")
    layout.close()
    while layout.open:
        layout.leave(*layout.open.pop())
    return laid_out(layout.texts[0])


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Every row without its ``html`` column and with the page's text as ``name``, replacing a column of that name."""
    others = [c for c in pages.columns if c not in (html, name)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, html):
                texts = pa.array([page_text(h) for h in part.column(html).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), texts], [*others, name])

    rows = pages.select(*(F.col(f"`{c}`") for c in others), F.col(html).cast("string").alias(html))
    return rows.mapInArrow(extract, rows.drop(html).withColumn(name, F.lit("")).schema)
