"""Visible text of web pages, laid out as a browser would.

Tags are nested as HTML implies where they are left out; what a browser hides is
skipped. Blocks stand on lines of their own, list items get markers, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

HIDDEN = {"script", "style", "template", "noscript", "head", "title", "iframe", "object", "svg", "datalist", "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Newlines around a block: 1 begins a line, 2 leaves a blank line.
BREAKS = {tag: 1 for tag in ("address", "article", "aside", "body", "caption", "dd", "div", "dt", "fieldset", "figcaption",
                             "footer", "form", "header", "html", "legend", "li", "main", "nav", "option", "section",
                             "summary", "tr")}
BREAKS |= {tag: 2 for tag in ("blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre",
                              "table", "ul")}
CELLS = {"td", "th"}
ROWS = {"thead", "tbody", "tfoot"}
#: Elements that an opening tag ends, and those it does not look beyond.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "td": (CELLS, {"table"}), "th": (CELLS, {"table"}),
        "tr": ({"tr"}, {"table"}), "body": ({"head"}, set())}
ENDS |= {tag: (ROWS, {"table"}) for tag in ROWS}
#: Tags that may stand in a head; any other one, or text, ends it.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
ABSENT = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
NUMBER = re.compile(r"\s*[+-]?[0-9]{1,9}", re.A)
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Cells wider than this do not widen their column.
WIDEST = 60
#: Columns that a cell can take up, and the indentation at which deeper lists stop moving in.
MOST_COLUMNS = 100
DEEPEST = 80


class Lines:
    """Text under construction; white space collapses and breaks take effect before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, "", ""

    def put(self, text: str) -> None:
        if self.breaks or not self.parts:
            start = self.indent[:-len(self.marker)] + self.marker if self.marker else self.indent
            self.parts.append("\n" * (self.breaks if self.parts else 0) + start)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space, self.marker = 0, False, ""

    def flow(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        self.space |= words.startswith(" ")
        if words.strip(" "):
            self.put(words.strip(" "))
            self.space = words.endswith(" ")

    def end_block(self, newlines: int) -> None:
        self.breaks, self.space = max(self.breaks, newlines), False

    def text(self) -> str:
        return "".join(self.parts)


class Page(HTMLParser):
    """Renders one page while its tags are read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out = Lines()
        self.open: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.undo: list[tuple] = []
        self.absent = self.pre = 0
        self.unseen = False
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []
        self.kept: list[str] = []

    @property
    def hidden(self) -> bool:
        return self.unseen or self.absent > 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if self.open[-1:] == ["head"] and tag not in IN_HEAD:
            self.close_last()
        ended, within = ENDS.get(tag, (set(), set()))
        if BREAKS.get(tag) and tag not in ENDS:
            ended, within = {"p"}, CELLS | {"table", "li"}
        self.end(ended, within)
        given = dict(attrs)
        if tag in BREAKS or tag in CELLS or tag == "br":
            self.put_kept()
        self.out.end_block(BREAKS.get(tag, 0)) if tag in BREAKS and not self.hidden else None
        if tag == "br" and not self.hidden:
            self.out.breaks, self.out.space = min(2, self.out.breaks + 1), False
        if tag in VOID:
            return
        style = given.get("style") or ""
        hides = tag in HIDDEN and not (tag == "dialog" and "open" in given) or "hidden" in given or bool(ABSENT.search(style))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(tag)
        self.undo.append((hides, self.unseen, self.out, self.out.indent, number_in(given.get("colspan"), 1)))
        self.absent += hides
        if shown := VISIBILITY.search(style):
            self.unseen = shown[1].lower() != "visible"
        self.pre += tag == "pre"
        if tag in ("ul", "ol"):
            self.lists.append(number_in(given.get("start"), 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.out.marker = "- " if number is None else f"{number}. "
            if len(self.out.indent) < DEEPEST:
                self.out.indent += " " * len(self.out.marker)
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            self.out = Lines()

    def handle_endtag(self, tag):
        self.end({tag}, {"table"} if tag in CELLS or tag in ("tr", "p", "li") else set())

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` is nearer."""
        def innermost(names: set[str]) -> int:
            return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

        found = innermost(tags)
        if found >= 0 and found >= innermost(within):
            while len(self.open) > found:
                self.close_last()

    def put_kept(self) -> None:
        """Write the preformatted text read so far; called where a line ends, so that inline tags leave its spaces alone."""
        text, self.kept = "".join(self.kept), []
        for k, line in enumerate(text.split("\n")):
            self.out.breaks += k > 0
            if line.strip():
                self.out.put(line.rstrip())

    def close_last(self) -> None:
        tag, (hides, unseen, out, indent, columns) = self.open.pop(), self.undo.pop()
        self.places[tag].pop()
        if tag in BREAKS or tag in CELLS:
            self.put_kept()
        if tag in CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append("" if self.absent else self.out.text())
            self.tables[-1][-1] += [""] * (min(columns, MOST_COLUMNS) - 1)
        self.out = out
        self.out.indent = indent
        if tag == "table":
            for line in aligned(self.tables.pop()):
                self.out.put(line)
                self.out.breaks = 1
        self.absent -= hides
        self.unseen = unseen
        self.pre -= tag == "pre"
        if tag in ("ul", "ol"):
            self.lists.pop()
        if tag == "li":
            self.out.marker = ""
        if not self.hidden:
            self.out.end_block(BREAKS.get(tag, 0))

    def handle_data(self, data):
        if self.open[-1:] == ["head"] and SPACE.sub("", data):
            self.close_last()
        if self.hidden:
            return
        if not self.pre:
            return self.out.flow(data)
        self.kept.append(data)


def number_in(text: str | None, default: int) -> int:
    """The whole number that an attribute begins with; ``default`` if there is none or it is too large."""
    found = NUMBER.match(text or "")
    return int(found[0]) if found and not (text or "")[found.end():found.end() + 1].isdecimal() else default


def aligned(rows: list[list[str]]) -> list[str]:
    """Lines of a table whose columns begin at the same position."""
    split = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths = [max((len(line) for row in split if k < len(row) for line in row[k] if len(line) <= WIDEST), default=0)
              for k in range(max(map(len, split), default=0))]
    return ["  ".join((cell[n] if n < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip()
            for row in split for n in range(max(map(len, row)))]


def render(html: str | None) -> str:
    """Visible text of one page; markup that is not well-formed is read as a browser would guess."""
    page = Page()
    page.feed(html or "")
    page.close()
    while page.open:
        page.close_last()
    return page.out.text()


def visible_text(html: Column) -> Column:
    """Visible text of an HTML column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([render(page) for page in pages], dtype=object)

    return of(html)


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text`` for every row of ``pages``; repeated rows each get theirs."""
    return pages.select(F.col(id_col).alias("page_id"), visible_text(F.col(html_col)).alias("text"))
