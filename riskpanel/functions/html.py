"""Per-page HTML readers for ``mapInPandas`` (standard library only, self-contained).

Each reader walks one page once with ``html.parser`` and returns plain Python records.  Script
and style content is never parsed as markup.  Used only inside Spark tasks: every page is one row,
so a task holds one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
RAW = {"script", "style"}
_SPACE = re.compile(r"\s+")


def clean_text(parts: list[str]) -> str:
    """Concatenated text with white-space runs collapsed to one space, trimmed."""
    return _SPACE.sub(" ", "".join(parts)).strip()


def _attr(attrs, name: str):
    for k, v in attrs:
        if k == name:
            return v if v is not None else ""
    return None


def _classes(attrs) -> list[str]:
    return (_attr(attrs, "class") or "").split()


def _span(attrs, name: str) -> int:
    try:
        return max(1, int((_attr(attrs, name) or "1").strip()))
    except ValueError:
        return 1


class _TableReader(HTMLParser):
    """Rows of every table whose class list contains ``wikitable``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[str, int, int]]]] = []
        self.depth = 0          # nesting inside the current wikitable (other tables ignored)
        self.outer = []         # wikitables that the current one lies in
        self.rows = []
        self.row = None
        self.cell = None
        self.raw = 0

    def handle_starttag(self, tag, attrs):
        if tag in RAW:
            self.raw += 1
            return
        if tag == "table":
            if self.depth == 1 and self.cell is None:
                # a table tag outside any cell closes the open table (it cannot nest there)
                self._close_row()
                self.depth = 0
            if "wikitable" in _classes(attrs):
                if self.depth > 0:
                    self.outer.append((self.rows, self.row, self.cell, self.depth))
                self.rows, self.row, self.cell, self.depth = [], None, None, 1
                self.tables.append(self.rows)
            elif self.depth > 0:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = ([], _span(attrs, "colspan"), _span(attrs, "rowspan"))

    def handle_endtag(self, tag):
        if tag in RAW:
            self.raw = max(0, self.raw - 1)
            return
        if tag == "table" and self.depth > 0:
            if self.depth == 1:
                self._close_row()
            self.depth -= 1
            if self.depth == 0 and self.outer:
                self.rows, self.row, self.cell, self.depth = self.outer.pop()
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("body", "html"):
            self._close_row()
            self.depth = 0

    def handle_data(self, data):
        if self.raw == 0 and self.depth >= 1 and self.cell is not None:
            self.cell[0].append(data)
        if self.raw == 0:
            for _, _, cell, _ in self.outer:
                cell[0].append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            parts, colspan, rowspan = self.cell
            self.row.append((clean_text(parts), colspan, rowspan))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def close(self):
        super().close()
        while self.depth:
            self._close_row()
            self.depth = 0
            if self.outer:
                self.rows, self.row, self.cell, self.depth = self.outer.pop()


def _grid(rows: list[list[tuple[str, int, int]]]) -> list[list[str | None]]:
    """Expand colspan and rowspan into a rectangular list of rows (missing cells are None)."""
    pending: dict[int, tuple[str, int]] = {}
    out = []
    for row in rows:
        line: dict[int, str] = {}
        c = 0
        for text, colspan, rowspan in row:
            while c in pending:
                t, left = pending.pop(c)
                line[c] = t
                if left > 1:
                    pending[c] = (t, left - 1)
                c += 1
            for k in range(colspan):
                line[c + k] = text
                if rowspan > 1:
                    pending[c + k] = (text, rowspan - 1)
            c += colspan
        for p in sorted(k for k in list(pending) if k >= c and k not in line):
            t, left = pending.pop(p)
            line[p] = t
            if left > 1:
                pending[p] = (t, left - 1)
        width = max(line) + 1 if line else 0
        out.append([line.get(i) for i in range(width)])
    return out


def wiki_tables(html: str | None) -> list[tuple[int, int, dict]]:
    """(table_idx, row_idx, {header: text}) for every wikitable row after the header row."""
    if not html:
        return []
    reader = _TableReader()
    try:
        reader.feed(html)
        reader.close()
    except Exception:
        return []
    out = []
    for t_idx, rows in enumerate(reader.tables):
        grid = _grid(rows)
        if not grid:
            continue
        header = grid[0]
        for r_idx, line in enumerate(grid[1:]):
            cells = {}
            for i, name in enumerate(header):
                if name is None or i >= len(line) or line[i] is None:
                    continue
                cells.setdefault(name, line[i])
            out.append((t_idx, r_idx, cells))
    return out


class _ArticleReader(HTMLParser):
    """Per <article>: first h2 and h3 text, first time@datetime and first link href.

    Articles can lie inside others; what an inner one holds, the outer ones hold too.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.articles: list[dict] = []
        self.open: list[dict] = []
        self.heading = None
        self.raw = 0

    def _first(self, name: str, value: str):
        for article in self.open:
            if article[name] is None:
                article[name] = value

    def handle_starttag(self, tag, attrs):
        if tag in RAW:
            self.raw += 1
        elif tag == "article":
            self.articles.append({"h2": None, "h3": None, "time": None, "href": None})
            self.open.append(self.articles[-1])
        elif tag in ("h2", "h3") and self.open and self.heading is None:
            self.heading = (tag, [])
        elif tag == "time":
            self._first("time", _attr(attrs, "datetime") or "")
        elif tag == "a" and _attr(attrs, "href") is not None:
            self._first("href", _attr(attrs, "href"))

    def handle_endtag(self, tag):
        if tag in RAW:
            self.raw = max(0, self.raw - 1)
        elif self.heading is not None and tag in (self.heading[0], "article"):
            self._end_heading()
        if tag == "article" and self.open:
            self.open.pop()

    def handle_data(self, data):
        if self.raw == 0 and self.heading is not None:
            self.heading[1].append(data)

    def _end_heading(self):
        self._first(self.heading[0], "".join(self.heading[1]).strip())
        self.heading = None

    def close(self):
        super().close()
        if self.heading is not None:
            self._end_heading()


def articles(html: str | None) -> list[tuple[int, str | None, str | None, str | None]]:
    """(pos, title, datetime attribute, href) per article element, in page order."""
    if not html:
        return []
    reader = _ArticleReader()
    try:
        reader.feed(html)
        reader.close()
    except Exception:
        return []
    out = []
    for pos, a in enumerate(reader.articles):
        title = a["h2"] if a["h2"] is not None else a["h3"]
        out.append((pos, title, a["time"], a["href"]))
    return out


class _RowLinkReader(HTMLParser):
    """href of every <a> inside a table row of any table."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = 0
        self.rows = 0
        self.links: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables += 1
        elif tag == "tr" and self.tables:
            self.rows += 1
        elif tag == "a" and self.tables and self.rows:
            href = _attr(attrs, "href")
            if href is not None:
                self.links.append(href)

    def handle_endtag(self, tag):
        if tag == "table" and self.tables:
            self.tables -= 1
            if self.tables == 0:
                self.rows = 0
        elif tag == "tr" and self.rows:
            self.rows -= 1


def table_row_links(html: str | None) -> list[str]:
    if not html:
        return []
    reader = _RowLinkReader()
    try:
        reader.feed(html)
        reader.close()
    except Exception:
        return []
    return reader.links


#: Elements that end where one of these begins.
ENDED_BY = {
    "p": {"p", "div", "ul", "ol", "dl", "table", "section", "article", "header", "footer", "form",
          "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "hr"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}


class _BodyReader(HTMLParser):
    """Text content of <body>, without script, style and elements carrying ``hidden``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.in_body = False
        self.seen_body = False
        self.stack: list[tuple[str, bool]] = []
        self.hidden = 0
        self.raw = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.in_body = True
            self.seen_body = True
            return
        while self.stack and tag in ENDED_BY.get(self.stack[-1][0], ()):
            self.hidden -= self.stack.pop()[1]
        if tag in VOID:
            return
        hidden = _attr(attrs, "hidden") is not None
        if tag in RAW:
            self.raw += 1
        self.stack.append((tag, hidden))
        if hidden:
            self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "body":
            self.seen_body = True

    def handle_endtag(self, tag):
        if tag == "body":
            self.in_body = False
            return
        if not any(t == tag for t, _ in self.stack):
            return
        while self.stack:
            t, hidden = self.stack.pop()
            if hidden:
                self.hidden -= 1
            if t in RAW:
                self.raw = max(0, self.raw - 1)
            if t == tag:
                break

    def handle_data(self, data):
        if self.in_body and self.raw == 0 and self.hidden == 0:
            self.parts.append(data)


def body_text(html: str | None, max_chars: int) -> str:
    """Visible body text, collapsed and trimmed, cut to ``max_chars``; '' when unreadable."""
    if not html:
        return ""
    reader = _BodyReader()
    try:
        reader.feed(html)
        reader.close()
    except Exception:
        return ""
    if not reader.seen_body:
        return ""
    return clean_text(reader.parts)[:max_chars]
