"""HTML readers on made-up pages: spans, unclosed tables, markup inside scripts, hidden text."""

from __future__ import annotations

from riskpanel.functions.html import articles, body_text, table_row_links, wiki_tables
from riskpanel.operators.pages import extract_html_tables

# made-up page for the test
PAGE = """<html><head><script>var t = '<table class="wikitable"><tr><td>x</td></tr>';</script></head>
<body><p hidden>secret <b>text</b></p><table class="sortable wikitable">
<tr><th>Date</th><th>Vessel</th><th>Type</th></tr>
<tr><td rowspan="2">1 May</td><td colspan="2">MV A &amp; B</td></tr>
<tr><td>MV C</td><td>Drone</td><td>extra</td></tr>
<tr><td>2 May</td></tr>
</table>
<table class="other"><tr><td><a href="/Incident/1">r</a></td></tr></table>
<table class="wikitable"><tr><th>A</th></tr><tr><td> one
 two </td></tr>
</body></html>"""


def test_wiki_tables_spans_and_unclosed():
    rows = wiki_tables(PAGE)
    first = [r for r in rows if r[0] == 0]
    assert first[0][2] == {"Date": "1 May", "Vessel": "MV A & B", "Type": "MV A & B"}
    assert first[1][2] == {"Date": "1 May", "Vessel": "MV C", "Type": "Drone"}
    assert first[2][2] == {"Date": "2 May"}
    second = [r for r in rows if r[0] == 1]
    assert second == [(1, 0, {"A": "one two"})]


def test_links_body_and_articles():
    assert table_row_links(PAGE) == ["/Incident/1"]
    text = body_text(PAGE, 2000)
    assert "secret" not in text and "var t" not in text and text.startswith("Date Vessel") is False
    assert body_text("<html><p>no body</p></html>", 10) == ""
    assert body_text(PAGE, 5) == text[:5]
    listing = ("<body><article><h3>Iran <i>tanker</i></h3><time datetime='2024-05-01T00:00'>x</time>"
               "<a href='/a'>a</a><a href='/b'>b</a></article><article><p>none</p></article></body>")
    assert articles(listing) == [(0, "Iran tanker", "2024-05-01T00:00", "/a"), (1, None, None, None)]
    nested = ("<article><h2>Outer</h2><article><h3>Gulf</h3><a href='/in'>x</a></article>"
              "<time datetime='2024-05-02'></time><a href='/out'>y</a></article><article><h2>Last")
    assert articles(nested) == [(0, "Outer", "2024-05-02", "/in"), (1, "Gulf", None, "/in"),
                                (2, "Last", None, None)]


def test_table_job(spark):
    pages = spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string")
    rows = extract_html_tables(pages).collect()
    assert len(rows) == 4 and rows[0].source == "u"


def test_unclosed_table_then_another():
    # made-up page for the test: the first table is never closed
    page = ("<body><table class='wikitable'><tr><th>A</th></tr><tr><td>1</td></tr>"
            "<table class='wikitable'><tr><th>B</th></tr><tr><td>2</td></tr></table></body>")
    assert wiki_tables(page) == [(0, 0, {"A": "1"}), (1, 0, {"B": "2"})]
