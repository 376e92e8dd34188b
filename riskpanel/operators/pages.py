"""Saved web pages to records: HTML tables, article listings, table links and body text.

HTML needs a tokenizer, so these are the only operators with Python on the executors: a
``mapInPandas`` pass where each task parses its own pages with the standard library.  Only the
page id and HTML columns enter Python; filters, dedup and typing run in Spark afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.presets import ARTICLE_KEYWORDS
from riskpanel.session import ship_package


def extract_html_tables(pages: DataFrame, source_col: str = "url") -> DataFrame:
    """One row per wikitable body row: page, table index, row index and header -> cell map."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from riskpanel.functions.html import wiki_tables
        for pdf in batches:
            recs = []
            for pid, html, src in zip(pdf["page_id"], pdf["html"], pdf["src"]):
                for t_idx, r_idx, cells in wiki_tables(html):
                    recs.append((pid, t_idx, r_idx, cells, src))
            yield pd.DataFrame(recs, columns=["page_id", "table_idx", "row_idx", "cells",
                                              "source"])

    schema = ("page_id long, table_idx int, row_idx int, cells map<string,string>, "
              "source string")
    return pages.select("page_id", "html", F.col(source_col).alias("src")).mapInPandas(run, schema)


def extract_articles(pages: DataFrame, keywords=ARTICLE_KEYWORDS,
                     source: str = "naval_news") -> DataFrame:
    """Titled article links (first h2 else h3, time, first link) whose title has a keyword."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from riskpanel.functions.html import articles
        for pdf in batches:
            recs = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                for pos, title, when, href in articles(html):
                    if title is not None:
                        recs.append((pid, pos, when, title, href))
            yield pd.DataFrame(recs, columns=["page_id", "pos", "dt", "titulo", "url"])

    raw = pages.select("page_id", "html").mapInPandas(
        run, "page_id long, pos int, dt string, titulo string, url string")
    named = reduce(lambda x, y: x | y, [F.lower("titulo").contains(k) for k in keywords])
    return raw.filter(named).select(
        "page_id", "pos",
        F.try_to_date(F.substring("dt", 1, 10), "yyyy-MM-dd").alias("fecha"),
        "titulo", "url", F.lit(source).alias("source"))


def extract_table_links(pages: DataFrame, token: str = "incident") -> DataFrame:
    """Distinct hrefs of links inside table rows whose lower-cased text contains the token."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from riskpanel.functions.html import table_row_links
        for pdf in batches:
            urls = [u for html in pdf["html"] for u in table_row_links(html)]
            yield pd.DataFrame({"url": pd.Series(urls, dtype=object)})

    links = pages.select("html").mapInPandas(run, "url string")
    return links.filter(F.lower("url").contains(token.lower())).distinct()


def extract_body_text(pages: DataFrame, max_chars: int = 2000) -> DataFrame:
    """Visible body text of each page, cut to ``max_chars``; never null."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from riskpanel.functions.html import body_text
        for pdf in batches:
            yield pd.DataFrame({
                "page_id": pdf["page_id"],
                "body_text": [body_text(h, max_chars) for h in pdf["html"]],
            })

    return pages.select("page_id", "html").mapInPandas(run, "page_id long, body_text string")
