"""Loaders shared by the jobs: each reads only the columns it needs from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators.bulletins import extract_archive_rows
from riskpanel.presets import NEWS_BACKFILL
from riskpanel.session import read_table
from riskpanel.sources.conflict import distinct_events
from riskpanel.sources.flights import decode_state_vectors
from riskpanel.sources.news import backfill_rows, first_added, refine_news

PERIOD_START = "2024-01-01"
PERIOD_END = "2024-12-31"


def conflict_events(spark: SparkSession, root: str, columns: list[str] | None = None
                    ) -> DataFrame:
    """Landed conflict events, one row per event id (only ``columns`` when given)."""
    return distinct_events(read_table(spark, root, "conflict_events"), columns=columns)


def backfilled_news(spark: SparkSession, root: str, start: str = PERIOD_START,
                    end: str = PERIOD_END, preset: dict = NEWS_BACKFILL,
                    columns: list[str] | None = None) -> DataFrame:
    """News rows of the backfill: file day in range, relevant, first landed per event id.

    With ``columns`` only those are carried through the dedup, so the scan reads just them and
    the relevance columns.
    """
    news = read_table(spark, root, "news_events")
    rows = backfill_rows(news, preset, start, end).drop("__file_day")
    if columns is not None:
        keep = ["GlobalEventID", "DATEADDED"] + [c for c in columns
                                                 if c not in ("GlobalEventID", "DATEADDED")]
        rows = rows.select(*keep)
    return first_added(rows)


def refined_news(spark: SparkSession, root: str) -> DataFrame:
    """News events under the broad relevance rule, one per id, typed and region-tagged."""
    return refine_news(read_table(spark, root, "news_events"))


def flight_states(spark: SparkSession, root: str) -> DataFrame:
    return decode_state_vectors(read_table(spark, root, "flight_snapshots"))


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "bulletin_pages").filter(F.col("kind") == "archive")
    return extract_archive_rows(pages)


def incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")
