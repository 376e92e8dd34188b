"""Coded news events: relevance rules, file days, first-landed dedup and refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.columns import any_substring, nan_to_null, yyyymmdd_to_date
from riskpanel.operators.geo import box_label
from riskpanel.presets import (
    DEFAULT_BOXES,
    NEWS_ACTOR_COLUMNS,
    NEWS_CODE_COLUMNS,
    NEWS_PLACE_COLUMNS,
    NEWS_REFINE,
)

NEWS_COLUMNS = [
    "GlobalEventID", "Day", "MonthYear", "Year", "FractionDate", "Actor1Code", "Actor1Name",
    "Actor1CountryCode", "Actor2Code", "Actor2Name", "Actor2CountryCode", "IsRootEvent",
    "EventCode", "EventBaseCode", "EventRootCode", "QuadClass", "GoldsteinScale", "NumMentions",
    "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode", "Actor1Geo_Lat",
    "Actor1Geo_Long",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode", "Actor2Geo_Lat",
    "Actor2Geo_Long",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_Lat",
    "ActionGeo_Long",
    "DATEADDED", "SOURCEURL", "file_name",
]


def relevance(preset: dict, columns: list[str] | None = None) -> Column:
    """OR of exact country codes, place words and actor words; absent columns are skipped."""
    present = set(columns) if columns is not None else None

    def has(c: str) -> bool:
        return present is None or c in present

    tests = [F.coalesce(F.col(c).isin(preset["codes"]), F.lit(False))
             for c in NEWS_CODE_COLUMNS if has(c) and preset["codes"]]
    tests += [any_substring(c, preset["places"]) for c in NEWS_PLACE_COLUMNS
              if has(c) and preset["places"]]
    tests += [any_substring(c, preset["actors"]) for c in NEWS_ACTOR_COLUMNS
              if has(c) and preset["actors"]]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def filter_relevant(df: DataFrame, preset: dict) -> DataFrame:
    return df.filter(relevance(preset, df.columns))


def file_day(c: str = "file_name") -> Column:
    """The day of a 15-minute export file, from the first 8 digits of its name."""
    return F.try_to_date(F.regexp_extract(F.col(c), r"^(\d{8})", 1), "yyyyMMdd")


def first_added(df: DataFrame, key: str = "GlobalEventID", order: str = "DATEADDED") -> DataFrame:
    """One row per event id: the first to land (smallest DATEADDED).

    A hash aggregate with partial aggregation: each task keeps one candidate per id before the
    shuffle, so a heavily repeated id never gathers its copies into one place.
    """
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__best")
    )
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in cols]).select(*df.columns)


def refine_news(news: DataFrame, preset: dict = NEWS_REFINE, boxes=DEFAULT_BOXES) -> DataFrame:
    """Relevant events, one per id, with date, NaN-free measures and a region box tag."""
    needed = list(dict.fromkeys(
        ["GlobalEventID", "Day", "QuadClass", "GoldsteinScale", "AvgTone", "NumMentions",
         "NumArticles", "ActionGeo_Lat", "ActionGeo_Long", "DATEADDED", "EventRootCode"]
        + NEWS_CODE_COLUMNS + NEWS_PLACE_COLUMNS + NEWS_ACTOR_COLUMNS))
    rel = news.select(*needed).filter(relevance(preset, needed))
    keep = ["GlobalEventID", "Day", "QuadClass", "GoldsteinScale", "AvgTone", "NumMentions",
            "NumArticles", "ActionGeo_Lat", "ActionGeo_Long", "DATEADDED", "EventRootCode"]
    one = first_added(rel.select(*keep))
    return one.select(
        "GlobalEventID",
        yyyymmdd_to_date("Day").alias("fecha"),
        "QuadClass",
        nan_to_null("GoldsteinScale").alias("GoldsteinScale"),
        nan_to_null("AvgTone").alias("AvgTone"),
        "NumMentions",
        "NumArticles",
        "ActionGeo_Lat",
        "ActionGeo_Long",
        box_label("ActionGeo_Lat", "ActionGeo_Long", boxes).alias("region"),
        "EventRootCode",
    )


def backfill_rows(news: DataFrame, preset: dict, start: str, end: str) -> DataFrame:
    """Rows from files whose day lies in start..end that pass the relevance rule."""
    return news.withColumn("__file_day", file_day()) \
        .filter(F.col("__file_day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))) \
        .filter(relevance(preset, news.columns))
