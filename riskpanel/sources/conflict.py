"""Conflict events: the landed table and the raw JSON pages of the same feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.functions.columns import only_json, text_to_double, text_to_int

CONFLICT_COLUMNS = [
    "event_id_cnty", "event_date", "event_type", "sub_event_type", "actor1", "actor2",
    "country", "latitude", "longitude", "fatalities", "notes",
]

# Every value of a feed page is text; numbers may be "" or words.
_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in CONFLICT_COLUMNS])
_PAGE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.ArrayType(_RECORD)),
])


def distinct_events(events: DataFrame, key: str = "event_id_cnty",
                    columns: list[str] | None = None) -> DataFrame:
    """One row per event id; rows sharing an id are copies from paging overlap.

    Because repeats are exact copies, this is a hash ``distinct`` over the id and the columns
    the caller needs (partial aggregation drops local copies before the shuffle), not a sort.
    """
    cols = [key] + [c for c in (columns or [c for c in events.columns if c != key]) if c != key]
    return events.select(*cols).distinct()


def decode_event_pages(pages: DataFrame, countries: list[str] | None = None,
                       year: int | None = 2024) -> DataFrame:
    """Flatten landed feed pages to typed events, for a country list and year, one per id.

    Invalid bodies, error pages and empty pages contribute nothing.  ``countries=None`` keeps
    every country that occurs.
    """
    recs = pages.select(only_json("body", _PAGE).alias("p")) \
        .select(F.explode("p.data").alias("r")).select("r.*")
    typed = recs.select(
        "event_id_cnty",
        F.try_to_date("event_date", "yyyy-MM-dd").alias("event_date"),
        "event_type", "sub_event_type", "actor1", "actor2", "country",
        text_to_double("latitude").alias("latitude"),
        text_to_double("longitude").alias("longitude"),
        text_to_int("fatalities").alias("fatalities"),
        "notes",
    )
    out = typed.filter(F.col("event_date").isNotNull())
    if year is not None:
        out = out.filter(F.year("event_date") == year)
    if countries is not None:
        out = out.filter(F.col("country").isin(list(countries)))
    return distinct_events(out)
