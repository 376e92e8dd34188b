"""Maritime security notices: saved page text to records, entirely with Spark expressions.

A page is one row; its lines are exploded with their position, classified by regular expression,
assigned to the block opened by the latest header (a running max over a window partitioned by the
page, so one page's lines stay in one task), then each block is folded with an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.columns import strip
from riskpanel.presets import (
    ADVISORY_DATE,
    ADVISORY_HEADER,
    ARCHIVE_LINE,
    LOCATION_HINT,
    LOOSE_COORDS,
    LOOSE_DATE,
    LOOSE_HEADER_ID,
    MONTH_NAMES,
)

LINE_BREAK = r"\r?\n"


def _lines(pages: DataFrame, keep_blank: bool, *cols: str) -> DataFrame:
    """One row per trimmed line with its 0-based position (among non-blank lines if asked)."""
    arr = F.transform(F.split(F.col("body"), LINE_BREAK, -1), lambda s: strip(s))
    if not keep_blank:
        arr = F.filter(arr, lambda s: s != F.lit(""))
    return pages.select(*cols, F.posexplode(arr).alias("pos", "line")) \
        .withColumn("pos", F.col("pos").cast("int"))


def _owner(doc: str, flag: Column) -> Column:
    """Position of the latest header at or before each line (null before the first header)."""
    w = Window.partitionBy(doc).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return F.max(F.when(flag, F.col("pos"))).over(w)


def extract_archive_rows(pages: DataFrame) -> DataFrame:
    """Archive lines: reference, day-first (else month-first) date, time, name, month, update flag."""
    pat = "(?U)" + ARCHIVE_LINE
    lines = _lines(pages.filter(F.col("kind") == "archive"), True, "doc_id", "month")
    hit = lines.filter(F.col("line").rlike(pat))
    raw = F.regexp_extract("line", pat, 2)
    ref = F.regexp_extract("line", pat, 1)
    return hit.select(
        "doc_id", "pos",
        ref.alias("referencia"),
        F.coalesce(F.try_to_date(raw, "dd/MM/yyyy"),
                   F.try_to_date(raw, "MM/dd/yyyy")).alias("fecha"),
        raw.alias("fecha_raw"),
        F.regexp_extract("line", pat, 3).alias("hora"),
        strip(F.regexp_extract("line", pat, 4)).alias("nombre"),
        F.col("month").alias("mes"),
        ref.rlike(r"/\d+$").alias("es_update"),
    )


def _advisory_date(line: Column) -> Column:
    """A 'd Month yyyy' line (any case) as a date; impossible dates give null."""
    pat = "(?U)" + ADVISORY_DATE
    month = F.array_position(F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]),
                             F.lower(F.regexp_extract(line, pat, 2)))
    text = F.concat_ws("-", F.regexp_extract(line, pat, 3),
                       F.lpad(month.cast("string"), 2, "0"),
                       F.lpad(F.regexp_extract(line, pat, 1), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def extract_bulletins(pages: DataFrame, max_chars: int = 500) -> DataFrame:
    """One record per advisory notice: number, type, optional date, description, location phrase."""
    hdr = "(?U)" + ADVISORY_HEADER
    date_pat = "(?U)" + ADVISORY_DATE
    lines = _lines(pages.filter(F.col("kind") == "advisory"), False, "doc_id")
    is_header = F.col("line").rlike(hdr)
    tagged = lines.withColumn("h", is_header).withColumn("owner", _owner("doc_id", F.col("h"))) \
        .filter(F.col("owner").isNotNull())
    blocks = tagged.groupBy("doc_id", "owner").agg(
        F.first(F.when(F.col("h"), F.col("line")), ignorenulls=True).alias("header"),
        F.first(F.when(F.col("pos") == F.col("owner") + 1, F.col("line")), ignorenulls=True)
         .alias("next_line"),
        F.collect_list(F.when(~F.col("h"), F.struct("pos", "line"))).alias("body_lines"),
    )
    has_date = F.coalesce(F.col("next_line").rlike(date_pat), F.lit(False))
    first_body = F.col("owner") + F.when(has_date, 2).otherwise(1)
    desc = F.array_join(F.transform(
        F.array_sort(F.filter("body_lines", lambda s: s["pos"] >= first_body)),
        lambda s: s["line"]), " ")
    out = blocks.select(
        "doc_id",
        F.col("owner").alias("pos"),
        F.regexp_extract("header", hdr, 2).try_cast("int").alias("ukmto_id"),
        F.regexp_extract("header", hdr, 1).alias("tipo"),
        F.when(has_date, _advisory_date(F.col("next_line"))).alias("fecha"),
        F.when(has_date, F.col("next_line")).alias("fecha_raw"),
        desc.alias("__desc"),
    )
    return out.select(
        "doc_id", "pos", "ukmto_id", "tipo", "fecha", "fecha_raw",
        F.substring("__desc", 1, max_chars).alias("descripcion"),
        F.regexp_substr("__desc", F.lit("(?U)" + LOCATION_HINT)).alias("location_hint"),
        F.year("fecha").alias("year"),
    )


def location_hint(c: str | Column) -> Column:
    """First '<n>NM <direction> of <place>' phrase, else null."""
    return F.regexp_substr(F.col(c) if isinstance(c, str) else c, F.lit("(?U)" + LOCATION_HINT))


def extract_loose_incidents(pages: DataFrame) -> DataFrame:
    """Loose notices: per header block the last date, last coordinates and first long line.

    One row per distinct title: the block that comes first by page id, then line order.
    """
    lines = _lines(pages.filter(F.col("kind") == "loose"), False, "doc_id", "url")
    line = F.col("line")
    is_header = (line.contains("Advisory") | line.contains("Warning") | line.contains("Incident")) \
        & line.rlike("(?U)" + LOOSE_HEADER_ID)
    is_date = ~F.col("h") & line.rlike("(?U)" + LOOSE_DATE)
    is_coord = ~F.col("h") & ~F.col("d") & line.rlike("(?U)" + LOOSE_COORDS)
    is_desc = ~F.col("h") & ~F.col("d") & ~F.col("c") & (F.length(line) > 30)
    tagged = lines.withColumn("h", is_header).withColumn("d", is_date) \
        .withColumn("c", is_coord).withColumn("x", is_desc) \
        .withColumn("owner", _owner("doc_id", F.col("h"))).filter(F.col("owner").isNotNull())
    blocks = tagged.groupBy("doc_id", "owner").agg(
        F.first("url").alias("source_label"),
        F.max_by(F.when(F.col("h"), line), F.when(F.col("h"), F.col("pos"))).alias("titulo"),
        F.max_by(F.when(F.col("d"), line), F.when(F.col("d"), F.col("pos"))).alias("fecha"),
        F.max_by(F.when(F.col("c"), line), F.when(F.col("c"), F.col("pos"))).alias("coordenadas"),
        F.min_by(F.when(F.col("x"), line), F.when(F.col("x"), F.col("pos"))).alias("descripcion"),
    )
    t = F.col("titulo")
    typed = blocks.withColumn(
        "tipo", F.when(t.contains("Advisory"), "Advisory").when(t.contains("Warning"), "Warning")
        .otherwise("Incident"))
    first = typed.groupBy("titulo").agg(
        F.min_by(F.struct("tipo", "fecha", "coordenadas", "descripcion", "source_label"),
                 F.struct("doc_id", "owner")).alias("b"))
    return first.select("titulo", "b.tipo", "b.fecha", "b.coordenadas", "b.descripcion",
                        "b.source_label")
