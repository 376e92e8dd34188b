"""Jobs over single sources: decoding landed payloads, landing tables, per-source rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.functions.columns import strip, utc_date, yyyymmdd_to_date
from riskpanel.operators import rollups as R
from riskpanel.operators.bulletins import (
    extract_archive_rows,
    extract_bulletins,
    extract_loose_incidents,
)
from riskpanel.operators.geo import assign_zone, filter_bbox, zone_boxes
from riskpanel.operators.panel import date_spine
from riskpanel.plans import common as C
from riskpanel.presets import HORMUZ_BOX, NEWS_BACKFILL, VIOLENT_TYPES
from riskpanel.session import read_table, table_path, write_table
from riskpanel.sources.conflict import CONFLICT_COLUMNS, decode_event_pages
from riskpanel.sources.landing import append_days
from riskpanel.sources.news import NEWS_COLUMNS, backfill_rows, file_day, first_added
from riskpanel.operators.vessels import daily_traffic, message_rows, tanker_flags


# ---------------------------------------------------------------- conflict events

def conflict_pages_ingest(spark: SparkSession, root: str, countries: list[str] | None = None,
                          year: int = 2024) -> DataFrame:
    """Decode landed feed pages into the typed event table and its in-box subset, both written."""
    pages = read_table(spark, root, "conflict_pages").select("body")
    events = decode_event_pages(pages, countries, year).select(*CONFLICT_COLUMNS)
    out = write_table(events, table_path(spark, root, "conflict_events_decoded"))
    write_table(filter_bbox(out, HORMUZ_BOX), table_path(spark, root, "conflict_events_hormuz"))
    return out


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of conflict event types, most common first (ties by type name)."""
    counts = C.conflict_events(spark, root, ["event_type"]) \
        .filter(F.col("event_type").isNotNull()) \
        .groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct type: ranking the aggregate in one window is cheap.
    w = Window.orderBy(F.desc("n"), "event_type")
    return counts.select("event_type", "n", F.row_number().over(w).cast("int").alias("rank"))


def violent_type_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Per day, counts of each violent event type, zero-filled."""
    names = {"Battles": "battles", "Explosions/Remote violence": "explosions",
             "Violence against civilians": "violence_civilians"}
    ev = C.conflict_events(spark, root, ["event_date", "event_type"]) \
        .filter(F.col("event_type").isin(VIOLENT_TYPES))
    wide = ev.groupBy("event_date").pivot("event_type", list(names)).count().na.fill(0)
    return wide.select("event_date", *[F.col(f"`{k}`").cast("long").alias(v)
                                       for k, v in names.items()])


# ---------------------------------------------------------------- news events

def news_backfill(spark: SparkSession, root: str, start: str = C.PERIOD_START,
                  end: str = C.PERIOD_END, rows_per_batch: int = 20_000_000) -> DataFrame:
    """Resumable backfill of relevant news events, appended by file day, one row per event id."""
    news = read_table(spark, root, "news_events")
    rows = backfill_rows(news, NEWS_BACKFILL, start, end).withColumnRenamed("__file_day",
                                                                            "file_day")
    table = table_path(spark, root, "news_events_backfill")

    def dedup(df: DataFrame) -> DataFrame:
        return first_added(df.select(*NEWS_COLUMNS, "file_day"))

    stored = append_days(spark, rows, table, "file_day", "GlobalEventID", dedup, rows_per_batch)
    return stored.select(*NEWS_COLUMNS)


def news_manifest_select(spark: SparkSession, root: str, token: str = "export") -> DataFrame:
    """Export file URLs from file-list lines of exactly three space-separated fields."""
    lines = read_table(spark, root, "news_manifest").select("line_id", "line")
    parts = lines.select("line_id", F.split(strip("line"), " ", -1).alias("p"))
    url = F.get(F.col("p"), 2)
    ok = parts.filter((F.size("p") == 3) & F.coalesce(url.contains(token), F.lit(False)))
    stamp = F.regexp_extract(url, r"(\d{14})\.export", 1)
    return ok.select(
        "line_id",
        url.alias("url"),
        F.get(F.col("p"), 0).try_cast("long").alias("size"),
        F.when(stamp != "", stamp).alias("file_stamp"),
    )


def news_pending_days(spark: SparkSession, root: str, start: str = C.PERIOD_START,
                      end: str = C.PERIOD_END) -> DataFrame:
    """Daily export files still to load: days of the range without any landed file."""
    loaded = read_table(spark, root, "news_events").select(file_day().alias("fecha")) \
        .filter(F.col("fecha").isNotNull()).distinct()
    return date_spine(spark, start, end).join(loaded, "fecha", "left_anti").select(
        "fecha",
        F.concat(F.date_format("fecha", "yyyyMMdd"), F.lit("000000.export.CSV.zip"))
         .alias("file_name"))


def news_refine(spark: SparkSession, root: str) -> DataFrame:
    """Refined news events (broad rule, one per id, typed, region-tagged), written."""
    refined = C.refined_news(spark, root).drop("EventRootCode")
    return write_table(refined, table_path(spark, root, "news_refined"))


def news_tone_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily tone and volume of refined news events."""
    return R.news_tone_daily(C.refined_news(spark, root))


def news_top_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k busiest days of refined news events; ties go to the earlier date."""
    daily = R.news_tone_daily(C.refined_news(spark, root)).select("fecha", "n_eventos")
    top = daily.orderBy(F.desc("n_eventos"), "fecha").limit(k)
    w = Window.orderBy(F.desc("n_eventos"), "fecha")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fecha", "n_eventos")


def news_extra_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dominant event root code and spread of tone per day of refined news."""
    return R.news_extra_daily(C.refined_news(spark, root))


def news_describe_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Count, mean, min, max (exact) and quartiles (approximate, rank error 1/accuracy)."""
    cols = ["GoldsteinScale", "AvgTone", "NumMentions", "NumArticles"]
    news = read_table(spark, root, "news_events").select(*cols)
    long = news.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.column", "x.v").filter(F.col("v").isNotNull() & ~F.isnan("v"))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("column", "count", "mean", "min", "max",
             F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


# ---------------------------------------------------------------- aircraft states

def flight_states_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decode landed aircraft-state snapshots into a typed, written state table."""
    return write_table(C.flight_states(spark, root), table_path(spark, root, "flight_states"))


def flights_by_region(spark: SparkSession, root: str) -> DataFrame:
    """States per date and region, plus a per-date total with region null (one rollup)."""
    states = C.flight_states(spark, root).select("fecha", "region")
    agg = states.rollup("fecha", "region").agg(
        F.count(F.lit(1)).alias("n_states"), F.grouping_id().alias("g"))
    return agg.filter(F.col("g") < 3).select("fecha", "region", "n_states")


def flight_snapshot_windows(spark: SparkSession, root: str, n_regions: int = 3) -> DataFrame:
    """Each key date and label with each of the first region boxes, 06:00-18:00 UTC bounds."""
    from riskpanel.sources.flights import snapshot_windows
    keys = read_table(spark, root, "flight_snapshots").select("fecha", "label").distinct()
    boxes = zone_boxes(read_table(spark, root, "zones"), limit=n_regions)
    return snapshot_windows(keys, boxes)


# ---------------------------------------------------------------- thermal hotspots

def hotspots_ingest(spark: SparkSession, root: str, box=HORMUZ_BOX, end: str = "2024-12-31",
                    days: int = 5) -> DataFrame:
    """All sensors' detections in a box over the last ``days`` days, stacked and written."""
    last = dt.date.fromisoformat(end)
    first = last - dt.timedelta(days=days - 1)
    hot = filter_bbox(read_table(spark, root, "hotspots"), box, "latitude", "longitude") \
        .filter(F.col("acq_date").between(F.lit(first), F.lit(last)))
    cols = ["latitude", "longitude", "brightness", "frp", "acq_date", "acq_time", "confidence",
            "daynight", "source"]
    return write_table(hot.select(*cols), table_path(spark, root, "hotspots_recent"))


def hotspots_daily(spark: SparkSession, root: str) -> DataFrame:
    """Detections, total and peak radiative power per zone and day."""
    hot = read_table(spark, root, "hotspots").select("latitude", "longitude", "frp", "acq_date")
    placed = assign_zone(hot, read_table(spark, root, "zones"), "latitude", "longitude")
    return R.hotspots_daily(placed).select("zone", "acq_date", "n_hotspots", "frp_sum", "frp_max")


# ---------------------------------------------------------------- curated incidents

def incidents_daily(spark: SparkSession, root: str) -> DataFrame:
    """Writes the curated incident table and its daily rollup, and returns the rollup."""
    inc = write_table(C.incidents(spark, root), table_path(spark, root, "incidents_curated"))
    daily = R.incidents_daily(inc).select(
        "fecha",
        F.col("maritime_n_incidentes").cast("long"),
        F.col("maritime_severidad_max").cast("int"),
        F.col("maritime_severidad_sum").cast("long"),
        F.col("maritime_n_hormuz").cast("long"),
        F.col("maritime_n_ataques_directos").cast("long"),
    )
    return write_table(daily, table_path(spark, root, "incidents_daily"))


def region_severity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Mean incident severity per curator region, highest first (ties by region)."""
    agg = C.incidents(spark, root).filter(F.col("severidad").isNotNull()).groupBy("region").agg(
        F.avg("severidad").alias("mean_severity"), F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("mean_severity"), "region")
    return agg.select("region", "mean_severity", "n",
                      F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- maritime notices

def bulletin_archive_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_archive_rows(read_table(spark, root, "bulletin_pages"))


def bulletin_text_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_bulletins(read_table(spark, root, "bulletin_pages"))


def bulletin_loose_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_loose_incidents(read_table(spark, root, "bulletin_pages"))


def bulletins_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of original notices by type, written as the daily notice table."""
    daily = R.bulletins_daily(C.archive_rows(spark, root))
    return write_table(daily, table_path(spark, root, "bulletins_daily"))


def bulletin_month_type_crosstab(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Original notices per calendar month and type, all twelve months present."""
    rows = C.archive_rows(spark, root).filter(
        ~F.col("es_update") & F.col("fecha").isNotNull() & (F.year("fecha") == year))
    typed = rows.select(F.month("fecha").alias("mes"), R.report_type("nombre").alias("t"))
    counts = typed.groupBy("mes").agg(
        *[F.count_if(F.col("t") == t).alias(t.lower())
          for t in ["Attack", "Hijack", "Suspicious", "Warning"]],
        F.count(F.lit(1)).alias("total"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("mes"))
    out = months.join(counts, "mes", "left").na.fill(0)
    return out.select("mes", *[F.col(c).cast("long").alias(c) for c in
                               ["attack", "hijack", "suspicious", "warning", "total"]])


# ---------------------------------------------------------------- vessel messages

def _vessel_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid position and static messages, one per msg_id, with UTC arrival day."""
    msgs = read_table(spark, root, "ship_messages").select("msg_id", "received_at", "value")
    # redelivered messages are exact copies: a hash distinct over the narrow parsed rows
    return message_rows(msgs).distinct()


def vessels_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day: messages, distinct ships, tankers, mean speed and anchored ships.

    The tanker flag is a per-vessel aggregate joined at the (zone, day, vessel) level, so no join
    ever sees the raw message skew of a chatty vessel.
    """
    rows = _vessel_rows(spark, root)
    placed = assign_zone(rows, read_table(spark, root, "zones"), "lat", "lon")
    return daily_traffic(placed, tanker_flags(rows))


def vessel_distinct_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Messages (exact) and distinct vessels (HyperLogLog++) per zone and day."""
    placed = assign_zone(_vessel_rows(spark, root), read_table(spark, root, "zones"), "lat", "lon")
    return placed.groupBy("zone", "fecha").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("mmsi", rsd).alias("n_ships_approx"),
    )


# ---------------------------------------------------------------- cross-source views

def _day_ts(c: str):
    """A date as the timestamp of its 00:00 UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.col(c)).cast("long") * 86400)


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Conflict, news, incident and hotspot rows in one common schema with a source tag."""
    ce = read_table(spark, root, "conflict_events").select(
        F.col("event_id_cnty").alias("event_key"), _day_ts("event_date").alias("ts"),
        F.lit("acled").alias("source"), "country", F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), F.col("notes").alias("text"), "event_type",
        F.col("fatalities").cast("double").alias("value"))
    ne = read_table(spark, root, "news_events").select(
        F.col("GlobalEventID").cast("string").alias("event_key"),
        F.timestamp_seconds(F.unix_date(yyyymmdd_to_date("Day")).cast("long") * 86400).alias("ts"),
        F.lit("gdelt").alias("source"), F.col("ActionGeo_CountryCode").alias("country"),
        F.col("ActionGeo_Lat").alias("lat"), F.col("ActionGeo_Long").alias("lon"),
        F.col("SOURCEURL").alias("text"), F.col("EventCode").alias("event_type"),
        F.col("GoldsteinScale").cast("double").alias("value"))
    inc = read_table(spark, root, "incidents").select(
        F.lit(None).cast("string").alias("event_key"), _day_ts("fecha").alias("ts"),
        F.lit("maritime").alias("source"), F.lit(None).cast("string").alias("country"),
        "lat", "lon", F.col("descripcion").alias("text"), F.col("tipo").alias("event_type"),
        F.col("severidad").cast("double").alias("value"))
    hot = read_table(spark, root, "hotspots").select(
        F.lit(None).cast("string").alias("event_key"), _day_ts("acq_date").alias("ts"),
        F.lit("firms").alias("source"), F.lit(None).cast("string").alias("country"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.lit(None).cast("string").alias("text"), F.lit("hotspot").alias("event_type"),
        F.col("frp").cast("double").alias("value"))
    return ce.unionByName(ne).unionByName(inc).unionByName(hot)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, first and last date, distinct dates and mean tone per source."""
    def summary(name: str, df: DataFrame, date_col: str, tone: str | None = None) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count_distinct(F.col(date_col)).alias("n_dates"),
            (F.avg(tone) if tone else F.lit(None).cast("double")).alias("tone_mean"),
        ).select(F.lit(name).alias("source"), "*")

    ais = read_table(spark, root, "ship_messages").select("msg_id", "received_at") \
        .distinct().select(utc_date("received_at").alias("d"))
    parts = [
        summary("acled", C.conflict_events(spark, root, ["event_date"]), "event_date"),
        summary("gdelt", C.refined_news(spark, root).select("fecha", "AvgTone"), "fecha",
                "AvgTone"),
        summary("opensky", C.flight_states(spark, root).select("fecha"), "fecha"),
        summary("maritime", C.incidents(spark, root).select("fecha"), "fecha"),
        summary("firms", read_table(spark, root, "hotspots").select("acq_date"), "acq_date"),
        summary("ais", ais, "d"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per column of the landed conflict and news tables (one pass per table)."""
    def profile(name: str) -> DataFrame:
        df = read_table(spark, root, name)
        agg = df.agg(F.count(F.lit(1)).alias("__n"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}")
                       for i, c in enumerate(df.columns)])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("__n").alias("n_rows"), F.col(f"n_{i}").alias("n_null"))
            for i, c in enumerate(df.columns)])).alias("x")).select("x.*")
    return profile("conflict_events").unionByName(profile("news_events"))


# ---------------------------------------------------------------- saved web pages

def wiki_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every wikitable-class HTML table, with table and row index."""
    from riskpanel.operators.pages import extract_html_tables
    return extract_html_tables(read_table(spark, root, "web_pages"))


def news_article_extract(spark: SparkSession, root: str) -> DataFrame:
    """Titled, dated article links whose title mentions a maritime keyword."""
    from riskpanel.operators.pages import extract_articles
    return extract_articles(read_table(spark, root, "web_pages"))


def notice_link_extract(spark: SparkSession, root: str, token: str = "incident") -> DataFrame:
    """Distinct links inside HTML table rows whose URL contains the token."""
    from riskpanel.operators.pages import extract_table_links
    return extract_table_links(read_table(spark, root, "web_pages"), token)


def page_body_text(spark: SparkSession, root: str, max_chars: int = 2000) -> DataFrame:
    """Visible body text of each saved page, cut to ``max_chars``."""
    from riskpanel.operators.pages import extract_body_text
    return extract_body_text(read_table(spark, root, "web_pages"), max_chars)
