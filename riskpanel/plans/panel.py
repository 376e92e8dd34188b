"""Jobs that build daily panels from the landed tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.columns import yyyymmdd_to_date
from riskpanel.operators import panel as P
from riskpanel.operators import rollups as R
from riskpanel.operators.geo import assign_zone
from riskpanel.plans import common as C
from riskpanel.presets import HORMUZ_BOX, MA7_COLUMNS, VIOLENT_TYPES
from riskpanel.session import cached_stage, read_table

SOURCE_PANEL_COLUMNS = [
    "fecha",
    "acled_region_n_eventos", "acled_region_n_violentos", "acled_region_fatalities",
    "acled_region_n_explosions",
    "acled_hormuz_n_eventos", "acled_hormuz_n_violentos", "acled_hormuz_fatalities",
    "gdelt_n_eventos", "gdelt_goldstein_mean", "gdelt_goldstein_min", "gdelt_n_mentions",
    "gdelt_n_articles", "gdelt_n_conflicto",
    "opensky_n_vuelos", "opensky_n_airborne", "opensky_n_grounded", "opensky_alt_media",
    "opensky_vel_media",
    "maritime_n_incidentes", "maritime_severidad_max", "maritime_severidad_sum",
    "maritime_n_hormuz", "maritime_n_ataques_directos",
    "ukmto_n_incidentes", "ukmto_n_attacks", "ukmto_n_suspicious", "ukmto_n_hijack",
]
DOUBLE_COLUMNS = {"gdelt_goldstein_mean", "gdelt_goldstein_min", "opensky_alt_media",
                  "opensky_vel_media"}


def source_rollups(spark: SparkSession, root: str) -> list[DataFrame]:
    """The five sources' daily rollups, each aggregated before any join."""
    events = C.conflict_events(spark, root, ["event_date", "event_type", "fatalities",
                                             "latitude", "longitude"])
    conflict = R.conflict_daily_with_box(events, HORMUZ_BOX)
    news = C.backfilled_news(
        spark, root, columns=["Day", "GoldsteinScale", "NumMentions", "NumArticles", "QuadClass"]
    ).select(yyyymmdd_to_date("Day").alias("fecha"), "GoldsteinScale", "NumMentions",
             "NumArticles", "QuadClass")
    flights = C.flight_states(spark, root).select("fecha", "icao24", "on_ground",
                                                  "baro_altitude", "velocity")
    return [
        conflict,
        R.news_daily(news),
        R.flights_daily(flights),
        R.incidents_daily(C.incidents(spark, root)),
        R.bulletins_daily(C.archive_rows(spark, root)),
    ]


#: Landed tables that the daily panel is built from.
PANEL_TABLES = ["conflict_events", "news_events", "flight_snapshots", "incidents",
                "bulletin_pages"]


def source_daily_panel(spark: SparkSession, root: str, start: str = C.PERIOD_START,
                       end: str = C.PERIOD_END) -> DataFrame:
    """Gap-free daily calendar with every source's rollup; every null, means included, is 0."""
    spine = P.date_spine(spark, start, end)
    panel = P.build_panel(spine, source_rollups(spark, root))
    return panel.select(*[
        F.col(c) if c == "fecha" else F.col(c).cast("double" if c in DOUBLE_COLUMNS else "long")
        for c in SOURCE_PANEL_COLUMNS
    ])


def risk_panel(source_panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Risk label, calendar columns and lagged 7-day means on a daily source panel."""
    labelled = P.label_risk(source_panel)
    return P.add_lagged_means(P.add_calendar(labelled), MA7_COLUMNS, 7, keys)


def risk_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """The labelled daily panel: 28 source columns, label, calendar and six lagged means."""
    return risk_panel(source_daily_panel(spark, root))


def labelled_panel(spark: SparkSession, root: str) -> DataFrame:
    """``risk_panel_build`` as a cached stage, for the jobs that profile or model it.

    Built once per state of the input folder (see ``cached_stage``) and read back afterwards,
    so profile and model jobs never rerun the raw-feed pipeline.
    """
    return cached_stage(spark, root, "risk_panel", PANEL_TABLES,
                        lambda: risk_panel_build(spark, root))


def zone_daily_activity(spark: SparkSession, root: str, start: str = C.PERIOD_START,
                        end: str = C.PERIOD_END) -> DataFrame:
    """Per zone and day: conflict, news, incident and hotspot activity, with a risk flag."""
    zones = read_table(spark, root, "zones")
    conflict = assign_zone(
        C.conflict_events(spark, root, ["event_date", "event_type", "fatalities", "latitude",
                                        "longitude"]),
        zones, "latitude", "longitude")
    news = assign_zone(C.refined_news(spark, root).select(
        "fecha", "QuadClass", "ActionGeo_Lat", "ActionGeo_Long"), zones, "ActionGeo_Lat",
        "ActionGeo_Long")
    inc = assign_zone(C.incidents(spark, root).select("fecha", "severidad", "lat", "lon"),
                      zones, "lat", "lon")
    hot = assign_zone(read_table(spark, root, "hotspots").select("acq_date", "latitude",
                                                                 "longitude"),
                      zones, "latitude", "longitude")
    keys = ["zone"]
    t = F.col("event_type")
    rollups = [
        R.rollup_daily(conflict, "event_date", {
            "n_conflict": F.count(F.lit(1)),
            "n_violent": F.count_if(F.coalesce(t.isin(VIOLENT_TYPES), F.lit(False))),
            "fatalities": F.coalesce(F.sum(F.col("fatalities").cast("long")), F.lit(0)),
        }, keys),
        R.rollup_daily(news, "fecha", {
            "n_news": F.count(F.lit(1)),
            "n_news_conflict": F.count_if(F.coalesce(F.col("QuadClass") == 3, F.lit(False))),
        }, keys),
        R.rollup_daily(inc, "fecha", {
            "n_incidents": F.count(F.lit(1)),
            "severity_max": F.max("severidad"),
        }, keys),
        R.rollup_daily(hot, "acq_date", {"n_hotspots": F.count(F.lit(1))}, keys),
    ]
    spine = P.date_spine(spark, start, end, zones.select(F.col("name").alias("zone")))
    panel = P.build_panel(spine, rollups, keys)
    flag = (F.when((F.col("n_violent") > 0) | (F.col("severity_max") >= 4), "ALTO")
             .when((F.col("n_incidents") >= 1) | (F.col("n_news_conflict") > 10), "MEDIO")
             .otherwise("BAJO"))
    return panel.select(
        "zone", "fecha",
        *[F.col(c).cast("long").alias(c) for c in
          ["n_conflict", "n_violent", "fatalities", "n_news", "n_news_conflict", "n_incidents"]],
        F.col("severity_max").cast("int").alias("severity_max"),
        F.col("n_hotspots").cast("long").alias("n_hotspots"),
        flag.alias("risk_flag"),
    )
