"""Jobs that read single incidents, vessels and zones for signs of trouble."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.columns import utc_date
from riskpanel.operators.geo import assign_zone, near
from riskpanel.operators.panel import runs_of_days
from riskpanel.operators.profile import exact_quantiles
from riskpanel.operators.vessels import message_rows, silences, zone_visits
from riskpanel.plans import common as C
from riskpanel.plans.panel import zone_daily_activity
from riskpanel.session import read_table
from riskpanel.sources.ships import vessel_positions

INCIDENT = ["fecha", "vessel", "tipo", "lat", "lon"]


def incident_evidence(spark: SparkSession, root: str, km: float = 100, days: int = 1) -> DataFrame:
    """What the other sources recorded near each curated incident: a check on its report.

    One row per distinct incident with the conflict events, news, hotspots and vessels at most ``km``
    and ``days`` away.  An incident without coordinates keeps its row, with zeros.
    """
    incidents = C.incidents(spark, root).select(INCIDENT).distinct()
    # only messages of days near an incident are decoded
    dates = incidents.select(F.explode(F.sequence(
        F.date_sub("fecha", days), F.date_add("fecha", days))).alias("at_day")).distinct()
    messages = read_table(spark, root, "ship_messages") \
        .withColumn("at_day", utc_date("received_at")).join(dates, "at_day", "left_semi")
    sources = {
        "conflict": (C.conflict_events(spark, root, ["event_date", "latitude", "longitude"]),
                     "event_date", "latitude", "longitude"),
        "news": (C.refined_news(spark, root), "fecha", "ActionGeo_Lat", "ActionGeo_Long"),
        "hotspot": (read_table(spark, root, "hotspots"), "acq_date", "latitude", "longitude"),
        "vessel": (vessel_positions(messages), utc_date("received_at"), "lat", "lon"),
    }
    records = reduce(DataFrame.unionByName, [rows.select(
        F.lit(kind).alias("kind"), (F.col(day) if isinstance(day, str) else day).alias("at_day"),
        F.col(lat).alias("at_lat"), F.col(lon).alias("at_lon"),
        (F.col("mmsi") if kind == "vessel" else F.lit(None).cast("long")).alias("mmsi"))
        for kind, (rows, day, lat, lon) in sources.items()])
    found = near(incidents, records, km, days).groupBy(*INCIDENT, "kind", "mmsi") \
        .agg(F.count(F.lit(1)).alias("n"))
    # the incidents themselves keep those that nothing is near
    counted = found.unionByName(incidents, allowMissingColumns=True).groupBy(*INCIDENT).agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(name)
          for kind, name in [("conflict", "n_conflict"), ("news", "n_news"),
                             ("hotspot", "n_hotspots")]),
        F.count_if(F.col("kind") == "vessel").alias("n_vessels"))
    heard = sum((F.col(c) > 0).cast("int") for c in ("n_conflict", "n_news", "n_hotspots"))
    return counted.withColumn("n_sources", heard)


def vessel_silences(spark: SparkSession, root: str) -> DataFrame:
    """Vessels that stopped reporting for more than a day, with where they vanished and reappeared."""
    zones = read_table(spark, root, "zones")
    found = silences(vessel_positions(read_table(spark, root, "ship_messages"))).select(
        "mmsi", F.col("last.time").alias("last_seen"), F.col("next.time").alias("next_seen"),
        "gap_hours", *(F.col(f"{end}.{c}").alias(f"{end}_{c}")
                       for end in ("last", "next") for c in ("lat", "lon")))
    for end in ("last", "next"):
        found = assign_zone(found, zones, f"{end}_lat", f"{end}_lon", f"{end}_zone",
                            keep_unplaced=True)
    return found.select("mmsi", "last_seen", "next_seen", "gap_hours", "last_zone", "next_zone")


def escalation_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's runs of consecutive days at medium or high risk: how long and how severe."""
    tense = zone_daily_activity(spark, root).filter("risk_flag in ('MEDIO', 'ALTO')")
    sums = ["n_violent", "fatalities", "n_incidents", "n_news_conflict"]
    return runs_of_days(tense, ["zone"]).groupBy("zone", "run").agg(
        F.min("fecha").alias("start_date"), F.max("fecha").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("risk_flag") == "ALTO").alias("n_alto"),
        *(F.sum(c).alias(c) for c in sums), F.max("severity_max").alias("severity_max"),
    ).select("zone", "start_date", "end_date", "n_days", "n_alto", "n_violent", "fatalities",
             "n_incidents", "severity_max", "n_news_conflict")


def vessel_zone_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every vessel's visits to each zone: when it came, how long it stayed and where it went next."""
    positions = vessel_positions(read_table(spark, root, "ship_messages")).dropDuplicates(["msg_id"])
    return zone_visits(assign_zone(positions, read_table(spark, root, "zones"), "lat", "lon",
                                   keep_unplaced=True))


def vessel_speed_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Usual vessel speeds per zone and month, against which a slow-down shows.

    Quartiles are exact and over all position reports, however many one vessel sends.
    """
    reports = message_rows(read_table(spark, root, "ship_messages")) \
        .filter("t = 'PositionReport' and sog is not null") \
        .select("msg_id", "fecha", "lat", "lon", "sog").distinct()
    placed = assign_zone(reports, read_table(spark, root, "zones"), "lat", "lon") \
        .withColumn("month", F.trunc("fecha", "month"))
    return exact_quantiles(placed, ["zone", "month"], "sog", {"p25": 0.25, "p50": 0.5, "p75": 0.75}) \
        .withColumnRenamed("n", "n_reports")
