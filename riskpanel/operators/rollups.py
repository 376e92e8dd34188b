"""Daily rollups per source: one hash aggregate each, with partial (map-side) aggregation.

Every rollup takes ``keys`` (extra grouping columns, e.g. a zone) so the same code builds one
series or thousands.  Null group keys are dropped and all-null sums read 0, as the panel expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.columns import nan_to_null
from riskpanel.presets import (
    CONFLICT_QUADCLASS,
    DIRECT_ATTACK_TYPES,
    EXPLOSIONS,
    VIOLENT_TYPES,
)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def rollup_daily(df: DataFrame, date_col: str, measures: dict[str, Column],
                 keys: list[str] | None = None, out_date: str = "fecha") -> DataFrame:
    """Group by keys and day, dropping rows whose key or day is null."""
    keys = list(keys or [])
    grouped = df.filter(F.col(date_col).isNotNull())
    for k in keys:
        grouped = grouped.filter(F.col(k).isNotNull())
    return grouped.groupBy(*keys, F.col(date_col).alias(out_date)).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )


def conflict_daily(events: DataFrame, prefix: str = "acled_region", keys=None,
                   date_col: str = "event_date", with_explosions: bool = True) -> DataFrame:
    """Typed events, violent events, fatalities (null as 0) and explosions per day."""
    t = F.col("event_type")
    m = {
        f"{prefix}_n_eventos": F.count(t),
        f"{prefix}_n_violentos": _count_if(t.isin(VIOLENT_TYPES)),
        f"{prefix}_fatalities": _sum0(F.col("fatalities").cast("long")),
    }
    if with_explosions:
        m[f"{prefix}_n_explosions"] = _count_if(t == F.lit(EXPLOSIONS))
    return rollup_daily(events, date_col, m, keys)


def conflict_daily_with_box(events: DataFrame, box, keys=None, date_col: str = "event_date",
                            wide: str = "acled_region", inner: str = "acled_hormuz") -> DataFrame:
    """Wide-area and in-box conflict measures per day in one aggregate (one scan, one shuffle)."""
    t = F.col("event_type")
    _, lat_min, lat_max, lon_min, lon_max = box
    inside = F.coalesce(F.col("latitude").between(lat_min, lat_max)
                        & F.col("longitude").between(lon_min, lon_max), F.lit(False))
    fat = F.col("fatalities").cast("long")
    m = {
        f"{wide}_n_eventos": F.count(t),
        f"{wide}_n_violentos": _count_if(t.isin(VIOLENT_TYPES)),
        f"{wide}_fatalities": _sum0(fat),
        f"{wide}_n_explosions": _count_if(t == F.lit(EXPLOSIONS)),
        f"{inner}_n_eventos": F.count(F.when(inside, t)),
        f"{inner}_n_violentos": _count_if(inside & t.isin(VIOLENT_TYPES)),
        f"{inner}_fatalities": _sum0(F.when(inside, fat)),
    }
    return rollup_daily(events, date_col, m, keys)


def news_daily(news: DataFrame, keys=None, date_col: str = "fecha",
               quadclass: int = CONFLICT_QUADCLASS) -> DataFrame:
    """Event count, Goldstein mean and min, mention and article sums, conflict count."""
    g = nan_to_null("GoldsteinScale")
    m = {
        "gdelt_n_eventos": F.count(F.lit(1)),
        "gdelt_goldstein_mean": F.avg(g),
        "gdelt_goldstein_min": F.min(g),
        "gdelt_n_mentions": _sum0(F.col("NumMentions").cast("long")),
        "gdelt_n_articles": _sum0(F.col("NumArticles").cast("long")),
        "gdelt_n_conflicto": _count_if(F.col("QuadClass") == quadclass),
    }
    return rollup_daily(news, date_col, m, keys)


def news_tone_daily(refined: DataFrame, keys=None) -> DataFrame:
    """Volume and tone of refined events per day."""
    m = {
        "n_eventos": F.count(F.lit(1)),
        "goldstein_mean": F.avg("GoldsteinScale"),
        "goldstein_min": F.min("GoldsteinScale"),
        "tone_mean": F.avg("AvgTone"),
        "n_mentions": _sum0(F.col("NumMentions").cast("long")),
        "n_articles": _sum0(F.col("NumArticles").cast("long")),
    }
    return rollup_daily(refined, "fecha", m, keys)


def news_extra_daily(refined: DataFrame, keys=None) -> DataFrame:
    """Dominant event root code (ties to the smallest code) and the spread of tone per day.

    Counted in two aggregates: codes per (day, code) first, which collapses hot codes map-side,
    then the best code per day.
    """
    keys = list(keys or [])
    rows = refined.filter(F.col("fecha").isNotNull())
    codes = rows.filter(F.col("EventRootCode").isNotNull()) \
        .groupBy(*keys, "fecha", "EventRootCode").agg(F.count(F.lit(1)).alias("c"))
    dominant = codes.groupBy(*keys, "fecha").agg(
        F.min_by(F.struct("EventRootCode", "c"),
                 F.struct((-F.col("c")).alias("nc"), F.col("EventRootCode"))).alias("d")
    ).select(*keys, "fecha", F.col("d.EventRootCode").alias("dominant_root"),
             F.col("d.c").alias("dominant_count"))
    spread = rows.groupBy(*keys, "fecha").agg(
        F.stddev_samp("AvgTone").alias("tone_sd"),
        F.stddev_samp("GoldsteinScale").alias("goldstein_sd"),
    )
    return spread.join(dominant, [*keys, "fecha"], "left").select(
        *keys, "fecha", "dominant_root", "dominant_count", "tone_sd", "goldstein_sd")


def flights_daily(states: DataFrame, keys=None) -> DataFrame:
    """Rows with an aircraft id, airborne and grounded counts, mean altitude and speed."""
    m = {
        "opensky_n_vuelos": F.count("icao24"),
        "opensky_n_airborne": _count_if(~F.col("on_ground")),
        "opensky_n_grounded": _count_if(F.col("on_ground")),
        "opensky_alt_media": F.avg("baro_altitude"),
        "opensky_vel_media": F.avg("velocity"),
    }
    return rollup_daily(states, "fecha", m, keys)


def incidents_daily(incidents: DataFrame, keys=None, zone_label: str = "hormuz") -> DataFrame:
    """Incident count, severity max and sum, in-zone count and direct attacks per day."""
    m = {
        "maritime_n_incidentes": F.count(F.lit(1)),
        "maritime_severidad_max": F.max("severidad"),
        "maritime_severidad_sum": _sum0(F.col("severidad").cast("long")),
        "maritime_n_hormuz": _count_if(F.col("region") == F.lit(zone_label)),
        "maritime_n_ataques_directos": _count_if(F.col("tipo").isin(DIRECT_ATTACK_TYPES)),
    }
    return rollup_daily(incidents, "fecha", m, keys)


def report_type(c: str | Column) -> Column:
    """Attack, Hijack, Suspicious or Warning by upper-cased substring, in that priority."""
    u = F.upper(F.col(c) if isinstance(c, str) else c)
    return (F.when(u.contains("ATTACK"), "Attack")
             .when(u.contains("HIJACK"), "Hijack")
             .when(u.contains("SUSPICIOUS"), "Suspicious")
             .otherwise("Warning"))


def bulletins_daily(archive_rows: DataFrame, keys=None) -> DataFrame:
    """Original notices (updates left out) per day, by report type."""
    originals = archive_rows.filter(~F.col("es_update") & F.col("fecha").isNotNull()) \
        .withColumn("__t", report_type("nombre"))
    m = {
        "ukmto_n_incidentes": F.count(F.lit(1)),
        "ukmto_n_attacks": _count_if(F.col("__t") == "Attack"),
        "ukmto_n_suspicious": _count_if(F.col("__t") == "Suspicious"),
        "ukmto_n_hijack": _count_if(F.col("__t") == "Hijack"),
    }
    return rollup_daily(originals, "fecha", m, keys)


def hotspots_daily(placed: DataFrame, keys=("zone",)) -> DataFrame:
    """Detections, total and peak radiative power per zone and day (all sensors together)."""
    m = {
        "n_hotspots": F.count(F.lit(1)),
        "frp_sum": F.coalesce(F.sum("frp"), F.lit(0.0)),
        "frp_max": F.max("frp"),
    }
    return rollup_daily(placed, "acq_date", m, list(keys), out_date="acq_date")
