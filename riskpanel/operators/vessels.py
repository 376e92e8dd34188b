"""Daily vessel traffic from decoded messages (shared by the batch and streaming jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.columns import utc_date
from riskpanel.sources.ships import MESSAGE_TYPES, parse_messages

DAILY_COLUMNS = ["zone", "fecha", "n_ships", "n_tankers", "mean_sog", "n_anchored", "n_messages"]


def message_rows(messages: DataFrame) -> DataFrame:
    """Valid position and static messages as narrow rows with their UTC arrival day."""
    parsed = parse_messages(messages).filter(F.col("m.MessageType").isin(MESSAGE_TYPES))
    return parsed.select(
        "msg_id", "received_at",
        utc_date("received_at").alias("fecha"),
        F.col("m.Metadata.MMSI").alias("mmsi"),
        F.col("m.Metadata.Latitude").alias("lat"),
        F.col("m.Metadata.Longitude").alias("lon"),
        F.col("m.MessageType").alias("t"),
        F.col("m.Message.PositionReport.Sog").alias("sog"),
        F.col("m.Message.PositionReport.NavigationalStatus").alias("nav"),
        F.col("m.Message.ShipStaticData.Type").alias("ship_type"),
    )


def is_tanker():
    return F.coalesce((F.col("t") == "ShipStaticData") & F.col("ship_type").between(80, 89),
                      F.lit(False))


def daily_traffic(placed: DataFrame, tankers: DataFrame | None = None) -> DataFrame:
    """Per zone and day from deduplicated, zone-placed message rows.

    Two aggregation levels: (zone, day, vessel) first, which collapses a chatty vessel's messages
    map-side, then (zone, day).  ``tankers`` (one row per MMSI) flags vessels from any message
    anywhere; without it a vessel is a tanker only by static data seen in that zone and day.
    """
    pos = F.col("t") == "PositionReport"
    per_vessel = placed.groupBy("zone", "fecha", "mmsi").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(pos, F.col("sog"))).alias("sog_sum"),
        F.count(F.when(pos, F.col("sog"))).alias("sog_n"),
        F.max(F.coalesce(pos & (F.col("nav") == 1), F.lit(False))).alias("anchored"),
        F.max(is_tanker()).alias("tanker_here"),
    )
    if tankers is not None:
        per_vessel = per_vessel.join(tankers, "mmsi", "left") \
            .withColumn("tanker", F.coalesce(F.col("tanker"), F.lit(False)))
    else:
        per_vessel = per_vessel.withColumn("tanker", F.col("tanker_here"))
    m = F.col("mmsi").isNotNull()
    return per_vessel.groupBy("zone", "fecha").agg(
        F.count("mmsi").alias("n_ships"),
        F.count_if(m & F.col("tanker")).alias("n_tankers"),
        F.try_divide(F.sum("sog_sum"), F.sum("sog_n")).alias("mean_sog"),
        F.count_if(m & F.col("anchored")).alias("n_anchored"),
        F.sum("n").cast("long").alias("n_messages"),
    ).select(*DAILY_COLUMNS)


def tanker_flags(rows: DataFrame) -> DataFrame:
    """MMSIs with any static message of ship type 80-89 (a per-vessel aggregate)."""
    return rows.filter(is_tanker()).select("mmsi").distinct().withColumn("tanker", F.lit(True))


def silences(positions: DataFrame, hours: int = 24) -> DataFrame:
    """Successive messages of a vessel that are more than ``hours`` apart, as ``last`` and ``next``.

    A gap that long can't lie inside a stretch of ``hours``.  So only the first and last message of
    each stretch are compared, and a vessel that sends very many never fills a task.  Repeated
    messages change nothing.
    """
    point = F.struct(F.col("sent_at").alias("time"), "msg_id", "lat", "lon")
    stretch = F.floor(F.unix_micros("sent_at") / (hours * 3_600_000_000))
    ends = positions.groupBy("mmsi", stretch.alias("stretch")).agg(
        F.min(point).alias("first"), F.max(point).alias("last"))
    following = F.lead("first").over(Window.partitionBy("mmsi").orderBy("stretch"))
    gap = F.unix_micros("next.time") - F.unix_micros("last.time")
    return ends.withColumn("next", following).withColumn("gap_hours", gap / 3_600_000_000) \
        .filter(gap > hours * 3_600_000_000).select("mmsi", "last", "next", "gap_hours")


def zone_visits(placed: DataFrame, hours: int = 24) -> DataFrame:
    """Each vessel's stays in a zone: successive messages there, at most ``hours`` apart.

    ``placed`` holds ``msg_id``, ``mmsi``, ``sent_at`` and ``zone`` (null outside all zones), one row
    per message.  Messages are first joined to runs within each hour, then the runs of a vessel to
    visits.  A vessel that sends very many messages is thus spread over many tasks.
    """
    point = F.struct(F.col("sent_at").alias("time"), "msg_id")
    rows = placed.select("mmsi", "zone", point.alias("first"), point.alias("last"),
                         F.lit(1).cast("long").alias("n"),
                         F.floor(F.unix_micros("sent_at") / 3_600_000_000).alias("hour"))
    for keys in (["mmsi", "hour"], ["mmsi"]):
        order = Window.partitionBy(*keys).orderBy("first")
        before = F.lag(F.struct("zone", "last")).over(order)
        gap = F.unix_micros("first.time") - F.unix_micros("before.last.time")
        new = F.col("before").isNull() | ~F.col("zone").eqNullSafe(F.col("before.zone")) \
            | (gap > hours * 3_600_000_000)
        rows = rows.withColumn("before", before).withColumn("new", new.cast("int")) \
            .withColumn("run", F.sum("new").over(order)) \
            .groupBy(*keys, "run", "zone").agg(F.min("first").alias("first"),
                                               F.max("last").alias("last"), F.sum("n").alias("n"))
    stay = F.unix_micros("last.time") - F.unix_micros("first.time")
    following = F.lead("zone").over(Window.partitionBy("mmsi").orderBy("first"))
    return rows.filter("zone is not null").select(
        F.col("first.msg_id").alias("first_msg_id"), "mmsi", "zone",
        F.col("first.time").alias("arrived_at"), F.col("last.time").alias("left_at"),
        (stay / 3_600_000_000).alias("hours"), F.col("n").alias("n_messages"),
        following.alias("next_zone"))
