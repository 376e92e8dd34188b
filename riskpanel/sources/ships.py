"""Vessel-tracking messages: decode the raw JSON into one flat schema (batch and stream alike)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.functions.columns import only_json, strip

MESSAGE_TYPES = ["PositionReport", "ShipStaticData"]

_MESSAGE = T.StructType([
    T.StructField("MessageType", T.StringType()),
    T.StructField("Metadata", T.StructType([
        T.StructField("MMSI", T.LongType()),
        T.StructField("ShipName", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ])),
    T.StructField("Message", T.StructType([
        T.StructField("PositionReport", T.StructType([
            T.StructField("Sog", T.DoubleType()),
            T.StructField("Cog", T.DoubleType()),
            T.StructField("NavigationalStatus", T.IntegerType()),
        ])),
        T.StructField("ShipStaticData", T.StructType([
            T.StructField("Name", T.StringType()),
            T.StructField("Type", T.IntegerType()),
            T.StructField("Destination", T.StringType()),
        ])),
    ])),
])

FLAT_COLUMNS = ["msg_id", "timestamp", "mmsi", "ship_name", "latitude", "longitude", "sog", "cog",
                "nav_status", "ship_type", "destination", "msg_type"]


def parse_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds the parsed message as column ``m``; bodies that are not valid JSON are dropped."""
    return messages.withColumn("m", only_json(value, _MESSAGE)) \
        .filter(F.col("m").isNotNull() & F.col("m.MessageType").isNotNull())


def _is(t: str) -> Column:
    return F.col("m.MessageType") == F.lit(t)


def flatten_messages(parsed: DataFrame) -> DataFrame:
    """Routes on the message type into one flat schema; names are stripped and default to ''."""
    pos = _is("PositionReport")
    static = _is("ShipStaticData")
    return parsed.filter(F.col("m.MessageType").isin(MESSAGE_TYPES)).select(
        "msg_id",
        F.col("received_at").alias("timestamp"),
        F.col("m.Metadata.MMSI").alias("mmsi"),
        F.when(pos, F.coalesce(strip("m.Metadata.ShipName"), F.lit("")))
         .otherwise(F.coalesce(strip("m.Message.ShipStaticData.Name"), F.lit("")))
         .alias("ship_name"),
        F.col("m.Metadata.Latitude").alias("latitude"),
        F.col("m.Metadata.Longitude").alias("longitude"),
        F.when(pos, F.col("m.Message.PositionReport.Sog")).alias("sog"),
        F.when(pos, F.col("m.Message.PositionReport.Cog")).alias("cog"),
        F.when(pos, F.col("m.Message.PositionReport.NavigationalStatus")).alias("nav_status"),
        F.when(static, F.col("m.Message.ShipStaticData.Type")).alias("ship_type"),
        F.when(static, strip("m.Message.ShipStaticData.Destination")).alias("destination"),
        F.col("m.MessageType").alias("msg_type"),
    )


def decode_vessel_messages(messages: DataFrame) -> DataFrame:
    """Raw messages to flat rows of position and static-data types (redeliveries kept)."""
    return flatten_messages(parse_messages(messages))


_METADATA = T.StructType([T.StructField("Metadata", T.StructType([
    T.StructField("MMSI", T.LongType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("time_utc", T.StringType()),
]))])


def vessel_positions(messages: DataFrame) -> DataFrame:
    """Vessel, place and time of each valid message of any type that names its vessel.

    ``sent_at`` is the time in the message, or its arrival where that is missing or unreadable.
    """
    m = messages.select("msg_id", "received_at", only_json("value", _METADATA)["Metadata"].alias("m"))
    # 2024-01-31 06:00:00.5 +0000 UTC
    sent = F.regexp_replace("m.time_utc", r"^(\S+ \S+) ([+-]\d\d)(\d\d)( \w+)?$", "$1$2:$3")
    return m.filter("m.MMSI is not null").select(
        "msg_id", "received_at", F.coalesce(sent.try_cast("timestamp"), "received_at")
        .alias("sent_at"), F.col("m.MMSI").alias("mmsi"), F.col("m.Latitude").alias("lat"),
        F.col("m.Longitude").alias("lon"))
