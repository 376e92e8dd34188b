"""Aircraft-state snapshots: positional JSON state vectors to typed rows, and query windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.functions.columns import only_json, text_to_double, text_to_long

STATE_FIELDS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude",
    "latitude", "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate",
    "sensors", "geo_altitude", "squawk", "spi", "position_source",
]

# Elements keep their JSON types, so that true can be told from the text "true".
_BODY = T.StructType([T.StructField("states", T.ArrayType(T.ArrayType(T.VariantType())))])


def decode_state_vectors(snapshots: DataFrame) -> DataFrame:
    """One row per state array element, fields named by position and typed.

    A body that is not JSON, has no ``states`` or has ``states: null`` gives no rows.
    """
    exploded = snapshots.select(
        "snapshot_id", "fecha", "label", "region",
        F.posexplode(only_json("body", _BODY).getField("states")).alias("pos", "s"),
    )

    def element(name: str):
        return F.try_element_at(F.col("s"), F.lit(STATE_FIELDS.index(name) + 1))

    def field(name: str):
        return F.try_variant_get(element(name), "$", "string")

    def json_true(name: str):
        boolean = F.schema_of_variant(element(name)) == "BOOLEAN"
        return F.coalesce(boolean & (field(name) == "true"), F.lit(False))

    return exploded.select(
        "snapshot_id",
        field("icao24").alias("icao24"),
        field("callsign").alias("callsign"),
        field("origin_country").alias("origin_country"),
        text_to_long(field("time_position")).alias("time_position"),
        text_to_long(field("last_contact")).alias("last_contact"),
        text_to_double(field("longitude")).alias("longitude"),
        text_to_double(field("latitude")).alias("latitude"),
        text_to_double(field("baro_altitude")).alias("baro_altitude"),
        json_true("on_ground").alias("on_ground"),
        text_to_double(field("velocity")).alias("velocity"),
        text_to_double(field("true_track")).alias("true_track"),
        text_to_double(field("vertical_rate")).alias("vertical_rate"),
        text_to_double(field("geo_altitude")).alias("geo_altitude"),
        field("squawk").alias("squawk"),
        json_true("spi").alias("spi"),
        text_to_long(field("position_source")).cast("int").alias("position_source"),
        F.col("pos").cast("int").alias("pos"),
        "fecha", "label", "region",
    )


def snapshot_windows(key_dates: DataFrame, boxes: list[tuple]) -> DataFrame:
    """Every key date with every region box, with 06:00 to 18:00 UTC epoch bounds.

    ``boxes`` is a short list of (name, lat_min, lat_max, lon_min, lon_max); it is inlined as a
    literal array and exploded per date, so no join is needed.
    """
    box_array = F.array(*[
        F.struct(F.lit(n).alias("region"), F.lit(float(a)).alias("lat_min"),
                 F.lit(float(b)).alias("lat_max"), F.lit(float(c)).alias("lon_min"),
                 F.lit(float(d)).alias("lon_max"))
        for n, a, b, c, d in boxes
    ])
    day = F.unix_date(F.col("fecha")).cast("long") * F.lit(86400)
    return key_dates.select("fecha", "label", F.explode(box_array).alias("b")).select(
        "fecha", "label", "b.region", "b.lat_min", "b.lat_max", "b.lon_min", "b.lon_max",
        (day + F.lit(6 * 3600)).cast("long").alias("begin_ts"),
        (day + F.lit(18 * 3600)).cast("long").alias("end_ts"),
    )
