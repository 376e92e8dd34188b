"""Box filters and placing rows into named boxes (regions or zones).

Rows meet zones through one-degree grid cells: each cell lists the boxes that touch it by priority,
and a row takes the first one that holds it.  The join is on the cell, so rows are never copied, and
it works for any number of zones, in batches and in streams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.columns import col, in_box
from riskpanel.presets import DEFAULT_BOXES, UNKNOWN_REGION, WIDE_REGION


def filter_bbox(df: DataFrame, box, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows inside an inclusive box; null coordinates are dropped (pushed to the Parquet scan)."""
    _, lat_min, lat_max, lon_min, lon_max = box
    return df.filter(
        (F.col(lat) >= lat_min) & (F.col(lat) <= lat_max)
        & (F.col(lon) >= lon_min) & (F.col(lon) <= lon_max)
    )


def box_label(lat: str | Column, lon: str | Column, boxes=DEFAULT_BOXES,
              unknown: str | None = UNKNOWN_REGION, outside: str | None = WIDE_REGION) -> Column:
    """First box (in list order) holding the point; ``unknown`` for a null coordinate, else ``outside``."""
    expr = F.when(col(lat).isNull() | col(lon).isNull(), F.lit(unknown))
    for box in boxes:
        expr = expr.when(in_box(lat, lon, box), F.lit(box[0]))
    return expr.otherwise(F.lit(outside))


def assign_region(df: DataFrame, lat: str, lon: str, boxes=DEFAULT_BOXES,
                  out: str = "region") -> DataFrame:
    """Tag each row with the first matching box, ``desconocida`` or ``region_amplia``."""
    return df.withColumn(out, box_label(lat, lon, boxes))


def zone_boxes(zones: DataFrame, limit: int) -> list[tuple]:
    """The first ``limit`` zones by priority (lowest first)."""
    rows = zones.select("name", "lat_min", "lat_max", "lon_min", "lon_max", "priority") \
        .orderBy("priority", "name").limit(limit).collect()
    return [(r["name"], r["lat_min"], r["lat_max"], r["lon_min"], r["lon_max"]) for r in rows]


def assign_zone(df: DataFrame, zones: DataFrame, lat: str, lon: str, out: str = "zone",
                keep_unplaced: bool = False) -> DataFrame:
    """Place each row in the lowest-priority zone whose box holds it.

    Rows with a null coordinate or in no box are dropped unless ``keep_unplaced``.
    """
    box = F.struct("priority", "name", "lat_min", "lat_max", "lon_min", "lon_max")
    cells = zones.select(box.alias("box"), F.explode(F.sequence(
        F.floor("lat_min"), F.floor("lat_max"))).alias("__cell_lat")).select(
            "box", "__cell_lat", F.explode(F.sequence(
                F.floor("box.lon_min"), F.floor("box.lon_max"))).alias("__cell_lon")) \
        .groupBy("__cell_lat", "__cell_lon").agg(F.sort_array(F.collect_list("box"))
                                                 .alias("__boxes"))
    holding = F.filter("__boxes", lambda z: F.col(lat).between(z["lat_min"], z["lat_max"])
                       & F.col(lon).between(z["lon_min"], z["lon_max"]))
    placed = df.withColumn("__cell_lat", F.floor(F.col(lat))) \
        .withColumn("__cell_lon", F.floor(F.col(lon))) \
        .join(cells, ["__cell_lat", "__cell_lon"], "left" if keep_unplaced else "inner") \
        .withColumn(out, F.get(holding, 0)["name"]) \
        .drop("__cell_lat", "__cell_lon", "__boxes")
    return placed if keep_unplaced else placed.filter(F.col(out).isNotNull())


#: Radius of the sphere on which distances are measured.
EARTH_KM = 6371.0
#: So many places are sent to every task; more are joined by shuffle.
BROADCAST_PLACES = 50_000


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points in degrees along the sphere."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) \
        * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def near(places: DataFrame, records: DataFrame, km: float, days: int) -> DataFrame:
    """Every record with every place that is at most ``km`` and ``days`` away from it.

    Places have ``fecha``, ``lat`` and ``lon``; records have ``at_day``, ``at_lat`` and ``at_lon``.
    A place is copied to the days and one-degree cells that its circle touches, across the date line
    too, so the join is on equal keys and records are never copied.  Rows without a date or a
    coordinate are near nothing.
    """
    reach = math.degrees(km / EARTH_KM) + 1e-6
    # meridians converge: the circle spans more degrees of longitude away from the equator
    width = F.when(F.abs("lat") + reach >= 90, 180.0).otherwise(F.degrees(F.asin(F.least(
        F.lit(1.0), math.sin(math.radians(reach)) / F.cos(F.radians("lat"))))))
    around = F.when(width >= 179, F.sequence(F.lit(0).cast("long"), F.lit(359).cast("long"))) \
        .otherwise(F.array_distinct(F.transform(
            F.sequence(F.floor(F.col("lon") - width), F.floor(F.col("lon") + width)),
            lambda x: F.pmod(x, F.lit(360)))))
    known = places.filter("fecha is not null and lat is not null and lon is not null")
    cells = known.withColumn("at_day", F.explode(F.sequence(
        F.date_sub("fecha", days), F.date_add("fecha", days)))) \
        .withColumn("__row", F.explode(F.sequence(F.floor(F.col("lat") - reach),
                                                  F.floor(F.col("lat") + reach)))) \
        .withColumn("__column", F.explode(around))
    if known.count() <= BROADCAST_PLACES:
        cells = F.broadcast(cells)
    return records.withColumn("__row", F.floor("at_lat")) \
        .withColumn("__column", F.pmod(F.floor("at_lon"), F.lit(360))) \
        .join(cells, ["at_day", "__row", "__column"]) \
        .filter(great_circle_km(F.col("lat"), F.col("lon"), F.col("at_lat"), F.col("at_lon")) <= km) \
        .drop("__row", "__column")
