"""Streaming jobs over the landed feeds of one folder, with tables and checkpoints in the
shared workspace (a second run resumes: it reads no committed file again)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.session import read_table, table_path
from riskpanel.streaming import jobs


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ship_stream_capture(spark: SparkSession, root: str) -> DataFrame:
    """Vessel messages in the strait box, flattened and written exactly once per msg_id."""
    return jobs.capture_vessel_messages(
        spark, _source(root, "ship_messages"), table_path(spark, root, "stream_vessel_messages"),
        table_path(spark, root, "_checkpoints/vessel_capture"))


def news_live_ingest(spark: SparkSession, root: str) -> DataFrame:
    """News export rows as they land, relevant by the live rule, first landed per event id."""
    return jobs.ingest_news(
        spark, _source(root, "news_events"), table_path(spark, root, "stream_news_live"),
        table_path(spark, root, "_checkpoints/news_live"))


def vessels_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily vessel traffic per zone maintained from the message stream."""
    return jobs.vessel_traffic_stream(
        spark, _source(root, "ship_messages"), read_table(spark, root, "zones"),
        table_path(spark, root, "stream_zone_messages"),
        table_path(spark, root, "stream_vessels_daily"),
        table_path(spark, root, "_checkpoints/vessels_daily"))
