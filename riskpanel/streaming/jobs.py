"""Structured Streaming jobs over landed files: vessel capture, live news, daily vessel traffic.

Every job reads a file source with a checkpoint, so a restart never re-reads a committed file,
and writes through ``foreachBatch``.  The cost of a batch doesn't grow with the stored table: vessel
messages are compared with the stored days that the batch touches, and event ids already seen are
kept in Spark's state store.  A batch that stopped half-way and runs again adds nothing twice and
loses nothing.  ``available_now`` drains what has landed and stops; without it the query keeps
running and picks up new files as they arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskpanel.functions.columns import utc_date
from riskpanel.operators.geo import assign_zone, filter_bbox
from riskpanel.operators.vessels import DAILY_COLUMNS, daily_traffic, message_rows
from riskpanel.presets import HORMUZ_BOX, NEWS_LIVE
from riskpanel.session import path_exists
from riskpanel.sources.news import NEWS_COLUMNS, first_added, relevance
from riskpanel.sources.ships import FLAT_COLUMNS, flatten_messages, parse_messages


#: Keeps the state of a stream on disk, so it may outgrow the memory of the executors.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Vessel messages as they land; a stream may start before the first file.
MESSAGES = "msg_id long, received_at timestamp, value string"
#: Files that one batch takes at most.
BATCH_FILES = 1000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files: int = BATCH_FILES) -> DataFrame:
    """A Parquet file-source stream over a landing folder (or one landed file)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return reader.option("basePath", parent).parquet(path + "*")


def _days(rows: DataFrame, day: str | Column) -> list[dt.date]:
    """The distinct days of one batch: at most one entry per calendar day that it covers."""
    return sorted(r[0] for r in rows.select(day).distinct().collect() if r[0] is not None)


def _on_days(time: str, days: list[dt.date]) -> Column:
    """Whether a timestamp lies on one of these UTC days, as ranges by which files are skipped."""
    midnight = [dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in days]
    one = dt.timedelta(days=1)
    starts = [t for t in midnight if t - one not in midnight]
    ends = [t + one for t in midnight if t + one not in midnight]
    found = F.lit(False)
    for start, end in zip(starts, ends):
        found |= (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end))
    return found


def _stored(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows written so far; none if no batch has written any."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True, timeout: float | None = None):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf, (name, provider) = stream.sparkSession.conf, STATE_STORE
    before = conf.get(name)
    conf.set(name, provider)
    try:
        query = writer.start()
    finally:
        conf.set(name, before)
    query.awaitTermination(timeout)
    if not available_now:
        query.stop()


def capture_vessel_messages(spark: SparkSession, source: str, table: str, checkpoint: str,
                            box=HORMUZ_BOX, available_now: bool = True,
                            timeout: float | None = None) -> DataFrame:
    """Position and static messages inside the box, flattened, written once per msg_id."""
    stream = file_stream(spark, source, MESSAGES)
    flat = filter_bbox(flatten_messages(parse_messages(stream)), box, "latitude", "longitude")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*FLAT_COLUMNS).dropDuplicates(["msg_id"])
        if path_exists(spark, table):
            # a redelivered message has the arrival time of the first, so only its day can hold it
            fresh = fresh.persist()
            days = _days(fresh, utc_date("timestamp"))
            stored = _stored(spark, table, flat.schema).filter(_on_days("timestamp", days))
            fresh.join(stored, "msg_id", "left_anti").write.mode("append").parquet(table)
            fresh.unpersist()
        else:
            fresh.write.mode("append").parquet(table)

    _run(flat, handle, checkpoint, available_now, timeout)
    return _stored(spark, table, flat.schema).select(*FLAT_COLUMNS)


def ingest_news(spark: SparkSession, source: str, table: str, checkpoint: str,
                preset: dict = NEWS_LIVE, available_now: bool = True,
                timeout: float | None = None) -> DataFrame:
    """Relevant news rows as files land; the first-landed row per event id is kept.

    The state store keeps each event's oldest copy and the batch that brought it.  A batch writes the
    events for which it brought that copy into a folder of its own, which a repeated batch replaces.
    The table and its checkpoint belong together.
    """
    schema = spark.read.parquet(source).select(*NEWS_COLUMNS).schema
    rel = file_stream(spark, source, schema).filter(relevance(preset, NEWS_COLUMNS))
    # within a stream this is the start of the batch, also when the batch is repeated
    now = F.current_timestamp()
    oldest = rel.withColumn("seen", now).groupBy(F.col("GlobalEventID").alias("id")).agg(
        F.min_by(F.struct(*NEWS_COLUMNS, "seen"), F.struct("DATEADDED", "seen")).alias("row"))
    fresh = oldest.filter(F.col("row.seen") == now).select(*(f"row.{c}" for c in NEWS_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))

    _run(fresh, handle, checkpoint, available_now, timeout)
    return first_added(_stored(spark, table, schema).select(*NEWS_COLUMNS))


def _newest(daily: DataFrame, months: list[dt.date] | None = None) -> DataFrame:
    """The newest version of each month of the daily table."""
    rows = daily if months is None else daily.filter(F.col("month").isin(months))
    return rows.withColumn("newest", F.max("version").over(Window.partitionBy("month"))) \
        .filter("version = newest").drop("newest")


def vessel_traffic_stream(spark: SparkSession, source: str, zones: DataFrame, messages: str,
                          daily: str, checkpoint: str, available_now: bool = True,
                          timeout: float | None = None) -> DataFrame:
    """Daily traffic per zone kept current from the message stream.

    New messages are stored once per msg_id, partitioned by arrival day; then every day touched
    by the batch is recomputed from the stored messages of that day.  Late messages of any age land
    in their own day, so none is dropped.

    The daily table holds each month in two slots.  A batch writes a touched month, with its other
    days, into the slot that doesn't hold the newest version.  A stop at any point thus leaves the
    newest whole version in place, and the batch runs again.
    """
    rows = assign_zone(message_rows(file_stream(spark, source, MESSAGES)), zones, "lat", "lon")
    daily_schema = ("zone string, fecha date, n_ships long, n_tankers long, mean_sog double, "
                    "n_anchored long, n_messages long, version long, month date, slot int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["msg_id"]).persist()
        days = _days(fresh, "fecha")
        if days:
            touched = F.col("fecha").isin(days)
            known = _stored(spark, messages, rows.schema).filter(touched)
            # each day folder gets its files from one writer, not from every task
            (fresh.join(known, "msg_id", "left_anti").repartition("fecha")
             .write.mode("append").partitionBy("fecha").parquet(messages))
            months = sorted({d.replace(day=1) for d in days})
            current = _newest(_stored(spark, daily, daily_schema), months)
            versions = current.groupBy("month").agg(F.max("version").alias("version"))
            traffic = daily_traffic(_stored(spark, messages, rows.schema).filter(touched)) \
                .withColumn("month", F.trunc("fecha", "month"))
            merged = current.filter(~touched).drop("version", "slot").unionByName(traffic) \
                .join(versions, "month", "left") \
                .withColumn("version", F.coalesce(F.col("version") + 1, F.lit(0))) \
                .withColumn("slot", (F.col("version") % 2).cast("int"))
            (merged.repartition("month").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month", "slot")
             .parquet(daily))
        fresh.unpersist()

    _run(rows, handle, checkpoint, available_now, timeout)
    return _newest(_stored(spark, daily, daily_schema)).select(*DAILY_COLUMNS)
