"""Resumable and streaming jobs: a second run adds nothing and matches the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from riskpanel.plans import sources, streams
from riskpanel.presets import NEWS_BACKFILL
from riskpanel.sources.landing import append_days
from riskpanel.sources.news import NEWS_COLUMNS, backfill_rows, first_added


def test_backfill_resumes_without_repeats(spark, sf001):
    news = spark.read.parquet(f"{sf001}/news_events.parquet")
    rows = backfill_rows(news, NEWS_BACKFILL, "2024-01-01", "2024-12-31") \
        .withColumnRenamed("__file_day", "file_day")
    table = tempfile.mkdtemp(prefix="run-backfill-", dir="/tmp") + "/t"

    def dedup(df):
        return first_added(df.select(*NEWS_COLUMNS, "file_day"))

    # a first run stops after the first two months
    early = rows.filter(F.col("file_day") < F.lit("2024-03-01").cast("date"))
    append_days(spark, early, table, "file_day", "GlobalEventID", dedup)
    # small batches here, so the resumed run commits in several pieces
    resumed = append_days(spark, rows, table, "file_day", "GlobalEventID", dedup,
                          rows_per_batch=200)
    again = append_days(spark, rows, table, "file_day", "GlobalEventID", dedup)
    full = dedup(rows)
    assert resumed.count() == full.count() == again.count()
    assert resumed.select("GlobalEventID").distinct().count() == full.count()
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("GlobalEventID").distinct().count()


def test_days_loaded_backwards_keep_the_oldest_copy(spark):
    # (id, DATEADDED, day): the second day holds nothing but newer copies of the first day's events
    rows = spark.createDataFrame(
        [(1, 10, 1), (2, 11, 1), (1, 20, 2), (2, 21, 2), (2, 30, 3), (3, 31, 3), (3, 31, 3),
         (4, 5, 3), (4, 6, 1), (None, 7, 1)], "id int, DATEADDED int, day int")
    table = tempfile.mkdtemp(prefix="run-backwards-", dir="/tmp") + "/t"

    def load(days):
        return sorted(map(tuple, append_days(
            spark, rows.filter(F.col("day").isin(days)), table, "day", "id",
            lambda df: first_added(df, "id"), max_days=1).collect()))

    assert load([3]) == [(2, 30, 3), (3, 31, 3), (4, 5, 3)]
    assert load([2, 3]) == [(1, 20, 2), (2, 21, 2), (3, 31, 3), (4, 5, 3)]
    want = [(1, 10, 1), (2, 11, 1), (3, 31, 3), (4, 5, 3)]
    assert load([1, 2, 3]) == want == load([1, 2, 3])
    assert {r.day for r in spark.read.parquet(table).select("day").distinct().collect()} == {1, 2, 3}


def test_stream_restart_adds_nothing(spark, sf001):
    first = streams.ship_stream_capture(spark, sf001).count()
    second = streams.ship_stream_capture(spark, sf001)
    assert second.count() == first == second.select("msg_id").distinct().count()


def test_stream_equals_batch_daily_traffic(spark, sf001):
    stream = {(r.zone, r.fecha): r for r in streams.vessels_daily_stream(spark, sf001).collect()}
    batch = {(r.zone, r.fecha): r for r in sources.vessels_daily(spark, sf001).collect()}
    assert stream.keys() == batch.keys()
    for key, b in batch.items():
        s = stream[key]
        assert (s.n_ships, s.n_anchored, s.n_messages) == (b.n_ships, b.n_anchored, b.n_messages)
        assert (s.mean_sog is None and b.mean_sog is None) or abs(s.mean_sog - b.mean_sog) < 1e-9
        # the stream's tanker flag only uses static data of the same zone and day
        assert s.n_tankers <= b.n_tankers
