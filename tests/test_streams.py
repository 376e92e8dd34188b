"""Streaming jobs over a landing folder filled in several drops, with redeliveries and late days."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from riskpanel.operators.geo import filter_bbox
from riskpanel.plans import sources
from riskpanel.presets import HORMUZ_BOX
from riskpanel.sources.ships import flatten_messages, parse_messages
from riskpanel.streaming import jobs


def _land(df, folder: str, name: str) -> None:
    tmp = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    df.coalesce(1).write.parquet(tmp + "/x")
    part = [f for f in os.listdir(tmp + "/x") if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, "x", part), os.path.join(folder, name))


def test_capture_and_daily_traffic_exactly_once(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/ship_messages.parquet")
    ids = msgs.select("msg_id").distinct().orderBy("msg_id").collect()
    cut1, cut2 = ids[len(ids) // 3].msg_id, ids[2 * len(ids) // 3].msg_id
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    zones = spark.read.parquet(f"{sf001}/zones.parquet")

    def run():
        cap = jobs.capture_vessel_messages(spark, landing, f"{work}/cap", f"{work}/ck_cap")
        daily = jobs.vessel_traffic_stream(spark, landing, zones, f"{work}/msgs", f"{work}/daily",
                                           f"{work}/ck_daily")
        return cap, daily

    _land(msgs.filter(F.col("msg_id") < cut1), landing, "part-1.parquet")
    _land(msgs.filter((F.col("msg_id") >= cut1) & (F.col("msg_id") < cut2)), landing,
          "part-2.parquet")
    run()
    # a late drop: the rest, plus a redelivery of messages already captured
    _land(msgs.filter(F.col("msg_id") >= cut2).unionByName(msgs.filter(F.col("msg_id") < cut1)),
          landing, "part-3.parquet")
    cap, daily = run()
    cap_again, daily_again = run()

    batch_cap = filter_bbox(flatten_messages(parse_messages(msgs)), HORMUZ_BOX, "latitude",
                            "longitude")
    assert cap.count() == cap.select("msg_id").distinct().count() == \
        batch_cap.select("msg_id").distinct().count() == cap_again.count()

    want = {(r.zone, r.fecha): r for r in sources.vessels_daily(spark, sf001).collect()}
    got = {(r.zone, r.fecha): r for r in daily_again.collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert (g.n_messages, g.n_ships, g.n_anchored) == (w.n_messages, w.n_ships, w.n_anchored)


def test_live_news_files_in_order_with_restart(spark, sf001):
    from riskpanel.presets import NEWS_LIVE
    from riskpanel.sources.news import NEWS_COLUMNS, first_added, relevance

    news = spark.read.parquet(f"{sf001}/news_events.parquet")
    names = sorted(r.file_name for r in news.select("file_name").distinct().collect())
    work = tempfile.mkdtemp(prefix="run-news-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = len(names) // 2

    def run():
        return jobs.ingest_news(spark, landing, f"{work}/t", f"{work}/ck")

    _land(news.filter(F.col("file_name").isin(names[:half])), landing, "a.parquet")
    run()
    _land(news.filter(F.col("file_name").isin(names[half:])), landing, "b.parquet")
    got = run()
    again = run()
    want = first_added(news.filter(relevance(NEWS_LIVE, NEWS_COLUMNS)).select(*NEWS_COLUMNS))
    assert got.count() == again.count() == want.count()
    stored = spark.read.parquet(f"{work}/t")
    assert stored.count() == stored.select("GlobalEventID").distinct().count() == want.count()
    pairs = {(r.GlobalEventID, r.DATEADDED) for r in got.collect()}
    assert pairs == {(r.GlobalEventID, r.DATEADDED) for r in want.collect()}
    # a copy that lands again later is not written again, an older one replaces the first
    late = want.limit(2).withColumn("DATEADDED", F.col("DATEADDED") + 1).unionByName(
        want.orderBy(F.desc("GlobalEventID")).limit(1).withColumn("DATEADDED", F.lit(1).cast("long")))
    _land(late, landing, "c.parquet")
    last = run()
    assert last.count() == want.count() and last.filter("DATEADDED = 1").count() == 1
    assert spark.read.parquet(f"{work}/t").count() == want.count() + 1


def test_a_stop_while_the_daily_table_is_written_loses_no_day(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/ship_messages.parquet").filter("received_at < '2024-03-01'")
    zones = spark.read.parquet(f"{sf001}/zones.parquet")
    work = tempfile.mkdtemp(prefix="run-crash-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)

    def run(state):
        rows = jobs.vessel_traffic_stream(spark, landing, zones, f"{work}/{state}/messages",
                                          f"{work}/{state}/daily", f"{work}/{state}/progress")
        return sorted(map(tuple, rows.collect()), key=str)

    assert run("whole") == []
    _land(msgs.filter("msg_id % 2 = 0"), landing, "a.parquet")
    run("whole")
    _land(msgs.filter("msg_id % 2 = 1 and received_at < '2024-02-10'"), landing, "b.parquet")
    want = run("whole")
    # the state after a stop: one month's new slot is missing and the batch isn't committed

    def unfinished(folder, names):
        if folder.endswith("commits"):
            return [n for n in names if n.strip(".").startswith("1")]
        return ["slot=1"] if folder.endswith("month=2024-01-01") else []

    shutil.copytree(f"{work}/whole", f"{work}/stopped", ignore=unfinished)
    assert run("stopped") == want
