"""Evidence around incidents, vessel silences and escalation episodes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskpanel.operators.geo import near
from riskpanel.operators.profile import exact_quantiles
from riskpanel.operators.vessels import silences, zone_visits
from riskpanel.plans import common, panel, signals
from riskpanel.sources.ships import vessel_positions

DAY = dt.timedelta(days=1)


def km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incident_evidence_equals_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    conflict = {r.event_id_cnty: (r.event_date, r.latitude, r.longitude)
                for r in table("conflict_events").collect()}.values()
    news = [(r.fecha, r.ActionGeo_Lat, r.ActionGeo_Long)
            for r in common.refined_news(spark, root).collect()]
    hotspots = [(r.acq_date, r.latitude, r.longitude) for r in table("hotspots").collect()]
    vessels = [(r.received_at.date(), r.lat, r.lon, r.mmsi)
               for r in vessel_positions(table("ship_messages")).collect()]
    expected = set()
    for i in set(table("incidents").select(signals.INCIDENT).collect()):
        def close(rows):
            return [r for r in rows if None not in (i.fecha, i.lat, i.lon, *r[:3])
                    and abs(r[0] - i.fecha) <= DAY and km(i.lat, i.lon, r[1], r[2]) <= 100]
        n = [len(close(rows)) for rows in (conflict, news, hotspots)]
        expected.add((*i, *n, len({r[3] for r in close(vessels)}), sum(x > 0 for x in n)))
    got = signals.incident_evidence(spark, root).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(r.n_sources for r in got)


def test_near_across_cells_poles_and_the_date_line(spark):
    day = dt.date(2024, 5, 1)
    places = [(day, 0.0, 179.9), (day, 26.0, 56.0), (day, 89.5, 10.0), (day, -60.01, -179.5),
              (day, None, 1.0), (None, 0.0, 0.0)]
    records = [(day + DAY * k, lat + y, lon + x) for k in (-2, -1, 0, 1) for _, lat, lon in places[:4]
               for y in (-0.95, -0.5, 0, 0.4, 0.89) for x in (-2, -1.5, -0.8, 0, 0.7, 0.9, 170)]
    records = [(d, y, (x + 180) % 360 - 180) for d, y, x in records if y <= 90]
    got = near(spark.createDataFrame(places, "fecha date, lat double, lon double"),
               spark.createDataFrame([*records, (None, 0.0, 0.0), (day, None, 0.0)],
                                     "at_day date, at_lat double, at_lon double"), 100, 1)
    expected = [(*p, *r) for p in places if None not in p for r in records
                if abs(r[0] - p[0]) <= DAY and km(p[1], p[2], r[1], r[2]) <= 100]
    columns = ["fecha", "lat", "lon", "at_day", "at_lat", "at_lon"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(expected)
    assert len(expected) > 100


def test_silences_need_more_than_the_limit(spark):
    start = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    hours = [0, 0, 24, 48.5, 49, 100, 100]
    rows = [(1, start + dt.timedelta(hours=h), i, float(i), 0.0) for i, h in enumerate(hours)]
    found = silences(spark.createDataFrame(
        rows + rows[2:4], "mmsi long, sent_at timestamp, msg_id long, lat double, lon double"))
    assert sorted((r.last.msg_id, r.next.msg_id, r.gap_hours) for r in found.collect()) == [
        (2, 3, 24.5), (4, 5, 51.0)]


def test_episodes_are_runs_of_tense_days(spark, sf001):
    days = sorted(panel.zone_daily_activity(spark, sf001).collect(), key=lambda r: (r.zone, r.fecha))
    expected = []
    for (zone, tense), run in groupby(days, key=lambda r: (r.zone, r.risk_flag != "BAJO")):
        run = list(run)
        if tense:
            expected.append((zone, run[0].fecha, run[-1].fecha, len(run),
                             sum(r.risk_flag == "ALTO" for r in run), sum(r.n_violent for r in run),
                             sum(r.fatalities for r in run), sum(r.n_incidents for r in run),
                             max(r.severity_max for r in run), sum(r.n_news_conflict for r in run)))
    got = signals.escalation_episodes(spark, sf001).orderBy("zone", "start_date").collect()
    assert [tuple(r) for r in got] == expected and len(got) > 10


def test_only_strict_json_is_read(spark):
    bodies = ['{"Metadata": {"MMSI": 1}}', "{'Metadata': {'MMSI': 2}}",
              '{"Metadata": {"MMSI": 3, "Latitude": NaN}}', '{"Metadata": {"MMSI": 4}} x']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id long, value string") \
        .withColumn("received_at", F.current_timestamp())
    assert [r.mmsi for r in vessel_positions(rows).collect()] == [1]


def test_exact_quantiles_equal_percentile_with_a_large_group(spark):
    # group 0 holds most rows; many ties, a null key, null values and groups of one and two rows
    rows = spark.range(20000).select(
        F.when(F.col("id") < 15000, 0).when(F.col("id") < 19990, F.col("id") % 7)
         .when(F.col("id") < 19992, None).when(F.col("id") < 19993, 100).otherwise(101).alias("g"),
        F.when(F.col("id") % 11 > 0, F.when(F.col("id") % 3 == 0, 5.5).otherwise(
            F.sin(F.col("id").cast("double")) * F.col("id"))).alias("x"))
    shares = {"low": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    got = {r.g: r for r in exact_quantiles(rows, ["g"], "x", shares).collect()}
    want = rows.filter("x is not null").groupBy("g").agg(
        F.count("x").alias("n"), F.percentile("x", list(shares.values())).alias("q")).collect()
    assert got.keys() == {r.g for r in want}
    for r in want:
        assert got[r.g].n == r.n
        assert [got[r.g][name] for name in shares] == pytest.approx(r.q)
    assert exact_quantiles(rows.filter("false"), ["g"], "x", shares).count() == 0


def test_visits_end_with_a_long_gap_another_zone_or_open_sea(spark):
    start = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    track = [(0, "a"), (0, "a"), (0.6, "a"), (24.6, "a"), (48.7, "a"), (49, "b"), (49.1, None),
             (49.2, "b"), (49.3, "a")]
    rows = [(i, 1, start + dt.timedelta(hours=h), zone) for i, (h, zone) in enumerate(track)]
    got = zone_visits(spark.createDataFrame(
        rows[::-1], "msg_id long, mmsi long, sent_at timestamp, zone string")).collect()
    assert sorted((r.first_msg_id, r.zone, round(r.hours, 6), r.n_messages, r.next_zone)
                  for r in got) == [(0, "a", 24.6, 4, "a"), (4, "a", 0, 1, "b"), (5, "b", 0, 1, "b"),
                                    (7, "b", 0, 1, "a"), (8, "a", 0, 1, None)]
