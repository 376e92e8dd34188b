"""Source decoders on made-up payloads with odd rows, and jobs over the odd-row tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskpanel.plans import sources
from riskpanel.sources.flights import decode_state_vectors
from riskpanel.sources.ships import decode_vessel_messages


def test_state_vectors(spark):
    # made-up aircraft snapshots for the test
    bodies = [
        (1, '{"time": 1, "states": [["abc", "CS1  ", "X", 5, 6, 56.0, 26.0, 100.5, true, 200, 1, 2, null, 3, "1200", false, 0]]}'),
        (2, '{"time": 1, "states": null}'),
        (3, '{}'),
        (4, 'not json'),
        (5, '{"time": 1, "states": [["def", null, "Y", "x", 6, 56.0, 26.0, null, "true", 1, 1, 2]]}'),
    ]
    df = spark.createDataFrame([(i, b) for i, b in bodies], "snapshot_id long, body string") \
        .withColumn("fecha", F.lit(None).cast("date")).withColumn("label", F.lit("l")) \
        .withColumn("region", F.lit("r"))
    rows = {r.snapshot_id: r for r in decode_state_vectors(df).collect()}
    assert set(rows) == {1, 5}
    assert rows[1].callsign == "CS1  " and rows[1].on_ground is True and rows[1].position_source == 0
    assert rows[5].time_position is None and rows[5].spi is False and rows[5].geo_altitude is None


def test_vessel_messages(spark):
    # made-up vessel messages for the test
    msgs = [
        (1, '{"MessageType":"PositionReport","Metadata":{"MMSI":1,"Latitude":26.0,"Longitude":56.0},"Message":{"PositionReport":{"Sog":3.5,"Cog":1.0,"NavigationalStatus":1}}}'),
        (2, '{"MessageType":"ShipStaticData","Metadata":{"MMSI":2,"ShipName":" X ","Latitude":26.0,"Longitude":56.0},"Message":{"ShipStaticData":{"Name":"  TANK  ","Type":80,"Destination":" PORT "}}}'),
        (3, '{"MessageType":"Other","Metadata":{"MMSI":3}}'),
        (4, '{"MessageType":"PositionReport","Metadata":{"MMSI":4'),
    ]
    df = spark.createDataFrame(msgs, "msg_id long, value string").withColumn(
        "received_at", F.current_timestamp())
    rows = {r.msg_id: r for r in decode_vessel_messages(df).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].ship_name == "" and rows[1].sog == 3.5 and rows[1].ship_type is None
    assert rows[2].ship_name == "TANK" and rows[2].destination == "PORT" and rows[2].sog is None


def test_jobs_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    inc = sources.incidents_daily(spark, odd)
    raw = spark.read.parquet(f"{odd}/incidents.parquet")
    assert inc.agg(F.sum("maritime_n_incidentes")).first()[0] == raw.count()
    et = sources.event_type_counts(spark, odd).collect()
    events = spark.read.parquet(f"{odd}/conflict_events.parquet").dropDuplicates(["event_id_cnty"])
    assert sum(r.n for r in et) == events.filter(F.col("event_type").isNotNull()).count()
    assert sorted(r.rank for r in et) == list(range(1, len(et) + 1))
    manifest = sources.news_manifest_select(spark, odd).collect()
    assert all(r.url.count(" ") == 0 and "export" in r.url for r in manifest)


def test_approximate_counts_and_quantiles_keep_their_laws(spark, sf01):
    exact = {(r.zone, r.fecha): r for r in sources.vessels_daily(spark, sf01).collect()}
    approx = {(r.zone, r.fecha): r for r in sources.vessel_distinct_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.n_messages == e.n_messages
        if e.n_ships < 20:
            assert abs(a.n_ships_approx - e.n_ships) <= 1
        else:
            assert abs(a.n_ships_approx - e.n_ships) <= 0.05 * e.n_ships
    news = spark.read.parquet(f"{sf01}/news_events.parquet")
    for r in sources.news_describe_approx(spark, sf01).collect():
        vals = sorted(x[0] for x in news.select(F.col(r.column).cast("double")).collect()
                      if x[0] is not None and x[0] == x[0])
        n = len(vals)
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_days_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = {(r.zone, r.fecha): r.n_messages for r in sources.vessels_daily(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = {(r.zone, r.fecha): r.n_messages
                 for r in sources.vessels_daily(spark, sf001).collect()}
        off_midnight = sources.normalize_events(spark, sf001).filter(
            F.col("ts").isNotNull() & (F.unix_seconds("ts") % 86400 != 0)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
    assert off_midnight == 0


def test_conflict_pages_writes_the_box_subset(spark, sf001):
    from riskpanel.session import latest_version, table_path
    events = sources.conflict_pages_ingest(spark, sf001)
    box = latest_version(spark, table_path(spark, sf001, "conflict_events_hormuz"))
    inside = events.filter(F.col("latitude").between(25.0, 27.5)
                           & F.col("longitude").between(55.5, 58.0))
    assert box.count() == inside.count()
    assert events.count() == events.select("event_id_cnty").distinct().count()
    assert events.filter(F.year("event_date") != 2024).count() == 0
