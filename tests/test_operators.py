"""Operators on small hand-built rows, including odd rows (nulls, repeats, impossible dates)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.functions.columns import yyyymmdd_to_date
from riskpanel.models import metrics as ME
from riskpanel.operators import profile as PR
from riskpanel.operators.bulletins import extract_archive_rows, extract_bulletins, extract_loose_incidents
from riskpanel.operators.geo import box_label
from riskpanel.operators.rollups import report_type


def test_region_edges(spark):
    df = spark.createDataFrame(
        [(25.5, 55.7), (27.5, 58.0), (24.0, 52.0), (0.0, 0.0), (None, 56.0)], "lat double, lon double")
    got = [r[0] for r in df.select(box_label("lat", "lon")).collect()]
    assert got == ["hormuz", "hormuz", "golfo_persico", "region_amplia", "desconocida"]


def test_impossible_days_are_null(spark):
    df = spark.createDataFrame([(20240231,), (0,), (2024011,), (20240229,)], "d int")
    got = [r[0] for r in df.select(yyyymmdd_to_date("d")).collect()]
    assert got[:3] == [None, None, None] and str(got[3]) == "2024-02-29"


def test_report_type_priority(spark):
    df = spark.createDataFrame([("HIJACK AFTER ATTACK",), (None,), ("suspicious activity",)], "n string")
    assert [r[0] for r in df.select(report_type("n")).collect()] == ["Attack", "Warning", "Suspicious"]


def test_golden_confusion_metrics(spark):
    rows = []
    for actual, counts in enumerate([[13, 0, 0], [43, 9, 3], [0, 1, 4]]):
        for pred, n in enumerate(counts):
            rows += [(actual, pred)] * n
    df = spark.createDataFrame(rows, "target int, pred int")
    r = ME.score(df).first()
    assert r.macro_f1 == pytest.approx(0.440134, abs=1e-6)
    assert r.high_f1 == pytest.approx(0.666667, abs=1e-6)
    assert r.kappa == pytest.approx(0.145667, abs=1e-6)
    assert r.accuracy == pytest.approx(0.356164, abs=1e-6)


def test_skewness_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 20]], "x double")
    r = PR.feature_health(df, ["x"]).first()
    assert r.skewness == pytest.approx(2.098548, abs=1e-6)


def test_constant_column_correlation_is_null(spark):
    # made-up rows for the test: one constant column
    df = spark.createDataFrame([(float(i), 1.0, float(i * i)) for i in range(10)], "a double, c double, b double")
    r = {(x.col_a, x.col_b): x.r for x in PR.correlations(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] is None and r[("a", "a")] == 1.0
    assert r[("a", "b")] == pytest.approx(np.corrcoef(range(10), [i * i for i in range(10)])[0, 1])


def test_histogram_counts_every_value(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 1, 5, 9, 10, 10]], "x double")
    h = PR.histogram(df, ["x"], 30).collect()
    assert len(h) == 30 and sum(r.n for r in h) == 7
    assert [r.n for r in h if r.bin == 29][0] == 2


def test_bulletin_fixtures(spark):
    # made-up notice text for the test
    body = "junk before\nAttack UKMTO #7\n3 March 2024\nReported 40NM west of Port Alpha, crew safe.\n" \
           "Warning UKMTO #8\nAdvisory UKMTO #9\n31 February 2024\nline"
    pages = spark.createDataFrame([(1, "u", "advisory", None, body)],
                                  "doc_id long, url string, kind string, month string, body string")
    rows = {r.ukmto_id: r for r in extract_bulletins(pages).collect()}
    assert str(rows[7].fecha) == "2024-03-03" and rows[7].location_hint == "40NM west of Port Alpha"
    assert rows[8].fecha is None and rows[8].descripcion == ""
    assert rows[9].fecha is None and rows[9].fecha_raw == "31 February 2024"


def test_archive_and_loose_fixtures(spark):
    # made-up archive and loose notice pages for the test
    arch = "UKMTO INCIDENT 007/2 03/04/2024 09:15 ATTACK UPDATE\r\nUKMTO INCIDENT 8 12/25/2024 10:00 WARNING"
    loose = "Warning UKMTO #9\n1 Mar 2024\n2 Mar 2024"
    pages = spark.createDataFrame(
        [(1, "a", "archive", "April", arch), (2, "b", "loose", None, loose)],
        "doc_id long, url string, kind string, month string, body string")
    a = {r.pos: r for r in extract_archive_rows(pages).collect()}
    assert str(a[0].fecha) == "2024-04-03" and a[0].es_update is True
    assert str(a[1].fecha) == "2024-12-25" and a[1].es_update is False
    lo = extract_loose_incidents(pages).collect()
    assert len(lo) == 1 and lo[0].tipo == "Warning" and lo[0].fecha == "2 Mar 2024"


def test_zone_placement_equals_first_match_for_any_number_of_zones(spark, sf001):
    from riskpanel.operators.geo import assign_zone, box_label, zone_boxes
    zones = spark.read.parquet(f"{sf001}/zones.parquet")
    more = zones.unionByName(spark.range(300).select(
        F.concat(F.lit("z"), "id").alias("name"), (F.col("id") % 20 + 10.5).alias("lat_min"),
        (F.col("id") % 20 + 12.0).alias("lat_max"), (F.col("id") % 30 + 35.25).alias("lon_min"),
        (F.col("id") % 30 + 37.0).alias("lon_max"), (F.col("id") + 100).cast("int")
        .alias("priority")))
    pts = spark.read.parquet(f"{sf001}/hotspots.parquet").select("latitude", "longitude", "frp") \
        .unionByName(spark.createDataFrame([(27.5, 58.0, 1.0), (None, 56.0, 2.0), (0.0, 0.0, 3.0)],
                                           "latitude double, longitude double, frp double"))

    def rows(df):
        return sorted(tuple(map(str, r)) for r in df.select("latitude", "longitude", "frp",
                                                            "zone").collect())

    for table, count in ((zones, 1000), (more, 1000)):
        first = box_label("latitude", "longitude", zone_boxes(table, count), None, None)
        assert rows(assign_zone(pts, table, "latitude", "longitude", keep_unplaced=True)) == \
            rows(pts.withColumn("zone", first))


def test_absent_classes(spark):
    from riskpanel.models.metrics import argmax_lowest, classification_report
    row = spark.range(1).select(argmax_lowest([F.lit(None).cast("double"), F.lit(-5.0),
                                               F.lit(-3.0)]).alias("best")).first()
    assert row.best == 2
    pred = spark.createDataFrame([(0, 0), (1, 1)], "target int, pred int")
    report = {r.label: r.f1 for r in classification_report(pred).collect()}
    assert report["macro avg"] == 1.0


def test_only_whole_json_counts(spark):
    from riskpanel.sources.flights import decode_state_vectors
    # made-up bodies: the text "true" is no JSON true, and text after the value spoils a body
    state = '["a", "b", "c", 1, 2, 3.5, 4.5, 5, %s, 6, 7, 8, null, 9, "s", false, 0]'
    bodies = ['{"states": [' + state % v + "]}" for v in ("true", '"true"', "false")]
    table = spark.createDataFrame([(i, b) for i, b in enumerate([*bodies, bodies[0] + " x"])],
                                  "snapshot_id long, body string") \
        .selectExpr("*", "date'2024-01-01' fecha", "'l' label", "'r' region")
    got = decode_state_vectors(table).orderBy("snapshot_id").collect()
    assert [(r.snapshot_id, r.on_ground) for r in got] == [(0, True), (1, False), (2, False)]
    assert (got[0].icao24, got[0].longitude, got[0].time_position) == ("a", 3.5, 1)


def test_html_ends_elements_implicitly_and_finds_nested_tables():
    from riskpanel.functions.html import _TableReader, body_text
    assert body_text("<body><p hidden>no<p>yes<ul><li hidden>no<li>two</ul></body>", 99) == "yestwo"
    reader = _TableReader()
    reader.feed("<table class=wikitable><tr><td>a<table class=wikitable><tr><td>b</table><td>c"
                "</table>")
    reader.close()
    assert [[[c[0] for c in r] for r in t] for t in reader.tables] == [[["ab", "c"]], [["b"]]]


def test_active_days_keep_any_source_count(spark):
    from riskpanel.operators.panel import filter_active_days
    # made-up panel rows for the test
    df = spark.createDataFrame(
        [(1, 0, 0, 0, 0), (2, 1, 0, 0, 0), (3, 0, 0, 0, 2), (4, 0, 5, 0, 0)],
        "d int, acled_region_n_eventos long, gdelt_n_eventos long, maritime_n_incidentes long, "
        "ukmto_n_incidentes long")
    assert sorted(r.d for r in filter_active_days(df).collect()) == [2, 3, 4]
