"""Landed-file readers and general frame operators, on files and rows the tests build."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from riskpanel.models.features import Scaler, fit_standard
from riskpanel.operators.frames import (
    coerce_types,
    latest_row,
    union_sources,
    value_counts,
)
from riskpanel.session import latest_version, write_table
from riskpanel.sources.files import read_events_csv, read_zipped_tsv


def test_zipped_tsv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-zip-", dir="/tmp")
    rows = [["1", "20240101", "IRN", "x"], ["2", "20240102", "", "y", "extra"]]
    for name, data in [("a.export.CSV.zip", rows), ("b.export.CSV.zip", [["3", "20240103"]])]:
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("inner.csv", "\n".join("\t".join(r) for r in data) + "\n")
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(buf.getvalue())
    with open(os.path.join(folder, "broken.zip"), "wb") as fh:
        fh.write(b"not a zip")  # a made-up corrupt file for the test
    df = read_zipped_tsv(spark, folder, ["GlobalEventID", "Day", "Actor1Code"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("1", "20240101", "IRN", "a.export.CSV.zip"),
                   ("2", "20240102", "", "a.export.CSV.zip"),
                   ("3", "20240103", None, "b.export.CSV.zip")]


def test_csv_and_coercion(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    with open(os.path.join(folder, "e.csv"), "w") as fh:
        fh.write('d,n,b,t\n20240231,abc,TRUE,"multi\nline"\n20240229,3.0,1,x\n,4,,y\n')
    df = read_events_csv(spark, folder, "d string, n string, b string, t string")
    typed = coerce_types(df, {"d": "yyyymmdd", "n": "long", "b": "boolean"}).orderBy("t").collect()
    assert [(r.d, r.n, r.b) for r in typed] == [
        (None, None, True), (dt.date(2024, 2, 29), 3, False), (None, 4, False)]
    assert typed[0].t == "multi\nline"


def test_union_latest_counts(spark):
    a = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1)), (1, "y", dt.date(2024, 1, 3))],
                              "k int, v string, fecha date")
    b = spark.createDataFrame([(2, dt.date(2024, 1, 2))], "k int, fecha date")
    u = union_sources({"a": a, "b": b})
    assert u.count() == 3 and u.filter(F.col("v").isNull()).first().source == "b"
    last = {r.k: r for r in latest_row(u, ["k"]).collect()}
    assert last[1].v == "y" and last[2].source == "b"
    vc = value_counts(a.unionByName(a).unionByName(
        spark.createDataFrame([(3, None, None)], "k int, v string, fecha date")), "v")
    assert [(r.v, r.n, r.rank) for r in vc.orderBy("rank").collect()] == [("x", 2, 1), ("y", 2, 2)]


def test_scaler_save_and_reload(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    sc = fit_standard(df, ["a", "b"])
    path = tempfile.mkdtemp(prefix="run-scaler-", dir="/tmp") + "/scaler"
    write_table(sc.to_df(spark), path)
    back = Scaler.from_df(latest_version(spark, path))
    assert back.features == ["a", "b"] and back.shift == pytest.approx([2.0, 5.0])
    assert back.scale == pytest.approx([1.0, 1.0])


def test_crosstab_pivot_and_domain(spark):
    from riskpanel.operators.frames import complete_domain, crosstab_counts, pivot_mean
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 4.0), (1, "b", 1.0), (2, "b", 3.0)],
                               "m int, t string, v double")
    ct = {r.m: (r.a, r.b, r.c) for r in crosstab_counts(df, "m", "t", ["a", "b", "c"]).collect()}
    assert ct == {1: (2, 1, 0), 2: (0, 1, 0)}
    pm = {r.m: (r.a, r.b) for r in pivot_mean(df, "m", "t", "v", ["a", "b"]).collect()}
    assert pm == {1: (3.0, 1.0), 2: (None, 3.0)}
    months = spark.range(1, 4).selectExpr("CAST(id AS INT) AS m")
    full = {r.m: r.n for r in complete_domain(
        months, df.groupBy("m").count().withColumnRenamed("count", "n"), ["m"], {"n": 0}).collect()}
    assert full == {1: 3, 2: 1, 3: 0}


def test_pages_records_and_sensor_stacking(spark):
    from riskpanel.sources.files import load_curated_incidents, read_hotspots, read_pages
    folder = tempfile.mkdtemp(prefix="run-files-", dir="/tmp")
    with open(os.path.join(folder, "p1.txt"), "w") as fh:
        fh.write("line one\nline two\n")  # a made-up saved page for the test
    pages = read_pages(spark, folder).collect()
    assert len(pages) == 1 and pages[0].text == "line one\nline two\n"
    inc = load_curated_incidents(spark, [("2024-01-05", "V", "seizure", None, 26.0, 56.0,
                                          "hormuz", 4, "made-up record")]).first()
    assert inc.fecha == dt.date(2024, 1, 5) and inc.source == "curated"
    for sensor, rows in (("A", "26.0,56.0,2024-12-30\n40.0,10.0,2024-12-30\n"),
                         ("B", "26.5,57.0,2024-11-01\n26.5,57.0,2024-12-31\n")):
        os.makedirs(os.path.join(folder, sensor))
        with open(os.path.join(folder, sensor, "h.csv"), "w") as fh:
            fh.write("latitude,longitude,acq_date\n" + rows)
    got = read_hotspots(spark, {s: os.path.join(folder, s) for s in ("A", "B")},
                        "latitude double, longitude double, acq_date date",
                        box=("hormuz", 25.0, 27.5, 55.5, 58.0), first_day="2024-12-27",
                        last_day="2024-12-31").collect()
    assert sorted((r.source, str(r.acq_date)) for r in got) == [("A", "2024-12-30"),
                                                                 ("B", "2024-12-31")]
