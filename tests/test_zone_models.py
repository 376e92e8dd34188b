"""Zone models against a model of one zone's rows alone, and the forecast's laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.models.bayes import fit_series, predict_series
from riskpanel.plans import zone_models as Z
from riskpanel.session import latest_version, table_path


def naive_bayes(train: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    shift, scale = train.mean(axis=0), train.std(axis=0)
    scale[scale == 0] = 1
    train, rows = (train - shift) / scale, (rows - shift) / scale
    least = 1e-9 * train.var(axis=0).max()
    present = sorted(set(classes))
    inverse = np.array([1 / (classes == c).sum() for c in present])
    scores = []
    for c, prior in zip(present, inverse / inverse.sum()):
        own = train[classes == c]
        v = np.maximum(own.var(axis=0) + least, 1e-300)
        scores.append(np.log(prior) - 0.5 * (np.log(2 * np.pi * v) + (rows - own.mean(axis=0))**2 / v)
                      .sum(axis=1))
    return np.array(present)[np.argmax(scores, axis=0)]


def test_series_equal_separate_fits(spark):
    random = np.random.default_rng(3)
    rows = [(zone, day, int(k), float(a), float(b), 5.0)
            for zone, size in [("a", 60), ("b", 25), ("one class", 9)] for day, (k, a, b) in enumerate(
                zip(random.integers(0, 1 if zone == "one class" else 3, size),
                    random.normal(size=size), random.poisson(3, size)))]
    rows = [(z, d, k, a + k, b * (k + 1), c) for z, d, k, a, b, c in rows]
    table = spark.createDataFrame(rows, "zone string, day int, target int, a double, b double, c double")
    features = ["a", "b", "c"]
    fitted = fit_series(table.filter("day < 20"), "zone", features)
    got = {(r.zone, r.day): r.pred
           for r in predict_series(table, fitted, "zone", "day", features).collect()}
    for zone in {r[0] for r in rows}:
        own = np.array([r[1:] for r in rows if r[0] == zone])
        train = own[own[:, 0] < 20]
        expected = naive_bayes(train[:, 2:], train[:, 1], own[:, 2:])
        assert [got[zone, d] for d in range(len(own))] == expected.tolist()
    assert len(got) == len(rows)


def test_zone_risk_models(spark, sf001):
    got = {(r.zone, r.split): r for r in Z.zone_risk_models(spark, sf001).collect()}
    zones = [r.name for r in spark.read.parquet(f"{sf001}/zones.parquet").collect()]
    assert set(got) == {(z, s) for z in zones for s in ("val", "test")}
    days = Z.zone_days(spark, sf001)
    for zone in zones[:2]:
        own = days.filter(F.col("zone") == zone).orderBy("fecha").collect()
        x = np.array([[float(r[c]) for c in Z.ACTIVITY] for r in own])
        actual = np.array([r.target for r in own])
        pred = naive_bayes(x[:219], actual[:219], x)
        for split, part in [("val", slice(219, 292)), ("test", slice(292, 366))]:
            assert got[zone, split].n == len(actual[part])
            assert got[zone, split].accuracy == pytest.approx((pred[part] == actual[part]).mean())
    latest = latest_version(spark, table_path(spark, sf001, "zone_latest_risk")).collect()
    assert {(r.zone, r.fecha) for r in latest} == {(z, dt.date(2024, 12, 31)) for z in zones}


def test_forecast_looks_at_no_later_date(spark, sf001):
    days = Z.zone_days(spark, sf001)
    changed = days.withColumns({c: F.when(F.col("fecha") > "2024-06-01", 99).otherwise(F.col(c))
                                for c in Z.ACTIVITY})
    rows, features = Z.next_day_examples(days)
    until = F.col("fecha") <= "2024-06-01"
    columns = ["zone", "fecha", *features]
    assert rows.filter(until).select(columns).exceptAll(
        Z.next_day_examples(changed)[0].filter(until).select(columns)).count() == 0
    splits = {r.split: (r.first, r.last, r.n) for r in rows.groupBy("split").agg(
        F.min("fecha").alias("first"), F.max("fecha").alias("last"),
        F.countDistinct("fecha").alias("n")).collect()}
    assert [splits[s][2] for s in ("train", "val", "test", None)] == [219, 73, 73, 1]
    assert splits["train"][1] < splits["val"][0] and splits["val"][1] < splits["test"][0]


def test_zone_risk_forecast(spark, sf001):
    got = Z.zone_risk_forecast(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/zones.parquet").count()
    for r in got:
        assert (r.fecha, r.forecast_date) == (dt.date(2024, 12, 31), dt.date(2025, 1, 1))
        p = [r.p_bajo, r.p_medio, r.p_alto]
        assert min(p) >= 0 and sum(p) == pytest.approx(1)
        assert r.predicted == ["BAJO", "MEDIO", "ALTO"][p.index(max(p))]
    scores = latest_version(spark, table_path(spark, sf001, "zone_forecast_scores"))
    assert scores.count() == 4
