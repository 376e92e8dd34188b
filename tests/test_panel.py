"""The daily source panel and the labelled risk panel."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskpanel.plans import panel

SQL_DIR = Path(panel.__file__).parent


def test_risk_panel_shape_and_label(spark, sf001):
    df = panel.risk_panel_build(spark, sf001)
    assert len(df.columns) == 38
    rows = df.orderBy("fecha").collect()
    assert len(rows) == 366
    for r in rows:
        alto = (r.acled_hormuz_n_violentos > 0 or r.acled_hormuz_fatalities > 0
                or r.maritime_severidad_max >= 4 or r.ukmto_n_attacks >= 2)
        medio = (r.ukmto_n_attacks >= 1 or r.ukmto_n_incidentes >= 1
                 or r.maritime_severidad_max >= 2 or r.maritime_n_incidentes >= 1
                 or r.acled_region_n_explosions > 35 or r.gdelt_n_conflicto > 10)
        assert r.nivel_riesgo == ("ALTO" if alto else "MEDIO" if medio else "BAJO")
    # lagged mean of up to 7 previous rows, 0 on the first row
    xs = [r.gdelt_n_conflicto for r in rows]
    for i, r in enumerate(rows):
        prev = xs[max(0, i - 7):i]
        want = sum(prev) / len(prev) if prev else 0.0
        assert r.gdelt_n_conflicto_ma7 == pytest.approx(want)


def test_lagged_mean_golden(spark):
    from riskpanel.operators.panel import add_lagged_means
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 20]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "fecha int, x double")
    got = [r.x_ma7 for r in add_lagged_means(df, ["x"]).orderBy("fecha").collect()]
    assert got == pytest.approx([0, 1, 1.5, 2, 2.5, 3, 3.5, 4, 5])


def test_zone_activity_is_gap_free(spark, sf001):
    df = panel.zone_daily_activity(spark, sf001)
    n_zones = spark.read.parquet(f"{sf001}/zones.parquet").count()
    assert df.count() == 366 * n_zones
    assert df.select("zone", "fecha").distinct().count() == 366 * n_zones
    assert df.filter(F.col("risk_flag").isNull()).count() == 0
