"""Physical-plan properties: Python stays out of the hot path, filters and columns reach the scan."""

from __future__ import annotations

from riskpanel.plans import panel, sources


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_is_jvm_only_and_pruned(spark, sf001):
    plan = plan_of(panel.source_daily_panel(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "MapInPandas" not in plan and "FlatMapCoGroupsInPandas" not in plan
    # the news scan reads only the relevance and measure columns
    news_scans = [line for line in plan.splitlines() if "news_events" in line and "ReadSchema" in line]
    assert news_scans and all("SOURCEURL" not in line and "Actor1Code:" not in line
                              for line in news_scans)
    # conflict events are scanned once
    assert sum("conflict_events.parquet" in line for line in plan.splitlines()
               if "FileScan" in line or "Scan parquet" in line) == 1


def test_box_filters_reach_the_scan(spark, sf001):
    from riskpanel.operators.geo import filter_bbox
    from riskpanel.presets import HORMUZ_BOX
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        hot = spark.read.parquet(f"{sf001}/hotspots.parquet").select("latitude", "longitude", "frp")
        plan = plan_of(filter_bbox(hot, HORMUZ_BOX))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(latitude,25.0)" in pushed and "LessThanOrEqual(longitude,58.0)" in pushed
    assert "ReadSchema: struct<latitude:double,longitude:double,frp:double>" in plan


def test_zone_placement_moves_no_rows_before_the_rollup(spark, sf001):
    plan = plan_of(sources.hotspots_daily(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_full_outer_join_in_the_panel(spark, sf001):
    plan = plan_of(panel.source_daily_panel(spark, sf001))
    assert "FullOuter" not in plan
