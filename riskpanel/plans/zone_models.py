"""Risk models over the daily activity of zones: one for each zone, and one forecast for all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.models import features as FE
from riskpanel.models import metrics as ME
from riskpanel.models.bayes import fit_series, predict_series
from riskpanel.models.recipes import fit_weighted_forest
from riskpanel.models.store import saved_recipe
from riskpanel.operators.panel import risk_code, risk_name
from riskpanel.plans.panel import zone_daily_activity
from riskpanel.session import cached_stage, table_path, write_table

ZONE_TABLES = ["zones", "conflict_events", "news_events", "incidents", "hotspots"]
ACTIVITY = ["n_conflict", "n_violent", "fatalities", "n_news", "n_news_conflict", "n_incidents",
            "severity_max", "n_hotspots"]
SCORES = ["n", "accuracy", "macro_f1", "high_f1", "kappa"]


def zone_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity of every zone with its risk as a class, built once per state of the tables."""
    def build():
        return zone_daily_activity(spark, root).withColumn("target", risk_code("risk_flag"))
    return cached_stage(spark, root, "zone_days", ZONE_TABLES, build)


def zone_risk_models(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test metrics of a risk classifier fitted for each zone on its own first days.

    The models, with their scaling, and each zone's predicted class for its latest date are saved.
    The number of Spark jobs doesn't depend on the number of zones.
    """
    days = FE.temporal_split(zone_days(spark, root), keys=["zone"])
    days = days.withColumns({c: F.col(c).cast("double") for c in ACTIVITY})
    fitted = write_table(fit_series(days.filter("split = 'train'"), "zone", ACTIVITY),
                         table_path(spark, root, "zone_models"))
    pred = write_table(
        days.filter("split <> 'train'").join(
            predict_series(days, fitted, "zone", "fecha", ACTIVITY), ["zone", "fecha"])
        .select("zone", "fecha", "split", "target", "pred"),
        table_path(spark, root, "zone_predictions"))
    write_table(pred.groupBy("zone").agg(F.max("fecha").alias("fecha"),
                                         risk_name(F.max_by("pred", "fecha")).alias("predicted")),
                table_path(spark, root, "zone_latest_risk"))
    return ME.score(pred, ["zone", "split"], one_class_kappa_zero=True) \
        .select("zone", "split", *SCORES)


def next_day_examples(days: DataFrame) -> tuple[DataFrame, list[str]]:
    """Features of each zone and date from that date and earlier ones, with the next date's class.

    ``split`` cuts all zones at the same dates; the latest date has no next one and no split.
    """
    by_date = Window.partitionBy("zone").orderBy("fecha")
    week = by_date.rowsBetween(-6, 0)
    features = {c: F.col(c).cast("double") for c in ACTIVITY}
    features |= {f"{c}_week": F.avg(c).over(week) for c in ACTIVITY}
    features |= {"today": F.col("target").cast("double"), "risk_week": F.avg("target").over(week)}
    rows = days.select("zone", "fecha", F.col("target").alias("level"),
                       F.lead("target").over(by_date).alias("target"),
                       *(value.alias(name) for name, value in features.items()))
    dates = FE.temporal_split(rows.filter("target is not null").select("fecha").distinct())
    return rows.join(dates, "fecha", "left") \
        .withColumn("rid", F.xxhash64("zone", "fecha")), list(features)


def zone_risk_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Tomorrow's risk level of every zone, by one forest over all zones.

    The forest is saved.  So are its scores on later dates, beside those of a forecast that simply
    repeats today's level.
    """
    rows, features = next_day_examples(zone_days(spark, root))
    rows = write_table(rows, table_path(spark, root, "zone_examples"))
    forest = saved_recipe(spark, root, "zone_forecast", ZONE_TABLES, lambda: fit_weighted_forest(
        rows.filter("split = 'train'"), features))
    held_out = rows.filter("split in ('val', 'test')")
    judged = forest.predict(held_out).withColumn("model", F.lit("forest")).unionByName(
        held_out.withColumn("pred", F.col("level")).withColumn("model", F.lit("same as today")))
    write_table(ME.score(judged, ["model", "split"]).select("model", "split", *SCORES),
                table_path(spark, root, "zone_forecast_scores"))
    latest = forest.probabilities(rows.filter("target is null and split is null"))
    return latest.select(
        "zone", "fecha", F.date_add("fecha", 1).alias("forecast_date"), F.col("p0").alias("p_bajo"),
        F.col("p1").alias("p_medio"), F.col("p2").alias("p_alto"),
        risk_name(ME.argmax_lowest([F.col(f"p{c}") for c in ME.CLASSES])).alias("predicted"))
