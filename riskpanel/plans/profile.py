"""Exploratory profiles of the labelled daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import profile as PR
from riskpanel.operators.panel import risk_code
from riskpanel.plans.panel import labelled_panel
from riskpanel.presets import CHART_COLUMNS, RISK_LEVELS

KEY_COLUMNS = ("fecha", "nivel_riesgo")


def _panel(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    panel = labelled_panel(spark, root)
    return panel, PR.numeric_columns(panel, KEY_COLUMNS)


def panel_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric panel column."""
    panel, cols = _panel(spark, root)
    return PR.describe_columns(panel, cols)


def feature_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the charted panel columns."""
    panel, _ = _panel(spark, root)
    return PR.histogram(panel, CHART_COLUMNS, bins)


def class_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the charted panel columns per risk level."""
    panel, _ = _panel(spark, root)
    return PR.box_stats(panel, CHART_COLUMNS, "nivel_riesgo")


def panel_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation for every ordered pair of numeric panel columns."""
    panel, cols = _panel(spark, root)
    return PR.correlations(panel, cols)


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each numeric column with the risk code, banded at +/-0.1, ranked."""
    panel, cols = _panel(spark, root)
    coded = panel.withColumn("__code", risk_code("nivel_riesgo"))
    r = PR.correlations(coded, cols + ["__code"], [(c, "__code") for c in cols])
    banded = r.select(
        F.col("col_a").alias("column"), "r",
        F.when(F.col("r") > 0.1, "positive").when(F.col("r") < -0.1, "negative")
         .when(F.col("r").isNotNull(), "weak").alias("band"))
    return PR.rank_by(banded, [F.desc_nulls_last("r"), "column"])


def collinear_pairs(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """Pairs of different numeric columns with |r| at or above the threshold."""
    panel, cols = _panel(spark, root)
    pairs = [(a, b) for a in cols for b in cols if a < b]
    r = PR.correlations(panel, cols, pairs)
    return r.filter(F.col("r").isNotNull() & (F.abs("r") >= threshold))


def feature_health(spark: SparkSession, root: str) -> DataFrame:
    """Zero share, variance and skewness of each numeric panel column."""
    panel, cols = _panel(spark, root)
    return PR.feature_health(panel, cols)


def risk_month_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Days of each risk level per month, all twelve months."""
    panel, _ = _panel(spark, root)
    counts = panel.groupBy(F.month("fecha").alias("mes")).agg(
        *[F.count_if(F.col("nivel_riesgo") == lvl).alias(lvl.lower()) for lvl in RISK_LEVELS])
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("mes"))
    return months.join(counts, "mes", "left").select(
        "mes", *[F.coalesce(F.col(lvl.lower()), F.lit(0)).cast("long").alias(lvl.lower())
                 for lvl in RISK_LEVELS])


def risk_weekday_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean risk code for every weekday (Monday 0) and month cell; empty cells stay null."""
    panel, _ = _panel(spark, root)
    cells = panel.groupBy(F.weekday("fecha").cast("int").alias("dia_semana"),
                          F.month("fecha").cast("int").alias("mes")).agg(
        F.avg(risk_code("nivel_riesgo")).alias("mean_risk"), F.count(F.lit(1)).alias("n_days"))
    grid = spark.range(0, 7).select(F.col("id").cast("int").alias("dia_semana")) \
        .select("dia_semana", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes"))
    return grid.join(cells, ["dia_semana", "mes"], "left").select(
        "dia_semana", "mes", "mean_risk",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"))
