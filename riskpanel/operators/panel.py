"""Gap-free daily panels: calendar spine, rollup joins, risk label, calendar and lagged features.

Every operator takes ``keys`` (series columns, e.g. ``["zone"]``); ``keys=[]`` is one series.
Windows are partitioned by the keys and only ever run over the daily panel, never raw events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.presets import MA7_COLUMNS, RISK_LEVELS, RISK_RULES


def date_spine(spark: SparkSession, start: str, end: str, keys_df: DataFrame | None = None,
               date_col: str = "fecha") -> DataFrame:
    """Inclusive daily calendar, once per key row of ``keys_df`` when given."""
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                                F.expr("INTERVAL 1 DAY"))).alias(date_col)
    if keys_df is None:
        return spark.range(1).select(days)
    return keys_df.select("*", days)


def build_panel(spine: DataFrame, rollups: list[DataFrame], keys: list[str] | None = None,
                date_col: str = "fecha", fill: bool = True) -> DataFrame:
    """Left-join each (already aggregated) rollup onto the spine, then zero-fill numeric nulls.

    Rollups are one row per key and day, so each join is between small aggregates; adaptive
    execution broadcasts the ones that turn out small at run time.  Dates outside the spine vanish.
    """
    on = [*(keys or []), date_col]
    panel = reduce(lambda acc, r: acc.join(r, on, "left"), rollups, spine)
    return fill_numeric(panel) if fill else panel


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Zero-fills every numeric column, means and minima included."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.na.fill(value, subset=numeric) if numeric else df


def _test(df_cols: set[str], column: str, op: str, threshold) -> Column:
    c = F.coalesce(F.col(column), F.lit(0)) if column in df_cols else F.lit(0)
    return {">": c > threshold, ">=": c >= threshold, "<": c < threshold,
            "<=": c <= threshold, "==": c == threshold}[op]


def risk_label(columns: list[str], rules: dict = RISK_RULES) -> Column:
    """Tiered OR-of-thresholds label; absent columns read as 0."""
    cols = set(columns)
    expr = None
    for level in ("ALTO", "MEDIO"):
        tests = [_test(cols, c, op, t) for c, op, t in rules.get(level, [])]
        if not tests:
            continue
        cond = reduce(lambda a, b: a | b, tests)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.lit("BAJO") if expr is None else expr.otherwise(F.lit("BAJO"))


def label_risk(panel: DataFrame, rules: dict = RISK_RULES, out: str = "nivel_riesgo") -> DataFrame:
    return panel.withColumn(out, risk_label(panel.columns, rules))


def risk_code(c: str = "nivel_riesgo") -> Column:
    """BAJO 0, MEDIO 1, ALTO 2; anything else null."""
    mapping = F.create_map(*[x for i, lvl in enumerate(RISK_LEVELS) for x in (F.lit(lvl), F.lit(i))])
    return F.try_element_at(mapping, F.col(c))


def risk_name(c: str | Column) -> Column:
    """Inverse of ``risk_code``."""
    arr = F.array(*[F.lit(x) for x in RISK_LEVELS])
    code = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(arr, code.cast("int") + 1)


def add_calendar(df: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Weekday (Monday 0), month and day of year."""
    d = F.col(date_col)
    return df.withColumns({
        "dia_semana": F.weekday(d).cast("int"),
        "mes": F.month(d).cast("int"),
        "dia_del_año": F.dayofyear(d).cast("int"),
    })


def series_window(keys: list[str] | None, date_col: str = "fecha"):
    keys = list(keys or [])
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(date_col)


def add_lagged_means(df: DataFrame, cols: list[str] = MA7_COLUMNS, n: int = 7,
                     keys: list[str] | None = None, date_col: str = "fecha") -> DataFrame:
    """``<c>_ma7``: mean of up to ``n`` previous rows (never the current one); 0 on the first row.

    Frames count rows, so the input must be gap-free (a spine-based panel is).
    """
    w = series_window(keys, date_col).rowsBetween(-n, -1)
    return df.withColumns({
        f"{c}_ma7": F.coalesce(F.avg(F.col(c)).over(w), F.lit(0.0))
        for c in cols if c in df.columns
    })


def filter_active_days(panel: DataFrame,
                       count_cols=("acled_region_n_eventos", "gdelt_n_eventos",
                                   "maritime_n_incidentes", "ukmto_n_incidentes")) -> DataFrame:
    """Days on which any of the source counts is above 0."""
    present = [c for c in count_cols if c in panel.columns]
    if not present:
        return panel.limit(0)
    return panel.filter(reduce(lambda a, b: a | b, [F.col(c) > 0 for c in present]))


def runs_of_days(days: DataFrame, keys: list[str], date_col: str = "fecha",
                 out: str = "run") -> DataFrame:
    """Mark each longest run of consecutive dates of a series with a date of its own.

    ``days`` has one row per series and date.
    """
    place = F.row_number().over(series_window(keys, date_col))
    return days.withColumn(out, F.date_sub(date_col, place))
