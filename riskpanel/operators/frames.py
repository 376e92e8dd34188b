"""General frame operators: unions with source tags, coercion, counts, crosstabs and pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.columns import nan_to_null, text_to_double, text_to_long


def union_sources(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union-all aligned by column name (missing columns become null), each row tagged."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames")
    return out


def coerce_types(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Typed columns from text: numbers and dates that do not parse become null; NaN is null;
    a boolean is true only when its lower-cased text is ``true``.

    ``spec`` maps column to one of double, long, int, date (yyyy-MM-dd), yyyymmdd, boolean.
    """
    def conv(c: str, kind: str) -> Column:
        x = F.col(c)
        if kind == "double":
            return text_to_double(x.cast("string"))
        if kind in ("long", "int"):
            v = text_to_long(x.cast("string"))
            return v if kind == "long" else v.try_cast("int")
        if kind == "date":
            return F.try_to_date(x.cast("string"), "yyyy-MM-dd")
        if kind == "yyyymmdd":
            return F.try_to_date(F.lpad(x.cast("string"), 8, "0"), "yyyyMMdd")
        if kind == "boolean":
            return F.coalesce(F.lower(x.cast("string")) == F.lit("true"), F.lit(False))
        raise ValueError(kind)

    return df.withColumns({c: conv(c, k) for c, k in spec.items() if c in df.columns})


def value_counts(df: DataFrame, col: str, by: list[str] | None = None, top: int | None = None,
                 by_value: bool = False) -> DataFrame:
    """Non-null frequencies (per ``by`` group), ranked by count (ties by value) or by value."""
    by = list(by or [])
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col(col)] if by_value else [F.desc("n"), F.col(col)]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top) if top else ranked


def crosstab_counts(df: DataFrame, row: str, col: str, values: list) -> DataFrame:
    """Zero-filled counts of ``row`` x ``col`` over a fixed list of column values."""
    return df.groupBy(row).pivot(col, values).count().na.fill(0)


def pivot_mean(df: DataFrame, row: str, col: str, value: str, values: list) -> DataFrame:
    """Mean of ``value`` for each ``row`` x ``col`` cell; empty cells stay null."""
    return df.groupBy(row).pivot(col, values).agg(F.avg(value))


def complete_domain(domain: DataFrame, df: DataFrame, on: list[str], fill: dict | None = None
                    ) -> DataFrame:
    """Reindex a result onto a fixed domain (months, weekdays...), filling missing cells."""
    out = domain.join(df, on, "left")
    return out.na.fill(fill) if fill else out


def latest_row(df: DataFrame, keys: list[str], date_col: str = "fecha") -> DataFrame:
    """The most recent row per key, as one aggregate (no window over whole groups)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(date_col)).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others])


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any of the columns."""
    clean = df
    for c in cols:
        clean = clean.filter(nan_to_null(F.col(c)).isNotNull()) if dict(df.dtypes).get(c) in (
            "double", "float") else clean.filter(F.col(c).isNotNull())
    return clean
