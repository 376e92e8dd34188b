"""Column profiles: summaries, histograms, box statistics, correlations and feature health.

Wide tables are turned long once (``melt``), so every statistic is a single grouped aggregate
keyed by column name, whatever the number of columns.  Correlations merge per-partition
co-moment matrices computed with NumPy, so no pair of rows is ever emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.session import materialize


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def melt(df: DataFrame, cols: list[str], keep: list[str] | None = None,
         name: str = "column", value: str = "v") -> DataFrame:
    """Long format: one row per input row and column, values as double."""
    keep = list(keep or [])
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias(value))
                    for c in cols])
    return df.select(*keep, F.explode(arr).alias("__x")).select(
        *keep, f"__x.{name}", f"__x.{value}")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max per column."""
    long = melt(df, cols).filter(F.col("v").isNotNull())
    return long.groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
        F.max("v").alias("max"),
    ).select("column", "count", "mean", "std", "min",
             F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
             "max")


def exact_quantiles(df: DataFrame, by: list[str], value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Row count ``n`` and exact, linearly interpolated quantiles of a large column per group.

    Equal values are counted first, then sorted over many tasks.  The row totals of those sorted
    parts tell which of them hold the wanted ranks, and only these are ranked row by row.  So no task
    holds all values of a group, however large it is.  Null values are left out; a group
    without any value has no row.  Groups with a null key count like others.
    """
    key = F.struct(*by)
    counts = df.filter(F.col(value).isNotNull()) \
        .groupBy(key.alias("key"), F.col(value).cast("double").alias("v")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    # the checkpoint fixes which values lie in which part
    parts = materialize(counts.repartitionByRange("key", "v")
                        .withColumn("part", F.spark_partition_id()))
    group = Window.partitionBy("key")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("key", "part").agg(F.sum("rows").alias("held")) \
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))) \
        .withColumn("n", F.sum("held").over(group))
    ranks = [(name, q * (F.col("n") - 1)) for name, q in quantiles.items()]

    def holds(start, size):
        return [(F.floor(r) < start + size) & (F.ceil(r) >= start) for _, r in ranks]

    wanted = totals.filter(F.array_contains(F.array(*holds(F.col("before"), F.col("held"))), True)) \
        .select(F.col("key").alias("in_key"), F.col("part").alias("in_part"), "before", "n")
    within = Window.partitionBy("key", "part").orderBy("v")
    ranked = parts.join(wanted, F.col("key").eqNullSafe(F.col("in_key"))
                        & (F.col("part") == F.col("in_part"))) \
        .withColumn("start", F.col("before") + F.sum("rows").over(within) - F.col("rows"))

    def at(rank):
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("start") + F.col("rows")),
                            F.col("v")))

    ends = ranked.groupBy("key", "n").agg(*(
        F.struct(at(F.floor(r)).alias("low"), at(F.ceil(r)).alias("high")).alias(name)
        for name, r in ranks))
    return ends.select("key.*", "n", *(
        (F.col(f"{name}.low") + (r - F.floor(r)) * (F.col(f"{name}.high") - F.col(f"{name}.low")))
        .alias(name) for name, r in ranks))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins per column; the last bin also holds the maximum; empty bins are kept."""
    long = melt(df, cols).filter(F.col("v").isNotNull())
    stats = long.groupBy("column").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    stats = stats.select(
        "column",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One row per column: a bounded side, broadcast.
    j = long.join(F.broadcast(stats), "column")
    b0 = F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int")
    def lower(b):
        return F.col("lo") + b * F.col("width")

    b1 = F.when(F.col("v") < lower(b0), b0 - 1).when(F.col("v") >= lower(b0 + 1), b0 + 1) \
        .otherwise(b0)
    counts = j.select("column", F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1)).alias("bin")) \
        .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("column", "lo", "width",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def box_stats(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Per group and column: quartiles, IQR, whiskers at the last points within 1.5 IQR, outliers."""
    long = melt(df, cols, [by]).filter(F.col("v").isNotNull())
    q = long.groupBy(by, "column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
    ).select(by, "column", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = long.join(q, [by, "column"]).groupBy(by, "column").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
    )
    out = q.join(w, [by, "column"])
    outliers = long.join(out.select(by, "column", "whisker_low", "whisker_high"), [by, "column"]) \
        .groupBy(by, "column").agg(F.count_if(
            (F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))
        ).alias("n_outliers"))
    return out.join(outliers, [by, "column"]).select(
        by, "column", F.col("n").cast("long"), "q1", "median", "q3", "iqr", "whisker_low",
        "whisker_high", F.col("n_outliers").cast("long"))


_MOMENTS = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("sx", T.DoubleType()),
    T.StructField("sy", T.DoubleType()), T.StructField("sxx", T.DoubleType()),
    T.StructField("syy", T.DoubleType()), T.StructField("sxy", T.DoubleType()),
    T.StructField("minx", T.DoubleType()), T.StructField("maxx", T.DoubleType()),
    T.StructField("miny", T.DoubleType()), T.StructField("maxy", T.DoubleType()),
])


def _partial_moments(shift: list[float], pairs: list[tuple[int, int]]):
    shift_arr = np.asarray(shift, dtype=float)
    pi = np.array([p[0] for p in pairs], dtype=int)
    pj = np.array([p[1] for p in pairs], dtype=int)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(shift_arr)
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sy = np.zeros((k, k))
        sxx = np.zeros((k, k)); syy = np.zeros((k, k)); sxy = np.zeros((k, k))
        mn = np.full((k, k), np.inf); mx = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift_arr
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            sx += x0.T @ mf
            sy += mf.T @ x0
            sxx += (x0 * x0).T @ mf
            syy += mf.T @ (x0 * x0)
            sxy += x0.T @ x0
            # min and max of column a over the rows where column b is also present
            for a in range(k):
                both = m[:, [a]] & m
                xa = x[:, [a]]
                mn[a] = np.minimum(mn[a], np.where(both, xa, np.inf).min(axis=0))
                mx[a] = np.maximum(mx[a], np.where(both, xa, -np.inf).max(axis=0))
            seen = True
        if not seen:
            return
        yield pd.DataFrame({
            "i": pi, "j": pj, "n": n[pi, pj], "sx": sx[pi, pj], "sy": sy[pi, pj],
            "sxx": sxx[pi, pj], "syy": syy[pi, pj], "sxy": sxy[pi, pj],
            "minx": mn[pi, pj], "maxx": mx[pi, pj], "miny": mn[pj, pi], "maxy": mx[pj, pi],
        })

    return run


def correlations(df: DataFrame, cols: list[str], pairs: list[tuple[str, str]] | None = None
                 ) -> DataFrame:
    """Pearson correlation per column pair over rows where both are non-null.

    Null when either column is constant over those rows or fewer than 2 rows remain.  Each task
    reduces its rows to co-moment matrices (NumPy), which are summed per pair; values are shifted
    by the column means first so the sums stay well conditioned.
    """
    idx = {c: i for i, c in enumerate(cols)}
    if pairs is None:
        pairs = [(a, b) for a in cols for b in cols]
    ip = [(idx[a], idx[b]) for a, b in pairs]
    wide = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = wide.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(len(cols))]).first()
    shift = [float(means[i]) if means[i] is not None else 0.0 for i in range(len(cols))]
    parts = wide.mapInPandas(_partial_moments(shift, ip), _MOMENTS)
    tot = parts.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    defined = (n >= 2) & (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy"))
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    names = F.array(*[F.lit(c) for c in cols])
    return tot.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                      F.element_at(names, F.col("j") + 1).alias("col_b"), r.alias("r"))


def feature_health(df: DataFrame, cols: list[str]) -> DataFrame:
    """Zero share, sample variance and bias-adjusted skewness (as pandas computes it)."""
    long = melt(df, cols).filter(F.col("v").isNotNull())
    agg = long.groupBy("column").agg(
        F.avg(F.when(F.col("v") == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.var_samp("v").alias("variance"),
        F.skewness("v").alias("g1"),
        F.count("v").alias("n"),
    )
    n = F.col("n").cast("double")
    adj = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return agg.select(
        "column", "zero_share", "variance",
        (F.col("variance") == 0).alias("zero_variance"),
        F.when((F.col("variance") > 0) & (n > 2), adj).alias("skewness"),
    )


def rank_by(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """Adds a 1-based rank over an already aggregated (small) table."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
