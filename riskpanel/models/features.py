"""Feature preparation: column cleaning, encodings, ordered splits, scalers and shock features.

Statistics are fitted on training rows only and returned as small Python objects (one number
per feature), then applied everywhere as Column arithmetic, so scoring stays JVM-side.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskpanel.operators.panel import risk_code, series_window
from riskpanel.presets import BINARY_COLUMNS, DROP_COLUMNS, LOG_COLUMNS

FEATURES = [
    "acled_region_n_eventos", "acled_region_n_violentos", "acled_region_fatalities",
    "acled_region_n_explosions", "acled_hormuz_n_eventos", "acled_hormuz_n_violentos",
    "gdelt_n_eventos", "gdelt_goldstein_mean", "gdelt_goldstein_min", "gdelt_n_conflicto",
    "maritime_n_incidentes", "maritime_severidad_max", "maritime_n_hormuz",
    "maritime_n_ataques_directos", "ukmto_n_incidentes", "ukmto_n_attacks", "dia_semana", "mes",
    "acled_hormuz_n_violentos_ma7", "acled_region_n_explosions_ma7", "gdelt_n_conflicto_ma7",
    "maritime_severidad_sum_ma7", "maritime_n_incidentes_ma7", "ukmto_n_attacks_ma7",
]
SHOCK_FEATURES = [
    "indice_letalidad", "letalidad_ma7", "shock_letalidad", "acled_region_fatalities_lag1",
    "gdelt_n_eventos_lag1", "shock_letalidad_lag1",
]


def clean_features(panel: DataFrame, label: str = "nivel_riesgo") -> DataFrame:
    """Drop redundant columns, log1p skewed ones, binarise sparse ones, encode the label."""
    df = panel.drop(*[c for c in DROP_COLUMNS if c in panel.columns])
    df = df.withColumns({c: F.log1p(F.col(c).cast("double")) for c in LOG_COLUMNS
                         if c in df.columns})
    df = df.withColumns({c: (F.col(c) > 0).cast("double") for c in BINARY_COLUMNS
                         if c in df.columns})
    return df.withColumn("target", risk_code(label).cast("int"))


def temporal_split(df: DataFrame, train: float = 0.6, val: float = 0.2,
                   keys: list[str] | None = None, date_col: str = "fecha",
                   out: str = "split") -> DataFrame:
    """First floor(train*n) dates train, next floor(val*n) validate, the rest test, per series.

    Ranks are taken over the (already daily) rows of each series.
    """
    keys = list(keys or [])
    w = series_window(keys, date_col)
    wn = Window.partitionBy(*keys) if keys else Window.partitionBy()
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(wn)
    n_train = F.floor(n * train)
    n_val = F.floor(n * val)
    return df.withColumn(out, F.when(pos < n_train, "train")
                         .when(pos < n_train + n_val, "val").otherwise("test"))


def prepare(panel: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Cleaned, encoded and split panel (not yet scaled): fecha, split, target, features."""
    df = temporal_split(clean_features(panel))
    return df.select("fecha", "split", "target", *[F.col(c).cast("double") for c in features])


@dataclass
class Scaler:
    """Per-feature shift and scale fitted on training rows: x -> (x - shift) / scale."""
    features: list[str]
    shift: list[float]
    scale: list[float]
    kind: str = "standard"

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: (F.col(c) - F.lit(m)) / F.lit(s)
            for c, m, s in zip(self.features, self.shift, self.scale)
        })

    @classmethod
    def from_df(cls, df: DataFrame) -> "Scaler":
        """Reload a saved scaler table (position, feature, shift, scale, kind)."""
        rows = sorted(df.collect(), key=lambda r: r.position)
        return cls([r.feature for r in rows], [r.shift for r in rows], [r.scale for r in rows],
                   rows[0].kind if rows else "standard")

    def to_df(self, spark):
        return spark.createDataFrame(
            [(i, c, float(m), float(s), self.kind) for i, (c, m, s) in
             enumerate(zip(self.features, self.shift, self.scale))],
            "position int, feature string, shift double, scale double, kind string")


def fit_standard(train: DataFrame, features: list[str]) -> Scaler:
    """Mean and population deviation per feature; a constant feature gets scale 1."""
    return _standard(train.agg(*_moments(features)).first(), features)


def fit_standard_by(train: DataFrame, features: list[str], by: str) -> dict[int, Scaler]:
    """``fit_standard`` for the rows of each value of ``by``, in one pass."""
    return {row[by]: _standard(row, features)
            for row in train.groupBy(by).agg(*_moments(features)).collect()}


def _moments(features: list[str]) -> list[Column]:
    return [*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]]


def _standard(row: Row, features: list[str]) -> Scaler:
    shift = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    scale = [float(row[f"s{i}"] or 0.0) for i in range(len(features))]
    return Scaler(features, shift, [s if s > 0 else 1.0 for s in scale], "standard")


def fit_minmax(train: DataFrame, features: list[str]) -> Scaler:
    """Train minimum and range per feature (unclipped); a zero range counts as 1."""
    row = train.agg(*[F.min(c).alias(f"a{i}") for i, c in enumerate(features)],
                    *[F.max(c).alias(f"b{i}") for i, c in enumerate(features)]).first()
    lo = [float(row[f"a{i}"] or 0.0) for i in range(len(features))]
    rng = [float((row[f"b{i}"] or 0.0) - (row[f"a{i}"] or 0.0)) for i in range(len(features))]
    return Scaler(features, lo, [r if r != 0 else 1.0 for r in rng], "minmax")


def shock_features(prepared: DataFrame, keys: list[str] | None = None,
                   date_col: str = "fecha") -> DataFrame:
    """Lagged lethality-shock features; warm-up rows with any null are dropped.

    ``acled_region_fatalities`` is used as given (already log1p in the model recipes).
    """
    w = series_window(keys, date_col)
    last7 = w.rowsBetween(-6, 0)
    idx = F.col("acled_region_fatalities") / (F.col("acled_region_n_eventos") + 1)
    df = prepared.withColumn("indice_letalidad", idx)
    df = df.withColumn("letalidad_ma7", F.when(
        F.count("indice_letalidad").over(last7) == 7, F.avg("indice_letalidad").over(last7)))
    df = df.withColumn("shock_letalidad", F.lag("indice_letalidad").over(w)
                       / (F.lag("letalidad_ma7").over(w) + 1e-6))
    df = df.withColumns({
        "acled_region_fatalities_lag1": F.lag("acled_region_fatalities").over(w),
        "gdelt_n_eventos_lag1": F.lag("gdelt_n_eventos").over(w),
        "shock_letalidad_lag1": F.lag("shock_letalidad").over(w),
    })
    return df.na.drop(subset=SHOCK_FEATURES)


def same_day_shock(df: DataFrame, fatalities: str, events: str, keys=None,
                   date_col: str = "fecha", target: str | None = "target") -> DataFrame:
    """Same-day shock: index / (its strict 7-row mean + 1e-6), plus the previous row's target."""
    w = series_window(keys, date_col)
    last7 = w.rowsBetween(-6, 0)
    idx = F.col(fatalities) / (F.col(events) + 1)
    out = df.withColumn("indice_letalidad", idx).withColumn("letalidad_ma7", F.when(
        F.count("indice_letalidad").over(last7) == 7, F.avg("indice_letalidad").over(last7)))
    out = out.withColumn("shock_letalidad",
                         F.col("indice_letalidad") / (F.col("letalidad_ma7") + 1e-6))
    if target:
        out = out.withColumn("target_lag1", F.lag(target).over(w).cast("double"))
    return out


def anova_f(train: DataFrame, features: list[str], label: str = "target") -> list[float]:
    """One-way ANOVA F per feature, (SSB/(c-1)) / (SSW/(n-c)); undefined gives NaN."""
    return _f_scores(train.groupBy(label).agg(*_power_sums(features)).collect(), features)


def anova_f_by(train: DataFrame, features: list[str], by: str, label: str = "target"
               ) -> dict[int, list[float]]:
    """``anova_f`` for the rows of each value of ``by``, in one pass."""
    stats = defaultdict(list)
    for row in train.groupBy(by, label).agg(*_power_sums(features)).collect():
        stats[row[by]].append(row)
    return {key: _f_scores(rows, features) for key, rows in stats.items()}


def _power_sums(features: list[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(f"s{i}") for i, c in enumerate(features)],
            *[F.sum(F.col(c) * F.col(c)).alias(f"q{i}") for i, c in enumerate(features)]]


def _f_scores(stats: list[Row], features: list[str]) -> list[float]:
    c = len(stats)
    n = sum(r["n"] for r in stats)
    out = []
    for i in range(len(features)):
        total = sum(r[f"s{i}"] for r in stats)
        grand = total / n if n else 0.0
        ssb = sum(r["n"] * (r[f"s{i}"] / r["n"] - grand) ** 2 for r in stats)
        ssw = sum(r[f"q{i}"] - r[f"s{i}"] ** 2 / r["n"] for r in stats)
        ssw = max(ssw, 0.0)
        if c < 2 or n - c <= 0 or ssw == 0:
            out.append(math.inf if ssw == 0 and ssb > 0 and c > 1 else math.nan)
        else:
            out.append((ssb / (c - 1)) / (ssw / (n - c)))
    return out


def select_k_best(scores: list[float], features: list[str], k: int) -> list[str]:
    """The k highest scores (undefined scores rank last; ties keep the later feature)."""
    clean = [(-math.inf if math.isnan(s) else s, i) for i, s in enumerate(scores)]
    chosen = sorted(sorted(clean, key=lambda t: t[1]), key=lambda t: t[0])[-k:]
    return [features[i] for _, i in sorted(chosen, key=lambda t: t[1])]


def vector_of(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])
