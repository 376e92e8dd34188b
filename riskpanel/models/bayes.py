"""Naive Bayes classifiers fitted with one grouped aggregate and scored with Column arithmetic.

Fitting reduces the training rows to per-class moments (classes x features numbers) on the
executors; only those reach the driver.  Scoring is a closed-form expression per class, so it
runs inside whole-stage code generation on any number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.models.metrics import CLASSES, argmax_lowest
from riskpanel.session import materialize


@dataclass
class GaussianNB:
    features: list[str]
    classes: list[int]
    means: dict[int, list[float]]
    variances: dict[int, list[float]]
    priors: dict[int, float]

    def log_scores(self) -> list[Column]:
        out = []
        for c in self.classes:
            if self.priors.get(c, 0.0) <= 0 or c not in self.means:
                out.append(F.lit(None).cast("double"))
                continue
            s = F.lit(math.log(self.priors[c]))
            for f, m, v in zip(self.features, self.means[c], self.variances[c]):
                s = s + F.lit(-0.5 * math.log(2 * math.pi * v)) \
                    - (F.col(f) - F.lit(m)) * (F.col(f) - F.lit(m)) / F.lit(2 * v)
            out.append(s)
        return out

    def predict(self, df: DataFrame, out: str = "pred") -> DataFrame:
        return _argmax_columns(df, self.log_scores(), out)

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Posterior per class: prior times likelihood, normalised (log-sum-exp)."""
        scores = self.log_scores()
        tmp = df.withColumns({f"__s{i}": s for i, s in enumerate(scores)})
        mx = F.greatest(*[F.col(f"__s{i}") for i in range(len(scores))])
        tmp = tmp.withColumn("__mx", mx)
        ex = [F.coalesce(F.exp(F.col(f"__s{i}") - F.col("__mx")), F.lit(0.0))
              for i in range(len(scores))]
        tmp = tmp.withColumns({f"__e{i}": e for i, e in enumerate(ex)})
        tot = sum((F.col(f"__e{i}") for i in range(len(scores))), F.lit(0.0))
        probs = tmp.withColumns({f"p{i}": F.col(f"__e{i}") / tot for i in range(len(scores))}) \
            .drop(*[f"__s{i}" for i in range(len(scores))], *[f"__e{i}" for i in range(len(scores))],
                  "__mx")
        return materialize(probs)

    def to_rows(self):
        return [(c, f, float(self.means[c][i]), float(self.variances[c][i]),
                 float(self.priors.get(c, 0.0)))
                for c in self.classes if c in self.means for i, f in enumerate(self.features)]


def _argmax_columns(df: DataFrame, scores: list[Column], out: str) -> DataFrame:
    """Scores go into their own columns first, so each is computed once per row."""
    names = [f"__score{i}" for i in range(len(scores))]
    tmp = df.withColumns(dict(zip(names, scores)))
    scored = tmp.withColumn(out, argmax_lowest([F.col(n) for n in names])).drop(*names)
    return materialize(scored)


def inverse_frequency_priors(counts: dict[int, int], classes=CLASSES) -> dict[int, float]:
    """(1/n_c) / sum over present classes of (1/n_k); absent classes get 0."""
    inv = {c: 1.0 / counts[c] for c in classes if counts.get(c, 0) > 0}
    tot = sum(inv.values())
    return {c: inv.get(c, 0.0) / tot for c in classes}


def fit_gaussian_nb(train: DataFrame, features: list[str], label: str = "target",
                    priors: dict[int, float] | None = None, var_smoothing: float = 1e-9
                    ) -> GaussianNB:
    """Per-class mean and population variance, plus var_smoothing x the largest feature variance."""
    per = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(features)],
    ).collect()
    overall = train.agg(*[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(features)]).first()
    eps = var_smoothing * max([float(overall[f"v{i}"] or 0.0) for i in range(len(features))]
                              + [0.0])
    means, variances, counts = {}, {}, {}
    for r in per:
        c = int(r[label])
        counts[c] = r["n"]
        means[c] = [float(r[f"m{i}"]) for i in range(len(features))]
        variances[c] = [float(r[f"v{i}"] or 0.0) + eps for i in range(len(features))]
    if eps == 0:
        variances = {c: [v if v > 0 else 1e-300 for v in vs] for c, vs in variances.items()}
    pri = priors if priors is not None else inverse_frequency_priors(counts)
    return GaussianNB(list(features), list(CLASSES), means, variances, pri)


@dataclass
class ComplementNB:
    features: list[str]
    classes: list[int]
    weights: dict[int, list[float]]

    def predict(self, df: DataFrame, out: str = "pred") -> DataFrame:
        scores = []
        for c in self.classes:
            if c not in self.weights:
                scores.append(F.lit(None).cast("double"))
                continue
            s = F.lit(0.0)
            for f, w in zip(self.features, self.weights[c]):
                s = s + F.col(f) * F.lit(w)
            scores.append(s)
        return _argmax_columns(df, scores, out)


def fit_complement_nb(train: DataFrame, features: list[str], label: str = "target",
                      alpha: float = 1.0) -> ComplementNB:
    """w_cj = -ln(comp_cj / sum_j comp_cj), comp_cj = alpha + sum of feature j outside class c."""
    per = train.groupBy(label).agg(*[F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]) \
        .collect()
    sums = {int(r[label]): [float(r[f"s{i}"] or 0.0) for i in range(len(features))] for r in per}
    total = [sum(v[i] for v in sums.values()) for i in range(len(features))]
    weights = {}
    for c, s in sums.items():
        comp = [alpha + total[i] - s[i] for i in range(len(features))]
        tot = sum(comp)
        weights[c] = [-math.log(x / tot) for x in comp]
    return ComplementNB(list(features), list(CLASSES), weights)


# ---------------------------------------------------------------- one model per series

def fit_series(train: DataFrame, key: str, features: list[str], label: str = "target",
               var_smoothing: float = 1e-9) -> DataFrame:
    """Scaling and Gaussian naive Bayes of each series from its own training rows, as a table.

    One row per series and class that it has: the series' ``shift`` and ``scale``, and the class'
    ``prior`` (by inverse frequency), ``mean`` and ``variance`` of the scaled features.  Two grouped
    aggregates fit any number of series.
    """
    def moments(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.avg(f) for f in features)).alias("mean"),
            F.array(*(F.var_pop(f) for f in features)).alias("variance"))

    overall = moments(train, key).select(
        key, F.col("mean").alias("shift"),
        F.transform("variance", lambda v: F.when(v > 0, F.sqrt(v)).otherwise(1.0)).alias("scale"))
    scaled = scale_series(train, overall, key, features)
    least = moments(scaled, key).select(key, (F.array_max("variance") * var_smoothing).alias("least"))
    classes = moments(scaled, key, label).join(least, key)
    share = (1 / F.col("n")) / F.sum(1 / F.col("n")).over(Window.partitionBy(key))
    return classes.join(overall, key).select(
        key, label, share.alias("prior"), "mean", F.transform(
            "variance", lambda v: F.greatest(v + F.col("least"), F.lit(1e-300))).alias("variance"),
        "shift", "scale")


def scale_series(rows: DataFrame, scales: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Each feature in the units of its own series."""
    joined = rows.join(scales.select(key, "shift", "scale").distinct(), key)
    return joined.withColumns({f: (F.col(f) - F.get("shift", F.lit(i))) / F.get("scale", F.lit(i))
                               for i, f in enumerate(features)}).drop("shift", "scale")


def predict_series(rows: DataFrame, fitted: DataFrame, key: str, order: str, features: list[str],
                   label: str = "target") -> DataFrame:
    """The likeliest class of each row, ties to the lower one, as ``key``, ``order`` and ``pred``."""
    model = fitted.select(key, F.col(label).alias("__class"), "prior", "mean", "variance")
    score = F.log("prior")
    for i, f in enumerate(features):
        m, v = F.get("mean", F.lit(i)), F.get("variance", F.lit(i))
        score = score - 0.5 * F.log(2 * math.pi * v) - (F.col(f) - m) * (F.col(f) - m) / (2 * v)
    return scale_series(rows, fitted, key, features).join(model, key) \
        .groupBy(key, order).agg(F.max(F.struct(score, -F.col("__class"))).alias("best")) \
        .select(key, order, (-F.col("best.col2")).alias("pred"))
