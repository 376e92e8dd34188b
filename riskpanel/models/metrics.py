"""Classification metrics from confusion counts, for any number of models, folds or grid points.

Everything is one aggregate grouped by ``by``: predictions are reduced to confusion counts, and
precision, recall, F1, macro F1 and Cohen's kappa are Column arithmetic on those counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = [0, 1, 2]
HIGH = 2


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion(pred: DataFrame, by: list[str] | None = None, actual: str = "target",
              predicted: str = "pred") -> DataFrame:
    """Counts per (by..., actual, predicted)."""
    return pred.groupBy(*(by or []), F.col(actual).alias("actual"),
                        F.col(predicted).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def _class_sums(cm: DataFrame, by: list[str], classes: list[int]) -> DataFrame:
    a, p, n = F.col("actual"), F.col("predicted"), F.col("n")
    aggs = [F.sum(n).alias("total"), F.sum(F.when(a == p, n).otherwise(0)).alias("correct")]
    for c in classes:
        aggs += [
            F.sum(F.when((a == c) & (p == c), n).otherwise(0)).alias(f"tp{c}"),
            F.sum(F.when(a == c, n).otherwise(0)).alias(f"sup{c}"),
            F.sum(F.when(p == c, n).otherwise(0)).alias(f"pc{c}"),
        ]
    return cm.groupBy(*by).agg(*aggs) if by else cm.agg(*aggs)


def per_class(c: int) -> dict[str, Column]:
    tp, sup, pc = F.col(f"tp{c}"), F.col(f"sup{c}"), F.col(f"pc{c}")
    prec = _safe_div(tp.cast("double"), pc)
    rec = _safe_div(tp.cast("double"), sup)
    return {"precision": prec, "recall": rec, "f1": _safe_div(2 * prec * rec, prec + rec)}


def scores_from_confusion(cm: DataFrame, by: list[str] | None = None,
                          classes: list[int] = CLASSES, high: int = HIGH,
                          one_class_kappa_zero: bool = False) -> DataFrame:
    """n, accuracy, macro F1 (over classes seen in truth or prediction), high-class F1, kappa."""
    by = list(by or [])
    s = _class_sums(cm, by, classes)
    present = [((F.col(f"sup{c}") > 0) | (F.col(f"pc{c}") > 0)).cast("double") for c in classes]
    f1 = [per_class(c)["f1"] for c in classes]
    macro = reduce(lambda x, y: x + y, [f * p for f, p in zip(f1, present)]) / \
        reduce(lambda x, y: x + y, present)
    total = F.col("total").cast("double")
    po = F.col("correct") / total
    pe = reduce(lambda x, y: x + y, [F.col(f"sup{c}") * F.col(f"pc{c}") for c in classes]) / \
        (total * total)
    kappa = F.when(pe != 1, (po - pe) / (1 - pe))
    if one_class_kappa_zero:
        n_true = reduce(lambda x, y: x + y, [(F.col(f"sup{c}") > 0).cast("int") for c in classes])
        kappa = F.when(n_true <= 1, F.lit(0.0)).otherwise(kappa)
    return s.select(*by, F.col("total").cast("long").alias("n"), po.alias("accuracy"),
                    macro.alias("macro_f1"), per_class(high)["f1"].alias("high_f1"),
                    kappa.alias("kappa"))


def score(pred: DataFrame, by: list[str] | None = None, actual: str = "target",
          predicted: str = "pred", **kw) -> DataFrame:
    return scores_from_confusion(confusion(pred, by, actual, predicted), by, **kw)


def classification_report(pred: DataFrame, by: list[str] | None = None,
                          classes: list[int] = CLASSES, actual: str = "target",
                          predicted: str = "pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    by = list(by or [])
    s = _class_sums(confusion(pred, by, actual, predicted), by, classes)
    rows = []
    for c in classes:
        m = per_class(c)
        rows.append(F.struct(F.lit(str(c)).alias("label"), m["precision"].alias("precision"),
                             m["recall"].alias("recall"), m["f1"].alias("f1"),
                             F.col(f"sup{c}").cast("long").alias("support")))
    # as for macro F1, the plain mean is over classes seen in truth or prediction
    seen = {c: ((F.col(f"sup{c}") > 0) | (F.col(f"pc{c}") > 0)).cast("double") for c in classes}
    k = reduce(lambda x, y: x + y, seen.values())
    tot = F.col("total").cast("double")
    for name in ("macro", "weighted"):
        def avg(metric: str, name=name):
            parts = [per_class(c)[metric] * (F.col(f"sup{c}") if name == "weighted" else seen[c])
                     for c in classes]
            return reduce(lambda x, y: x + y, parts) / (tot if name == "weighted" else k)
        rows.append(F.struct(F.lit(f"{name} avg").alias("label"), avg("precision").alias("precision"),
                             avg("recall").alias("recall"), avg("f1").alias("f1"),
                             F.col("total").cast("long").alias("support")))
    return s.select(*by, F.explode(F.array(*rows)).alias("r")).select(*by, "r.*")


def argmax_lowest(scores: list[Column]) -> Column:
    """Index of the largest score; ties go to the lowest index; null scores never win."""
    best = F.lit(0)
    scores = [F.coalesce(s.cast("double"), F.lit(float("-inf"))) for s in scores]
    best_v = scores[0]
    for i, s in enumerate(scores[1:], start=1):
        better = s > best_v
        best = F.when(better, F.lit(i)).otherwise(best)
        best_v = F.when(better, s).otherwise(best_v)
    return best
