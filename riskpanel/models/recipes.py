"""Model recipes: preprocessing fitted on training rows plus a classifier, scoring any rows.

Each recipe's ``fit`` sees training rows only and returns a fitted object whose ``predict``
adds ``pred`` (0 BAJO, 1 MEDIO, 2 ALTO) to any DataFrame carrying the raw feature columns,
so every model carries its own preprocessing.  Rows carry ``rid`` (a unique long, the day
number for panels) which also breaks distance ties towards earlier days.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.models import bayes, features as FE, neighbors as NB
from riskpanel.models.metrics import CLASSES
from riskpanel.session import materialize, scratch_path, write_table


def class_weights(train: DataFrame, label: str = "target") -> dict[int, float]:
    """Balanced weights n / (classes * n_c) for the classes present."""
    return balanced_weights({int(r[label]): r["n"] for r in train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n")).collect()})


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    n = sum(counts.values())
    return {c: n / (len(counts) * m) for c, m in counts.items()}


def stable_order(df: DataFrame, key: str = "rid", partitions: int | None = None) -> DataFrame:
    """Rows hash-partitioned and sorted by a unique key, so seeded samplers see the same rows
    in the same order on every run (bagging and k-means seeding depend on row order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.coalesce(1) if n == 1 else df.repartition(n, key)
    return dealt.sortWithinPartitions(key)


def with_weights(df: DataFrame, weights: dict[int, float], label: str = "target",
                 out: str = "w") -> DataFrame:
    m = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
    return df.withColumn(out, F.coalesce(F.element_at(m, F.col(label)), F.lit(0.0)))


# ---------------------------------------------------------------- naive Bayes

@dataclass
class FittedGaussian:
    scaler: FE.Scaler
    model: bayes.GaussianNB

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.predict(self.scaler.apply(df))


def fit_gaussian(train: DataFrame, features: list[str], scaling: str = "standard"
                 ) -> FittedGaussian:
    fit = FE.fit_standard if scaling == "standard" else FE.fit_minmax
    scaler = fit(train, features)
    return FittedGaussian(scaler, bayes.fit_gaussian_nb(scaler.apply(train), features))


@dataclass
class FittedComplement:
    scaler: FE.Scaler
    model: bayes.ComplementNB

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.predict(self.scaler.apply(df))


def fit_complement(train: DataFrame, features: list[str]) -> FittedComplement:
    scaler = FE.fit_minmax(train, features)
    return FittedComplement(scaler, bayes.fit_complement_nb(scaler.apply(train), features))


# ---------------------------------------------------------------- neighbours

@dataclass
class FittedKnn:
    scaler: FE.Scaler | None
    train: DataFrame
    features: list[str]
    k: int
    metric: str

    def predict(self, df: DataFrame) -> DataFrame:
        q = self.scaler.apply(df) if self.scaler else df
        nb = NB.nearest(q, self.train, self.features, self.k, [self.metric], qid="rid",
                        tid="rid", order="rid")
        pred = NB.vote(nb).select(F.col("qid").alias("rid"), F.col("pred"))
        return df.join(pred, "rid", "left")


def fit_knn(train: DataFrame, features: list[str], k: int, metric: str,
            scale: bool = True) -> FittedKnn:
    scaler = FE.fit_standard(train, features) if scale else None
    stored = (scaler.apply(train) if scaler else train).select("rid", "target", *features)
    return FittedKnn(scaler, stored, features, k, metric)


# ---------------------------------------------------------------- logistic regression

@dataclass
class FittedLogistic:
    scaler: FE.Scaler | None
    model: object
    features: list[str]

    def predict(self, df: DataFrame) -> DataFrame:
        q = self.scaler.apply(df) if self.scaler else df
        vec = VectorAssembler(inputCols=self.features, outputCol="__v").transform(q)
        out = self.model.transform(vec)
        return out.withColumn("pred", F.col("__pred").cast("int")).drop(
            "__v", "__pred", "__raw", "__prob")


def fit_logistic(train: DataFrame, features: list[str], penalty: str, c: float,
                 max_iter: int = 2000, scale: bool = False) -> FittedLogistic:
    """Multinomial logistic regression with balanced weights; regParam = 1 / (C * sum of weights)."""
    scaler = FE.fit_standard(train, features) if scale else None
    t = scaler.apply(train) if scaler else train
    weights = class_weights(t)
    tw = with_weights(t, weights)
    total_w = tw.agg(F.sum("w")).first()[0]
    lr = LogisticRegression(featuresCol="__v", labelCol="target", weightCol="w",
                            predictionCol="__pred", rawPredictionCol="__raw",
                            probabilityCol="__prob", family="multinomial", maxIter=max_iter,
                            regParam=1.0 / (c * total_w),
                            elasticNetParam=1.0 if penalty == "l1" else 0.0,
                            standardization=False, tol=1e-4)
    model = lr.fit(VectorAssembler(inputCols=features, outputCol="__v").transform(tw))
    return FittedLogistic(scaler, model, features)


# ---------------------------------------------------------------- shock-feature pipelines

@dataclass
class FittedKnnShock:
    selected: list[str]
    scaler: FE.Scaler
    mean: list[float]
    components: list[list[float]]
    explained: list[float]
    train: DataFrame
    k: int = 7
    metric: str = "manhattan"

    def project(self, df: DataFrame) -> DataFrame:
        z = self.scaler.apply(df)
        exprs = {}
        for i in range(len(self.components[0])):
            e = F.lit(0.0)
            for j, f in enumerate(self.selected):
                e = e + (F.col(f) - F.lit(self.mean[j])) * F.lit(self.components[j][i])
            exprs[f"pc{i}"] = e
        return z.withColumns(exprs)

    def predict(self, df: DataFrame) -> DataFrame:
        pcs = [f"pc{i}" for i in range(len(self.components[0]))]
        q = self.project(df).select("rid", *pcs)
        nb = NB.nearest(q, self.train, pcs, self.k, [self.metric], qid="rid", tid="rid",
                        order="rid")
        pred = NB.vote(nb).select(F.col("qid").alias("rid"), "pred")
        return df.join(pred, "rid", "left")


def fit_knn_shock(train: DataFrame, features: list[str], n_select: int = 15,
                  n_components: int = 10, smote_k: int = 2, k: int = 7, seed: int = 42
                  ) -> FittedKnnShock:
    """ANOVA selection -> standardise -> centred PCA -> SMOTE -> distance-weighted k-NN."""
    scores = FE.anova_f(train, features)
    selected = FE.select_k_best(scores, features, min(n_select, len(features)))
    scaler = FE.fit_standard(train, selected)
    z = scaler.apply(train)
    n_comp = min(n_components, len(selected))
    mean_row = z.agg(*[F.avg(f).alias(f) for f in selected]).first()
    mean = [float(mean_row[f] or 0.0) for f in selected]
    vec = VectorAssembler(inputCols=selected, outputCol="__v").transform(z)
    pca = PCA(k=n_comp, inputCol="__v", outputCol="__p").fit(vec)
    pc = pca.pc.toArray().tolist()
    fitted = FittedKnnShock(selected, scaler, mean, pc, list(pca.explainedVariance.toArray()),
                            None, k, "manhattan")
    projected = fitted.project(train).select("rid", "target",
                                             *[f"pc{i}" for i in range(n_comp)])
    resampled = NB.smote(projected, [f"pc{i}" for i in range(n_comp)], k=smote_k, seed=seed)
    fitted.train = resampled
    return fitted


@dataclass
class FittedForest:
    selected: list[str]
    scaler: FE.Scaler
    model: object

    def predict(self, df: DataFrame) -> DataFrame:
        z = self.scaler.apply(df)
        vec = VectorAssembler(inputCols=self.selected, outputCol="__v").transform(z)
        out = self.model.transform(vec)
        keep = df.columns
        return out.select(*[F.col(c) for c in keep], F.col("__pred").cast("int").alias("pred"))

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Add the probabilities ``p0``, ``p1`` and ``p2``; a class that training lacked has 0."""
        vec = VectorAssembler(inputCols=self.selected, outputCol="__v").transform(
            self.scaler.apply(df).select(*self.selected, F.struct(*df.columns).alias("__row")))
        out = self.model.transform(vec).withColumn("__prob", vector_to_array("__prob"))
        return out.select("__row.*", *(F.coalesce(F.get("__prob", F.lit(c)), F.lit(0.0))
                                       .alias(f"p{c}") for c in CLASSES))

    def importances(self) -> list[tuple[str, float]]:
        imp = self.model.featureImportances.toArray().tolist()
        return sorted(zip(self.selected, imp), key=lambda t: (-t[1], t[0]))


def fit_forest(train: DataFrame, features: list[str], n_select: int = 15, trees: int = 200,
               depth: int = 8, smote_k: int = 5, seed: int = 42) -> FittedForest:
    """ANOVA selection -> standardise -> SMOTE + Tomek links -> class-weighted random forest."""
    scores = FE.anova_f(train, features)
    selected = FE.select_k_best(scores, features, min(n_select, len(features)))
    scaler = FE.fit_standard(train, selected)
    z = scaler.apply(train).select("rid", "target", *selected)
    resampled = NB.tomek_clean(NB.smote(z, selected, k=smote_k, seed=seed), selected)
    model = _forest(resampled, selected, class_weights(resampled), trees, depth, seed)
    return FittedForest(selected, scaler, model)


@dataclass
class ForestSet:
    """Resampled training rows of one forest, with the preprocessing that made them."""
    selected: list[str]
    scaler: FE.Scaler
    rows: DataFrame
    columns: list[str]
    counts: dict[int, int]

    def fit(self, trees: int = 200, depth: int = 8, seed: int = 42) -> FittedForest:
        """A class-weighted forest, on as many partitions as its rows need."""
        model = _forest(self.rows, self.columns, balanced_weights(self.counts), trees, depth, seed,
                        math.ceil(sum(self.counts.values()) / ROWS_PER_PARTITION))
        return FittedForest(self.selected, self.scaler, model)


ROWS_PER_PARTITION = 20_000


def forest_sets(train: DataFrame, features: list[str], by: str, n_select: int = 15,
                smote_k: int = 5, seed: int = 42) -> dict[int, ForestSet]:
    """What ``fit_forest`` does before the fit, for the training set of each value of ``by``.

    All sets go through each step together, so the number of Spark jobs doesn't grow with them.
    """
    spark = train.sparkSession
    scores = FE.anova_f_by(train, features, by)
    picks, scalers = {}, {}
    for key, full in FE.fit_standard_by(train, features, by).items():
        selected = FE.select_k_best(scores[key], features, min(n_select, len(features)))
        picks[key] = [features.index(f) for f in selected]
        scalers[key] = FE.Scaler(selected, [full.shift[i] for i in picks[key]],
                                 [full.scale[i] for i in picks[key]])
    fitted = spark.createDataFrame(
        [(key, picks[key], s.shift, s.scale) for key, s in scalers.items()],
        f"{by} {train.schema[by].dataType.simpleString()}, pick array<int>, shift array<double>, "
        "scale array<double>")
    columns = [f"x{i}" for i in range(min(n_select, len(features)))]
    z = materialize(train.withColumn("__v", FE.vector_of(features)).join(F.broadcast(fitted), by)
                    .select(by, "rid", "target", *[
                        ((F.get("__v", F.col("pick")[i]) - F.col("shift")[i]) / F.col("scale")[i])
                        .alias(c) for i, c in enumerate(columns)]))
    resampled = NB.tomek_clean(NB.smote(z, columns, k=smote_k, seed=seed, by=[by]), columns,
                               by=[by])
    # a folder per set, so that each fit reads its own rows only
    stored = write_table(resampled.hint("rebalance", by), scratch_path(spark, "forest-sets"), [by])
    counts = {key: {} for key in scalers}
    for r in stored.groupBy(by, "target").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r[by]][r["target"]] = r["n"]
    return {key: ForestSet(scaler.features, scaler, stored.filter(F.col(by) == key), columns,
                           counts[key]) for key, scaler in scalers.items()}


class _ForestModel(RandomForestClassificationModel):
    """A forest that wraps its trees for Python only when asked.

    As a cached property, ``trees`` counts as a parameter and is read whenever a model is made,
    which takes thousands of calls to the JVM.
    """
    trees = property(lambda self: RandomForestClassificationModel.trees.func(self))


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def _forest(train: DataFrame, features: list[str], weights: dict[int, float], trees: int,
            depth: int, seed: int, partitions: int | None = None):
    vec = VectorAssembler(inputCols=features, outputCol="__v").transform(
        stable_order(with_weights(train, weights), partitions=partitions))
    return _ForestClassifier(featuresCol="__v", labelCol="target", weightCol="w",
                             predictionCol="__pred", rawPredictionCol="__raw",
                             probabilityCol="__prob", numTrees=trees, maxDepth=depth,
                             featureSubsetStrategy="sqrt", seed=seed, maxBins=128).fit(vec)


#: Weights for classes whose costs are known, instead of weights from their frequencies.
RISK_WEIGHTS = {0: 1.0, 1: 1.5, 2: 3.0}


def fit_weighted_forest(train: DataFrame, features: list[str],
                        weights: dict[int, float] = RISK_WEIGHTS, trees: int = 200, depth: int = 8,
                        seed: int = 42) -> FittedForest:
    """A forest on all standardised features with a fixed weight for each class."""
    scaler = FE.fit_standard(train, features)
    return FittedForest(features, scaler,
                        _forest(scaler.apply(train), features, weights, trees, depth, seed))
