"""Model jobs on the labelled daily panel: preparation, fitting, evaluation and stress checks.

The label is a rule over same-day features that the models also see, so these scores measure
how well each model recovers the rule, not how well it forecasts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.models import features as FE
from riskpanel.models import metrics as ME
from riskpanel.models import neighbors as NB
from riskpanel.models import recipes as RC
from riskpanel.models.store import saved_recipe
from riskpanel.operators.ordering import gaussian
from riskpanel.operators.panel import risk_name
from riskpanel.plans.panel import PANEL_TABLES, labelled_panel
from riskpanel.presets import PROFILE_COLUMNS, RISK_LEVELS
from riskpanel.session import cached_stage, table_path, write_table

SPLITS = ["train", "val", "test"]
KNN_KS = [3, 5, 7, 9, 11, 15]
LOGISTIC_CS = [0.01, 0.1, 0.5, 1.0, 5.0, 10.0]
SHOCK_MODEL_FEATURES = FE.FEATURES + FE.SHOCK_FEATURES
WORKERS = 4


def _pool_map(fn, items, workers: int = WORKERS):
    """Run independent Spark jobs (model fits) concurrently from driver threads."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, encoded, split (unscaled) panel with a day-number row id.

    A cached stage: built once per state of the input folder, then read back by every job.
    """
    def build():
        return FE.prepare(labelled_panel(spark, root)).withColumn(
            "rid", F.unix_date("fecha").cast("long"))
    return cached_stage(spark, root, "prepared_panel", PANEL_TABLES, build)


def _scaled(spark: SparkSession, root: str) -> tuple[DataFrame, FE.Scaler]:
    p = prepared(spark, root)
    scaler = FE.fit_standard(p.filter(F.col("split") == "train"), FE.FEATURES)
    return scaler.apply(p), scaler


def feature_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Modelling table: 24 features standardised with training-only statistics, which are saved."""
    scaled, scaler = _scaled(spark, root)
    write_table(scaler.to_df(spark), table_path(spark, root, "feature_scaler"))
    return scaled.select("fecha", "split", "target", *FE.FEATURES)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, shares and the low-to-high ratio, overall and per split (all 12 cells)."""
    p = prepared(spark, root).select("split", "target")
    rows = p.unionByName(p.withColumn("split", F.lit("all")))
    counts = rows.groupBy("split", "target").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in ["all", *SPLITS]])).alias("split"),
    ).select("split", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("target"))
    full = grid.join(counts, ["split", "target"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    w = Window.partitionBy("split")
    tot = F.sum("n").over(w)
    low = F.sum(F.when(F.col("target") == 0, F.col("n"))).over(w)
    high = F.sum(F.when(F.col("target") == 2, F.col("n"))).over(w)
    return full.select("split", F.col("target").cast("int"), "n",
                       F.when(tot > 0, 100.0 * F.col("n") / tot).alias("pct"),
                       F.when(high > 0, low / high).alias("low_high_ratio"))


def month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, month): means of nine scaled features and the share of high and medium days."""
    scaled, _ = _scaled(spark, root)
    return scaled.groupBy(F.year("fecha").alias("year"), F.month("fecha").alias("mes")).agg(
        *[F.avg(c).alias(c) for c in PROFILE_COLUMNS],
        (100.0 * F.avg((F.col("target") == 2).cast("double"))).alias("pct_alto"),
        (100.0 * F.avg((F.col("target") == 1).cast("double"))).alias("pct_medio"),
        F.count(F.lit(1)).alias("n_days"),
    ).select(F.col("year").cast("int"), F.col("mes").cast("int"), *PROFILE_COLUMNS, "pct_alto",
             "pct_medio", "n_days")


def shock_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged lethality-shock features, warm-up days left out."""
    return FE.shock_features(prepared(spark, root)).select("fecha", *FE.SHOCK_FEATURES)


# ---------------------------------------------------------------- naive Bayes

def recipe(spark: SparkSession, root: str, name: str, fit: Callable):
    """A fitted model with its preprocessing, fitted and saved by the first job that needs it."""
    return saved_recipe(spark, root, name, PANEL_TABLES, fit)


def _eval_rows(spark, root):
    p = prepared(spark, root)
    return p, p.filter(F.col("split") == "train"), p.filter(F.col("split").isin("val", "test"))


def _split_scores(pred: DataFrame, **kw) -> DataFrame:
    return ME.score(pred, ["split"], **kw).select("split", "n", "accuracy", "macro_f1", "high_f1",
                                                  "kappa")


def _gaussian(spark, root):
    p, train, scored = _eval_rows(spark, root)
    fitted = gaussian_recipe(spark, root)
    return p, fitted, fitted.predict(scored)


def gaussian_recipe(spark: SparkSession, root: str) -> RC.FittedGaussian:
    train = _eval_rows(spark, root)[1]
    return recipe(spark, root, "gaussian_nb", lambda: RC.fit_gaussian(train, FE.FEATURES))


def complement_recipe(spark: SparkSession, root: str) -> RC.FittedComplement:
    train = _eval_rows(spark, root)[1]
    return recipe(spark, root, "complement_nb", lambda: RC.fit_complement(train, FE.FEATURES))


def naive_bayes_eval(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes with inverse-frequency priors: validation and test metrics."""
    _, fitted, pred = _gaussian(spark, root)
    model_rows = spark.createDataFrame(fitted.model.to_rows(),
                                       "target int, feature string, mean double, var double, "
                                       "prior double")
    write_table(model_rows, table_path(spark, root, "model_gaussian_nb"))
    write_table(fitted.scaler.to_df(spark), table_path(spark, root, "model_gaussian_nb_scaler"))
    write_table(ME.classification_report(pred, ["split"]),
                table_path(spark, root, "gaussian_nb_report"))
    write_table(ME.confusion(pred, ["split"]), table_path(spark, root, "gaussian_nb_confusion"))
    return _split_scores(pred)


def complement_nb_eval(spark: SparkSession, root: str) -> DataFrame:
    """Complement naive Bayes on min-max scaled features: validation and test metrics."""
    _, _, scored = _eval_rows(spark, root)
    fitted = complement_recipe(spark, root)
    rows = [(c, f, float(w)) for c, ws in fitted.model.weights.items()
            for f, w in zip(fitted.model.features, ws)]
    write_table(spark.createDataFrame(rows, "target int, feature string, weight double"),
                table_path(spark, root, "model_complement_nb"))
    write_table(fitted.scaler.to_df(spark), table_path(spark, root, "model_complement_nb_scaler"))
    return _split_scores(fitted.predict(scored))


def nb_error_days(spark: SparkSession, root: str) -> DataFrame:
    """Validation days the Gaussian model gets wrong, with four raw panel context values."""
    _, _, pred = _gaussian(spark, root)
    wrong = pred.filter((F.col("split") == "val") & (F.col("pred") != F.col("target")))
    panel = labelled_panel(spark, root).select(
        "fecha", "gdelt_n_eventos", "gdelt_goldstein_min", "ukmto_n_incidentes",
        "maritime_severidad_max")
    return wrong.select("fecha", risk_name("target").alias("real"),
                        risk_name("pred").alias("pred")).join(panel, "fecha")


def nb_probability_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Posterior class probabilities per validation and test day; true high days marked."""
    _, _, scored = _eval_rows(spark, root)
    fitted = gaussian_recipe(spark, root)
    probs = fitted.model.probabilities(fitted.scaler.apply(scored))
    return probs.select("fecha", "split", F.col("p0").alias("p_bajo"),
                        F.col("p1").alias("p_medio"), F.col("p2").alias("p_alto"),
                        (F.col("target") == 2).alias("is_alto"))


# ---------------------------------------------------------------- grids

def _knn_grid(spark, root) -> DataFrame:
    scaled, _ = _scaled(spark, root)
    train = scaled.filter(F.col("split") == "train")
    val = scaled.filter(F.col("split") == "val")
    nb = NB.nearest(val, train, FE.FEATURES, max(KNN_KS), list(NB.METRICS), qid="rid",
                    tid="rid", order="rid")
    pred = NB.vote(nb, KNN_KS).join(val.select(F.col("rid").alias("qid"), "target"), "qid")
    scores = ME.score(pred, ["metric", "k"])
    order = F.array_position(F.array(*[F.lit(m) for m in NB.METRICS]), F.col("metric")) * 100 \
        + F.col("k")
    best = F.row_number().over(Window.orderBy(F.desc("macro_f1"), order)) == 1
    return scores.select("metric", F.col("k").cast("int"), "macro_f1", "high_f1",
                         best.alias("best"), "kappa", "accuracy")


def knn_tune(spark: SparkSession, root: str) -> DataFrame:
    """Distance-weighted k-NN over metric x k on validation days; the best model is saved."""
    grid = write_table(_knn_grid(spark, root), table_path(spark, root, "knn_grid"))
    knn_recipe(spark, root, grid)
    return grid.select("metric", "k", "macro_f1", "high_f1", "best")


def knn_recipe(spark: SparkSession, root: str, grid: DataFrame | None = None) -> RC.FittedKnn:
    """The best k-NN of the grid, which is only searched if no model has been saved."""
    def fit():
        found = grid if grid is not None else _knn_grid(spark, root)
        best = found.filter("best").first()
        return RC.fit_knn(_eval_rows(spark, root)[1], FE.FEATURES, int(best.k), best.metric)
    return recipe(spark, root, "knn", fit)


def _logistic_grid(spark, root):
    scaled, _ = _scaled(spark, root)
    train = scaled.filter(F.col("split") == "train").persist()
    val = scaled.filter(F.col("split") == "val").persist()
    grid = [(p, c) for p in ("l2", "l1") for c in LOGISTIC_CS]

    def run(pc):
        fitted = RC.fit_logistic(train, FE.FEATURES, pc[0], pc[1])
        return pc, fitted

    fits = _pool_map(run, grid)
    preds = None
    for (p, c), fitted in fits:
        one = fitted.predict(val).select(F.lit(p).alias("penalty"), F.lit(c).alias("c"),
                                         "target", "pred")
        preds = one if preds is None else preds.unionByName(one)
    scores = ME.score(preds, ["penalty", "c"])
    order = F.when(F.col("penalty") == "l2", 0).otherwise(1) * 1000 + \
        F.array_position(F.array(*[F.lit(float(c)) for c in LOGISTIC_CS]), F.col("c"))
    best = F.row_number().over(Window.orderBy(F.desc("macro_f1"), order)) == 1
    out = scores.select("penalty", F.col("c").cast("double"), "macro_f1", "high_f1",
                        best.alias("best"), "kappa", "accuracy")
    return out, dict(fits)


def logistic_tune(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted multinomial logistic regression over penalty x C; best model saved."""
    grid, fits = _logistic_grid(spark, root)
    grid = write_table(grid, table_path(spark, root, "logistic_grid"))
    best = grid.filter("best").first()
    model = logistic_recipe(spark, root, fits[(best.penalty, best.c)]).model
    coef = model.coefficientMatrix.toArray()
    rows = [(RISK_LEVELS[ci], f, float(coef[ci][j]))
            for ci in range(coef.shape[0]) for j, f in enumerate(FE.FEATURES)]
    coefs = spark.createDataFrame(rows, "class string, feature string, coefficient double")
    top = coefs.withColumn("rank", F.row_number().over(
        Window.partitionBy("class").orderBy(F.desc(F.abs("coefficient")), "feature"))) \
        .filter(F.col("rank") <= 12)
    write_table(top, table_path(spark, root, "logistic_top_coefficients"))
    return grid.select("penalty", "c", "macro_f1", "high_f1", "best")


def logistic_recipe(spark: SparkSession, root: str, best: RC.FittedLogistic | None = None
                    ) -> RC.FittedLogistic:
    """The best logistic model of the grid with its scaler; the grid is only searched if needed."""
    def fit():
        found = best
        if found is None:
            grid, fits = _logistic_grid(spark, root)
            row = grid.filter("best").first()
            found = fits[(row.penalty, row.c)]
        return replace(found, scaler=_scaled(spark, root)[1])
    return recipe(spark, root, "logistic", fit)


# ---------------------------------------------------------------- shock-feature recipes

def shock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Prepared (unscaled) panel with shock features, split 60/20/20 again by date."""
    p = prepared(spark, root)
    return FE.temporal_split(FE.shock_features(p).drop("split"))


def _shock_models(spark, root):
    rows = shock_rows(spark, root)
    rows = write_table(rows, table_path(spark, root, "shock_rows"))
    train = rows.filter(F.col("split") == "train")
    knn, forest = _pool_map(
        lambda f: recipe(spark, root, f[0], lambda: f[1](train, SHOCK_MODEL_FEATURES)),
        [("knn_shock", RC.fit_knn_shock), ("forest", RC.fit_forest)], workers=2)
    return rows, knn, forest


def knn_shock_train(spark: SparkSession, root: str) -> DataFrame:
    """Select, scale, project, oversample and classify with k-NN; validation and test metrics."""
    rows = write_table(shock_rows(spark, root), table_path(spark, root, "shock_rows"))
    fitted = recipe(spark, root, "knn_shock", lambda: RC.fit_knn_shock(
        rows.filter(F.col("split") == "train"), SHOCK_MODEL_FEATURES))
    write_table(spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(fitted.explained)],
        "component int, explained_variance double"),
        table_path(spark, root, "knn_shock_explained_variance"))
    pred = fitted.predict(rows.filter(F.col("split").isin("val", "test")))
    return _split_scores(pred)


def forest_train(spark: SparkSession, root: str) -> DataFrame:
    """Select, scale, oversample and clean, then a class-weighted forest; metrics and importances."""
    rows = write_table(shock_rows(spark, root), table_path(spark, root, "shock_rows"))
    fitted = recipe(spark, root, "forest", lambda: RC.fit_forest(
        rows.filter(F.col("split") == "train"), SHOCK_MODEL_FEATURES))
    imp = fitted.importances()
    write_table(spark.createDataFrame(
        [(i + 1, f, float(v), i < 10) for i, (f, v) in enumerate(imp)],
        "rank int, feature string, importance double, top10 boolean"),
        table_path(spark, root, "forest_importances"))
    pred = fitted.predict(rows.filter(F.col("split").isin("val", "test")))
    return _split_scores(pred)


def _consensus(pred_a: DataFrame, pred_b: DataFrame, panel: DataFrame) -> DataFrame:
    """Agreement gives high confidence; otherwise the higher risk with medium confidence."""
    w = Window.orderBy("fecha")
    last7 = w.rowsBetween(-6, 0)
    idx = F.col("acled_region_fatalities") / (F.col("acled_region_n_eventos") + 1)
    ctx = panel.select("fecha", "acled_region_fatalities", "acled_region_n_eventos",
                       "gdelt_n_eventos", "nivel_riesgo") \
        .withColumn("__i", idx) \
        .withColumn("__m", F.when(F.count("__i").over(last7) == 7, F.avg("__i").over(last7))) \
        .withColumn("__prev", F.lag("nivel_riesgo").over(w))
    both = pred_a.select("fecha", F.col("pred").alias("a")).join(
        pred_b.select("fecha", F.col("pred").alias("b")), "fecha").join(ctx, "fecha")
    risk = F.greatest("a", "b")
    shock = F.coalesce(F.col("__i") / (F.col("__m") + 1e-6) > 1.5, F.lit(False))
    news = F.coalesce(F.col("gdelt_n_eventos") > 200, F.lit(False))
    prior = F.coalesce(F.col("__prev") == "ALTO", F.lit(False))
    reasons = F.concat_ws(" | ", F.when(shock, F.lit("SHOCK")), F.when(news, F.lit("NEWS")),
                          F.when(prior, F.lit("PRIOR_HIGH")))
    agree = F.col("a") == F.col("b")
    message = F.when(agree, F.format_string("Risk %s: both models agree", risk_name(risk))) \
        .otherwise(F.format_string("Risk %s: k-NN says %s, forest says %s", risk_name(risk),
                                   risk_name("a"), risk_name("b")))
    return both.select(
        "fecha", risk_name("a").alias("pred_knn"), risk_name("b").alias("pred_rf"),
        risk_name(risk).alias("risk"),
        F.when(agree, "ALTA").otherwise("MEDIA").alias("confidence"),
        F.when(reasons == "", "NORMAL").otherwise(reasons).alias("reasons"),
        message.alias("message"))


def consensus_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Combined verdict of the k-NN and forest recipes with confidence and rule-based reasons."""
    rows, knn, forest = _shock_models(spark, root)
    scored = rows.filter(F.col("split").isin("val", "test"))
    return _consensus(knn.predict(scored), forest.predict(scored), labelled_panel(spark, root))


def extreme_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Latest day with fatalities at 5x their maximum and shock 15 must be scored ALTO."""
    rows, knn, forest = _shock_models(spark, root)
    last = rows.agg(F.max("fecha")).first()[0]
    # the maximum is over every panel date, on the raw scale; the models see log1p of it
    raw_max = labelled_panel(spark, root).agg(F.max("acled_region_fatalities")).first()[0] or 0
    latest = rows.filter(F.col("fecha") == F.lit(last)).withColumns({
        "acled_region_fatalities": F.log1p(F.lit(5.0 * raw_max)),
        "shock_letalidad": F.lit(15.0),
    })
    a = knn.predict(latest).select("fecha", "pred")
    b = forest.predict(latest).select("fecha", F.col("pred").alias("pb"))
    risk = risk_name(F.greatest("pred", "pb"))
    return a.join(b, "fecha").select("fecha", risk.alias("risk"),
                                     (risk == "ALTO").alias("passed"))


def noise_sensitivity(spark: SparkSession, root: str, scale: float = 0.1, seed: int = 42
                      ) -> DataFrame:
    """Accuracy with and without seeded Gaussian noise of 0.1 sample sd per feature (test days)."""
    rows, knn, forest = _shock_models(spark, root)
    test = rows.filter(F.col("split") == "test")
    sds = test.agg(*[F.stddev_samp(c).alias(c) for c in SHOCK_MODEL_FEATURES]).first()
    noisy = test.withColumns({
        c: F.col(c) + gaussian(seed, F.col("rid"), F.lit(i)) * F.lit(scale * float(sds[c] or 0.0))
        for i, c in enumerate(SHOCK_MODEL_FEATURES)})
    out = None
    for name, fitted in (("forest", forest), ("knn_shock", knn)):
        clean = fitted.predict(test).select("rid", "target", F.col("pred").alias("pc"))
        dirty = fitted.predict(noisy).select("rid", F.col("pred").alias("pn"))
        one = clean.join(dirty, "rid").agg(
            F.avg((F.col("pc") == F.col("target")).cast("double")).alias("accuracy_clean"),
            F.avg((F.col("pn") == F.col("target")).cast("double")).alias("accuracy_noisy"),
        ).select(F.lit(name).alias("model"), "*")
        out = one if out is None else out.unionByName(one)
    drop = F.when(F.col("accuracy_clean") != 0,
                  (F.col("accuracy_clean") - F.col("accuracy_noisy")) / F.col("accuracy_clean"))
    return out.select("model", "accuracy_clean", "accuracy_noisy", drop.alias("relative_drop"),
                      (drop < 0.1).alias("passed"))
