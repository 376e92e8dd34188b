"""Laws of the model jobs on the small tables, plus golden values of their building blocks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.models import bayes
from riskpanel.models.features import FEATURES
from riskpanel.plans import models


def test_inverse_frequency_priors_golden():
    p = bayes.inverse_frequency_priors({0: 71, 1: 134, 2: 14})
    assert [round(p[c], 6) for c in (0, 1, 2)] == [0.151486, 0.080265, 0.768249]


def test_feature_prepare_splits_and_training_scale(spark, sf001):
    df = models.feature_prepare(spark, sf001)
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts == {"train": 219, "val": 73, "test": 74}
    train = df.filter(F.col("split") == "train")
    stats = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(FEATURES)]).first()
    for i in range(len(FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0) or stats[f"s{i}"] == pytest.approx(0.0)
    dates = df.orderBy("fecha").select("fecha", "split").collect()
    assert [r.split for r in dates] == ["train"] * 219 + ["val"] * 73 + ["test"] * 74


def test_class_balance_laws(spark, sf001):
    rows = models.class_balance(spark, sf001).collect()
    assert len(rows) == 12
    by = {}
    for r in rows:
        by.setdefault(r.split, []).append(r)
    for split, rs in by.items():
        assert sum(r.pct for r in rs) == pytest.approx(100.0)
    assert sum(r.n for r in by["all"]) == 366
    assert sum(r.n for s in ("train", "val", "test") for r in by[s]) == 366


def test_shock_features_warm_up(spark, sf001):
    rows = models.shock_features(spark, sf001).orderBy("fecha").collect()
    assert len(rows) == 358 and rows[0].fecha == dt.date(2024, 1, 9)


def test_probabilities_agree_with_predictions(spark, sf001):
    probs = models.nb_probability_timeline(spark, sf001)
    _, _, pred = models._gaussian(spark, sf001)
    j = probs.join(pred.select("fecha", "pred"), "fecha").collect()
    assert len(j) == 147
    for r in j:
        ps = [r.p_bajo, r.p_medio, r.p_alto]
        assert sum(ps) == pytest.approx(1.0) and all(0 <= p <= 1 for p in ps)
        assert max(range(3), key=lambda i: (ps[i], -i)) == r.pred


def test_knn_grid_has_one_best(spark, sf001):
    rows = models.knn_tune(spark, sf001).collect()
    assert len(rows) == 18 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.macro_f1 == max(r.macro_f1 for r in rows)


def test_consensus_rules(spark):
    # made-up predictions and panel rows for the test
    a = spark.createDataFrame([(dt.date(2024, 5, i), p) for i, p in [(9, 0), (10, 1)]], "fecha date, pred int")
    b = spark.createDataFrame([(dt.date(2024, 5, i), p) for i, p in [(9, 2), (10, 1)]], "fecha date, pred int")
    panel = spark.createDataFrame(
        [(dt.date(2024, 5, i), 0, 0, 250 if i == 10 else 0, "ALTO" if i == 9 else "BAJO")
         for i in range(1, 11)],
        "fecha date, acled_region_fatalities long, acled_region_n_eventos long, gdelt_n_eventos long, "
        "nivel_riesgo string")
    rows = {r.fecha.day: r for r in models._consensus(a, b, panel).collect()}
    assert (rows[9].risk, rows[9].confidence) == ("ALTO", "MEDIA")
    assert (rows[10].risk, rows[10].confidence) == ("MEDIO", "ALTA")
    assert rows[9].reasons == "NORMAL" and rows[10].reasons == "NEWS | PRIOR_HIGH"


def test_shock_rows_split_golden(spark, sf001):
    rows = models.shock_rows(spark, sf001)
    counts = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    assert counts == {"train": 214, "val": 71, "test": 73}


def test_saved_models_score_as_the_fitted_ones(spark, sf001, tmp_path):
    from riskpanel.models import recipes as RC
    from riskpanel.models.store import load_recipe, save_recipe

    rows = models.shock_rows(spark, sf001)
    train, val = rows.filter("split = 'train'"), rows.filter("split = 'val'")
    for name, fitted in {
        "gaussian": RC.fit_gaussian(train, FEATURES),
        "logistic": RC.fit_logistic(train, FEATURES, "l2", 1.0, scale=True),
        "knn_shock": RC.fit_knn_shock(train, FEATURES),
    }.items():
        save_recipe(spark, fitted, f"{tmp_path}/{name}")
        loaded = load_recipe(spark, f"{tmp_path}/{name}")
        want, got = ({r.rid: r.pred for r in m.predict(val).select("rid", "pred").collect()}
                     for m in (fitted, loaded))
        assert want == got and len(got) > 20


def test_grids_mark_the_first_of_the_best_models(spark, sf001):
    knn = models.knn_tune(spark, sf001).collect()
    logistic = models.logistic_tune(spark, sf001).collect()
    assert len(knn) == 3 * len(models.KNN_KS) and len(logistic) == 2 * len(models.LOGISTIC_CS)
    for rows in (knn, logistic):
        best = [r for r in rows if r.best]
        assert len(best) == 1 and best[0].macro_f1 == max(r.macro_f1 for r in rows)


def test_shock_models_are_fitted_once_and_agree_with_their_alerts(spark, sf001):
    scores = {"knn_shock": models.knn_shock_train(spark, sf001).collect(),
              "forest": models.forest_train(spark, sf001).collect()}
    assert all({r.split for r in rows} == {"val", "test"} for rows in scores.values())
    clean = {r.model: r.accuracy_clean for r in models.noise_sensitivity(spark, sf001).collect()}
    for name, rows in scores.items():
        assert clean[name] == pytest.approx(next(r.accuracy for r in rows if r.split == "test"))
    check = models.extreme_value_check(spark, sf001).collect()
    assert len(check) == 1 and check[0].passed == (check[0].risk == "ALTO")
