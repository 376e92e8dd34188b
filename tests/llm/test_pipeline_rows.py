"""The corpus pipeline on odd rows: nothing is lost but what a stage means to drop."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from riskpanel.llm import graph

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def invented(seed: int) -> str:
    """Invented prose for the test."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("etaoinshr", k=5)) for _ in range(80)) + "."


def test_texts_stay_without_any_labelled_language(spark, sf001):
    rows = [(i, invented(i), None, "s", 1, "") for i in range(5)] + [(9, "12 %", None, "s", 1, ""),
                                                                     (None, None, None, None, None, None)]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, SCHEMA), sf001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_unique_texts_stay_when_ids_repeat(spark, sf001):
    texts = {i: invented(i) for i in range(4)}
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[2] + " end"),
            (2, texts[3]), (2, texts[3]), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_per_group(spark, docs, sf001)
    assert kept.columns == corpus_pipeline.COLUMNS
    texts_left = [r.text for r in kept.collect()]
    assert len(texts_left) == 6 and {t for t in texts_left if t} - {texts[2], texts[2] + " end"} == {
        texts[0], texts[1], texts[3]}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_none(spark, sf001, name, stage):
    rows = [(i, invented(i), "en" if i % 2 else None, "s" if i % 3 else None, 1, "") for i in range(12)]
    rows += [(None,) * 6, (3, None, None, "s", None, None), (3, "", "en", None, 0, ""), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert stage(spark, docs.limit(0), sf001).count() == 0
    got = stage(spark, docs, sf001).collect()
    ids = {r.doc_id for r in got}
    # the mix leaves out what its budgets don't hold
    assert ids and (name == "source mix" or set(range(12)) <= ids)


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_components_with_a_hub(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW_LINKS", few)
    links = [(7, i) for i in range(100, 2000)] + [(1999, 3), (50, 51), (51, 52), (None, 1), (60, 60)]
    got = {r.node: r.component for r in graph.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 3 for i in [3, 7, *range(100, 2000)]}, **{i: 50 for i in (50, 51, 52)}}
