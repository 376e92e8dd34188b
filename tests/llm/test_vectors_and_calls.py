"""Vector search, vector duplicates, tool calls and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from riskpanel.llm import vector_duplicates
from riskpanel.llm.tool_calls import link_tool_calls, problems
from riskpanel.llm.topk import top_k
from riskpanel.llm.vector_duplicates import near_duplicate_vectors


def test_top_k_equals_brute_force(spark):
    x = np.random.default_rng(3).integers(-40, 41, (400, 6))
    x[50:80] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [1, None, 2, 3, 4, 5]), (None, x[0].tolist()), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in top_k(table, table.filter("vec_id % 10 = 0")).collect()}
    expected = {}
    for q in range(0, 400, 10):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(order)}
    assert got == expected
    few = table.filter("vec_id < 3")
    assert top_k(few, few).count() == 6
    assert top_k(few.limit(0), few.limit(0)).count() == 0


def test_vector_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(500, 16))
    for size, at in [(60, 0), (20, 100), (3, 200)]:
        x[at:at + size] = x[at] + random.normal(size=(size, 16)) * 0.15
    x[300:305] = x[300]
    label = random.integers(0, 2, 500)
    label[:130] = 1
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1),
           (903, x[0].tolist(), None), (904, [], 1)]
    table = spark.createDataFrame(
        [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + odd,
        "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = near.copy()
    for _ in range(9):
        reach = reach @ reach
    for i in range(500):
        assert got[i].n_links == near[i].sum() - 1
        assert got[i].component_id == reach[i].argmax()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vector_duplicates_among_similar_directions(spark, monkeypatch):
    # one large label, all at a cosine of about 0.6, in which pairs at 0.95 are planted
    monkeypatch.setattr(vector_duplicates, "BUCKET_ROWS", 16)
    random = np.random.default_rng(5)
    own = random.normal(size=(4000, 64)) / 8
    own[2000:3000] = own[:1000] * 0.875 + own[2000:3000] * (1 - 0.875**2) ** 0.5
    x = own * 0.4**0.5
    x[:, 0] += 0.6**0.5
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int")
    got = near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0]
    assert got >= 0.995 * (near.sum() - len(x)) > 1000


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chats: a call before the one that it needs, a circle, bad arguments, a repeated id
    calls = spark.createDataFrame([
        (1, 1, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, 3, "a", "add", '{"x": 1.5}', []),
        (1, 9, "a", "add", "{}", []), (2, 1, "p", "add", "{", ["q"]), (2, 2, "q", "no", "{}", ["p"]),
        (2, 5, "r", "add", '{"x": 7, "z": 0}', None), (None, 1, "s", "add", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, "
        "needs array<string>")
    results = spark.createDataFrame([(1, 4, "a", "ok é"), (1, 5, "zz", "?")],
                                    "conv_id long, turn long, call_id string, text string")
    schema = {"type": "object", "required": ["x"], "additionalProperties": False,
              "properties": {"x": {"type": "integer", "maximum": 5}, "y": {"type": "integer"}}}
    tools = spark.createDataFrame([("add", json.dumps(schema))], "name string, schema string")
    got = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert sorted(got) == ["a", "b", "p", "q", "r"]
    assert got["b"].place > got["a"].place == 3 and got["p"].place is got["q"].place is None
    assert got["a"].errors == ["$.x: not of type integer"] and got["b"].errors == []
    assert got["p"].errors == ["arguments are no JSON"] and got["q"].errors == ["unknown tool"]
    assert got["r"].errors == ["$.x: above the maximum", "$.z: unknown"]
    assert got["b"].json == ('{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":null}')
    assert got["a"].answered and "ok é" in got["a"].json
    assert problems([1, "a"], {"items": {"type": "integer"}}) == ["$[1]: not of type integer"]


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = spark.createDataFrame(stage(spark, kept, sf01).toArrow())
        assert kept.columns == docs.columns, name
    good = labels.filter("quality = 1").join(docs, "doc_id")
    share = good.join(kept, "doc_id", "left_semi").count() / good.count()
    assert share > 0.9 and kept.count() < docs.count()
    bad = labels.filter("quality = 0").join(kept, "doc_id").count()
    assert bad < 0.1 * labels.filter("quality = 0").count()
    last = corpus_pipeline.run(spark, sf01)
    assert last.filter(F.octet_length("ids") != 4 * F.col("n_tokens")).isEmpty()
