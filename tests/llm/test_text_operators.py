"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.llm.bpe import Tokenizer, encode_documents
from riskpanel.llm.elias_fano import EliasFano
from riskpanel.llm.language import fit_languages, identify_languages
from riskpanel.llm.mixing import key_range, mix_sources, source_targets
from riskpanel.llm.near_duplicates import near_duplicates
from riskpanel.llm.quality import fit_quality, score_quality
from riskpanel.llm.queries import tokenizer_file
from riskpanel.llm.sampling import fold
from riskpanel.llm.sharding import shuffle_into_shards
from riskpanel.llm.token_files import packed, read_token_files, unpacked, write_token_files

# made up for the tests: null, empty, blank, short, odd characters and a long text without spaces
ODD = [None, "", " \t\n", "one", "One two three", "ÉTÉ Σας ́x 漢字 \x1c|", "x" * 50_000,
       "it's <|endoftext|> 12", "a b c d e f", "A B C D E F"]


def odd_docs(spark, extra=()):
    texts = [*ODD, *extra]
    rows = [(i, t, "s1" if i % 3 else None, "en" if i % 2 else None, 7, "clash")
            for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id here at all", "s2", "en", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, "
                                       "score int, ids string")


def words_of(text):
    return (text or "").encode().lower().split()


def brute_classes(texts):
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4
                    else {tuple(w)} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    texts = [*ODD]
    for _ in range(12):
        words = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([8, 60, 300]))]
        for _ in range(12):
            own = list(words)
            for _ in range(pick.randrange(1 + len(own) // 40 + 1)):
                own[pick.randrange(len(own))] = f"v{pick.randrange(3000)}"
            texts.append(" ".join(own))
    got = {r.doc_id: r for r in near_duplicates(odd_docs(spark, texts[len(ODD):])).collect()}
    expected = brute_classes(texts)
    assert len({c for _, c in expected}) < len(texts) - 20
    for i, (count, component) in enumerate(expected):
        assert (got[i].n_shingles, got[i].component_id) == (count, component), texts[i]
        assert got[i].kept == (component == i)
    assert got[None].kept and got[None].component_id is None


def test_encoding_equals_the_library(spark):
    from tokenizers import Tokenizer as Library
    library = Library.from_file(tokenizer_file())
    pick = random.Random(1)
    letters = "abcdeéßñÀΣσ漢𝒳'_-.,!12٣ \t\n\x1c\x85|<>"
    extra = ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(300)]
    docs = odd_docs(spark, extra)
    got = {r.doc_id: r for r in encode_documents(docs, tokenizer_file()).collect()}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[r.doc_id].ids, np.uint32).tolist() == ids
        assert got[r.doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_elias_fano_round_trip():
    random_ = np.random.default_rng(2)
    for count, most in [(0, 1), (1, 0), (1, 2**40), (700, 3), (3000, 10**9), (900, 10**4)]:
        values = np.sort(random_.integers(0, most + 1, count))
        coded = EliasFano(EliasFano.encode(values) + b"more")
        assert coded.select_range(0, count).tolist() == values.tolist()
        for first in range(0, count, 97):
            part = min(300, count - first)
            assert coded.select_range(first, part).tolist() == values[first:first + part].tolist()
        assert [coded.select(i) for i in range(0, count, 37)] == values[::37].tolist()


def test_token_files_round_trip(spark):
    docs = odd_docs(spark).repartition(3)
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    write_token_files(docs, path, tokenizer_file(), end_id=1, file_ids=50)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer(open(tokenizer_file(), encoding="utf-8").read())
    rows = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for r, g in zip(rows, got, strict=True):
        ids = tokenizer.encode(r.text or "") + b"\1\0\0\0"
        assert (g.doc_id, g.start, g.n_tokens, bytes(g.ids)) == (r.doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4


def test_a_token_file_is_read_in_blocks():
    names = [None] * 5000 + list(range(-3, 8997, 2))
    ids = [np.arange(i % 4, dtype=np.uint32) for i in range(len(names))]
    blocks = list(unpacked(packed(names, ids, 2)))
    assert len(blocks) == 3 and [n for block in blocks for n in block[0]] == names
    got = [part.tolist() for _, starts, held in blocks
           for part in np.split(held, (starts - starts[0])[1:-1])]
    assert got == [i.tolist() for i in ids]


def test_no_documents_give_no_token_files(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    write_token_files(odd_docs(spark).limit(0), path, tokenizer_file(), end_id=1)
    assert read_token_files(spark, path).count() == 0


def test_shards_hold_every_row_once(spark):
    docs = spark.range(0, 1000, 1, 7).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    rows = shuffle_into_shards(docs, 24, seed=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in slots.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ids = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(ids, range(1000))[0, 1]) < 0.15
    assert shuffle_into_shards(odd_docs(spark), 24).count() == len(ODD) + 2


def test_targets_stop_at_three_times_the_size(spark):
    sizes = {"a": 100, "b": 10, "c": 5000, "d": 300, "e": 0, None: 900}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    open_, left, expected = set(sizes), sum(sizes.values()), {}
    while True:  # share what is left by weight, close what is full, and share again
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= 3 * sizes[s]}
        if not full:
            break
        expected |= {s: 3 * sizes[s] for s in full}
        open_, left = open_ - full, left - sum(3 * sizes[s] for s in full)
    expected |= {s: weights[s] * level for s in open_}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(expected)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 7 % 4).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    first, again = ({r.doc_id: r for r in mix_sources(docs).collect()} for _ in range(2))
    assert first == again
    taken, target = {}, {}
    for r in first.values():
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert mix_sources(odd_docs(spark)).count() == len(ODD) + 2


@pytest.mark.parametrize("weight", [0.1, 0.3, 1.0])
def test_key_ranges_stay_small_and_in_order(spark, weight):
    keys = spark.range(200_000).select((-F.log((F.col("id") + 0.5) / 200_000) / weight).alias("key")) \
        .groupBy(key_range(F.col("key")).alias("range")).agg(
            F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    rows = keys.orderBy("range").collect()
    assert max(r.n for r in rows) <= 0.0005 * 200_000
    assert all(a.high < b.low for a, b in zip(rows, rows[1:]))


def test_quality_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.filter(~held_out))
    rows = score_quality(docs.select("doc_id", "text"), model).join(
        labels.filter(held_out), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in rows]) > 0.93
    odd = score_quality(odd_docs(spark), model).collect()
    assert len(odd) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(odd_docs(spark), fit_quality(docs, labels.limit(0))).first().score > 0.99


def test_languages_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.filter(~held_out))
    rows = identify_languages(docs.filter(held_out), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = {r.doc_id: r for r in identify_languages(odd_docs(spark), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[3].lang_pred != "und"


def test_rare_languages_are_learned_from_large_tables(spark):
    # made-up texts: 40 of 20,040 are in a language of their own
    rows = spark.range(20_040).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 501 == 0, "el").otherwise("en")
        .alias("lang"), F.when(F.col("id") % 501 == 0, "καλημέρα σε όλους").otherwise(
            "good morning to all").alias("text"))
    model = fit_languages(rows, 100)
    assert model.languages == ["el", "en"]
    found = identify_languages(rows.filter("lang = 'el'"), model)
    assert found.filter("lang_pred = 'el'").count() == 40


@pytest.mark.parametrize("job", [
    near_duplicates, mix_sources, lambda d: shuffle_into_shards(d, 3),
    lambda d: encode_documents(d, tokenizer_file()),
    lambda d: identify_languages(d, fit_languages(d))])
def test_empty_tables_return_no_rows(spark, job):
    assert job(odd_docs(spark).limit(0)).count() == 0


def test_tokenizer_folder_is_known():
    assert os.path.exists(tokenizer_file())
