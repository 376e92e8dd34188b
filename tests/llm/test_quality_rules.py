"""Quality rules against plain Python counts, and against made-up good and bad texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from riskpanel.llm.queries import rule_verdicts
from riskpanel.llm.quality_rules import fit_rules, judge, measure, vote

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int = 120) -> str:
    """Invented prose for the test."""
    pick = random.Random(seed)
    letters = "etaoinshrdlu"
    return " ".join("".join(pick.choices(letters, k=pick.randint(3, 8))) for _ in range(words)) + "."


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    pick = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b c", "a a a a", "a b c a b c", "x y z\nx y z\n\nx y z ",
             "É\x1cΣ 漢字 b # $|", "ab c a bc ab c d", "word " * 30_000]
    texts += ["".join(pick.choices("ab \n#", k=pick.randint(1, 300))) for _ in range(60)]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = measure(table).collect()
    assert len(got) == len(rows)
    expected = {t: counts(t) if len(t or "") < 10_000 else (30_000, 120_000, 0, 0, 30_000)
                for t in texts}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                r.n_repeat_words) == expected[r.text], r.text


def test_rules_find_bad_texts_without_labels(spark):
    good = [prose(i) for i in range(300)]
    marked = [" ".join(w + "&&&" for w in prose(1000 + i).split()) for i in range(25)]
    shouted = [" ".join(w.upper() + "!!" for w in prose(2000 + i).split()) for i in range(25)]
    rows = [(i, t) for i, t in enumerate([*good, *marked, *shouted, "too short", None])]
    voted = vote(measure(spark.createDataFrame(rows, "doc_id long, text string")))
    model = fit_rules(voted)
    kept = {r.doc_id: r.kept for r in judge(voted, model).collect()}
    assert [i for i, keep in kept.items() if keep] == list(range(300))
    assert 0.8 < model.good_share < 0.9


def test_query_over_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = rule_verdicts(spark, root).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    short = [r for r in got if len(texts[r.doc_id] or "") < 5_000]
    assert len(short) > 100
    for r in short:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_no_texts(spark):
    voted = vote(measure(spark.createDataFrame([], "doc_id long, text string")))
    assert judge(voted, fit_rules(voted)).count() == 0
