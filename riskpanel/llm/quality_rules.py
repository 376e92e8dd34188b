"""Quality rules combined by weak supervision, in DataFrame functions only.

A filter that drops every text that fails any of its rules is as harsh as its worst rule.  Here each
rule votes good or bad, or abstains where a text lies between its two bounds.  Nobody labels texts:
expectation-maximisation finds how often good and bad texts get each vote from how the rules agree
over the whole table.  The votes of a text then give the probability that it is good.

The tables behind the fit are tiny: votes are counted per distinct combination first, so their size
depends on the number of rules and not on the number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
#: Texts with fewer words fail, as do those in which more than this share of words is repeated.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Each rule: its measure, and the ranges of values that are good and that are not bad.
RULES = {
    "symbols a word": ("try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    "share of marks": ("try_divide(n_marks, word_chars)", (0, 0.1), (0, 0.2)),
    "share of capitals": ("try_divide(n_capitals, word_chars)", (0, 0.15), (0, 0.3)),
    "exclamations a word": ("try_divide(n_exclamations, n_words)", (0, 0.03), (0, 0.15)),
    "characters a word": ("try_divide(word_chars, n_words)", (3, 10), (2, 14)),
    "repeated words": ("try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.4)),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    "different words": ("try_divide(n_distinct_words, sqrt(n_words))", (4, 1e9), (2, 1e9)),
}
ROUNDS = 200
#: More than a text has words.
PLACES = 1 << 32


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules look at to each row, from the whole text.

    ``n_words`` and ``n_distinct_words`` count runs of characters other than space and tab to
    carriage return, ``word_chars`` their code points, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_marks`` characters that are no letters, ``n_capitals`` and ``n_exclamations`` what they
    say, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in windows of three that occur at least twice in the text.

    A null text counts as empty and has zeros.  Every row is kept, repeated rows and rows with other
    nulls too; input columns with the names above are replaced, others stay.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.col("__words"), F.col("__lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(value, F.lit("[#*$%&|<>]")),
        "n_marks": F.regexp_count(value, F.lit(r"[^\p{L}\x20\x09-\x0D]")),
        "n_capitals": F.regexp_count(value, F.lit(r"\p{Lu}")),
        "n_exclamations": F.regexp_count(value, F.lit("!")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words, F.col("__windows")),
    }
    return (docs.drop(*(c for c in counts if c != text))
            .withColumn("__words", F.filter(F.split(value, SPACES), lambda w: w != ""))
            .withColumn("__lines", F.filter(F.split(value, "\n"),
                                            lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("__hashes", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("__windows", _windows(F.col("__hashes")))
            .withColumns({name: c.cast("long") for name, c in counts.items()})
            .drop("__words", "__lines", "__hashes", "__windows"))


def _windows(hashes: Column) -> Column:
    """Every window of three words as a short hash above its place, in ascending order."""
    number = F.greatest(F.size(hashes) - 2, F.lit(0))
    windows = F.arrays_zip(*(F.slice(hashes, start, number) for start in (1, 2, 3)))
    return F.sort_array(F.transform(windows, lambda three, i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(three), 33), 32).bitwiseOR(i)))


def _repeated_words(words: Column, windows: Column) -> Column:
    """Number of words that lie in a window of three words found at least twice.

    Windows that share their short hash with the next one may be equal; they are compared as texts.
    """
    after = F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1)))
    pairs = F.zip_with(windows, after, lambda a, b: F.when(
        F.shiftright(a, 32) == F.shiftright(b, 32), F.array(a, b)))
    likely = F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))
    texts = F.sort_array(F.transform(likely, lambda x: _let(x % PLACES, lambda i: F.struct(
        F.concat_ws(" ", *(F.get(words, (i + j).cast("int")) for j in range(3))).alias("text"),
        i.alias("start")))))
    repeated = F.sort_array(F.transform(
        _let(texts, lambda all_: F.filter(all_, lambda x, k: (
            x["text"] == F.get(all_, k - 1)["text"]) | (x["text"] == F.get(all_, k + 1)["text"]))),
        lambda x: x["start"]))
    # each window adds its words up to the next window, which may begin inside it
    return _let(repeated, lambda all_: F.aggregate(
        F.transform(all_, lambda i, k: F.least(F.coalesce(F.get(all_, k + 1) - i, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that needs it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


@dataclass(frozen=True)
class RuleModel:
    """What votes tell: the share of good texts, and how often each rule, where it votes, calls
    good texts good and bad texts bad."""

    good_share: float
    right_on_good: list[float]
    right_on_bad: list[float]

    def probability(self) -> Column:
        """Probability that a text with the ``votes`` of its row is good."""
        evidence = [[math.log((1 - g) / b), 0.0, math.log(g / (1 - b))]
                    for g, b in zip(self.right_on_good, self.right_on_bad)]
        prior = math.log(self.good_share / (1 - self.good_share))
        evidence[0] = [x + prior for x in evidence[0]]
        # constant arrays, unlike plain numbers, don't need new code in each round of a fit
        odds = [F.element_at(F.array(*map(F.lit, three)), F.get("votes", F.lit(rule)) + 2)
                for rule, three in enumerate(evidence)]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, odds)))


def vote(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, true for texts too short or repetitive for any vote to matter, and
    ``votes``: 1 (good), -1 (bad) or 0 (abstains) for each of ``RULES`` in their order."""
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("votes", F.array(*(
        F.when(F.expr(value).between(*good), 1).when(~F.expr(value).between(*fair), -1).otherwise(0)
        for value, good, fair in RULES.values())))


def fit_rules(voted: DataFrame) -> RuleModel:
    """How far each rule can be trusted, by expectation-maximisation over all rows of ``voted``
    that didn't fail already.

    The first guess is that a text with any bad vote is bad.  Counts start at one, so that no vote
    ever becomes a proof.  A table without rows gives a model in which no vote tells anything.
    """
    # at most three to the power of the number of rules, whatever the size of the table
    patterns = materialize(voted.filter("not base_failed").groupBy("votes")
                           .agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    chance = F.when(F.array_contains("votes", -1), 0.1).otherwise(0.9)
    before: list[float] = []
    for _ in range(ROUNDS):
        counted = patterns.select(chance.alias("p"), "n", F.posexplode("votes").alias("rule", "vote")) \
            .groupBy("rule", "vote").agg(F.sum(F.col("n") * F.col("p")), F.sum("n")).collect()
        right, votes = ([[1.0, 1.0] for _ in RULES], [[2.0, 2.0] for _ in RULES])
        total = good = 0.0
        for rule, v, likely, n in counted:
            if rule == 0:
                total, good = total + n, good + likely
            if v:
                votes[rule][0] += likely
                votes[rule][1] += n - likely
                right[rule][v < 0] += likely if v > 0 else n - likely
        rates = [[r / n for r, n in zip(*both)] for both in zip(right, votes)]
        model = RuleModel((good + 1) / (total + 2), *map(list, zip(*rates)))
        now = [model.good_share, *model.right_on_good, *model.right_on_bad]
        if before and max(abs(a - b) for a, b in zip(now, before)) < 1e-6:
            break
        chance, before = model.probability(), now
    return model


def judge(voted: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``probability``, that the votes speak of a good text, and ``kept``."""
    return voted.withColumn("probability", model.probability()) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
