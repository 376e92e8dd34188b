"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight; documents in ascending key
order are a weighted sample without replacement.  A source that must give more than it has is taken
whole as often as it fits.  For the rest, its documents are taken in key order up to the budget.
Only DataFrame functions are used.  Running sums go over 16,384 key ranges a source first and then
over the documents of the one range in which the budget ends, so a large source is never sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.session import materialize

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_EPOCHS = 3
KEY_RANGES = 1 << 14
#: A table of sources up to this size is sent to every task; a longer one is joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to 0.1 for texts full of markup and other symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "|#%$&*{}<>=+~^\\_@!", ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 5 * share, F.lit(0.1)), F.lit(0.1))


def key_range(key: Column) -> Column:
    """Range of a sampling key, rising with it.  None holds over 0.05 % of a source at any weight."""
    return F.floor(key / (1 + key) * KEY_RANGES).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most: int = MOST_EPOCHS) -> DataFrame:
    """Add to each ``source`` and ``source_size`` the words that the mix shall take from it.

    The total of all sizes is shared by weight.  No target exceeds ``most`` times the source's
    size; what is above goes to the other sources by weight.  If the sources that reach their
    limit first are filled first, the level at which the rest is shared is the highest that any
    such order gives.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * most
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    given = F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (sizes.withColumn("place", by_name).withColumn("limit", limit)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               F.pmod("place", F.lit(len(weights))) + 1))
            .withColumn("level", (F.sum("source_size").over(everything) - given)
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How much of each document a mix with the weighted sources takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns its columns with ``size`` (words),
    ``source_size``, ``target`` (words that the mix shall take from the source), ``epochs`` (how
    often the document is taken) and ``taken`` (words, repeats counted); input columns of these
    names are replaced.  A null source is a source of its own, null and empty texts have no words,
    and an empty table returns none.  Documents are whole, so a source misses its target by half
    a document at most.  The draw depends on ``doc_id`` and text alone: reruns agree, and repeated
    rows are taken together.
    """
    names = [c for c in docs.columns
             if c not in {"size", "source_size", "target", "epochs", "taken"}]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = docs.select(*names, word_count(F.col("text")).alias("size"),
                        (-F.log(uniform) / quality_weight(F.col("text"))).alias("__key"))
    keyed = keyed.withColumn("__range", key_range(F.col("__key")))
    light = materialize(keyed.select("source", "size", "__key", "__range"))

    ranges = materialize(light.groupBy("source", "__range").agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = targets.withColumn(
        "full", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))) \
        .withColumn("budget", F.col("target") - F.col("full") * F.col("source_size"))

    # the key range of each source in which its budget ends
    upto = Window.partitionBy("source").orderBy("__range")
    ends = _with(ranges, targets).withColumn("before", F.sum("words").over(upto) - F.col("words")) \
        .filter("before <= budget and budget < before + words") \
        .select("source", "__range", F.col("budget") - F.col("before"))
    ends = ends.toDF("source", "__last", "left")
    inside = Window.partitionBy("source").orderBy("__key")
    last = _with(light, ends).filter("__range = __last") \
        .withColumn("sum", F.sum("size").over(inside)) \
        .filter(F.col("sum") - F.col("size") / 2 <= F.col("left")) \
        .groupBy("source").agg(F.max("__key").alias("__cut"))
    plan = materialize(_with(_with(targets, ends, "left"), last, "left")
                       .select("source", "source_size", "target", "full", "__last", "__cut"))

    chosen = (F.col("__range") < F.col("__last")) | (
        (F.col("__range") == F.col("__last")) & (F.col("__key") <= F.col("__cut")))
    few = plan.count() <= BROADCAST_SOURCES
    return _with(keyed, F.broadcast(plan) if few else plan) \
        .withColumn("epochs", (F.col("full") + F.coalesce(chosen, F.lit(False)).cast("int"))
                    .cast("int")) \
        .withColumn("taken", F.col("size") * F.col("epochs")) \
        .select(*names, "size", "source_size", "target", "epochs", "taken")


def _with(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per source, where null counts as a source."""
    other = per_source.withColumnRenamed("source", "__source")
    return rows.join(other, rows["source"].eqNullSafe(other["__source"]), how).drop("__source")
