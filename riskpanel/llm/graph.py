"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize

#: The links of one node go to so many places, unless there are few links in all.
PARTS = 64
FEW_LINKS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node that its links reach.

    Returns ``node`` and ``component``.  Every round links each node's larger neighbours, then
    its smaller ones, to the smallest neighbour, until only stars are left.  The links of a node with
    very many are dealt over several tasks.  Links with a null end are ignored.
    """
    links = materialize(_ordered(links.select("a", "b")))
    seen = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _ordered(_with_least(both, seen[0]).filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")))
        # each row now goes from the larger to the smaller node
        smaller = _with_least(larger, seen[0])
        links = materialize(_ordered(
            smaller.select("a", F.col("least").alias("b")).unionByName(
                smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))))
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def _with_least(links: DataFrame, count: int) -> DataFrame:
    """Add to each link the smallest ``b`` that its ``a`` is linked with.

    Where ``count`` is large, the links of one node are split into parts, and what joins on the node
    alone is a row a part.  So few that one task could hold them all are joined in one step.
    """
    if count <= FEW_LINKS:
        return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")
    links = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = links.groupBy("a", "part").agg(F.min("b").alias("least"))
    least = parts.groupBy("a").agg(F.min("least").alias("least"))
    return links.join(parts.drop("least").join(least, "a"), ["a", "part"]).drop("part")


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def in_blocks(rows: DataFrame, blocks: str, node: str) -> DataFrame:
    """Copy the members of a group so that each pair of its blocks meets in one cell.

    The column ``blocks`` holds the number of blocks of the row's group.  Adds ``own``, the row's
    block, and ``low`` and ``high``, the cell.
    """
    own = F.pmod(F.xxhash64(node), F.col(blocks))
    return (rows.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("low", F.least("own", "other"))
            .withColumn("high", F.greatest("own", "other")).drop("other", blocks))
