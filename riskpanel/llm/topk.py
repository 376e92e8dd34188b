"""Exact top-k search by distributed histogram selection.

Every query is scored against every row, block by block.  Instead of moving scores, each round
counts them in bins, adds the bins up over all blocks and keeps the bin that holds the k-th highest
score, until that score is known exactly.  A last pass keeps what is above it and, of the rows that
tie with it, those with the smallest ids.  A block counts only its highest bins down to its own
k-th score, since no lower bin can hold the overall one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.arrow import whole_groups
from riskpanel.llm.vectors import matrix, one_per_id, usable
from riskpanel.session import materialize, ship_package

#: Rows and queries that meet in one step, and bins into which a score range is split.
BLOCK_ROWS, BLOCK_QUERIES, BINS = 4096, 1024, 1024
#: Products of integers are exact in double precision up to this sum.
EXACT = 2**53


def _scores(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Integer scores of each query (rows of the result), and which of them count."""
    size = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * rows.shape[1]
    if size < EXACT:
        scores = (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    else:
        scores = queries @ rows.T
    return scores, query_ids[:, None] != row_ids[None]


def _count(k: int):
    """Per query: how many scores fall in each bin of its range, from the highest bin down.

    Scores above the range count in its highest bin.
    """
    def run(rows: tuple, queries: pa.Table) -> tuple:
        ids = queries.column("query_id").to_numpy()
        low, step = (queries.column(c).to_numpy() for c in ("low", "step"))
        scores, counts = _scores(*rows, matrix(queries.column("query").combine_chunks(), np.int64),
                                 ids)
        bins = np.minimum((scores - low[:, None]) // step[:, None], BINS - 1)
        counts &= bins >= 0
        place = bins + np.arange(len(ids))[:, None] * BINS
        totals = np.bincount(place[counts], minlength=len(ids) * BINS).reshape(-1, BINS)
        above = totals[:, ::-1].cumsum(axis=1)[:, ::-1] - totals
        query, bin_ = np.nonzero((totals > 0) & (above < k))
        return ids[query], bin_, totals[query, bin_]
    return run


def _select(k: int):
    """Per query: rows above its k-th score, and those that tie with it, smallest ids first."""
    def run(rows: tuple, queries: pa.Table) -> tuple:
        ids = queries.column("query_id").to_numpy()
        least = queries.column("low").to_numpy()[:, None]
        scores, counts = _scores(*rows, matrix(queries.column("query").combine_chunks(), np.int64),
                                 ids)
        above = counts & (scores > least)
        level = counts & (scores == least)  # rows are in order of their ids
        query, row = np.nonzero(above | (level & (level.cumsum(axis=1) <= k)))
        return ids[query], rows[1][row], scores[query, row]
    return run


def _against_all(rows: DataFrame, queries: DataFrame, blocks: int, work, names: list[str]
                 ) -> DataFrame:
    """Run ``work`` on each block of rows with each batch of queries.

    The queries go to every block, so the rows themselves move once.
    """
    copies = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    both = rows.select("block", F.lit(0).alias("kind"), "vec_id", F.col("vector").alias("query"),
                       F.lit(0).cast("long").alias("low"), F.lit(1).cast("long").alias("step")) \
        .unionByName(copies.select("block", F.lit(1).alias("kind"),
                                   F.col("query_id").alias("vec_id"), "query", "low", "step"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = None, None
        for table, bounds in whole_groups(_small(batches), ["block", "kind", "part"]):
            for at, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(at, stop - at)
                here = part.column("block")[0].as_py()
                if part.column("kind")[0].as_py() == 0:
                    own, block = (matrix(part.column("query").combine_chunks(), np.int64),
                                  part.column("vec_id").to_numpy()), here
                elif here == block:
                    found = work(own, part.rename_columns(
                        ["query_id" if c == "vec_id" else c for c in part.column_names]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.asarray(x, np.int64)) for x in found], names=names)

    def _small(batches):
        """Number the batches of queries, so that each is a group of its own."""
        seen = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_QUERIES):
                piece = batch.slice(at, BLOCK_QUERIES)
                seen += 1
                part = np.where(np.asarray(piece.column("kind")) == 1, seen, 0)
                yield piece.append_column("part", pa.array(part))

    return both.repartition("block").sortWithinPartitions("block", "kind", "vec_id") \
        .mapInArrow(run, ", ".join(f"{n} long" for n in names))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long).  A query is not compared
    with the row of its own id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    with ties going to the smaller ``vec_id``, and all rows if there are fewer than ``k``.  Rows
    without an id or with a null, an empty vector or null components take no part.  Of rows that
    share an id, the one with the smallest vector counts.  Vectors must have one length.
    """
    ship_package(vectors.sparkSession)
    able = usable(F.col("vector").cast("array<double>")) & F.col("vec_id").isNotNull()
    vectors = materialize(one_per_id(vectors.filter(able), "vec_id", "vector"))
    queries = one_per_id(queries.filter(able), "vec_id", "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    facts = vectors.agg(F.count("vec_id").alias("n"), F.max(norm).alias("norm")).first()
    blocks = max(1, -(-facts.n // BLOCK_ROWS))
    rows = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    # no score lies outside the product of the two lengths
    reach = F.ceil(norm * (facts.norm or 0.0)) + 1
    state = materialize(queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
        (-reach).cast("long").alias("low"),
        F.ceil((2 * reach + 1) / BINS).cast("long").alias("step"),
        F.lit(False).alias("found")))
    down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while not state.filter("not found").isEmpty():
        bins = _against_all(rows, state.filter("not found"), blocks, _count(k),
                            ["query_id", "bin", "number"]) \
            .groupBy("query_id", "bin").agg(F.sum("number").alias("number"))
        upto = bins.withColumn("upto", F.sum("number").over(down))
        kth = upto.filter(F.col("upto") >= k).groupBy("query_id").agg(F.max("bin").alias("bin"))
        # with fewer than k rows, all scores from the lower end of the range on are wanted
        known = F.col("found") | F.col("bin").isNull()
        state = materialize(state.join(kth, "query_id", "left").select(
            "query_id", "query",
            F.when(known, F.col("low")).otherwise(F.col("low") + F.col("bin") * F.col("step"))
            .alias("low"),
            F.when(known, F.lit(1)).otherwise(F.ceil(F.col("step") / BINS)).cast("long")
            .alias("step"),
            (known | (F.col("step") == 1)).alias("found")))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return _against_all(rows, state, blocks, _select(k), ["query_id", "vec_id", "score"]) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
