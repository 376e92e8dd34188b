"""A uniform random shuffle into shards of exact sizes.

The number of rows that each input partition sends to each shard follows a multivariate
hypergeometric law, so a matrix of such counts is drawn first.  Every partition then permutes its
rows locally and deals them out by its row of the matrix.  After the exchange the rows are permuted
again.  Shards are made of blocks with known sizes and known first slots, so no task ever holds a
whole shard and every row gets its final position without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from riskpanel.llm.arrow import extended
from riskpanel.session import ship_package

#: Rows of a shard that are permuted in one group.
BLOCK_ROWS = 4_000
#: Above this, numpy has no exact hypergeometric draw.
EXACT_ROWS = 10**9 - 1


def block_sizes(rows: int, shards: int, block_rows: int = BLOCK_ROWS
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, first slot and size of each block; shard sizes differ by one row at most."""
    sizes = rows // shards + (np.arange(shards) < rows % shards)
    pieces = np.maximum(1, -(-sizes // block_rows))
    shard = np.repeat(np.arange(shards), pieces)
    number = np.arange(len(shard)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = number * sizes[shard] // pieces[shard]
    return shard, first, (number + 1) * sizes[shard] // pieces[shard] - first


def _drawn(colors: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``count`` rows drawn without replacement have each color."""
    total = int(colors.sum())
    if total <= EXACT_ROWS:
        return random.multivariate_hypergeometric(colors, count, method="marginals")
    out = np.zeros_like(colors)
    for i, own in enumerate(colors.tolist()):  # normal law with the same mean and variance
        share = own / total if total else 0
        spread = (count * share * (1 - share) * (total - count) / max(total - 1, 1)) ** 0.5
        drawn = round(random.normal(count * share, spread))
        out[i] = min(max(drawn, count - (total - own), 0), own, count)
        total, count = total - own, count - int(out[i])
    return out


def matrix_row(partition: int, rows: list[int], sizes: np.ndarray, seed: int) -> np.ndarray:
    """One partition's row of the communication matrix.

    The partitions are halved again and again, each half drawing its share of what the blocks
    still take.  Draws are seeded by their place in that tree, so each task finds its own row in
    a few steps and all rows agree without anyone holding the matrix.
    """
    low, high = 0, len(rows)
    while high - low > 1:
        middle = (low + high) // 2
        left = _drawn(sizes, sum(rows[low:middle]), np.random.default_rng([seed, low, high]))
        if partition < middle:
            sizes, high = left, middle
        else:
            sizes, low = sizes - left, middle
    return sizes


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows out to ``shards`` shards at random, in sizes that differ by one at most.

    Returns the input's columns with ``shard`` (from 0) and ``slot`` (gapless from 0 in each
    shard); input columns of these names are replaced.  Nulls, empty and repeated rows are rows
    like any other, and an empty table returns none.  ``docs`` must yield the same partitions
    when read twice, as a stored table does; a task that meets another number of rows than was
    counted raises an error.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    counted = docs.groupBy(F.spark_partition_id().alias("p")).count().collect()  # a row a task
    rows = [0] * (max((r.p for r in counted), default=0) + 1)
    for r in counted:
        rows[r.p] = r["count"]
    shard, first, sizes = block_sizes(sum(rows), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        me = TaskContext.get().partitionId()
        random = np.random.default_rng([seed, me])
        blocks = None
        done = 0
        for batch in batches:
            if blocks is None:
                own = matrix_row(me, rows, sizes, seed) if me < len(rows) else sizes * 0
                blocks = random.permutation(np.repeat(np.arange(len(sizes), dtype=np.int32), own))
            to = blocks[done:done + batch.num_rows]
            done += batch.num_rows
            if len(to) < batch.num_rows:
                raise RuntimeError("the input gave other partitions when it was read again")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard[to].astype(np.int32)), pa.array(first[to]),
                 pa.array(random.integers(0, 2**63, len(to)))],
                names=[*batch.schema.names, "shard", "__first", "__draw"])
        if done != (rows[me] if me < len(rows) else 0):
            raise RuntimeError("the input gave other partitions when it was read again")

    schema = extended(docs.schema, shard=IntegerType(), __first=LongType(), __draw=LongType())
    within = Window.partitionBy("shard", "__first").orderBy("__draw")
    return docs.mapInArrow(deal, schema) \
        .withColumn("slot", F.col("__first") + F.row_number().over(within) - 1) \
        .drop("__first", "__draw")
