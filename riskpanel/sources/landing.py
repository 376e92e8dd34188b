"""Resumable, idempotent appends of day-partitioned event tables.

Progress is the set of day partitions present in the target table.  Each batch of days is written
with dynamic partition overwrite, so a batch that failed half-way and is run again replaces its own
days instead of adding repeats, and a batch only becomes visible when its write commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.session import path_exists, scratch_path, write_table


def loaded_days(spark: SparkSession, table: str, day_col: str) -> set:
    """Day partitions already committed to the table (metadata only)."""
    if not path_exists(spark, table):
        return set()
    return {r[0] for r in spark.read.parquet(table).select(day_col).distinct().collect()}


def _batches(day_counts: list[tuple], rows_per_batch: int, max_days: int | None) -> list[list]:
    """Consecutive days grouped until a batch holds about ``rows_per_batch`` rows."""
    out, cur, size = [], [], 0
    for day, n in day_counts:
        if cur and (size + n > rows_per_batch or (max_days and len(cur) >= max_days)):
            out.append(cur)
            cur, size = [], 0
        cur.append(day)
        size += n
    if cur:
        out.append(cur)
    return out


def _write_days(rows: DataFrame, table: str, day_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(table))


def _remove_newer(spark: SparkSession, table: str, oldest: DataFrame, chunk: list, day_col: str,
                  id_col: str, age_col: str) -> None:
    """Rewrite the stored days that hold a newer copy of a row about to be loaded, without it.

    A day that this leaves empty keeps one row of nulls, so it still counts as loaded.
    """
    stored = spark.read.parquet(table).filter(~F.col(day_col).isin(chunk)).join(
        oldest, id_col, "left").withColumn("__newer", F.coalesce(
            F.col(age_col) > F.col("__oldest"), F.lit(False)))
    # at most one entry per calendar day
    days = [r[0] for r in stored.filter("__newer").select(day_col).distinct().collect()]
    if not days:
        return
    kept = stored.filter(F.col(day_col).isin(days) & ~F.col("__newer")).drop("__newer", "__oldest")
    full = {r[0] for r in kept.select(day_col).distinct().collect()}
    bare = spark.createDataFrame([(d,) for d in days if d not in full], kept.select(day_col).schema)
    _write_days(kept.unionByName(bare, allowMissingColumns=True).repartition(day_col), table, day_col)


def append_days(spark: SparkSession, rows: DataFrame, table: str, day_col: str, id_col: str,
                dedup: Callable[[DataFrame], DataFrame], rows_per_batch: int = 20_000_000,
                max_days: int | None = None, age_col: str = "DATEADDED") -> DataFrame:
    """Append the days of ``rows`` not yet in ``table``, in batches of consecutive days.

    A batch closes when it would exceed ``rows_per_batch`` rows (or ``max_days`` days), so a
    small backfill commits once and a large one commits in bounded pieces that a restart skips.
    After each batch the table holds one row per id, the one with the smallest ``age_col``, in
    whatever order and batches the days are loaded: ``dedup`` keeps one row per id of the batch, ids
    stored with the same or a smaller age are left out, and newer stored copies are removed first.
    After a stop in between, the restart loads the batch again.  Rows without an id are left out.
    """
    done = loaded_days(spark, table, day_col)
    todo = rows.filter(F.col(id_col).isNotNull() & F.col(day_col).isNotNull())
    todo = todo.filter(~F.col(day_col).isin(list(done))) if done else todo
    # the rows still to load are read from the source once.  The copy keeps the order in which they
    # landed, so a batch skips most of what belongs to other days
    todo = write_table(todo, scratch_path(spark, "pending-days"))
    # rows per pending day: at most one entry per calendar day of the range
    day_counts = sorted(map(tuple, todo.groupBy(day_col).count().collect()))
    # writers per day: enough for the largest day at about 5 million rows each
    per_day = max(1, -(-max((n for _, n in day_counts), default=0) // 5_000_000))
    for chunk in _batches(day_counts, rows_per_batch, max_days):
        pending = todo.filter(F.col(day_col).between(chunk[0], chunk[-1]))
        batch = dedup(pending)
        if path_exists(spark, table):
            oldest = pending.groupBy(id_col).agg(F.min(age_col).alias("__oldest"))
            _remove_newer(spark, table, oldest, chunk, day_col, id_col, age_col)
            stored = spark.read.parquet(table).filter(~F.col(day_col).isin(chunk)).select(
                F.col(id_col).alias("__id"), F.col(age_col).alias("__age"))
            batch = batch.join(stored, (F.col(id_col) == F.col("__id"))
                               & (F.col("__age") <= F.col(age_col)), "left_anti")
        # each day folder gets its files from a few writers, not from every task
        _write_days(batch.repartition(F.col(day_col), F.pmod(F.xxhash64(id_col), F.lit(per_day))),
                    table, day_col)
    if not path_exists(spark, table):
        return dedup(rows.limit(0))
    return spark.read.parquet(table).filter(F.col(id_col).isNotNull())
