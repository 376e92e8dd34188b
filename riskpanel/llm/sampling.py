"""Bounded samples of labelled texts for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the checksum of its id, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def hashed_sample_per_group(rows: DataFrame, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each group, or all of a smaller one, chosen by a hash of ``doc_id``."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("__total"))
    place = F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(1 << 30))
    return rows.join(F.broadcast(sizes), group) \
        .filter(place < F.lit(float(most << 30)) / F.col("__total")).drop("__total")


def hashed_sample(rows: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of their ``doc_id``."""
    total = rows.count()
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
    return rows.filter(place < int((1 << 30) * most / total)) if total > most else rows
