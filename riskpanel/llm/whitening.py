"""Whitening of vectors: rotate and scale them so that their components are uncorrelated.

Vectors lie on a grid of whole numbers, so every sum here is exact.  The covariance of two
dimensions comes from variances alone, by polarisation: 2 cov(a, b) = var(a + b) - var(a) - var(b).
One pass therefore adds up the squares of each centred dimension and of each sum of two.  Those few
thousand numbers are all that the driver gets; it assembles them and finds the eigenvectors.

Each distinct vector counts once, so that copies of one vector don't bend the axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from riskpanel.llm.arrow import extended
from riskpanel.llm.vectors import matrix
from riskpanel.session import scratch_path, ship_package

#: Rows that are squared at once.
SECTION_ROWS = 4_096
#: Components with a smaller share of the largest variance have none but rounding.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Centre, axes and variances of the distinct vectors of a table.

    ``sums`` are the exact sums of each dimension over the ``n`` vectors, ``axes`` the unit
    eigenvectors in columns by falling variance, ``explained`` each one's share of all variance,
    and ``identity_error`` how far the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors."""
        centre = [round(Fraction(s, self.n)) for s in self.sums]
        rest = [float(Fraction(s, self.n) - c) for s, c in zip(self.sums, centre)]
        return (x - np.array(centre) - rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distance of n times each vector from the sums."""
        most = max((abs(int(v)) for v in (x.min(initial=0), x.max(initial=0))), default=0)
        bound = self.n * most + max(map(abs, self.sums), default=0)
        kind = np.int64 if bound**2 * max(1, x.shape[1]) < 2**63 else object
        return ((x.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()


def _squares(x: np.ndarray) -> np.ndarray:
    """Exact sums of squares of each dimension and, behind them, of each sum of two dimensions."""
    most = int(np.abs(x).max(initial=0))
    if 4 * most**2 * len(x) >= 2**63:
        x = x.astype(object)
    pairs = [((x[:, i:i + 1] + x[:, i + 1:]) ** 2).sum(axis=0) for i in range(x.shape[1] - 1)]
    return np.concatenate([(x**2).sum(axis=0), *pairs]).astype(object)


def _exact_sums(vectors: DataFrame, vector: str, centre: list[int]) -> tuple[int, list[int]]:
    """Number of rows and exact sum of squares of every dimension and pair after centring."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, SECTION_ROWS):
                x = matrix(batch.column(0).slice(start, SECTION_ROWS), np.int64) - np.array(centre)
                total, rows = total + _squares(x), rows + len(x)
        if rows:
            values = [Decimal(int(v)) for v in total]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array(values, pa.decimal128(38, 0))],
                names=["place", "squares"])

    partial = vectors.select(vector).mapInArrow(add_up, "place int, squares decimal(38,0)")
    # Spark caps the digits of a sum of decimals, and raises an error instead of rounding
    rows = partial.groupBy("place").agg(F.sum("squares").alias("squares")).orderBy("place").collect()
    return [int(r.squares) for r in rows]


def fit_whitening(table: DataFrame, vector: str, most: int | None = None) -> Whitening:
    """Axes of the distinct vectors of whole numbers in column ``vector``, ``most`` at most.

    Rows without a vector are left out.  Directions in which nothing varies get no axis, so there is
    none for an empty table or for equal vectors.  Vectors of unequal lengths raise an error.
    """
    spark = table.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "distinct-vectors")
    table.select(F.col(vector).alias("x")).filter("size(x) > 0").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    shape = distinct.agg(F.count("x"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, least, size = shape
    if least != size:
        raise ValueError(f"vectors have from {least} to {size} dimensions")
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums = [int(s) for s in distinct.agg(*(
        F.sum(F.get("x", F.lit(i)).cast("decimal(20,0)")) for i in range(size))).first()]
    # whole numbers next to the means centre the vectors; what is left of the means is exact too
    centre = [round(Fraction(s, n)) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    squares = _exact_sums(distinct, "x", centre)
    variance = [n * q - r * r for q, r in zip(squares, rest)]
    covariance = np.zeros((size, size))
    place = size
    for i in range(size):
        covariance[i, i] = Fraction(variance[i], n * n)
        for j in range(i + 1, size):
            both = n * squares[place] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = Fraction(
                both - variance[i] - variance[j], 2 * n * n)
            place += 1
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > LEAST_VARIANCE * values.max()][:most]
    found = Whitening(n, sums, axes[:, order], values[order],
                      values[order] / max(np.trace(covariance), 1e-300))
    return replace(found, identity_error=_identity_error(distinct, found)) if len(order) else found


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(model.variances)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            w = model.apply(matrix(batch.column(0), np.int64))
            total += np.vstack([w.sum(axis=0), w.T @ w])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
            names=["place", "sum"])

    rows = distinct.mapInArrow(add_up, "place int, sum double") \
        .groupBy("place").agg(F.sum("sum").alias("sum")).orderBy("place").collect()
    total = np.array([r["sum"] for r in rows]).reshape(size + 1, size) / model.n
    covariance = total[1:] - np.outer(total[0], total[0])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(table: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, one number per axis of ``model``, and ``deviation``, the exact squared
    distance of n times the vector from the sums over all n distinct vectors.

    Every row with a vector is kept, repeated rows and null ids too; rows without one are left out.
    Input columns of these names are replaced.
    """
    ship_package(table.sparkSession)
    rows = table.drop("whitened", "deviation").filter(F.size(vector) > 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(batch.schema.get_field_index(vector)), np.int64)
            far = [Decimal(v) for v in model.deviations(x)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.apply(x).tolist(), pa.list_(pa.float64())),
                 pa.array(far, pa.decimal128(38, 0))],
                names=[*batch.schema.names, "whitened", "deviation"])

    return rows.mapInArrow(project, extended(rows.schema, whitened=ArrayType(DoubleType()),
                                             deviation=DecimalType(38, 0)))


def on_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """Floats as whole numbers of 1 / ``steps``, plus an offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)
