"""Reading vector columns inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is present and holds finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind)


def one_per_id(rows: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Of rows that share an id, the one with the smallest vector."""
    return rows.groupBy(id_col).agg(F.min(vector).alias(vector))
