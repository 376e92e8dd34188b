"""Helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.types import DataType, StructField, StructType

#: Bytes of text handled at once, which bounds the memory of the vectorised steps.
SECTION_BYTES = 1 << 20


def extended(schema: StructType, **columns: DataType) -> StructType:
    """A schema with further nullable columns at its end."""
    return StructType([*schema.fields, *(StructField(n, t) for n, t in columns.items())])


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, limit: int = SECTION_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes, or one longer row alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the groups' bounds, from batches sorted by the key columns.

    Only the last, possibly unfinished group is carried from one batch to the next.
    """
    carried: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        change[0] = last is not None and last != tuple(c[0] for c in columns)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        last = tuple(c[-1] for c in columns)
        starts = np.flatnonzero(change)
        if not len(starts):
            carried.append(batch)
            continue
        done = [*carried, batch.slice(0, starts[-1])]
        carried = [batch.slice(starts[-1])]
        if any(b.num_rows for b in done):
            yield _bounded(done, keys)
    if carried:
        yield _bounded(carried, keys)


def _bounded(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    change = np.ones(table.num_rows, bool)
    change[1:] = False
    for k in keys:
        c = np.asarray(table.column(k))
        change[1:] |= c[1:] != c[:-1]
    return table, np.append(np.flatnonzero(change), table.num_rows)


def forest(size: int, near) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric relation connects, without listing its pairs.

    ``near(i)`` tells which of the ``size`` members are related to member i.  Members are
    expanded until all that are left belong to one class.  Two members of different classes are
    then never both left, so no relation between classes can have been missed.
    """
    label = np.arange(size)
    left = np.ones(size, bool)
    edges = []
    i = 0
    while True:
        left[i] = False
        found = near(i)
        found[i] = True
        for other in np.unique(label[found]):
            if other != label[i]:
                edges.append((i, int(np.flatnonzero(found & (label == other))[0])))
                label[label == other] = label[i]
        rest = np.flatnonzero(left)
        if not len(rest):
            return edges
        classes = label[rest]
        most = np.bincount(classes, minlength=size).argmax()
        outside = rest[classes != most]
        if not len(outside):
            # what is left is one class; it was compared with every expanded member
            return edges
        i = int(outside[0])
