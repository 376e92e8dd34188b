"""Binary token files: one array of ids per file with Elias-Fano coded document bounds.

A file holds an ASCII header line, the document ids, the documents' first positions and the ids
of all its documents one after another, in 2 or 4 bytes each.  Files follow each other in
ascending order of ``doc_id``; a small index table tells how many ids precede each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.llm.arrow import row_slices, utf8_buffer
from riskpanel.llm.bpe import loaded
from riskpanel.llm.elias_fano import EliasFano
from riskpanel.session import ship_package

HEADER = "token-file {width} {nulls:>12} {tokens:>20}\n"
HEADER_BYTES = len(HEADER.format(width=2, nulls=0, tokens=0))
#: A file is closed once it holds this many ids; a longer document gets a file of its own.
FILE_IDS = 1 << 22
#: Documents of a file that are read at once.
BLOCK_DOCS = 4096


def packed(doc_ids: list[int | None], ids: list[np.ndarray], width: int) -> bytes:
    """One file's bytes; ``doc_ids`` ascend, with nulls first."""
    named = [d for d in doc_ids if d is not None]
    base = named[0] if named else 0
    starts = np.append(0, np.cumsum([len(i) for i in ids]))
    return b"".join([
        HEADER.format(width=width, nulls=len(doc_ids) - len(named), tokens=starts[-1]).encode(),
        np.int64(base).tobytes(),
        EliasFano.encode(np.array([d - base for d in named], np.uint64)),
        EliasFano.encode(starts), *(i.astype(f"<u{width}").tobytes() for i in ids)])


def unpacked(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, first positions (and the end) and token ids of one file, in blocks of documents.

    The coded bounds stay as they are; each block selects its own offsets from them.
    """
    _, width, nulls, _ = data[:HEADER_BYTES].split()
    at, nulls = HEADER_BYTES, int(nulls)
    base = int(np.frombuffer(data, np.int64, 1, at)[0])
    named = EliasFano(data[at + 8:])
    at += 8 + named.size
    bounds = EliasFano(data[at:])
    ids = np.frombuffer(data, f"<u{int(width)}", bounds.select(bounds.count - 1), at + bounds.size)
    for first in range(0, bounds.count - 1, BLOCK_DOCS):
        count = min(BLOCK_DOCS, bounds.count - 1 - first)
        starts = bounds.select_range(first, count + 1).astype(np.int64)
        bare = min(max(nulls - first, 0), count)
        names = named.select_range(max(first - nulls, 0), count - bare)
        yield [None] * bare + [base + int(v) for v in names], starts, ids[starts[0]:starts[-1]]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      file_ids: int = FILE_IDS) -> None:
    """Encode ``docs`` with the tokenizers library and write them, each followed by ``end_id``, in order of ``doc_id``.

    ``path`` is a new folder on any file system that Spark writes to.  Null and empty texts hold
    only the end id.  Rows without a ``doc_id`` come first, rows that share one are ordered by
    their text, other columns are ignored, and an empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # a vocabulary: a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(spec.value, by_library=True)
        width = 2 if len(tokenizer.strings) <= 1 << 16 and end_id < 1 << 16 else 4
        end = np.uint32(end_id).tobytes()
        names, ids, held = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([packed(names, ids, width)], pa.binary())],
                                              names=["value"])

        for batch in batches:
            _, offsets = utf8_buffer(batch.column("text"))
            for a, b in row_slices(offsets):
                part = batch.slice(a, b - a)
                for name, text in zip(part.column("doc_id").to_pylist(),
                                      part.column("text").to_pylist()):
                    own = np.frombuffer(tokenizer.encode(text or "") + end, np.uint32)
                    if names and held + len(own) > file_ids:
                        yield file()
                        names, ids, held = [], [], 0
                    names.append(name)
                    ids.append(own.astype(f"<u{width}"))
                    held += len(own)
        if names:
            yield file()

    order = [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    files = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange(order[0]).sortWithinPartitions(*order).mapInArrow(run, "value binary")
    # Spark's text writer passes bytes on unchanged; one record a file, with a line end after it
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1) \
        .text(f"{path}/files")
    header = F.decode(F.substring("content", 1, HEADER_BYTES), "US-ASCII")
    heads = _files(spark, path).select("file", F.trim(F.substring(header, -21, 20))
                                       .cast("long").alias("tokens"))
    # one short row per file, so that one task can number them
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    heads.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))) \
        .write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Name (its part and number within the part, which follow doc_id) and bytes of each file."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    part = F.regexp_extract("path", r"part-(\d+)-", 1).cast("long")
    number = F.regexp_extract("path", r"-c(\d+)\.", 1).cast("long")
    return spark.read.schema(schema).format("binaryFile").option("pathGlobFilter", "part-*") \
        .load(f"{path}/files").select(F.struct(part.alias("part"), number.alias("number"))
                                      .alias("file"), "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under ``path``: ``doc_id``, ``start`` (ids before the document in
    all files), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, data in zip(batch.column("start").to_pylist(), batch.column("content")):
                for names, starts, ids in unpacked(data.as_buffer().to_pybytes()):
                    bounds = starts - starts[0]
                    for a, b in row_slices(bounds * 4):
                        wide = ids[bounds[a]:bounds[b]].astype("<u4")
                        yield pa.RecordBatch.from_arrays([
                            pa.array(names[a:b], pa.int64()), pa.array(before + starts[a:b]),
                            pa.array(np.diff(starts[a:b + 1])),
                            pa.LargeBinaryArray.from_buffers(
                                pa.large_binary(), b - a,
                                [None, pa.py_buffer((bounds[a:b + 1] - bounds[a]) * 4),
                                 pa.py_buffer(wide)]).cast(pa.binary()),
                        ], names=["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{path}/index").select("file", "start")
    return _files(spark, path).join(index, "file").select("start", "content").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
