"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

1. Every text gets a signature of 40 slots of 16 bits.  Two texts agree in a slot with a
   probability equal to the Jaccard similarity of their shingle sets.
2. The slots are split into 10 chunks of 4.  Signatures that differ in at most 19 slots must, by
   the pigeonhole principle, have a chunk that differs in at most one slot.  So each text is filed
   under every chunk with each slot left out in turn (40 keys), and every pair of signatures
   within that distance meets under some key.
3. Members of a key are compared by whole signatures.  What is within the distance is joined to
   candidate groups, and inside these the links are confirmed on the full shingle sets.

A pair with a similarity of exactly 0.75 is within the distance with a probability above 0.999,
and more similar pairs still more surely.  Texts with equal sets are collapsed before the search.
Large keys and groups are cut into blocks that meet pairwise, each pair of blocks in a task of
its own, and only the links of a spanning forest leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrow import forest, whole_groups
from riskpanel.llm.graph import components, in_blocks
from riskpanel.llm.shingles import mix, shingle_sets
from riskpanel.session import scratch_path, ship_package

CHUNKS, CHUNK_SLOTS = 10, 4
SLOTS = CHUNKS * CHUNK_SLOTS
#: With one error allowed in each chunk, this many differing slots are always found.
MAX_DISTANCE = 2 * CHUNKS - 1
#: Members of a key, and shingles of a candidate group, that one block may hold.
KEY_BLOCK, GROUP_BLOCK = 4096, 1_000_000

_RANDOM = np.random.default_rng(7)
_XOR = _RANDOM.integers(0, 2**63, (SLOTS, 1), dtype=np.uint64)
_TIMES = _RANDOM.integers(0, 2**63, (SLOTS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY = _RANDOM.integers(0, 2**63, (CHUNKS, CHUNK_SLOTS, CHUNK_SLOTS), dtype=np.uint64) \
    * np.uint64(2) + np.uint64(1)
_KEY[:, range(CHUNK_SLOTS), range(CHUNK_SLOTS)] = 0  # the slot that is left out
_KEY_SALT = _RANDOM.integers(0, 2**63, (CHUNKS, CHUNK_SLOTS), dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value that each of the hash functions takes on the set."""
    least = None
    for at in range(0, len(shingles), 4096):
        part = ((shingles[None, at:at + 4096] ^ _XOR) * _TIMES).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return mix(least).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key per chunk and slot left out of it."""
    slots = signatures.reshape(-1, CHUNKS, 1, CHUNK_SLOTS).astype(np.uint64) + np.uint64(1)
    return mix((slots * _KEY).sum(axis=3) + _KEY_SALT).reshape(-1, SLOTS).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count = np.zeros(batch.num_rows, np.int64)
        marks = np.zeros((2, batch.num_rows), np.uint64)
        signatures = np.zeros((batch.num_rows, SLOTS), np.uint16)
        for i, own in enumerate(shingle_sets(batch.column("text"))):
            if len(own):
                count[i] = len(own)
                marks[:, i] = own.sum(), np.bitwise_xor.reduce(own * (own >> np.uint64(7)))
                signatures[i] = signature(own)
        keys = pa.array(chunk_keys(signatures).ravel())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(count),
            pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
            pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(2 * SLOTS), batch.num_rows,
                [None, pa.py_buffer(signatures.tobytes())]).cast(pa.binary()),
            pa.ListArray.from_arrays(
                pa.array(np.arange(0, len(keys) + 1, SLOTS, dtype=np.int32)), keys),
        ], names=["doc_id", "n_shingles", "mark_a", "mark_b", "signature", "keys"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SLOTS)


def _edge_batch(a: list, b: list) -> pa.RecordBatch:
    left = np.concatenate(a) if a else np.zeros(0, np.int64)
    right = np.concatenate(b) if b else np.zeros(0, np.int64)
    if len(left):
        pairs = np.unique(np.stack([np.maximum(left, right), np.minimum(left, right)], 1), axis=0)
        left, right = pairs[:, 0], pairs[:, 1]
    return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["a", "b"])


def _close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forest edges between the members of each key whose signatures are within the distance."""
    for table, bounds in whole_groups(batches, ["key", "low", "high"]):
        nodes = np.asarray(table.column("node"))
        slots = _matrix(table.column("signature"))
        sizes = np.diff(bounds)
        a, b = [], []
        for size in np.unique(sizes[sizes > 1]).tolist():
            firsts = bounds[:-1][sizes == size]
            if size > 16:
                for at in firsts.tolist():
                    own = slots[at:at + size]
                    links = forest(size, lambda i, own=own:
                                   (own != own[i]).sum(axis=1) <= MAX_DISTANCE)
                    if links:
                        x = np.array(links) + at
                        a.append(nodes[x[:, 0]])
                        b.append(nodes[x[:, 1]])
                continue
            step = max(1, 200_000 // (size * size * SLOTS))
            for at in range(0, len(firsts), step):
                rows = firsts[at:at + step, None] + np.arange(size)
                own = slots[rows]
                near = (own[:, :, None] != own[:, None]).sum(axis=3) <= MAX_DISTANCE
                for _ in range((size - 1).bit_length()):  # what is reached over other members
                    near = np.matmul(near.astype(np.uint8), near.astype(np.uint8)) > 0
                root = near.argmax(axis=2)
                group, member = np.nonzero(root != np.arange(size))
                a.append(nodes[rows[group, member]])
                b.append(nodes[rows[group, root[group, member]]])
        yield _edge_batch(a, b)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Forest edges between the members of each group whose full sets are similar enough."""
        for table, bounds in whole_groups(batches, ["component", "low", "high"]):
            nodes = np.asarray(table.column("doc_id"))
            texts = table.column("text").combine_chunks()
            a, b = [], []
            for at, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if stop - at < 2:
                    continue
                sets = list(shingle_sets(texts.slice(at, stop - at)))
                sizes = np.array([len(s) for s in sets])
                _, flat = np.unique(np.concatenate(sets), return_inverse=True)
                starts = np.append(0, np.cumsum(sizes)[:-1])
                marked = np.zeros(flat.max() + 1, np.int64)

                def near(i):
                    own = flat[starts[i]:starts[i] + sizes[i]]
                    marked[own] = 1
                    shared = np.add.reduceat(marked[flat], starts)
                    marked[own] = 0
                    return 100 * shared >= percent * (sizes + sizes[i] - shared)

                links = np.array(forest(len(sets), near)).reshape(-1, 2).astype(np.int64) + at
                a.append(nodes[links[:, 0]])
                b.append(nodes[links[:, 1]])
            yield _edge_batch(a, b)
    return run


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents whose five-word shingle sets have ``percent`` % or more in common.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links
    reach) and ``kept`` (whether the row has that id).  Null, empty and blank texts have no
    shingles and link with nothing.  Rows without a ``doc_id`` link with nothing, keep a null
    ``component_id`` and are kept.  Repeated rows each return a row.  An empty table returns none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "sketches")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInArrow(_sketch, "doc_id long, n_shingles long, mark_a long, mark_b long, "
                    "signature binary, keys array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)
    able = sketches.filter("n_shingles > 0 and doc_id is not null")
    mark = ["n_shingles", "mark_a", "mark_b"]
    same = able.groupBy(*mark).agg(F.min("doc_id").alias("node"))

    # one row per distinct set, filed under its keys; keys of one member are of no use
    filed = able.join(same.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    keyed = filed.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("node").alias("members")).filter("members > 1") \
        .select("key", F.ceil(F.col("members") / KEY_BLOCK).alias("blocks"))
    members = in_blocks(keyed.join(shared, "key"), "blocks", "node")
    members = members.join(filed.select(F.col("doc_id").alias("node"), "signature"), "node")
    close = members.repartition("key", "low", "high") \
        .sortWithinPartitions("key", "low", "high") \
        .mapInArrow(_close_signatures, "a long, b long")

    groups = components(close)
    sized = groups.join(able.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / GROUP_BLOCK).alias("blocks"))
    candidates = in_blocks(groups.join(blocks, "component"), "blocks", "node")
    confirmed = docs.join(candidates.withColumnRenamed("node", "doc_id"), "doc_id") \
        .select("component", "low", "high", "doc_id", "text") \
        .repartition("component", "low", "high") \
        .sortWithinPartitions("component", "low", "high") \
        .mapInArrow(_confirmed(percent), "a long, b long")
    classes = same.join(components(confirmed), "node", "left") \
        .withColumn("component_id", F.coalesce("component", "node")).select(*mark, "component_id")

    named = able.select("doc_id", *mark).join(classes, mark).select(
        "doc_id", "n_shingles", "component_id")
    alone = sketches.filter("not (n_shingles > 0 and doc_id is not null)").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
