"""Near-duplicate vectors by NN-descent.

Each vector keeps a short list of its most similar vectors.  The lists start from buckets of random
hyperplanes and improve by comparing the neighbours of each vector with each other.  The hyperplanes
go through the mean of the label, so they also part vectors that all point in similar directions.
Dense groups fill a list with links and hide what lies beyond.  Such saturated lists are enlarged:
members of a vector's own group give up their places, and the search goes on with new hyperplanes
until no list finds a new link.  A new sample compared with all vectors then tells how many links
were found; a search that misses links goes on, however many passes that takes.  Every further pass
has joined groups, so the search ends.  Links are confirmed and counted in double precision within
each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.arrow import forest, whole_groups
from riskpanel.llm.graph import components, in_blocks
from riskpanel.llm.vectors import matrix, one_per_id, usable
from riskpanel.session import materialize, ship_package

#: Length of a neighbour list, tables of random hyperplanes, and rounds of comparing neighbours.
NEIGHBOURS, TABLES, ROUNDS = 8, 8, 2
#: Hyperplanes of a table.  A bucket uses as many of them as it takes to make it small.
PLANES = 60
#: Vectors compared in one bucket and in one block of a group.
BUCKET_ROWS, GROUP_ROWS = 512, 4096
#: Half-precision similarities may be off by this much.
MARGIN = 0.004
#: Vectors compared with all others to audit the search, and the recall asked for.
AUDITED, LEAST_RECALL = 512, 0.995


def _halves(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.float16).reshape(len(column), -1).astype(np.float32)


def _binary(vectors: np.ndarray) -> pa.Array:
    """Rows in half precision, as ``_halves`` reads them."""
    return pa.array([r.tobytes() for r in vectors.astype(np.float16)], pa.binary())


def _pairs(a: list, b: list, sims: list) -> pa.RecordBatch:
    kinds = np.int64, np.int64, np.float32
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x).astype(t) if x else np.zeros(0, t))
         for x, t in zip((a, b, sims), kinds)], names=["a", "b", "similarity"])


def _best(names: list[str], most: int):
    """For each member of a group, its most similar members outside its component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, names):
            nodes = table.column("node").to_numpy()
            group = table.column("component").to_numpy()
            vectors = _halves(table.column("half").combine_chunks())
            sizes = np.diff(bounds)
            out = [], [], []
            for size in np.unique(sizes[sizes > 1]).tolist():
                firsts = bounds[:-1][sizes == size]
                step = max(1, 1_000_000 // (size * size))
                for at in range(0, len(firsts), step):
                    rows = firsts[at:at + step, None] + np.arange(size)
                    own = vectors[rows]
                    sims = np.matmul(own, own.transpose(0, 2, 1))
                    sims[group[rows][:, :, None] == group[rows][:, None]] = -2
                    count = min(most, size - 1)
                    top = np.argpartition(-sims, count - 1, axis=2)[:, :, :count]
                    found = np.take_along_axis(sims, top, 2)
                    x, y, z = np.nonzero(found > -2)
                    out[0].append(nodes[rows[x, y]])
                    out[1].append(nodes[rows[x, top[x, y, z]]])
                    out[2].append(found[x, y, z])
            yield _pairs(*out)
    return run


def _centres(points: DataFrame) -> DataFrame:
    """Mean vector of each label that needs more than one bucket."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = batch.column("label").dictionary_encode()
            vectors = matrix(batch.column("unit"))
            total = np.zeros((len(coded.dictionary), vectors.shape[1]))
            np.add.at(total, coded.indices.to_numpy(), vectors)
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary, pa.array(list(total), pa.list_(pa.float64()))],
                names=["label", "total"])

    large = points.groupBy("label").agg(F.count("node").alias("rows")) \
        .filter(F.col("rows") > BUCKET_ROWS)
    parts = points.select("label", "unit").mapInArrow(sums, "label string, total array<double>")
    return parts.join(large, "label").select("label", "rows", F.posexplode("total")) \
        .groupBy("label", "pos").agg((F.sum("col") / F.max("rows")).alias("mean")) \
        .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("pos", "mean"))).alias("all")) \
        .select("label", F.col("all.mean").alias("centre"))


def _bucketed(points: DataFrame, width: int, seed: int) -> DataFrame:
    """Pairs from buckets of vectors on the same sides of random hyperplanes.

    A bucket that holds too many vectors is split by further hyperplanes.  Only vectors that no
    hyperplane parts are split at random.
    """
    planes = np.random.default_rng(seed).normal(size=(width, TABLES * PLANES)).astype(np.float32)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            above = (_halves(batch.column("aside")) @ planes > 0).reshape(-1, TABLES, PLANES)
            codes = (above * (1 << np.arange(PLANES)[::-1])).sum(axis=2)
            yield batch.drop_columns(["aside"]).append_column(
                "codes", pa.array(list(codes), pa.list_(pa.int64())))

    filed = points.select("node", "label", "aside").mapInArrow(
        sides, "node long, label string, codes array<long>") \
        .select("node", "label", F.posexplode("codes").alias("slot", "code"),
                F.lit(0).alias("depth"))
    bucket = ["label", "slot", "depth", "side"]
    side = F.expr(f"shiftright(code, {PLANES} - depth)")
    for number in count():
        filed = materialize(filed.withColumn("side", side))
        sizes = filed.groupBy(*bucket).agg(F.count("node").alias("rows"))
        full = materialize(sizes.filter((F.col("rows") > BUCKET_ROWS) & (F.col("depth") < PLANES)))
        if full.isEmpty():
            break
        # vectors that stay together get twice as many hyperplanes each time
        more = F.when(F.col("rows").isNull(), 0).otherwise(
            F.greatest(F.ceil(F.log2(F.col("rows") / BUCKET_ROWS)), F.lit(1 << number)))
        filed = filed.join(full, bucket, "left").select(
            "node", "label", "slot", "code",
            F.least(F.lit(PLANES), F.col("depth") + more).cast("int").alias("depth"))
    parts = sizes.select(*bucket, F.ceil(F.col("rows") / BUCKET_ROWS).alias("parts"))
    keyed = filed.join(parts, bucket).select("node", F.xxhash64(
        *bucket, F.pmod(F.xxhash64("node", F.lit(seed)), "parts")).alias("bucket")).join(
            points.select("node", "component", "half"), "node")
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _best(["bucket"], NEIGHBOURS), "a long, b long, similarity float")


def _lists(pairs: DataFrame, by: str = "a") -> DataFrame:
    """The best pairs of each vector."""
    best = Window.partitionBy(by).orderBy(F.desc("similarity"), "a", "b")
    return pairs.distinct().withColumn("place", F.row_number().over(best)) \
        .filter(F.col("place") <= NEIGHBOURS).drop("place")


def _search(points: DataFrame, width: int, seed: int) -> DataFrame:
    """Neighbour lists without members of a vector's own component."""
    lists = materialize(_lists(_bucketed(points, width, seed)))
    for _ in range(ROUNDS):
        # a vector's neighbours in both directions meet, and each looks for better ones
        around = lists.select("a", "b").unionByName(
            _lists(lists, "b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        met = around.join(points.drop("aside").withColumnRenamed("node", "b"), "b").select(
            "a", F.col("b").alias("node"), "component", "half")
        better = met.repartition("a").sortWithinPartitions("a").mapInArrow(
            _best(["a"], 2), "a long, b long, similarity float")
        lists = materialize(_lists(lists.unionByName(better)))
    return lists


def _confirmed(least: float):
    """Number of links of each member of a group, and forest edges between linked members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "low", "high"]):
            nodes, copies, own, high = (table.column(c).to_numpy()
                                        for c in ("node", "copies", "own", "high"))
            low = table.column("low").to_numpy()
            unit = matrix(table.column("unit").combine_chunks())
            a, b, n = [], [], []
            for at, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                vectors, part = unit[at:stop], own[at:stop]
                near = np.zeros((stop - at, stop - at), bool)
                for i in range(0, stop - at, 512):
                    near[i:i + 512] = vectors[i:i + 512] @ vectors.T >= least
                if low[at] != high[at]:
                    near &= part[:, None] != part[None]
                np.fill_diagonal(near, False)
                a.append(nodes[at:stop])
                b.append(nodes[at:stop])
                n.append(near @ copies[at:stop])
                links = np.array(forest(stop - at, lambda i, near=near: near[i].copy()),
                                 np.int64).reshape(-1, 2) + at
                a.append(nodes[links[:, 0]])
                b.append(nodes[links[:, 1]])
                n.append(np.zeros(len(links), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b, n)],
                                             names=["a", "b", "links"])
    return run


def _linked(points: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Confirmed forest edges (a, b), and rows with a = b that hold part of a's ``links``."""
    blocks = groups.groupBy("component").agg(
        F.ceil(F.count("node") / GROUP_ROWS).alias("blocks"))
    cells = in_blocks(groups.join(blocks, "component"), "blocks", "node").join(
        points.select("node", "copies", "unit"), "node")
    return cells.repartition("component", "low", "high") \
        .sortWithinPartitions("component", "low", "high") \
        .mapInArrow(_confirmed(least), "a long, b long, links long")


def _audit(points: DataFrame, least: float, seed: int) -> DataFrame:
    """All links of a bounded sample of vectors, by comparing it with every vector."""
    sample = points.orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDITED).select("node", "label", "unit") \
        .toArrow()
    names, labels = sample.column("node").to_numpy(), np.array(sample.column("label").to_pylist())
    chosen = matrix(sample.column("unit").combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = batch.column("node").to_numpy()
            near = matrix(batch.column("unit")) @ chosen.T >= least
            near &= np.array(batch.column("label").to_pylist())[:, None] == labels
            near &= nodes[:, None] != names
            x, y = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(names[y]), pa.array(nodes[x])],
                                             names=["a", "b"])

    return points.select("node", "label", "unit").mapInArrow(run, "a long, b long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine similarity is ``least`` or more.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``embedding`` (an array of numbers of one
    length).  Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` that links reach) and ``kept`` (whether
    the row has that id).  Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do rows without a label or ``vec_id``; the latter are kept.  Of usable
    rows that share an id, the one with the smallest label and vector counts.  An empty table
    returns none.
    """
    ship_package(vectors.sparkSession)
    wide = F.col("embedding").cast("array<double>")
    able = vectors.filter(usable(wide) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = one_per_id(able.select("vec_id", F.struct(F.col("label").cast("string").alias("label"),
                                                     wide.alias("v")).alias("row")),
                      "vec_id", "row")
    largest = F.array_max(F.transform("row.v", F.abs))
    scaled = F.transform("row.v", lambda x: x / largest)  # squares neither overflow nor vanish
    rows = rows.filter(largest > 0).select("vec_id", "row.label", scaled.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows = materialize(rows.select("vec_id", "label", F.transform("v", lambda x: x / norm)
                                   .alias("unit")))

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = matrix(batch.column("unit"))
            aside = unit.copy()
            centre = batch.column("centre")
            aside[np.asarray(centre.is_valid())] -= matrix(centre.drop_null()) \
                if centre.null_count < len(centre) else 0
            yield batch.drop_columns(["centre"]) \
                .append_column("half", _binary(unit)).append_column("aside", _binary(aside))

    # equal vectors are one point
    same = rows.groupBy("label", "unit").agg(F.min("vec_id").alias("node"),
                                             F.count("vec_id").alias("copies"))
    same = materialize(same)
    points = materialize(same.join(_centres(same), "label", "left").select(
        "node", "copies", "label", "unit", "centre").mapInArrow(
            halved, "node long, copies long, label string, unit array<double>, half binary, "
            "aside binary"))
    first = points.select(F.size("unit").alias("width")).first()
    if first is None:
        return _result(vectors, None)

    def grouped(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        groups = materialize(components(links))
        return groups, materialize(points.join(groups, "node", "left").select(
            "node", "label", F.coalesce("component", "node").alias("component"), "half", "aside"))

    search = points.select("node", "label", F.col("node").alias("component"), "half", "aside")
    links = None
    for number in count():
        lists = _search(search, first.width, seed=number)
        found = lists.filter(F.col("similarity") >= least - MARGIN).select("a", "b")
        fresh = not found.isEmpty()
        if fresh or links is None:
            links = materialize(found if links is None else links.unionByName(found))
            groups, search = grouped(links)
            if fresh:
                continue  # lists may have been saturated with links: look past the groups
        # an audited link between two groups is one that the search missed
        audited = _audit(points, least, seed=number)
        place = search.select("node", "component")
        checked = materialize(
            audited.join(place.toDF("a", "x"), "a").join(place.toDF("b", "y"), "b"))
        total, missed = checked.agg(F.count("a"), F.count_if(F.col("x") != F.col("y"))).first()
        if missed:
            links = materialize(links.unionByName(checked.filter("x <> y").select("a", "b")))
            groups, search = grouped(links)
        if missed <= (1 - LEAST_RECALL) * total:
            break

    confirmed = materialize(_linked(points, groups, least))
    classes = components(confirmed.filter("a <> b"))
    counts = confirmed.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = same.join(counts, "node", "left").join(classes, "node", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return _result(vectors, rows.join(named, ["label", "unit"]).select(
        "vec_id", "n_links", "component_id"))


def _result(vectors: DataFrame, named: DataFrame | None) -> DataFrame:
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    if named is None:
        out = ids.withColumn("n_links", F.lit(0).cast("long")).withColumn(
            "component_id", F.col("vec_id"))
    else:
        out = ids.join(named, "vec_id", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"),
                                             F.lit(True)))
