"""A trie of conversations that share their first turns, built as burst tries.

Each turn has a 20-byte record: a digest of role and text, and its number of words.  A conversation
is the string of its records, and equal conversations become one row.  All of them start in one
container under the root.  A container that is too large bursts: its conversations move to containers
under longer heads, by the turn that follows.  Turns that a whole container shares are skipped at
once, so long shared openings don't cost a round each.  At last each container is small enough for one
task, which sweeps its sorted strings into nodes.  The few heads above get their totals from what lies
below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.mixing import word_count
from riskpanel.session import materialize, scratch_path, ship_package

RECORD = 20
#: A container with more bytes of records bursts.
CONTAINER_BYTES = 1 << 18
#: Conversations of one block of ids whose ids are joined in one piece.
ID_BLOCK = 4_096
#: So many heads are sent to every task; more are joined by shuffle.
BROADCAST_HEADS = 20_000
NOBODY = hashlib.sha256().hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None,
                container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """One row per distinct opening (role and text of the first ``depth`` turns) of a conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part.
    ``members`` lists conversations in ``conv_id`` that count even if they have no turns.  A null
    role or text is an empty one, a null turn comes first, turns of equal number follow each other in
    a fixed order, and repeated rows are turns of their own.  Rows without ``conv_id`` are left out;
    without any conversation there are no nodes.

    ``conv_id`` is the smallest conversation with that opening and names the node together with
    ``depth``; ``parent_conv_id`` is that of the opening one turn shorter.  ``n_convs`` counts the
    conversations, ``n_children`` the different next turns and ``n_leaves`` the openings below (or
    the node itself) that nobody continues.  ``saved_tokens`` are the words that need not be read
    again if each node at or below this one is read once.  ``ends_sha256`` is a fingerprint of the
    conversations that end here: of their ids, ascending and joined by commas.

    The turns of one conversation must fit in a task, at 20 bytes each.
    """
    ship_package(turns.sparkSession)
    open_, closed, heads = _distinct_strings(turns, members), [], []
    while True:
        big = materialize(_oversized(open_, container_bytes))
        count = big.count()
        if not count:
            closed.append(open_)
            break
        heads.append(big)
        burst = big.select("head", "path", F.col("depth").alias("__depth"), F.col("conv_id")
                           .alias("__parent"))
        burst = F.broadcast(burst) if count <= BROADCAST_HEADS else burst
        closed.append(open_.join(burst, "head", "left_anti"))
        open_ = materialize(_with_head(
            open_.join(burst, "head").filter(F.octet_length("string") > F.octet_length("path"))
            .withColumn("up", F.concat("up", F.array("__depth")))
            .withColumn("parent", F.col("__parent")), F.col("__depth") + 1)
            .drop("path", "__depth", "__parent"))
    containers = reduce(DataFrame.unionByName, closed)
    path = scratch_path(turns.sparkSession, "trie-nodes")
    containers.repartition("head").sortWithinPartitions("head", "string") \
        .select("head", "string", "n", "conv_id", "ends", "parent", "up") \
        .mapInArrow(_swept, f"{NODE}, head binary, up array<long>").write.parquet(path)
    nodes = turns.sparkSession.read.parquet(path)
    below = nodes.drop("head", "up")
    return below.unionByName(_head_nodes(reduce(DataFrame.unionByName, heads), nodes)) \
        if heads else below


def _distinct_strings(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Distinct conversations as strings of records, with number, smallest id and fingerprint."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    record = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
                            .cast("binary")), F.lpad(F.hex(word_count(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", record.alias("record")).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    strings = rows.filter("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["record"], "")).alias("string"))
    # the ids of a conversation that very many repeat are joined in pieces
    pieces = strings.groupBy("string", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        "string", "block", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0))
        .alias("conv_id"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ends"))
    whole = pieces.repartition("string").sortWithinPartitions("string", "block").drop("block") \
        .mapInArrow(_joined, "string binary, n long, conv_id long, ends string")
    return materialize(_with_head(
        whole.withColumn("parent", F.lit(None).cast("long"))
        .withColumn("up", F.array().cast("array<long>")), F.lit(0)))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string from its pieces in order; only the fingerprint is carried between them."""
    last, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if last and last["string"] == row["string"]:
                last["n"] += row["n"]
                digest.update(b",")
            else:
                if last:
                    done.append({**last, "ends": digest.hexdigest()})
                last, digest = row, hashlib.sha256()
            digest.update(row["ends"].encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, batch.schema)
    if last:
        yield pa.RecordBatch.from_pylist([{**last, "ends": digest.hexdigest()}], batch.schema)


def _with_head(rows: DataFrame, depth: Column) -> DataFrame:
    """Put each string into the container under its first ``depth`` turns."""
    return rows.withColumn("head", F.substring("string", F.lit(1), (depth * RECORD).cast("int")))


def _oversized(open_: DataFrame, container_bytes: int) -> DataFrame:
    """Containers that must burst, each with the path that all of its strings share."""
    sizes = open_.groupBy("head").agg(
        F.sum(F.octet_length("string")).alias("bytes"), F.count(F.lit(1)).alias("strings"),
        F.min(F.struct("string", "ends", "parent", "up")).alias("first"),
        F.max("string").alias("last"), F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"))
    # what the first and the last string share, all between them share too
    turns = (F.octet_length("first.string") / RECORD).cast("int")
    differs = F.array_position(F.transform(F.sequence(F.lit(1), turns), lambda k: F.substring(
        "first.string", k * RECORD - RECORD + 1, F.lit(RECORD)) != F.substring(
        "last", k * RECORD - RECORD + 1, F.lit(RECORD))), True)
    depth = F.when(turns == 0, 0).when(differs == 0, turns).otherwise(differs - 1).cast("long")
    return sizes.filter((F.col("bytes") > container_bytes) & (F.col("strings") > 1)) \
        .withColumn("depth", depth) \
        .withColumn("path", F.substring("first.string", F.lit(1),
                                        (F.col("depth") * RECORD).cast("int"))) \
        .select("head", "path", "depth", "n", "conv_id", "first.parent", "first.up",
                F.when(F.octet_length("first.string") == F.octet_length("path"),
                       F.col("first.ends")).otherwise(NOBODY).alias("ends"))


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, whose strings come one after another in ascending order."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["head"] != rows[0]["head"]:
                yield _nodes(rows)
                rows = []
            rows.append(row)
    if rows:
        yield _nodes(rows)


def _nodes(rows: list[dict]) -> pa.RecordBatch:
    """Nodes at and below the head of one container."""
    top = len(rows[0]["head"]) // RECORD
    nodes: list[dict] = []
    above: list[int] = []
    path: list[int] = []
    before = b""
    for row in rows:
        string = row["string"]
        shared = top
        while before[shared * RECORD:][:RECORD] == string[shared * RECORD:][:RECORD] != b"":
            shared += 1
        depth = shared + 1 if nodes else top
        del path[depth - top:]
        for k in range(depth, len(string) // RECORD + 1):
            above.append(path[-1] if path else -1)
            path.append(len(nodes))
            words = int.from_bytes(string[k * RECORD - 4:k * RECORD]) if k else 0
            nodes.append({"conv_id": row["conv_id"], "depth": k, "n_convs": 0, "n_children": 0,
                          "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NOBODY, "words": words})
        end = nodes[path[-1]]
        end["n_convs"], end["ends_sha256"] = row["n"], row["ends"]
        end["conv_id"] = min(end["conv_id"], row["conv_id"])
        before = string
    for node, parent in zip(reversed(nodes), reversed(above)):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if parent >= 0:
            up = nodes[parent]
            up["conv_id"] = min(up["conv_id"], node["conv_id"])
            up["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                up[name] += node[name]
    for node, parent in zip(nodes, above):
        node["parent_conv_id"] = nodes[parent]["conv_id"] if parent >= 0 else rows[0]["parent"]
    nodes[0] |= {"head": rows[0]["head"], "up": rows[0]["up"]}
    return pa.RecordBatch.from_pylist(nodes, pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("head", pa.binary()),
        ("up", pa.list_(pa.int64()))]))


def _head_nodes(heads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes on the paths of burst containers, with the totals of all that lies below them."""
    places = F.sequence((F.octet_length("head") / RECORD).cast("long"), F.col("depth"))
    words = F.conv(F.hex(F.substring("path", (F.col("k") * RECORD - 3).cast("int"), F.lit(4))),
                   16, 10).cast("long")
    onwards = Window.partitionBy("path").orderBy(F.desc("k"))
    chain = heads.withColumn("k", F.explode(places)) \
        .withColumn("own", F.when(F.col("k") > 0, (F.col("n") - 1) * words).otherwise(0)) \
        .withColumn("saved", F.sum("own").over(onwards))
    # heads and containers each add to every head above them
    parts = nodes.filter("up is not null").select("head", "up", "n_leaves", "saved_tokens")
    parts = parts.unionByName(
        chain.groupBy("head", "up").agg(F.sum("own").alias("saved_tokens"))
        .withColumn("n_leaves", F.lit(0).cast("long")))
    sums = parts.withColumn("at", F.explode("up")) \
        .groupBy(F.substring("head", F.lit(1), (F.col("at") * RECORD).cast("int")).alias("path")) \
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
             F.count_if(F.col("at") == F.element_at("up", -1)).alias("children"))
    last = F.col("k") == F.col("depth")
    return chain.join(sums, "path").select(
        "conv_id", F.col("k").alias("depth"),
        F.when(F.col("k") * RECORD == F.octet_length("head"), F.col("parent"))
        .otherwise(F.col("conv_id")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.when(last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("below")).alias("saved_tokens"),
        F.when(last, F.col("ends")).otherwise(NOBODY).alias("ends_sha256"))
