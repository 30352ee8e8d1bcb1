"""A trie of conversations that share their first turns.

It tells how much a prefix cache would save, and which openings are common. Turns become short
ids, so texts are read once and never grouped. A burst trie then finds the parts that one
task can build: all conversations under a trie head form a container, and a container with too
many turns bursts into one container for each next turn. What is left is sorted and swept
into nodes; the nodes above the heads are summed up from the heads.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.stored import stored

#: Turns under one trie head that a single task sweeps.
CONTAINER_TURNS = 20_000
#: Bytes of a turn in a path: sixteen of its digest, eight for the length of its text.
_TURN = 24
_NO_END = sha256().hexdigest()


def _turn(role: Column, text: Column) -> Column:
    """A turn as hexadecimal digits; equal for equal roles and texts only."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 16, "0"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation as the bytes of its turns in order."""
    rows = turns.select("conv_id", F.struct("turn", _turn(F.col("role"), F.col("text")).alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "t")
    in_order = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(in_order, lambda t: t["id"]), "")).alias("path"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, least id and digest of the ids for each key; rows come sorted by key and id.

    A digest needs its ids one after another, but only its running state is held.
    """
    names, key, count, least, digest = ("conv_id", "n", "ends"), None, 0, 0, None
    for batch in batches:
        done, keys, ids = [], batch.column("key").to_pylist(), batch.column("conv_id").to_numpy()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]) if keys else ():
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if digest is not None and keys[a] == key:
                digest.update(b"," + text)
                count += b - a
                continue
            if digest is not None:
                done.append((least, count, digest.hexdigest()))
            key, count, least, digest = keys[a], b - a, int(ids[a]), sha256(text)
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names)
    if digest is not None:
        yield pa.record_batch([pa.array([x]) for x in (least, count, digest.hexdigest())], names)


def _distinct(paths: DataFrame) -> DataFrame:
    """One row per distinct path, with its conversations' number, least id and digest."""
    keyed = paths.select(F.unhex(F.sha2("path", 256)).alias("key"), "conv_id")
    keyed = keyed.repartition("key").sortWithinPartitions("key", "conv_id")
    return keyed.mapInArrow(_digested, "conv_id long, n long, ends string").join(paths, "conv_id")


def _prefix(path: str, turns: Column | str) -> Column:
    """The first ``turns`` turns of a path."""
    return F.expr(path).substr(F.lit(1), (F.expr(turns) if isinstance(turns, str) else turns) * _TURN)


def _burst(rows: DataFrame, limit: int) -> DataFrame:
    """Gives every path the length of its container's head; NULL if it ends above all containers.

    The root always bursts. A container that has turns in common beyond its head skips them, so
    each round splits it.
    """
    size = F.expr(f"octet_length(path) div {_TURN}")
    rows = stored(rows.withColumn("size", size).withColumn("head", F.when(size > 0, 1)), "trie-containers")
    while True:
        keyed = rows.withColumn("key", _prefix("path", "head"))
        # More than `limit` turns each: there are few of them, whatever the number of conversations.
        large = keyed.where("head is not null").groupBy("key").agg(
            F.sum(F.col("size") - F.col("head")).alias("turns"), F.count("*").alias("paths"), F.min("path").alias("low"), F.max("path").alias("high")
        ).where((F.col("turns") > limit) & (F.col("paths") > 1))
        large = stored(large.select("key", F.arrow_udf(_shared, "int")("low", "high").alias("shared")), "trie-bursts")
        if large.isEmpty():
            return rows
        head = F.when(F.col("shared").isNull(), F.col("head")).when(F.col("size") > F.col("shared"), F.col("shared") + 1)
        burst = keyed.join(large, "key", "left").withColumn("head", head)
        rows = stored(burst.select(*rows.columns), "trie-containers")


def _shared(low: pa.Array, high: pa.Array) -> pa.Array:
    """How many whole turns two paths have in common at their start."""
    return pa.array([len(commonprefix(pair)) // _TURN for pair in zip(low.to_pylist(), high.to_pylist())], pa.int32())


_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, prefix binary"


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    """All nodes of one container, given its distinct paths in order."""
    head = rows[0][1]
    depth, parent, size, least, count, ends = [], [], [], [], [], []
    stack, before = [], b""
    for path, _, conv, n, digest in rows:
        length = len(path) // _TURN
        shared = max(len(commonprefix((before, path))) // _TURN, head - 1) if before else head - 1
        del stack[shared - head + 1 :]
        for d in range(shared + 1, length + 1):
            parent.append(stack[-1] if stack else -1)
            stack.append(len(depth))
            depth.append(d)
            size.append(int.from_bytes(path[d * _TURN - 8 : d * _TURN], "big"))
            least.append(conv)
            count.append(0)
            ends.append(_NO_END)
        count[-1], ends[-1], before = n, digest, path
    children, leaves, saved = ([0] * len(depth) for _ in range(3))
    for i in range(len(depth) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += (count[i] - 1) * size[i]
        if (p := parent[i]) >= 0:
            children[p] += 1
            count[p] += count[i]
            leaves[p] += leaves[i]
            saved[p] += saved[i]
            least[p] = min(least[p], least[i])
    top = rows[0][0][: head * _TURN]
    above = [least[p] if p >= 0 else None for p in parent]
    columns = [least, depth, above, count, children, leaves, saved]
    return pa.record_batch(
        [*(pa.array(c, pa.int64()) for c in columns), pa.array(ends), pa.array([top] + [None] * (len(depth) - 1), pa.binary())],
        [field.split()[0] for field in _NODE.split(", ")],
    )


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers; paths come in order, so a container's lie side by side."""
    open_: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "head", "conv_id", "n", "ends"))):
            if open_ and (row[1] != open_[0][1] or not row[0].startswith(open_[0][0][: row[1] * _TURN])):
                yield _nodes(open_)
                open_ = []
            open_.append(row)
    if open_:
        yield _nodes(open_)


def _upper(heads: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes above all heads, from the heads and from the paths that end up there."""
    parts = heads.select(
        "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"), F.col("prefix").alias("path"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - 1)).alias("depth"),
    ).unionByName(ended.select(
        "conv_id", F.col("n").alias("n_convs"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), "ends", "path",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("size"))).alias("depth"),
    ))
    below = F.when(F.octet_length("path") > F.col("depth") * _TURN, _prefix("path", F.col("depth") + 1))
    ends = F.when(F.octet_length("path") == F.col("depth") * _TURN, F.col("ends"))
    # Summed per child first: a node may have as many children as there are conversations.
    by_child = parts.groupBy(_prefix("path", "depth").alias("prefix"), "depth", below.alias("child")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max(ends).alias("ends"),
    )
    nodes = stored(by_child.groupBy("prefix", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.coalesce(F.max("ends"), F.lit(_NO_END)).alias("ends_sha256"),
    ), "trie-top")
    length = F.conv(F.hex(F.col("prefix").substr(F.col("depth").cast("int") * _TURN - 7, F.lit(8))), 16, 10).cast("long")
    own = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * length).otherwise(0)
    up = nodes.select(own.alias("own"), "prefix", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth"))).alias("d"))
    up = up.groupBy(_prefix("prefix", "d").alias("prefix")).agg(F.sum("own").alias("own"))
    return nodes.join(up, "prefix").withColumn("saved_tokens", F.col("saved_tokens") + F.col("own")).drop("own")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct run of first turns, from the textless root down.

    ``turns`` has conv_id, turn, role and text, other columns are ignored. Turns are taken by number,
    null first, and by content if numbers are equal; null roles and texts are empty; rows without
    conv_id are left out. ``conversations`` (conv_id) may add conversations that have no turns. A
    conversation is held as 24 bytes a turn. No conversations give no rows.

    Returns, per node: conv_id, the least of its conversations; depth; parent_conv_id, the parent's
    conv_id; n_convs, conversations that start with it; n_children; n_leaves, nodes without
    children in its subtree, itself included; saved_tokens, the text bytes in its subtree that a
    cache of shared prefixes saves; ends_sha256, a digest of the ids of conversations that end there.
    """
    rows = _burst(_distinct(stored(_paths(turns, conversations), "trie-paths")), container_turns)
    inside = rows.where("head is not null").withColumn("key", _prefix("path", "head"))
    inside = inside.repartition("key").sortWithinPartitions("path").select("path", "head", "conv_id", "n", "ends")
    swept = stored(inside.mapInArrow(_swept, _NODE), "trie-nodes")
    heads = swept.where("prefix is not null")
    upper = stored(_upper(heads, rows.where("head is null")), "trie-top")
    above = upper.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = heads.drop("parent_conv_id").unionByName(upper)
    joined = joined.withColumn("parent", F.when(F.col("depth") > 0, _prefix("prefix", F.col("depth") - 1))).join(above, "parent", "left")
    return swept.where("prefix is null").drop("prefix").unionByName(joined.drop("prefix", "parent"))
