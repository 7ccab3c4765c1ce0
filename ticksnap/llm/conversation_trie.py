"""The prefix trie of all conversations, built from sorted shards and a small skeleton.

A conversation's path joins the digests of its turns, so a node's conversations stand side by side once paths
are sorted. Paths are range-partitioned. Where the paths on both sides of a splitter agree, nodes reach over
more than one shard: they form the skeleton, whose size depends on the number of shards and not on that of the
conversations. The skeleton's splitter paths are broadcast; each sorted shard finishes all its other nodes in
one scan and gives partial figures for the skeleton's, which are added up and finished last.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticksnap.session import ship_library, work_root

#: Characters of a turn's digest in a path.
STEP = 32
_NODE = ["node", "parent_node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "turn_tokens", "finished"]


class _Open:
    """A node whose conversations are still being read."""

    def __init__(self, digest, tokens: int, shared: bool):
        self.digest, self.tokens, self.shared = digest, tokens, shared
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.below: list[list] = []

    def add(self, least, convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs


class ShardScan:
    """Builds the nodes of one shard from its paths in ascending order.

    ``borders`` are what the shard's first and last path share with the neighbouring shards: the nodes on
    them belong to the skeleton. A finished node is handed out with its parent, whose smallest member is
    known by then; a child of the skeleton is handed out without.
    """

    def __init__(self, borders: list[str]):
        self.borders, self.path = borders, ""
        self.open = [_Open(hashlib.md5(b""), 0, True)]
        self.rows: list[list] = []

    def _close(self) -> None:
        node, name, depth = self.open.pop(), None, len(self.open)
        name = node.digest.hexdigest()
        parent = self.open[-1] if self.open else None
        if parent:
            parent.add(node.least, node.convs)
        above = parent.digest.hexdigest() if parent else None
        for row in node.below:
            row[4] = None if node.shared else node.least
            self.rows.append(row)
        if node.shared:
            self.rows.append([name, above, depth, node.least, None, node.convs, node.children, node.leaves, node.saved, node.tokens, False])
            return
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.tokens
        parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
        parent.below.append([name, above, depth, node.least, None, node.convs, node.children, leaves, saved, node.tokens, True])

    def add(self, path: str, tokens: list[int], least, convs: int) -> None:
        agree = len(commonprefix([self.path, path])) // STEP
        while len(self.open) > agree + 1:
            self._close()
        for depth in range(agree, len(path) // STEP):
            digest = self.open[-1].digest.copy()
            digest.update(path[depth * STEP : (depth + 1) * STEP].encode())
            end = (depth + 1) * STEP
            self.open.append(_Open(digest, tokens[depth], any(b[:end] == path[:end] for b in self.borders if len(b) >= end)))
        self.open[-1].add(least, convs)
        self.path = path

    def finish(self) -> None:
        while self.open:
            self._close()


def finish_skeleton(partial: list[dict]) -> list[dict]:
    """The skeleton's nodes from their summed figures, from the deepest up."""
    nodes = {row["node"]: dict(row) for row in partial}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["turn_tokens"]
        parent = nodes.get(node["parent_node"])
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return list(nodes.values())


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, tokens)`` of each conversation: digests of its turns, joined, and each turn's words.

    Takes what :func:`prefix_trie` takes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role), F.lit(" "), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("tokens"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))  # skips the missing turns
    return ordered.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.tokens").alias("tokens"))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` from the result of :func:`conversation_paths`."""
    spark = paths.sparkSession
    work_root(spark)
    ship_library(spark)
    distinct = paths.groupBy("path").agg(F.first("tokens").alias("tokens"), F.min("conv_id").alias("least"), F.count("*").alias("convs"))
    shards = distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("shard", F.spark_partition_id()).checkpoint()
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    shared = ["", *(commonprefix([a["last"], b["first"]]) for a, b in zip(ends, ends[1:])), ""]
    splitters = spark.sparkContext.broadcast({e["shard"]: shared[i : i + 2] for i, e in enumerate(ends)})
    id_type = paths.schema["conv_id"].dataType.simpleString()
    types = ["string", "string", "int", id_type, id_type, *["bigint"] * 5, "boolean"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(_NODE, types, strict=True))

    def scan(batches):
        shard = None
        for batch in batches:
            for path, tokens, least, convs, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = shard or ShardScan(splitters.value[number])
                shard.add(path, tokens, least, convs)
            if shard and shard.rows:
                yield made(shard, batch.schema.field("least").type)
        if shard:
            shard.finish()
            yield made(shard, batch.schema.field("least").type)

    def made(shard, id_kind):
        rows, shard.rows = shard.rows, []
        kinds = [pa.string(), pa.string(), pa.int32(), id_kind, id_kind, *[pa.int64()] * 5, pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], _NODE)

    found = shards.mapInArrow(scan, schema).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    partial = found.where("NOT finished").groupBy("node", "parent_node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("turn_tokens").alias("turn_tokens"))
    columns = _NODE[:-2]
    skeleton = finish_skeleton([row.asDict() for row in partial.collect()])
    top = spark.createDataFrame([tuple(node[c] for c in columns) for node in skeleton], found.select(columns).schema)
    names = top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    rest = found.where("finished").join(F.broadcast(names), "parent_node", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.unionByName(rest.select(columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations as a node, from the root without turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more ``conv_id``, which have no turns if
    ``turns`` has none. Columns: ``node`` and ``parent_node`` (digests of the turns up to there), ``depth``,
    ``conv_id`` (the smallest of its members, the conversations that begin so) and ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (below it, or itself) and ``saved_tokens``: the words that need not be read again if each turn
    below it, its own last turn included, is read once for all its members.

    Turns go by number, a missing number first, equal numbers by role and then by digest; repeated rows are
    repeated turns. Null roles and texts count as empty. Turns without a ``conv_id`` belong to no conversation.
    Without any conversation there is no node. Other columns are not read. One conversation's digests (33
    bytes a turn, never its texts) must fit into a task.
    """
    return trie_nodes(conversation_paths(turns, conversations))


def member_digests(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the ascending, comma-joined ids of conversations that end at a node.

    Ids are hashed as they come in, so a node may have any number of them.
    """
    rows = paths.select(F.md5(F.col("path").cast("binary")).alias("node"), "conv_id")
    ordered = rows.repartition("node").sortWithinPartitions("node", "conv_id").select("node", F.col("conv_id").cast("string"))

    def digest(batches):
        last, state = None, None
        for batch in batches:
            done = []
            for node, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == last:
                    state.update(b"," + name.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = node, hashlib.sha256(name.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return ordered.mapInArrow(digest, "node string, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end at each."""
    paths = conversation_paths(turns, conversations).checkpoint()
    nodes = trie_nodes(paths).join(member_digests(paths), "node", "left")
    empty = hashlib.sha256(b"").hexdigest()
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"),
    )
