"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A BK-tree keeps fingerprints under the integer Hamming distance to their parent, so a search within
a radius follows only the edges whose distance can lead to a match. One tree over a corpus would be
slow and could not be split, so fingerprints are dealt into shards first: the 64 bits are cut into
blocks, and of two fingerprints within the radius enough blocks agree that they share a shard. Each
shard gets a tree of its own where its fingerprints meet; nothing that grows with the corpus is
broadcast or collected.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import SPACED_LOWER, raw_bytes, text_batches
from ticksnap.llm.cells import dealt_in_cells, whole_runs
from ticksnap.llm.components import connected_components
from ticksnap.session import ship_library, work_root
from ticksnap.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
#: Blocks of the fingerprint, and how many of them two neighbours are sure to share (blocks - radius).
BLOCKS = 5
#: Fingerprints of one shard that one task compares; larger shards are compared in pairs of parts.
PART_SIZE = 4096

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of the word shingles of a text whose white space is spaces only."""
    words = text.split()
    if not words:
        return []
    plain = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    hashed = xxhash.xxh64_intdigest
    return [hashed(plain[a:b], 42) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)]


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes."""
    if not len(hashes):
        return 0
    full = np.zeros(64, np.int64)
    rows = np.arange(0, len(hashes), 255)  # byte-wide counters hold so many
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, rows)
        full[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * full > len(hashes)).tolist())


def fingerprints(docs: DataFrame, *, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed 64-bit integer) of each document."""
    ship_library(docs.sparkSession)

    def digest(batches):
        for ids, texts in text_batches(batches):
            data, offsets = raw_bytes(texts)
            data, bounds = data.translate(SPACED_LOWER), offsets.tolist()
            marks = [
                majority_bits(np.array(shingle_hashes(data[a:b], shingle_words), np.uint64))
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            signed = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, signed], [id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return columns.mapInArrow(digest, f"`{id_col}` {id_type}, fingerprint bigint")


class BKTree:
    """Integers by Hamming distance: each child hangs under its distance to the parent."""

    def __init__(self):
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        if self.root is None:
            self.root, self.children[value] = value, {}
            return
        node = self.root
        while distance := (node ^ value).bit_count():
            below = self.children[node]
            if distance not in below:
                below[distance], self.children[value] = value, {}
                return
            node = below[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All stored values at most ``radius`` bits away."""
        found, stack = [], [] if self.root is None else [self.root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            stack += [x for d, x in self.children[node].items() if distance - radius <= d <= distance + radius]
        return found


def _shard_links(left: list[int], right: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values within ``radius`` of each other, none that closes a circle.

    Values of ``left`` are compared with each other and with ``right``.
    """
    tree, group, links = BKTree(), {x: x for x in left + right}, []

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    for values, grows in ((left, True), (right, False)):
        for value in values:
            for near in tree.within(value, radius):
                a, b = top(near), top(value)
                if a != b:
                    group[b] = a
                    links.append((near, value))
            if grows:
                tree.add(value)
    return links


def near_links(marks: DataFrame, *, radius: int = RADIUS, blocks: int = BLOCKS, part_size: int = PART_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` within ``radius`` bits.

    Not every close pair is linked directly, but any two are connected. A shard of more than
    ``part_size`` values is cut into parts, and each pair of parts is compared by a task of its own.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    shared = [sum(chosen) for chosen in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in shared]
    masked = [F.struct(F.lit(i).alias("no"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    dealt = marks.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*masked)).alias("shard"))
    cells = dealt_in_cells(dealt, "shard", "fingerprint", part_size).select("shard.*", "i", "j", "first", "fingerprint")
    keys = ["no", "bits", "i", "j"]

    def link(batches):
        for table, runs in whole_runs(batches, keys):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            first = table.column("first").to_numpy()
            links = []
            for a, b in zip(runs[:-1], runs[1:], strict=True):
                own, some = values[a:b], first[a:b]
                links += _shard_links(own[some].tolist(), own[~some].tolist(), radius)
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a bigint, b bigint")


def simhash_groups(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Columns: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable
    over fingerprints that differ in at most ``radius`` bits. Texts without a word, null ones included,
    have the fingerprint zero. Repeated rows stay; other columns of ``docs`` are not read.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col).checkpoint()
    groups = connected_components(near_links(marked, radius=radius)).withColumnRenamed("node", "fingerprint")
    least = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")).join(groups, "fingerprint", "left")
    least = least.withColumn("component", F.coalesce("component", "fingerprint"))
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    names = least.join(named, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
