"""Exact removal of long repeated strings with enhanced suffix arrays.

A suffix array over every byte of a corpus would hold hundreds of bytes for each byte of text, so only
suffixes at anchors are sorted: of the 64-byte grams inside each 200-byte window, the one with the
smallest hash. Equal windows have equal anchors, so every repeated window is found from a pair of anchors
with the same gram. Anchors whose whole surroundings are equal are settled by counting, which also
takes care of passages with very many copies. The other surroundings are sorted into suffix arrays,
one for each gram. A scan over the common prefixes of neighbours builds the tree of prefix intervals;
where the members of an interval differ to the left, the text they share in both directions is a
maximal repeat, and every member gets its span. A gram with too many surroundings for one array, such as
the end of a common header, has each window around it counted instead, which takes tasks of any number.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import raw_bytes, text_batches
from ticksnap.llm.cells import whole_runs
from ticksnap.session import new_run_dir, ship_library, work_root
from ticksnap.sources.tables import read_table

REPEAT_BYTES = 200
GRAM_BYTES = 64
#: Different surroundings of one gram that one task sorts (about 100 MB); of more, the windows are counted.
PART_SIZE = 200_000
_BLOCK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_BLOCK + 512, _BASE)]))
_INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_BLOCK + 512, np.uint64(pow(int(_BASE), -1, 1 << 64)))]))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchors(text: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of all windows of ``size`` bytes, and the hashes of their grams."""
    found, hashes, width = [], [], size - gram + 1
    for at in range(0, len(text) - size + 1, _BLOCK - size):
        block = text[at : at + _BLOCK]
        total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[block] * _POWERS[: len(block)])])
        n = len(block) - gram + 1
        own = (total[gram:] - total[:-gram]) * _INVERSES[:n]
        own ^= own >> np.uint64(29)
        own *= _BASE
        lowest = _running_min(own, width)
        # A gram is the smallest of some window if no window around it has a smaller one throughout.
        ends = np.zeros(width - 1, np.uint64)
        highest = ~_running_min(~np.concatenate([ends, lowest, ends]), width)
        chosen = np.flatnonzero(own == highest)
        found.append(chosen + at)
        hashes.append(own[chosen])
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    positions, first = np.unique(np.concatenate(found), return_index=True)
    return positions, np.concatenate(hashes)[first]


def _common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def repeat_spans(before: list[bytes], after: list[bytes], size: int) -> Iterator[tuple[int, int, int]]:
    """``(member, bytes to the left, bytes to the right)`` of each member's repeats of ``size`` bytes or more.

    ``after`` is what follows each member, in ascending order: a suffix array. ``before`` is what precedes
    it, last byte first. The scan keeps the open intervals of a common prefix on a stack, each with its members
    in order of ``before``, where neighbours share the most to the left. The smaller of two intervals is put into the
    larger one, and only members that become neighbours are compared: others share more to the right.
    """
    left, right = [0] * len(after), [0] * len(after)
    member = sorted(range(len(before)), key=before.__getitem__)
    place = [0] * len(member)
    for at, i in enumerate(member):
        place[i] = at

    def united(large: list[int], small: list[int], depth: int) -> list[int]:
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            insort(large, x)
        for x in small:
            at = bisect_left(large, x)
            for other in large[max(at - 1, 0) : at] + large[at + 1 : at + 2]:
                a, b = member[x], member[other]
                shared = _common(before[a], before[b])
                if shared + depth >= size:
                    for i in (a, b):
                        left[i], right[i] = max(left[i], shared), max(right[i], depth)
        return large

    stack: list[tuple[int, list[int]]] = []
    members = [place[0]]
    for i in range(1, len(after) + 1):
        depth = _common(after[i - 1], after[i]) if i < len(after) else -1
        while stack and stack[-1][0] >= max(depth, 0):
            above, earlier = stack.pop()
            members = united(earlier, members, above)
        if i < len(after):
            stack.append((depth, members))
            members = [place[i]]
    return ((i, a, b) for i, (a, b) in enumerate(zip(left, right, strict=True)) if b)


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the work folder and read back: smaller than a checkpoint of many integers."""
    path = new_run_dir(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def counted_spans(marked: DataFrame, *, size: int, gram: int) -> DataFrame:
    """``(doc, start, end)`` of what repeated windows cover around each mark, found by counting windows.

    ``marked`` has ``doc``, its ``text`` and ``marks``, the places of grams of ``gram`` bytes. A window counts once for each
    place that its gram has in it, so two marks inside one window do not make it a repeat.
    """
    reach = size - gram

    def windows(batches):
        for batch in batches:
            docs_, texts, marks = (c.to_pylist() for c in batch.columns)
            places = [(doc, text, at) for doc, text, own in zip(docs_, map(str.encode, texts), marks, strict=True) for at in own]
            for i in range(0, len(places), 1000):
                rows = [
                    (doc, at, x, xxhash.xxh3_64_intdigest(text[x : x + size], at - x))
                    for doc, text, at in places[i : i + 1000]
                    for x in range(max(0, at - reach), min(at, len(text) - size) + 1)
                ]
                columns = [*zip(*rows, strict=True)]
                hashes = np.array(columns.pop(), np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns), pa.array(hashes)], ["doc", "at", "start", "window"])

    found = _stored(marked.select("doc", "text", "marks").mapInArrow(windows, "doc bigint, at bigint, start bigint, window bigint"))
    again = _stored(found.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"))
    covered = found.join(again, "window").groupBy("doc", "at").agg(F.min("start").alias("start"), (F.max("start") + size).alias("end"))
    return covered.select("doc", "start", "end")


def repeated_spans(docs: DataFrame, *, size: int, gram: int, text_col: str) -> DataFrame:
    """``(doc, start, end)`` byte spans that cover all repeated strings of ``size`` bytes of each document.

    ``doc`` is the column of that name; equal rows are copies of each other.
    """
    reach = size - gram
    texts = docs.select("doc", F.col(text_col).alias("text"))

    def mark(batches):
        for keys, whole in text_batches(batches):
            data, offsets = raw_bytes(whole)
            octets, bounds = np.frombuffer(data, np.uint8), offsets.tolist()
            for doc, a, b in zip(keys.to_pylist(), bounds[:-1], bounds[1:], strict=True):
                if b - a < size:
                    continue
                at, grams = anchors(octets[a:b], size, gram)
                around = [xxhash.xxh3_64_intdigest(data[max(a, a + x - reach) : min(b, a + x + size)], min(x, reach)) for x in at.tolist()]
                columns = [pa.repeat(pa.scalar(doc, pa.int64()), len(at)), pa.array(at), pa.array(grams.view(np.int64)), pa.array(np.array(around, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "at", "gram", "around"])

    marked = texts.mapInArrow(mark, "doc bigint, at bigint, gram bigint, around bigint")
    # Stored, so that the join shuffles both sides and Spark can split the share of a very frequent gram.
    again = _stored(marked.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"))
    shared = _stored(marked.join(again, "gram"))
    kinds = _stored(shared.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one")))
    copies = shared.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"])
    copied = copies.select("doc", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + size).alias("end"))

    mixed = kinds.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    open_ones = kinds.join(mixed.where(F.col("n") <= PART_SIZE).select("gram"), "gram").select("gram", "one.doc", "one.at")
    wanted = open_ones.groupBy("doc").agg(F.collect_list(F.struct("at", "gram")).alias("marks"))

    def surroundings(batches):
        for batch in batches:
            for doc, text, marks in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                data = text.encode()
                rows = [(doc, m["at"], m["gram"], data[max(0, m["at"] - reach) : m["at"]][::-1], data[m["at"] : m["at"] + size]) for m in marks]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), around_types, strict=True)], around_names)

    around_names = ["doc", "at", "gram", "before", "after"]
    around_types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    # All columns go along, so that Spark moves the texts once for this join and the caller's.
    whole = docs.join(wanted, "doc").dropDuplicates(["doc"]).select("doc", text_col, "marks", *[c for c in docs.columns if c not in ("doc", text_col)])
    around = whole.mapInArrow(surroundings, "doc bigint, at bigint, gram bigint, before binary, after binary")
    arrays = around.repartition("gram").sortWithinPartitions("gram", "after")

    def scan(batches):
        for table, runs in whole_runs(batches, ["gram"]):
            docs_, ats = (table.column(c).to_numpy() for c in ("doc", "at"))
            before, after = (table.column(c).to_pylist() for c in ("before", "after"))
            found = [(a + i, x, y) for a, b in zip(runs[:-1], runs[1:], strict=True) for i, x, y in repeat_spans(before[a:b], after[a:b], size)]
            rows, left, right = np.array(found, np.int64).reshape(-1, 3).T
            columns = [docs_[rows], ats[rows] - left, ats[rows] + right]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "end"])

    spans = copied.union(arrays.mapInArrow(scan, "doc bigint, start bigint, end bigint"))
    frequent = mixed.where(F.col("n") > PART_SIZE).select("gram").checkpoint()
    if frequent.isEmpty():
        return spans
    marks = kinds.join(frequent, "gram").groupBy("one.doc").agg(F.collect_list("one.at").alias("marks"))
    return spans.union(counted_spans(texts.join(marks, "doc").dropDuplicates(["doc"]), size=size, gram=gram))


def remove_repeats(
    docs: DataFrame, *, size: int = REPEAT_BYTES, gram: int = GRAM_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the bytes of any ``size``-byte string that also starts elsewhere.

    Columns: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` (of what is
    left, joined) and ``kept`` (the same as bytes, which may cut a character in two). All copies go, the
    first one too; strings are judged on the input and do not cross documents. A null text counts as
    empty; a repeated row is a copy like any other; other columns of ``docs`` are not read.
    """
    work_root(docs.sparkSession)
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    spans = repeated_spans(rows, size=size, gram=gram, text_col="text")
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            made = []
            for data, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                gone = np.zeros(len(data) + 1, np.int8)
                for span in spans or ():
                    gone[span["start"] : span["end"]] = 1
                gone[-1] = 0
                kept = np.frombuffer(data, np.uint8)[gone[:-1] == 0].tobytes() if spans else data
                runs = int(np.count_nonzero(np.diff(gone, prepend=0) == 1))
                made.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*made, strict=True), types, strict=True))], names)

    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return rows.join(spans, "doc", "left").select("id", "text", "spans").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings of 200 bytes from the whole ``documents`` table."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
