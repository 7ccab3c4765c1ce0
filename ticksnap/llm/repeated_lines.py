"""Removal of repeated runs of lines with a suffix array over line ids.

Documents are sequences of line ids. The suffix array is built by distributed prefix doubling: blocks of 1, 2,
4, ... lines are ranked in turn, a block's rank following from those of its two halves. Places with one rank are an
interval of a common prefix; two overlapping blocks give the interval of any length between.

A run of lines counts as a copy if it has enough characters and also stands earlier. Any such run is covered
by its shortest parts with enough characters, from each line onwards and up to each line. So it is enough
to look up the interval of each of these parts: its earliest place is the original, all others are copies.
Doubling ends with the longest part, which has few lines unless they are very short, or when nothing repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import text_batches
from ticksnap.session import new_run_dir, ship_library, work_root
from ticksnap.sources.tables import read_table

#: Shorter repeated runs stay: they are chance ("The end.") rather than copies.
MIN_CHARS = 20


def line_table(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc, no, line, ahead, behind)`` of every line of ``docs``, an id and a text.

    ``line`` is a digest; ``ahead`` and ``behind`` are how many lines from this one on, or up to it, have ``min_chars``
    characters (null if too few are left).
    """

    def split(batches):
        for ids, texts in text_batches(batches):
            lines = pc.split_pattern(texts, pattern="\n")
            starts = np.asarray(lines.offsets, np.int64)
            starts, each = starts - starts[0], lines.flatten()
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            total = np.concatenate([[0], np.cumsum(np.asarray(pc.utf8_length(each)))])
            at = np.arange(len(each))
            last = np.searchsorted(total, total[:-1] + min_chars)  # the first line after the shortest part from here on
            first = np.searchsorted(total, total[1:] - min_chars, "right") - 1
            ahead, behind = np.maximum(last - at, 1), np.maximum(at + 1 - first, 1)
            digests = pa.array([xxhash.xxh3_128_digest(x) for x in each.cast(pa.large_binary()).to_pylist()], pa.binary())
            columns = [ids.take(pa.array(owner)), pa.array(at - starts[owner]), digests]
            columns += [pa.array(ahead, mask=last > starts[owner + 1]), pa.array(behind, mask=first < starts[owner])]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "no", "line", "ahead", "behind"])

    kind = docs.schema[docs.columns[0]].dataType.simpleString()
    return docs.mapInArrow(split, f"doc {kind}, no bigint, line binary, ahead bigint, behind bigint")


def _ranked(blocks: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Distinct ``blocks`` with a number that ascends in the order of ``keys``, as in a suffix array."""
    ordered = blocks.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ordered.withColumn(name, F.monotonically_increasing_id()).checkpoint()


def later_copies(lines: DataFrame) -> DataFrame:
    """``(doc, no, size)`` of parts that cover all copied runs of lines, for stored ``lines`` of :func:`line_table`.

    Rows equal in ``doc`` and ``no`` count once.
    """
    spark, folder = lines.sparkSession, new_run_dir(lines.sparkSession, "lines")
    repeated = lines.select("doc", "no", "line").distinct().groupBy("line").count().where("count > 1").select("line")
    blocks = lines.join(_ranked(repeated, ["line"], "rank"), "line").select("doc", "no", "rank").distinct().checkpoint()
    onwards = lines.where("ahead IS NOT NULL").select("doc", "no", F.col("ahead").alias("size"))
    upto = lines.where("behind > 1").select("doc", (F.col("no") - F.col("behind") + 1).alias("no"), F.col("behind").alias("size"))
    # Both ends of a copied part are repeated lines.
    ends = blocks.select("doc", (F.col("no") + 1).alias("end"))
    parts = onwards.union(upto).join(blocks.select("doc", "no"), ["doc", "no"]).withColumn("end", F.col("no") + F.col("size"))
    parts = parts.join(ends, ["doc", "end"]).distinct().checkpoint()
    longest, size, place = parts.agg(F.max("size")).first()[0] or 0, 1, F.struct("doc", "no")
    while True:
        own = parts.where(F.col("size").between(size, 2 * size - 1)).join(blocks, ["doc", "no"])
        tails = blocks.select("doc", (F.col("no") + size).alias("end"), F.col("rank").alias("tail"))
        own = own.join(tails, ["doc", "end"])
        interval = ["rank", "tail", "size"]
        first = own.groupBy(*interval).agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
        own.join(first, interval).where(place > F.col("first")).select("doc", "no", "size").write.parquet(f"{folder}/{size}")
        if 2 * size > longest:
            break
        after = blocks.select("doc", (F.col("no") - size).alias("no"), F.col("rank").alias("next"))
        pairs = blocks.join(after, ["doc", "no"])
        names = _ranked(pairs.groupBy("rank", "next").count().where("count > 1").drop("count"), ["rank", "next"], "joined")
        if names.isEmpty():
            break
        blocks = pairs.join(names, ["rank", "next"]).select("doc", "no", F.col("joined").alias("rank")).checkpoint()
        size *= 2
    return spark.read.parquet(*(f"{folder}/{1 << k}" for k in range(size.bit_length())))


def drop_repeated_lines(
    docs: DataFrame, *, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs``, with later copies of repeated runs of lines cut from the text.

    A run counts if it has ``min_chars`` characters, line ends not counted. The first copy, by id and then by line, stays. Adds ``line_counts``: ``lines`` (of the input), ``removed``
    and ``runs`` (removed stretches). A document may end up with an empty text but is never dropped. A null
    text stays null; rows equal in id and text are one document and get the same text; an existing
    column ``line_counts`` is replaced.
    """
    work_root(docs.sparkSession)
    ship_library(docs.sparkSession)
    text = F.col(text_col).cast("string")
    key, path = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest")), new_run_dir(docs.sparkSession, "lines")
    line_table(docs.where(text.isNotNull()).select(key.alias("doc"), text.alias("text")), min_chars).write.parquet(path)
    copies = later_copies(docs.sparkSession.read.parquet(path))
    gone = copies.groupBy("doc").agg(F.collect_set(F.struct("no", "size")).alias("gone"))

    @F.pandas_udf("text string, lines bigint, removed bigint, runs bigint")
    def cut(texts, gone):
        import pandas as pd

        made = []
        for text, parts in zip(texts, gone, strict=True):
            if text is None:
                made.append((None, 0, 0, 0))
                continue
            lines = text.split("\n")
            removed = sorted({no for part in parts for no in range(part["no"], part["no"] + part["size"])}) if parts is not None else []
            lost = set(removed)
            kept = "\n".join([x for i, x in enumerate(lines) if i not in lost]) if lost else text
            made.append((kept, len(lines), len(removed), int(np.count_nonzero(np.diff(removed, prepend=-2) > 1))))
        return pd.DataFrame(made, columns=["text", "lines", "removed", "runs"])

    rows = docs.select(key.alias("doc"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    matched = rows.join(gone.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")), "left")
    made = matched.select("row", cut(F.col("row").getField(text_col).cast("string"), "gone").alias("made"))
    columns = [F.col("made.text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != "line_counts"]
    return made.select(*columns, F.struct("made.lines", "made.removed", "made.runs").alias("line_counts"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated runs of lines from the whole ``documents`` table: ids, counts and the texts that are left."""
    cut = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", F.col("line_counts.lines").alias("n_lines"), F.col("line_counts.removed").alias("n_removed"), F.col("line_counts.runs").alias("n_runs"), "text")
