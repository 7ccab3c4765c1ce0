"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def dealt_in_cells(members: DataFrame, group: str, member: str, part_size: int) -> DataFrame:
    """Copies of ``members`` such that any two of a group meet in one cell; groups of one are left out.

    A group of up to ``part_size`` rows is one cell. A larger one is cut into parts by the hash of
    ``member``, and each pair of parts is a cell. Adds ``i`` and ``j``, the cell's parts, and ``first``, true
    for rows of part ``i``.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part_size)
    cut = members.join(sizes.select(group, parts.alias("parts")), group)
    cut = cut.withColumn("own", F.pmod(F.xxhash64(member), "parts"))
    pairs = F.expr("transform(sequence(0L, parts - 1), x -> struct(least(x, own) AS i, greatest(x, own) AS j))")
    cells = cut.withColumn("cell", F.explode(pairs)).withColumns({"i": F.col("cell.i"), "j": F.col("cell.j")})
    return cells.withColumn("first", F.col("own") == F.col("i")).drop("parts", "own", "cell")


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Sorted batches cut anew so that rows with equal integer ``keys`` stay together, and where each run
    starts (with the end)."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> list[int]:
        columns = [table.column(k).to_numpy() for k in keys]
        changed = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        return [0, *changed.tolist(), len(table)]

    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*held, batch])
        runs = starts(table)
        if len(runs) > 2:
            yield table.slice(0, runs[-2]), runs[:-1]
        held = table.slice(runs[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, starts(table)
