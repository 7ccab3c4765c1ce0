"""Keys, serial numbers and conflict handling for appends.

``assign_serial`` numbers rows 1..N in a total order without moving all rows to one task: the
rows are range-partitioned on the order (Spark samples the bounds, so a hot key range is split),
sorted within each partition, and numbered as partition offset plus position. The offsets come
from one count per partition, a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksnap.session import work_root

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_serial(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "index",
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` by ``order``, gap-free.

    Ties in ``order`` take consecutive numbers in an unspecified order. The ranged and sorted
    rows are checkpointed to the session's checkpoint folder, which pins the sampled range bounds
    and row positions across the two passes and cuts the lineage.
    """
    spark = df.sparkSession
    work_root(spark)
    cols = [_col(c) for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + position).cast("long")
    )
    return numbered.drop("_part", "_row", "_offset")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], null_keys_conflict: bool = False
) -> DataFrame:
    """Keep the first row of each key by ``order``; rows with a NULL key are all kept.

    Implemented as ``min(struct(order..., rest...))`` per key, an aggregate that combines on the
    map side, so a key holding a large share of the rows does not load one task.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + others]).alias("_first")
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    keyed = df if null_keys_conflict else df.where(~has_null)
    firsts = keyed.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*")
    firsts = firsts.select(*df.columns)
    if null_keys_conflict:
        return firsts
    return firsts.unionByName(df.where(has_null))


def insert_ignore_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prune_on: str | None = None,
) -> DataFrame:
    """Rows of ``batch`` to add: the first per key, minus keys ``target`` already holds.

    NULL keys never conflict. ``prune_on`` names a partition column of ``target`` derived from
    the keys (such as the snapshot date); joining on it as well lets Spark prune the target's
    partitions to those the batch touches.
    """
    firsts = first_per_key(batch, keys, order)
    stored = target.select(*keys, *([prune_on] if prune_on else []))
    if prune_on:
        # only the partitions the batch touches: a semi-join Spark turns into partition pruning
        touched = batch.select(prune_on).where(F.col(prune_on).isNotNull()).distinct()
        stored = stored.join(touched, prune_on, "left_semi")
    # joined on the keys alone, so the batch side keeps the partitioning of first_per_key
    return firsts.join(stored.select(*keys), list(keys), "left_anti")


def _holes(df: DataFrame, skip: Sequence[str]) -> Column:
    """Number of NULL (or NaN) values in a row, outside ``skip``."""
    terms = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        c = F.col(f"`{f.name}`")
        hole = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            hole = hole | F.isnan(c)
        terms.append(hole.cast("int"))
    return sum(terms[1:], terms[0]) if terms else F.lit(0)


def dedup_stored(df: DataFrame, keys: Sequence[str] = ("timestamp", "id"), order: str = "index") -> DataFrame:
    """One row per key, the one with the lowest ``order`` value.

    Rows tied on ``order`` should be copies; when they are not, the most complete row (fewest
    NULL or NaN values) is kept, so a degraded repeat of a load never hides the original.
    """
    ranked = df.withColumn("_holes", _holes(df, list(keys) + [order]))
    firsts = first_per_key(ranked, list(keys), [order, "_holes"], null_keys_conflict=True)
    return firsts.drop("_holes")


def row_number_within(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike], name: str, count_as: str | None = None
) -> DataFrame:
    """``row_number()`` per group in ``order``, without gathering a group in one task.

    Rows are numbered globally by (group, order) with :func:`assign_serial`; a row's number within
    its group is its serial minus the group's first serial, taken from a per-group aggregate that
    is joined back (adaptive execution splits the join for a very large group). ``count_as``
    adds the group's row count.
    """
    numbered = assign_serial(df, [*group, *order], "_g")
    aggs = [F.min("_g").alias("_g0")] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    firsts = numbered.groupBy(*group).agg(*aggs)
    joined = numbered.join(firsts, list(group))
    return joined.withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int")).drop("_g", "_g0")
